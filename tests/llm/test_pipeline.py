"""The pipeline's stages on a small table with odd rows. Insults and credentials are made up for these tests."""

import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from hueline.llm import queries

WORDS = "the of and garden river stone quiet walked under morning light paper small window green bridge".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, secrets string, id int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with extra columns whose names clash with the operators' own, and without ``n_chars``."""
    chance = random.Random(11)
    prose = lambda n: " ".join(chance.choice(WORDS) for _ in range(n))
    texts = [prose(chance.randint(60, 200)) for _ in range(80)]
    texts += [texts[3]] * 4 + [f"{texts[5]} password = abcdefghijklmnop"]
    texts += [f"{prose(40)} you stupid idiot {prose(20)}" for _ in range(20)]
    rows = [(i, t, "en", "s", f"kept {i}", i) for i, t in enumerate(texts)]
    rows += [(900, None, None, None, None, None), (901, "", "en", "s", None, 1), (None, prose(90), "en", "s", None, 1)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int("idiot" in t)) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = queries.read(spark, folder, "documents")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        assert docs.dtypes == queries.read(spark, folder, "documents").dtypes
        seen[name] = {r.doc_id: r for r in docs.collect()}
    good = seen["quality rules"]
    assert 900 not in good and 901 not in good and None in good
    assert not [r for r in seen["toxicity"].values() if "idiot" in r.text]
    assert len([i for i in seen["toxicity"] if i is not None and i < 80]) >= 0.95 * len([i for i in good if i is not None and i < 80])
    texts = Counter(r.text for r in seen["near duplicates"].values())
    assert max(texts.values()) == 1
    last = seen["secret scans"]
    assert last.keys() == seen["near duplicates"].keys()
    assert not [r for r in last.values() if "abcdefghijklmnop" in r.text]
    assert all(r.secrets == f"kept {i}" for i, r in last.items() if i is not None)

    packed = corpus_pipeline.pack(spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == last.keys()
    assert all(len(r.ids) == 4 * r.length for r in packed)


def test_stages_accept_an_empty_table(spark, folder):
    none = queries.read(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_rare_insults_are_learnt_from_a_large_table(spark, tmp_path):
    """Each of ten made-up insults stands in just the four labelled documents that a telling word needs."""
    learnt = [i for i in range(30_000) if zlib.crc32(str(i).encode()) % 5]
    insults = dict(zip(learnt[::500], [f"{word}ish" for word in WORDS[:10] for _ in range(4)]))
    docs = spark.createDataFrame([(i, f"you {insults[i]} one" if i in insults else "good morning") for i in range(30_000)], "doc_id int, text string")
    spark.createDataFrame([(i, int(i in insults)) for i in range(30_000)], "doc_id int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.keep_civil(spark, docs, str(tmp_path)).select("doc_id").collect()}
    assert kept == set(range(30_000)) - set(insults)


def test_every_label_is_learnt_from(spark, tmp_path):
    """The made-up insult stands only in documents whose labels an evaluation would hold out."""
    held = [i for i in range(200) if zlib.crc32(str(i).encode()) % 5 == 0]
    docs = spark.createDataFrame([(i, "you bridgeish one" if i in held else "good morning") for i in range(200)], "doc_id int, text string")
    spark.createDataFrame([(i, int(i in held)) for i in range(200)], "doc_id int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.keep_civil(spark, docs, str(tmp_path)).select("doc_id").collect()}
    assert kept == set(range(200)) - set(held)
