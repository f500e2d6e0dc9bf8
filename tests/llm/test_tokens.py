"""Encoding, counting and packing, compared with the tokenizer libraries on whole texts."""

import os
import random
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hueline.llm import bpe, sequences, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = [" ", "  ", "\n", "\t", "a", "the", "b1", ".", "'s", " \n", " ", "　", "é", "\x1c", "ß", "<|endoftext|>", "日本", "🙂"]


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(5)
    made = ["".join(chance.choice(PARTS) for _ in range(chance.randint(0, 30))) for _ in range(400)]
    return [None, "", "", "word " * 30_000, *made, *made[:40]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i % 50 else None, t, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string")


def test_encode_equals_the_library_and_decodes_back(spark, docs):
    path = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as file:
        encoder = bpe.load_ranks(file.read(), bpe.CUT)[0]
    found = bpe.decode(bpe.encode(docs, path), path).collect()
    wanted = [(r.doc_id, bpe.pack_ids(encoder.encode_ordinary(r.text or "")), (r.text or "").encode()) for r in docs.collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    assert sorted(((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in found), key=key) == sorted(wanted, key=key)


def test_only_a_few_texts_of_a_block_are_cut_at_a_time():
    texts = pa.array(["a few common words again " * 100] * 2000)
    rows = pa.RecordBatch.from_arrays([pa.array(range(2000)), texts], names=["id", "text"])
    block = next(bpe._pack(iter([rows]))).column("data")[0].as_py()
    asked = bpe._words_by_owner(block, 1)[0]
    ids = pa.table({"owner": [0], "block": [0], "ids": [bpe.pack(np.ones(len(asked), np.uint32), np.arange(len(asked), dtype="<u4"))]})
    with open(f"{FOLDER}/byte_bpe_multi_50k.tiktoken", "rb") as file:
        ranks = SimpleNamespace(value=file.read())
    bpe.load_ranks(ranks.value, bpe.CUT)
    tracemalloc.start()
    try:
        encoded = bpe._assembler(ranks, bpe.CUT, 1, pa.int64())(pa.table({"data": [block]}), ids)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert encoded.num_rows == 2000
    assert peak < 2 * texts.nbytes


def test_counts_equal_the_library(docs):
    path = f"{FOLDER}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    found = token_counts.count_tokens(docs, path).collect()
    wanted = [(r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect()]
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(map(tuple, found), key=key) == sorted(wanted, key=key)


def test_packing_keeps_every_token_once(docs, texts):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    numbered = docs.where("doc_id is not null")
    pieces = sequences.pack_documents(numbered, f"{FOLDER}/byte_bpe_50k.tiktoken", keep_ids=True).toPandas()
    for doc_id, rows in pieces.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(rows.ids), "<u4").tolist()
        assert ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert rows.start.tolist() == [0, *np.cumsum(rows.length)[:-1]]
        assert (rows.length.iloc[1:] == 2048).all()
        assert [zlib.crc32(x) for x in rows.ids] == rows.ids_crc32.tolist()
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *np.cumsum(rows.length)[:-1]]
        assert rows.length.sum() <= 2048
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 2048) + 1


@pytest.mark.parametrize("lengths", [{1: 5}, {2048: 3, 1: 1}, {1000: 7, 1048: 4, 24: 2}, {683: 10, 682: 11}, {}])
def test_plans_use_each_length_as_often_as_it_occurs(lengths):
    plan = sequences.plan_sequences(lengths, 2048)
    assert all(sum(filled) <= 2048 for filled, _ in plan)
    used = {x: sum(times * filled.count(x) for filled, times in plan) for x in lengths}
    assert used == lengths


def test_empty_tables_give_no_rows(docs):
    none = docs.limit(0)
    path = f"{FOLDER}/byte_bpe_50k.tiktoken"
    assert bpe.decode(bpe.encode(none, path), path).count() == 0
    assert token_counts.count_tokens(none, f"{FOLDER}/word_bpe_49k.json").count() == 0
    assert sequences.pack_documents(none, path).count() == 0
