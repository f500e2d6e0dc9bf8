"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and returns what it keeps of
``docs``; ``run`` applies them one after the other, each reading the table that
the one before it wrote. Documents without an id cannot be matched to a verdict
and stay. Null and empty texts fail the quality rules; very long ones are judged,
masked and packed whole. Of repeated rows and near copies, which tie in every
statistic, the one with the smallest id stays. Further columns are kept until
the texts are packed, whatever their names. An empty table gives empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hueline.llm import quality, secret_scan, sequences, simhash, toxicity
from hueline.llm.queries import read, tokenizer
from hueline.llm.tables import materialize


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return without(docs, quality.judge_quality(docs).where("not kept"))


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents, by a model learnt from every label there is."""
    model = toxicity.train(docs, read(spark, folder, "labels"))
    return without(docs, toxicity.score_toxicity(docs, model).where("score >= 0.5"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    found = simhash.near_duplicates(docs, shingle=3, radius=3)
    copies = found.groupBy("doc_id").agg(F.min(F.col("component_id") != F.col("doc_id")).alias("copy")).where("copy")
    return without(docs, copies).dropDuplicates(["doc_id", "text"])


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each secret in the texts by its kind; ``n_chars`` follows where there is one. No row is dropped."""
    found = secret_scan.find_secrets(docs, keep=[c for c in docs.columns if c not in ("doc_id", "text")], secrets_col="_secrets_")
    masked = secret_scan.mask_secrets(found, secrets_col="_secrets_")
    if "n_chars" in docs.columns:
        length = F.when(F.size("_secrets_") > 0, F.length("text")).otherwise(F.col("n_chars"))
        masked = masked.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens, with their ids, in sequences of 2,048."""
    return sequences.pack_documents(docs, tokenizer("byte_bpe_50k.tiktoken"), keep_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_civil),
    ("near duplicates", keep_distinct),
    ("secret scans", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
