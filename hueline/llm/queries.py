"""The corpus operators applied to whole tables, with digests of their results.

Each function takes (spark, folder of tables). Tokenizer files are looked up in
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hueline.llm import bpe, katz, languages, middles, neighbours, phrases, quality, secret_scan, sequences, shards, simhash, token_counts, toxicity


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """The fold of a document among ``parts``, by the checksum of its id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text with the multilingual byte-level BPE, decode the ids again, and digest both."""
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode(bpe.encode(read(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into eight shards of nearly equal bytes, equal texts together."""
    dealt = shards.shard_documents(read(spark, folder, "documents"), shards=8)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every text under the word-level BPE, and whether they exceed a context of 2,048."""
    counted = token_counts.count_tokens(read(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text under a Katz backoff model of the documents outside the held-out fold."""
    docs = read(spark, folder, "documents").withColumn("held_out", fold(7) == 2)
    return katz.score_texts(docs, held_out_col="held_out")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the quality rules' verdict."""
    return quality.judge_quality(read(spark, folder, "documents"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fold."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels.where(fold(5) != 0)))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return sequences.pack_documents(read(spark, folder, "documents"), tokenizer("byte_bpe_50k.tiktoken"))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the three general kinds, and all spans as text."""
    found = secret_scan.find_secrets(read(spark, folder, "documents"))
    kinds = ["assign", "access", "hex"]
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(text(of(*kinds)), 256).alias("base_sha256"), text(F.col("secrets")).alias("spans"),
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near copies."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by profiles of the documents outside the held-out fold."""
    docs = read(spark, folder, "documents")
    named = languages.identify_languages(docs, languages.learn_profiles(docs.where(fold(3) != 1)))
    return named.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training and restored again, with digests of both texts."""
    filled = middles.restore_texts(middles.fill_in_middle(read(spark, folder, "documents")))
    return filled.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )


def mine_document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return phrases.mine_phrases(read(spark, folder, "documents"))
