"""Token counts per document, looked up word by word on the map side.

No pre-token leaves its task. Lengths come from two tiers: a compact table of
frequent words, built once from the tokenizer's own whole-word entries and
broadcast, and a cache in each Python worker for all other words, which are
encoded when first met.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hueline.llm.tables import map_batches

CACHE_WORDS = 1_000_000


@lru_cache(maxsize=4)
def load_tokenizer(definition: str):
    """The tokenizer for a JSON definition, kept for the life of the process."""
    import os

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_tokens_of(tokenizer, words: list[bytes]) -> list[int]:
    encoded = tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
    return [len(e) for e in encoded]


def frequent_lengths(definition: str, word_end: str = "</w>") -> dict[bytes, int]:
    """Token counts of the words in the vocabulary, bare and with a comma or full stop behind.

    A BPE vocabulary lists the words that were frequent where it was made, so
    no pass over the corpus is needed. Its size is bounded by the vocabulary.
    """
    tokenizer = load_tokenizer(definition)
    entries = [w.removesuffix(word_end) for w in tokenizer.get_vocab() if w.endswith(word_end)]
    words = [(w + end).encode() for w in entries if w.isascii() and w.isalpha() for end in ("", ",", ".")]
    return dict(zip(words, count_tokens_of(tokenizer, words)))


_CACHES: dict[int, dict[bytes, int]] = {}


def _counter(definition, frequent):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, common = load_tokenizer(definition.value), frequent.value
        lengths = _CACHES.setdefault(hash(definition.value), dict(common))
        for batch in batches:
            texts = batch.column(1).fill_null(b"").to_pylist()
            # bytes.split cuts at ASCII white space alone; the tokenizer sees to any other.
            split = [text.split() for text in texts]
            words = set().union(*split)
            if len(lengths) > CACHE_WORDS:
                lengths.clear()
                lengths.update(common)
            new = [w for w in words if w not in lengths]
            lengths.update(zip(new, count_tokens_of(tokenizer, new)))
            tokens = [sum(map(lengths.__getitem__, words)) for words in split]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64())],
                names=["id", "n_bytes", "n_tokens"],
            )

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    For tokenizers that drop white space and cut words at it. A null text
    counts as empty: no bytes, no tokens. Rows with equal or null ids each get
    their own result row; other columns are not read. The tokenizer file is
    read where the job is started and broadcast, as is the frequent-word table.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    context = docs.sparkSession.sparkContext
    worker = _counter(context.broadcast(text), context.broadcast(frequent_lengths(text)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint"
    return map_batches(rows, worker, schema).withColumnRenamed("id", id_col)
