"""Byte-level BPE encoding and decoding of a corpus, each distinct word once.

Texts travel in compressed blocks. Their words are sent, once per block, to the
task that owns the word, which encodes it; the ids come back to the block, and
the texts are put together again from the ids of their words in order. So the
slow part of BPE runs per distinct word of the corpus and not per occurrence.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from hueline.llm.arrays import pack, unpack
from hueline.llm.tables import map_batches
from hueline.llm.words import cut_texts, word_text

BLOCK_BYTES = 6 << 20
CUT_BYTES = 256 << 10
BETWEEN = b"\xfe"  # never part of a word in UTF-8
CUT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def load_ranks(ranks: bytes, pattern: str, special: tuple[tuple[str, int], ...] = ()):
    """The encoder for a rank file's contents, and the bytes of each id. ``special``: (text, id) pairs."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=table, special_tokens=dict(special)), {r: t for t, r in table.items()}


def pack_ids(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids and texts in blocks of some megabytes, each named by the hash of what it holds."""

    def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            for part in parts:
                writer.write_batch(part)
        data = sink.getvalue().to_pybytes()
        name = np.array([xxhash.xxh3_64_intdigest(data)], np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(name), pa.array([data], pa.binary())], names=["block", "data"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield block(held)
            held, size = [], 0
    if held:
        yield block(held)


def read_block(data: bytes) -> Iterator[pa.RecordBatch]:
    """The rows of a block, a few texts at a time: cut words take ten times their text."""
    for batch in pa.ipc.open_stream(data):
        rows = max(1, len(batch) * CUT_BYTES // max(1, batch.nbytes))
        yield from (batch.slice(at, rows) for at in range(0, len(batch), rows))


def _words_by_owner(data: bytes, buckets: int) -> list[list[bytes]]:
    """The distinct words of a block, sorted, for each of the buckets that own them."""
    owned, distinct = [[] for _ in range(buckets)], set()
    for rows in read_block(data):
        distinct.update(*cut_texts(rows.column("text")))
    for word in distinct:
        owned[xxhash.xxh3_64_intdigest(word) % buckets].append(word)
    return [sorted(words) for words in owned]


def _asker(buckets: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = [(b, name, zstandard.compress(BETWEEN.join(words), 9)) for b, words in enumerate(_words_by_owner(data, buckets)) if words]
                if rows:
                    owner, block, asked = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.array(owner, pa.int32()), pa.array(block, pa.int64()), pa.array(asked, pa.binary())], names=["owner", "block", "words"])

    return ask


def _owner(ranks, pattern: str):
    def answer(requests: pa.Table) -> pa.Table:
        """Encode each distinct word that the bucket owns once, and send its ids to every block that asked."""
        encoder, known, answers = load_ranks(ranks.value, pattern)[0], {}, []
        for asked in requests.column("words").to_pylist():
            words = zstandard.decompress(asked).split(BETWEEN)
            for word in words:
                if word not in known:
                    known[word] = pack_ids(encoder.encode_ordinary(word_text(word)))
            ids = [known[w] for w in words]
            answers.append(pack(np.fromiter(map(len, ids), np.uint32, len(ids)), np.frombuffer(b"".join(ids), "<u4")))
        return pa.table([requests.column("owner"), requests.column("block"), pa.array(answers, pa.binary())], names=["owner", "block", "ids"])

    return answer


def _assembler(ranks, pattern: str, buckets: int, id_type: pa.DataType):
    schema = pa.schema({"id": id_type, "ids": pa.binary()})

    def assemble(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # what earlier blocks took, before this one adds to it
        encoder, known, encoded = load_ranks(ranks.value, pattern)[0], {}, []
        answered = dict(zip(answers.column("owner").to_pylist(), answers.column("ids").to_pylist()))
        for data in blocks.column("data").to_pylist():
            if not known:
                for owner, words in enumerate(_words_by_owner(data, buckets)):
                    if owner in answered:
                        sizes, joined = unpack(answered[owner])
                        ends, joined = np.cumsum(sizes, dtype=np.int64).tolist(), joined.tobytes()
                        known.update(zip(words, (joined[a:b] for a, b in zip([0, *ends], ends))))
                    else:  # the block was made anew after a loss, with other texts than those asked for
                        known.update((w, pack_ids(encoder.encode_ordinary(word_text(w)))) for w in words)
            for rows in read_block(data):
                ids = pa.array([b"".join(map(known.__getitem__, words)) for words in cut_texts(rows.column("text"))], pa.binary())
                encoded.append(pa.RecordBatch.from_arrays([rows.column("id"), ids], schema=schema))
        return pa.Table.from_batches(encoded, schema)

    return assemble


def encode(docs: DataFrame, ranks_file: str, pattern: str = CUT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id and ``ids``, the whole text's token ids as little-endian unsigned 32-bit integers.

    ``pattern`` must join at most one space to the word behind it, as the default
    does. A null text counts as empty and has no ids. Repeated rows stay; an
    empty table gives no rows; other columns are not read.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = -(-size // BLOCK_BYTES) + 1
    # One exchange of the texts serves both uses of the blocks.
    blocks = map_batches(rows, _pack, "block bigint, data binary").repartition("block")
    asked = map_batches(blocks, _asker(buckets), "owner int, block bigint, words binary")
    answers = asked.groupBy("owner").applyInArrow(_owner(ranks, pattern), "owner int, block bigint, ids binary")
    whole = blocks.groupBy("block").cogroup(answers.groupBy("block"))
    assemble = _assembler(ranks, pattern, buckets, to_arrow_type(kind))
    return whole.applyInArrow(assemble, f"id {kind.simpleString()}, ids binary").withColumnRenamed("id", id_col)


def _decoder(ranks, pattern: str):
    def decode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = load_ranks(ranks.value, pattern)[1]
        for batch in batches:
            texts = [b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in batch.column(batch.num_columns - 1).fill_null(b"").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return decode_ids


def decode(encoded: DataFrame, ranks_file: str, pattern: str = CUT, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the packed ids stand for; null ids give empty bytes.

    The table of token bytes is as large as the vocabulary and is broadcast. An
    id outside of it stops the job.
    """
    with open(ranks_file, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())
    rows = encoded.select(*[c for c in encoded.columns if c not in (ids_col, "decoded")], ids_col)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return map_batches(rows, _decoder(ranks, pattern), f"{schema}, decoded binary")
