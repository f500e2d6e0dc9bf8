"""Packing documents into fixed-length token sequences with little padding.

Only lengths matter for packing, and there are no more distinct lengths than a
sequence has tokens. So the plan is made from a count per length: for each
length, from the longest, look up one, two or three other lengths that fill
the gap exactly and use that combination as often as the counts allow; what
finds no exact complement is packed best-fit. The plan is a small table that
the pieces join by (length, rank within the length), whatever their number.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hueline.llm.bpe import CUT, load_ranks, pack_ids
from hueline.llm.tables import map_batches, materialize, number_within
from hueline.llm.words import cut_texts, word_text

CACHE_WORDS = 1_500_000
_CACHES: dict[int, dict[bytes, bytes]] = {}


def complement(gap: int, left: np.ndarray) -> tuple[int, ...]:
    """One to three lengths, all still available, that sum to ``gap``; empty if there are none."""
    if left[gap]:
        return (gap,)
    some = left > 0

    def pair(total: int, least: int = 1) -> tuple[int, ...]:
        """The pair with the longest second length, both at least ``least``."""
        first = np.arange(least, total // 2 + 1)
        for a in first[some[first] & some[total - first]][:2]:
            if 2 * a != total or left[a] > 1:
                return int(a), int(total - a)
        return ()

    if found := pair(gap):
        return found
    lengths = np.flatnonzero(some[: gap - 1])
    sums = np.zeros(2 * gap + 1, bool)
    sums[np.add.outer(lengths, lengths).ravel()] = True
    for a in lengths[sums[gap - lengths]]:
        left[a] -= 1
        some = left > 0
        found = pair(gap - int(a))
        left[a] += 1
        some = left > 0
        if found:
            return int(a), *found
    return ()


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths, each with the number of sequences filled that way."""
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    for length in range(size, 0, -1):
        while left[length]:
            left[length] -= 1
            rest = complement(size - length, left) if length < size else ()
            left[length] += 1
            if length < size and not rest:
                break
            filled = (length, *rest)
            times = int(min(left[x] // filled.count(x) for x in set(filled)))
            for x in filled:
                left[x] -= times
            plan.append((filled, times))
    # Best fit, longest first: sequences with room, by the room they have.
    open_by_gap: dict[int, list] = defaultdict(list)
    for length in range(size, 0, -1):
        count = int(left[length])
        while count:
            gap = min((g for g, groups in open_by_gap.items() if g >= length and groups), default=None)
            if gap is None:
                each = min(size // length, count)
                filled, times, used = (length,) * each, count // each, each
            else:
                before, n = open_by_gap[gap].pop()
                times, used = min(n, count), 1
                filled = (*before, length)
                if n > times:
                    open_by_gap[gap].append((before, n - times))
            count -= times * used
            open_by_gap[size - sum(filled)].append((filled, times))
    return plan + [group for groups in open_by_gap.values() for group in groups]


def _cutter(ranks, pattern: str, special: tuple[tuple[str, int], ...], size: int, end_id: int, keep_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_ranks(ranks.value, pattern, special)[0]
        cache, end = _CACHES.setdefault(hash(ranks.value), {}), pack_ids([end_id])
        for batch in batches:
            texts = batch.column(1).fill_null("")
            split = cut_texts(texts)
            # A special token's text ends the white space before it, so such texts are encoded whole.
            marked = [pc.indices_nonzero(pc.match_substring(texts, text)).to_pylist() for text, _ in special]
            whole = {i: pack_ids(encoder.encode(texts[i].as_py(), allowed_special="all")) for i in set().union(*marked)}
            if len(cache) > CACHE_WORDS:
                cache.clear()
            for word in set().union(*split):
                if word not in cache:
                    cache[word] = pack_ids(encoder.encode_ordinary(word_text(word)))
            rows = []
            for i, words in enumerate(split):
                ids = (whole[i] if i in whole else b"".join(map(cache.__getitem__, words))) + end
                n = len(ids) // 4
                at, stop, piece = 0, n % size or size, 0
                while at < n:
                    part = ids[4 * at : 4 * stop]
                    rows.append((i, piece, at, stop - at, zlib.crc32(part), part if keep_ids else None))
                    at, stop, piece = stop, stop + size, piece + 1
            row, *columns = zip(*rows) if rows else [()] * 6
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)][: 5 if keep_ids else 4]
            names = ["id", "piece", "start", "length", "ids_crc32", "ids"][: 1 + len(arrays)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), *arrays], names=names)

    return cut


def pack_documents(
    docs: DataFrame, ranks_file: str, size: int = 2048, end_id: int = 0, keep_ids: bool = False, pattern: str = CUT,
    special: tuple[tuple[str, int], ...] = (("<|endoftext|>", 50256),), id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Place every document's tokens, ``end_id`` behind them, in sequences of at most ``size`` tokens.

    Returns a row per piece: the id, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers), ``sequence_id`` and ``offset`` in the sequence;
    with ``keep_ids`` also ``ids``, packed the same way. Documents longer than a
    sequence are cut into full pieces with the remainder first; others stay whole.
    The texts of ``special`` tokens, (text, id) pairs, stand for those tokens.
    A null or empty text is a document of ``end_id`` alone. Repeated rows are
    packed once each; an empty table gives no rows; other columns are not read.
    """
    spark = docs.sparkSession
    with open(ranks_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint"
    cut = map_batches(rows, _cutter(ranks, pattern, special, size, end_id, keep_ids), schema + (", ids binary" if keep_ids else ""))
    pieces = materialize(cut, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    slots, next_rank, next_sequence = [], defaultdict(int), 0
    for filled, times in plan_sequences(counts, size):
        offset = 0
        for length in filled:
            slots.append((length, next_rank[length], next_rank[length] + times, next_sequence, offset))
            next_rank[length] += times
            offset += length
        next_sequence += times
    plan = spark.createDataFrame(slots, "length bigint, from_rank bigint, to_rank bigint, first_sequence bigint, offset bigint")
    numbered = number_within(pieces, "length", ["id", "piece"], "_rank", sum(counts.values()))
    placed = numbered.join(F.broadcast(plan), "length").where("_rank >= from_rank and _rank < to_rank")
    return placed.select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
        F.expr("first_sequence + _rank - from_rank").alias("sequence_id"), "offset", *(["ids"] if keep_ids else []),
    )
