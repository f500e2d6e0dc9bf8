"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in at most ``radius`` bits agree in at least one of
``radius + 1`` bands, so each is sent to one shard for each of its bands. In a
shard a BK-tree, whose edges carry the integer Hamming distance to the parent,
finds the links: a search follows only edges within the radius. Copies share
one fingerprint and enter the search once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hueline.llm.components import components
from hueline.llm.tables import map_batches, materialize


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of the text's word shingles: a bit is set where more than half of their hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in parts), "<u8", len(words) - shingle + 1)
    # Bits are summed in bytes, eight counters to an integer, over runs short enough not to overflow.
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        bits = np.unpackbits(hashes[at : at + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _printer(shingle: int):
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null(b"").to_pylist()
            values = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["id", "fingerprint"])

    return prints


def link_within(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever fingerprints lie within ``radius`` bits, found through a BK-tree.

    The tree is built and searched one level at a time for all fingerprints at
    once. At a node, items are parted by their distance to its root; a search
    goes on in the children whose distance differs from its own by no more than
    the radius. Items within half the radius of the root are within the radius
    of each other, so they take the root's links and are not searched apart.
    """
    left, right = [], []
    # A node holds items to store and items to search: the same positions at the top.
    nodes = [(np.arange(len(values)), np.arange(len(values)))]
    while nodes:
        stored, searched = nodes.pop()
        if not len(stored) or not len(searched):
            continue
        root = stored[len(stored) // 2]
        to_stored = np.bitwise_count(values[stored] ^ values[root])
        to_searched = np.bitwise_count(values[searched] ^ values[root])
        hits = searched[(to_searched <= radius) & (searched != root)]
        left.append(hits)
        right.append(np.full(len(hits), root))
        stored, to_stored = stored[stored != root], to_stored[stored != root]
        for distance in np.unique(to_stored):
            inside = np.abs(to_searched.astype(np.int16) - int(distance)) <= radius
            if 2 * distance <= radius:  # linked through the root already
                inside &= 2 * to_searched > radius
            nodes.append((stored[to_stored == distance], searched[inside]))
    return np.concatenate([[], *left]).astype(np.int64), np.concatenate([[], *right]).astype(np.int64)


def forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` positions is connected to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _linker(radius: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by shard; each shard gives every fingerprint's link to its smallest."""
        rest_shard, rest_value = np.empty(0, np.int64), np.empty(0, np.int64)

        def links(shard, value):
            edges = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
            a, b = [value[:0]], [value[:0]]
            for start, end in zip(edges, edges[1:]):
                if end - start > 1:
                    items = value[start:end]
                    root = forest(len(items), *link_within(items, radius))
                    moved = root != np.arange(len(items))
                    a.append(items[moved])
                    b.append(items[root[moved]])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["a", "b"])

        for batch in batches:
            shard = np.concatenate([rest_shard, batch.column(0).to_numpy()])
            value = np.concatenate([rest_value, batch.column(1).to_numpy()])
            whole = np.searchsorted(shard == shard[-1], True) if len(shard) else 0
            if whole:
                yield links(shard[:whole], value[:whole].view(np.uint64))
            rest_shard, rest_value = shard[whole:], value[whole:]
        if len(rest_shard):
            yield links(rest_shard, rest_value.view(np.uint64))

    return link


def band_shards(value: str, radius: int) -> str:
    """SQL for the shards of a fingerprint, one for each of its bands."""
    width = -(-64 // (radius + 1))
    return f"transform(sequence(0, {radius}), band -> xxhash64(band, shiftrightunsigned({value}, band * {width}) & {(1 << width) - 1}L))"


def near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Per row: the id, its ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints link at ``radius`` or fewer differing bits; ``component_id`` is
    the smallest id reachable over links. Shingles are ``shingle`` words, A-Z
    lower-cased; a shorter text is one shingle; a text without words, or null,
    has fingerprint zero and links like any other. Repeated rows stay. A null id
    takes part but never names a component unless all its ids are null. An empty
    table gives no rows; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    prints = materialize(map_batches(rows, _printer(shingle), f"id {kind}, fingerprint bigint"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    sharded = distinct.select(F.explode(F.expr(band_shards("fingerprint", radius))).alias("shard"), "fingerprint")
    links = map_batches(sharded.repartition("shard").sortWithinPartitions("shard"), _linker(radius), "a bigint, b bigint")
    roots = components(links)
    joined = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = materialize(joined.join(named, "root").select("fingerprint", "component_id"), "classes")
    return prints.join(classes, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
