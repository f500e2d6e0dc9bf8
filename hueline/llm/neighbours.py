"""Approximate nearest neighbours by balanced posting lists.

A bounded sample is halved again and again into clusters of equal size, whose
centres are the heads of the posting lists. A vector near a border is stored in
each list it is almost as close to. A query is compared with all centres and
reads every list whose distance is within a ratio of the nearest one's; vectors
there are compared exactly. Every vector is indexed; equal vectors are indexed
once, with their smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hueline.llm.tables import map_batches, materialize


@dataclass
class Heads:
    """The posting lists' centres, and the sample they come from with each vector's own list."""

    centres: np.ndarray
    longest: float  # the largest vector length, for turning inner products into distances
    typical: float = 0.0  # mean distance of a vector from its centre
    sample: np.ndarray | None = None
    home: np.ndarray | None = None

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Add a coordinate that makes all stored vectors equally long: then the largest product is the nearest."""
        rest = np.maximum(0, self.longest**2 - np.square(vectors).sum(axis=1))
        return np.column_stack([vectors, np.sqrt(rest)]).astype(np.float32)

    def aim(self, queries: np.ndarray) -> np.ndarray:
        """Queries among lifted vectors: brought to their length, with nothing in the added coordinate."""
        length = np.sqrt(np.square(queries).sum(axis=1, keepdims=True))
        return np.column_stack([queries * (self.longest / length), np.zeros(len(queries))]).astype(np.float32)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """From each point to every centre. There are few enough centres for that, and a partial search misses near ones."""
        squares = np.square(self.centres).sum(axis=1) - 2 * points @ self.centres.T + np.square(points).sum(axis=1)[:, None]
        return np.sqrt(np.maximum(squares, 0))


def build_heads(sample: np.ndarray, lists: int, longest: float) -> Heads:
    """Halve the sample along its widest direction until it makes ``lists`` clusters of equal size."""
    heads = Heads(np.empty((0, 0)), longest)
    points = heads.lift(sample)
    parts = [np.arange(len(points))]
    while len(parts) < lists:
        halves = []
        for part in parts:
            inside = points[part] - points[part].mean(axis=0)
            axis = np.linalg.eigh(inside.T @ inside)[1][:, -1]
            order = np.argsort(inside @ axis, kind="stable")
            halves += [part[order[: len(order) // 2]], part[order[len(order) // 2 :]]]
        parts = halves
    heads.centres = np.stack([points[part].mean(axis=0) for part in parts])
    heads.typical = float(np.mean([np.sqrt(np.square(points[part] - c).sum(axis=1)).mean() for part, c in zip(parts, heads.centres)]))
    heads.sample = sample
    heads.home = np.concatenate([heads.distances(points[at : at + 1024]).argmin(axis=1) for at in range(0, len(points), 1024)])
    return heads


def least_scores(heads: Heads, queries: np.ndarray, where: np.ndarray, lists: np.ndarray, k: int) -> np.ndarray:
    """For each query the ``k``-th best product with sampled vectors in the lists it reads: lower ones cannot be among its ``k`` best."""
    least = np.full(len(queries), -np.inf)
    if k <= len(heads.sample):
        read = np.zeros((len(queries), len(heads.centres)), bool)
        read[where, lists] = True
        for at in range(0, len(queries), 128):
            products = np.where(read[at : at + 128, heads.home], queries[at : at + 128] @ heads.sample.T, -np.inf)
            least[at : at + 128] = np.partition(products, -k, axis=1)[:, -k]
    rounding = 1e-7 * queries.shape[1] * heads.longest * np.sqrt(np.square(queries).sum(axis=1))
    return least - rounding


def matrix(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """Vectors of one length as rows."""
    return np.asarray(pc.list_flatten(column)).reshape(len(column), -1).astype(kind)


def near_lists(heads: Heads, points: np.ndarray, ratio: float, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (position, list) for the lists, or the ``most`` nearest, whose distance is within ``ratio`` of the nearest one's.

    In a dense spot, where many centres lie close together, the nearest one's
    counts as no less than is typical, or the ratio would leave out its neighbours.
    """
    distance = heads.distances(points)
    nearest_one = distance.min(axis=1, keepdims=True)
    limit = nearest_one + (ratio - 1) * np.maximum(nearest_one, heads.typical)
    if most is None or most >= distance.shape[1]:
        return np.nonzero(distance <= limit)
    lists = np.argpartition(distance, most - 1, axis=1)[:, :most]
    where, at = np.nonzero(np.take_along_axis(distance, lists, axis=1) <= limit)
    return where, lists[where, at]


def _lister(shared, ratio: float, most: int | None):
    """Adds the lists that each vector belongs to."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(at, 1024) for batch in batches for at in range(0, len(batch), 1024)):
            where, found = near_lists(shared.value, shared.value.lift(matrix(part.column(1), np.float32)), ratio, most)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *part.take(pa.array(where)).columns], names=["list", "id", "vector", "first"])

    return lists


def _reader(shared, ratio: float, k: int):
    """Adds the lists that each query reads, and the least score that can be among its ``k`` best."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(at, 1024) for batch in batches for at in range(0, len(batch), 1024)):
            vectors = matrix(part.column(1), np.float32)
            where, found = near_lists(shared.value, shared.value.aim(vectors), ratio)
            least = least_scores(shared.value, vectors, where, found, k)
            for at in range(0, len(where), 32_768):  # a query may read hundreds of lists
                some = slice(at, at + 32_768)
                columns = [pa.array(found[some], pa.int32()), *part.take(pa.array(where[some])).columns, pa.array(least[where[some]])]
                yield pa.RecordBatch.from_arrays(columns, names=["list", "id", "vector", "least"])

    return lists


def _scanner(k: int):
    def scan(queries: pa.Table, stored: pa.Table) -> pa.Table:
        """The ``k`` best stored vectors of each query that reach its least score, ties to the smaller id."""
        parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(queries) and len(stored):
            q, x = (matrix(t.column("vector"), np.float64) for t in (queries, stored))
            x_ids, firsts, q_ids, least = stored.column("id").to_numpy(), stored.column("first").to_numpy(), queries.column("id").to_numpy(), queries.column("least").to_numpy()
            for at in range(0, len(q), 256):
                products = q[at : at + 256] @ x.T
                most = min(k, len(x))
                limit = np.partition(products, -most, axis=1)[:, -most]
                limit = np.maximum(limit - 1e-9 * (1 + np.abs(limit)), least[at : at + 256])
                row, found = np.nonzero(products >= limit[:, None])
                exact = (x[found] * q[at + row]).sum(axis=1)
                order = np.lexsort((firsts[found], -exact, row))
                place = np.arange(len(row)) - np.searchsorted(row, row)  # rows stay in order
                order = order[place < most]
                parts.append((q_ids[at + row[order]], x_ids[found[order]], exact[order]))
        return pa.table(dict(zip(("query", "near", "score"), map(np.concatenate, zip(*parts)))))

    return scan


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, list_size: int = 800, most_lists: int = 4096, sample_rows: int = 65_536,
    border: float = 1.02, reach: float = 1.2, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` stored vectors with the largest inner product for each query: ``query_id, rank, id, score``.

    ``queries`` are rows of ``vectors`` (same columns, integer ids); a row is no
    neighbour of its own id. The centres come from at most ``sample_rows``
    vectors chosen by hash, every vector is indexed. ``border`` and ``reach`` are the distance
    ratios within which a vector is stored in a second list and a query reads
    on; more lists need a larger ``reach``, and the default finds over 0.9 of the neighbours with ``most_lists`` too. Vectors that are null, zero, of another length than most, or hold null or non-finite
    numbers take no part. Rows equal in id and vector count once. With too few
    candidates there are fewer ranks; without any, no rows.
    """
    spark = vectors.sparkSession

    def clean(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        some = F.exists("vector", lambda v: v != 0)
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & some)

    rows = clean(vectors)
    # The most frequent length is the valid one, so a malformed row shuts out no others.
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    rows, asked = (df.where(F.size("vector") == size).distinct() for df in (rows, clean(queries)))
    first = Window.partitionBy("vector").orderBy("id")
    few = rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    classes = materialize(
        few.groupBy("vector").agg(F.min("id").alias("first"), F.collect_list("id").alias("ids"))
        # An id may come with several vectors, so classes are told apart by the vector too.
        .select(F.xxhash64("vector", "first").alias("id"), "vector", "ids", "first"), "vectors",
    )
    asked = asked.withColumnRenamed("id", "query_id").join(classes, "vector")
    wanted = materialize(asked.select("query_id", F.col("id").alias("class")), "queries")
    n, longest = classes.agg(F.count("*"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)))).first()
    lists = 1
    while lists * list_size < n and lists < most_lists:
        lists *= 2
    sample = classes.orderBy("id").limit(sample_rows).select("vector").toArrow().column(0).to_pylist()
    heads = spark.sparkContext.broadcast(build_heads(np.array(sample, np.float32).reshape(len(sample), size), lists, longest or 0.0) if sample else None)
    schema = "list int, id bigint, vector array<float>"
    stored = map_batches(classes.select("id", "vector", "first"), _lister(heads, border, 2), schema + ", first bigint")
    reading = map_batches(classes.join(wanted.select(F.col("class").alias("id")).distinct(), "id").select("id", "vector"), _reader(heads, reach, k + 1), schema + ", least double")
    # Long lists are compared in blocks: each block of queries meets each block of vectors.
    blocks = max(1, -(-n // (lists * 4 * list_size)))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = reading.select("list", block.alias("a"), every.alias("b"), "id", "vector", "least").groupBy("list", "a", "b")
    right = stored.select("list", every.alias("a"), block.alias("b"), "id", "vector", "first").groupBy("list", "a", "b")
    found = left.cogroup(right).applyInArrow(_scanner(k + 1), "query bigint, near bigint, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    firsts = classes.select(F.col("id").alias("near"), "first", "ids")
    once = found.groupBy("query", "near").agg(F.max("score").alias("score"))  # a vector may be met in several lists
    top = once.join(firsts, "near").withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    rows_near = top.select("query", F.explode("ids").alias("id"), "score")
    answers = rows_near.groupBy("query").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("cost"), "id"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    ranked = wanted.join(answers, F.col("class") == F.col("query")).select("query_id", F.posexplode(others).alias("rank", "near"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("near.id").alias(id_col), (-F.col("near.cost")).alias("score"))
