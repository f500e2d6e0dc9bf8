"""Intermediate tables and row numbering shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hueline.session import scratch_path, ship_package


SLICE_BYTES = 4 << 20
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_batches(df: DataFrame, worker: Callable[[Iterator], Iterator], schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable on the executors, in batches of a few megabytes."""
    ship_package(df.sparkSession)

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
            yield from (batch.slice(at, rows) for at in range(0, len(batch), rows))

    return df.mapInArrow(lambda batches: worker(sliced(batches)), schema)


def materialize(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    Cuts the lineage: later jobs read the table, also after executors are lost.
    With ``free_shuffles`` Spark deletes the write's shuffle files when it ends, not
    when the driver next happens to collect garbage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, str(free_shuffles or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def number_within(df: DataFrame, key: str, spread_by: list[str], name: str, rows: int, rows_per_bin: int = 10_000) -> DataFrame:
    """Add the column ``name``: 0, 1, 2, ... without gaps inside each value of ``key``.

    A key may hold any share of all rows, so none is numbered in one task: the
    rows of a key are dealt over hashed bins, numbered inside the bin, and
    moved up by the rows in earlier bins. ``rows`` is the table's row count.
    """
    bins = max(1, -(-rows // rows_per_bin))
    binned = df.withColumn("_bin", F.pmod(F.xxhash64(*spread_by), F.lit(bins)))
    before = Window.partitionBy(key).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        binned.groupBy(key, "_bin").agg(F.count("*").alias("_n"))
        .select(key, "_bin", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    order = Window.partitionBy(key, "_bin").orderBy(*[c for c in df.columns if c != key])
    numbered = binned.withColumn("_row", F.row_number().over(order))
    return numbered.join(starts, [key, "_bin"]).select(*df.columns, (F.col("_start") + F.col("_row") - 1).alias(name))
