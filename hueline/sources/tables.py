"""Reading the workload's tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table. Only the columns a plan
uses are read, and filters reach the Parquet scan (Catalyst prunes and pushes
them down on its own).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ["color_users", "user_lookups", "event_lines", "event_messages", "indexed_events", "color_requests"]
ROWS_PER_TASK = 250_000


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(base: str, name: str) -> str:
    """The table for a streaming read: as a pattern, because Spark takes a plain path for a folder."""
    return f"{table_path(base, name)}*"


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    Parquet splits at row-group boundaries, so a small table written as one
    row group scans in one task. Such inputs are redistributed round-robin
    (a cheap shuffle of a small input); inputs that already have enough
    partitions -- every large table -- are returned untouched.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def deal(df: DataFrame, keys: list[str]) -> DataFrame:
    """Bring equal ``keys`` together, in as many tasks as keep each near ``ROWS_PER_TASK`` rows.

    What a task holds while it groups or sorts then doesn't grow with the table.
    The rows are counted first, so ``df`` should be a stored table.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, -(-df.count() // ROWS_PER_TASK)), *keys)


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``base``."""
    return spread(spark.read.parquet(table_path(base, name)))
