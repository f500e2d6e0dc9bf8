"""Analytics-table sinks: checked append and rerun-safe merge.

A target is either a path (written in ``fmt``, Parquet by default) or a
catalog table name (``saveAsTable``). Appends go through Spark's file commit
protocol: task output becomes visible only when the whole job commits, so a
failed write appends nothing.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def read_table(spark: SparkSession, target: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Read a target written by these sinks (an empty frame of ``schema`` if it does not exist yet)."""
    if _is_path(target):
        if schema is not None and not _path_exists(spark, target):
            return spark.createDataFrame([], schema)
        reader = spark.read.format(fmt)
        return reader.load(target)
    if schema is not None and not spark.catalog.tableExists(target):
        return spark.createDataFrame([], schema)
    return spark.read.table(target)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def observed(counts: Observation, name: str) -> int:
    """A number observed by a job that has succeeded: 0 if its plan turned out empty, for then nothing is observed."""
    try:
        return int(counts.get[name] or 0)
    except Py4JJavaError:
        return 0


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself wrote in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def require_non_null(df: DataFrame, columns: list[str] | None = None, what: str = "row") -> DataFrame:
    """Fail the job on the first row with a null in ``columns`` (all columns by default).

    The check is a filter, so Catalyst cannot prune it, and it runs in the
    same tasks that write: no extra pass over the data.
    """
    columns = columns or df.columns
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    message = F.concat(F.lit(f"refusing to write a {what} with a null required column: "), F.to_json(F.struct(*columns)))
    return df.where(F.when(any_null, F.raise_error(message)).otherwise(F.lit(True)))


def append(df: DataFrame, target: str, schema: T.StructType | None = None, fmt: str = "parquet",
           partition_by: list[str] | None = None) -> None:
    """Append ``df`` to ``target``, creating it if absent; rows with a null required column fail the write.

    With ``schema`` the frame is laid out in that column order and checked
    against its non-nullable fields; reruns append again (no deduplication).
    """
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        required = [f.name for f in schema.fields if not f.nullable]
    else:
        required = df.columns
    checked = require_non_null(df, required)
    writer = checked.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if _is_path(target):
        writer.save(target)
    else:
        writer.saveAsTable(target)


def merge_new_keys(df: DataFrame, target: str, key: list[str], schema: T.StructType | None = None,
                   fmt: str = "parquet") -> None:
    """Insert the rows of ``df`` whose key is not in ``target`` yet; existing rows stay unchanged.

    The key check is a left anti join against the target's key columns only
    (a column-pruned scan), so a rerun over the same input inserts nothing.
    ``df`` must hold at most one row per key.
    """
    spark = df.sparkSession
    existing = read_table(spark, target, fmt, schema)
    new_rows = df.join(existing.select(*key), key, "left_anti")
    append(new_rows, target, schema, fmt)
