"""Landing text files as one row per physical line, numbered within each file.

``spark.read.text`` keeps blank and malformed lines and splits large files
across tasks. Line numbers are recovered without reading a file in one task:
each split gets consecutive row positions inside its task, a per-split
summary (first position and line count -- one row per split) gives every
split the number of lines before it in its file, and a join adds the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """``file_name``, ``line_no`` (1-based within the file) and ``value`` for every line under ``path``."""
    reader = spark.read.format("text")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    raw = reader.load(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split_"),
        F.monotonically_increasing_id().alias("_pos_"),
        "value",
    )
    splits = raw.groupBy("file_name", "_split_").agg(
        F.min("_pos_").alias("_first_"), F.count(F.lit(1)).alias("_lines_")
    )
    earlier = Window.partitionBy("file_name").orderBy("_split_").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "_split_", "_first_", F.coalesce(F.sum("_lines_").over(earlier), F.lit(0)).alias("_before_")
    )
    return raw.join(offsets, ["file_name", "_split_"], "inner").select(
        "file_name",
        (F.col("_pos_") - F.col("_first_") + F.col("_before_") + 1).alias("line_no"),
        "value",
    )
