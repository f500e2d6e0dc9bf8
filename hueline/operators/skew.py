"""Splitting the rows of hot keys over several tasks.

A frequent-items sketch, one small row whatever the size of the table, tells
which keys hold much of the work. Only those are split, each into parts in
proportion to its work; all other keys stay whole, so the other side of a join
is repeated for a few keys instead of for all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_REPORTED, KEYS_TRACKED = 1024, 65_536


def parts_of_key(rows: DataFrame, keys: list[str], parts: int, power: int = 1) -> Column:
    """Number of parts for each row's key: ``parts`` times its share of the work of the largest keys, rounded up.

    A key with n rows is n ** ``power`` of work: 1 for a plain join, 2 where each row is
    repeated per row of its key. Fewer than ``parts`` keys can get more than one part. The
    sketch's estimates only decide how rows are dealt, never which rows there are.
    """
    key = F.xxhash64(*keys)
    found = rows.select(key.alias("key")).agg(F.expr(f"approx_top_k(key, {KEYS_REPORTED}, {KEYS_TRACKED})").alias("found"))
    work = lambda item: F.pow(item["count"].cast("double"), F.lit(power))
    total = F.aggregate("found", F.lit(0.0), lambda sum_, item: sum_ + work(item))
    split = F.transform("found", lambda item: F.struct(item["item"], F.ceil(parts * work(item) / F.col("total")).cast("int")))
    hot = found.withColumn("total", total).select(F.map_from_entries(F.filter(split, lambda pair: pair["col2"] > 1)))
    return F.coalesce(F.element_at(hot.scalar(), key), F.lit(1))


def split_rows(rows: DataFrame, parts: Column) -> DataFrame:
    """Add ``_part_``: the part, from 0, of its key that each row belongs to."""
    return rows.withColumn("_part_", F.pmod(F.xxhash64(*rows.columns), parts).cast("int"))


def every_part(per_key: DataFrame, parts: Column) -> DataFrame:
    """Repeat each key's row once per part, as ``_part_``: the other side of :func:`split_rows`."""
    return per_key.withColumn("_part_", F.explode(F.sequence(F.lit(0), parts - 1)))


def join_plan(rows: DataFrame, key: str, parts: int = 64) -> DataFrame:
    """Per key: its rows, which meet in one task of a plain join, and the same once hot keys are split.

    Returns the key, ``rows``, ``share`` of all rows, ``parts`` and ``largest_part`` (rows of the
    key that still meet in one task). Rows without a key join nothing and are left out. Rows
    must differ, for instance by file and line, to be dealt evenly.
    """
    keyed = rows.where(F.col(key).isNotNull())
    split = split_rows(keyed, parts_of_key(keyed, [key], parts))
    sizes = split.groupBy(key, "_part_").agg(F.count(F.lit(1)).alias("n"))
    per_key = sizes.groupBy(key).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("parts"), F.max("n").alias("largest_part"))
    total = keyed.select(F.count(F.lit(1))).scalar()
    return per_key.select(key, "rows", (F.col("rows") / total).alias("share"), "parts", "largest_part")
