"""As-of join: each event with the state its key was in at the event's time.

States and events of a key are laid out on one time line, and the state of an
event is the running maximum of the states before it. No pairs are built. The line is
cut into buckets of time, so a hot key is spread over many tasks; a summary with
one row per key and bucket carries the last state on into later buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str, columns: list[str],
    or_first: bool = False, bucket_seconds: int = 3600,
) -> DataFrame:
    """Each event with ``columns`` and ``state_time`` of the last state of its ``key`` at or before ``event_time``.

    States of equal time are ordered by ``columns``; all fields come from one
    state. Events before the first state take that one with ``or_first``, else
    they are left out, as are those whose key is null or has no state. ``states``
    may be in any order and may repeat; repeated events are kept.
    """
    state = F.struct(F.col(state_time), *[F.col(c) for c in columns])
    event = F.struct(*[F.col(c) for c in events.columns])
    line = events.select(F.col(key).alias("_key_"), F.unix_micros(event_time).alias("_at_"), event.alias("_event_"), F.lit(None).alias("_state_")).union(
        states.select(F.col(key), F.unix_micros(state_time), F.lit(None), state)
    ).where("_key_ is not null").withColumn("_bucket_", F.floor(F.col("_at_") / (bucket_seconds * 1_000_000)))

    until = Window.partitionBy("_key_", "_bucket_").orderBy("_at_").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = line.withColumn("_found_", F.max("_state_").over(until)).where("_event_ is not null").drop("_state_")

    whole = Window.partitionBy("_key_")
    earlier = whole.orderBy("_bucket_").rowsBetween(Window.unboundedPreceding, -1)
    before = F.max("_last_").over(earlier)
    if or_first:
        before = F.coalesce(before, F.min("_first_").over(whole))
    summary = line.groupBy("_key_", "_bucket_").agg(F.max("_state_").alias("_last_"), F.min("_state_").alias("_first_"))
    carried = summary.select("_key_", "_bucket_", before.alias("_before_"))
    joined = placed.join(carried, ["_key_", "_bucket_"]).withColumn("_found_", F.coalesce("_found_", "_before_"))
    return joined.where("_found_ is not null").select("_event_.*", *[F.col(f"_found_.{c}").alias(c) for c in (*columns, state_time)])
