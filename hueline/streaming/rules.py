"""The micro-batch rules of the streaming jobs, applied to landed messages in batch.

The streaming jobs read the message stream in micro-batches and drop a
message as late when its window has closed: each batch's watermark is the
largest publish_time seen in all earlier batches minus a delay, and a
message whose window ends at or before that watermark is dropped. (Spark's own
``withWatermark`` judges lateness by the watermark of the batch before.)

For backfills, audits and reconciliation the same rule is needed over
messages already landed, where each micro-batch is a fixed slice of arrival
time (e.g. one minute of ``received_at``). :func:`apply_batch_rules` derives
every message's batch, window, watermark and lateness with ordinary
aggregates and joins:

1. ``groupBy(batch)`` -> the largest publish_time per batch (partially
   aggregated; one row per batch).
2. A running maximum over earlier batches (a window over the per-batch
   summary, whose size is the number of batches in the time span -- 1,440 a
   day for one-minute batches -- not the number of messages).
3. A join of each message to its batch's watermark.

Every job in :mod:`hueline.streaming.replay` builds on it, and the tests
check it against the live streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hueline.functions.timestamps import floor_seconds

BATCH_SECONDS = 60
DELAY_SECONDS = 2
WINDOW_SECONDS = 1


def apply_batch_rules(
    messages: DataFrame,
    batch_seconds: int = BATCH_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
    window_seconds: int = WINDOW_SECONDS,
    arrival_col: str = "received_at",
    event_time_col: str = "publish_time",
    late_watermark: str = "current",
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add batch_start, window_start, window_end, watermark (null in the first batch) and late.

    ``late_watermark="current"`` judges lateness by the batch's own watermark
    (the rule the jobs promise). ``"previous"`` judges it by the watermark of
    the slice of arrival time before, which is what Spark's stateful operators
    do since Spark 3.4 so that chained operators agree; a slice without messages
    counts. ``earlier`` summarises slices judged before, which may reach into the
    first of these: ``batch_start`` and ``newest``, the largest event time in epoch microseconds.
    """
    if late_watermark not in ("current", "previous"):
        raise ValueError("late_watermark must be 'current' or 'previous'")
    keyed = messages.withColumn("batch_start", floor_seconds(arrival_col, batch_seconds))
    per_batch = keyed.groupBy("batch_start").agg(F.max(F.unix_micros(event_time_col)).alias("_max_"))
    if earlier is not None:
        per_batch = per_batch.union(earlier.select("batch_start", "newest")).groupBy("batch_start").agg(F.max("_max_").alias("_max_"))
    skipped = (1 if late_watermark == "current" else 2) * batch_seconds * 1_000_000
    before = Window.orderBy(F.unix_micros("batch_start")).rangeBetween(Window.unboundedPreceding, -skipped)
    newest = F.max("_max_").over(before)
    marks = per_batch.select("batch_start", F.timestamp_micros(newest - delay_seconds * 1_000_000).alias("watermark"))
    window_start = floor_seconds(event_time_col, window_seconds)
    window_end = F.timestamp_micros(F.unix_micros(window_start) + F.lit(window_seconds * 1_000_000))
    return (
        keyed.join(marks, "batch_start", "inner")
        .withColumn("window_start", window_start)
        .withColumn("window_end", window_end)
        .withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)))
    )


def assign_windows(messages: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Each message's epoch-aligned, half-open tumbling window on publish_time (no lateness)."""
    start = floor_seconds("publish_time", window_seconds)
    end = F.timestamp_micros(F.unix_micros(start) + F.lit(window_seconds * 1_000_000))
    return messages.select("message_id", "publish_time", start.alias("window_start"), end.alias("window_end"))
