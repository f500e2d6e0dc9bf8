"""Data-quality and analytics reports over events, users, replies and requests.

All are grouped aggregates that Spark computes partially before the shuffle,
so a hot user or colour adds one partial row per map task. Shares use a
scalar subquery for the total (a separate one-row job), never a cross join or
a global window over a large input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hueline.functions.timestamps import floor_seconds, utc_date


def reject_report(classified: DataFrame) -> DataFrame:
    """Lines per outcome ('accepted' or the rejection reason) and their share of all lines."""
    outcome = F.coalesce(F.col("reason"), F.lit("accepted"))
    counts = classified.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("lines"))
    # At most eight outcome rows: a global window over them is free.
    total = F.sum("lines").over(Window.partitionBy())
    return counts.select("outcome", "lines", (F.col("lines") / total).cast("double").alias("share"))


def duplicate_event_report(parsed: DataFrame) -> DataFrame:
    """Events carried by two or more valid lines: copies, distinct created spellings and files."""
    ok = parsed.where(F.col("reason").isNull())
    return (
        ok.groupBy("user_id", "color", "source", "created")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("created_text").alias("spellings"),
            F.count_distinct("file_name").alias("files"),
        )
        .where(F.col("copies") >= 2)
    )


def key_skew_report(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """User ids holding at least ``min_share`` of all event lines, with lines and share.

    The total is a scalar subquery: Spark runs it as its own one-row job and
    uses the value as a constant in the filter.
    """
    total = events.select(F.count(F.lit(1))).scalar()
    per_user = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("lines"))
    return per_user.where(F.col("lines") >= F.lit(min_share) * total).select(
        "user_id", "lines", (F.col("lines") / total).cast("double").alias("share")
    )


def approx_distinct_users_by_color(events: DataFrame, precision: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct users per colour, from sketches of 2**precision registers.

    The sketch lists small sets as they are, so colours with few users are counted exactly.
    """
    sketch = F.hll_sketch_agg("user_id", precision)
    return events.groupBy("color").agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_users"))


def color_by_country(enriched: DataFrame) -> DataFrame:
    """Distinct events and distinct users per (country, colour), grouped exactly as stored."""
    return enriched.groupBy("country", "color").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def daily_color_counts(enriched: DataFrame) -> DataFrame:
    """Distinct events per UTC day of ``created``, colour and source."""
    return enriched.groupBy(utc_date("created").alias("day"), "color", "source").agg(
        F.count(F.lit(1)).alias("events")
    )


def top_active_users(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most distinct events (ties: smaller user_id), ranked 1..k."""
    per_user = enriched.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"), F.min("name").alias("name"))
    top = per_user.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    # ``top`` holds at most k rows, so ranking it in one partition is free.
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "user_id", "name", "events")


def approx_latency_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50/p95/p99 of delivery latency (received_at - publish_time, seconds) per UTC publish hour."""
    latency = (F.unix_micros("received_at") - F.unix_micros("publish_time")) / F.lit(1_000_000.0)
    q = F.percentile_approx(latency, [0.5, 0.95, 0.99], accuracy)
    return (
        messages.groupBy(floor_seconds("publish_time", 3600).alias("hour"))
        .agg(q.alias("_q_"))
        .select("hour", F.col("_q_")[0].alias("p50"), F.col("_q_")[1].alias("p95"), F.col("_q_")[2].alias("p99"))
    )


def lookup_error_report(replies: DataFrame) -> DataFrame:
    """Calls, distinct keys and empty replies per UTC day of fetched_at and status."""
    return replies.groupBy(utc_date("fetched_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("lookup_key").alias("distinct_keys"),
        F.count_if(F.col("body") == "").alias("empty_bodies"),
    )


def request_outcomes_daily(judged: DataFrame) -> DataFrame:
    """Requests per UTC day of arrival and outcome ('accepted' or the rejection reason)."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    return judged.groupBy(utc_date("received_at").alias("day"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def unknown_user_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Valid event lines whose user id matches no stored user (left anti join)."""
    ids = users.select(F.col("id").alias("_uid_"))
    return events.join(ids, events["user_id"] == ids["_uid_"], "left_anti").select("file_name", "line_no", "user_id")


def load_counts(lines: DataFrame, ok_col: str = "ok") -> DataFrame:
    """One row: lines that loaded and lines that failed."""
    return lines.agg(
        F.count_if(F.col(ok_col)).cast("bigint").alias("loaded"),
        F.count_if(~F.col(ok_col)).cast("bigint").alias("failed"),
    )


def rejects_by_file(classified: DataFrame) -> DataFrame:
    """Per file and reason: the rejected lines and their share of all lines of the file."""
    counts = classified.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))
    whole = F.sum("lines").over(Window.partitionBy("file_name"))
    return counts.withColumn("share", F.col("lines") / whole).where(F.col("reason").isNotNull())


def user_sessions(enriched: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Split each user's events into sessions that lie ``gap_seconds`` or more apart.

    Events of one aligned slice of that length always share a session. So events
    are first added up per slice, and only slices are put in order: a user has
    no more of them than the time span holds, whatever the number of events.
    """
    slice_of = F.floor(F.unix_micros("created") / F.lit(gap_seconds * 1_000_000)).alias("slice")
    parts = enriched.groupBy("user_id", slice_of, "color").agg(
        F.min("created").alias("first"), F.max("created").alias("last"), F.count(F.lit(1)).alias("n")
    )
    slices = parts.groupBy("user_id", "slice").agg(F.min("first").alias("from"), F.max("last").alias("to"))
    by_time = Window.partitionBy("user_id").orderBy("slice")
    gap = F.unix_micros("from") - F.unix_micros(F.lag("to").over(by_time))
    begins = F.when(gap.isNull() | (gap >= gap_seconds * 1_000_000), F.col("from"))
    starts = slices.withColumn("begins", begins).select("user_id", "slice", F.max("begins").over(by_time).alias("session_start"))
    return parts.join(starts, ["user_id", "slice"]).groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("events"), F.count_distinct("color").alias("colors")
    )


def user_retention(enriched: DataFrame) -> DataFrame:
    """Of the users first active on a UTC day, how many are active again after each number of days."""
    days = enriched.select("user_id", F.to_date("created").alias("day")).distinct()
    first = days.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    active = days.join(first, "user_id").groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number")).agg(F.count(F.lit(1)).alias("active_users"))
    sizes = first.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_users"))
    return active.join(sizes, "cohort_day").select(
        "cohort_day", "day_number", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("share")
    )
