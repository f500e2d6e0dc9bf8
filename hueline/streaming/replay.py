"""Stream results computed over landed messages with the micro-batch rules.

These give, in one batch job, what the streaming jobs produce over a whole
stream: the same windows, the same late-row drops, the same deduplication
and joins. Use them to backfill the analytics table from landed messages, to
audit a running stream, or to check a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hueline import schemas as S
from hueline.functions.timestamps import floor_seconds
from hueline.operators.as_of import as_of_join
from hueline.operators.enrich import classify_lines, fan_out
from hueline.operators.events import parse_events
from hueline.operators.lookups import user_versions
from hueline.operators.users import USER_ATTRS, project_users, user_status
from hueline.plans.batch import stamp
from hueline.streaming.rules import apply_batch_rules

WINDOWED_COLUMNS = ["window_start", "window_end", "user_id", *USER_ATTRS, "color", "source", "created"]


def on_time(messages: DataFrame, **rules) -> DataFrame:
    """Delivery rows that the stream keeps (window still open when their batch runs)."""
    return apply_batch_rules(messages, **rules).where(~F.col("late"))


def late_rows(messages: DataFrame, **rules) -> DataFrame:
    """Delivery rows dropped as late, with their window start and their batch's watermark."""
    return (
        apply_batch_rules(messages, **rules)
        .where(F.col("late"))
        .select("message_id", "publish_time", "received_at", "window_start", "watermark")
    )


def windowed_rows(kept: DataFrame, users: DataFrame, distinct: bool = False) -> DataFrame:
    """The accepted events among on-time messages, joined to users, with their windows.

    With ``distinct`` an event counts once per window.
    """
    events = parse_events(kept, "value").where(F.col("reason").isNull()).select("window_start", "window_end", *S.EVENT_KEY)
    if distinct:
        events = events.dropDuplicates(["window_start", *S.EVENT_KEY])
    complete = user_status(users).where("complete").drop("complete").withColumnRenamed("id", "_uid_")
    return events.join(complete, events["user_id"] == complete["_uid_"], "inner").select(*WINDOWED_COLUMNS)


def windowed_enrich(messages: DataFrame, users: DataFrame, mode: str = "distinct", **rules) -> DataFrame:
    """Accepted on-time messages joined to users per window.

    ``distinct``: one row per distinct (window, event); ``sql``: one row per
    delivery row; ``sql_fanout``: n rows per delivery row for a user with n
    rows in the window.
    """
    if mode not in ("distinct", "sql", "sql_fanout"):
        raise ValueError(f"unknown mode {mode!r}")
    joined = windowed_rows(on_time(messages, **rules), users, distinct=mode == "distinct")
    return fan_out(joined, ["window_start", "user_id"]).select(*WINDOWED_COLUMNS) if mode == "sql_fanout" else joined


def missed_rows(messages: DataFrame, users: DataFrame, **rules) -> DataFrame:
    """Distinct events per window that arrived only in late messages, which the stream dropped."""
    judged = apply_batch_rules(messages, **rules)
    kept, dropped = (windowed_rows(judged.where(late), users, distinct=True) for late in (~F.col("late"), F.col("late")))
    event = ["window_start", *S.EVENT_KEY]
    return dropped.join(kept.select(*event), event, "left_anti").select(*WINDOWED_COLUMNS)


def stream_job_rows(messages: DataFrame, users: DataFrame, mode: str = "distinct", **rules) -> DataFrame:
    """The analytics-table rows the streaming job appends over the whole stream."""
    tag = S.TAG_STREAM if mode == "distinct" else S.TAG_STREAM_SQL
    return stamp(windowed_enrich(messages, users, mode, **rules), tag)


def window_counts(messages: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Per publish window: on-time delivery rows, valid events among them and distinct users of those."""
    kept = parse_events(on_time(messages, window_seconds=window_seconds), "value")
    valid = F.col("reason").isNull()
    return kept.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(valid).alias("valid_events"),
        F.count_distinct(F.when(valid, F.col("user_id"))).alias("distinct_users"),
    )


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per broker message id: its earliest delivery (later redeliveries dropped, however late)."""
    first = F.min(F.struct("received_at", "publish_time", "event_type", "value")).alias("_f_")
    return messages.groupBy("message_id").agg(first).select(
        "message_id",
        F.col("_f_.publish_time").alias("publish_time"),
        F.col("_f_.received_at").alias("received_at"),
        F.col("_f_.event_type").alias("event_type"),
        F.col("_f_.value").alias("value"),
    )


def rows_by_batch(messages: DataFrame, users: DataFrame, batch_seconds: int = 3600) -> DataFrame:
    """What each micro-batch appends when a trigger holds ``batch_seconds`` of arrivals.

    One row for each distinct event of a window, with the start of the batch that brought it first.
    """
    judged = classify_lines(parse_events(on_time(messages), "value"), users).where(F.col("reason").isNull())
    first = F.min("received_at").alias("received_at")
    rows = judged.groupBy("window_start", *S.EVENT_KEY, *USER_ATTRS).agg(first)
    return rows.select(floor_seconds("received_at", batch_seconds).alias("batch_start"), "window_start", *S.EVENT_KEY, *USER_ATTRS)


def fresh_user_rows(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """The distinct events of each window with their user's attributes as last known when the message arrived.

    Messages that arrive before the first usable reply for their user are left out.
    """
    versions = user_versions(project_users(replies)).select(F.col("id").alias("user_id"), *USER_ATTRS, "valid_from")
    events = parse_events(on_time(messages), "value").where(F.col("reason").isNull()).select("window_start", "received_at", *S.EVENT_KEY)
    # Of an event's messages in a window the first received counts, if its user was known by then.
    known = as_of_join(events.distinct(), versions, "user_id", "received_at", "valid_from", USER_ATTRS)
    record = ["name", "email", "country", "valid_from"]
    first = known.groupBy("window_start", *S.EVENT_KEY).agg(F.min(F.struct("received_at", *record)).alias("_first_"))
    return first.select("window_start", *S.EVENT_KEY, *[F.col(f"_first_.{c}").alias(c) for c in record])
