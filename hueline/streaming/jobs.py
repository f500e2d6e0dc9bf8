"""Structured Streaming jobs: message stream -> windowed enrichment -> analytics table.

Messages (``message_id, publish_time, received_at, event_type, value``) are
enriched per one-second window of publish_time:

- ``distinct``: repeats inside a window collapse, repeats in other windows survive.
- ``sql``: every on-time delivery row.
- ``sql_fanout``: n² rows for a user with n rows in a window.

Late messages are judged minute by minute of arrival, as
:func:`hueline.streaming.rules.apply_batch_rules` states, whether a trigger holds
many minutes or a minute comes in many triggers. So a stream that has fallen behind
drops the same rows as one that keeps up. What later triggers need is kept
beside the checkpoint, replaced by each micro-batch: the largest publish time of
each minute of arrival, and the rows of windows that can still grow.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hueline import schemas as S
from hueline.operators.enrich import classify_lines, fan_out
from hueline.operators.events import parse_events
from hueline.plans.batch import stamp
from hueline.sinks.tables import remove_folder
from hueline.streaming.replay import windowed_rows
from hueline.streaming.rules import DELAY_SECONDS, apply_batch_rules

MINUTE_SCHEMA = "batch_start timestamp, newest bigint, late bigint"
KEPT_MINUTES = 1440  # older minutes are summed up in one row
WINDOW_EVENT = ["window_start", *S.EVENT_KEY]
WINDOW_USER = ["window_start", "user_id"]


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None,
                  schema=S.MESSAGE_SCHEMA) -> DataFrame:
    """The message stream landed in ``path`` (one micro-batch per new file with ``max_files_per_trigger=1``)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def scan_stream(messages: DataFrame) -> DataFrame:
    """Message bodies with publish time, exactly as landed."""
    return messages.select("value", "publish_time")


def add_to_windows(fresh: DataFrame, open_rows: DataFrame, mode: str) -> tuple[DataFrame, DataFrame]:
    """The rows to append for newly arrived ones, and the rows that their windows hold from now on.

    ``open_rows`` are those that earlier triggers left in windows still open.
    """
    if mode == "distinct":
        new = fresh.join(open_rows.select(*WINDOW_EVENT), WINDOW_EVENT, "left_anti").select(*fresh.columns)
        return new, open_rows.union(new)
    if mode == "sql":
        return fresh, fresh.limit(0)
    held = open_rows.union(fresh)
    # Each new row pairs with all rows of its window and user, each earlier one with the new rows.
    pairs = fan_out(fresh, WINDOW_USER, held).unionByName(fan_out(open_rows, WINDOW_USER, fresh))
    return pairs.select(*fresh.columns), held


def add_minutes(before: DataFrame, judged: DataFrame) -> DataFrame:
    """The summary per minute of arrival after another trigger: largest publish time, and rows dropped as late.

    Minutes more than a day before the newest are folded into one row, so the
    summary stops growing. A message that lands later than that counts as of that row's minute.
    """
    arrived = judged.groupBy("batch_start").agg(F.max(F.unix_micros("publish_time")).alias("newest"), F.count_if("late").alias("late"))
    last = F.unix_micros(F.max("batch_start").over(Window.partitionBy()))
    day = F.greatest("batch_start", F.timestamp_micros(last - KEPT_MINUTES * 60_000_000))
    return before.union(arrived).withColumn("batch_start", day).groupBy("batch_start").agg(F.max("newest").alias("newest"), F.sum("late").alias("late"))


@dataclass
class StreamJob:
    """The running query of a streaming job."""

    output: StreamingQuery
    checkpoint: str

    def await_termination(self, timeout: float | None = None) -> None:
        self.output.awaitTermination(timeout)

    def stop(self) -> None:
        self.output.stop()

    def late_rows(self, spark: SparkSession) -> int:
        """Rows dropped as late in all micro-batches so far, restarts included."""
        minutes = spark.read.schema(f"{MINUTE_SCHEMA}, batch_id bigint").parquet(f"{self.checkpoint}/minutes")
        latest = minutes.groupBy("batch_id").agg(F.sum("late").alias("late")).orderBy(F.desc("batch_id")).first()
        return latest.late if latest else 0


def start_stream_job(
    spark: SparkSession,
    subscription: str,
    users: DataFrame,
    output_path: str,
    checkpoint: str,
    mode: str = "distinct",
    quarantine_path: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    stamped: bool = True,
) -> StreamJob:
    """Start the streaming enrichment job.

    ``subscription`` is the landing folder of the message stream. ``checkpoint``
    keeps offsets, the publish times seen and open windows, so a restart with the
    same folder resumes after the last committed micro-batch. Each micro-batch has
    a folder of its own in the output, named by the checkpoint and its number; one
    that is replayed after a failure replaces its own rows. Rejected messages go to
    ``quarantine_path`` with their reason. ``stamped=False`` writes the windows'
    bounds instead of the analytics table's stamps. ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (e.g. ``{"availableNow": True}``).
    """
    if mode not in ("distinct", "sql", "sql_fanout"):
        raise ValueError(f"unknown mode {mode!r}")
    tag = S.TAG_STREAM if mode == "distinct" else S.TAG_STREAM_SQL
    stream_id = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    kept_states: list[str] = []

    def write(rows: DataFrame, path: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{path}/stream=s{stream_id}/batch_id={batch_id}")

    def keep(state: DataFrame, name: str, batch_id: int) -> None:
        path = f"{checkpoint}/{name}/batch_id={batch_id}"
        state.write.mode("overwrite").parquet(path)
        kept_states.append(path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession

        def kept(name: str, schema) -> DataFrame:
            return session.read.schema(schema).parquet(f"{checkpoint}/{name}/batch_id={batch_id - 1}") if batch_id else session.createDataFrame([], schema)

        before = kept("minutes", MINUTE_SCHEMA)
        judged = apply_batch_rules(batch, earlier=before)
        fresh = windowed_rows(judged.where(~F.col("late")), users, distinct=mode == "distinct").persist()
        try:
            rows, held = add_to_windows(fresh, kept("windows", fresh.schema), mode)
            write(stamp(rows, tag) if stamped else rows, output_path, batch_id)
            if quarantine_path is not None:
                rejected = classify_lines(parse_events(batch, "value"), users).where(F.col("reason").isNotNull())
                write(rejected.select("message_id", "publish_time", "received_at", "value", "reason"), quarantine_path, batch_id)
            keep(add_minutes(before, judged), "minutes", batch_id)
            minutes = sorted(session.read.schema(MINUTE_SCHEMA).parquet(kept_states[-1]).select(F.unix_micros("batch_start"), "newest").collect())
            # Further messages may still arrive in the newest minute, which is judged by those before it.
            newest = max((time for _, time in minutes[:-1]), default=None)
            growing = F.lit(newest is None) | (F.unix_micros("window_end") > F.lit(newest) - DELAY_SECONDS * 1_000_000)
            keep(held.where(growing), "windows", batch_id)
        finally:
            fresh.unpersist()
        # A replay needs the state of the micro-batch before; what this query kept earlier can go.
        while len(kept_states) > 4:
            remove_folder(session, kept_states.pop(0))

    messages = read_messages(spark, subscription, fmt, max_files_per_trigger)
    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", f"{checkpoint}/progress")
    if trigger:
        writer = writer.trigger(**trigger)
    return StreamJob(writer.start(), checkpoint)


def start_append_stream(spark: SparkSession, source: str, target: str, checkpoint: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None, fmt: str = "parquet",
                        schema=S.MESSAGE_SCHEMA) -> StreamingQuery:
    """Append every row of a stream unchanged to ``target``, exactly once across restarts."""
    stream = read_messages(spark, source, fmt, max_files_per_trigger, schema)
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(target)


def start_ingest_stream(
    spark: SparkSession,
    source: str,
    users: DataFrame,
    index: str,
    transport_factory,
    rejected_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    judged_path: str | None = None,
) -> StreamingQuery:
    """Judge colour requests as they arrive: index accepted documents, keep rejected requests with reasons.

    Each micro-batch is judged with :func:`hueline.operators.requests.judge_requests`
    against the user snapshot. Accepted documents are bulk-indexed under ids
    derived from the request id, and the batch's rejected requests overwrite
    their own ``batch_id=<n>`` folder, so a micro-batch replayed after a
    failure rewrites the same ids and files. ``judged_path`` keeps every judged
    request, accepted or not, in the same way.
    """
    from hueline.operators.requests import judge_requests
    from hueline.sinks.index import generated_ids, index_documents

    requests = spark.readStream.format(fmt).schema(S.REQUEST_SCHEMA)
    if max_files_per_trigger:
        requests = requests.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = requests.load(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = judge_requests(batch, users).persist()  # colours and times are drawn once
        try:
            if judged_path:
                judged.write.mode("overwrite").parquet(f"{judged_path}/batch_id={batch_id}")
            accepted = judged.where(F.col("reject_reason").isNull()).select(
                generated_ids("request_id", run_id="request").alias("doc_id"), F.col("document")
            )
            index_documents(accepted, index, transport_factory, load=f"batch-{batch_id}")
            rejected = judged.where(F.col("reject_reason").isNotNull()).select(
                "request_id", "received_at", "source", "reject_reason"
            )
            rejected.write.mode("overwrite").parquet(f"{rejected_path}/batch_id={batch_id}")
        finally:
            judged.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
