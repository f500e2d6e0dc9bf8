"""Named queries over a folder of the workload's tables.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that write
(analytics tables, quarantine, index documents) write under a fresh folder in
the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hueline import schemas as S
from hueline.functions import json as J
from hueline.functions.stamps import event_id, processing_time
from hueline.functions.timestamps import format_utc
from hueline.operators import documents as D
from hueline.operators import enrich as E
from hueline.operators import events as V
from hueline.operators import lookups as L
from hueline.operators import reports as R
from hueline.operators import requests as Q
from hueline.operators import users as U
from hueline.operators.skew import join_plan
from hueline.plans import batch as B
from hueline.plans import history as H
from hueline.session import scratch_path
from hueline.sinks import tables as T
from hueline.sources.tables import load, stream_path
from hueline.streaming import jobs as live
from hueline.streaming import replay as W
from hueline.streaming.rules import assign_windows as _assign_windows

EVENT_INDEX = "color"
INGEST_COLUMNS = ["request_id", "source", "user_id", "color", "created", "document", "reject_reason"]


# ---------------------------------------------------------------- inputs

def _lines(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "event_lines")


def _users(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "color_users")


def _events(spark: SparkSession, base: str) -> DataFrame:
    return V.project_events(_lines(spark, base))


def _enriched(spark: SparkSession, base: str) -> DataFrame:
    return E.enrich_distinct(_events(spark, base), _users(spark, base))


# ---------------------------------------------------------------- decoding and projection

def decode_json(spark: SparkSession, base: str) -> DataFrame:
    return V.decode_json(_lines(spark, base))


def normalize_timestamps(spark: SparkSession, base: str) -> DataFrame:
    return V.normalize_timestamps(_lines(spark, base))


def format_timestamps(spark: SparkSession, base: str) -> DataFrame:
    parsed = V.normalize_timestamps(_lines(spark, base)).where(F.col("created").isNotNull())
    return parsed.select("file_name", "line_no", "created", format_utc("created").alias("created_iso"))


def project_events(spark: SparkSession, base: str) -> DataFrame:
    return _events(spark, base)


def lookup_keys(spark: SparkSession, base: str) -> DataFrame:
    return V.lookup_keys(_events(spark, base))


def filter_created_range(spark: SparkSession, base: str) -> DataFrame:
    return V.filter_created_range(_events(spark, base), "2024-03-10 00:00:00.000Z", "2024-03-19 23:59:59.999Z")


def encode_json(spark: SparkSession, base: str) -> DataFrame:
    events = _events(spark, base)
    doc = Q.event_document(F.col("color"), F.col("source"), F.col("user_id"), F.col("created"))
    return events.select("file_name", "line_no", doc.alias("document"))


def stamp_event_id(spark: SparkSession, base: str) -> DataFrame:
    return _events(spark, base).select("file_name", "line_no", event_id().alias("event_id"))


def stamp_processing_time(spark: SparkSession, base: str) -> DataFrame:
    clock = processing_time()
    return _events(spark, base).select(
        "file_name", "line_no", clock.alias("event_timestamp"), clock.alias("event_processed_at")
    )


def validate_event_lines(spark: SparkSession, base: str) -> DataFrame:
    classified = B.classified_lines(_lines(spark, base), _users(spark, base))
    return B.quarantined(classified, ["file_name", "line_no"], "value")


def scan_lines(spark: SparkSession, base: str) -> DataFrame:
    return _lines(spark, base).select("value")


# ---------------------------------------------------------------- deduplication and joins

def distinct_events(spark: SparkSession, base: str) -> DataFrame:
    return E.distinct_events(_events(spark, base))


def enrich_distinct(spark: SparkSession, base: str) -> DataFrame:
    return _enriched(spark, base)


def enrich_sql(spark: SparkSession, base: str) -> DataFrame:
    return E.enrich_sql(_events(spark, base), _users(spark, base))


def enrich_sql_fanout(spark: SparkSession, base: str) -> DataFrame:
    return E.enrich_sql_fanout(_events(spark, base), _users(spark, base))


def cogroup_by_user(spark: SparkSession, base: str) -> DataFrame:
    return E.cogroup_by_user(_events(spark, base), _users(spark, base))


def flatten_groups(spark: SparkSession, base: str) -> DataFrame:
    return E.flatten_groups(E.cogroup_by_user(_events(spark, base), _users(spark, base), block_rows=10_000))


def build_output(spark: SparkSession, base: str) -> DataFrame:
    return B.stamp(_enriched(spark, base), S.TAG_BATCH_FILE)


def one_user_per_key(spark: SparkSession, base: str) -> DataFrame:
    return U.one_user_per_key(U.project_users(load(spark, base, "user_lookups")))


def user_by_id(spark: SparkSession, base: str) -> DataFrame:
    return U.user_by_id(_users(spark, base), _events(spark, base))


def users_without_events(spark: SparkSession, base: str) -> DataFrame:
    return U.users_without_events(_users(spark, base), _events(spark, base))


def unknown_user_events(spark: SparkSession, base: str) -> DataFrame:
    return R.unknown_user_events(_events(spark, base), _users(spark, base))


def validate_users(spark: SparkSession, base: str) -> DataFrame:
    return U.validate_users(_users(spark, base))


def scan_users(spark: SparkSession, base: str) -> DataFrame:
    return _users(spark, base).select("id", "name", "create_date", "email", "country")


# ---------------------------------------------------------------- reports

def reject_report(spark: SparkSession, base: str) -> DataFrame:
    return R.reject_report(B.classified_lines(_lines(spark, base), _users(spark, base)))


def quarantine_report_by_file(spark: SparkSession, base: str) -> DataFrame:
    return R.rejects_by_file(B.classified_lines(_lines(spark, base), _users(spark, base)))


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    return R.user_sessions(_enriched(spark, base))


def user_retention(spark: SparkSession, base: str) -> DataFrame:
    return R.user_retention(_enriched(spark, base))


def duplicate_event_report(spark: SparkSession, base: str) -> DataFrame:
    return R.duplicate_event_report(V.parse_events(_lines(spark, base)))


def key_skew_report(spark: SparkSession, base: str) -> DataFrame:
    return R.key_skew_report(_events(spark, base))


def hot_key_join_plan(spark: SparkSession, base: str) -> DataFrame:
    lines = E.accepted_events(_lines(spark, base), _users(spark, base))
    return join_plan(lines.select("file_name", "line_no", "user_id"), "user_id")


def approx_distinct_users_by_color(spark: SparkSession, base: str) -> DataFrame:
    return R.approx_distinct_users_by_color(_events(spark, base))


def color_by_country(spark: SparkSession, base: str) -> DataFrame:
    return R.color_by_country(_enriched(spark, base))


def daily_color_counts(spark: SparkSession, base: str) -> DataFrame:
    return R.daily_color_counts(_enriched(spark, base))


def top_active_users(spark: SparkSession, base: str) -> DataFrame:
    return R.top_active_users(_enriched(spark, base))


def approx_delivery_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return R.approx_latency_quantiles(load(spark, base, "event_messages"))


def lookup_error_report(spark: SparkSession, base: str) -> DataFrame:
    return R.lookup_error_report(load(spark, base, "user_lookups"))


def request_outcomes_daily(spark: SparkSession, base: str) -> DataFrame:
    return R.request_outcomes_daily(Q.judge_requests(load(spark, base, "color_requests"), _users(spark, base)))


# ---------------------------------------------------------------- the lookup service

def project_users(spark: SparkSession, base: str) -> DataFrame:
    return U.project_users(load(spark, base, "user_lookups"))


def lookup_users(spark: SparkSession, base: str) -> DataFrame:
    return L.lookup_users(V.lookup_keys(_events(spark, base)), load(spark, base, "user_lookups"))


def lookup_with_retries(spark: SparkSession, base: str) -> DataFrame:
    return L.lookup_with_retries(load(spark, base, "user_lookups"))


def user_versions(spark: SparkSession, base: str) -> DataFrame:
    return L.user_versions(U.project_users(load(spark, base, "user_lookups")))


def user_dimension_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The user table after the latest good replies, written as a new table."""
    return B.refresh_users(_users(spark, base), load(spark, base, "user_lookups"), scratch_path(spark, "users"))


# ---------------------------------------------------------------- ingest requests

def validate_requests(spark: SparkSession, base: str) -> DataFrame:
    return Q.validate_requests(load(spark, base, "color_requests"))


def known_user_requests(spark: SparkSession, base: str) -> DataFrame:
    return Q.known_user_requests(load(spark, base, "color_requests"), _users(spark, base))


def unknown_user_requests(spark: SparkSession, base: str) -> DataFrame:
    return Q.unknown_user_requests(load(spark, base, "color_requests"), _users(spark, base))


def assign_color(spark: SparkSession, base: str) -> DataFrame:
    judged = Q.judge_requests(load(spark, base, "color_requests"), _users(spark, base))
    return judged.where(F.col("reject_reason").isNull()).select("request_id", "color")


# ---------------------------------------------------------------- the search index

def _index(spark: SparkSession, base: str) -> DataFrame:
    return D.index_documents(load(spark, base, "indexed_events"), EVENT_INDEX)


def scan_index(spark: SparkSession, base: str) -> DataFrame:
    return _index(spark, base).select("body")


def index_query(spark: SparkSession, base: str) -> DataFrame:
    return _index(spark, base)


def index_select_fields(spark: SparkSession, base: str) -> DataFrame:
    return D.select_fields(_index(spark, base))


def conform_documents(spark: SparkSession, base: str) -> DataFrame:
    return D.conform_documents(load(spark, base, "indexed_events"))


def index_duplicate_docs(spark: SparkSession, base: str) -> DataFrame:
    return D.index_duplicate_docs(load(spark, base, "indexed_events"))


def reconcile_file_index(spark: SparkSession, base: str) -> DataFrame:
    file_side = E.distinct_events(_events(spark, base))
    index_side = E.distinct_events(D.index_events(_index(spark, base)))
    return D.reconcile(file_side, index_side)


# ---------------------------------------------------------------- streams

def _messages(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "event_messages")


def scan_stream(spark: SparkSession, base: str) -> DataFrame:
    """Message bodies as a stream delivers them, landed in a new table."""
    target = scratch_path(spark, "stream-scan")
    bodies = live.scan_stream(live.read_messages(spark, stream_path(base, "event_messages")))
    writer = bodies.writeStream.format("parquet").option("checkpointLocation", scratch_path(spark, "stream-scan-state"))
    writer.trigger(availableNow=True).start(target).awaitTermination()
    return spark.read.schema(bodies.schema).parquet(target)


def assign_windows(spark: SparkSession, base: str) -> DataFrame:
    return _assign_windows(_messages(spark, base))


def stream_late_data(spark: SparkSession, base: str) -> DataFrame:
    return W.late_rows(_messages(spark, base))


def stream_redelivery_dedupe(spark: SparkSession, base: str) -> DataFrame:
    return W.first_deliveries(_messages(spark, base))


def stream_window_counts(spark: SparkSession, base: str) -> DataFrame:
    return W.window_counts(_messages(spark, base), window_seconds=60)


def _run_stream(spark: SparkSession, base: str, mode: str, stamped: bool) -> str:
    """Run the stream job over all landed messages into a new table; return the table's path."""
    output, rejected, state = (scratch_path(spark, f"stream-{mode}-{part}") for part in ("output", "rejected", "state"))
    live.start_stream_job(
        spark, stream_path(base, "event_messages"), _users(spark, base), output, state, mode,
        quarantine_path=rejected if stamped else None, trigger={"availableNow": True}, stamped=stamped,
    ).await_termination()
    return output


def _streamed(spark: SparkSession, base: str, mode: str, stamped: bool) -> DataFrame:
    return spark.read.parquet(_run_stream(spark, base, mode, stamped)).drop("stream", "batch_id")


def stream_enrich_distinct(spark: SparkSession, base: str) -> DataFrame:
    return _streamed(spark, base, "distinct", stamped=False)


def stream_enrich_sql(spark: SparkSession, base: str) -> DataFrame:
    return _streamed(spark, base, "sql", stamped=False)


def stream_enrich_sql_fanout(spark: SparkSession, base: str) -> DataFrame:
    return _streamed(spark, base, "sql_fanout", stamped=False)


def stream_enrich_distinct_live(spark: SparkSession, base: str) -> DataFrame:
    """What a query with Spark's own watermark keeps: lateness by the watermark of the minute before."""
    return W.windowed_enrich(_messages(spark, base), _users(spark, base), "distinct", late_watermark="previous")


def stream_micro_batch_table(spark: SparkSession, base: str) -> DataFrame:
    """What hourly micro-batches of both message topics, read as one stream, append."""
    messages = _messages(spark, base).unionByName(load(spark, base, "hourly_messages"))
    return W.rows_by_batch(messages, _users(spark, base))


def job_stream_fresh_users(spark: SparkSession, base: str) -> DataFrame:
    """The stream's events with their users as the lookup service knew them on arrival."""
    return W.fresh_user_rows(_messages(spark, base), load(spark, base, "user_lookups"))


# ---------------------------------------------------------------- batch jobs that write

def _run_into_scratch(spark: SparkSession, name: str, run) -> DataFrame:
    """Run ``run(output, quarantine)`` against fresh tables under the shared folder; return the output table."""
    output = scratch_path(spark, f"{name}-output")
    quarantine = scratch_path(spark, f"{name}-quarantine")
    run(output, quarantine)
    return T.read_table(spark, output, schema=S.OUTPUT_SCHEMA)


def job_batch_file(spark: SparkSession, base: str) -> DataFrame:
    return _run_into_scratch(
        spark, "batch-file", lambda out, q: B.run_file_job(_lines(spark, base), _users(spark, base), out, q)
    )


def job_batch_file_strict(spark: SparkSession, base: str) -> DataFrame:
    """The file job under the fail policy: on any rejected line nothing is written and no rows come back."""
    def run(out, q):
        try:
            B.run_file_job(_lines(spark, base), _users(spark, base), out, None, on_error="fail")
        except B.RejectedInputError:
            pass
    return _run_into_scratch(spark, "batch-file-strict", run)


def job_batch_sql(spark: SparkSession, base: str) -> DataFrame:
    return _run_into_scratch(
        spark, "batch-sql", lambda out, q: B.run_sql_job(_lines(spark, base), _users(spark, base), out, q)
    )


def job_batch_sql_fanout(spark: SparkSession, base: str) -> DataFrame:
    return _run_into_scratch(
        spark, "batch-sql-fanout",
        lambda out, q: B.run_sql_job(_lines(spark, base), _users(spark, base), out, q, fanout=True),
    )


def job_batch_index(spark: SparkSession, base: str) -> DataFrame:
    return _run_into_scratch(
        spark, "batch-index", lambda out, q: B.run_index_job(_index(spark, base), _users(spark, base), out, q)
    )


def job_batch_file_lookup(spark: SparkSession, base: str) -> DataFrame:
    """The file job with users taken from the lookup service's replies, one reply per distinct user id."""
    lines = _lines(spark, base)
    # One chosen reply per user id; the job's join keeps the ids its events carry.
    users = L.chosen_user_replies(load(spark, base, "user_lookups")).select(F.col("user_id").alias("id"), *U.USER_ATTRS)
    return _run_into_scratch(spark, "batch-file-lookup", lambda out, q: B.run_file_job(lines, users, out, q))


def job_quarantine_replay(spark: SparkSession, base: str) -> DataFrame:
    """The file job, then its quarantine judged again with users refreshed from the lookup service."""
    output, quarantine, remaining, rows = (scratch_path(spark, f"replay-{part}") for part in ("output", "quarantine", "remaining", "rows"))
    B.run_file_job(_lines(spark, base), _users(spark, base), output, quarantine)
    rejected = T.read_table(spark, quarantine, schema=B.QUARANTINE_SCHEMA)
    return B.replay_quarantine(rejected, user_dimension_upsert(spark, base), output, remaining, rows)


def job_enrich_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Events with their users' attributes as they were when the event was created."""
    output, quarantine = scratch_path(spark, "as-of-output"), scratch_path(spark, "as-of-quarantine")
    return H.run_as_of_job(_lines(spark, base), load(spark, base, "user_lookups"), output, quarantine)


def job_event_history(spark: SparkSession, base: str) -> DataFrame:
    """Landing files, search index and message stream merged into one history, each event once."""
    output, quarantine = scratch_path(spark, "history"), scratch_path(spark, "history-quarantine")
    return H.run_history_job(_lines(spark, base), _index(spark, base), _messages(spark, base), _users(spark, base), output, quarantine)


def job_reindex(spark: SparkSession, base: str) -> DataFrame:
    """One clean index from the live index and its archives."""
    return H.run_reindex_job(load(spark, base, "indexed_events"), EVENT_INDEX, _folder_index(spark, "reindex"), scratch_path(spark, "reindex-quarantine"))


def job_incremental_load(spark: SparkSession, base: str) -> DataFrame:
    """Each landing folder loaded in a run of its own into one table, no event twice."""
    output, folders, quarantine = (scratch_path(spark, f"incremental-{part}") for part in ("output", "folders", "quarantine"))
    H.run_incremental_load(_lines(spark, base), _users(spark, base), output, folders, quarantine)
    return spark.read.parquet(output).select("load_folder", *S.EVENT_KEY, *U.USER_ATTRS)


def job_restate_output(spark: SparkSession, base: str) -> DataFrame:
    """The file job's rows corrected after the user table was refreshed from lookup replies."""
    restated, incomplete = scratch_path(spark, "restated"), scratch_path(spark, "restated-incomplete")
    corrected = H.restate_users(job_batch_file(spark, base), user_dimension_upsert(spark, base), restated, incomplete)
    return corrected.select(*S.EVENT_KEY, *U.USER_ATTRS)


def sink_append(spark: SparkSession, base: str) -> DataFrame:
    """The SQL job's rows appended twice to one new table (a rerun appends again)."""
    output = scratch_path(spark, "sink-append")
    for _ in range(2):
        B.run_sql_job(_lines(spark, base), _users(spark, base), output)
    return T.read_table(spark, output, schema=S.OUTPUT_SCHEMA)


def merge_enriched_output(spark: SparkSession, base: str) -> DataFrame:
    """The file job merged twice by natural key into one new table: the rerun inserts nothing."""
    output = scratch_path(spark, "merge-output")
    for _ in range(2):
        B.run_enrichment(
            _lines(spark, base), _users(spark, base), output, S.TAG_BATCH_FILE, merge_key=S.EVENT_KEY
        )
    return T.read_table(spark, output, schema=S.OUTPUT_SCHEMA)


def job_ingest(spark: SparkSession, base: str) -> DataFrame:
    """All requests with their verdict; accepted documents are written to an index export."""
    from hueline.sinks.index import generated_ids, index_documents

    judged = Q.judge_requests(load(spark, base, "color_requests"), _users(spark, base)).select(*INGEST_COLUMNS)
    path = scratch_path(spark, "ingest")  # colours and times are drawn once, for the index and the answer
    judged.write.parquet(path)
    judged = spark.read.schema(judged.schema).parquet(path)
    transport = _folder_index(spark, "ingest-index")
    transport.recreate(EVENT_INDEX, S.INDEX_MAPPING)
    accepted = judged.where(F.col("reject_reason").isNull()).select(generated_ids("request_id").alias("doc_id"), "document")
    index_documents(accepted, EVENT_INDEX, lambda: transport)
    return judged


# ---------------------------------------------------------------- stream jobs over the whole stream

def job_stream(spark: SparkSession, base: str) -> DataFrame:
    return _streamed(spark, base, "distinct", stamped=True)


def job_stream_sql(spark: SparkSession, base: str) -> DataFrame:
    return _streamed(spark, base, "sql", stamped=True)


def job_stream_sql_fanout(spark: SparkSession, base: str) -> DataFrame:
    return _streamed(spark, base, "sql_fanout", stamped=True)


def job_stream_restart(spark: SparkSession, base: str) -> DataFrame:
    """The stream job stopped twice while messages arrive, and started again from its checkpoint."""
    messages, minute = _messages(spark, base), F.floor(F.unix_micros("received_at") / 60_000_000)
    landing, output, state = (scratch_path(spark, f"stream-restart-{part}") for part in ("landing", "output", "state"))
    first, last = messages.agg(F.min(minute), F.max(minute)).first()
    third = ((last or 0) - (first or 0)) // 3 + 1
    for part in range(3):
        arrived = messages.where(F.floor((minute - F.lit(first)) / third) == part)
        arrived.write.mode("append").parquet(landing)
        live.start_stream_job(spark, landing, _users(spark, base), output, state, trigger={"availableNow": True}).await_termination()
    return spark.read.parquet(output).drop("stream", "batch_id")


def job_stream_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Append to the stream job's table the events that it dropped as late; return those."""
    added = f"{_run_stream(spark, base, 'distinct', stamped=True)}/stream=backfill/batch_id=0"
    B.stamp(W.missed_rows(_messages(spark, base), _users(spark, base)), S.TAG_STREAM).write.parquet(added)
    return spark.read.parquet(added)


def sink_stream_append(spark: SparkSession, base: str) -> DataFrame:
    """The message stream appended to a new table; started again from its checkpoint, it adds nothing twice."""
    target, state = scratch_path(spark, "stream-append"), scratch_path(spark, "stream-append-state")
    for _ in range(2):
        live.start_append_stream(spark, stream_path(base, "event_messages"), target, state, {"availableNow": True}).awaitTermination()
    return spark.read.schema(S.MESSAGE_SCHEMA).parquet(target)


def job_ingest_stream(spark: SparkSession, base: str) -> DataFrame:
    """Requests judged as they arrive: accepted documents go to an index export, and all verdicts come back."""
    transport = _folder_index(spark, "ingest-stream-index")
    transport.recreate(EVENT_INDEX, S.INDEX_MAPPING)
    judged, rejected, state = (scratch_path(spark, f"ingest-stream-{part}") for part in ("judged", "rejected", "state"))
    query = live.start_ingest_stream(
        spark, stream_path(base, "color_requests"), _users(spark, base), EVENT_INDEX, lambda: transport, rejected, state,
        trigger={"availableNow": True}, judged_path=judged,
    )
    query.awaitTermination()
    return spark.read.parquet(judged).select(*INGEST_COLUMNS)


# ---------------------------------------------------------------- the index, written

def _folder_index(spark: SparkSession, name: str):
    from hueline.sinks.index import FolderIndexTransport

    transport = FolderIndexTransport(scratch_path(spark, name))
    return transport


def job_bulk_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the landing lines into a freshly created index export; return what the index holds, by line."""
    from hueline.plans.index_jobs import run_bulk_load
    from hueline.sinks.index import read_folder_index

    transport = _folder_index(spark, "bulk-load")
    report = run_bulk_load(_lines(spark, base), EVENT_INDEX, transport, lambda: transport)
    stored = read_folder_index(spark, transport, EVENT_INDEX)
    return stored.join(report.documents.select("doc_id", "file_name", "line_no"), "doc_id", "inner").select(
        "doc_id", "file_name", "line_no", "document"
    )


def load_counts(spark: SparkSession, base: str) -> DataFrame:
    from hueline.plans.index_jobs import loadable_lines

    return R.load_counts(loadable_lines(_lines(spark, base)))


def sink_index(spark: SparkSession, base: str) -> DataFrame:
    """Encoded events bulk-indexed under generated ids; returns the index's contents."""
    from hueline.sinks.index import generated_ids, index_documents, read_folder_index

    transport = _folder_index(spark, "sink-index")
    transport.recreate(EVENT_INDEX, S.INDEX_MAPPING)
    docs = encode_json(spark, base).select(generated_ids("file_name", "line_no").alias("doc_id"), "document")
    index_documents(docs, EVENT_INDEX, lambda: transport)
    return read_folder_index(spark, transport, EVENT_INDEX)
