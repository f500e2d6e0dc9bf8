"""End-to-end batch jobs: landing files or index documents -> analytics table.

Each job reads and parses its input once. Every record is judged and written
to a table with its outcome; the quarantine takes the rejected records
from it, the output the accepted events (deduplicated or not, and stamped).
Where nothing but one pass over the accepted events is needed, they go to the output directly.
So a source that is slow or counts its calls, such as a search index, is read
once, and nothing larger than a partial aggregate ever crosses to the driver.

Error policies: ``"quarantine"`` writes rejected lines aside and carries on;
``"fail"`` stops before writing anything when any line would be rejected,
naming the first offending file and line it finds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hueline import schemas as S
from hueline.functions.stamps import event_id, processing_time
from hueline.operators.enrich import classify_lines, fan_out
from hueline.operators.events import lookup_keys, parse_events, project_events
from hueline.operators.lookups import chosen_user_replies, user_dimension_upsert
from hueline.operators.remote import fetch_new_replies
from hueline.operators.users import USER_ATTRS
from hueline.session import scratch_path
from hueline.sinks import tables
from hueline.sources.index import read_index
from hueline.sources.lines import read_lines
from hueline.sources.tables import deal

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("value", T.StringType(), True),
        T.StructField("reason", T.StringType(), False),
    ]
)

# Ways to turn accepted lines into output rows.
MODE_DISTINCT = "distinct"      # one row per distinct event (cogroup jobs)
MODE_SQL = "sql"                # one row per accepted line (SQL join, bag semantics)
MODE_SQL_FANOUT = "sql_fanout"  # n rows per line for a user with n lines (the SQL join as wired)


class RejectedInputError(RuntimeError):
    """Raised under the ``fail`` policy when an input line would be rejected."""


@dataclass
class JobReport:
    output_rows: int
    quarantined_rows: int


def stamp(enriched: DataFrame, tag: str, id_col=None, clock=None) -> DataFrame:
    """Lay out enriched events in the analytics table's eleven columns with the job tag.

    ``event_timestamp`` and ``event_processed_at`` come from one clock reading.
    """
    clock = processing_time() if clock is None else clock
    return enriched.select(
        (event_id() if id_col is None else id_col).alias("event_id"),
        clock.alias("event_timestamp"),
        clock.alias("event_processed_at"),
        F.lit(tag).alias("event_source"),
        *USER_ATTRS,
        "color",
        "source",
        "created",
        F.col("user_id").cast("bigint").alias("user_id"),
    )


def classified_lines(lines: DataFrame, users: DataFrame, text_col: str = "value", index_rules: bool = False) -> DataFrame:
    """Every input line with its final ``reason`` (null when accepted) and, if accepted, its user's attributes."""
    return classify_lines(parse_events(lines, text_col, index_rules=index_rules), users)


def enriched_rows(accepted: DataFrame, mode: str) -> DataFrame:
    """Accepted events with their user's attributes, turned into output rows under ``mode``."""
    rows = accepted.select(*S.EVENT_KEY, *USER_ATTRS)
    if mode == MODE_DISTINCT:
        return deal(rows, S.EVENT_KEY).distinct()
    if mode not in (MODE_SQL, MODE_SQL_FANOUT):
        raise ValueError(f"unknown mode {mode!r}")
    return fan_out(rows, ["user_id"]) if mode == MODE_SQL_FANOUT else rows


def split_by_outcome(judged: DataFrame, id_cols: list[str], text_col: str, keep: list[str], store: bool = True) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected records of ``judged``, which is computed once.

    Both are read from a table in the shared folder. Accepted records have the
    columns ``keep``, rejected ones ``id_cols``, ``value`` (their text) and ``reason``.
    The table is not partitioned by outcome, for which each task would sort its records.
    A caller that reads only one of the two, and only once, needs no table: without
    ``store`` none is written, and columns that this part lacks are not computed.
    """
    spark, bad = judged.sparkSession, F.col("reason").isNotNull()
    rows = judged.select(
        bad.alias("rejected"), "reason", *[F.when(bad, F.col(c)).alias(f"_{c}") for c in id_cols],
        F.when(bad, F.col(text_col)).alias("value"), *[F.when(~bad, F.col(c)).alias(c) for c in keep],
    )
    stored = rows
    if store:
        path = scratch_path(spark, "judged")
        rows.write.parquet(path)
        stored = spark.read.schema(rows.schema).parquet(path)
    rejected = stored.where("rejected").select(*[F.col(f"_{c}").alias(c) for c in id_cols], "value", "reason")
    return stored.where("not rejected").select(*keep), rejected


def quarantined(classified: DataFrame, id_cols: list[str], text_col: str) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*id_cols, F.col(text_col).alias("value"), "reason")


def run_enrichment(
    lines: DataFrame,
    users: DataFrame,
    output_table: str,
    tag: str,
    *,
    quarantine_table: str | None = None,
    mode: str = MODE_DISTINCT,
    on_error: str = "quarantine",
    text_col: str = "value",
    id_cols: tuple[str, ...] = ("file_name", "line_no"),
    index_rules: bool = False,
    merge_key: list[str] | None = None,
    labels: dict[str, str] | None = None,
) -> JobReport:
    """Validate, enrich, stamp and append; the shared body of the batch jobs.

    ``lines`` holds one row per input record with ``id_cols`` and ``text_col``.
    With ``merge_key`` rows whose key already exists in the output are skipped
    (rerun-safe load) instead of appended again, as are records already in quarantine.
    ``labels`` are further columns of the output with one value each.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    only_accepted_once = mode == MODE_SQL and quarantine_table is None and on_error != "fail"
    accepted, rejected = split_by_outcome(
        classified_lines(lines, users, text_col, index_rules), list(id_cols), text_col, [*S.EVENT_KEY, *USER_ATTRS],
        store=not only_accepted_once,
    )

    if on_error == "fail":
        first = rejected.limit(1).collect()
        if first:
            row = first[0]
            where = ":".join(str(row[c]) for c in id_cols)
            raise RejectedInputError(f"rejected input at {where}: {row['reason']}")

    quarantined_rows = 0
    if quarantine_table is not None and on_error == "quarantine":
        q_obs = Observation("quarantine")
        q_schema = QUARANTINE_SCHEMA if list(id_cols) == ["file_name", "line_no"] else None
        rejected = rejected.observe(q_obs, F.count(F.lit(1)).alias("rows"))
        if merge_key:
            tables.merge_new_keys(rejected, quarantine_table, list(id_cols), q_schema or rejected.schema)
        else:
            tables.append(rejected, quarantine_table, q_schema)
        quarantined_rows = tables.observed(q_obs, "rows")

    out_obs = Observation("output")
    rows = stamp(enriched_rows(accepted, mode), tag).withColumns({k: F.lit(v) for k, v in (labels or {}).items()})
    rows = rows.observe(out_obs, F.count(F.lit(1)).alias("rows"))
    schema = T.StructType([*S.OUTPUT_SCHEMA.fields, *[T.StructField(k, T.StringType(), False) for k in labels or {}]])
    if merge_key:
        tables.merge_new_keys(rows, output_table, merge_key, schema)
    else:
        tables.append(rows, output_table, schema)
    return JobReport(output_rows=tables.observed(out_obs, "rows"), quarantined_rows=quarantined_rows)


def run_file_job(lines: DataFrame, users: DataFrame, output_table: str, quarantine_table: str | None = None,
                 tag: str = S.TAG_BATCH_FILE, on_error: str = "quarantine") -> JobReport:
    """Landing files -> distinct events -> users -> analytics table (tag BATCH_FILE)."""
    return run_enrichment(lines, users, output_table, tag, quarantine_table=quarantine_table, on_error=on_error)


def run_landing_job(spark: SparkSession, path: str, users: DataFrame, output_table: str, quarantine_table: str | None = None,
                    tag: str = S.TAG_BATCH_FILE, on_error: str = "quarantine") -> JobReport:
    """The file job over all landing text files under ``path``."""
    return run_file_job(read_lines(spark, path), users, output_table, quarantine_table, tag, on_error)


def run_lookup_job(lines: DataFrame, client_factory: Callable[[], object], replies_table: str, output_table: str,
                   quarantine_table: str | None = None, tag: str = S.TAG_BATCH_FILE, **options) -> JobReport:
    """The file job with users fetched from the lookup service, each id once.

    Replies are kept in ``replies_table``, so a later run only asks for ids that are new.
    ``options`` go to :func:`hueline.operators.remote.async_lookup`.
    """
    keys = lookup_keys(project_events(lines))
    replies = fetch_new_replies(keys, client_factory, replies_table, **options)
    users = chosen_user_replies(replies).select(F.col("user_id").alias("id"), *USER_ATTRS)
    return run_file_job(lines, users, output_table, quarantine_table, tag)


def run_sql_job(lines: DataFrame, users: DataFrame, output_table: str, quarantine_table: str | None = None,
                fanout: bool = False, tag: str = S.TAG_BATCH_SQL) -> JobReport:
    """Landing files -> SQL join with bag semantics (or the n² fan-out) -> analytics table (tag BATCH_SQL)."""
    mode = MODE_SQL_FANOUT if fanout else MODE_SQL
    return run_enrichment(lines, users, output_table, tag, quarantine_table=quarantine_table, mode=mode)


def run_index_job(documents: DataFrame, users: DataFrame, output_table: str, quarantine_table: str | None = None,
                  tag: str = S.TAG_BATCH_INDEX) -> JobReport:
    """Index documents (doc_id, body) -> distinct events -> users -> analytics table (tag BATCH_ES)."""
    return run_enrichment(
        documents, users, output_table, tag, quarantine_table=quarantine_table,
        text_col="body", id_cols=("doc_id",), index_rules=True,
    )


def run_search_job(spark: SparkSession, transport_factory: Callable[[], object], index: str, users: DataFrame, output_table: str,
                   quarantine_table: str | None = None, tag: str = S.TAG_BATCH_INDEX, **options) -> JobReport:
    """The index job over a live search index, of which it fetches the four event fields.

    ``options`` (``slices``, ``page_size``, ``query``) go to :func:`hueline.sources.index.read_index`.
    """
    documents = read_index(spark, index, transport_factory, fields=S.EVENT_FIELDS, **options)
    return run_index_job(documents, users, output_table, quarantine_table, tag)


def refresh_users(users: DataFrame, replies: DataFrame, table: str) -> DataFrame:
    """Write the user table as it is after the latest good lookup replies to the new ``table``, and read it."""
    user_dimension_upsert(users, replies).write.parquet(table)
    return users.sparkSession.read.parquet(table)


def replay_quarantine(quarantine: DataFrame, users: DataFrame, output_table: str, remaining_table: str,
                      rows_table: str, tag: str = S.TAG_BATCH_FILE) -> DataFrame:
    """Judge again the lines that were rejected for their user, after the user table was refreshed.

    Distinct events of users now complete are appended to ``output_table``;
    all other lines go to ``remaining_table`` with the reason they had. The
    appended rows are returned, kept in ``rows_table``.
    """
    spark = quarantine.sparkSession
    for_user = F.col("before").isin(S.REASON_UNKNOWN_USER, S.REASON_INCOMPLETE_USER)
    judged = classified_lines(quarantine.withColumnRenamed("reason", "before"), users)
    accepted = for_user & F.col("reason").isNull()
    tables.append(judged.where(~accepted).select("file_name", "line_no", "value", F.col("before").alias("reason")), remaining_table, QUARANTINE_SCHEMA)
    events = judged.where(accepted).select(*S.EVENT_KEY, *USER_ATTRS).dropDuplicates(S.EVENT_KEY)
    tables.append(stamp(events, tag), rows_table, S.OUTPUT_SCHEMA)  # ids and clock are drawn once
    rows = tables.read_table(spark, rows_table, schema=S.OUTPUT_SCHEMA)
    tables.append(rows, output_table, S.OUTPUT_SCHEMA)
    return rows
