"""Jobs over more than one source or run: event history, as-of attributes, re-indexing, incremental loads, corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hueline import schemas as S
from hueline.operators.as_of import as_of_join
from hueline.operators.enrich import classify_lines
from hueline.operators.events import parse_events
from hueline.operators.lookups import user_versions
from hueline.operators.requests import event_document
from hueline.operators.users import USER_ATTRS, project_users, user_status
from hueline.plans.batch import QUARANTINE_SCHEMA, JobReport, run_enrichment, split_by_outcome
from hueline.session import scratch_path
from hueline.sinks import tables
from hueline.sinks.index import generated_ids, index_documents
from hueline.sources.tables import deal

LINE = ["file_name", "line_no"]


def run_as_of_job(lines: DataFrame, replies: DataFrame, output_table: str, quarantine_table: str) -> DataFrame:
    """Distinct events with their user's attributes as they were when the event was created.

    The attributes come from the change history of the lookup ``replies``; an
    event from before the first reply takes the first. Events of users without any
    usable reply are quarantined as unknown. Appends to ``output_table`` and returns it.
    """
    spark, path = lines.sparkSession, scratch_path(lines.sparkSession, "versions")
    user_versions(project_users(replies)).select(F.col("id").alias("user_id"), *USER_ATTRS, "valid_from").write.parquet(path)
    versions = spark.read.parquet(path)
    known = versions.select(F.col("user_id").alias("_known_")).distinct().hint("shuffle_hash")
    parsed = parse_events(lines)
    judged = parsed.join(known, parsed["user_id"] == known["_known_"], "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_known_").isNull(), F.lit(S.REASON_UNKNOWN_USER)))
    )
    accepted, rejected = split_by_outcome(judged, LINE, "value", S.EVENT_KEY)
    tables.append(rejected, quarantine_table, QUARANTINE_SCHEMA)
    rows = as_of_join(deal(accepted, S.EVENT_KEY).distinct(), versions, "user_id", "created", "valid_from", USER_ATTRS, or_first=True)
    tables.append(rows, output_table)
    return spark.read.parquet(output_table)


def run_history_job(lines: DataFrame, documents: DataFrame, messages: DataFrame, users: DataFrame,
                    history_table: str, quarantine_table: str) -> DataFrame:
    """One row for each event of complete users in landing files, search index and message stream together.

    ``file_lines``, ``documents`` and ``messages`` say how many records of each
    source carry it; a redelivered message counts once. Rejected records are
    quarantined with their ``origin``. Events already in ``history_table``
    stay as they are, so a rerun adds nothing. Returns the table.
    """
    sources = [
        (lines, "value", "file_lines", F.concat_ws(":", "file_name", "line_no"), False),
        (documents, "body", "documents", F.col("doc_id"), True),
        (messages, "value", "messages", F.col("message_id"), False),
    ]
    parsed = None
    for rows, text, origin, record, index_rules in sources:
        named = rows.select(F.lit(origin).alias("origin"), record.alias("record"), F.col(text).alias("value"))
        part = parse_events(named, "value", index_rules=index_rules)
        parsed = part if parsed is None else parsed.union(part)
    accepted, rejected = split_by_outcome(classify_lines(parsed, users), ["origin", "record"], "value", ["origin", "record", *S.EVENT_KEY, *USER_ATTRS])
    tables.merge_new_keys(rejected.distinct(), quarantine_table, ["origin", "record", "value"], rejected.schema)
    counts = [F.count_if(F.col("origin") == origin).alias(origin) for _, _, origin, _, _ in sources]
    history = deal(accepted, S.EVENT_KEY).distinct().groupBy(*S.EVENT_KEY, *USER_ATTRS).agg(*counts)
    tables.merge_new_keys(history, history_table, S.EVENT_KEY, history.schema)
    return lines.sparkSession.read.parquet(history_table)


def run_reindex_job(indexed: DataFrame, index: str, transport, quarantine_table: str) -> DataFrame:
    """Rebuild ``index`` from the documents of all indices, each valid event once.

    Ids follow from the event alone, so a rerun gives the same index. Invalid
    documents are quarantined with their index and id. Returns what was indexed,
    with ``copies``, the number of old documents that held the event.
    """
    accepted, rejected = split_by_outcome(
        parse_events(indexed, "body", index_rules=True), ["index_name", "doc_id"], "body", ["index_name", "doc_id", *S.EVENT_KEY]
    )
    tables.append(rejected.select("index_name", "doc_id", "reason"), quarantine_table)
    event = F.to_json(F.struct("user_id", "color", "source", F.unix_millis("created").alias("created")))
    events = deal(accepted, S.EVENT_KEY).distinct().groupBy(*S.EVENT_KEY).agg(F.count(F.lit(1)).alias("copies")).withColumn("_event_", event)
    events = events.select(generated_ids("_event_", run_id="event").alias("doc_id"), *S.EVENT_KEY, "copies")
    transport.recreate(index, S.INDEX_MAPPING)
    document = event_document(F.col("color"), F.col("source"), F.col("user_id"), F.col("created"))
    index_documents(events.select("doc_id", document.alias("document")), index, lambda: transport)
    return events


def landing_folder(file_name: str = "file_name"):
    """The folder of a landing file: its name up to the last slash, or nothing."""
    return F.expr(f"left({file_name}, greatest(0, char_length({file_name}) - char_length(substring_index({file_name}, '/', -1)) - 1))")


def lines_of_folder(lines: DataFrame, folder: str) -> DataFrame:
    """The lines of the files that lie directly in ``folder``.

    The first condition follows from the second, but the scan can use it to skip
    the parts of a table that hold other folders.
    """
    inside = F.col("file_name").startswith(f"{folder}/") if folder else F.lit(True)
    return lines.where(inside & (landing_folder() == folder))


def run_incremental_load(lines: DataFrame, users: DataFrame, output_table: str, folders_table: str, quarantine_table: str) -> dict[str, JobReport]:
    """Load the landing folders that ``folders_table`` doesn't list yet, one after the other by name.

    An event that the output already holds is not written again. A folder is
    listed once its rows are written; a load that was cut short is repeated and
    adds only what is missing. Returns a report for each folder loaded.
    """
    spark = lines.sparkSession
    done = tables.read_table(spark, folders_table, schema=T.StructType([T.StructField("folder", T.StringType())]))
    new = lines.select(landing_folder().alias("folder")).distinct().join(done, "folder", "left_anti").orderBy("folder")
    reports = {}
    for folder in [row.folder for row in new.collect()]:
        reports[folder] = run_enrichment(
            lines_of_folder(lines, folder), users, output_table, S.TAG_BATCH_FILE,
            quarantine_table=quarantine_table, merge_key=S.EVENT_KEY, labels={"load_folder": folder},
        )
        tables.append(spark.createDataFrame([(folder,)], "folder string"), folders_table)
    return reports


def restate_users(output: DataFrame, users: DataFrame, restated_table: str, incomplete_table: str) -> DataFrame:
    """Correct name, email and country in enriched rows whose user has changed since.

    All rows, corrected or not, go to the new ``restated_table`` with their stamps
    unchanged; users whose record now lacks an attribute keep their old values and are
    listed in ``incomplete_table``. Returns the corrected rows.
    """
    output_schema = ", ".join(f"{name} {kind}" for name, kind in output.dtypes)
    now = user_status(users).select(F.col("id").alias("_id_"), "complete", *[F.col(a).alias(f"_{a}_") for a in USER_ATTRS]).hint("shuffle_hash")
    joined = output.join(now, output["user_id"] == now["_id_"], "left")
    changed = F.lit(False)
    for a in USER_ATTRS:
        changed |= F.col(a) != F.col(f"_{a}_")
    corrected = F.coalesce(F.col("complete") & changed, F.lit(False))
    values = {a: F.when(F.col("_corrected_"), F.col(f"_{a}_")).otherwise(F.col(a)).alias(a) for a in USER_ATTRS}
    marked = joined.withColumn("_corrected_", corrected)
    marked.select(*[values.get(c, F.col(c)) for c in output.columns], F.col("_corrected_").alias("corrected")).write.parquet(restated_table)
    marked.where("not complete").select("user_id").distinct().write.parquet(incomplete_table)
    return output.sparkSession.read.schema(f"{output_schema}, corrected boolean").parquet(restated_table).where("corrected").drop("corrected")
