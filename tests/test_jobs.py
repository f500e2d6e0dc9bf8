import os
import re

import pytest
from pyspark.sql import functions as F

from hueline import schemas as S
from hueline.operators.enrich import enrich_distinct
from hueline.operators.events import project_events
from hueline.plans import batch as B
from hueline.sinks import tables as T
from hueline.sources import tables as sources

from helpers import event, lines_df, users_df

USERS = [(1, "Ann", "ann@example.org", "France"), (2, "Bob", "bob@example.org", "Spain"), (3, None, "c@x", "Peru")]
VALUES = [event(1), event(1), event(1, created="2024-03-01T03:00:00-07:00"), event(2, "blue"), event(2, "Blue"),
          "", "{bad", event(3), event(7)]


def _fixed(rows):
    return sorted((r.user_id, r.color, r.source, r.created, r.name, r.email, r.country) for r in rows)


def test_file_job_writes_distinct_stamped_rows(spark, scratch):
    lines, users = lines_df(spark, VALUES), users_df(spark, USERS)
    report = B.run_file_job(lines, users, f"{scratch}/out", f"{scratch}/quarantine")
    out = spark.read.parquet(f"{scratch}/out")
    assert out.columns == S.OUTPUT_COLUMNS
    rows = out.collect()
    assert report.output_rows == len(rows) == 3
    assert _fixed(rows) == _fixed(enrich_distinct(project_events(lines), users).collect())
    assert all(re.fullmatch(r"[0-9a-f]{32}", r.event_id) for r in rows)
    assert len({r.event_id for r in rows}) == len(rows)
    assert all(r.event_timestamp == r.event_processed_at and r.event_source == "BATCH_FILE" for r in rows)
    quarantine = {r.line_no: r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert quarantine == {6: "blank", 7: "malformed_json", 8: "incomplete_user", 9: "unknown_user"}
    assert report.quarantined_rows == 4


def test_rerun_appends_again(spark, scratch):
    lines, users = lines_df(spark, VALUES), users_df(spark, USERS)
    for _ in range(2):
        B.run_sql_job(lines, users, f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").count() == 2 * 5


def test_rows_that_are_only_appended_are_not_stored_in_between(spark, scratch):
    values, base = [*VALUES, None, event(None), event(2, "blue"), ""], spark.conf.get("spark.checkpoint.dir")
    lines, users = lines_df(spark, values).union(lines_df(spark, values[:2])), users_df(spark, [*USERS, USERS[1]])
    tables = lambda: {name for name in os.listdir(base) if name.startswith("judged-")}
    before = tables()
    report = B.run_sql_job(lines, users, f"{scratch}/out")
    assert tables() == before
    assert B.run_sql_job(lines, users, f"{scratch}/stored", f"{scratch}/quarantine").output_rows == report.output_rows == 11
    assert len(tables() - before) == 1
    found, stored = (spark.read.parquet(f"{scratch}/{name}") for name in ("out", "stored"))
    assert found.dtypes == stored.dtypes
    assert _fixed(found.collect()) == _fixed(stored.collect())
    B.run_sql_job(lines.limit(0), users, f"{scratch}/empty")
    assert spark.read.parquet(f"{scratch}/empty").count() == 0


def test_strict_policy_fails_and_writes_nothing(spark, scratch):
    lines, users = lines_df(spark, VALUES, file_name="landing/a.json"), users_df(spark, USERS)
    with pytest.raises(B.RejectedInputError, match=r"landing/a\.json:\d+"):
        B.run_file_job(lines, users, f"{scratch}/out", on_error="fail")
    assert T.read_table(spark, f"{scratch}/out", schema=S.OUTPUT_SCHEMA).count() == 0


def test_strict_policy_passes_clean_input(spark, scratch):
    lines, users = lines_df(spark, VALUES[:5]), users_df(spark, USERS)
    B.run_file_job(lines, users, f"{scratch}/out", on_error="fail")
    assert spark.read.parquet(f"{scratch}/out").count() == 3


def test_append_refuses_null_and_appends_nothing(spark, scratch):
    lines, users = lines_df(spark, VALUES[:5]), users_df(spark, USERS)
    B.run_file_job(lines, users, f"{scratch}/out")
    bad = spark.read.parquet(f"{scratch}/out").withColumn("email", F.when(F.col("color") == "blue", None).otherwise(F.col("email")))
    with pytest.raises(Exception, match="null required column"):
        T.append(bad, f"{scratch}/out", S.OUTPUT_SCHEMA)
    assert spark.read.parquet(f"{scratch}/out").count() == 3


def test_merge_rerun_inserts_nothing(spark, scratch):
    lines, users = lines_df(spark, VALUES), users_df(spark, USERS)
    target = f"{scratch}/merged"
    B.run_enrichment(lines, users, target, S.TAG_BATCH_FILE, merge_key=S.EVENT_KEY)
    first = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    B.run_enrichment(lines, users, target, S.TAG_BATCH_FILE, merge_key=S.EVENT_KEY)
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == first


def test_index_job_reads_like_the_file_job(spark, scratch):
    users = users_df(spark, USERS)
    docs = spark.createDataFrame(
        [("d1", event("1")), ("d2", event(1, created=1709287200000)), ("d3", event(2, "blue")), ("d4", "{")],
        "doc_id string, body string")
    B.run_index_job(docs, users, f"{scratch}/out", f"{scratch}/q")
    rows = spark.read.parquet(f"{scratch}/out").collect()
    assert {(r.user_id, r.color, r.event_source) for r in rows} == {(1, "red", "BATCH_ES"), (2, "blue", "BATCH_ES")}
    assert len(rows) == 2
    assert [r.doc_id for r in spark.read.parquet(f"{scratch}/q").collect()] == ["d4"]


def test_tasks_hold_a_bounded_number_of_events(spark, scratch, monkeypatch):
    monkeypatch.setattr(sources, "ROWS_PER_TASK", 50)
    values = [event(1, created=f"2024-03-01T10:{i // 60:02}:{i % 60:02}Z") for i in range(1_000)]
    accepted, _ = B.split_by_outcome(B.classified_lines(lines_df(spark, values), users_df(spark, USERS)), ["line_no"], "value", [*S.EVENT_KEY, "name", "email", "country"])
    rows = B.enriched_rows(accepted, B.MODE_DISTINCT).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in rows) == 1_000
    assert max(r["count"] for r in rows) <= 100


def test_judged_lines_are_not_sorted_by_outcome(spark, scratch):
    accepted, rejected = B.split_by_outcome(B.classified_lines(lines_df(spark, VALUES), users_df(spark, USERS)), ["line_no"], "value", S.EVENT_KEY)
    assert (accepted.count(), rejected.count()) == (5, 4)
    assert not [name for file in accepted.inputFiles() for name in os.path.dirname(file).split("/") if "=" in name]
