"""Sessions, rejects per file and the two repair jobs, against results written by hand."""

from datetime import timedelta

from hueline.operators import reports
from hueline.plans import batch
from hueline.sinks import tables
from hueline.streaming import replay

from helpers import event, users_df, utc

T0 = utc(2024, 3, 15, 23, 50, 0)


def test_sessions_end_after_half_an_hour_and_cross_midnight(spark):
    minutes = {1: [0, 29, 58, 88, 88], 2: [5]}  # 58 to 88 is exactly the gap
    rows = [(u, T0 + timedelta(minutes=m), "red" if m else "Red") for u, ms in minutes.items() for m in ms]
    got = reports.user_sessions(spark.createDataFrame(rows, "user_id bigint, created timestamp, color string")).collect()
    start = lambda r: round((r.session_start - T0.replace(tzinfo=None)).total_seconds() / 60)
    end = lambda r: round((r.session_end - T0.replace(tzinfo=None)).total_seconds() / 60)
    assert sorted((r.user_id, start(r), end(r), r.events, r.colors) for r in got) == [(1, 0, 58, 3, 2), (1, 88, 88, 2, 1), (2, 5, 5, 1, 1)]


def test_rejects_by_file_count_all_lines_of_the_file(spark):
    rows = [("a", None), ("a", "blank"), ("a", "blank"), ("a", "bad_type"), ("b", None)]
    got = reports.rejects_by_file(spark.createDataFrame(rows, "file_name string, reason string")).collect()
    assert sorted(map(tuple, got)) == [("a", "bad_type", 1, 0.25), ("a", "blank", 2, 0.5)]


def test_quarantined_lines_are_taken_up_once_their_user_is_complete(spark, tmp_path):
    created = "2024-03-15T10:00:00Z"
    lines = [("f", 1, event(1, "red", "site", created)), ("f", 2, event(2, "red", "site", created)),
             ("f", 3, event(2, "red", "site", created)), ("f", 4, event(3, "red", "site", created)), ("f", 5, "{")]
    frame = spark.createDataFrame(lines, "file_name string, line_no bigint, value string")
    ann, bob = (1, "Ann", "ann@example.org", "France"), (2, "Bob", "bob@example.org", "Spain")
    out, rejected, left, added = (str(tmp_path / part) for part in ("out", "rejected", "left", "added"))
    batch.run_file_job(frame, users_df(spark, [ann]), out, rejected)
    rows = batch.replay_quarantine(tables.read_table(spark, rejected), users_df(spark, [ann, bob]), out, left, added)
    assert [(r.user_id, r.name, r.event_source) for r in rows.collect()] == [(2, "Bob", "BATCH_FILE")]
    assert sorted(r.user_id for r in tables.read_table(spark, out).collect()) == [1, 2]
    assert sorted((r.line_no, r.reason) for r in tables.read_table(spark, left).collect()) == [(4, "unknown_user"), (5, "malformed_json")]


def test_missed_rows_are_those_that_only_late_messages_carry(spark):
    body = lambda color: event(1, color, "site", "2024-03-15T10:00:00Z")
    rows = [(0, 0, "red"), (0, 30, "blue"), (1, 0, "red"), (1, 0, "green"), (1, 0, "green")]  # minute of arrival, second, colour
    frame = spark.createDataFrame(
        [(str(i), T0 + timedelta(seconds=s), T0 + timedelta(minutes=m), "ColorEvent", body(c)) for i, (m, s, c) in enumerate(rows)],
        "message_id string, publish_time timestamp, received_at timestamp, event_type string, value string",
    )
    got = replay.missed_rows(frame, users_df(spark, [(1, "Ann", "ann@example.org", "France")])).collect()
    assert [r.color for r in got] == ["green"]
