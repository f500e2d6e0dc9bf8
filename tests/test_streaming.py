"""The streaming job against the batch form of its rules.

Messages are landed as one file per minute of arrival and read one file per
micro-batch, so each micro-batch is one minute of received_at.
"""

import os
from collections import Counter
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hueline import schemas as S
from hueline.streaming import jobs as J
from hueline.streaming import replay as R

from helpers import event, users_df, utc

USERS = [(1, "Ann", "ann@example.org", "France"), (2, "Bob", "bob@example.org", "Spain")]
T0 = utc(2024, 3, 15, 10, 0, 0)


def _msg(mid, batch, pub_seconds, body, recv_extra=0.0):
    publish = T0 + timedelta(seconds=pub_seconds)
    received = T0 + timedelta(minutes=batch, seconds=recv_extra)
    return {"message_id": str(mid), "publish_time": publish, "received_at": received,
            "event_type": "ColorEvent", "value": body}


def _a(created="2024-03-15T10:00:00-00:00", color="red", user=1):
    return event(user, color, "site", created)


# Batch (minute of arrival), publish second, body. Equal bodies are equal events.
MESSAGES = [
    _msg(1, 0, 0.100, _a()), _msg(2, 0, 0.900, _a()), _msg(3, 0, 1.100, _a()), _msg(4, 0, 1.2, _a(user=2)),
    _msg(5, 0, 30.0, "{not json"), _msg(6, 0, 31.0, _a(user=9)),
    _msg(2, 1, 0.950, _a(), recv_extra=5), _msg(7, 1, 50.0, _a(color="blue")), _msg(8, 1, 50.5, _a(color="blue")),
    _msg(9, 2, 55.0, _a(color="green")), _msg(10, 2, 55.5, _a(color="green", user=2)),
    _msg(11, 3, 0.500, _a(color="late")),
    _msg(12, 4, 59.0, _a(color="violet")), _msg(13, 4, 59.2, _a(color="violet")),
]


def _land(folder):
    os.makedirs(folder)
    schema = pa.schema([("message_id", pa.string()), ("publish_time", pa.timestamp("us", tz="UTC")),
                        ("received_at", pa.timestamp("us", tz="UTC")), ("event_type", pa.string()),
                        ("value", pa.string())])
    minutes = sorted({m["received_at"].replace(second=0, microsecond=0) for m in MESSAGES})
    for i, minute in enumerate(minutes):
        rows = [m for m in MESSAGES if m["received_at"].replace(second=0, microsecond=0) == minute]
        path = f"{folder}/batch-{i:04d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _fixed(rows):
    return Counter((r.user_id, r.color, r.source, r.created, r.name, r.email, r.country, r.event_source) for r in rows)


@pytest.fixture(scope="module")
def landed(spark):
    import tempfile
    folder = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    _land(f"{folder}/in")
    return folder


@pytest.mark.parametrize("mode", ["distinct", "sql", "sql_fanout"])
def test_live_stream_equals_batch_rules(spark, landed, mode):
    users = users_df(spark, USERS)
    out, ck = f"{landed}/out-{mode}", f"{landed}/ck-{mode}"
    job = J.start_stream_job(spark, f"{landed}/in", users, out, ck, mode=mode,
                             trigger={"availableNow": True}, max_files_per_trigger=1)
    job.await_termination()
    live = spark.read.parquet(out).collect()
    messages = spark.read.parquet(f"{landed}/in")
    expected = R.stream_job_rows(messages, users, mode).collect()
    assert _fixed(live) == _fixed(expected)
    assert job.late_rows(spark) == 2
    colors = Counter(r.color for r in live if r.user_id == 1)
    assert "late" not in colors
    if mode == "distinct":
        assert colors == Counter({"red": 2, "blue": 1, "green": 1, "violet": 1})
    if mode == "sql":
        # the redelivery of message 2 lands after its window closed under the batch's own watermark
        assert colors["red"] == 3
    if mode == "sql_fanout":
        # window [0,1): two on-time rows of user 1 -> 2 x 2; window [1,2): one row
        assert colors["red"] == 4 + 1


def test_restart_from_checkpoint_loses_and_repeats_nothing(spark, landed):
    import shutil
    users = users_df(spark, USERS)
    partial, out, ck = f"{landed}/partial", f"{landed}/out-restart", f"{landed}/ck-restart"
    os.makedirs(partial)
    files = sorted(os.listdir(f"{landed}/in"))
    for name in files[:2]:
        shutil.copy2(f"{landed}/in/{name}", f"{partial}/{name}")
    first = J.start_stream_job(spark, partial, users, out, ck, trigger={"availableNow": True}, max_files_per_trigger=1)
    first.await_termination()
    for name in files[2:]:
        shutil.copy2(f"{landed}/in/{name}", f"{partial}/{name}")
    second = J.start_stream_job(spark, partial, users, out, ck, trigger={"availableNow": True}, max_files_per_trigger=1)
    second.await_termination()
    expected = R.stream_job_rows(spark.read.parquet(f"{landed}/in"), users, "distinct")
    assert _fixed(spark.read.parquet(out).collect()) == _fixed(expected.collect())


@pytest.mark.parametrize("mode", ["distinct", "sql", "sql_fanout"])
def test_windows_stay_open_across_triggers_and_replays(spark, landed, mode):
    """One minute of arrival comes in three triggers, and the last of them is run twice."""
    import shutil
    rows = [_msg(i, 0, s, _a(color=c)) for i, (s, c) in enumerate([(3.1, "red"), (3.2, "red"), (3.3, "blue"), (3.4, "red"), (4.5, "red")])]
    source, out, ck = (f"{landed}/{part}-open-{mode}" for part in ("in", "out", "ck"))
    users = users_df(spark, USERS)
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], S.MESSAGE_SCHEMA)
    run = lambda: J.start_stream_job(spark, source, users, out, ck, mode=mode, trigger={"availableNow": True}).await_termination()
    for ids in (["0", "1"], ["2"], ["3", "4"]):
        frame.where(frame.message_id.isin(ids)).coalesce(1).write.mode("append").parquet(source)
        run()
    # Without its commit entry the last micro-batch counts as unfinished.
    for name in ("2", ".2.crc"):
        os.remove(f"{ck}/progress/commits/{name}".replace("file:", ""))
    run()
    colors = Counter(r.color for r in spark.read.parquet(out).collect())
    assert colors == {"distinct": {"red": 2, "blue": 1}, "sql": {"red": 4, "blue": 1}, "sql_fanout": {"red": 13, "blue": 4}}[mode]


@pytest.mark.parametrize("mode", ["distinct", "sql", "sql_fanout"])
def test_any_trigger_length_gives_the_same_rows(spark, landed, mode):
    """Messages of one minute count as on time whichever trigger brings them, and old state is removed."""
    seconds = [(0, 1, 5.1, "red"), (0, 2, 40.0, "red"), (0, 3, 5.2, "red"), (0, 4, 5.3, "blue"), (1, 1, 40.5, "red"), (1, 2, 5.4, "late"), (1, 3, 40.6, "red")]
    rows = [_msg(i, minute, s, _a(color=c), recv_extra=extra) for i, (minute, extra, s, c) in enumerate(seconds)]
    messages = spark.createDataFrame([tuple(r.values()) for r in rows], S.MESSAGE_SCHEMA)
    users = users_df(spark, USERS)
    found = {}
    for size in (2, len(rows)):
        source, out, ck = (f"{landed}/{part}-{mode}-by-{size}" for part in ("in", "out", "ck"))
        for i in range(0, len(rows), size):
            messages.where(messages.message_id.cast("int").between(i, i + size - 1)).coalesce(1).write.mode("append").parquet(source)
            name = next(n for n in os.listdir(source) if n.endswith(".parquet") and not n.startswith("done"))
            os.rename(f"{source}/{name}", f"{source}/done-{i}.parquet")
            os.utime(f"{source}/done-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
        job = J.start_stream_job(spark, source, users, out, ck, mode=mode, trigger={"availableNow": True}, max_files_per_trigger=1)
        job.await_termination()
        found[size] = _fixed(spark.read.parquet(out).collect())
        assert job.late_rows(spark) == 1
        for state in ("minutes", "windows"):
            assert len([n for n in os.listdir(f"{ck}/{state}") if n.startswith("batch_id")]) == min(2, -(-len(rows) // size))
    assert found[2] == found[len(rows)] == _fixed(R.stream_job_rows(messages, users, mode).collect())
    assert sum(found[2].values()) == {"distinct": 3, "sql": 6, "sql_fanout": 18}[mode]


def test_minutes_older_than_a_day_are_summed_up(spark):
    judged = spark.createDataFrame([(utc(2024, 3, day, 10, 0, 0), utc(2024, 3, day, 10, 0, 1), True) for day in (1, 2, 15)], "batch_start timestamp, publish_time timestamp, late boolean")
    minutes = J.add_minutes(spark.createDataFrame([], J.MINUTE_SCHEMA), judged)
    again = J.add_minutes(minutes, judged.limit(0)).orderBy("batch_start").collect()
    assert [(r.newest // 86_400_000_000, r.late) for r in again] == [(19784, 2), (19797, 1)]


def test_late_rows_report(spark, landed):
    late = {r.message_id: r for r in R.late_rows(spark.read.parquet(f"{landed}/in")).collect()}
    assert sorted(late) == ["11", "2"]
    # batch 1's watermark: largest publish time of batch 0 (31 s) minus 2 s
    assert late["2"].watermark == (T0 + timedelta(seconds=29)).replace(tzinfo=None)
    assert late["11"].watermark == (T0 + timedelta(seconds=53.5)).replace(tzinfo=None)


def test_quarantine_stream(spark, landed):
    users = users_df(spark, USERS)
    job = J.start_stream_job(spark, f"{landed}/in", users, f"{landed}/out-q", f"{landed}/ck-q",
                             quarantine_path=f"{landed}/quarantine", trigger={"availableNow": True})
    job.await_termination()
    got = {r.message_id: r.reason for r in spark.read.parquet(f"{landed}/quarantine").collect()}
    assert got == {"5": "malformed_json", "6": "unknown_user"}


def test_append_stream_restart_is_exactly_once(spark, landed):
    import shutil
    partial, target, ck = f"{landed}/append-in", f"{landed}/append-out", f"{landed}/append-ck"
    os.makedirs(partial)
    files = sorted(os.listdir(f"{landed}/in"))
    for name in files[:3]:
        shutil.copy2(f"{landed}/in/{name}", f"{partial}/{name}")
    J.start_append_stream(spark, partial, target, ck, trigger={"availableNow": True}, max_files_per_trigger=1).awaitTermination()
    for name in files[3:]:
        shutil.copy2(f"{landed}/in/{name}", f"{partial}/{name}")
    J.start_append_stream(spark, partial, target, ck, trigger={"availableNow": True}, max_files_per_trigger=1).awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(target).collect())
    assert got == Counter(tuple(r) for r in spark.read.parquet(f"{landed}/in").collect())
