"""As-of joins, histories, re-indexing, incremental loads and corrections, with results worked out by hand or by plain loops."""

import json
import os
import random
import sys
from datetime import date, timedelta

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from hueline import schemas as S
from hueline.operators.as_of import as_of_join
from hueline.operators.reports import user_retention
from hueline.plans import batch as B
from hueline.plans import history as H
from hueline.sinks.index import FolderIndexTransport, read_folder_index
from hueline.streaming import replay as W

from helpers import event, lines_df, users_df, utc

for name in (__name__, "helpers"):
    cloudpickle.register_pickle_by_value(sys.modules[name])

USERS = [(1, "Ann", "ann@example.org", "France"), (2, "Bob", "bob@example.org", "Spain"), (3, None, "c@x", "Peru")]


def replies_df(spark, rows):
    """rows: (user id, name, fetched_at); made-up replies of the lookup service."""
    body = lambda i, name: json.dumps({"id": i, "name": name, "email": "e", "country": "c"})
    return spark.createDataFrame([(str(i), 200, body(i, name), at, 1) for i, name, at in rows], "lookup_key string, status int, body string, fetched_at timestamp, latency_ms int")


@pytest.mark.parametrize("or_first, bucket_seconds", [(True, 3600), (False, 3600), (False, 7), (True, 10**6)])
def test_as_of_join_equals_a_search_of_all_states(spark, or_first, bucket_seconds):
    chance = random.Random(bucket_seconds)
    at = lambda: utc(2024, 3, 1, 0, 0, 0) + timedelta(seconds=chance.randint(0, 9000), microseconds=chance.choice([0, 1]))
    states = [(chance.choice([1, 2, 3, None]), at(), chance.choice("abc")) for _ in range(60)]
    states += [(1, states[0][1], c) for c in "ab"] + states[:5]
    events = [(i, chance.choice([1, 1, 2, 4, None]), at()) for i in range(200)] + [(900, 1, states[0][1])]
    want = []
    for i, key, time in events:
        own = sorted((s[1], s[2]) for s in states if key is not None and s[0] == key)
        before = [s for s in own if s[0] <= time]
        if before or (own and or_first):
            found = before[-1] if before else own[0]
            want.append((i, found[1], found[0].replace(tzinfo=None)))
    joined = as_of_join(
        spark.createDataFrame(events, "i int, key int, time timestamp"), spark.createDataFrame(states, "key int, since timestamp, value string"),
        "key", "time", "since", ["value"], or_first=or_first, bucket_seconds=bucket_seconds,
    )
    assert joined.columns == ["i", "key", "time", "value", "since"]
    assert sorted((r.i, r.value, r.since) for r in joined.collect()) == sorted(want)


def test_events_get_their_user_as_of_then(spark, scratch):
    replies = replies_df(spark, [(1, "Ann", utc(2024, 3, 1, 9)), (1, "Anna", utc(2024, 3, 1, 11)), (1, "Ann", utc(2024, 3, 5)), (2, "Bob", utc(2024, 3, 9))])
    created = ["2024-03-01T08:00:00Z", "2024-03-01T10:00:00Z", "2024-03-01T11:00:00Z", "2024-03-06T00:00:00Z"]
    lines = lines_df(spark, [event(1, created=c) for c in created] + [event(1, created=created[1]), event(2), event(7), "{bad"])
    rows = H.run_as_of_job(lines, replies, f"{scratch}/out", f"{scratch}/rejects").collect()
    assert sorted((r.user_id, r.created.day, r.created.hour, r.name) for r in rows) == [
        (1, 1, 8, "Ann"), (1, 1, 10, "Ann"), (1, 1, 11, "Anna"), (1, 6, 0, "Ann"), (2, 1, 10, "Bob")
    ]
    assert {r.line_no: r.reason for r in spark.read.parquet(f"{scratch}/rejects").collect()} == {7: "unknown_user", 8: "malformed_json"}


def message(spark, rows):
    """rows: (message id, received second, publish second, body)."""
    t = lambda s: utc(2024, 3, 15, 10) + timedelta(seconds=s)
    return spark.createDataFrame([(i, t(p), t(r), None, v) for i, r, p, v in rows], S.MESSAGE_SCHEMA)


def test_history_counts_each_source_and_reruns_add_nothing(spark, scratch):
    lines = lines_df(spark, [event(1), event(1, created="2024-03-01T03:00:00-07:00"), event(2), event(3), "", event(9)])
    documents = spark.createDataFrame([("a", event("1")), ("b", event(2, "blue")), ("c", "[]")], "doc_id string, body string")
    messages = message(spark, [("m", 1, 0, event(1)), ("m", 9, 0, event(1)), ("n", 2, 0, event(1)), ("o", 2, 0, "{bad")])
    for _ in range(2):
        rows = H.run_history_job(lines, documents, messages, users_df(spark, USERS), f"{scratch}/history", f"{scratch}/rejects").collect()
        assert sorted((r.user_id, r.color, r.name, r.file_lines, r.documents, r.messages) for r in rows) == [
            (1, "red", "Ann", 2, 1, 2), (2, "blue", "Bob", 0, 1, 0), (2, "red", "Bob", 1, 0, 0)
        ]
        rejected = spark.read.parquet(f"{scratch}/rejects").collect()
        assert sorted((r.origin, r.reason) for r in rejected) == [
            ("documents", "malformed_json"), ("file_lines", "blank"), ("file_lines", "incomplete_user"), ("file_lines", "unknown_user"), ("messages", "malformed_json")
        ]


def test_reindex_stores_each_event_once_under_the_same_id(spark, scratch):
    stored = [("x", "color", event(1)), ("x", "old", event(1, created="2024-03-01T11:00:00+01:00")), ("y", "color", event(1)), ("y", "old", event(2)), ("z", "old", "{}")]
    indexed = spark.createDataFrame(stored, "doc_id string, index_name string, body string")
    found = []
    for run in range(2):
        index = FolderIndexTransport(f"{scratch}/index-{run}")
        rows = H.run_reindex_job(indexed, "color", index, f"{scratch}/rejects-{run}").collect()
        assert sorted((r.user_id, r.copies) for r in rows) == [(1, 3), (2, 1)]
        documents = {r.doc_id: json.loads(r.document) for r in read_folder_index(spark, index, "color").collect()}
        assert {i: d["user_id"] for i, d in documents.items()} == {r.doc_id: r.user_id for r in rows}
        assert all(set(d) == {"color", "source", "user_id", "created"} for d in documents.values())
        assert [tuple(r) for r in spark.read.parquet(f"{scratch}/rejects-{run}").collect()] == [("old", "z", "missing_field")]
        found.append(set(documents))
    assert found[0] == found[1]


def test_incremental_loads_write_each_event_once(spark, scratch):
    users, tables = users_df(spark, USERS), [f"{scratch}/{part}" for part in ("out", "folders", "rejects")]
    first = lines_df(spark, [event(1), "{bad"], "landing/b/1.json").union(lines_df(spark, [event(1), event(2)], "landing/a/1.json"))
    assert list(H.run_incremental_load(first, users, *tables)) == ["landing/a", "landing/b"]
    more = first.union(lines_df(spark, [event(2), event(2, "blue")], "top.json"))
    assert list(H.run_incremental_load(more, users, *tables)) == [""]
    want = [("", 2, "blue"), ("landing/a", 1, "red"), ("landing/a", 2, "red")]
    read = lambda: sorted((r.load_folder, r.user_id, r.color) for r in spark.read.parquet(tables[0]).collect())
    assert read() == want
    # Without its entry a folder counts as not loaded, as after a failure; nothing is written twice.
    assert list(H.run_incremental_load(more, users, tables[0], f"{scratch}/lost", tables[2])) == ["", "landing/a", "landing/b"]
    assert read() == want and spark.read.parquet(tables[2]).count() == 1


def test_other_folders_are_skipped_by_the_scan(spark, scratch, capsys):
    names = ["a/b/1", "a/b/c/2", "a/bc/3", "4", "/5", "a/b%/6", "a/b/7"]
    spark.createDataFrame([(name, 1, "") for name in names], "file_name string, line_no bigint, value string").write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines")
    found = lambda folder: sorted(r.file_name for r in H.lines_of_folder(lines, folder).collect())
    assert [found(f) for f in ("a/b", "a/b/c", "a", "")] == [["a/b/1", "a/b/7"], ["a/b/c/2"], [], ["/5", "4"]]
    H.lines_of_folder(lines, "a/b").explain()
    assert "StringStartsWith(file_name,a/b/)" in capsys.readouterr().out


def test_changed_users_are_restated_once(spark, scratch):
    B.run_file_job(lines_df(spark, [event(1), event(1, "blue"), event(2)]), users_df(spark, USERS), f"{scratch}/out")
    now = users_df(spark, [(1, "Ann ", "ann@example.org", "France"), (2, None, "b", "c")])
    output = spark.read.parquet(f"{scratch}/out")
    corrected = H.restate_users(output, now, f"{scratch}/restated", f"{scratch}/incomplete")
    assert sorted((r.user_id, r.color, r.name) for r in corrected.collect()) == [(1, "blue", "Ann "), (1, "red", "Ann ")]
    restated = spark.read.parquet(f"{scratch}/restated").select(output.columns)
    stamps = lambda df: sorted((r.event_id, r.event_timestamp, r.user_id) for r in df.collect())
    assert stamps(restated) == stamps(output)
    assert H.restate_users(restated, now, f"{scratch}/again", f"{scratch}/incomplete-again").count() == 0
    assert [r.user_id for r in spark.read.parquet(f"{scratch}/incomplete").collect()] == [2]


def test_retention_counts_users_per_cohort(spark):
    active = {1: [1, 2, 2, 4], 2: [1, 4], 3: [2]}
    rows = [(user, utc(2024, 3, day, 23)) for user, days in active.items() for day in days]
    found = user_retention(spark.createDataFrame(rows, "user_id bigint, created timestamp"))
    first, second = date(2024, 3, 1), date(2024, 3, 2)
    assert sorted(map(tuple, found.collect())) == [(first, 0, 2, 2, 1.0), (first, 1, 2, 1, 0.5), (first, 3, 2, 2, 1.0), (second, 0, 1, 1, 1.0)]


def test_rows_of_a_window_belong_to_the_batch_that_brought_them_first(spark):
    messages = message(spark, [("a", 3599, 3598.1, event(1)), ("b", 3601, 3598.2, event(1)), ("c", 3602, 3599.5, event(1)), ("d", 3700, 3590.0, event(2))])
    rows = W.rows_by_batch(messages, users_df(spark, USERS)).collect()
    assert sorted((r.batch_start.hour, r.window_start.second, r.user_id) for r in rows) == [(10, 58, 1), (11, 59, 1)]


def test_messages_take_users_as_known_on_arrival(spark):
    replies = replies_df(spark, [(1, "Ann", utc(2024, 3, 15, 10, 0, 5)), (1, "Anna", utc(2024, 3, 15, 10, 0, 20))])
    messages = message(spark, [("a", 1, 0.1, event(1)), ("b", 7, 0.2, event(1)), ("c", 30, 0.3, event(1)), ("d", 31, 29.0, event(1)), ("e", 32, 29.0, event(2))])
    rows = W.fresh_user_rows(messages, replies).collect()
    assert sorted((r.window_start.second, r.name, r.valid_from.second) for r in rows) == [(0, "Ann", 5), (29, "Anna", 20)]


def test_landing_files_are_loaded_by_path(spark, scratch):
    folder = os.path.join(scratch.replace("file:", ""), "landing")
    os.makedirs(folder)
    with open(f"{folder}/1.json", "w") as file:
        file.write("\n".join([event(1), event(1), "", event(2)]))
    report = B.run_landing_job(spark, folder, users_df(spark, USERS), f"{scratch}/out", f"{scratch}/rejects")
    assert (report.output_rows, report.quarantined_rows) == (2, 1)
    rejected = spark.read.parquet(f"{scratch}/rejects").first()
    assert rejected.file_name.endswith("/1.json") and (rejected.line_no, rejected.reason) == (3, "blank")


class RecordedCalls:
    """A made-up service and index that note each call as a file."""

    def __init__(self, folder):
        self.folder = folder

    def note(self, name):
        with open(f"{self.folder}/{name}-{len(os.listdir(self.folder))}", "w"):
            pass

    def fetch(self, key):
        self.note(f"user-{key}")
        return 200, json.dumps({"id": int(key), "name": f"user {key}", "email": "e", "country": "c"}) if key != "9" else ""

    def open_scroll(self, index, slice_id, slices, page_size, query, fields, keep_alive):
        self.note(f"slice-{slice_id}")
        body = json.loads(event(slice_id + 1, note="not asked for"))
        return "s", [(f"d{slice_id}", json.dumps({f: body[f] for f in fields}))]

    def next_page(self, scroll_id, keep_alive):
        return scroll_id, []

    def clear_scroll(self, scroll_id):
        pass


def test_a_second_run_only_looks_up_new_users(spark, scratch):
    calls = os.path.join(scratch, "calls")
    os.makedirs(calls)
    asked = lambda: sorted(name.split("-")[1] for name in os.listdir(calls))
    run = lambda lines, out: B.run_lookup_job(lines, lambda: RecordedCalls(calls), f"{scratch}/replies", out, f"{out}-rejects")
    lines = lines_df(spark, [event(1), event(1, "blue"), event(2), event(9), "{bad"])
    assert run(lines, f"{scratch}/first").output_rows == 3
    assert asked() == ["1", "2", "9"]
    assert run(lines, f"{scratch}/second").output_rows == 3
    assert asked() == ["1", "2", "9"]
    assert run(lines.union(lines_df(spark, [event(5)], "more")), f"{scratch}/third").output_rows == 4
    assert asked() == ["1", "2", "5", "9"]


def test_the_index_job_reads_every_slice_once(spark, scratch):
    calls = os.path.join(scratch, "calls")
    os.makedirs(calls)
    report = B.run_search_job(spark, lambda: RecordedCalls(calls), "color", users_df(spark, USERS), f"{scratch}/out", f"{scratch}/rejects", slices=4)
    assert (report.output_rows, report.quarantined_rows) == (2, 2)
    assert sorted(name.rsplit("-", 1)[0] for name in os.listdir(calls)) == [f"slice-{i}" for i in range(4)]
