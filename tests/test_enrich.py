from collections import Counter

from pyspark.sql import functions as F

from hueline.operators.enrich import (classify_lines, cogroup_by_user, distinct_events, enrich_distinct, enrich_sql,
                                      enrich_sql_fanout, fan_out, flatten_groups)
from hueline.operators.events import parse_events, project_events
from hueline.operators.users import one_user_per_key

from helpers import event, lines_df, users_df

USERS = [(1, "Ann", "ann@example.org", "France"), (2, "Bob", "bob@example.org", "Spain"),
         (4, None, "dee@example.org", "Chile")]


def _events(spark):
    values = [
        event(1, "red"), event(1, "red"), event(1, "blue"),           # user 1: 3 lines, 2 distinct
        event(2, "green", created="2024-03-01T03:00:00-07:00"),       # one instant, two spellings
        event(2, "green", created="2024-03-01T10:00:00Z"),
        event(3, "violet"),                                           # unknown user
        event(4, "indigo"),                                           # incomplete user
    ]
    return project_events(lines_df(spark, values))


def test_distinct_sql_and_fanout_counts(spark):
    events, users = _events(spark), users_df(spark, USERS)
    assert enrich_distinct(events, users).count() == 3
    assert enrich_sql(events, users).count() == 5
    assert enrich_sql_fanout(events, users).count() == 3 * 3 + 2 * 2


def test_fanout_matches_pairs_brute_force(spark):
    rows = [(k, i) for k, n in [(1, 5), (2, 1), (3, 3)] for i in range(n)]
    df = spark.createDataFrame(rows, "k int, i int")
    out = Counter(tuple(r) for r in fan_out(df, ["k"]).collect())
    expected = Counter()
    for k, i in rows:
        expected[(k, i)] += sum(1 for k2, _ in rows if k2 == k)
    assert out == expected


def test_sql_columns_and_order(spark):
    out = enrich_sql(_events(spark), users_df(spark, USERS))
    assert out.columns == ["id", "name", "email", "country", "color", "source", "created"]


def test_duplicating_input_changes_nothing(spark):
    events, users = _events(spark), users_df(spark, USERS)
    once = sorted(enrich_distinct(events, users).collect())
    twice = sorted(enrich_distinct(events.unionByName(events), users).collect())
    assert once == twice
    assert distinct_events(events.unionByName(events)).count() == distinct_events(events).count()


def test_one_user_per_key_never_mixes_records(spark):
    rows = spark.createDataFrame(
        [(1, "Zed", "a@x", "B"), (1, "Amy", "z@x", "A"), (1, "Amy", "z@x", "A"), (2, "Émile", "e@x", "C"),
         (2, "Emile", "e@x", "D")], "id bigint, name string, email string, country string")
    got = {r.id: (r.name, r.email, r.country) for r in one_user_per_key(rows).collect()}
    assert got == {1: ("Amy", "z@x", "A"), 2: ("Emile", "e@x", "D")}


def test_cogroup_and_flatten(spark):
    events, users = _events(spark), users_df(spark, USERS + [(5, "Eve", "eve@example.org", "Peru")])
    groups = {r.user_id: r for r in cogroup_by_user(events, users).collect()}
    assert set(groups) == {1, 2, 3, 4, 5}
    assert len(groups[1].events) == 3 and len(groups[1].users) == 1
    assert groups[3].users == [] and groups[5].events == []
    flat = Counter(tuple(r) for r in flatten_groups(cogroup_by_user(events, users)).collect())
    assert flat == Counter(tuple(r) for r in events.select("user_id", "color", "source", "created").collect())


def test_empty_input_keeps_schema(spark):
    empty = project_events(lines_df(spark, []).where(F.lit(False)))
    out = enrich_distinct(empty, users_df(spark, USERS))
    assert out.count() == 0 and out.columns == ["user_id", "color", "source", "created", "name", "email", "country"]


def test_lines_are_joined_to_users_without_sorting_them(spark, capsys):
    users = users_df(spark, [(1, "Ann", "a@x", "France")])
    joined = classify_lines(parse_events(lines_df(spark, [event(1), event(2), ""])), users)
    assert sorted((r.line_no, r.reason) for r in joined.collect() if r.reason) == [(2, "unknown_user"), (3, "blank")]
    joined.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
