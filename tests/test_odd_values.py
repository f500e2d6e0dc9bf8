"""Values at the edges of what is accepted, in sessions of two time zones. Damaged texts are made up."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from hueline import schemas as S
from hueline.functions.timestamps import epoch_millis, format_utc, parse_instant
from hueline.operators.documents import conform_documents
from hueline.operators.enrich import cogroup_by_user, enrich_sql_fanout, flatten_groups
from hueline.operators.events import filter_created_range
from hueline.operators.reports import approx_distinct_users_by_color
from hueline.operators.requests import known_user_requests
from hueline.operators.skew import join_plan
from hueline.sinks.index import FolderIndexTransport, index_documents, read_folder_index


@pytest.fixture(params=["UTC", "America/Los_Angeles"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def one(df):
    return [row[0] for row in df.collect()]


def test_a_trailing_newline_is_rejected(spark, zone):
    texts = spark.createDataFrame([("2024-03-01T10:00:00Z",), ("2024-03-01T10:00:00Z\n",)], "t string")
    assert one(texts.select(parse_instant("t").isNotNull())) == [True, False]
    requests = spark.createDataFrame([(1, datetime(2024, 3, 1), "site", "1"), (2, datetime(2024, 3, 1), "site", "1\n")], S.REQUEST_SCHEMA)
    users = spark.createDataFrame([(1, "n", "2024", "e", "c")], S.USER_SCHEMA)
    assert [r.request_id for r in known_user_requests(requests, users).collect()] == [1]


def test_instants_print_in_utc_in_a_repeated_hour(spark, zone):
    seconds = int(datetime(2024, 11, 3, 9, 30, tzinfo=timezone.utc).timestamp())
    assert one(spark.range(1).select(format_utc(F.timestamp_seconds(F.lit(seconds))))) == ["2024-11-03T09:30:00.000Z"]


def test_milliseconds_out_of_range_are_null(spark):
    values = spark.createDataFrame([(0,), (2**63 - 1,), (-(2**63),)], "v bigint")
    assert one(values.select(epoch_millis(F.col("v")).isNotNull())) == [True, False, False]


def test_documents_with_large_numbers_conform(spark):
    body = '{"created": 9223372036854775807, "user_id": 123456789012345678901, "color": "red", "source": "site"}'
    row = conform_documents(spark.createDataFrame([("d", "color", body)], "doc_id string, index_name string, body string")).first()
    assert (row.created, row.user_id, row.color) == (None, "123456789012345678901", "red")


def test_created_bounds_are_utc(spark, zone):
    hours = spark.range(48).select(F.timestamp_seconds(F.col("id") * 3600).alias("created"), F.lit(1).alias("user_id"), F.lit("red").alias("color"), F.lit("site").alias("source"), F.lit("f").alias("file_name"), F.col("id").alias("line_no"))
    assert filter_created_range(hours, "1970-01-01 10:00:00.000Z", "1970-01-01 11:59:59.999Z").count() == 2


def test_small_groups_are_counted_exactly(spark):
    events = spark.createDataFrame([("red", i % 19) for i in range(60)] + [("blue", 1)], "color string, user_id bigint")
    assert {r.color: round(r.approx_users, 3) for r in approx_distinct_users_by_color(events).collect()} == {"red": 19, "blue": 1}


def test_only_integers_and_texts_are_user_keywords(spark):
    values = ["5", "5.0", "5.5", '"5.0"', "-3", "1e2", "true", "null", "12345678901234567890"]
    docs = spark.createDataFrame([(v, "color", f'{{"user_id": {v}}}') for v in values], "doc_id string, index_name string, body string")
    found = {r.doc_id: r.user_id for r in conform_documents(docs).collect()}
    assert found == {**dict.fromkeys(values), "5": "5", '"5.0"': "5.0", "-3": "-3", "12345678901234567890": "12345678901234567890"}


def test_a_hot_user_fans_out_in_several_tasks(spark):
    # Neither a broadcast nor merged partitions: the rows are dealt as those of a large table.
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        events = spark.range(300).select(F.lit(7).cast("bigint").alias("user_id"), F.concat(F.lit("c"), "id").alias("color"), F.lit("site").alias("source"), F.timestamp_seconds("id").alias("created"))
        users = spark.createDataFrame([(7, "n", "2024", "e", "c")], S.USER_SCHEMA)
        parts = enrich_sql_fanout(events, users).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r["count"] for r in parts) == 300**2
    assert len(parts) >= 4 and max(r["count"] for r in parts) < 300**2 / 2


def test_only_hot_keys_are_split(spark):
    hot, cold = spark.range(4000).select(F.lit(7).alias("k"), "id"), spark.range(6000).select((F.col("id") % 600 + 100).alias("k"), "id")
    nobody = spark.range(50).select(F.lit(None).cast("bigint").alias("k"), "id")
    plan = {r.k: r for r in join_plan(hot.union(cold).union(nobody), "k").collect()}
    assert len(plan) == 601 and sum(r.rows for r in plan.values()) == 10_000
    assert plan[7].rows == 4000 and plan[7].share == 0.4 and plan[7].parts > 20 and plan[7].largest_part < 2 * 4000 / plan[7].parts
    assert all(r.parts == 1 and r.largest_part == r.rows == 10 for k, r in plan.items() if k != 7)
    assert join_plan(cold.limit(0), "k").count() == 0


def test_no_block_holds_a_whole_hot_user(spark):
    events = spark.range(2000).select(F.lit(7).cast("bigint").alias("user_id"), F.col("id").cast("string").alias("file_name"), F.lit("red").alias("color"), F.lit("site").alias("source"), F.timestamp_seconds(F.lit(0)).alias("created"))
    users = spark.createDataFrame([(7, "n", "2024", "e", "c"), (8, "n", "2024", "e", "c")], S.USER_SCHEMA)
    sizes = [len(r.events) for r in cogroup_by_user(events, users, block_rows=100).collect()]
    assert sum(sizes) == 2000 and max(sizes) < 200 and sizes.count(0) == 1
    assert flatten_groups(cogroup_by_user(events, users, block_rows=100)).count() == 2000


def test_loads_add_up_and_a_repeated_load_replaces_itself(spark, scratch):
    index = FolderIndexTransport(scratch)
    index.recreate("color", S.INDEX_MAPPING)
    docs = lambda start: spark.range(start, start + 10).select(F.col("id").cast("string").alias("doc_id"), F.lit("{}").alias("document"))
    for start, load in ((0, "batch-0"), (10, "batch-1"), (20, "batch-2"), (10, "batch-1")):
        assert index_documents(docs(start), "color", lambda: index, load=load) == 10
    assert sorted(int(r.doc_id) for r in read_folder_index(spark, index, "color").collect()) == list(range(30))
