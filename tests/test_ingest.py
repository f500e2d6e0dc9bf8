import os
import sys
from collections import Counter
from datetime import datetime

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from hueline import schemas as S
from hueline.operators.requests import judge_requests, known_user_requests, unknown_user_requests, validate_requests
from hueline.sinks.index import FolderIndexTransport, read_folder_index
from hueline.streaming.jobs import start_ingest_stream

from helpers import users_df

cloudpickle.register_pickle_by_value(sys.modules[__name__])

USERS = [(1049, "Ann", "a@x", "France"), (7, None, "b@x", "Peru")]
T = datetime(2024, 3, 5, 10, 0, 0, 123456)
REQUESTS = [
    (1, T, "mobile", "1049", None),
    (2, T, "site", "001049", None),
    (3, T, "tablet", None, "source or user id error"),
    (4, T, "", "1049", "source or user id error"),
    (5, T, "tablet", "1049", "source error"),
    (6, T, "Mobile", "99", "source error"),
    (7, T, " site", "1049", "source error"),
    (8, T, "site", "12345", "user not found"),
    (9, T, "site", " 1049", "user not found"),
    (10, T, "site", "-1049", "user not found"),
    (11, T, "site", "abc", "user not found"),
    (12, T, "mobile", "7", None),
    (13, T, "site", "99999999999999999999999", "user not found"),
    (14, T, None, "1049", "source or user id error"),
]


@pytest.fixture()
def requests(spark):
    return spark.createDataFrame([r[:4] for r in REQUESTS], S.REQUEST_SCHEMA)


def test_rules_in_order(spark, requests):
    got = {r.request_id: r for r in judge_requests(requests, users_df(spark, USERS)).collect()}
    assert {k: v.reject_reason for k, v in got.items()} == {r[0]: r[4] for r in REQUESTS}
    ok = got[2]
    assert ok.user_id == 1049 and ok.color in S.COLORS
    assert ok.created == datetime(2024, 3, 5, 10, 0, 0, 123000)
    assert ok.document == (f'{{"color":"{ok.color}","source":"site","user_id":1049,'
                           f'"created":"2024-03-05T10:00:00.123Z"}}')
    assert got[3].document is None and got[3].color is None


def test_semi_and_anti_joins_partition_valid_requests(spark, requests):
    users = users_df(spark, USERS)
    valid = validate_requests(requests).where(F.col("reject_reason").isNull()).count()
    known = known_user_requests(requests, users).count()
    unknown = unknown_user_requests(requests, users).count()
    assert (known, unknown, known + unknown) == (3, 5, valid)


def test_colours_are_uniform(spark):
    rows = [(i, T, "site", "1049") for i in range(7000)]
    judged = judge_requests(spark.createDataFrame(rows, S.REQUEST_SCHEMA), users_df(spark, USERS))
    counts = Counter(r.color for r in judged.collect())
    n = 7000
    bound = 4 * ((1 / 7) * (6 / 7) / n) ** 0.5
    assert set(counts) == set(S.COLORS)
    assert all(abs(c / n - 1 / 7) <= bound for c in counts.values())


def test_ingest_stream_indexes_accepted_and_keeps_rejected(spark, scratch, requests):
    source = os.path.join(scratch, "requests")
    for part in range(3):
        requests.where(F.col("request_id") % 3 == part).coalesce(1).write.parquet(os.path.join(source, str(part)))
    transport = FolderIndexTransport(os.path.join(scratch, "index"))
    transport.recreate("color", S.INDEX_MAPPING)
    folder, generation = transport.folder, transport.generation
    query = start_ingest_stream(spark, source + "/*", users_df(spark, USERS), "color",
                                lambda: FolderIndexTransport(folder, generation), os.path.join(scratch, "rejected"),
                                os.path.join(scratch, "ck"), trigger={"availableNow": True}, max_files_per_trigger=1)
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    docs = read_folder_index(spark, transport, "color").collect()
    assert len(docs) == 3
    rejected = {r.request_id: r.reject_reason for r in spark.read.parquet(os.path.join(scratch, "rejected")).collect()}
    assert rejected == {r[0]: r[4] for r in REQUESTS if r[4] is not None}
