from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hueline.functions.timestamps import format_utc, with_instant

CASES = [
    ("2020-03-01T10:00:00-07:00", datetime(2020, 3, 1, 17, 0, 0)),
    ("2020-03-01T10:00:00-0700", datetime(2020, 3, 1, 17, 0, 0)),
    ("2020-03-01T10:00:00-07", datetime(2020, 3, 1, 17, 0, 0)),
    ("2020-03-01T10:00:00-00:00", datetime(2020, 3, 1, 10, 0, 0)),
    ("2020-03-01T10:00:00+00:00", datetime(2020, 3, 1, 10, 0, 0)),
    ("2020-03-01T10:00:00+0000", datetime(2020, 3, 1, 10, 0, 0)),
    ("2020-03-01T10:00:00Z", datetime(2020, 3, 1, 10, 0, 0)),
    ("2020-03-01T10:00:00", datetime(2020, 3, 1, 10, 0, 0)),
    ("2020-03-01T10:00:00.123Z", datetime(2020, 3, 1, 10, 0, 0, 123000)),
    ("2020-03-01T10:00:00.12Z", datetime(2020, 3, 1, 10, 0, 0, 120000)),
    ("2020-03-01T10:00:00.1", datetime(2020, 3, 1, 10, 0, 0, 100000)),
    ("2020-03-01T10:00:00.000-07:00", datetime(2020, 3, 1, 17, 0, 0)),
    ("2020-03-01T10:00:00 Europe/Paris", datetime(2020, 3, 1, 9, 0, 0)),
    ("2020-07-01T10:00:00 Europe/Paris", datetime(2020, 7, 1, 8, 0, 0)),
    ("2020-03-01T10:00:00+02:00 Europe/Paris", datetime(2020, 3, 1, 8, 0, 0)),
    ("2020-03-01T10:00:00Z Europe/Paris", datetime(2020, 3, 1, 10, 0, 0)),
    ("2024-02-29T23:59:59+05:30", datetime(2024, 2, 29, 18, 29, 59)),
    ("2020-03-01T10:00:00.123456Z", None),
    ("2020-03-01T10:00:00.1234", None),
    ("2020-03-01", None),
    ("2020-03-01 10:00:00", None),
    ("2020-02-30T10:00:00", None),
    ("2021-02-29T10:00:00Z", None),
    ("2020-03-01T24:00:00Z", None),
    ("2020-03-01T10:60:00Z", None),
    ("2020-3-01T10:00:00Z", None),
    (" 2020-03-01T10:00:00Z", None),
    ("2020-03-01T10:00:00Z ", None),
    ("2020-03-01T10:00:00 Mars/Olympus", None),
    ("2020-03-01T10:00:00+02:00 Mars/Olympus", None),
    ("2020-03-01T10:00:00  Europe/Paris", None),
    ("2020-03-01T10:00:00+2:00", None),
    ("", None),
    (None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    rows = with_instant(df, "t", "ts").orderBy("i").collect()
    return [r.ts for r in rows]


@pytest.mark.parametrize("index", range(len(CASES)))
def test_instant(parsed, index):
    text, expected = CASES[index]
    assert parsed[index] == expected, text


def test_two_spellings_of_one_instant_are_equal(spark):
    df = spark.createDataFrame(
        [("2024-03-05T10:00:00-07:00",), ("2024-03-05T17:00:00Z",), ("2024-03-05T17:00:00.000+00:00",),
         ("2024-03-05T18:00:00 Europe/Paris",), ("2024-03-05T17:00:00",)], "t string")
    assert with_instant(df, "t", "ts").select(F.count_distinct("ts")).first()[0] == 1


def test_format_utc_round_trips(spark):
    df = spark.createDataFrame([("2024-03-05T10:00:00.12-07:00",), ("2024-03-31T23:59:59Z",)], "t string")
    formatted = with_instant(df, "t", "ts").select("ts", format_utc("ts").alias("iso"))
    rows = formatted.collect()
    assert [r.iso for r in rows] == ["2024-03-05T17:00:00.120Z", "2024-03-31T23:59:59.000Z"]
    again = with_instant(formatted, "iso", "ts2").where(F.col("ts") != F.col("ts2")).count()
    assert again == 0


def test_format_utc_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-03-05T10:00:00Z",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert with_instant(df, "t", "ts").select(format_utc("ts")).first()[0] == "2024-03-05T10:00:00.000Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
