"""Small builders for test inputs."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from hueline import schemas as S

LINE_SCHEMA = "file_name string, line_no bigint, value string"


def lines_df(spark, values, file_name="f1.json"):
    rows = [(file_name, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def event(user_id, color="red", source="site", created="2024-03-01T10:00:00Z", **extra):
    body = {"user_id": user_id, "color": color, "source": source, "created": created}
    body.update(extra)
    return json.dumps(body)


def users_df(spark, rows):
    """rows: (id, name, email, country) with create_date left empty."""
    return spark.createDataFrame([(i, n, "2023-01-01 00:00:00", e, c) for i, n, e, c in rows], S.USER_SCHEMA)


def utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


def as_naive_utc(ts):
    """Spark returns naive datetimes in the driver's local zone; tests run with UTC sessions."""
    return ts.replace(tzinfo=None) if ts is not None else None
