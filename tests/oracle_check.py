"""Run a query on Spark and its DuckDB statement, and compare the rows as multisets."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

from hueline.sources.tables import TABLES


def normalize(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (float, Decimal)):
        return round(float(value), 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    return value


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, [tuple(normalize(v) for v in row) for row in result.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(normalize(v) for v in row) for row in df.collect()]


def compare(spark_df, folder: str, sql: str):
    """Return (columns equal, rows only in Spark, rows only in DuckDB)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    s, d = Counter(s_rows), Counter(d_rows)
    return s_cols == d_cols, s - d, d - s
