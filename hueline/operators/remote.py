"""Remote calls from Spark tasks: one shared client per partition, bounded concurrency.

``async_lookup`` applies a call (e.g. ``GET /users/{id}``) to every row of a
frame with ``mapInPandas``: each task builds one client, runs up to
``concurrency`` calls at a time on a thread pool, retries failed calls
(exceptions and 5xx replies) up to ``retries`` times, and returns the key,
status and body of each call in Arrow batches. Callers should pass distinct
keys -- the lookup join (:func:`lookup_join`) does -- so each key is fetched
once however many events carry it.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hueline.session import ship_package
from hueline.sinks.tables import read_table

RESULT_SCHEMA = "lookup_key string, status int, body string"
REPLY_SCHEMA = f"{RESULT_SCHEMA}, fetched_at timestamp"


class HttpUserClient:
    """GET ``url_template.format(key=...)``; returns (status, body text)."""

    def __init__(self, url_template: str, timeout: float = 5.0):
        self.url_template = url_template
        self.timeout = timeout

    def fetch(self, key: str) -> tuple[int, str]:
        request = urllib.request.Request(self.url_template.format(key=key), method="GET")
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", "replace")


def _call_with_retries(client, key: str, retries: int, backoff: float) -> tuple[int | None, str | None]:
    status, body = None, None
    for attempt in range(retries + 1):
        try:
            status, body = client.fetch(key)
            if status < 500:
                return status, body
        except (OSError, HTTPException) as error:  # network errors and timeouts are retried
            status, body = None, f"{type(error).__name__}: {error}"
        if attempt < retries:
            time.sleep(backoff * (2 ** attempt))
    return status, body


def async_lookup(
    keys: DataFrame,
    client_factory: Callable[[], object],
    key_col: str = "lookup_key",
    concurrency: int = 16,
    retries: int = 2,
    backoff: float = 0.1,
) -> DataFrame:
    """``lookup_key``, ``status`` and ``body`` of one call per row of ``keys``."""
    ship_package(keys.sparkSession)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for pdf in batches:
                batch_keys = [str(k) for k in pdf[key_col]]
                replies = list(pool.map(lambda k: _call_with_retries(client, k, retries, backoff), batch_keys))
                yield pd.DataFrame({
                    "lookup_key": batch_keys,
                    "status": pd.array([s for s, _ in replies], dtype="Int32"),
                    "body": [b for _, b in replies],
                })

    return keys.select(F.col(key_col).cast("string").alias(key_col)).mapInPandas(call, RESULT_SCHEMA)


def lookup_join(events: DataFrame, client_factory: Callable[[], object], **options) -> DataFrame:
    """Fetch each distinct user id of ``events`` once; returns lookup_key, status, body."""
    keys = events.select(F.col("user_id").cast("string").alias("lookup_key")).distinct()
    return async_lookup(keys, client_factory, **options)


def fetch_new_replies(keys: DataFrame, client_factory: Callable[[], object], table: str, **options) -> DataFrame:
    """Replies for all ``keys``, calling the service only for those that ``table`` doesn't answer yet.

    The table keeps ``lookup_key, status, body, fetched_at`` of every call and is
    created if absent. Keys whose calls failed (no status, or 5xx) are asked for again next time.
    """
    spark = keys.sparkSession
    answered = read_table(spark, table, schema=REPLY_SCHEMA).where("status < 500").select("lookup_key")
    new = keys.select("lookup_key").distinct().join(answered, "lookup_key", "left_anti")
    async_lookup(new, client_factory, **options).withColumn("fetched_at", F.current_timestamp()).write.mode("append").parquet(table)
    return read_table(spark, table)
