"""Reading a search index in parallel slices and pages.

One Spark task per slice opens a scroll cursor for its slice, reads pages of
``page_size`` hits until a page comes back empty, and always releases the
cursor. Every document lands in exactly one slice, so the union of the tasks
is the index; no page is ever held beyond the one being emitted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from hueline.session import ship_package

MIN_PAGE, MAX_PAGE = 1, 10_000


def read_index(
    spark: SparkSession,
    index: str,
    transport_factory: Callable[[], object],
    slices: int = 1,
    page_size: int = 100,
    query: str | None = None,
    fields: list[str] | None = None,
    keep_alive: str = "5m",
) -> DataFrame:
    """``doc_id`` and ``body`` (the stored document without its id) of every matching document.

    ``query`` is the index's own query text, passed through unparsed (all
    documents when absent); ``fields`` limits the stored fields returned.
    """
    if not MIN_PAGE <= page_size <= MAX_PAGE:
        raise ValueError(f"page_size must be between {MIN_PAGE} and {MAX_PAGE}, got {page_size}")
    if slices < 1:
        raise ValueError("slices must be at least 1")
    parsed_query = json.loads(query) if query else None
    ship_package(spark)

    def read_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            for slice_id in pdf["id"]:
                scroll_id, hits = transport.open_scroll(index, int(slice_id), slices, page_size, parsed_query,
                                                        fields, keep_alive)
                try:
                    while hits:
                        yield pd.DataFrame(hits, columns=["doc_id", "body"])
                        scroll_id, hits = transport.next_page(scroll_id, keep_alive)
                finally:
                    if scroll_id:
                        transport.clear_scroll(scroll_id)

    slice_ids = spark.range(0, slices, 1, numPartitions=slices)
    return slice_ids.mapInPandas(read_slices, "doc_id string, body string")
