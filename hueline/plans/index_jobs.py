"""Loading event documents into the search index.

``run_bulk_load`` recreates the target index with the event mapping and loads
every line that is exactly one strict JSON object (fields unchecked), trimmed
of surrounding white space, under a generated id; every other line, blank
ones included, is skipped and reported with its file and line number.
``index_events`` bulk-indexes encoded events the same way.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hueline import schemas as S
from hueline.functions import json as J
from hueline.sinks.index import generated_ids, index_documents
from hueline.sinks.tables import observed

_SPACE = "^[ \\t\\n\\r]+|[ \\t\\n\\r]+$"


def loadable_lines(lines: DataFrame) -> DataFrame:
    """Each line with ``ok`` (one strict JSON object) and ``document`` (the trimmed text, when ok)."""
    decoded = J.with_json(lines, "value", "_doc_", objects_only=True)
    ok = F.col("_doc_").isNotNull()
    return decoded.select(
        "file_name", "line_no", "value", ok.alias("ok"),
        F.when(ok, F.regexp_replace("value", _SPACE, "")).alias("document"),
    )


@dataclass
class BulkLoadReport:
    run_id: str
    loaded: int
    skipped_lines: int
    documents: DataFrame   # doc_id, file_name, line_no, document
    skipped: DataFrame     # file_name, line_no, value


def run_bulk_load(lines: DataFrame, index: str, transport, transport_factory,
                  mapping: dict = S.INDEX_MAPPING) -> BulkLoadReport:
    """Recreate ``index`` through ``transport`` (on the driver), then bulk-load the loadable lines.

    ``transport_factory`` builds the per-task transport for the same index.
    Document ids derive from the run id, file and line, so a retried task
    rewrites the same ids.
    """
    run_id = uuid.uuid4().hex
    counts = Observation(f"bulk-load-{run_id}")
    classified = loadable_lines(lines).observe(counts, F.count_if(~F.col("ok")).alias("skipped"))
    documents = classified.where("ok").select(
        generated_ids("file_name", "line_no", run_id=run_id).alias("doc_id"), "file_name", "line_no", "document"
    )
    transport.recreate(index, mapping)
    loaded = index_documents(documents.select("doc_id", "document"), index, transport_factory)
    skipped = loadable_lines(lines).where(~F.col("ok")).select("file_name", "line_no", "value")
    return BulkLoadReport(run_id, loaded, observed(counts, "skipped"), documents, skipped)
