"""Bulk indexing of JSON documents into a search index.

Documents (``doc_id``, ``document``) are sent from every partition in bulk
batches: a batch is flushed once it holds ``max_docs`` documents or
``max_bytes`` bytes (the document that crosses the limit is part of the batch
it closes) and at the end of the partition. Each task builds one transport,
so connections are shared by all batches of a partition. Every document is sent
once, and its outcome is kept in a table; if any was refused, one error at the end
counts the refusals and names that table.

Ids are chosen by the caller (deterministic ids make a retried task
overwrite rather than duplicate). Transports:

- :class:`HttpIndexTransport` speaks the Elasticsearch REST API (``_bulk``,
  index create/delete, sliced scroll search) with the standard library.
- :class:`FolderIndexTransport` lets Spark write each load's batches as JSON lines
  under a shared folder -- an export that other jobs or a loader can pick up.
"""

from __future__ import annotations

import base64
import json
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hueline.session import scratch_path, ship_package
from hueline.sinks.tables import observed

NAMED_FAILURES = 20  # refused documents that an error's message names
MAX_DOCS = 1000
MAX_BYTES = 5 * 1024 * 1024

RESULT_SCHEMA = "doc_id string, ok boolean, error_type string, reason string"
BATCH_SCHEMA = "doc_ids array<string>, documents array<string>"


@dataclass
class BulkResult:
    doc_id: str
    ok: bool
    error_type: str | None = None
    reason: str | None = None


class BulkIndexError(RuntimeError):
    """Documents were refused: ``refused`` of ``sent``. All are in the table ``outcomes``, with type and reason."""

    def __init__(self, refused: int, sent: int, outcomes: str, named: list):
        self.refused, self.sent, self.outcomes = refused, sent, outcomes
        listed = "; ".join(f"{r.doc_id} [{r.error_type}] {r.reason}" for r in named)
        more = ", among them" if refused > len(named) else ""
        super().__init__(f"{refused} of {sent} documents failed to index{more}: {listed}. All are listed in {outcomes}")

    def failures(self, spark: SparkSession) -> DataFrame:
        """Every refused document: ``doc_id``, ``error_type``, ``reason``."""
        return refusals(spark, self.outcomes)


def refusals(spark: SparkSession, outcomes: str) -> DataFrame:
    return spark.read.schema(RESULT_SCHEMA).parquet(outcomes).where("not ok").select("doc_id", "error_type", "reason")


def bulk_batches(docs: Iterator[tuple[str, str]], max_docs: int = MAX_DOCS, max_bytes: int = MAX_BYTES):
    """Group (doc_id, document) pairs into batches closed by count or UTF-8 size."""
    batch: list[tuple[str, str]] = []
    size = 0
    for doc_id, document in docs:
        batch.append((doc_id, document))
        size += len(document.encode("utf-8"))
        if len(batch) >= max_docs or size >= max_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class HttpIndexTransport:
    """Elasticsearch-style REST calls over ``urllib`` (one instance per task)."""

    def __init__(self, hosts: list[str], username: str | None = None, password: str | None = None,
                 timeout: float = 30.0, doc_type: str | None = None):
        self.hosts = [h.rstrip("/") for h in hosts]
        self.timeout = timeout
        self.doc_type = doc_type
        self.headers = {"Content-Type": "application/json"}
        if username is not None:
            token = base64.b64encode(f"{username}:{password or ''}".encode()).decode()
            self.headers["Authorization"] = f"Basic {token}"

    def _call(self, method: str, path: str, body: bytes | None = None, content_type: str | None = None):
        last = None
        for host in self.hosts:
            headers = dict(self.headers)
            if content_type:
                headers["Content-Type"] = content_type
            request = urllib.request.Request(f"{host}{path}", data=body, method=method, headers=headers)
            try:
                with urllib.request.urlopen(request, timeout=self.timeout) as response:
                    payload = response.read()
                    return response.status, json.loads(payload) if payload else None
            except urllib.error.HTTPError as error:
                payload = error.read()
                return error.code, json.loads(payload) if payload else None
            except OSError as error:
                last = error
        raise ConnectionError(f"no index host answered: {last}")

    def recreate(self, index: str, mapping: dict) -> None:
        self._call("DELETE", f"/{index}")
        status, body = self._call("PUT", f"/{index}", json.dumps(mapping).encode())
        if status >= 300:
            raise RuntimeError(f"could not create index {index}: {body}")

    def bulk(self, index: str, docs: list[tuple[str, str]]) -> list[BulkResult]:
        action: dict = {"_index": index}
        if self.doc_type:
            action["_type"] = self.doc_type
        lines = []
        for doc_id, document in docs:
            lines.append(json.dumps({"index": {**action, "_id": doc_id}}))
            lines.append(document)
        status, body = self._call("POST", "/_bulk", ("\n".join(lines) + "\n").encode(), "application/x-ndjson")
        if status >= 300 or body is None:
            return [BulkResult(d, False, "http_error", f"status {status}") for d, _ in docs]
        results, items = [], body.get("items", [])
        if len(items) != len(docs):
            return [BulkResult(d, False, "short_reply", f"{len(items)} answers to {len(docs)} documents") for d, _ in docs]
        for (doc_id, _), item in zip(docs, items):
            outcome = next(iter(item.values()))
            error = outcome.get("error")
            if error:
                results.append(BulkResult(doc_id, False, error.get("type"), error.get("reason")))
            else:
                results.append(BulkResult(doc_id, True))
        return results

    def open_scroll(self, index: str, slice_id: int, slices: int, page_size: int, query: dict | None,
                    fields: list[str] | None, keep_alive: str):
        body: dict = {"size": page_size, "query": query or {"match_all": {}}, "sort": ["_doc"]}
        if slices > 1:
            body["slice"] = {"id": slice_id, "max": slices}
        if fields:
            body["_source"] = {"includes": fields}
        status, reply = self._call("POST", f"/{index}/_search?scroll={keep_alive}", json.dumps(body).encode())
        if status >= 300:
            raise RuntimeError(f"search failed on {index}: {reply}")
        return reply.get("_scroll_id"), [(h["_id"], json.dumps(h.get("_source", {}))) for h in reply["hits"]["hits"]]

    def next_page(self, scroll_id: str, keep_alive: str):
        status, reply = self._call("POST", "/_search/scroll",
                                   json.dumps({"scroll": keep_alive, "scroll_id": scroll_id}).encode())
        if status >= 300:
            raise RuntimeError(f"scroll failed: {reply}")
        return reply.get("_scroll_id"), [(h["_id"], json.dumps(h.get("_source", {}))) for h in reply["hits"]["hits"]]

    def clear_scroll(self, scroll_id: str) -> None:
        self._call("DELETE", "/_search/scroll", json.dumps({"scroll_id": [scroll_id]}).encode())


class FolderIndexTransport:
    """An index exported as JSON lines under ``folder/<index>/<generation>``, one line for each bulk batch.

    Spark writes the files, one folder per load, so any file system will do and
    loads add up; a load repeated under its own name replaces itself.
    """

    def __init__(self, folder: str, generation: str | None = None):
        self.folder = folder.rstrip("/")
        self.generation = generation

    def location(self, index: str) -> str:
        if self.generation is None:
            raise RuntimeError("recreate the index first to choose its generation")
        return f"{self.folder}/{index}/{self.generation}"

    def recreate(self, index: str, mapping: dict) -> None:
        """Start a new, empty generation; earlier generations are left for their readers."""
        self.generation = f"gen-{uuid.uuid4().hex[:12]}"
        spark = SparkSession.active()
        spark.createDataFrame([(json.dumps(mapping),)], "value string").coalesce(1).write.text(f"{self.location(index)}/_mapping")

    def load(self, index: str, docs: DataFrame, name: str, max_docs: int, max_bytes: int) -> int:
        """Write one load's documents in bulk batches; returns their number."""
        counts = Observation(f"load-{uuid.uuid4().hex}")

        def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in bulk_batches(_pairs(parts), max_docs, max_bytes):
                ids, documents = zip(*batch)
                yield pd.DataFrame({"doc_ids": [list(ids)], "documents": [list(documents)]})

        ship_package(docs.sparkSession)
        sent = docs.select("doc_id", "document").mapInPandas(batches, BATCH_SCHEMA).observe(counts, F.coalesce(F.sum(F.size("doc_ids")), F.lit(0)).alias("written"))
        sent.write.mode("overwrite").json(f"{self.location(index)}/load={name}")
        return observed(counts, "written")


def _pairs(parts: Iterator[pd.DataFrame]) -> Iterator[tuple[str, str]]:
    for part in parts:
        yield from zip(part["doc_id"], part["document"])


def write_documents(
    docs: DataFrame,
    index: str,
    transport_factory: Callable[[], object],
    max_docs: int = MAX_DOCS,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Lazily bulk-index ``docs`` (doc_id, document); returns one result row per document."""
    ship_package(docs.sparkSession)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for batch in bulk_batches(_pairs(batches), max_docs, max_bytes):
            results = transport.bulk(index, batch)
            yield pd.DataFrame(
                [(r.doc_id, r.ok, r.error_type, r.reason) for r in results],
                columns=["doc_id", "ok", "error_type", "reason"],
            )

    return docs.select("doc_id", "document").mapInPandas(send, RESULT_SCHEMA)


def index_documents(docs: DataFrame, index: str, transport_factory: Callable[[], object],
                    max_docs: int = MAX_DOCS, max_bytes: int = MAX_BYTES, load: str | None = None,
                    outcomes: str | None = None) -> int:
    """Bulk-index ``docs``; returns the number indexed or raises :class:`BulkIndexError`.

    All documents are sent before an error is raised. ``outcomes`` is the folder
    for the table of their outcomes, by default a new one in the shared folder.
    ``load`` names the load in a folder export; repeating a load replaces it.
    """
    spark, transport = docs.sparkSession, transport_factory()
    if isinstance(transport, FolderIndexTransport):
        return transport.load(index, docs, load or uuid.uuid4().hex, max_docs, max_bytes)
    outcomes = outcomes or scratch_path(spark, "bulk-outcomes")
    write_documents(docs, index, transport_factory, max_docs, max_bytes).write.parquet(outcomes)
    sent, indexed = spark.read.schema(RESULT_SCHEMA).parquet(outcomes).agg(F.count(F.lit(1)), F.count_if("ok")).first()
    if sent > indexed:
        raise BulkIndexError(sent - indexed, sent, outcomes, refusals(spark, outcomes).limit(NAMED_FAILURES).collect())
    return indexed


def read_folder_index(spark, transport: FolderIndexTransport, index: str) -> DataFrame:
    """The documents of a folder-exported index generation."""
    batches = spark.read.schema(BATCH_SCHEMA).json(transport.location(index))
    return batches.select(F.inline(F.arrays_zip(F.col("doc_ids").alias("doc_id"), F.col("documents").alias("document"))))


def generated_ids(*cols, run_id: str | None = None):
    """20 URL-safe characters derived from a run id and the given columns (stable across task retries)."""
    run = F.lit(run_id or uuid.uuid4().hex)
    digest = F.unhex(F.sha2(F.concat_ws("\u0001", run, *[F.col(c).cast("string") for c in cols]), 256))
    b64 = F.translate(F.base64(digest), "+/", "-_")
    return F.substring(b64, 1, 20)
