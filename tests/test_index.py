"""Index connectors against a made-up, in-process transport (no server)."""

import json
import sys
import zlib

import pytest
from pyspark import cloudpickle

from hueline.sinks.index import BulkIndexError, BulkResult, bulk_batches, index_documents
from hueline.sources.index import read_index

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A made-up index: document i has id "d<i>" and body {"n": i}.
DOCS = [(f"d{i}", json.dumps({"n": i, "color": "red"})) for i in range(537)]


class FakeIndex:
    """Serves DOCS in slices by a stable hash of the id; records opened and released cursors in a folder."""

    def __init__(self, log_folder, refuse=()):
        self.log_folder = log_folder
        self.refuse = set(refuse)

    def _log(self, what):
        with open(f"{self.log_folder}/{what}", "w"):
            pass

    def open_scroll(self, index, slice_id, slices, page_size, query, fields, keep_alive):
        docs = [d for d in DOCS if zlib.crc32(d[0].encode()) % slices == slice_id]
        if query and "term" in query:
            docs = [d for d in docs if json.loads(d[1])["n"] == query["term"]["n"]]
        self.pages = [docs[i:i + page_size] for i in range(0, len(docs), page_size)]
        scroll_id = f"s{slice_id}"
        self._log(f"open-{scroll_id}")
        return scroll_id, self._project(self.pages.pop(0) if self.pages else [], fields)

    def _project(self, page, fields):
        if not fields:
            return page
        return [(i, json.dumps({k: v for k, v in json.loads(b).items() if k in fields})) for i, b in page]

    def next_page(self, scroll_id, keep_alive):
        return scroll_id, (self.pages.pop(0) if self.pages else [])

    def clear_scroll(self, scroll_id):
        self._log(f"clear-{scroll_id}")

    def bulk(self, index, docs):
        sizes = f"{len(docs)}-{sum(len(d.encode()) for _, d in docs)}-{docs[0][0]}"
        self._log(f"bulk-{sizes}")
        return [BulkResult(i, i not in self.refuse, "mapper_parsing_exception" if i in self.refuse else None,
                           "made-up refusal" if i in self.refuse else None) for i, _ in docs]


def test_batches_close_on_count_and_bytes():
    docs = [(str(i), "x" * 10) for i in range(2500)]
    assert [len(b) for b in bulk_batches(iter(docs))] == [1000, 1000, 500]
    big = [(str(i), "y" * 400) for i in range(10)]
    # the document that crosses 1000 bytes belongs to the batch it closes
    assert [len(b) for b in bulk_batches(iter(big), max_docs=1000, max_bytes=1000)] == [3, 3, 3, 1]
    assert list(bulk_batches(iter([]))) == []


@pytest.mark.parametrize("slices,page_size", [(1, 100), (4, 100), (7, 1), (3, 179), (16, 10_000)])
def test_every_document_once_and_cursors_released(spark, scratch, slices, page_size):
    import os
    log = os.path.join(scratch, f"log-{slices}-{page_size}")
    os.makedirs(log)
    rows = read_index(spark, "color", lambda: FakeIndex(log), slices=slices, page_size=page_size).collect()
    assert sorted((r.doc_id, r.body) for r in rows) == sorted(DOCS)
    opened = {n[5:] for n in os.listdir(log) if n.startswith("open-")}
    cleared = {n[6:] for n in os.listdir(log) if n.startswith("clear-")}
    assert opened == cleared == {f"s{i}" for i in range(slices)}


def test_fields_and_query_are_passed_through(spark, scratch):
    rows = read_index(spark, "color", lambda: FakeIndex(scratch), slices=2, query='{"term": {"n": 7}}',
                      fields=["n"]).collect()
    assert [(r.doc_id, json.loads(r.body)) for r in rows] == [("d7", {"n": 7})]


def test_page_size_is_checked(spark):
    for bad in (0, 10_001):
        with pytest.raises(ValueError):
            read_index(spark, "color", lambda: None, page_size=bad)


def test_bulk_write_and_one_error_listing_failures(spark, scratch):
    docs = spark.createDataFrame(DOCS, "doc_id string, document string").repartition(3)
    assert index_documents(docs, "color", lambda: FakeIndex(scratch)) == len(DOCS)
    with pytest.raises(BulkIndexError) as caught:
        index_documents(docs, "color", lambda: FakeIndex(scratch, refuse={"d3", "d400"}))
    assert sorted(r.doc_id for r in caught.value.failures(spark).collect()) == ["d3", "d400"]
    assert "mapper_parsing_exception" in str(caught.value)


class RefusingIndex(FakeIndex):
    """Refuses every document and notes each that it was sent."""

    def bulk(self, index, docs):
        with open(f"{self.log_folder}/sent-{docs[0][0]}", "w") as log:
            log.write("\n".join(i for i, _ in docs))
        return [BulkResult(i, False, "made_up", "full") for i, _ in docs]


def test_every_document_is_sent_and_recorded_though_all_are_refused(spark, scratch):
    import glob
    docs = spark.range(40_000).selectExpr("cast(id as string) as doc_id", "'{}' as document").repartition(3)
    with pytest.raises(BulkIndexError, match="40000 of 40000") as caught:
        index_documents(docs, "color", lambda: RefusingIndex(scratch))
    sent = [line for path in glob.glob(f"{scratch}/sent-*") for line in open(path).read().split("\n")]
    assert sorted(sent, key=int) == [str(i) for i in range(40_000)]
    assert caught.value.failures(spark).distinct().count() == 40_000


def test_folder_export_holds_bulk_batches(spark, scratch):
    from hueline.sinks.index import FolderIndexTransport, read_folder_index
    index = FolderIndexTransport(scratch)
    index.recreate("color", {})
    docs = spark.createDataFrame(DOCS, "doc_id string, document string").coalesce(1)
    assert index_documents(docs, "color", lambda: index, max_docs=100) == len(DOCS)
    sizes = [len(r.doc_ids) for r in spark.read.json(index.location("color")).where("doc_ids is not null").collect()]
    assert sorted(sizes) == [37, 100, 100, 100, 100, 100]
    assert sorted(tuple(r) for r in read_folder_index(spark, index, "color").collect()) == sorted(DOCS)


def test_bulk_load_reports_skipped_lines_and_replaces_the_index(spark, scratch):
    from hueline.plans.index_jobs import run_bulk_load
    from hueline.sinks.index import FolderIndexTransport, read_folder_index
    from helpers import lines_df

    index = FolderIndexTransport(scratch)
    lines = lines_df(spark, [' {"a": 1} ', '{"a": 1}', "", "{'a': 1}", "[1]", '{"b": 2} x'])
    for _ in range(2):
        report = run_bulk_load(lines, "color", index, lambda: index)
        assert (report.loaded, report.skipped_lines) == (2, 4)
        assert sorted((r.file_name, r.line_no) for r in report.skipped.collect()) == [("f1.json", i) for i in (3, 4, 5, 6)]
        assert [r.document for r in read_folder_index(spark, index, "color").collect()] == ['{"a": 1}'] * 2
