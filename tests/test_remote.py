"""The remote-call operator with a made-up client (no server)."""

import os
import sys

from pyspark import cloudpickle

from hueline.operators.remote import async_lookup, lookup_join

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyClient:
    """Made-up user service: key "k<n>" answers 200 with a body, every third key fails twice first."""

    def __init__(self, log):
        self.log = log
        self.failures = {}

    def fetch(self, key):
        with open(os.path.join(self.log, f"call-{key}-{os.getpid()}-{len(self.failures.get(key, ''))}"), "w"):
            pass
        n = int(key[1:]) if key.startswith("k") else -1
        if n < 0:
            return 404, "<html>not found</html>"
        if n % 3 == 0 and len(self.failures.get(key, "")) < 2:
            self.failures[key] = self.failures.get(key, "") + "x"
            if n % 2:
                raise TimeoutError("made-up timeout")
            return 500, '{"error":"made-up database error"}'
        return 200, f'{{"id":{n}}}'


def test_retries_until_success(spark, scratch):
    keys = spark.createDataFrame([(f"k{i}",) for i in range(60)] + [("bad",)], "lookup_key string").repartition(4)
    rows = {r.lookup_key: (r.status, r.body) for r in async_lookup(keys, lambda: FlakyClient(scratch), retries=2,
                                                                  backoff=0.0).collect()}
    assert len(rows) == 61
    assert all(rows[f"k{i}"] == (200, f'{{"id":{i}}}') for i in range(60))
    assert rows["bad"] == (404, "<html>not found</html>")


def test_gives_up_after_retries(spark, scratch):
    keys = spark.createDataFrame([("k3",), ("k6",)], "lookup_key string")
    rows = {r.lookup_key: r for r in async_lookup(keys, lambda: FlakyClient(scratch), retries=0, backoff=0.0).collect()}
    assert rows["k6"].status == 500
    assert rows["k3"].status is None and "TimeoutError" in rows["k3"].body


def test_one_call_per_distinct_user(spark, scratch):
    events = spark.createDataFrame([(1,), (1,), (2,), (1,)], "user_id bigint")
    log = os.path.join(scratch, "calls")
    os.makedirs(log)
    rows = lookup_join(events, lambda: FlakyClient(log), backoff=0.0).collect()
    assert sorted(r.lookup_key for r in rows) == ["1", "2"]
    assert sorted(n.split("-")[1] for n in os.listdir(log)) == ["1", "2"]
