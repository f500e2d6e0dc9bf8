"""Output stamps: random event ids and processing time.

Both are non-deterministic by design. Spark reads ``current_timestamp()`` once
per query (once per micro-batch in a stream), so every row of one run shares
one clock reading, and ``uuid()`` draws a random version-4 UUID per row.
Callers may pass their own columns instead, e.g. to make a test repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_id() -> Column:
    """32 lowercase hex digits: a random UUID with its dashes removed."""
    return F.replace(F.expr("uuid()"), F.lit("-"), F.lit(""))


def processing_time() -> Column:
    """One clock reading per query, truncated to milliseconds."""
    return F.timestamp_millis(F.unix_millis(F.current_timestamp()))
