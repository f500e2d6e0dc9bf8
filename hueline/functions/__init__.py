"""Column expressions built from Spark's own functions (no Python UDFs)."""

from hueline.functions.json import parse_object, parse_strict
from hueline.functions.stamps import event_id, processing_time
from hueline.functions.timestamps import format_utc, parse_instant, utc_date

__all__ = [
    "event_id",
    "format_utc",
    "parse_instant",
    "parse_object",
    "parse_strict",
    "processing_time",
    "utc_date",
]
