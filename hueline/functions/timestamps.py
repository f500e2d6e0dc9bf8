"""ISO-8601 instants: parsing mixed spellings to UTC, and rendering in UTC.

Accepted text is ``yyyy-MM-ddTHH:mm:ss`` with zero-padded fields and a real
calendar date, then optionally ``.`` and 1 to 3 fraction digits, then
optionally an offset (``Z``, ``+hh``, ``+hhmm`` or ``+hh:mm``, or with ``-``),
then optionally one space and a region zone id such as ``Europe/Paris``. An
offset wins over a zone id, a zone id alone gives that zone's local time and
neither means UTC. Unknown zones, surrounding spaces, four or more fraction
digits, a space instead of ``T`` or a bare date are rejected (null).

The shape is checked with one regular expression and the value computed by
Spark's string to timestamp cast, so calendar checks and zone rules come
from the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Date and time to the second; fraction; offset; zone id.
ISO_INSTANT = (
    r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})"
    r"(?:\.(\d{1,3}))?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?"
    r"(?: ([A-Za-z][A-Za-z0-9_/+-]*))?\z"
)

_UTC_ISO = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str, zones: bool = True) -> Column:
    """UTC instant (TIMESTAMP, millisecond precision) of ISO text, or null if rejected.

    The regular expression checks the shape strictly; Spark's own string to
    timestamp cast then does the arithmetic (calendar checks, offsets and
    region zone rules) without building a formatter per value. Text without
    an offset or zone gets ``Z`` appended, so the session time zone never
    applies. With ``zones=False`` text carrying a zone id is rejected.
    """
    text = _col(text)
    valid = F.regexp_like(text, F.lit(ISO_INSTANT))
    space = F.instr(text, " ")
    has_zone = space > 0
    head = F.when(has_zone, F.substring(text, F.lit(1), space - 1)).otherwise(text)
    has_offset = F.regexp_like(head, F.lit(r"(Z|[+-][0-9:]+)\z"))
    zone_known = F.concat(F.substring(text, 1, 19), F.substring(text, space, F.length(text))).try_cast("timestamp").isNotNull()
    with_offset = F.when(has_zone & ~zone_known, F.lit(None).cast("timestamp")).otherwise(head.try_cast("timestamp"))
    return (
        F.when(~valid, F.lit(None).cast("timestamp"))
        .when(has_zone & F.lit(not zones), F.lit(None).cast("timestamp"))
        .when(has_offset, with_offset)
        .when(has_zone, text.try_cast("timestamp"))
        .otherwise(F.concat(text, F.lit("Z")).try_cast("timestamp"))
    )


def with_instant(df: DataFrame, text_col: str, out_col: str, bare_dates: bool = False, zones: bool = True) -> DataFrame:
    """Add ``out_col``: :func:`parse_instant` of ``text_col``.

    ``bare_dates`` also accepts ``yyyy-MM-dd`` (midnight UTC); ``zones=False``
    rejects text carrying a zone id.
    """
    text = F.col(text_col)
    result = parse_instant(text, zones=zones)
    if bare_dates:
        bare = F.regexp_like(text, F.lit(r"^\d{4}-\d{2}-\d{2}\z"))
        result = F.when(bare, F.concat(text, F.lit("T00:00:00Z")).try_cast("timestamp")).otherwise(result)
    return df.withColumn(out_col, result)


def epoch_millis(value: Column) -> Column:
    """TIMESTAMP of a count of milliseconds since the epoch; null outside of the type's range."""
    most = (2**63 - 1) // 1000
    return F.when(value.between(-most, most), F.timestamp_millis(value))


def truncate_millis(ts: Column | str) -> Column:
    """Drop sub-millisecond digits (independent of the session time zone)."""
    return F.timestamp_millis(F.unix_millis(_col(ts)))


def utc_wall_time(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as TIMESTAMP_NTZ, whatever the session time zone."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), start)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wall_time(ts))


def format_utc(ts: Column | str) -> Column:
    """Render an instant as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC."""
    return F.date_format(utc_wall_time(ts), _UTC_ISO)


def floor_seconds(ts: Column | str, seconds: int) -> Column:
    """Epoch-aligned start of the ``seconds``-long interval holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
