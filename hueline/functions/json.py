"""Strict JSON decoding and JSON type tests as built-in Spark expressions.

Spark's ``try_parse_json`` rejects single quotes, comments, NaN and repeated
keys, but stops after the first value, so ``{"a":1} junk`` would pass. To
accept exactly one value (with JSON white space around it) the text is parsed
inside a two-element array whose second element is a hash of the text:
``[<text>\\n,<xxhash64(text)>]``. Trailing text either breaks the parse or
shifts the hash out of the second slot, and the newline stops an unterminated
string from swallowing the suffix. Everything stays inside the JVM, in one
parse per row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON's own white space: space, tab, line feed and carriage return.
_JSON_SPACE = "[ \\t\\n\\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_strict(text: Column | str) -> Column:
    """VARIANT of ``text`` if it is exactly one strict JSON value, else null."""
    text = _col(text)
    guard = F.xxhash64(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n,"), guard.cast("string"), F.lit("]")))
    ok = (F.try_variant_get(wrapped, "$[1]", "bigint") == guard) & F.variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(ok, F.variant_get(wrapped, "$[0]", "variant"))


def with_json(df: DataFrame, text_col: str, out_col: str, objects_only: bool = False) -> DataFrame:
    """Add ``out_col``: the VARIANT of ``text_col`` when it is exactly one strict JSON value
    (an object, with ``objects_only``), else null.

    Same result as :func:`parse_strict`, staged so the text is hashed and
    parsed once per row; use this form in plans over large inputs.
    """
    text = F.col(text_col)
    staged = df.withColumn("_jg_", F.xxhash64(text))
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n,"), F.col("_jg_").cast("string"), F.lit("]")))
    if objects_only:
        wrapped = F.when(starts_object(text), wrapped)
    staged = staged.withColumn("_jw_", wrapped)
    w = F.col("_jw_")
    ok = (F.try_variant_get(w, "$[1]", "bigint") == F.col("_jg_")) & F.variant_get(w, "$[2]", "variant").isNull()
    decoded = staged.withColumn(out_col, F.when(ok, F.variant_get(w, "$[0]", "variant"))).drop("_jg_", "_jw_")
    # Later filters on the decoded value stay above this point: pushed further
    # down they would repeat the parse inside the filter (and, below a
    # repartition, run it before the work is spread over the cores).
    return decoded.observe(f"decoded_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("rows"))


def is_blank(text: Column | str) -> Column:
    """True for empty text or text of white space only."""
    return F.regexp_like(_col(text), F.lit("^\\s*$"))


def starts_object(text: Column | str) -> Column:
    """True when the first non-space character of the text opens an object."""
    return F.regexp_like(_col(text), F.lit(f"^{_JSON_SPACE}*\\{{"))


def parse_object(text: Column | str) -> Column:
    """VARIANT of ``text`` if it is exactly one strict JSON object, else null."""
    return F.when(starts_object(text), parse_strict(text))


def field(value: Column, name: str) -> Column:
    """The top-level field ``name`` of a VARIANT object (SQL null if absent)."""
    return F.variant_get(value, f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    """Spark's type name of a VARIANT scalar: BIGINT, STRING, DOUBLE, BOOLEAN, VOID, DECIMAL(p,s), ..."""
    return F.schema_of_variant(value)


def is_json_null(value: Column) -> Column:
    """True for an absent field or a JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_json_integer(value: Column) -> Column:
    """True for a JSON integer within signed 64-bit range (no fraction, exponent or quotes)."""
    return json_type(value) == F.lit("BIGINT")


def is_json_string(value: Column) -> Column:
    return json_type(value) == F.lit("STRING")


def as_bigint(value: Column) -> Column:
    return F.try_variant_get(value, "$", "bigint")


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")
