"""Event lines -> typed events, with one rejection reason per bad line.

A line is a valid event when its text (JSON white space around it allowed) is
exactly one strict JSON object in which ``user_id``, ``color``, ``source`` and
``created`` are present and non-null, ``user_id`` is a JSON integer within
signed 64-bit range, the other three are JSON strings, and ``created`` is an
accepted ISO-8601 instant. Extra fields are ignored.

Index documents follow the same rules with two widenings the index mapping
allows: ``user_id`` may be a string of ASCII digits, and ``created`` may be a
JSON integer counting epoch milliseconds.

Everything here is a projection: no shuffle, one pass, whole-stage codegen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hueline import schemas as S
from hueline.functions import json as J
from hueline.functions.timestamps import epoch_millis, with_instant

# Columns added by ``parse_events``.
PARSED_COLUMNS = ["user_id", "color", "source", "created", "created_text", "reason"]


def _digits_to_bigint(s: Column) -> Column:
    return F.when(F.regexp_like(s, F.lit(r"^[0-9]+\z")), s.try_cast("bigint"))


def parse_events(df: DataFrame, text_col: str = "value", index_rules: bool = False) -> DataFrame:
    """Add typed event columns and ``reason`` (null when the line is a valid event).

    Adds ``user_id`` BIGINT, ``color``/``source`` STRING exactly as given,
    ``created`` TIMESTAMP (UTC, milliseconds), ``created_text`` (the raw JSON
    string of ``created`` when it is one) and ``reason``: the first of blank,
    malformed_json, missing_field, bad_type, bad_timestamp that applies.
    Typed columns are null on rejected lines.

    The work is staged in projections (object, fields, field types, instant)
    so every piece is computed once per row and the generated code stays small.
    """
    text = F.col(text_col)
    names = S.EVENT_FIELDS
    staged = J.with_json(df, text_col, "_obj_", objects_only=True)
    staged = staged.select("*", *[J.field(F.col("_obj_"), n).alias(f"_v_{n}") for n in names])
    staged = staged.select(
        "*",
        *[F.when(~J.is_json_null(F.col(f"_v_{n}")), J.json_type(F.col(f"_v_{n}"))).alias(f"_t_{n}") for n in names],
    )
    t_user, t_color, t_source, t_created = (F.col(f"_t_{n}") for n in names)
    v_user, v_created = F.col("_v_user_id"), F.col("_v_created")
    missing = t_user.isNull() | t_color.isNull() | t_source.isNull() | t_created.isNull()

    if index_rules:
        user_text = F.when(t_user == "STRING", J.as_string(v_user))
        user_value = F.when(t_user == "BIGINT", J.as_bigint(v_user)).otherwise(_digits_to_bigint(user_text))
        created_ok_type = t_created.isin("STRING", "BIGINT")
    else:
        user_value = F.when(t_user == "BIGINT", J.as_bigint(v_user))
        created_ok_type = t_created == "STRING"
    bad_type = user_value.isNull() | (t_color != "STRING") | (t_source != "STRING") | ~created_ok_type

    staged = staged.select(
        "*",
        F.when(~missing & ~bad_type, user_value).alias("_user_"),
        F.when(t_created == "STRING", J.as_string(v_created)).alias("created_text"),
    )
    staged = with_instant(staged, "created_text", "_instant_")
    created_value = F.col("_instant_")
    if index_rules:
        created_value = F.when(t_created == "BIGINT", epoch_millis(J.as_bigint(v_created))).otherwise(created_value)
    staged = staged.withColumn("_created_", F.when(F.col("_user_").isNotNull(), created_value))

    reason = (
        F.when(J.is_blank(text), F.lit(S.REASON_BLANK))
        .when(F.col("_obj_").isNull(), F.lit(S.REASON_MALFORMED))
        .when(missing, F.lit(S.REASON_MISSING))
        .when(F.col("_user_").isNull(), F.lit(S.REASON_BAD_TYPE))
        .when(F.col("_created_").isNull(), F.lit(S.REASON_BAD_TIMESTAMP))
    )
    accepted = F.col("reason").isNull()
    # ``observe`` counts the lines and stops Catalyst from pushing later
    # filters on ``reason`` below this point, which would inline (and repeat)
    # the whole parse inside the filter.
    staged = staged.withColumn("reason", reason).observe(
        f"parsed_lines_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("lines")
    )
    out = staged.select(
        *df.columns,
        F.when(accepted, F.col("_user_")).alias("user_id"),
        F.when(accepted, J.as_string(F.col("_v_color"))).alias("color"),
        F.when(accepted, J.as_string(F.col("_v_source"))).alias("source"),
        F.when(accepted, F.col("_created_")).alias("created"),
        "created_text",
        "reason",
    )
    return out


def project_events(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Valid event lines only: file_name, line_no, user_id, color, source, created."""
    return (
        parse_events(lines, text_col)
        .where(F.col("reason").isNull())
        .select("file_name", "line_no", "user_id", "color", "source", "created")
    )


def decode_json(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Each line with ``parsed``: its VARIANT when the text is exactly one strict JSON value, else null."""
    return J.with_json(lines, text_col, "parsed").select("file_name", "line_no", "parsed")


def normalize_timestamps(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Lines whose JSON object has a string ``created``: the raw text and its UTC instant (null if rejected)."""
    obj = F.col("_obj_")
    staged = J.with_json(lines, text_col, "_obj_", objects_only=True).select(
        "file_name", "line_no", J.field(obj, "created").alias("_c_")
    )
    texts = staged.where(J.is_json_string(F.col("_c_"))).select(
        "file_name", "line_no", J.as_string(F.col("_c_")).alias("created_text")
    )
    return with_instant(texts, "created_text", "created")


def lookup_keys(events: DataFrame) -> DataFrame:
    """User id of each event as plain decimal text: the key sent to the user lookup service."""
    return events.select("file_name", "line_no", F.col("user_id").cast("string").alias("lookup_key"))


def filter_created_range(events: DataFrame, start=None, end=None) -> DataFrame:
    """Events with ``start <= created <= end`` (either bound optional, both inclusive)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("created") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("created") <= F.lit(end).cast("timestamp"))
    return events.where(cond)
