"""Colour ingest requests: validation, user checks, colour assignment, documents.

Each request is judged on its own by an ordered chain of rules (the first
that applies wins): a missing or empty source or id, then a source that is
not exactly ``mobile`` or ``site``, then an id that is not all ASCII digits or
names no stored user. Accepted requests get a random colour, the request time
(truncated to milliseconds) and a JSON document for the event index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hueline import schemas as S
from hueline.functions.timestamps import format_utc, truncate_millis


def validation_reason() -> Column:
    """Reason a request fails validation (source and id checks only), else null."""
    missing = F.col("source").isNull() | (F.col("source") == "") | F.col("id").isNull() | (F.col("id") == "")
    return (
        F.when(missing, F.lit(S.REQUEST_MISSING))
        .when(~F.col("source").isin(*S.SOURCES), F.lit(S.REQUEST_BAD_SOURCE))
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """request_id, source, id and reject_reason (null when the request passes validation)."""
    return requests.select("request_id", "source", "id", validation_reason().alias("reject_reason"))


def requested_user_id() -> Column:
    """The id path segment as an integer when it is all ASCII digits (leading zeros allowed), else null."""
    return F.when(F.regexp_like(F.col("id"), F.lit(r"^[0-9]+\z")), F.col("id").try_cast("bigint"))


def _with_user_match(requests: DataFrame, users: DataFrame) -> DataFrame:
    ids = users.select(F.col("id").alias("_uid_"))
    keyed = requests.withColumn("_key_", requested_user_id())
    return keyed.join(ids, keyed["_key_"] == ids["_uid_"], "left")


def known_user_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests that pass validation and name a stored user (semi join), with the matched user_id."""
    valid = requests.where(validation_reason().isNull()).withColumn("user_id", requested_user_id())
    ids = users.select(F.col("id").alias("_uid_"))
    return valid.join(ids, valid["user_id"] == ids["_uid_"], "left_semi").select("request_id", "source", "id", "user_id")


def unknown_user_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests that pass validation but name no stored user (anti join), rejected as user not found."""
    valid = requests.where(validation_reason().isNull()).withColumn("_key_", requested_user_id())
    ids = users.select(F.col("id").alias("_uid_"))
    return valid.join(ids, valid["_key_"] == ids["_uid_"], "left_anti").select(
        "request_id", "source", "id", F.lit(S.REQUEST_UNKNOWN_USER).alias("reject_reason")
    )


def random_color(seed: int | None = None) -> Column:
    """One of the seven colours, drawn uniformly and independently per row."""
    palette = F.array(*[F.lit(c) for c in S.COLORS])
    pick = (F.floor(F.rand(seed) * len(S.COLORS)) + 1).cast("int")
    return F.element_at(palette, pick)


def event_document(color: Column, source: Column, user_id: Column, created: Column) -> Column:
    """The index document {color, source, user_id (a number), created (UTC text with milliseconds and Z)}."""
    return F.to_json(
        F.struct(color.alias("color"), source.alias("source"), user_id.alias("user_id"), format_utc(created).alias("created"))
    )


def judge_requests(requests: DataFrame, users: DataFrame, color: Column | None = None) -> DataFrame:
    """Every request with its outcome: accepted rows carry user_id, colour, created and the document.

    Columns: request_id, received_at, source, user_id, color, created, document, reject_reason.
    """
    matched = _with_user_match(requests, users)
    reason = F.coalesce(validation_reason(), F.when(F.col("_uid_").isNull(), F.lit(S.REQUEST_UNKNOWN_USER)))
    staged = matched.withColumn("reject_reason", reason)
    accepted = F.col("reject_reason").isNull()
    staged = (
        staged.withColumn("user_id", F.when(accepted, F.col("_key_")))
        .withColumn("color", F.when(accepted, random_color() if color is None else color))
        .withColumn("created", F.when(accepted, truncate_millis("received_at")))
    )
    return staged.select(
        "request_id",
        "received_at",
        "source",
        "user_id",
        "color",
        "created",
        F.when(accepted, event_document(F.col("color"), F.col("source"), F.col("user_id"), F.col("created"))).alias("document"),
        "reject_reason",
    )
