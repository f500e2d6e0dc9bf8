"""The user dimension: completeness, reply projection and one record per id.

Picking one record per key uses ``min``/``max`` over a struct, an aggregate
Spark computes partially on each map task before the shuffle, so a hot user
with millions of rows sends one partial row per task, never its whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hueline.functions import json as J

USER_ATTRS = ["name", "email", "country"]


def is_complete():
    """A user the jobs can enrich with: name, email and country all present."""
    return F.col("name").isNotNull() & F.col("email").isNotNull() & F.col("country").isNotNull()


def user_status(users: DataFrame) -> DataFrame:
    """``id``, the three attributes and ``complete`` for each stored user."""
    return users.select("id", *USER_ATTRS, is_complete().alias("complete"))


def validate_users(users: DataFrame) -> DataFrame:
    """Users the jobs cannot use, with the first missing attribute as the reason."""
    reason = (
        F.when(F.col("name").isNull(), F.lit("missing_name"))
        .when(F.col("email").isNull(), F.lit("missing_email"))
        .when(F.col("country").isNull(), F.lit("missing_country"))
    )
    return users.select("id", reason.alias("reason")).where(F.col("reason").isNotNull())


def project_users(replies: DataFrame) -> DataFrame:
    """Complete user records from lookup replies (status 200, a strict JSON object
    whose id is a JSON integer and name/email/country are non-null strings).

    Returns lookup_key, fetched_at, id, name, email, country; one row per reply.
    """
    staged = J.with_json(replies.where(F.col("status") == 200), "body", "_obj_", objects_only=True)
    obj = F.col("_obj_")
    f_id = J.field(obj, "id")
    checks = J.is_json_integer(f_id)
    for name in USER_ATTRS:
        checks = checks & J.is_json_string(J.field(obj, name))
    return staged.where(obj.isNotNull() & checks).select(
        "lookup_key",
        "fetched_at",
        J.as_bigint(f_id).alias("id"),
        *[J.as_string(J.field(obj, name)).alias(name) for name in USER_ATTRS],
    )


def one_user_per_key(users: DataFrame, key: str = "id") -> DataFrame:
    """One whole record per key: the smallest (name, email, country) by code points.

    Fields of different records are never mixed. Spark compares strings by
    their UTF-8 bytes, which orders them by Unicode code point.
    """
    best = F.min(F.struct(*[F.col(c) for c in USER_ATTRS])).alias("_best_")
    return users.groupBy(key).agg(best).select(key, *[F.col(f"_best_.{c}").alias(c) for c in USER_ATTRS])


def user_by_id(users: DataFrame, ids: DataFrame, id_col: str = "user_id") -> DataFrame:
    """Stored user rows whose id is in ``ids`` (a left semi join; each user at most once)."""
    keys = ids.select(F.col(id_col).alias("_key_")).distinct()
    return users.join(keys, users["id"] == keys["_key_"], "left_semi")


def users_without_events(users: DataFrame, events: DataFrame) -> DataFrame:
    """Users whose id carries no valid event (left anti join)."""
    keys = events.select(F.col("user_id").alias("_key_")).distinct()
    return users.join(keys, users["id"] == keys["_key_"], "left_anti").select("id", "name")
