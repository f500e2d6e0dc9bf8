"""The user lookup service: choosing replies, retries, versions and upserts.

A table of recorded replies (lookup_key, status, body, fetched_at) stands for
the service's answers. Choosing one reply per key is a ``min`` over a struct
whose first field orders the replies, an aggregate Spark combines on the map
side; first-k per key is a ``row_number() <= k`` filter, which Spark turns
into a partial per-key limit before the shuffle. A hot key therefore never
sends its whole group to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hueline.functions import json as J
from hueline.operators.users import USER_ATTRS

MAX_ATTEMPTS = 3


def _pick(df: DataFrame, key: str, order: list[Column], fields: list[str]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` tuple (ties: smallest whole row)."""
    best = F.min(F.struct(*[o.alias(f"_o{i}_") for i, o in enumerate(order)], *[F.col(c) for c in fields]))
    return df.groupBy(key).agg(best.alias("_b_")).select(key, *[F.col(f"_b_.{c}").alias(c) for c in fields])


def latest_reply(replies: DataFrame, key: str = "lookup_key", tie: str = "smallest") -> DataFrame:
    """Per key, the reply with the latest fetched_at; ties go to the smallest (or largest) body text."""
    newest_first = -F.unix_micros("fetched_at")
    if tie == "smallest":
        order = [newest_first, F.col("body")]
    else:
        order = [newest_first, _descending_text(F.col("body"))]
    return _pick(replies, key, order, ["status", "body", "fetched_at"])


def _descending_text(text: Column) -> Column:
    """A sort key that orders strings from largest to smallest (by code points).

    The UTF-8 bytes are written in hex with every digit complemented, and a
    'G' (above every hex digit) is appended, so a proper prefix sorts after
    its extensions.
    """
    hexed = F.hex(F.encode(text, "UTF-8"))
    flipped = F.translate(hexed, "0123456789ABCDEF", "FEDCBA9876543210")
    return F.concat(flipped, F.lit("G"))


def lookup_users(keys: DataFrame, replies: DataFrame) -> DataFrame:
    """One answer per distinct key: the latest recorded reply's status, and its body when it is a 200 with content."""
    distinct_keys = keys.select("lookup_key").distinct()
    answers = latest_reply(replies)
    joined = distinct_keys.join(answers, "lookup_key", "left")
    body = F.when((F.col("status") == 200) & (F.col("body") != ""), F.col("body"))
    return joined.select("lookup_key", F.col("status").cast("int").alias("status"), body.alias("body"))


def lookup_with_retries(replies: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per key, replay its replies in fetch order as attempts; stop at the first good reply or after ``max_attempts``.

    A good reply has status 200 and a non-empty JSON object body. Returns
    lookup_key, attempts, status (of the last attempt used), resolved and the
    good body (null when unresolved).
    """
    order = Window.partitionBy("lookup_key").orderBy(F.col("fetched_at").asc(), F.col("body").asc())
    first = replies.withColumn("_attempt_", F.row_number().over(order)).where(F.col("_attempt_") <= max_attempts)
    first = J.with_json(first, "body", "_obj_", objects_only=True).withColumn(
        "_good_", (F.col("status") == 200) & F.col("_obj_").isNotNull()
    )
    # The attempt that ends the sequence: the first good one, else the last one made.
    end = F.min(F.struct(F.when(F.col("_good_"), 0).otherwise(1).alias("bad"),
                         F.when(F.col("_good_"), F.col("_attempt_")).otherwise(-F.col("_attempt_")).alias("pos"),
                         F.col("status"), F.col("body"), F.col("_good_").alias("good"), F.col("_attempt_").alias("n")))
    return first.groupBy("lookup_key").agg(end.alias("_e_")).select(
        "lookup_key",
        F.col("_e_.n").cast("int").alias("attempts"),
        F.col("_e_.status").cast("int").alias("status"),
        F.col("_e_.good").alias("resolved"),
        F.when(F.col("_e_.good"), F.col("_e_.body")).alias("body"),
    )


def usable_user_replies(replies: DataFrame) -> DataFrame:
    """Replies that can refresh a user: status 200, a JSON object body whose id
    (a number or a digit string) equals lookup_key as an integer.

    Returns id, fetched_at, body and the body's name, create_date, email and
    country (absent or JSON null fields give null).
    """
    obj = F.col("_obj_")
    f_id = J.field(obj, "id")
    id_value = F.when(J.is_json_integer(f_id), J.as_bigint(f_id)).when(
        J.is_json_string(f_id) & F.regexp_like(J.as_string(f_id), F.lit(r"^[0-9]+\z")),
        J.as_string(f_id).try_cast("bigint"),
    )
    key_value = F.when(F.regexp_like(F.col("lookup_key"), F.lit(r"^-?[0-9]+\z")), F.col("lookup_key").try_cast("bigint"))
    staged = J.with_json(replies.where(F.col("status") == 200), "body", "_obj_", objects_only=True)
    attrs = ["name", "create_date", "email", "country"]
    return staged.where(obj.isNotNull() & (id_value == key_value)).select(
        id_value.alias("id"),
        "fetched_at",
        "body",
        *[J.as_string(J.field(obj, a)).alias(a) for a in attrs],
    )


def user_dimension_upsert(users: DataFrame, replies: DataFrame) -> DataFrame:
    """The user table after applying, per id, its latest usable reply (ties: largest body).

    Ids with a reply take all four attributes from it (nulls included); ids not
    stored yet are inserted; other users stay as they are. Applying the same
    replies again gives the same table.
    """
    usable = usable_user_replies(replies)
    attrs = ["name", "create_date", "email", "country"]
    newest = _pick(usable, "id", [-F.unix_micros("fetched_at"), _descending_text(F.col("body"))], attrs)
    newest = newest.select("id", F.lit(True).alias("_new_"), *[F.col(a).alias(f"_r_{a}") for a in attrs])
    merged = users.join(newest, "id", "full")
    return merged.select(
        "id",
        *[F.when(F.col("_new_"), F.col(f"_r_{a}")).otherwise(F.col(a)).alias(a) for a in attrs],
    )


def chosen_user_replies(replies: DataFrame) -> DataFrame:
    """The users the lookup service gives, one per key: its latest 200 reply with a JSON object body
    (ties: smallest body), checked so the body's id is a JSON integer equal to the key.

    Returns user_id, name, email, country and ``complete``; keys whose chosen
    reply fails the id check are absent (their events count as unknown).
    """
    key_value = F.when(F.regexp_like(F.col("lookup_key"), F.lit(r"^-?[0-9]+\z")), F.col("lookup_key").try_cast("bigint"))
    candidates = (
        J.with_json(replies.where(F.col("status") == 200), "body", "_obj_", objects_only=True)
        .where(F.col("_obj_").isNotNull())
        .drop("_obj_")
        .withColumn("user_id", key_value)
        .where(F.col("user_id").isNotNull() & (F.col("user_id").cast("string") == F.col("lookup_key")))
    )
    chosen = _pick(candidates, "user_id", [-F.unix_micros("fetched_at"), F.col("body")], ["body"])
    obj = F.col("_obj_")
    f_id = J.field(obj, "id")
    staged = J.with_json(chosen, "body", "_obj_", objects_only=True)
    complete = F.lit(True)
    for a in USER_ATTRS:
        complete = complete & J.is_json_string(J.field(obj, a))
    return staged.where(J.is_json_integer(f_id) & (J.as_bigint(f_id) == F.col("user_id"))).select(
        "user_id",
        *[F.when(J.is_json_string(J.field(obj, a)), J.as_string(J.field(obj, a))).alias(a) for a in USER_ATTRS],
        complete.alias("complete"),
    )


def user_versions(projected: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Change history per id from successive replies: one row per run of equal (name, email, country).

    Replies are ordered by fetched_at (ties: smaller attributes first). To keep
    a hot id from landing in one task, the order is cut into time buckets:
    neighbours are found inside (id, bucket) partitions, and across bucket
    edges through a per-bucket summary whose size depends on the time span,
    not on the number of replies.
    """
    attrs = [F.col(a) for a in USER_ATTRS]
    rows = projected.select("id", "fetched_at", *USER_ATTRS).withColumn(
        "_bucket_", F.floor(F.unix_micros("fetched_at") / F.lit(bucket_seconds * 1_000_000))
    )
    order_cols = [F.col("fetched_at"), *attrs]
    within = Window.partitionBy("id", "_bucket_").orderBy(*order_cols)
    prev_in_bucket = F.lag(F.struct(*attrs)).over(within)

    # Last reply of every (id, bucket), then the previous bucket's last per id.
    last_of_bucket = rows.groupBy("id", "_bucket_").agg(
        F.max(F.struct(F.col("fetched_at"), *attrs)).alias("_last_")
    )
    by_bucket = Window.partitionBy("id").orderBy("_bucket_")
    carry = last_of_bucket.select(
        "id", "_bucket_", F.lag(F.struct(*[F.col(f"_last_.{a}").alias(a) for a in USER_ATTRS])).over(by_bucket).alias("_carry_")
    )
    with_prev = (
        rows.withColumn("_prev_", prev_in_bucket)
        .join(carry, ["id", "_bucket_"], "inner")
        .withColumn("_prev_", F.coalesce("_prev_", "_carry_"))
    )
    same = F.col("_prev_").isNotNull()
    for a in USER_ATTRS:
        same = same & F.col(a).eqNullSafe(F.col(f"_prev_.{a}"))
    starts = with_prev.where(~same).select("id", "_bucket_", "fetched_at", *USER_ATTRS)

    # valid_to: the next start of the same id, found the same way in reverse.
    next_in_bucket = F.lead("fetched_at").over(Window.partitionBy("id", "_bucket_").orderBy(*order_cols))
    first_start = starts.groupBy("id", "_bucket_").agg(F.min("fetched_at").alias("_first_"))
    following = Window.partitionBy("id").orderBy("_bucket_").rowsBetween(1, Window.unboundedFollowing)
    next_bucket_start = first_start.select(
        "id", "_bucket_", F.first("_first_", ignorenulls=True).over(following).alias("_next_")
    )
    return (
        starts.withColumn("_lead_", next_in_bucket)
        .join(next_bucket_start, ["id", "_bucket_"], "inner")
        .select(
            "id", *USER_ATTRS,
            F.col("fetched_at").alias("valid_from"),
            F.coalesce("_lead_", "_next_").alias("valid_to"),
        )
    )
