"""Search-index documents: declared field types, field selection, copies, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hueline import schemas as S
from hueline.functions import json as J
from hueline.functions.timestamps import epoch_millis, with_instant
from hueline.operators.events import parse_events


def index_documents(indexed: DataFrame, index_name: str) -> DataFrame:
    """Documents of one index (doc_id, body); other indices are not read."""
    return indexed.where(F.col("index_name") == index_name).select("doc_id", "body")


def conform_documents(indexed: DataFrame) -> DataFrame:
    """Apply the index mapping's types: created as a date or epoch milliseconds, user_id as a keyword.

    Rows whose body is not one strict JSON object are absent.
    """
    staged = J.with_json(indexed, "body", "_obj_", objects_only=True).where(F.col("_obj_").isNotNull())
    obj = F.col("_obj_")
    created = J.field(obj, "created")
    user = J.field(obj, "user_id")
    staged = staged.withColumn("_ct_", F.when(J.is_json_string(created), J.as_string(created)))
    staged = with_instant(staged, "_ct_", "_cd_", bare_dates=True, zones=False)
    created_text = F.col("_ct_")
    created_ts = (
        F.when(J.is_json_integer(created), epoch_millis(J.as_bigint(created)))
        .when(F.regexp_like(created_text, F.lit(r"^[0-9]+\z")), epoch_millis(created_text.try_cast("bigint")))
        .otherwise(F.col("_cd_"))
    )
    user_text = J.as_string(user)
    # Whole numbers beyond 64 bits are decimals to the parser; so is 5.0, which is no integer.
    beyond = F.regexp_like(user_text, F.lit(r"^-?[0-9]+\z")) & user_text.try_cast("bigint").isNull()
    user_kw = F.when(J.is_json_string(user) | J.is_json_integer(user) | beyond, user_text)
    return staged.select(
        "doc_id",
        "index_name",
        created_ts.alias("created"),
        user_kw.alias("user_id"),
        *[F.when(J.is_json_string(J.field(obj, f)), J.as_string(J.field(obj, f))).alias(f) for f in ("source", "color")],
    )


def select_fields(documents: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Keep only the named top-level fields of each JSON object body, values unchanged.

    Absent fields are left out; bodies that are not JSON objects give null.
    """
    fields = fields or ["color", "source", "user_id", "created"]
    obj = F.col("_obj_")
    kept = F.to_json(F.struct(*[J.field(obj, f).alias(f) for f in fields]))
    return J.with_json(documents, "body", "_obj_", objects_only=True).select(
        "doc_id", F.when(obj.isNotNull(), kept).alias("fields")
    )


def index_events(documents: DataFrame) -> DataFrame:
    """Valid events of index documents under the index rules (digit-string ids, epoch-millisecond dates)."""
    return (
        parse_events(documents, "body", index_rules=True)
        .where(F.col("reason").isNull())
        .select("doc_id", *S.EVENT_KEY)
    )


def index_duplicate_docs(indexed: DataFrame) -> DataFrame:
    """doc_ids stored in two or more indices, with the sorted index names and whether all copies agree."""
    return (
        indexed.groupBy("doc_id")
        .agg(
            F.array_sort(F.collect_set("index_name")).alias("indices"),
            (F.min("body") == F.max("body")).alias("same_body"),
        )
        .where(F.size("indices") >= 2)
    )


def reconcile(file_events: DataFrame, index_events_df: DataFrame) -> DataFrame:
    """Distinct events present on only one side, tagged 'file_only' or 'index_only'."""
    both = file_events.select(*S.EVENT_KEY, F.lit("file_only").alias("side")).unionByName(
        index_events_df.select(*S.EVENT_KEY, F.lit("index_only").alias("side"))
    )
    return (
        both.groupBy(*S.EVENT_KEY)
        .agg(F.min("side").alias("side"), F.max("side").alias("_other_"))
        .where(F.col("side") == F.col("_other_"))
        .drop("_other_")
    )
