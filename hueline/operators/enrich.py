"""Joining events to users.

Plans are left to Catalyst: the user side is joined by id and Spark picks a
broadcast hash join only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (also re-checked at runtime by
adaptive execution), else a sort-merge join whose skewed partitions -- the
hot user -- adaptive execution splits. Nothing is broadcast by hint, because
the user table grows with the data. Whole lines are not sorted for a join:
see :func:`classify_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hueline import schemas as S
from hueline.operators.events import parse_events
from hueline.operators.skew import every_part, parts_of_key, split_rows
from hueline.operators.users import USER_ATTRS, user_status

EVENT_COLUMNS = ["user_id", "color", "source", "created"]
FAN_OUT_PARTS = 64
COPY_BLOCK = 10_000


def classify_lines(parsed: DataFrame, users: DataFrame) -> DataFrame:
    """Attach user attributes to parsed lines and finish each line's ``reason``.

    ``parsed`` is the output of :func:`parse_events`. Lines that parsed as
    events get ``unknown_user`` when no user row has their id and
    ``incomplete_user`` when that row lacks a name, email or country.
    Returns the input columns plus name, email, country and the final reason.
    Lines stream past a hash table of the users in their partition: sorting them,
    texts and all, would take memory in proportion to the hot user's lines.
    """
    status = user_status(users).withColumnRenamed("id", "_uid_").hint("shuffle_hash")
    joined = parsed.join(status, parsed["user_id"] == status["_uid_"], "left")
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("_uid_").isNull(), F.lit(S.REASON_UNKNOWN_USER))
        .when(~F.col("complete"), F.lit(S.REASON_INCOMPLETE_USER))
    )
    return joined.withColumn("reason", reason).drop("_uid_", "complete")


def accepted_events(lines: DataFrame, users: DataFrame, index_rules: bool = False, text_col: str = "value") -> DataFrame:
    """Valid events whose user is complete, with the user's attributes (one row per line)."""
    parsed = parse_events(lines, text_col, index_rules=index_rules).where(F.col("reason").isNull())
    complete = user_status(users).where("complete").drop("complete").withColumnRenamed("id", "_uid_")
    return parsed.join(complete, parsed["user_id"] == complete["_uid_"], "inner").drop("_uid_")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per distinct (user_id, color, source, created) -- instants compared after parsing."""
    return events.select(*EVENT_COLUMNS).dropDuplicates(EVENT_COLUMNS)


def enrich_distinct(events: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct events joined to complete users: one row per distinct event.

    Deduplication runs before the join (partial aggregation on the map side),
    so the join only sees distinct events.
    """
    distinct = distinct_events(events)
    complete = user_status(users).where("complete").drop("complete").withColumnRenamed("id", "_uid_")
    return (
        distinct.join(complete, distinct["user_id"] == complete["_uid_"], "inner")
        .select(*EVENT_COLUMNS, *USER_ATTRS)
    )


ENRICH_SQL = """
SELECT u.id, u.name, u.email, u.country, e.color, e.source, e.created
FROM {users} AS u
JOIN {events} AS e ON u.id = e.user_id
WHERE u.name IS NOT NULL AND u.email IS NOT NULL AND u.country IS NOT NULL
"""


def enrich_sql(events: DataFrame, users: DataFrame) -> DataFrame:
    """The SQL join with bag semantics: one row per event, user columns first."""
    spark = events.sparkSession
    return spark.sql(ENRICH_SQL, users=users.select("id", *USER_ATTRS), events=events.select(*EVENT_COLUMNS))


def fan_out(rows: DataFrame, group_cols: list[str], partners: DataFrame | None = None) -> DataFrame:
    """Repeat each row n times, n being the number of its group's rows in ``partners`` (by default ``rows`` itself).

    This reproduces a join whose user side holds one row per event, giving n²
    rows per group, without pairing rows: n is counted with a partially
    aggregated ``groupBy`` and joined back to every row, then each row is
    expanded in place, a block of copies at a time. Groups that make much of
    the output are split, so their rows are expanded in many tasks.
    """
    parts = parts_of_key(rows, group_cols, FAN_OUT_PARTS, power=2)
    counts = (rows if partners is None else partners).groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n_"))
    block = F.lit(COPY_BLOCK)
    blocks = split_rows(rows, parts).join(every_part(counts, parts), [*group_cols, "_part_"], "inner").withColumn(
        "_from_", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n_") - 1, block))
    )
    copies = F.sequence(F.lit(1).cast("bigint"), F.least(block, F.col("_n_") - F.col("_from_")))
    return blocks.withColumn("_copy_", F.explode(copies)).drop("_n_", "_part_", "_from_", "_copy_")


def enrich_sql_fanout(events: DataFrame, users: DataFrame) -> DataFrame:
    """The SQL join as wired with a per-event user side: n² rows for a user with n events."""
    joined = enrich_sql(events, users)
    return fan_out(joined, ["id"]).select("id", *USER_ATTRS, "color", "source", "created")


def cogroup_by_user(events: DataFrame, users: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Full outer grouping by user id: each key's user rows and events side by side.

    One row per key, so a hot user's events have to fit in one row. With
    ``block_rows`` a key has several rows instead, each with its users and about
    ``block_rows`` events at most, dealt by hash of the whole event row.
    """
    block = F.lit(0)
    if block_rows:
        blocks = F.ceil(events.select(F.count(F.lit(1))).scalar() / block_rows)
        block = F.pmod(F.xxhash64(*events.columns), F.greatest(blocks, F.lit(1)))
    user_groups = users.groupBy(F.col("id").alias("user_id")).agg(
        F.collect_list(F.struct(*USER_ATTRS)).alias("users")
    )
    event_groups = events.groupBy("user_id", block.alias("_block_")).agg(
        F.collect_list(F.struct("color", "source", "created")).alias("events")
    )
    empty_users = F.array().cast("array<struct<name:string,email:string,country:string>>")
    empty_events = F.array().cast("array<struct<color:string,source:string,created:timestamp>>")
    return user_groups.join(event_groups, "user_id", "full").select(
        "user_id",
        F.coalesce("users", empty_users).alias("users"),
        F.coalesce("events", empty_events).alias("events"),
    )


def flatten_groups(groups: DataFrame) -> DataFrame:
    """One row per element of each key's events array; empty arrays give none."""
    return groups.select("user_id", F.inline("events")).select("user_id", "color", "source", "created")
