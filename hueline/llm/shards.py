"""Dealing documents into shards while equal texts stay together.

Groups of equal texts are indivisible. Heavy groups are items of their own;
light ones are bundled by the hash of their text, so that the number of items
depends on the number of shards and not on the corpus. Items go, largest
first, into the shard with the tightest room that still holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hueline.llm.tables import materialize, number_within

ITEMS_PER_SHARD = 512


class Rooms:
    """The shards' remaining room in a balanced tree: a binary trie over the room's bits.

    Its height is fixed by the capacity, so finding the tightest room that
    holds an item, adding and removing take the same few steps at any time.
    """

    def __init__(self, capacity: int):
        self.bits = max(1, capacity.bit_length())
        self.below: dict[tuple[int, int], int] = {}  # (level, prefix) -> shards below that node
        self.shards: dict[int, list[int]] = {}

    def _count(self, room: int, change: int) -> None:
        for level in range(self.bits + 1):
            node = (level, room >> level)
            self.below[node] = self.below.get(node, 0) + change

    def add(self, room: int, shard: int) -> None:
        self.shards.setdefault(room, []).append(shard)
        self._count(room, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, shard) with the least room of at least ``size``."""
        level, prefix = 0, size
        if not self.below.get((0, size)):
            # Up to the first right-hand neighbour that holds a shard, then down its left side.
            while level <= self.bits and (prefix & 1 or not self.below.get((level, prefix + 1))):
                level, prefix = level + 1, prefix >> 1
            if level > self.bits:
                return None
            prefix += 1
            while level:
                level, prefix = level - 1, prefix << 1
                if not self.below.get((level, prefix)):
                    prefix += 1
        self._count(prefix, -1)
        return prefix, self.shards[prefix].pop()


def fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The shard of each item by best-fit decreasing; items above the capacity get a shard alone."""
    rooms, shards, placed = Rooms(capacity), 0, [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = rooms.take_tightest(sizes[item]) if sizes[item] <= capacity else None
        if found is None:
            found, shards = (max(capacity, sizes[item]), shards), shards + 1
        room, placed[item] = found
        rooms.add(room - sizes[item], placed[item])
    return placed


def fit_into(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item for the smallest capacity at which best fit needs no more than ``shards``."""
    low, high = max(1, -(-sum(sizes) // shards)), max(1, sum(sizes))
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if max(fit_decreasing(sizes, middle), default=0) < shards else (middle + 1, high)
    return fit_decreasing(sizes, low)


def balance(sizes: list[int], shards: int) -> list[int]:
    """As ``fit_into``, after items above the fair share have each taken a shard of their own."""
    placed, own, rest = [0] * len(sizes), 0, sorted(range(len(sizes)), key=lambda i: -sizes[i])
    total = sum(sizes)
    while rest and own < shards - 1 and sizes[rest[0]] * (shards - own) > total:
        total -= sizes[rest[0]]
        placed[rest.pop(0)] = own
        own += 1
    for item, shard in zip(rest, fit_into([sizes[i] for i in rest], shards - own)):
        placed[item] = own + shard
    return placed


def shard_documents(
    docs: DataFrame, shards: int | None = None, capacity: int | None = None, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Give every row a ``shard`` and a gapless ``slot`` in it, equal texts sharing a shard.

    Either ``shards`` (that many, their bytes as equal as the groups allow) or
    ``capacity`` (as few shards of so many bytes as best fit finds; a larger
    group gets a shard alone). Returns the id, ``size`` (UTF-8 bytes plus 1),
    ``text_crc32``, ``shard`` and ``slot``. A null text counts as an empty one.
    Repeated rows each take a slot; an empty table gives no rows; other columns
    are not read.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = materialize(
        docs.select(
            F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"),
        ), "sized",
    )
    rows, total = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    bundles = ITEMS_PER_SHARD * (shards or -(-total // capacity) or 1)
    bundle = F.pmod("group", F.lit(bundles))
    groups = sized.groupBy("group").agg(F.sum("size").alias("size"))
    # No more than ``bundles`` groups can be this heavy, and the others make as many items at most.
    heavy = groups.where(F.col("size") * bundles > total).select("group", F.col("size").alias("heavy_size")).collect()
    heavy_rows = spark.createDataFrame([(r["group"],) for r in heavy], "group bigint").withColumn("heavy", F.lit(True))
    items = sized.join(F.broadcast(heavy_rows), "group", "left").withColumn(
        "item", F.when(F.col("heavy"), F.col("group")).otherwise(bundle)
    ).withColumn("heavy", F.coalesce("heavy", F.lit(False))).drop("group")
    light = items.where("not heavy").groupBy("item").agg(F.sum("size").alias("size")).collect()
    keys = [(r["group"], True) for r in heavy] + [(r["item"], False) for r in light]
    sizes = [r["heavy_size"] for r in heavy] + [r["size"] for r in light]
    placed = balance(sizes, shards) if shards else fit_decreasing(sizes, capacity)
    plan = spark.createDataFrame([(*k, s) for k, s in zip(keys, placed)], "item bigint, heavy boolean, shard int")
    dealt = items.join(F.broadcast(plan), ["item", "heavy"]).select("id", "size", "text_crc32", "shard")
    return number_within(dealt, "shard", ["id", "text_crc32"], "slot", rows).withColumnRenamed("id", id_col)
