"""Stable shards by jump consistent hashing, and gapless places within them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_GROUPS = 256  # parts in which each shard's rows are numbered


def jump_shard(key: Column, shards: int) -> Column:
    """Shard from 0 to ``shards - 1`` of a key, from the key and the number of shards alone.

    A key jumps to ever higher shard numbers, by draws that depend on the key
    only, and stays on the last one below ``shards``. One more shard therefore
    takes its fair share of keys and moves no other key. A key makes about
    ``ln(shards)`` jumps; more than 128 are less likely than a hash collision.
    """
    def jump(state: Column, step: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, step), 33) + F.lit(1)
        further = F.floor((state["next"] + F.lit(1)) * (F.lit(float(1 << 31)) / draw)).cast("long")
        return F.when(state["next"] < shards, F.struct(state["next"].alias("shard"), further.alias("next"))).otherwise(state)

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, 128)))
    return F.aggregate(steps, start, jump, lambda state: state["shard"].cast("int"))


def number_within(rows: DataFrame, group: str, key: str, order: list[str], column: str = "slot") -> DataFrame:
    """``rows`` with gapless numbers from 0 within each ``group`` in ``column``.

    Each group is numbered in parts, by a hash of ``key``, and a part starts
    where the parts before it end; no task sorts a whole group.
    """
    parted = rows.withColumn("slot_part", F.pmod(F.xxhash64(key), F.lit(SLOT_GROUPS)))
    before = Window.partitionBy(group).orderBy("slot_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parted.groupBy(group, "slot_part").count()
              .select(group, "slot_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("slot_start")))
    place = F.row_number().over(Window.partitionBy(group, "slot_part").orderBy(*order)) - 1
    return (parted.withColumn("slot_place", place).join(starts, [group, "slot_part"])
            .withColumn(column, F.col("slot_start") + F.col("slot_place")).drop("slot_part", "slot_start", "slot_place"))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Put every document (``doc_id``, ``text``) on one of ``shards`` shards.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``shard``, ``slot`` (gapless within the shard) and ``grown_shard`` (the shard
    if there were one more). A null text has no bytes. Rows that repeat an id
    share its shard, and so do all rows without an id.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         jump_shard(F.col("doc_id"), shards).alias("shard"),
                         jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))
    return number_within(placed, "shard", "doc_id", ["doc_id", "size", "text_crc32"])
