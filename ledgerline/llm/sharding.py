"""Sharding over fixed virtual slots.

A record's key decides its slot for good. Which shard holds a slot is written in a map, a small table
with a version. Rebalancing, or a change of the number of shards, writes a new version in which as few
slots as needed have moved; no record is hashed anew. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 4096


def slot_of(key: str | Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a key, 0 to ``slots`` - 1. A null key has a slot like any other."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame) -> DataFrame:
    """``virtual_slot``, ``bytes`` and ``rows`` from records with ``virtual_slot`` and ``size``."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def balanced_map(loads: DataFrame, shards: int, version: int = 1) -> DataFrame:
    """A slot map (``version``, ``virtual_slot``, ``shard``) with nearly equal bytes in each shard.

    The slots, the largest first, each go to the shard with the fewest bytes so far. ``loads`` has a row
    for each slot at most, so one row can hold them all.
    """
    ordered = F.sort_array(F.collect_list(F.struct(-F.col("bytes"), "virtual_slot")))
    start = F.struct(
        F.array_repeat(F.lit(0).cast("bigint"), shards).alias("load"),
        F.array().cast("array<int>").alias("shard"),
    )

    def place(state: Column, slot: Column) -> Column:
        lightest = F.array_position(state["load"], F.array_min(state["load"])).cast("int")
        load = F.transform(state["load"], lambda x, i: F.when(i == lightest - 1, x - slot["col1"]).otherwise(x))
        return F.struct(load.alias("load"), F.array_append(state["shard"], lightest - 1).alias("shard"))

    placed = loads.agg(ordered.alias("slots")).withColumn("shard", F.aggregate("slots", start, place)["shard"])
    pairs = placed.select(F.explode(F.arrays_zip(F.col("slots.virtual_slot").alias("s"), F.col("shard").alias("t"))).alias("x"))
    return pairs.select(F.lit(version).alias("version"), F.col("x.s").alias("virtual_slot"), F.col("x.t").alias("shard"))


def grown_map(slot_map: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """The next version of a map for one shard more than ``shards``: slots move to the new shard only.

    Each shard gives up the slots beyond its share of the bytes, in the order of their numbers.
    """
    along = Window.partitionBy("shard").orderBy("virtual_slot")
    share = F.sum("bytes").over(Window.partitionBy()) / (shards + 1)
    stays = F.sum("bytes").over(along) - F.col("bytes") / 2 <= F.col("_share")
    return (
        slot_map.join(loads, "virtual_slot")
        .withColumn("_share", share)
        .select((F.col("version") + 1).alias("version"), "virtual_slot", F.when(stays, F.col("shard")).otherwise(shards).alias("shard"))
    )


def placed(records: DataFrame, slot_map: DataFrame, loads: DataFrame, order: list[str]) -> DataFrame:
    """``records`` plus ``shard`` and ``slot``, the record's place in its shard, without gaps from 0.

    A record's place is its place in its virtual slot after the rows of the shard's earlier slots. So no
    task orders more than a slot. The map has a row for each slot and is small enough for every executor.
    """
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(loads, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_start")
    )
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    return (
        records.drop("shard", "slot")
        .withColumn("_inside", inside)
        .join(F.broadcast(starts), "virtual_slot")
        .withColumn("slot", (F.col("_start") + F.col("_inside")).cast("bigint"))
        .drop("_start", "_inside")
    )
