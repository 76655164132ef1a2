"""Sharding by fixed virtual slots and a versioned map from slots to shards.

Every record hashes to one of a fixed number of slots, for good. Bytes are summed per slot, and a map
assigns slots to shards so that shards hold nearly equal bytes. The map is small (one row per slot)
and versioned: rebalancing writes a new version that moves only the slots it must.

Texts are measured where they are read; only identifiers and sizes are shuffled. A record's place in
its shard is the number of records in the shard's earlier slots plus its rank in its own slot, so no
task ever sorts a whole shard.

Defined results: a NULL text counts as no bytes; a NULL identifier hashes like any value; repeated
rows are placed one by one; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from desklake.llm.stored import Stored
from desklake.sources.tables import read_table

SLOTS = 8192
SHARDS = 16


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The record's slot; it depends on the key and the fixed number of slots only."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and records per slot: at most one row per slot and task is shuffled."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))


def assign_slots(sizes: DataFrame, shards: int = SHARDS, version: int = 1) -> DataFrame:
    """First version of the map: slots by falling bytes, each to the shard with the fewest bytes.

    The fold runs over one array with an entry per slot, which the fixed number of slots bounds.
    """
    slots = sizes.agg(F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot")), asc=False).alias("slots"))

    def place(state: Column, slot: Column) -> Column:
        lightest = F.array_min(state["loads"])
        grown = F.struct((lightest["bytes"] + slot["bytes"]).alias("bytes"), lightest["shard"].alias("shard"))
        loads = F.transform(state["loads"], lambda x: F.when(x["shard"] == lightest["shard"], grown).otherwise(x))
        entry = F.struct(slot["virtual_slot"].alias("virtual_slot"), lightest["shard"].alias("shard"))
        return F.struct(loads.alias("loads"), F.concat(state["placed"], F.array(entry)).alias("placed"))

    start = F.struct(
        F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                    lambda i: F.struct(F.lit(0).cast("long").alias("bytes"), i.alias("shard"))).alias("loads"),
        F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("placed"))
    placed = slots.select(F.explode(F.aggregate("slots", start, place, lambda s: s["placed"])).alias("p"))
    return placed.select(F.lit(version).alias("version"), "p.virtual_slot", "p.shard")


def rebalance(current: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """Next version of the map for ``shards`` shards (as many as now, or more).

    Every old shard keeps its slots, smallest first, up to an equal share of the bytes; only the
    slots beyond it move, each to the shard with room for its place among the moved bytes.
    """
    version = current.agg(F.max("version")).first()[0]
    now = (current.where(F.col("version") == version).join(sizes, "virtual_slot", "left")
           .select("virtual_slot", "shard", F.coalesce("bytes", F.lit(0)).alias("bytes")))
    share = F.ceil(F.sum("bytes").over(Window.partitionBy()) / shards)
    order = Window.partitionBy("shard").orderBy("bytes", "virtual_slot")
    marked = now.select("*", share.alias("share"), F.sum("bytes").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"))
    stay = marked.where(F.col("upto") <= F.col("share"))
    move = marked.where(F.col("upto") > F.col("share")).select(
        "virtual_slot", "bytes", F.sum("bytes").over(Window.orderBy("bytes", "virtual_slot")).alias("at"))
    every = current.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    room = (every.join(stay.groupBy("shard").agg(F.sum("bytes").alias("used")), "shard", "left")
            .crossJoin(F.broadcast(marked.agg(F.max("share").alias("share"))))
            .select("shard", (F.col("share") - F.coalesce("used", F.lit(0))).alias("free")))
    room = room.select("shard", (F.sum("free").over(Window.orderBy("shard")) - F.col("free")).alias("lo"),
                       F.sum("free").over(Window.orderBy("shard")).alias("hi"))
    moved = (move.join(F.broadcast(room), (F.col("at") > F.col("lo")) & (F.col("at") <= F.col("hi")), "left")
             .select("virtual_slot", F.coalesce("shard", F.lit(shards - 1)).alias("shard")))
    return (stay.select("virtual_slot", "shard").unionByName(moved)
            .select(F.lit(version + 1).alias("version"), "virtual_slot", "shard"))


def place_records(records: DataFrame, slot_map: DataFrame, sizes: DataFrame) -> DataFrame:
    """Shard of every record and its gapless place there (column ``slot``), by one version of the map.

    The map holds one row per slot, so its size is bounded and it is broadcast.
    """
    before = F.sum("records").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("records")
    starts = slot_map.join(sizes, "virtual_slot").select("virtual_slot", "shard", before.alias("first"))
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")) - 1
    return (records.withColumn("rank", rank).join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", F.col("first") + F.col("rank")).drop("first", "rank"))


def measured(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Identifier, size in bytes plus one, checksum and virtual slot of every document."""
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return documents.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"),
                            F.crc32(data).alias("text_crc32"), slot_of(F.col("doc_id"), slots).alias("virtual_slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 16 of nearly equal bytes, and its place there."""
    tables = Stored(spark, "sharding")
    records = tables.keep(measured(read_table(spark, folder, "documents")))
    sizes = tables.keep(slot_sizes(records))
    slot_map = tables.keep(assign_slots(sizes))
    return place_records(records, slot_map, sizes).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
