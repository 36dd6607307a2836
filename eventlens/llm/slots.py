"""Sharding through fixed virtual slots and a versioned slot-to-shard map.

Every record hashes to one of a fixed number of slots, for good. Only the map
from slots to shards changes: when shards grow uneven, whole slots move to other
shards and the edited map is stored as the next version. Readers that know a
version find every record without a look at the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventlens.llm.corpus import materialize, read_table
from eventlens.session import scratch_path
from eventlens.streaming.runs import path_exists

SLOTS = 4096
# Bytes a record takes besides its text.
RECORD_OVERHEAD = 8


def even_map(shards: int, slots: int = SLOTS) -> np.ndarray:
    """The first version of a map: the shard of each slot, dealt in turn."""
    return np.arange(slots) % shards


def rebalanced(owner: np.ndarray, load: np.ndarray, shards: int) -> np.ndarray:
    """An edited map whose shards carry nearly equal loads.

    Again and again the fullest and the emptiest shard even out, by the one slot
    (or exchange of two slots) that brings them closest. It ends when none
    brings them closer. Other slots stay where they are.
    """
    owner = owner.copy()
    total = np.bincount(owner, weights=load, minlength=shards)
    while True:
        high, low = int(total.argmax()), int(total.argmin())
        gap = total[high] - total[low]
        ours, theirs = np.flatnonzero(owner == high), np.flatnonzero(owner == low)
        given = load[ours][:, None] - np.append(load[theirs], 0)[None, :]
        useful = np.where((given > 0) & (given < gap), np.abs(given - gap / 2), np.inf)
        if gap <= 0 or not useful.size or np.isinf(useful.min()):
            return owner
        i, j = np.unravel_index(useful.argmin(), useful.shape)
        owner[ours[i]] = low
        if j < len(theirs):
            owner[theirs[j]] = high
        moved = given[i, j]
        total[high] -= moved
        total[low] += moved


def save_map(spark: SparkSession, folder: str, version: int, owner: np.ndarray) -> None:
    """Store one version of a map; an existing version is never overwritten."""
    rows = [(slot, int(shard)) for slot, shard in enumerate(owner)]
    spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1) \
        .write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """``(virtual_slot, shard)`` of one version of a map, by default the latest."""
    maps = spark.read.parquet(folder)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return maps.where(F.col("version") == version).select("virtual_slot", "shard")


def current_map(spark: SparkSession, folder: str, shards: int, slots: int = SLOTS) -> tuple[int, np.ndarray]:
    """The latest version of a map and the shard of each slot; a new folder gets an even map as version 1.

    Slots of shards that are no more are dealt out anew; added shards are still empty.
    """
    if not path_exists(spark, folder):
        save_map(spark, folder, 1, even_map(shards, slots))
    version = spark.read.parquet(folder).agg(F.max("version")).first()[0]
    owner = np.array([r["shard"] for r in load_map(spark, folder, version).orderBy("virtual_slot").collect()])
    if len(owner) != slots:
        raise ValueError(f"the map in {folder} has {len(owner)} slots, not {slots}")
    return version, np.where(owner < shards, owner, even_map(shards, slots))


def slot_records(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """``(id_col, size, text_crc32, virtual_slot)`` for every row; a null text has no bytes.

    The id alone decides the slot, so a record is found by its id. Rows without one are spread by their text.
    """
    data = F.coalesce(F.col(text_col).cast("string").cast("binary"), F.lit(b""))
    sized = docs.select(id_col, (F.octet_length(data) + RECORD_OVERHEAD).cast("long").alias("size"),
                        F.crc32(data).alias("text_crc32"))
    key = F.when(F.col(id_col).isNull(), F.xxhash64("text_crc32")).otherwise(F.xxhash64(id_col))
    return sized.withColumn("virtual_slot", F.pmod(key, F.lit(slots)).cast("int"))


def shard_records(docs: DataFrame, shards: int, map_folder: str, id_col: str = "doc_id",
                  text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """Every row's shard, with shards of nearly equal size, and its place in the shard.

    Adds up the bytes of each slot, edits the latest map in ``map_folder`` until the
    shards are even and stores it as the next version, unless nothing moves. Returns
    ``(id_col, size, text_crc32, virtual_slot, shard, slot)``; ``slot`` counts a
    shard's records from 0 without gaps. Null ids and repeated rows are records
    like any other; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    records = materialize(slot_records(docs, id_col, text_col, slots), "slots")
    # One row per slot at most, whatever the number of records.
    filled = records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).toPandas()
    load, count = np.zeros(slots), np.zeros(slots, np.int64)
    load[filled["virtual_slot"]], count[filled["virtual_slot"]] = filled["size"], filled["n"]
    version, latest = current_map(spark, map_folder, shards, slots)
    owner = rebalanced(latest, load, shards)
    stored = load_map(spark, map_folder, version).orderBy("virtual_slot").toPandas()["shard"].to_numpy()
    if not np.array_equal(stored, owner):
        version += 1
        save_map(spark, map_folder, version, owner)

    before = np.zeros(slots, np.int64)
    for shard in range(shards):
        own = np.flatnonzero(owner == shard)
        before[own] = np.cumsum(count[own]) - count[own]
    places = spark.createDataFrame([(i, int(n)) for i, n in enumerate(before)], "virtual_slot int, before long")
    places = places.join(load_map(spark, map_folder, version), "virtual_slot")
    order = Window.partitionBy("virtual_slot").orderBy(id_col, "text_crc32", "size")
    return records.withColumn("place", F.row_number().over(order)) \
        .join(F.broadcast(places), "virtual_slot") \
        .select(id_col, "size", "text_crc32", "virtual_slot", "shard",
                (F.col("before") + F.col("place") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size."""
    placed = shard_records(read_table(spark, data_dir, "documents"), 24, scratch_path(spark, "shard-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
