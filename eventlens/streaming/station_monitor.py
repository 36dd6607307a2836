"""A live monitor of base stations: calls and the longest call per sliding window.

A window fires once the watermark reaches its last millisecond. A record that
arrives later but within the allowed lateness corrects it: the window fires again,
with everything counted up to that record. Records too late for all their windows go
to an output of their own.

Only windows that can still change are carried from batch to batch, one row each.
Results do not depend on where batches end.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import US_PER_MS
from eventlens.operators.lateness import LATE, ON_TIME, REJECTED, window_state
from eventlens.operators.windows import assign_windows
from eventlens.plans.call_windows import (ALLOWED_LATENESS_MS, HOP_SIZE_US, HOP_SLIDE_US, LATE_DISORDER_MS, call_us)
from eventlens.plans.calls import SUCCESS
from eventlens.streaming.arrivals import arrivals, batch_path, last_batch, read_state
from eventlens.streaming.runs import run_available

FIRINGS, OPEN, LATE_CALLS = "firings", "open", "late"
FIRING_SCHEMA = ("sid string, window_start timestamp, window_end timestamp, firing bigint, call_count bigint, "
                 "longest_seq bigint, longest_duration bigint")
# Per window: records counted on time and late, and the longest successful call so far.
OPEN_SCHEMA = "sid string, window_end timestamp, on_time bigint, late bigint, longest struct<duration:bigint,seq:bigint>"


def _fired(window_end: Column, largest_ms: int | None) -> Column:
    """Whether a window has fired once ``largest_ms`` was seen."""
    if largest_ms is None:
        return F.lit(False)
    return F.unix_millis(window_end) - 1 <= F.lit(largest_ms - LATE_DISORDER_MS)


def _final(window_end: Column, largest_ms: int | None) -> Column:
    """Whether no later record can change a window any more."""
    return _fired(window_end, None if largest_ms is None else largest_ms - ALLOWED_LATENESS_MS)


def _firings(windows: DataFrame, firing: Column) -> DataFrame:
    start = F.timestamp_micros(F.unix_micros("window_end") - F.lit(HOP_SIZE_US)).alias("window_start")
    return windows.select("sid", start, "window_end", firing.cast("bigint").alias("firing"),
                          (F.col("on_time") + F.col("late")).alias("call_count"),
                          F.col("longest.seq").alias("longest_seq"), F.col("longest.duration").alias("longest_duration"))


def monitor_writer(root: str):
    """The foreachBatch function that keeps the monitor's outputs under ``root``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        met = arrivals(batch, F.col("call_time"), ["seq"], root, batch_id)
        windows = assign_windows(met.rows, call_us(), HOP_SIZE_US, HOP_SLIDE_US)
        watermark = (F.col("before") - F.lit(LATE_DISORDER_MS)) * F.lit(US_PER_MS)
        longest = F.when(F.col("call_type") == SUCCESS, F.struct("duration", "seq"))
        placed = windows.withColumn("state", window_state(watermark, F.unix_micros("window_end"), ALLOWED_LATENESS_MS * US_PER_MS)) \
            .withColumn("longest", longest).persist(StorageLevel.MEMORY_AND_DISK)

        # A record's last window rejects it only if all its windows do.
        in_last = F.unix_micros("window_end") + F.lit(HOP_SLIDE_US) > call_us() + F.lit(HOP_SIZE_US)
        placed.where(in_last & (F.col("state") == REJECTED)).select(*batch.columns) \
            .write.mode("overwrite").parquet(batch_path(root, LATE_CALLS, batch_id))

        on_time = placed.where(F.col("state") == ON_TIME).groupBy("sid", "window_end").agg(
            F.count("*").alias("on_time"), F.lit(0).cast("bigint").alias("late"), F.max("longest").alias("longest"))
        before = read_state(spark, root, OPEN, batch_id, OPEN_SCHEMA).unionByName(on_time).groupBy("sid", "window_end") \
            .agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"), F.max("longest").alias("longest"))
        # What is known of a window, then its late records in order: each one's running totals are a firing.
        late = placed.where(F.col("state") == LATE).select(
            "sid", "window_end", F.lit(0).cast("bigint").alias("on_time"), F.lit(1).cast("bigint").alias("late"), "longest", "seq")
        in_order = Window.partitionBy("sid", "window_end").orderBy(F.asc_nulls_first("seq"))
        so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
        running = before.withColumn("seq", F.lit(None).cast("bigint")).unionByName(late).select(
            "sid", "window_end", "seq", F.sum("on_time").over(so_far).alias("on_time"), F.sum("late").over(so_far).alias("late"),
            F.max("longest").over(so_far).alias("longest"), F.lead(F.lit(1)).over(in_order).isNull().alias("latest")) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        now = _fired(F.col("window_end"), met.largest) & ~_fired(F.col("window_end"), met.known) & (F.col("on_time") > 0)
        _firings(running.where(F.col("seq").isNotNull() | now), F.when(F.col("seq").isNull(), 0).otherwise(F.col("late"))) \
            .write.mode("overwrite").parquet(batch_path(root, FIRINGS, batch_id))
        running.where(F.col("latest") & ~_final(F.col("window_end"), met.largest)) \
            .select("sid", "window_end", "on_time", "late", "longest") \
            .write.mode("overwrite").parquet(batch_path(root, OPEN, batch_id))
        for cached in (running, placed, batch):
            cached.unpersist()

    return write


def run_monitor(calls: DataFrame, root: str, checkpoint: str) -> None:
    """Process the calls that have arrived; call again to go on from the checkpoint."""
    run_available(calls, checkpoint, monitor_writer(root), output_mode="append")


def finish(spark: SparkSession, root: str) -> None:
    """End of a bounded input: fire the windows that wait for the watermark."""
    last = last_batch(spark, root)
    if last is None:
        return
    batch_id, largest = last
    waiting = read_state(spark, root, OPEN, batch_id + 1, OPEN_SCHEMA)
    waiting = waiting.where(~_fired(F.col("window_end"), largest) & (F.col("on_time") > 0))
    _firings(waiting, F.lit(0)).write.mode("overwrite").parquet(batch_path(root, FIRINGS, "final"))


def read_firings(spark: SparkSession, root: str) -> DataFrame:
    """Every result reported so far."""
    return spark.read.schema(FIRING_SCHEMA).parquet(f"{root}/{FIRINGS}/*")


def read_late_calls(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The records that came too late for all their windows."""
    return spark.read.schema(schema).parquet(f"{root}/{LATE_CALLS}/*")
