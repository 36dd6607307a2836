"""Window aggregates as restartable streams: each window is reported once, when it closes.

A window closes when a time at or past its end plus the tolerated delay was
seen. A row misses the windows that were closed when it arrived, which depends on the rows
before it and not on where micro-batches end. Windows that are still open are
carried from batch to batch, one row per key and window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import US_PER_MS, timestamp_to_us
from eventlens.operators.windows import MERGE, PARTIAL, kept_from_watermark, window_agg
from eventlens.plans import call_windows, calls, sensors, topics
from eventlens.sources.ingest import Parsed
from eventlens.streaming.arrivals import arrivals, batch_path, last_batch, read_state
from eventlens.streaming.runs import run_available

WINDOWS, REJECTS = "windows", "rejects"


@dataclass(frozen=True)
class ClosingWindows:
    """What a job aggregates. ``parse`` gives the rows, and the records set aside if there can be any.

    Every row moves the clock; those that match ``counted`` are aggregated. ``aggs`` are those of
    ``window_agg`` and ``schema`` is the DDL of keys and aggregates.
    """

    parse: Callable[[DataFrame], Parsed]
    order: list[str]
    keys: list[str]
    time_us: Column
    size_us: int
    slide_us: int
    delay_us: int
    aggs: list[tuple[str, str, Column]]
    schema: str
    counted: Column | None = None

    @property
    def window_schema(self) -> str:
        return f"{self.schema}, window_start timestamp, window_end timestamp"


def window_writer(job: ClosingWindows, root: str):
    """The foreachBatch function that keeps a job's windows and rejected records under ``root``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = job.parse(batch)
        if parsed.rejects is not None:
            parsed.rejects.write.mode("overwrite").parquet(batch_path(root, REJECTS, batch_id))
        rows = parsed.rows.persist(StorageLevel.MEMORY_AND_DISK)
        met = arrivals(rows, job.time_us, job.order, root, batch_id)
        counted = met.rows if job.counted is None else met.rows.where(job.counted)
        new = window_agg(counted, job.keys, job.time_us, job.size_us, job.slide_us, job.aggs,
                         first_kept=kept_from_watermark(F.col("before"), job.delay_us, job.size_us, job.slide_us),
                         rows=rows.count())
        still_open = read_state(batch.sparkSession, root, WINDOWS, batch_id, f"{job.window_schema}, closed boolean") \
            .where("not closed").drop("closed")
        merged = still_open.unionByName(new).groupBy(*job.keys, "window_start", "window_end").agg(
            *[MERGE[PARTIAL[kind][0]](out).alias(out) for out, kind, _ in job.aggs])
        closed = F.lit(False) if met.largest is None else timestamp_to_us("window_end") + job.delay_us <= F.lit(met.largest)
        merged.withColumn("closed", closed).write.mode("overwrite").parquet(batch_path(root, WINDOWS, batch_id))
        rows.unpersist()

    return write


def run_windows(job: ClosingWindows, stream: DataFrame, root: str, checkpoint: str) -> None:
    """Process what has arrived; call again to go on from the checkpoint."""
    run_available(stream, checkpoint, window_writer(job, root), output_mode="append")


def read_windows(spark: SparkSession, job: ClosingWindows, root: str, ended: bool = False) -> DataFrame:
    """All closed windows; with ``ended`` (no more input will come) also those still open."""
    last = last_batch(spark, root)
    batches = spark.read.schema(f"{job.window_schema}, closed boolean, batch_id int").parquet(f"{root}/{WINDOWS}")
    done = F.col("closed") | (F.col("batch_id") == F.lit(last[0] if ended and last else None))
    return batches.where(done).select(*job.keys, "window_start", "window_end", *[out for out, _, _ in job.aggs])


def sensor_minimum() -> ClosingWindows:
    """Minimum temperature per sensor from the records of a topic, in 15 s windows every 5 s."""
    return ClosingWindows(
        topics.sensor_records, topics.ARRIVAL, ["id"], timestamp_to_us("ts"), sensors.MIN_WINDOW_US, sensors.MIN_SLIDE_US,
        sensors.DISORDER_US, [("min_temperature", "min", F.col("temperature"))], "id string, min_temperature double")


def longest_call() -> ClosingWindows:
    """The longest successful call per station, in 10 s windows every 5 s with 3 s of disorder."""
    record = ["duration", "seq", "call_out", "call_in", "call_time"]
    return ClosingWindows(
        lambda batch: Parsed(batch, None), ["seq"], ["sid"], call_windows.call_us(), call_windows.HOP_SIZE_US,
        call_windows.HOP_SLIDE_US, call_windows.closing_delay_ms(call_windows.DELAYED_DISORDER_MS) * US_PER_MS,
        [("longest", "max", F.struct(*record))],
        "sid string, longest struct<duration:bigint,seq:bigint,call_out:string,call_in:string,call_time:bigint>",
        F.col("call_type") == calls.SUCCESS)
