"""Results that stay right however late events arrive.

A watermark drops what comes after it. Jobs that must not lose an event keep the
history instead: each micro-batch is added to it, and the job's batch rule runs again
over the events around the new ones. What it finds replaces what was reported for
those keys and days before.

The rule must be local: a result depends only on events of its key that lie at most a
day from it. A batch then reads the few days around its events, whatever the length
of the history. Rules without such a bound (``days=False``) run over the whole history of
the keys that the batch mentions.

All files lie under one folder, by output and batch. A batch that is repeated after a
failure overwrites its own files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import floor_div
from eventlens.streaming.runs import BATCH, run_available

DAY_S = 86_400
DAY = "event_day"
EVENTS, RESULTS, RENEWED = "events", "results", "renewed"


@dataclass(frozen=True)
class Correction:
    """A rule over the events of each ``key``, and the times (seconds) that date events and results.

    ``event_schema`` and ``result_schema`` are DDL; both have the column ``key``. Events
    without a key do not count. ``once`` names a column: of the events that are equal in it, only the
    first to arrive (least ``seq``) counts.
    """

    rule: Callable[[DataFrame], DataFrame]
    key: str
    event_schema: str
    result_schema: str
    event_time: str = "event_time"
    result_time: str = "event_time"
    days: bool = True
    once: str | None = None

    def day(self, time: str) -> Column:
        return (floor_div(F.col(time), DAY_S) if self.days else F.lit(0)).cast("int")

    def around(self, touched: DataFrame, days: int) -> DataFrame:
        reach = days if self.days else 0
        return touched.select(self.key, F.explode(F.sequence(F.col(DAY) - reach, F.col(DAY) + reach)).alias(DAY)).distinct()


def correction_writer(job: Correction, root: str):
    """The foreachBatch function that keeps a job's history and results under ``root``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.where(F.col(job.key).isNotNull())
        history = _read(spark, f"{root}/{EVENTS}", job.event_schema, day=True) if batch_id else None
        if job.once:
            batch = batch.dropDuplicates(["seq"])
            first = batch.groupBy(F.col(job.once).alias("same")).agg(F.min("seq").alias("seq"))
            if history is not None:
                known = history.where(F.col(BATCH) < batch_id).select(F.col(job.once).alias("same"))
                first = first.join(known, "same", "left_anti")
            batch = batch.join(first.select("seq"), "seq", "left_semi")
        batch.withColumn(DAY, job.day(job.event_time)).write.mode("overwrite").partitionBy(DAY) \
            .parquet(f"{root}/{EVENTS}/{BATCH}={batch_id}")

        history = _read(spark, f"{root}/{EVENTS}", job.event_schema, day=True).where(F.col(BATCH) <= batch_id)
        touched = history.where(F.col(BATCH) == batch_id).select(job.key, DAY).distinct().persist(StorageLevel.MEMORY_AND_DISK)
        days = [r[0] for r in job.around(touched, 2).select(DAY).distinct().collect()]  # one for each day at most
        events = history.where(F.col(DAY).isin(days)).join(job.around(touched, 2), [job.key, DAY], "left_semi") \
            .drop(BATCH, DAY).persist(StorageLevel.MEMORY_AND_DISK)
        renewed = job.around(touched, 1)
        job.rule(events).withColumn(DAY, job.day(job.result_time)).join(renewed, [job.key, DAY], "left_semi") \
            .write.mode("overwrite").parquet(f"{root}/{RESULTS}/{BATCH}={batch_id}")
        renewed.write.mode("overwrite").parquet(f"{root}/{RENEWED}/{BATCH}={batch_id}")
        for cached in (events, touched):
            cached.unpersist()

    return write


def _read(spark: SparkSession, path: str, schema: str, day: bool) -> DataFrame:
    return spark.read.schema(f"{schema}, {BATCH} int" + (f", {DAY} int" if day else "")).parquet(path)


def run_corrections(job: Correction, events: DataFrame, root: str, checkpoint: str) -> None:
    """Process the events that have arrived; call again to go on from the checkpoint."""
    run_available(events, checkpoint, correction_writer(job, root), output_mode="append")


def read_corrected(spark: SparkSession, job: Correction, root: str) -> DataFrame:
    """The results of all events so far: for each key and day, those of the last batch that renewed them."""
    results = _read(spark, f"{root}/{RESULTS}", job.result_schema, day=True)
    latest = spark.read.schema(f"{_field(job)}, {DAY} int, {BATCH} int").parquet(f"{root}/{RENEWED}") \
        .groupBy(job.key, DAY).agg(F.max(BATCH).alias(BATCH))
    return results.join(latest, [job.key, DAY, BATCH], "left_semi").select(*[c for c in results.columns if c not in (BATCH, DAY)])


def _field(job: Correction) -> str:
    return next(f for f in job.result_schema.split(", ") if f.split()[0] == job.key)
