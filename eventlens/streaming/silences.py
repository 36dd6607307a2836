"""Alarms for sources that stop reporting, corrected by late readings.

What a source has reported is kept as stretches of activity: readings that follow each other
without a silence between them. A stretch is two times, so the state grows with the number of
silences, not of readings. New readings start, lengthen or join stretches in whatever
order they come, and the gaps between stretches are the silences.

Each micro-batch writes the stretches as a whole, and a notice for every alarm that it raises,
closes, changes or withdraws. A batch repeated after a failure overwrites its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_div
from eventlens.sources.ingest import parse_sensor_lines
from eventlens.streaming.runs import BATCH, run_available

SILENCE_S = 3600
STRETCH_SCHEMA = "id string, first timestamp, last timestamp"
ALARM = ["id", "last_seen", "resumed_at"]


def stretches(readings: DataFrame, silence_s: int = SILENCE_S) -> DataFrame:
    """``(id, first, last)`` of ``(id, ts)``: no pause within a stretch is longer than ``silence_s``."""
    # Readings of one time slot of that length belong together: a busy sensor shrinks before its rows meet.
    slot = floor_div(F.unix_seconds("ts"), silence_s)
    return joined(readings.groupBy("id", slot.alias("slot")).agg(F.min("ts").alias("first"), F.max("ts").alias("last")), silence_s)


def joined(parts: DataFrame, silence_s: int = SILENCE_S) -> DataFrame:
    """Stretches from parts of stretches, which may overlap."""
    order = Window.partitionBy("id").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = reached.isNull() | (F.unix_seconds("first") - F.unix_seconds(reached) > silence_s)
    return parts.withColumn("apart", apart).withColumn("stretch", F.count_if("apart").over(order.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("stretch")


def silences(active: DataFrame, silence_s: int = SILENCE_S) -> DataFrame:
    """``(id, last_seen, resumed_at, silent_seconds)`` for each gap between stretches.

    After its last stretch a source is silent until the latest reading of all; that alarm is open and
    ``resumed_at`` is null.
    """
    latest = active.agg(F.max("last")).first()[0]
    resumed = F.lead("first").over(Window.partitionBy("id").orderBy("first"))
    silent = F.unix_seconds(F.coalesce("resumed_at", F.lit(latest).cast("timestamp"))) - F.unix_seconds("last_seen")
    return active.select("id", F.col("last").alias("last_seen"), resumed.alias("resumed_at")) \
        .withColumn("silent_seconds", silent).where(F.col("silent_seconds") > silence_s)


def run_alarms(lines: DataFrame, root: str, checkpoint: str) -> None:
    """Process the sensor lines that have arrived; call again to go on from the checkpoint."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _stretches(spark, root, batch_id - 1) if batch_id else spark.createDataFrame([], STRETCH_SCHEMA)
        joined(before.unionByName(stretches(parse_sensor_lines(batch).rows))) \
            .write.mode("overwrite").parquet(f"{root}/stretches/{BATCH}={batch_id}")
        old, new = silences(before).select(*ALARM), silences(_stretches(spark, root, batch_id)).select(*ALARM)
        gone = old.join(new, ["id", "last_seen"], "left_anti").withColumn("withdrawn", F.lit(True))
        new.exceptAll(old).withColumn("withdrawn", F.lit(False)).unionByName(gone) \
            .write.mode("overwrite").parquet(f"{root}/notices/{BATCH}={batch_id}")

    run_available(lines, checkpoint, write, output_mode="append")


def _stretches(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    return spark.read.schema(STRETCH_SCHEMA).parquet(f"{root}/stretches/{BATCH}={batch_id}")


def read_alarms(spark: SparkSession, root: str) -> DataFrame:
    """All silences after the last batch, those that still last included."""
    last = spark.read.parquet(f"{root}/stretches").agg(F.max(BATCH)).first()[0]
    return silences(_stretches(spark, root, last or 0))


def read_notices(spark: SparkSession, root: str) -> DataFrame:
    """``(id, last_seen, resumed_at, withdrawn, batch_id)``: what each batch had to say."""
    return spark.read.schema(f"id string, last_seen timestamp, resumed_at timestamp, withdrawn boolean, {BATCH} int") \
        .parquet(f"{root}/notices")
