"""Micro-batches whose rows meet the exact watermark of their arrival.

Spark's own watermark moves once per micro-batch, so what it does to a row depends
on where batches end. Here a row meets the largest event time among all rows that
arrived before it, in its batch or in an earlier one. Jobs built on it give the
same results however the input is cut into batches.

A job keeps its files under one folder, one subfolder per output and batch
(``<root>/<output>/batch_id=<n>``). A batch that is repeated after a failure
overwrites its own files, so nothing is lost or doubled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.ordering import max_before
from eventlens.streaming.runs import BATCH, path_exists

SEEN = "seen"
SEEN_SCHEMA = "largest bigint"


def batch_path(root: str, output: str, batch_id: int | str) -> str:
    return f"{root}/{output}/{BATCH}={batch_id}"


@dataclass(frozen=True)
class Arrivals:
    """Rows with the largest time that arrived before each (``before``, null for the first
    row of all), and the largest time known before and after the batch."""

    rows: DataFrame
    known: int | None
    largest: int | None


def arrivals(batch: DataFrame, time: Column | str, order: list[str], root: str, batch_id: int) -> Arrivals:
    """What each row of a micro-batch meets, given what the batch before left under ``root``.

    ``time`` must not be null. Rows of one batch may come in any order, those of
    later batches must be later in ``order``.
    """
    spark = batch.sparkSession
    known = None
    if batch_id > 0:
        known = spark.read.schema(SEEN_SCHEMA).parquet(batch_path(root, SEEN, batch_id - 1)).first()[0]
    found = batch.agg(F.max(time)).first()[0]
    largest = max((t for t in (known, found) if t is not None), default=None)
    spark.createDataFrame([(largest,)], SEEN_SCHEMA).coalesce(1).write.mode("overwrite") \
        .parquet(batch_path(root, SEEN, batch_id))
    rows = max_before(batch, order, time, "before")
    if known is not None:
        rows = rows.withColumn("before", F.greatest("before", F.lit(known)))
    return Arrivals(rows, known, largest)


def read_state(spark: SparkSession, root: str, output: str, batch_id: int, schema: str) -> DataFrame:
    """What the batch before ``batch_id`` left as ``output``; nothing for the first batch.

    Every batch writes its state, so a missing folder is an error.
    """
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(root, output, batch_id - 1))


def last_batch(spark: SparkSession, root: str) -> tuple[int, int | None] | None:
    """The latest finished batch and the largest time seen up to it, or None before the first one."""
    if not path_exists(spark, f"{root}/{SEEN}"):
        return None
    seen = spark.read.schema(f"{SEEN_SCHEMA}, {BATCH} int").parquet(f"{root}/{SEEN}")
    return tuple(seen.orderBy(F.desc(BATCH)).select(BATCH, "largest").first())
