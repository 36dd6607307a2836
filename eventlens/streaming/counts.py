"""Running counts as checkpointed, restartable streams: per station and per word.

The running count lives in Spark's state store, checkpointed with the read
position of the source after every micro-batch. Each micro-batch's updated
counts are upserted (``versioned_upsert``), so the output table after any
number of stops and restarts holds each station's count over all input read,
with nothing lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import tokens
from eventlens.streaming.runs import read_latest, run_available, versioned_upsert


def station_counts(calls: DataFrame) -> DataFrame:
    """Running number of call records per station (a streaming aggregate in update mode)."""
    return calls.groupBy("sid").agg(F.count(F.lit(1)).alias("call_count"))


def run_station_counts(calls_stream: DataFrame, output: str, checkpoint: str) -> None:
    """Process the available input, upserting changed counts; safe to call again later."""
    run_available(station_counts(calls_stream), checkpoint, versioned_upsert(output))


def read_station_counts(spark: SparkSession, output: str) -> DataFrame:
    return read_latest(spark, output, ["sid"]).select("sid", "call_count")


def running_token_counts(lines: DataFrame, mode: str = "space") -> DataFrame:
    """Running count per token of a stream of ``line`` rows (update mode emits changes)."""
    return lines.select(F.explode(tokens("line", mode)).alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("count"))
