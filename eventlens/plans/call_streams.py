"""Call records as a stream: hourly text files rolled while the stream runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import scratch_path
from eventlens.sources.tables import read_stream_table
from eventlens.streaming.hourly_files import read_hourly_text, start_hourly_text


def station_log_lines(calls: DataFrame) -> DataFrame:
    """Each record as ``StationLog(sid,call_out,call_in,call_type,call_time,duration)``."""
    return calls.select(F.format_string("StationLog(%s,%s,%s,%s,%d,%d)", "sid", "call_out",
                                        "call_in", "call_type", "call_time", "duration")
                        .alias("value"))


def write_hourly(spark: SparkSession, data_dir: str, root: str) -> None:
    """Stream ``station_calls`` into hourly folders under ``root/out`` until caught up."""
    lines = station_log_lines(read_stream_table(spark, data_dir, "station_calls"))
    query = start_hourly_text(lines, f"{root}/out", f"{root}/checkpoint", available_now=True)
    query.awaitTermination()


def call_hourly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every call record into hourly folders, then read the finished files back."""
    root = scratch_path(spark, "call-hourly-files")
    write_hourly(spark, data_dir, root)
    return read_hourly_text(spark, f"{root}/out")
