"""The raw tables the jobs receive, read with declared schemas.

Nothing is inferred from data: each reader names its columns and types, so a
changed file fails loudly instead of silently changing a job's meaning, and the
Parquet scan reads only the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import ensure_utc

# Column names and types of each raw table, as DDL.
SCHEMAS: dict[str, str] = {
    "behavior_log": "seq bigint, user_id bigint, item_id bigint, category_id int, "
                    "behavior string, event_time bigint",
    "access_log": "seq bigint, line string",
    "login_events": "seq bigint, event_id bigint, user_id bigint, user_name string, "
                    "ip string, event_type string, event_time bigint",
    "order_events": "seq bigint, order_id bigint, event_type string, event_time bigint",
    "station_calls": "seq bigint, sid string, call_out string, call_in string, "
                     "call_type string, call_time bigint, duration bigint",
    "phone_directory": "phone_number string, name string",
    "sensor_lines": "seq bigint, line string",
    "text_lines": "seq bigint, received_at timestamp, line string",
    "topic_records": "topic string, partition int, offset bigint, key binary, "
                     "value binary, timestamp timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema.

    All times of the raw tables are UTC, and jobs that read them format and
    truncate times in UTC, so the session time zone is set to UTC.
    """
    ensure_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream_table(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table of ``data_dir`` as a stream, with its declared schema.

    The file source records what it has read in the query's checkpoint, so a
    restarted query continues where it stopped. The table may be one file or a
    folder of files: a stream takes a single file only by a pattern, hence the braces.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.{{parquet}}")


def read_stream_parts(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = 1) -> DataFrame:
    """Stream the files of ``folder`` (deliveries of one table) in the order they arrive.

    Without ``max_files_per_trigger`` a micro-batch takes all that has arrived.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
