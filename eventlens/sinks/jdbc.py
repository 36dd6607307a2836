"""Append rows to a relational table over JDBC.

Delivery: at least once. Spark writes each partition in its own connection
and transaction, so a retried task or a replayed micro-batch can insert its
rows again; exactly-once needs a key in the target table to deduplicate on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

CALL_TABLE_COLUMNS = ["sid", "call_out", "call_in", "call_type", "call_time", "duration"]


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 10_000) -> None:
    """Insert every row of ``df`` into ``table``; each task sends batches of ``batch_size``."""
    df.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties)


def read_rows(spark, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties)


def append_calls(calls: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append call records (six columns, values unchanged) to ``table``."""
    append_rows(calls.select(*CALL_TABLE_COLUMNS), url, table, properties)
