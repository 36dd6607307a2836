"""Publish rows as records of a message topic with Spark's Kafka sink.

Delivery: at least once; a retried task or micro-batch can publish its
records again. Readers that need exactly-once keep the latest record per key
(for running counts the latest value is the total) or deduplicate on the
(seq, position) carried in the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_records(df: DataFrame, value: Column | str, key: Column | str | None = None) -> DataFrame:
    """``key`` and ``value`` as UTF-8 bytes, the columns a topic writer takes."""
    v = F.col(value) if isinstance(value, str) else value
    cols = [F.encode(v.cast("string"), "UTF-8").alias("value")]
    if key is not None:
        k = F.col(key) if isinstance(key, str) else key
        cols.insert(0, F.encode(k.cast("string"), "UTF-8").alias("key"))
    return df.select(*cols)


def write_topic(records: DataFrame, brokers: str, topic: str,
                checkpoint: str | None = None):
    """Publish ``records`` (key and value columns) to ``topic``; streams need ``checkpoint``."""
    if records.isStreaming:
        return records.writeStream.format("kafka") \
            .option("kafka.bootstrap.servers", brokers).option("topic", topic) \
            .option("checkpointLocation", checkpoint).outputMode("update").start()
    records.write.format("kafka").option("kafka.bootstrap.servers", brokers) \
        .option("topic", topic).save()
    return None
