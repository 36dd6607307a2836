"""Message topics: records as a reader gets them, decoded to text.

A topic record has ``topic, partition, offset, key, value, timestamp``; key
and value are bytes. ``read_topic`` subscribes to a broker with Spark's Kafka
source (the ``spark-sql-kafka`` package must be on the classpath); a saved
snapshot of records in the same shape (``read_topic_snapshot``) feeds the same
transforms in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import decode_utf8

NULL_TEXT = "null"


def read_topic(spark: SparkSession, brokers: str, topic: str,
               starting_offsets: str = "earliest", stream: bool = True) -> DataFrame:
    """Subscribe to ``topic`` on ``brokers``; ``starting_offsets`` is ``earliest`` or ``latest``."""
    reader = spark.readStream if stream else spark.read
    return reader.format("kafka").option("kafka.bootstrap.servers", brokers) \
        .option("subscribe", topic).option("startingOffsets", starting_offsets).load() \
        .select("topic", "partition", "offset", "key", "value", "timestamp")


def read_topic_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Records saved as Parquet with the columns a topic reader returns."""
    schema = ("topic string, partition int, offset bigint, key binary, value binary, "
              "timestamp timestamp")
    return spark.read.schema(schema).parquet(path)


def values_as_text(records: DataFrame, topic: str | None = None) -> DataFrame:
    """``topic, partition, offset, value`` with the value decoded as UTF-8 (null stays null)."""
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return records.select("topic", "partition", "offset", decode_utf8("value").alias("value"))


def key_values_as_text(records: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8, a missing one replaced by the text ``null``."""
    return records.select("topic", "partition", "offset",
                          F.coalesce(decode_utf8("key"), F.lit(NULL_TEXT)).alias("key"),
                          F.coalesce(decode_utf8("value"), F.lit(NULL_TEXT)).alias("value"))
