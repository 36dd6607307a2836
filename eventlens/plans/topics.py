"""Jobs that read a message topic: decoded values, key-value pairs, word and sensor jobs.

The topic's records are read from the start (earliest offset), replays
included. The arrival order of a record is its broker timestamp, then
partition, then offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import decode_utf8, is_utf8, tokens
from eventlens.plans.sensors import window_min
from eventlens.sources.ingest import Parsed, parse_sensor_lines
from eventlens.sources.tables import read_table
from eventlens.sources.topic import key_values_as_text, read_topic, values_as_text

SENSOR_TOPIC = "sensor-readings"
TEXT_TOPIC = "text-lines"
ARRIVAL = ["timestamp", "partition", "offset"]


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def topic_values(spark: SparkSession, data_dir: str, topic: str | None = None, brokers: str | None = None) -> DataFrame:
    """Record values as text, for one topic or (by default) every topic.

    Records come from the saved ones in ``data_dir``, or from ``topic`` on ``brokers`` if these are given.
    """
    saved = records(spark, data_dir) if brokers is None else read_topic(spark, brokers, topic, stream=False)
    return values_as_text(saved, topic)


def topic_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record from offset 0 as key and value text, ``null`` for missing ones."""
    return key_values_as_text(records(spark, data_dir))


def text_word_count(recs: DataFrame, topic: str = TEXT_TOPIC) -> DataFrame:
    """Case-insensitive word count over the non-null values of ``topic``."""
    text = recs.where((F.col("topic") == topic) & F.col("value").isNotNull()) \
        .select(decode_utf8("value").alias("line"))
    return text.select(F.explode(tokens("line", "word")).alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def topic_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_word_count(records(spark, data_dir))


def sensor_records(recs: DataFrame, topic: str = SENSOR_TOPIC) -> Parsed:
    """Parsed readings of ``topic``, and the records whose value is null, not UTF-8 or malformed.

    A record set aside is known by its partition and offset; ``line`` is its text, null if it has none.
    """
    text = F.when(is_utf8("value"), decode_utf8("value"))
    lines = recs.where(F.col("topic") == topic).select(*ARRIVAL, text.alias("line"))
    return parse_sensor_lines(lines, keep=ARRIVAL)


def sensor_window_min_from_topic(recs: DataFrame) -> DataFrame:
    """The sensor windowed minimum end to end from the topic, in arrival order."""
    return window_min(sensor_records(recs).rows, order=ARRIVAL)


def topic_sensor_window_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_window_min_from_topic(records(spark, data_dir))


# Equivalent SQL (DuckDB) for the same results, over views named after the tables.
# Sensor values are parsed as in the sensor ingest; invalid UTF-8 decodes to null there.
TOPIC_SENSOR_WINDOW_MIN_SQL = r"""
WITH v AS (SELECT "timestamp" AS ats, partition, "offset", try(decode(value)) AS line
           FROM topic_records WHERE topic = 'sensor-readings' AND value IS NOT NULL),
s AS (SELECT *,
             CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []
                  ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
      FROM v WHERE line IS NOT NULL),
t AS (SELECT ats, partition, "offset", len(f) AS n,
             regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a,
             regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b,
             regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS c
      FROM s),
p AS (SELECT ats, partition, "offset", a AS id, TRY_CAST(b AS BIGINT) AS t,
             TRY_CAST(c AS DOUBLE) AS temperature
      FROM t
      WHERE n >= 3 AND regexp_full_match(b, '[+-]?[0-9]+') AND TRY_CAST(b AS BIGINT) IS NOT NULL
        AND regexp_full_match(c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')),
b AS (SELECT *, max(t) OVER (ORDER BY ats, partition, "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM p),
w AS (SELECT id, temperature, m, (t // 5 - i) * 5 AS ws FROM b, range(3) r(i))
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 15) * 1000000) AS window_end,
       min(temperature) AS min_temperature
FROM w WHERE m IS NULL OR m < ws + 15 + 1 GROUP BY id, ws
"""
