"""Capacity and billing reports over call records: peak load per station, statements per number.

Only successful calls count. Records that are equal in all but their arrival number are one call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.scan import keyed_scan
from eventlens.plans.calls import calls, successful
from eventlens.sources.tables import read_table


def distinct_calls(df: DataFrame) -> DataFrame:
    return successful(df).select("sid", "call_out", "call_in", "call_time", "duration").distinct()


def peak_load(df: DataFrame) -> DataFrame:
    """Per station and day with a call start: the most calls active at any start, and the first such start.

    A sweep over the moments at which calls start (one more) or end (one less) gives
    the load. Moments are cut into time ranges that carry the load on, so a busy station
    spreads over tasks and calls count past midnight.
    """
    talks = distinct_calls(df).where("duration > 0")
    ends = F.col("call_time") + F.col("duration") * 1000
    changes = talks.select("sid", F.explode(F.array(F.struct(F.col("call_time").alias("t"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                                                    F.struct(ends.alias("t"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))).alias("c"))
    moments = changes.groupBy("sid", "c.t").agg(F.sum("c.starts").alias("starts"), F.sum("c.ends").alias("ends"))
    loads = keyed_scan(moments, ["sid"], ["t"], [("load", "sum", F.col("starts") - F.col("ends"))]).where("starts > 0")
    peak = F.max(F.struct("load", (-F.col("t")).alias("earlier"))).alias("peak")
    return loads.groupBy("sid", F.to_date(F.timestamp_millis("t")).alias("day")).agg(peak) \
        .select("sid", "day", F.col("peak.load").alias("peak_calls"), F.timestamp_millis(-F.col("peak.earlier")).alias("peak_time"))


def station_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_load(calls(spark, data_dir))


def statements(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Per phone number and month: calls and seconds made and received, contacts, and the subscriber's name."""
    month = F.to_date(F.trunc(F.timestamp_millis("call_time"), "month")).alias("month")
    sides = distinct_calls(df).select(month, "duration", F.explode(F.array(
        F.struct(F.col("call_out").alias("number"), F.col("call_in").alias("other"), F.lit(True).alias("made")),
        F.struct(F.col("call_in").alias("number"), F.col("call_out").alias("other"), F.lit(False).alias("made")))).alias("s"))
    made = F.col("s.made")
    # First per pair of numbers: their rows are the contacts, and a number with many calls has fewer rows.
    pairs = sides.groupBy(F.col("s.number").alias("phone_number"), "month", F.col("s.other").alias("other")).agg(
        F.count_if(made).alias("calls_made"), F.sum(F.when(made, F.col("duration")).otherwise(0)).alias("seconds_made"),
        F.count_if(~made).alias("calls_received"), F.sum(F.when(~made, F.col("duration")).otherwise(0)).alias("seconds_received"))
    sums = [F.sum(c).alias(c) for c in ("calls_made", "seconds_made", "calls_received", "seconds_received")]
    totals = pairs.groupBy("phone_number", "month").agg(*sums, F.count_if(F.col("other") != F.col("phone_number")).alias("contacts"))
    names = directory.groupBy("phone_number").agg(F.min("name").alias("name"))
    return totals.join(names, "phone_number", "left").select(
        "phone_number", "month", "name", "calls_made", "seconds_made", "calls_received", "seconds_received", "contacts")


def subscriber_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements(calls(spark, data_dir), read_table(spark, data_dir, "phone_directory"))


# Equivalent SQL (DuckDB) for the same results, over views named after the tables.
_CALLS = "c AS (SELECT DISTINCT sid, call_out, call_in, call_time, duration FROM station_calls WHERE call_type = 'success')"

STATION_PEAK_LOAD_SQL = f"""
WITH {_CALLS},
e AS (SELECT sid, call_time AS t, 1 AS d FROM c WHERE duration > 0
      UNION ALL SELECT sid, call_time + duration * 1000, -1 FROM c WHERE duration > 0),
l AS (SELECT sid, t, max(d) AS starts, sum(sum(d)) OVER (PARTITION BY sid ORDER BY t) AS load FROM e GROUP BY sid, t),
r AS (SELECT *, row_number() OVER (PARTITION BY sid, t // 86400000 ORDER BY load DESC, t) AS rk FROM l WHERE starts = 1)
SELECT sid, CAST(make_timestamp(t * 1000) AS DATE) AS day, CAST(load AS BIGINT) AS peak_calls, make_timestamp(t * 1000) AS peak_time
FROM r WHERE rk = 1
"""

SUBSCRIBER_STATEMENT_SQL = f"""
WITH {_CALLS},
s AS (SELECT call_out AS n, call_in AS o, 1 AS m, call_time, duration FROM c
      UNION ALL SELECT call_in, call_out, 0, call_time, duration FROM c),
d AS (SELECT phone_number, min(name) AS name FROM phone_directory GROUP BY phone_number)
SELECT n AS phone_number, CAST(date_trunc('month', make_timestamp(call_time * 1000)) AS DATE) AS month, any_value(name) AS name,
       CAST(sum(m) AS BIGINT) AS calls_made, CAST(sum(m * duration) AS BIGINT) AS seconds_made,
       CAST(sum(1 - m) AS BIGINT) AS calls_received, CAST(sum((1 - m) * duration) AS BIGINT) AS seconds_received,
       count(DISTINCT o) FILTER (WHERE o <> n) AS contacts
FROM s LEFT JOIN d ON d.phone_number = n GROUP BY ALL
"""
