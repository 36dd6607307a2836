"""How long a stream must wait for the late rows of each event source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.ordering import max_before
from eventlens.operators.scan import keyed_scan
from eventlens.plans.sensors import SENSOR_PARSED_SQL
from eventlens.plans.urls import ACCESS_LOG_PARSED_SQL
from eventlens.session import written
from eventlens.sources.ingest import parse_access_lines, parse_sensor_lines
from eventlens.sources.tables import read_table


def lateness_counts(events: DataFrame, time_ms: Column) -> DataFrame:
    """``(lateness, n)``: how many rows arrived so many milliseconds after a row of later event time."""
    met = max_before(events.select("seq", time_ms.alias("t")), ["seq"], "t", "latest")
    late = F.greatest(F.lit(0), F.coalesce(F.col("latest") - F.col("t"), F.lit(0)))
    return met.groupBy(late.cast("long").alias("lateness")).agg(F.count("*").alias("n"))


def delay_report(sources: dict[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Per source the least delay that 99%, 99.9% and all of its rows keep.

    ``sources`` gives each source's rows, with their arrival number ``seq``, and event
    time in milliseconds. A source without rows gives no row.
    """
    counts = [lateness_counts(df, t).select(F.lit(name).alias("source"), "lateness", "n") for name, (df, t) in sources.items()]
    counts = written(reduce(DataFrame.unionByName, counts), "lateness")
    totals = counts.groupBy("source").agg(F.sum("n").alias("events"))  # one row per source
    upto = keyed_scan(counts, ["source"], ["lateness"], [("upto", "sum", "n")]).join(F.broadcast(totals), "source")

    def delay(per_thousand: int) -> Column:
        return F.min(F.when(F.col("upto") * 1000 >= F.col("events") * per_thousand, F.col("lateness")))

    return upto.groupBy("source", "events").agg(
        F.coalesce(F.sum(F.when(F.col("lateness") > 0, F.col("n"))), F.lit(0)).alias("late_events"),
        delay(990).alias("delay_99"), delay(999).alias("delay_999"), F.max("lateness").alias("delay_all"))


def stream_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    def table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    seconds = F.col("event_time") * 1000
    return delay_report({
        **{name: (table(name), seconds) for name in ("behavior_log", "login_events", "order_events")},
        "station_calls": (table("station_calls"), F.col("call_time")),
        "access_log": (parse_access_lines(table("access_log")).rows, F.unix_millis("event_time")),
        "sensor_lines": (parse_sensor_lines(table("sensor_lines")).rows, F.unix_millis("ts"))})


# Equivalent SQL (DuckDB) for the same result, over views named after the tables.
STREAM_DELAY_REPORT_SQL = """
WITH e AS (
  SELECT 'behavior_log' AS source, seq, event_time * 1000 AS t FROM behavior_log
  UNION ALL SELECT 'login_events', seq, event_time * 1000 FROM login_events
  UNION ALL SELECT 'order_events', seq, event_time * 1000 FROM order_events
  UNION ALL SELECT 'station_calls', seq, call_time FROM station_calls
  UNION ALL SELECT 'access_log', seq, epoch_ms(event_time) FROM (""" + ACCESS_LOG_PARSED_SQL + """)
  UNION ALL SELECT 'sensor_lines', seq, epoch_ms(ts) FROM (""" + SENSOR_PARSED_SQL + """)),
l AS (SELECT source, greatest(0, coalesce(max(t) OVER (
        PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0)) AS late FROM e),
r AS (SELECT *, count(*) OVER (PARTITION BY source ORDER BY late) AS upto, count(*) OVER (PARTITION BY source) AS n FROM l)
SELECT source, n AS events, count(*) FILTER (WHERE late > 0) AS late_events, min(late) FILTER (WHERE upto * 1000 >= n * 990) AS delay_99,
       min(late) FILTER (WHERE upto * 1000 >= n * 999) AS delay_999, max(late) AS delay_all
FROM r GROUP BY source, n
"""
