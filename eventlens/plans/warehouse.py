"""Loading the raw event sources into typed tables by day, with an account of every row.

A row is loaded once: rows whose ``seq`` is in the table already are not loaded again, so
repeating a load, also one that failed halfway, leaves the tables as they are. Rows
that a source sent again under a new ``seq`` are left out, also if the first
one came with an earlier load. Lines that do not parse go to a table of rejects.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.sensors import SENSOR_INGEST_SQL
from eventlens.plans.urls import ACCESS_LOG_INGEST_SQL
from eventlens.session import scratch_path
from eventlens.sources.ingest import Parsed, parse_access_lines, parse_sensor_lines
from eventlens.sources.tables import SCHEMAS, read_table
from eventlens.streaming.runs import path_exists

DAY = "day"


@dataclass(frozen=True)
class Source:
    """How a raw table is parsed, which time (an SQL expression) dates its rows, and which columns tell a re-sent row.

    ``once`` is empty where no row counts as re-sent.
    """

    time: str
    once: tuple[str, ...] = ()
    parse: Callable[[DataFrame], Parsed] | None = None


def _all_but_seq(table: str) -> tuple[str, ...]:
    return tuple(c.split()[0] for c in SCHEMAS[table].split(", ") if c.split()[0] != "seq")


SOURCES = {
    "behavior_log": Source("timestamp_seconds(event_time)", _all_but_seq("behavior_log")),
    "access_log": Source("event_time", parse=parse_access_lines),
    "login_events": Source("timestamp_seconds(event_time)", ("event_id",)),
    "order_events": Source("timestamp_seconds(event_time)"),
    "station_calls": Source("timestamp_millis(call_time)", _all_but_seq("station_calls")),
    "sensor_lines": Source("ts", parse=parse_sensor_lines),
}


def _append(df: DataFrame, path: str, by_day: bool) -> DataFrame:
    """Add the rows whose ``seq`` the table at ``path`` lacks; returns the whole table."""
    spark, schema = df.sparkSession, df.schema
    if path_exists(spark, path):
        df = df.join(spark.read.schema(schema).parquet(path).select("seq"), "seq", "left_anti").select(*schema.names)
    writer = df.hint("rebalance", DAY).write.partitionBy(DAY) if by_day else df.write
    writer.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def load_source(raw: DataFrame, name: str, root: str) -> DataFrame:
    """Load one source into ``<root>/<name>`` and ``<root>/rejects/<name>``.

    Returns ``(source, day, received, resent, rejected, loaded)`` for the rows of ``raw``;
    ``loaded`` counts what the written table holds of them.
    """
    source, spark = SOURCES[name], raw.sparkSession
    parsed = source.parse(raw) if source.parse else Parsed(raw, None)
    rows = parsed.rows.withColumn(DAY, F.to_date(F.expr(source.time)))
    path, fresh = f"{root}/{name}", rows
    if source.once:
        known = rows.select("seq", *source.once)
        if path_exists(spark, path):
            known = known.unionByName(spark.read.schema(rows.schema).parquet(path).select("seq", *source.once))
        first = known.groupBy(*source.once).agg(F.min("seq").alias("seq")).select("seq")
        fresh = rows.join(first, "seq", "left_semi")
    table = _append(fresh, path, by_day=True)

    def count(df: DataFrame, what: str) -> DataFrame:
        return df.groupBy(DAY).agg(F.count("*").alias("n")).select(DAY, F.lit(what).alias("what"), "n")

    parts = [count(rows, "received"), count(table.join(raw.select("seq"), "seq", "left_semi"), "loaded")]
    if source.once:
        parts.append(count(rows.join(first, "seq", "left_anti"), "resent"))
    if parsed.rejects is not None:
        rejects = _append(parsed.rejects, f"{root}/rejects/{name}", by_day=False).join(raw.select("seq"), "seq", "left_semi")
        rejects = rejects.withColumn(DAY, F.lit(None).cast("date"))
        parts += [count(rejects, "received"), count(rejects, "rejected")]
    account = parts[0]
    for part in parts[1:]:
        account = account.unionByName(part)
    return account.groupBy(F.lit(name).alias("source"), DAY).agg(*[
        F.coalesce(F.sum(F.when(F.col("what") == what, F.col("n"))), F.lit(0)).alias(what)
        for what in ("received", "resent", "rejected", "loaded")])


def load_warehouse(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Load every source below ``root``; one row per source and day of the input."""
    accounts = [load_source(read_table(spark, data_dir, name), name, root) for name in SOURCES]
    total = accounts[0]
    for account in accounts[1:]:
        total = total.unionByName(account)
    return total


def warehouse_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A first load into new tables below the session's shared folder."""
    return load_warehouse(spark, data_dir, scratch_path(spark, "warehouse"))


# Equivalent SQL (DuckDB) for the same results, over views named after the tables.
WAREHOUSE_DAILY_LOAD_SQL = f"""
WITH sensor AS ({SENSOR_INGEST_SQL}), access AS ({ACCESS_LOG_INGEST_SQL}),
r AS (
  SELECT 'behavior_log' AS source, make_timestamp(event_time * 1000000) AS t,
         row_number() OVER (PARTITION BY user_id, item_id, category_id, behavior, event_time ORDER BY seq) > 1 AS again FROM behavior_log
  UNION ALL SELECT 'login_events', make_timestamp(event_time * 1000000), row_number() OVER (PARTITION BY event_id ORDER BY seq) > 1 FROM login_events
  UNION ALL SELECT 'order_events', make_timestamp(event_time * 1000000), false FROM order_events
  UNION ALL SELECT 'station_calls', make_timestamp(call_time * 1000),
         row_number() OVER (PARTITION BY sid, call_out, call_in, call_type, call_time, duration ORDER BY seq) > 1 FROM station_calls
  UNION ALL SELECT 'sensor_lines', s.ts, false FROM sensor_lines LEFT JOIN sensor s USING (seq)
  UNION ALL SELECT 'access_log', a.event_time, false FROM access_log LEFT JOIN access a USING (seq))
SELECT source, CAST(t AS DATE) AS day, count(*) AS received, count(*) FILTER (WHERE again) AS resent,
       count(*) FILTER (WHERE t IS NULL) AS rejected, count(*) FILTER (WHERE NOT again AND t IS NOT NULL) AS loaded
FROM r GROUP BY ALL
"""
