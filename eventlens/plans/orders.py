"""Unpaid orders: pair each order creation with its first payment inside 15 minutes.

``order_events`` holds ``create``, ``pay`` and other events per order, in
epoch seconds. Per order, events are ordered by time, then ``seq``; only
``create`` and ``pay`` matter. Each creation takes the first later payment;
it is paid when that payment came less than 900 seconds after it, otherwise
it timed out. One payment can settle several creations; a payment without an
earlier creation gives nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.patterns import first_following
from eventlens.operators.routing import route
from eventlens.operators.scan import keyed_previous, keyed_scan
from eventlens.session import written
from eventlens.sources.tables import read_table

CREATE, PAY = "create", "pay"
DEADLINE_S = 900
PAID = "order payed successfully"
TIMED_OUT = "order time out"


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def creations_with_next_pay(events: DataFrame) -> DataFrame:
    """Each creation with the first later payment of its order (``next_end``, or null)."""
    relevant = events.where(F.col("event_type").isin(CREATE, PAY)) \
        .select("order_id", "seq", "event_type", "event_time")
    nxt = first_following(relevant, ["order_id"], ["event_time", "seq"],
                          F.col("event_type") == PAY, [])
    return nxt.where(F.col("event_type") == CREATE)


def classify(events: DataFrame, deadline_s: int = DEADLINE_S) -> DataFrame:
    """One row per creation: order_id, create_seq, create_time, pay_seq, pay_time, paid."""
    c = creations_with_next_pay(events)
    in_time = F.col("next_end").isNotNull() & \
        (F.col("next_end.event_time") - F.col("event_time") < deadline_s)
    return c.select("order_id", F.col("seq").alias("create_seq"),
                    F.col("event_time").alias("create_time"),
                    F.when(in_time, F.col("next_end.seq")).alias("pay_seq"),
                    F.when(in_time, F.col("next_end.event_time")).alias("pay_time"),
                    in_time.alias("paid"))


def timeouts(events: DataFrame) -> DataFrame:
    """Every creation with its result; paid and timed-out rows are the two outputs."""
    classified = classify(events)
    result = F.when(F.col("paid"), F.lit(PAID)).otherwise(F.lit(TIMED_OUT))
    return classified.select("order_id", "create_seq", "create_time", "pay_time",
                             result.alias("result"))


def order_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every creation as paid or timed out; the two outputs are written to folders of their own."""
    return written(timeout_routes(order_events(spark, data_dir)), "order-timeouts", "route").drop("route")


def timeout_routes(events: DataFrame) -> DataFrame:
    """``order_timeout`` rows with a ``route``: ``main`` when paid, ``side`` when timed out."""
    return route(timeouts(events), F.col("result") == PAID)


def pay_matches(events: DataFrame) -> DataFrame:
    """Creations paired with their payment inside the deadline, with the wait."""
    paid = classify(events).where("paid")
    return paid.select("order_id", "create_seq", "pay_seq", "create_time", "pay_time",
                       (F.col("pay_time") - F.col("create_time")).alias("wait_seconds"))


def order_pay_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay_matches(order_events(spark, data_dir))


def hourly(events: DataFrame) -> DataFrame:
    """Per UTC hour of creation: creations, paid in time, timed out."""
    classified = classify(events)
    hour = F.date_trunc("hour", F.timestamp_seconds("create_time")).alias("hour_start")
    return classified.groupBy(hour).agg(
        F.count(F.lit(1)).alias("creates"), F.count(F.when(F.col("paid"), 1)).alias("paid"),
        F.count(F.when(~F.col("paid"), 1)).alias("timed_out"))


def order_timeout_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly(order_events(spark, data_dir))


def refunds(events: DataFrame) -> DataFrame:
    """Payments that settle no order: the order was never created, or an earlier payment settled it.

    Each order's summary is joined to its payments; a join splits an order with very many.
    """
    pay = F.col("event_type") == PAY
    summary = events.where(pay | (F.col("event_type") == CREATE)).groupBy("order_id").agg(
        F.bool_or(F.col("event_type") == CREATE).alias("created"), F.min(F.when(pay, F.struct("event_time", "seq"))).alias("first"))
    reason = F.when(~F.col("created"), "no create").when(F.col("seq") != F.col("first.seq"), "already paid")
    return events.where(pay).join(summary, "order_id").withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .select("seq", "order_id", F.col("event_time").alias("pay_time"), "reason")


def payments_to_refund(spark: SparkSession, data_dir: str) -> DataFrame:
    return refunds(order_events(spark, data_dir))


def status_history(events: DataFrame) -> DataFrame:
    """Each status an order has had: seq, order_id, status, valid_from, valid_to (null for the last one)."""
    order = ["event_time", "seq"]
    known = keyed_previous(events.select("order_id", "seq", "event_type", "event_time"), ["order_id"], order, {"before": "event_type"})
    starts = known.where(F.col("before").isNull() | (F.col("before") != F.col("event_type")))
    ended = keyed_scan(starts, ["order_id"], order, [("valid_to", "last", "event_time")], inclusive=False, descending=True)
    return ended.select("seq", "order_id", F.col("event_type").alias("status"), F.col("event_time").alias("valid_from"), "valid_to")


# Equivalent SQL (DuckDB) for the same results, over views named after the tables.
_NEXT_PAY = """
WITH e AS (
  SELECT *,
         first_value(CASE WHEN event_type = 'pay' THEN seq END IGNORE NULLS) OVER w AS pay_seq0,
         first_value(CASE WHEN event_type = 'pay' THEN event_time END IGNORE NULLS) OVER w AS pay_time0
  FROM order_events WHERE event_type IN ('create', 'pay')
  WINDOW w AS (PARTITION BY order_id ORDER BY event_time, seq
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
c AS (SELECT order_id, seq AS create_seq, event_time AS create_time,
             coalesce(pay_time0 - event_time < 900, false) AS paid, pay_seq0, pay_time0
      FROM e WHERE event_type = 'create')
"""

ORDER_TIMEOUT_SQL = _NEXT_PAY + """
SELECT order_id, create_seq, create_time, CASE WHEN paid THEN pay_time0 END AS pay_time,
       CASE WHEN paid THEN 'order payed successfully' ELSE 'order time out' END AS result
FROM c
"""

ORDER_PAY_MATCH_SQL = _NEXT_PAY + """
SELECT order_id, create_seq, pay_seq0 AS pay_seq, create_time, pay_time0 AS pay_time,
       pay_time0 - create_time AS wait_seconds
FROM c WHERE paid
"""

ORDER_TIMEOUT_HOURLY_SQL = _NEXT_PAY + """
SELECT make_timestamp(create_time // 3600 * 3600 * 1000000) AS hour_start, count(*) AS creates,
       count(*) FILTER (WHERE paid) AS paid, count(*) FILTER (WHERE NOT paid) AS timed_out
FROM c GROUP BY create_time // 3600
"""

PAYMENTS_TO_REFUND_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time, seq) AS n,
                  order_id IN (SELECT order_id FROM order_events WHERE event_type = 'create') AS created
           FROM order_events WHERE event_type = 'pay')
SELECT seq, order_id, event_time AS pay_time, CASE WHEN created THEN 'already paid' ELSE 'no create' END AS reason
FROM p WHERE n > 1 OR NOT created
"""

ORDER_STATUS_HISTORY_SQL = """
WITH e AS (SELECT *, lag(event_type) OVER (PARTITION BY order_id ORDER BY event_time, seq) AS before FROM order_events)
SELECT seq, order_id, event_type AS status, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY order_id ORDER BY event_time, seq) AS valid_to
FROM e WHERE before IS NULL OR before <> event_type
"""
