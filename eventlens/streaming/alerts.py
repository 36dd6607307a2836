"""Sign-in and order alerts, and order histories, as streams that correct themselves when late events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans import logins, orders
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming.corrections import EVENTS, Correction, read_corrected

FAIL_BURSTS = Correction(
    logins.fail_bursts, "user_id", SCHEMAS["login_events"],
    "user_id bigint, flush_time bigint, first_fail_time bigint, last_fail_time bigint, fail_count bigint",
    result_time="flush_time")

ORDER_TIMEOUTS = Correction(
    orders.timeouts, "order_id", SCHEMAS["order_events"],
    "order_id bigint, create_seq bigint, create_time bigint, pay_time bigint, result string", result_time="create_time")

# An incident may last for any time, and the event that decides whether it succeeded may come any time later.
ATTACK_INCIDENTS = Correction(
    logins.attack_incidents, "user_name", SCHEMAS["login_events"],
    "user_name string, first_event_id bigint, start_time bigint, end_time bigint, failures bigint, broke_in boolean",
    result_time="start_time", days=False, once="event_id")

# A batch that is loaded again, also under another number, brings no new events.
ORDER_HISTORY = Correction(
    orders.status_history, "order_id", SCHEMAS["order_events"],
    "seq bigint, order_id bigint, status string, valid_from bigint, valid_to bigint", result_time="valid_from", days=False, once="seq")


def due_timeouts(spark: SparkSession, root: str, deadline_s: int = orders.DEADLINE_S) -> DataFrame:
    """The order alerts to act on now: paid orders, and unpaid ones whose deadline has passed.

    The clock is the largest event time seen. An order that was paid in time is
    corrected even if the payment arrives later than that.
    """
    seen = spark.read.schema(SCHEMAS["order_events"]).parquet(f"{root}/{EVENTS}").agg(F.max("event_time").alias("now"))
    due = F.col("pay_time").isNotNull() | (F.col("create_time") + deadline_s <= F.col("now"))
    return read_corrected(spark, ORDER_TIMEOUTS, root).join(F.broadcast(seen)).where(due).drop("now")
