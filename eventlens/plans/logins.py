"""Sign-in abuse alerts: fast failure pairs, timer-collected bursts, runs of three.

``login_events`` holds sign-in attempts with ``event_type`` ``success``,
``fail`` or others; only ``fail`` exactly is a failure (``FAIL`` and
``fail `` are not). Times are epoch seconds. Re-sent events are events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import US_PER_S, seconds_to_us
from eventlens.operators.frames import HALO, with_row_halo
from eventlens.operators.patterns import strict_sequence, timer_bursts
from eventlens.operators.scan import keyed_previous, keyed_row_number, keyed_scan
from eventlens.sources.tables import read_table

FAIL, SUCCESS = "fail", "success"
PAIR_GAP_S = 2
BURST_TIMER_S = 2
RUN_LENGTH = 3
RUN_WITHIN_S = 10
PAIR_MESSAGE = "login fail in 2 seconds."


def logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_events")


def fail_pairs(events: DataFrame, gap_s: int = PAIR_GAP_S) -> DataFrame:
    """A warning per failure whose user's previous event (in arrival order) is a failure
    less than ``gap_s`` seconds earlier; a negative gap also warns, pairs overlap."""
    prev = keyed_previous(events.select("seq", "user_id", "event_type", "event_time"),
                          ["user_id"], ["seq"],
                          {"__pt": F.col("event_type"), "__pe": F.col("event_time")})
    warn = (F.col("event_type") == FAIL) & (F.col("__pt") == FAIL) & \
        (F.col("event_time") < F.col("__pe") + gap_s)
    return prev.where(warn).select("seq", "user_id", F.col("__pe").alias("first_fail_time"),
                                   F.col("event_time").alias("last_fail_time"),
                                   F.lit(PAIR_MESSAGE).alias("message"))


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return fail_pairs(logins(spark, data_dir))


def fail_bursts(events: DataFrame, timer_s: int = BURST_TIMER_S,
                block_us: int | None = None) -> DataFrame:
    """Bursts of a user's failures flushed by a ``timer_s`` event-time timer."""
    d = events.select("user_id", "seq", "event_type", seconds_to_us("event_time").alias("__t"))
    bursts = timer_bursts(d, "user_id", "__t", "seq", F.col("event_type") == FAIL,
                          timer_s * US_PER_S, block_us)
    def sec(c: str):
        return (F.col(c) / F.lit(US_PER_S)).cast("bigint")

    return bursts.select("user_id", sec("flush_us").alias("flush_time"),
                         sec("first_us").alias("first_fail_time"),
                         sec("last_us").alias("last_fail_time"),
                         F.col("hits").alias("fail_count"))


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fail_bursts(logins(spark, data_dir))


def fail_sequence(events: DataFrame, length: int = RUN_LENGTH,
                  within_s: int = RUN_WITHIN_S, block_us: int | None = None) -> DataFrame:
    """Every run of ``length`` adjacent failures of one user name within ``within_s``."""
    named = events.where(F.col("user_name").isNotNull()) \
        .withColumn("__t", seconds_to_us("event_time"))
    fail = F.col("event_type") == FAIL
    runs = strict_sequence(named, "user_name", "__t", "seq", [fail] * length,
                           within_s * US_PER_S, ["seq", "event_id", "event_time"], block_us)
    cols = [f"{c}_{i}" for c in ("seq", "event_id") for i in range(1, length + 1)]
    times = [F.col(f"event_time_{i}").alias(f"time_{i}") for i in range(1, length + 1)]
    return runs.select("user_name", *cols, *times)


def login_fail_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return fail_sequence(logins(spark, data_dir))


def attack_incidents(events: DataFrame, length: int = RUN_LENGTH, within_s: int = RUN_WITHIN_S) -> DataFrame:
    """Incidents: runs of ``length`` adjacent failures within ``within_s``, joined where they share an event.

    Re-sent events (an ``event_id`` seen before) and events without a user name do not
    count. ``broke_in`` tells whether the user's next event after the incident is a success.
    """
    once = events.where(F.col("user_name").isNotNull()).groupBy("event_id").agg(F.min_by(
        F.struct("seq", "user_name", "event_type", "event_time"), "seq").alias("e")).select("event_id", "e.*")
    order = ["event_time", "seq"]
    numbered = keyed_row_number(once, ["user_name"], order, "n")
    followed = keyed_scan(numbered, ["user_name"], order, [("next_type", "last", "event_type")],
                          inclusive=False, descending=True)
    rows, w = with_row_halo(followed, ["user_name"], "n", length - 1)
    run = rows.select(
        "user_name", "n", "event_time", "next_type", HALO, F.lag(F.struct("event_id", "event_time"), length - 1).over(w).alias("first"),
        F.count_if(F.col("event_type") == FAIL).over(w.rowsBetween(1 - length, 0)).alias("fails"))
    alerts = run.where(~F.col(HALO) & (F.col("fails") == length) & (F.col("event_time") - F.col("first.event_time") < within_s))
    apart = F.col("previous").isNull() | (F.col("n") - F.col("previous") >= length)
    incidents = keyed_scan(keyed_previous(alerts, ["user_name"], ["n"], {"previous": "n"}), ["user_name"], ["n"],
                           [("incident", "count", F.when(apart, 1))])
    return incidents.groupBy("user_name", "incident").agg(
        F.min_by("first", "n").alias("first"), F.max_by("event_time", "n").alias("end_time"),
        (F.max("n") - F.min("n") + length).alias("failures"),
        F.coalesce(F.max_by(F.col("next_type") == SUCCESS, "n"), F.lit(False)).alias("broke_in")).select(
            "user_name", F.col("first.event_id").alias("first_event_id"), F.col("first.event_time").alias("start_time"),
            "end_time", "failures", "broke_in")


# Equivalent SQL (DuckDB) for the same results, over views named after the tables.
LOGIN_FAIL_PAIRS_SQL = """
WITH l AS (SELECT seq, user_id, event_type, event_time,
                  lag(event_type) OVER (PARTITION BY user_id ORDER BY seq) AS pt,
                  lag(event_time) OVER (PARTITION BY user_id ORDER BY seq) AS pe
           FROM login_events)
SELECT seq, user_id, pe AS first_fail_time, event_time AS last_fail_time,
       'login fail in 2 seconds.' AS message
FROM l WHERE event_type = 'fail' AND pt = 'fail' AND event_time < pe + 2
"""

LOGIN_FAIL_BURSTS_SQL = """
WITH l AS (SELECT *, CASE WHEN event_type = 'fail' THEN event_time END AS ft,
                     CASE WHEN event_type <> 'fail' THEN event_time END AS ot
           FROM login_events),
f AS (SELECT *,
             min(ft) OVER (PARTITION BY user_id ORDER BY event_time
                           RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) + 2 AS flush,
             min(ot) OVER (PARTITION BY user_id ORDER BY event_time, seq
                           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_other
      FROM l)
SELECT user_id, flush AS flush_time, min(event_time) AS first_fail_time,
       max(event_time) AS last_fail_time, count(*) AS fail_count
FROM f WHERE event_type = 'fail' AND (next_other IS NULL OR next_other > flush)
GROUP BY user_id, flush HAVING count(*) > 1
"""

LOGIN_FAIL_SEQUENCE_SQL = """
WITH l AS (
  SELECT *,
         lag(event_type, 1) OVER w AS ty1, lag(event_type, 2) OVER w AS ty2,
         lag(seq, 1) OVER w AS s1, lag(seq, 2) OVER w AS s2,
         lag(event_id, 1) OVER w AS e1, lag(event_id, 2) OVER w AS e2,
         lag(event_time, 1) OVER w AS t1, lag(event_time, 2) OVER w AS t2
  FROM login_events WHERE user_name IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY event_time, seq))
SELECT user_name, s2 AS seq_1, s1 AS seq_2, seq AS seq_3, e2 AS event_id_1, e1 AS event_id_2,
       event_id AS event_id_3, t2 AS time_1, t1 AS time_2, event_time AS time_3
FROM l WHERE event_type = 'fail' AND ty1 = 'fail' AND ty2 = 'fail' AND event_time - t2 < 10
"""

LOGIN_ATTACK_INCIDENTS_SQL = """
WITH o AS (SELECT * FROM login_events WHERE user_name IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1),
l AS (SELECT *, row_number() OVER w AS n, lead(event_type) OVER w AS next_type,
             event_type = 'fail' AND lag(event_type, 1) OVER w = 'fail' AND lag(event_type, 2) OVER w = 'fail'
             AND event_time - lag(event_time, 2) OVER w < 10 AS ends_alert
      FROM o WINDOW w AS (PARTITION BY user_name ORDER BY event_time, seq)),
c AS (SELECT *, coalesce(ends_alert, false) AS a0,
             coalesce(lead(ends_alert, 1) OVER w, false) AS a1, coalesce(lead(ends_alert, 2) OVER w, false) AS a2
      FROM l WINDOW w AS (PARTITION BY user_name ORDER BY n)),
i AS (SELECT *, sum(CASE WHEN a0 OR a1 THEN 0 ELSE 1 END) OVER (PARTITION BY user_name ORDER BY n) AS incident
      FROM c WHERE a0 OR a1 OR a2)
SELECT user_name, arg_min(event_id, n) AS first_event_id, min_by(event_time, n) AS start_time,
       max_by(event_time, n) AS end_time, count(*) AS failures,
       coalesce(max_by(CASE WHEN next_type = 'success' THEN 1 ELSE 0 END, n) = 1, false) AS broke_in
FROM i GROUP BY user_name, incident
"""
