"""Event-time windows over call records: counts, sums, longest calls and late data.

Event time is ``call_time`` (epoch milliseconds). Windows are epoch-aligned
and ``[start, end)``. Where a job tolerates disorder, the watermark a record
meets is the largest ``call_time`` among records that arrived before it (any
station, any outcome) minus the delay, exactly as a stream delivered in
``seq`` order would hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import US_PER_MS, US_PER_S, millis_to_us, us_to_timestamp
from eventlens.operators.lateness import LATE, REJECTED, window_state
from eventlens.operators.ordering import arrival_buckets, max_before
from eventlens.operators.windows import (assign_windows, kept_from_watermark, last_window,
                                         window_agg)
from eventlens.plans.calls import SUCCESS, calls
from eventlens.session import written

TUMBLE_US = 5 * US_PER_S
UNEVEN_SIZE_US, UNEVEN_SLIDE_US = 5 * US_PER_S, 3 * US_PER_S
HOP_SIZE_US, HOP_SLIDE_US = 10 * US_PER_S, 5 * US_PER_S
SQL_DISORDER_MS = 2_000
DELAYED_DISORDER_MS = 3_000
LATE_DISORDER_MS = 2_000
ALLOWED_LATENESS_MS = 5_000

def call_us():
    return millis_to_us("call_time")


def with_watermark_ms(df: DataFrame, disorder_ms: int, out: str = "watermark_ms") -> DataFrame:
    """The watermark each record meets: largest earlier ``call_time`` minus ``disorder_ms``."""
    return max_before(df, ["seq"], F.col("call_time"), out) \
        .withColumn(out, F.col(out) - F.lit(disorder_ms))


def count_tumbling(df: DataFrame, size_us: int = TUMBLE_US) -> DataFrame:
    return window_agg(df, ["sid"], call_us(), size_us, size_us, [("call_count", "count", F.lit(1))])


def call_count_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per station in each 5-second window."""
    return count_tumbling(calls(spark, data_dir))


def call_count_sliding_uneven(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per station in 5-second windows starting every 3 seconds (one or two per row)."""
    return window_agg(calls(spark, data_dir), ["sid"], call_us(), UNEVEN_SIZE_US, UNEVEN_SLIDE_US,
                      [("call_count", "count", F.lit(1))])


def window_digest(df: DataFrame, size_us: int = TUMBLE_US) -> DataFrame:
    """Per station and tumbling window: record count and the ascending list of their seq."""
    k = F.floor(call_us() / F.lit(size_us)).cast("bigint")
    grouped = df.withColumn("__wk", k).groupBy("sid", "__wk").agg(
        F.count(F.lit(1)).alias("call_count"), F.sort_array(F.collect_list("seq")).alias("seqs"))
    return grouped.select(
        "sid", us_to_timestamp(F.col("__wk") * size_us).alias("window_start"),
        us_to_timestamp(F.col("__wk") * size_us + size_us).alias("window_end"),
        "call_count", "seqs")


def call_window_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_digest(calls(spark, data_dir))


def windowed_seconds_sql(spark: SparkSession, calls_df: DataFrame, size: str,
                         slide: str | None = None, view: str = "calls_timed") -> DataFrame:
    """Register calls with event time and a 2-second-disorder watermark, and sum in SQL.

    The view carries ``event_time`` and ``wm``, the watermark each record met.
    A record joins a window unless the watermark had passed the window's last
    millisecond when it arrived.
    """
    timed = with_watermark_ms(calls_df, SQL_DISORDER_MS, "wm_ms").select(
        "sid", "call_type", "duration", F.timestamp_millis("call_time").alias("event_time"),
        F.timestamp_millis("wm_ms").alias("wm"))
    timed.createOrReplaceTempView(view)
    spec = f"'{size}'" + (f", '{slide}'" if slide else "")
    return spark.sql(f"""
        SELECT sid, SUM(duration) AS total_duration, window.start AS win_start,
               window.end AS win_end
        FROM (SELECT sid, duration, wm, window(event_time, {spec}) AS window
              FROM {view} WHERE call_type = '{SUCCESS}')
        WHERE wm IS NULL OR wm < window.end - INTERVAL 1 MILLISECOND
        GROUP BY sid, window""")


def call_seconds_tumble_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL tumbling windows: successful call seconds per station per 5 seconds."""
    return windowed_seconds_sql(spark, calls(spark, data_dir), "5 seconds")


def call_seconds_hop_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL hopping windows: successful call seconds per station over 10 s, every 5 s."""
    return windowed_seconds_sql(spark, calls(spark, data_dir), "10 seconds", "5 seconds")


def closing_delay_ms(disorder_ms: int) -> int:
    """How far past a window's end the largest seen time must be for the window to close.

    With ``disorder_ms`` of tolerated disorder the watermark is the largest
    time minus ``disorder_ms``, and a window closes once the watermark reaches
    its last millisecond (end - 1). Ascending timestamps (no disorder) close a
    window as soon as a time at or past its end is seen.
    """
    return max(0, disorder_ms - 1)


def longest_call(df: DataFrame, disorder_ms: int) -> DataFrame:
    """Whole record of the longest successful call per station and 10 s window every 5 s.

    The winner is the largest duration, the later arrival on ties. Records are
    left out of windows the watermark (largest earlier ``call_time`` minus
    ``disorder_ms``) had closed when they arrived.
    """
    buckets = arrival_buckets(df, ["seq"])
    wm = max_before(df, ["seq"], call_us(), "__wm_us", buckets=buckets)
    first_kept = kept_from_watermark(F.col("__wm_us"), closing_delay_ms(disorder_ms) * US_PER_MS,
                                     HOP_SIZE_US, HOP_SLIDE_US)
    record = F.struct("duration", "seq", "call_out", "call_in", "call_time")
    best = window_agg(wm.where(F.col("call_type") == SUCCESS), ["sid"], call_us(), HOP_SIZE_US,
                      HOP_SLIDE_US, [("__best", "max", record)], first_kept=first_kept, rows=buckets.rows)
    return best.select("sid", "window_start", "window_end", "__best.seq", "__best.call_out",
                       "__best.call_in", "__best.call_time", "__best.duration")


def longest_call_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest successful call per window, timestamps taken as ascending."""
    return longest_call(calls(spark, data_dir), 0)


def longest_call_window_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest successful call per window, tolerating 3 seconds of disorder."""
    return longest_call(calls(spark, data_dir), DELAYED_DISORDER_MS)


def late_window_counts(df: DataFrame) -> DataFrame:
    """Per-station counts in 10 s windows every 5 s with 2 s disorder and 5 s lateness.

    ``late_count`` holds the records that updated a window after it had fired.
    """
    wm = with_watermark_ms(df.select("seq", "sid", "call_time"), LATE_DISORDER_MS)
    pairs = assign_windows(wm, call_us(), HOP_SIZE_US, HOP_SLIDE_US)
    state = window_state(F.col("watermark_ms") * US_PER_MS, F.unix_micros("window_end"),
                         ALLOWED_LATENESS_MS * US_PER_MS)
    counted = pairs.withColumn("__state", state).where(F.col("__state") != REJECTED)
    return counted.groupBy("sid", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("call_count"),
        F.count(F.when(F.col("__state") == LATE, 1)).alias("late_count"))


def late_window_firings(df: DataFrame) -> DataFrame:
    """Every result each window emits: the first firing, then one per late row.

    The first firing (``firing`` 0) counts the on-time records; each record
    counted late makes the window fire again (``firing`` 1, 2, ... in arrival
    order) with the corrected count. The last firing of a window equals its row
    in ``late_window_counts``. A window whose records all came late fires only
    for them.
    """
    wm = with_watermark_ms(df.select("seq", "sid", "call_time"), LATE_DISORDER_MS)
    pairs = assign_windows(wm, call_us(), HOP_SIZE_US, HOP_SLIDE_US)
    state = window_state(F.col("watermark_ms") * US_PER_MS, F.unix_micros("window_end"),
                         ALLOWED_LATENESS_MS * US_PER_MS)
    counted = pairs.withColumn("__state", state).where(F.col("__state") != REJECTED)
    window = ["sid", "window_start", "window_end"]
    on_time = counted.groupBy(*window).agg(
        F.count(F.when(F.col("__state") != LATE, 1)).alias("__on_time"))
    late = counted.where(F.col("__state") == LATE).select(*window, "seq")
    w = Window.partitionBy(*window).orderBy("seq")
    corrections = late.withColumn("firing", F.row_number().over(w)) \
        .join(on_time, window).select(*window, "firing", "seq",
                                      (F.col("__on_time") + F.col("firing")).alias("call_count"))
    first = on_time.where(F.col("__on_time") > 0).select(
        *window, F.lit(0).alias("firing"), F.lit(None).cast("bigint").alias("seq"),
        F.col("__on_time").alias("call_count"))
    return first.unionByName(corrections)


def call_window_late_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last result of each window; every result, also those corrected later, is written."""
    firings = written(late_window_firings(calls(spark, data_dir)), "window-firings")
    return firings.groupBy("sid", "window_start", "window_end").agg(
        F.max("call_count").alias("call_count"), F.max("firing").cast("bigint").alias("late_count"))


def late_rows(df: DataFrame) -> DataFrame:
    """Records rejected by every window they belong to (the late output), unchanged.

    Windows of a record end in ascending order, so the record is rejected by
    all of them exactly when its last window rejects it.
    """
    wm = with_watermark_ms(df, LATE_DISORDER_MS)
    last_end = last_window(call_us(), HOP_SLIDE_US) * F.lit(HOP_SLIDE_US) + F.lit(HOP_SIZE_US)
    state = window_state(F.col("watermark_ms") * US_PER_MS, last_end,
                         ALLOWED_LATENESS_MS * US_PER_MS)
    return wm.where(state == REJECTED).select(*df.columns)


def call_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return written(late_rows(calls(spark, data_dir)), "late-calls")


# Equivalent SQL (DuckDB) for the same results, over views named after the tables.
# A call at t ms lies in the 10 s windows starting at (t // 5000 - i) * 5000, i = 0, 1.
_ARRIVAL_MAX = """max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                        AND 1 PRECEDING)"""

CALL_COUNT_TUMBLING_SQL = """
SELECT sid, make_timestamp(call_time // 5000 * 5000 * 1000) AS window_start,
       make_timestamp((call_time // 5000 * 5000 + 5000) * 1000) AS window_end,
       count(*) AS call_count
FROM station_calls GROUP BY ALL
"""

CALL_COUNT_SLIDING_UNEVEN_SQL = """
WITH w AS (SELECT sid, call_time, (call_time // 3000 - i) * 3000 AS ws
           FROM station_calls, range(2) r(i))
SELECT sid, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) AS call_count
FROM w WHERE ws + 5000 > call_time GROUP BY sid, ws
"""

CALL_WINDOW_DIGEST_SQL = """
SELECT sid, make_timestamp(call_time // 5000 * 5000 * 1000) AS window_start,
       make_timestamp((call_time // 5000 * 5000 + 5000) * 1000) AS window_end,
       count(*) AS call_count, list(seq ORDER BY seq) AS seqs
FROM station_calls GROUP BY ALL
"""

CALL_SECONDS_TUMBLE_SQL_SQL = f"""
WITH b AS (SELECT *, {_ARRIVAL_MAX} AS m FROM station_calls),
w AS (SELECT sid, duration, m, call_time // 5000 * 5000 AS ws FROM b WHERE call_type = 'success')
SELECT sid, CAST(sum(duration) AS BIGINT) AS total_duration, make_timestamp(ws * 1000) AS win_start,
       make_timestamp((ws + 5000) * 1000) AS win_end
FROM w WHERE m IS NULL OR m < ws + 5000 + 1999 GROUP BY sid, ws
"""

CALL_SECONDS_HOP_SQL_SQL = f"""
WITH b AS (SELECT *, {_ARRIVAL_MAX} AS m FROM station_calls),
w AS (SELECT sid, duration, m, (call_time // 5000 - i) * 5000 AS ws
      FROM b, range(2) r(i) WHERE call_type = 'success')
SELECT sid, CAST(sum(duration) AS BIGINT) AS total_duration, make_timestamp(ws * 1000) AS win_start,
       make_timestamp((ws + 10000) * 1000) AS win_end
FROM w WHERE m IS NULL OR m < ws + 10000 + 1999 GROUP BY sid, ws
"""


def _longest_sql(delay_ms: int) -> str:
    return f"""
WITH b AS (SELECT *, {_ARRIVAL_MAX} AS m FROM station_calls),
w AS (SELECT *, (call_time // 5000 - i) * 5000 AS ws FROM b, range(2) r(i)
      WHERE call_type = 'success'),
k AS (SELECT * FROM w WHERE m IS NULL OR m < ws + 10000 + {delay_ms}),
r AS (SELECT *, row_number() OVER (PARTITION BY sid, ws ORDER BY duration DESC, seq DESC) AS rk
      FROM k)
SELECT sid, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       seq, call_out, call_in, call_time, duration
FROM r WHERE rk = 1
"""


LONGEST_CALL_WINDOW_SQL = _longest_sql(0)
LONGEST_CALL_WINDOW_DELAYED_SQL = _longest_sql(2999)

CALL_WINDOW_LATE_COUNTS_SQL = f"""
WITH b AS (SELECT *, {_ARRIVAL_MAX} - 2000 AS wm FROM station_calls),
w AS (SELECT sid, wm, (call_time // 5000 - i) * 5000 AS ws FROM b, range(2) r(i)),
s AS (SELECT sid, ws, CASE WHEN wm IS NULL OR wm < ws + 10000 - 1 THEN 0
                           WHEN wm < ws + 10000 - 1 + 5000 THEN 1 ELSE 2 END AS st FROM w)
SELECT sid, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*) AS call_count, count(*) FILTER (WHERE st = 1) AS late_count
FROM s WHERE st < 2 GROUP BY sid, ws
"""

CALL_LATE_ROWS_SQL = f"""
WITH b AS (SELECT *, {_ARRIVAL_MAX} - 2000 AS wm FROM station_calls)
SELECT seq, sid, call_out, call_in, call_type, call_time, duration FROM b
WHERE wm IS NOT NULL AND wm >= call_time // 5000 * 5000 + 10000 - 1 + 5000
"""

# Every result of the windows above, with the longest successful call so far; later arrivals win ties.
WINDOW_FIRINGS_SQL = f"""
WITH b AS (SELECT *, {_ARRIVAL_MAX} - 2000 AS wm FROM station_calls),
w AS (SELECT *, (call_time // 5000 - i) * 5000 AS ws FROM b, range(2) r(i)),
s AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 10000 - 1 THEN NULL ELSE seq END AS late_seq,
             CASE WHEN call_type = 'success' THEN {{'duration': duration, 'seq': seq}} END AS l
      FROM w WHERE wm IS NULL OR wm < ws + 10000 - 1 + 5000),
g AS (SELECT sid, ws, late_seq, count(*) AS n, max(l) AS l FROM s GROUP BY sid, ws, late_seq),
f AS (SELECT sid, ws, count(late_seq) OVER o AS firing, sum(n) OVER o AS call_count, max(l) OVER o AS l
      FROM g WINDOW o AS (PARTITION BY sid, ws ORDER BY late_seq NULLS FIRST))
SELECT sid, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       firing, CAST(call_count AS BIGINT) AS call_count, l.seq AS longest_seq, l.duration AS longest_duration
FROM f
"""
