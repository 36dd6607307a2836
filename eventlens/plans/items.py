"""Trending items of a shop: page views per item and sliding window, ranked.

The behaviour log is one row per user action. A page view is a row whose
``behavior`` is ``pv`` once surrounding spaces are removed (case matters).
Windows are 60 minutes long and start every 5 minutes; every 5 minutes of
event time the three most viewed items of the last hour are reported.

Two readings of the same log exist. The batch form counts every row. The
stream form follows arrival order: a window closes as soon as any earlier
arrival carries an event time at or past the window's end, so rows arriving
after that miss it, as they would in a stream with an ascending-time
watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.reports import leaderboard
from eventlens.functions.time import US_PER_S, seconds_to_us
from eventlens.operators.ordering import OrderBuckets, arrival_buckets, max_before
from eventlens.operators.ranking import top_n
from eventlens.operators.windows import kept_from_watermark, window_agg
from eventlens.sources.files import read_csv_with_rejects
from eventlens.sources.ingest import Parsed
from eventlens.sources.tables import read_table

PAGE_VIEW = "pv"
WINDOW_US = 60 * 60 * US_PER_S
SLIDE_US = 5 * 60 * US_PER_S
TOP_ITEMS = 3


def is_page_view(behavior: str = "behavior"):
    return F.trim(F.col(behavior)) == F.lit(PAGE_VIEW)


def with_arrival_watermark(log: DataFrame, out: str = "watermark_us",
                           buckets: OrderBuckets | None = None) -> DataFrame:
    """The largest event time among rows that arrived earlier (any behaviour)."""
    return max_before(log, ["seq"], seconds_to_us("event_time"), out, buckets=buckets)


def view_counts(log: DataFrame, key: str = "item_id", in_arrival_order: bool = False,
                size_us: int = WINDOW_US, slide_us: int = SLIDE_US) -> DataFrame:
    """Page views per ``key`` and sliding window: key, window_start, window_end, views."""
    first_kept = rows = None
    if in_arrival_order:
        buckets = arrival_buckets(log, ["seq"])
        log, rows = with_arrival_watermark(log, buckets=buckets), buckets.rows
        first_kept = kept_from_watermark(F.col("watermark_us"), 0, size_us, slide_us)
    views = log.where(is_page_view())
    if key != "item_id":
        views = views.where(F.col(key).isNotNull())
    return window_agg(views, [key], seconds_to_us("event_time"), size_us, slide_us,
                      [("views", "count", F.lit(1))], first_kept=first_kept, rows=rows)


def ranked(counts: DataFrame, key: str, n: int) -> DataFrame:
    """Top ``n`` keys per window end by views, ties broken by the key ascending."""
    top = top_n(counts, ["window_end"], [F.col("views").desc(), F.col(key).asc()], n)
    return top.select("window_end", key, "views", "rank")


def hot_items_from(log: DataFrame, in_arrival_order: bool, n: int = TOP_ITEMS) -> DataFrame:
    return ranked(view_counts(log, "item_id", in_arrival_order), "item_id", n)


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views of every item in every window: the table behind the leaderboard."""
    counts = view_counts(read_table(spark, data_dir, "behavior_log"))
    return counts.select("item_id", "window_start", "window_end", "views")


def hot_items_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 items per window over the whole log, every row counted."""
    return hot_items_from(read_table(spark, data_dir, "behavior_log"), in_arrival_order=False)


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 items per window as the ordered stream sees them (late rows miss closed windows)."""
    return hot_items_from(read_table(spark, data_dir, "behavior_log"), in_arrival_order=True)


def hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 product categories per window; rows without a category are ignored."""
    counts = view_counts(read_table(spark, data_dir, "behavior_log"), key="category_id")
    return ranked(counts, "category_id", TOP_ITEMS)


def item_report(ranked_items: DataFrame) -> DataFrame:
    """One text leaderboard per window end: ``NO<rank>: item_id=<id> views=<n>`` lines."""
    line = F.format_string("NO%d: item_id=%d views=%d", "rank", "item_id", "views")
    return leaderboard(ranked_items, "window_end", "rank", line)


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream ranking of ``hot_items`` rendered as text reports."""
    return item_report(hot_items(spark, data_dir))


# Equivalent SQL (DuckDB) for the same results, over views named after the tables.
# A row at second t lies in the 12 windows ending at (t // 300 + 1 + i) * 300, i = 0..11.
ITEM_VIEW_COUNTS_SQL = """
WITH pv AS (SELECT item_id, event_time FROM behavior_log WHERE trim(behavior, ' ') = 'pv'),
w AS (SELECT item_id, (event_time // 300 + 1 + i) * 300 AS wend FROM pv, range(12) r(i))
SELECT item_id, make_timestamp((wend - 3600) * 1000000) AS window_start,
       make_timestamp(wend * 1000000) AS window_end, count(*) AS views
FROM w GROUP BY item_id, wend
"""

HOT_ITEMS_BATCH_SQL = """
WITH pv AS (SELECT item_id, event_time FROM behavior_log WHERE trim(behavior, ' ') = 'pv'),
w AS (SELECT item_id, (event_time // 300 + 1 + i) * 300 AS wend FROM pv, range(12) r(i)),
c AS (SELECT wend, item_id, count(*) AS views FROM w GROUP BY wend, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY wend ORDER BY views DESC, item_id) AS rk FROM c)
SELECT make_timestamp(wend * 1000000) AS window_end, item_id, views, CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 3
"""

HOT_ITEMS_SQL = """
WITH b AS (SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                           AND 1 PRECEDING) AS m FROM behavior_log),
pv AS (SELECT item_id, event_time, m FROM b WHERE trim(behavior, ' ') = 'pv'),
w AS (SELECT item_id, (event_time // 300 + 1 + i) * 300 AS wend, m FROM pv, range(12) r(i)),
c AS (SELECT wend, item_id, count(*) AS views FROM w WHERE m IS NULL OR m < wend
      GROUP BY wend, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY wend ORDER BY views DESC, item_id) AS rk FROM c)
SELECT make_timestamp(wend * 1000000) AS window_end, item_id, views, CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 3
"""

HOT_CATEGORIES_SQL = """
WITH pv AS (SELECT category_id, event_time FROM behavior_log
            WHERE trim(behavior, ' ') = 'pv' AND category_id IS NOT NULL),
w AS (SELECT category_id, (event_time // 300 + 1 + i) * 300 AS wend FROM pv, range(12) r(i)),
c AS (SELECT wend, category_id, count(*) AS views FROM w GROUP BY wend, category_id),
r AS (SELECT *, row_number() OVER (PARTITION BY wend ORDER BY views DESC, category_id) AS rk FROM c)
SELECT make_timestamp(wend * 1000000) AS window_end, category_id, views,
       CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 3
"""

HOT_ITEMS_REPORT_SQL = """
WITH ranked AS (""" + HOT_ITEMS_SQL + """)
SELECT window_end,
       repeat('=', 36) || chr(10) || 'time: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0'
       || chr(10)
       || string_agg('NO' || rank || ': item_id=' || item_id || ' views=' || views || chr(10), ''
                     ORDER BY rank)
       || repeat('=', 36) || chr(10) AS report
FROM ranked GROUP BY window_end
"""


def hot_items_approx_from(log: DataFrame, n: int = TOP_ITEMS) -> DataFrame:
    """Top ``n`` items per window from counts per 5-minute pane.

    Every item is counted, however many there are: a sketch of bounded size may
    miss the error bound once a window has more items than it tracks. Page views are
    counted per item and pane first, so each window adds up 12 counts per item at
    most, and each task takes a bounded number of them.
    """
    return ranked(view_counts(log), "item_id", n).select(
        "window_end", "item_id", F.col("views").cast("double").alias("views_estimate"), "rank")


def hot_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 items per window within the error bound, for any number of items."""
    return hot_items_approx_from(read_table(spark, data_dir, "behavior_log"))


# Declared fields of a behaviour CSV line after its seq.
BEHAVIOR_CSV_SCHEMA = ("user_id bigint, item_id bigint, category_id int, behavior string, "
                       "event_time bigint")


def behavior_from_csv(spark: SparkSession, path: str) -> Parsed:
    """Behaviour rows from header-less CSV lines ``seq,user_id,item_id,category_id,behavior,event_time``.

    Returns ``Parsed(rows, rejects)``; rows are ``seq, user_id, item_id,
    category_id, behavior, ts`` with trimmed fields; a line parses with
    exactly five fields after ``seq`` and whole numbers in range in every
    numeric field (an empty category is rejected).
    """
    parsed = read_csv_with_rejects(spark, path, "seq", BEHAVIOR_CSV_SCHEMA,
                                   ["user_id", "item_id", "category_id", "event_time"])
    rows = parsed.rows.select("seq", "user_id", "item_id", "category_id", "behavior",
                              F.timestamp_seconds("event_time").alias("ts"))
    return Parsed(rows, parsed.rejects)
