"""Trending URLs of a web site: request counts per URL and sliding window, ranked.

Raw server log lines are parsed first (``parse_access_lines``); malformed
lines are set aside. Windows are one minute long and start every 5 seconds;
every 5 seconds of event time the five most requested URLs of the last
minute are reported. The URL is the raw request target compared byte for
byte, query string included, and every method counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.reports import leaderboard
from eventlens.functions.time import US_PER_S, timestamp_to_us
from eventlens.operators.ordering import arrival_buckets, max_before
from eventlens.operators.ranking import top_n
from eventlens.operators.windows import kept_from_watermark, window_agg
from eventlens.sources.ingest import parse_access_lines
from eventlens.sources.tables import read_table

WINDOW_US = 60 * US_PER_S
SLIDE_US = 5 * US_PER_S
DISORDER_US = 60 * US_PER_S
TOP_URLS = 5


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_lines(read_table(spark, data_dir, "access_log")).rows


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request rows of the log lines that parse; see ``parse_access_lines``."""
    return parse_access_lines(read_table(spark, data_dir, "access_log")).stored(spark, "access-log")


def url_counts(parsed: DataFrame, in_arrival_order: bool = False) -> DataFrame:
    """Requests per URL and window: url, window_start, window_end, views.

    In arrival order, a row is left out of windows that an earlier parsed row
    had closed: its event time reached the window's end plus 60 seconds.
    """
    ts_us = timestamp_to_us("event_time")
    first_kept = rows = None
    if in_arrival_order:
        buckets = arrival_buckets(parsed, ["seq"])
        parsed, rows = max_before(parsed, ["seq"], ts_us, "__wm", buckets=buckets), buckets.rows
        first_kept = kept_from_watermark(F.col("__wm"), DISORDER_US, WINDOW_US, SLIDE_US)
    return window_agg(parsed, ["url"], ts_us, WINDOW_US, SLIDE_US,
                      [("views", "count", F.lit(1))], first_kept=first_kept, rows=rows)


def ranked_urls(counts: DataFrame, n: int = TOP_URLS) -> DataFrame:
    """Top ``n`` URLs per window end by views, ties by URL in byte order."""
    top = top_n(counts, ["window_end"], [F.col("views").desc(), F.col("url").asc()], n)
    return top.select("window_end", "url", "views", "rank")


def url_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of every URL in every window, every parsed row counted."""
    return url_counts(requests(spark, data_dir)).select("url", "window_start", "window_end",
                                                        "views")


def hot_urls_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 URLs per window over the whole log, every parsed row counted."""
    return ranked_urls(url_counts(requests(spark, data_dir)))


def hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 URLs per window as a stream with 60 seconds of tolerated disorder sees them."""
    return ranked_urls(url_counts(requests(spark, data_dir), in_arrival_order=True))


def url_report(ranked: DataFrame) -> DataFrame:
    """One text leaderboard per window end, ``No<rank>:  URL=<url>  views=<n>`` lines."""
    line = F.format_string("No%d:  URL=%s  views=%d", "rank", "url", "views")
    return leaderboard(ranked, "window_end", "rank", line, trailer="\n")


def hot_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return url_report(hot_urls(spark, data_dir))


# Equivalent SQL (DuckDB) for the same results, over views named after the tables.
ACCESS_LOG_PARSED_SQL = r"""
WITH s AS (
  SELECT seq, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ' +$', '') = '' THEN []
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS f
  FROM access_log),
t AS (SELECT seq, f,
             CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts
      FROM s)
SELECT seq, f[1] AS ip, f[3] AS user_name, CAST(ts AS TIMESTAMP) AS event_time, f[6] AS method,
       f[7] AS url
FROM t WHERE len(f) >= 7 AND ts IS NOT NULL
"""

ACCESS_LOG_INGEST_SQL = ACCESS_LOG_PARSED_SQL

# A request at second t lies in the 12 windows ending at (t // 5 + 1 + i) * 5, i = 0..11.
_URL_WINDOWS = """
p AS (""" + ACCESS_LOG_PARSED_SQL + """),
b AS (SELECT *, epoch(event_time)::BIGINT AS t,
             max(epoch(event_time)::BIGINT) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                                  AND 1 PRECEDING) AS m FROM p),
w AS (SELECT url, m, (t // 5 + 1 + i) * 5 AS wend FROM b, range(12) r(i))
"""

URL_VIEW_COUNTS_SQL = "WITH" + _URL_WINDOWS + """
SELECT url, make_timestamp((wend - 60) * 1000000) AS window_start,
       make_timestamp(wend * 1000000) AS window_end, count(*) AS views
FROM w GROUP BY url, wend
"""


def _ranked_urls_sql(late_rule: str) -> str:
    return "WITH" + _URL_WINDOWS + f""",
c AS (SELECT wend, url, count(*) AS views FROM w WHERE {late_rule} GROUP BY wend, url),
r AS (SELECT *, row_number() OVER (PARTITION BY wend ORDER BY views DESC, url) AS rk FROM c)
SELECT make_timestamp(wend * 1000000) AS window_end, url, views, CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 5
"""


HOT_URLS_BATCH_SQL = _ranked_urls_sql("true")
HOT_URLS_SQL = _ranked_urls_sql("m IS NULL OR m < wend + 60")

HOT_URLS_REPORT_SQL = """
WITH ranked AS (""" + HOT_URLS_SQL + """)
SELECT window_end,
       repeat('=', 36) || chr(10) || 'time: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0'
       || chr(10)
       || string_agg('No' || rank || ':  URL=' || url || '  views=' || views || chr(10), ''
                     ORDER BY rank)
       || repeat('=', 36) || chr(10) || chr(10) AS report
FROM ranked GROUP BY window_end
"""
