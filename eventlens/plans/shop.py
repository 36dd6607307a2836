"""Shop reports over the whole behaviour log: recommendations, funnel, traffic, visits, retention and sales.

Behaviours are compared exactly once surrounding spaces are removed (``PV`` is no page
view). Re-sent rows change nothing but the number of page views.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_div
from eventlens.operators.scan import keyed_previous, keyed_scan, split_large_keys
from eventlens.operators.together import most_together
from eventlens.plans.items import is_page_view
from eventlens.sources.tables import read_table

PARTNERS = 3
VISIT_GAP_S = 30 * 60
# What tells a user's actions apart, in the order of time.
ACTION = ["event_time", "item_id", "category_id", "behavior"]
HOUR_S, DAY_HOURS = 3_600, 24


def bought_together(log: DataFrame, n: int = PARTNERS) -> DataFrame:
    """For each item the ``n`` others that most of its buyers bought too: item_id, other_item_id, users, rank."""
    bought = log.where(F.trim("behavior") == "buy")
    return most_together(bought, "user_id", "item_id", n).toDF("item_id", "other_item_id", "users", "rank")


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return bought_together(read_table(spark, data_dir, "behavior_log"))


def funnel(log: DataFrame) -> DataFrame:
    """Per category, how many users' items were viewed, then put in the cart, then bought.

    Each step takes the earliest event that is not before the step before it. All steps
    look at the same partition of user and item, so rows move once.
    """
    steps = log.where(F.col("category_id").isNotNull()).select(
        "user_id", "item_id", "category_id", F.trim("behavior").alias("step"), F.col("event_time").alias("t"))
    own = Window.partitionBy("user_id", "item_id", "category_id")
    reached = steps.where(F.col("step").isin("pv", "cart", "buy")) \
        .withColumn("viewed", F.min(F.when(F.col("step") == "pv", F.col("t"))).over(own)) \
        .withColumn("carted", F.min(F.when((F.col("step") == "cart") & (F.col("t") >= F.col("viewed")), F.col("t"))).over(own)) \
        .withColumn("bought", (F.col("step") == "buy") & (F.col("t") >= F.col("carted")))
    users_items = reached.groupBy("user_id", "item_id", "category_id").agg(
        F.first("viewed").alias("viewed"), F.first("carted").alias("carted"), F.bool_or("bought").alias("bought"))
    return users_items.where(F.col("viewed").isNotNull()).groupBy("category_id").agg(
        F.count("*").alias("viewed"), F.count("carted").alias("carted"), F.count_if("bought").alias("bought"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel(read_table(spark, data_dir, "behavior_log"))


def hourly_traffic(log: DataFrame) -> DataFrame:
    """Per hour: page views, distinct visitors, and those whose first page view of the day it holds.

    A visitor's day is one row with a count per hour, so visitors are counted without
    bringing those of an hour together.
    """
    hour = floor_div(F.col("event_time"), HOUR_S)
    views = log.where(is_page_view()).select("user_id", floor_div(hour, DAY_HOURS).alias("day"), F.pmod(hour, F.lit(DAY_HOURS)).alias("hour"))
    days = views.groupBy("user_id", "day").agg(*[F.count_if(F.col("hour") == h).alias(f"h{h}") for h in range(DAY_HOURS)],
                                               F.min("hour").alias("first"))
    hours = days.select("day", "first", F.posexplode(F.array(*[f"h{h}" for h in range(DAY_HOURS)])).alias("hour", "n")).where("n > 0")
    start = F.timestamp_seconds((F.col("day") * DAY_HOURS + F.col("hour")) * HOUR_S)
    return hours.groupBy(start.alias("hour_start")).agg(
        F.sum("n").alias("views"), F.count("*").alias("visitors"), F.count_if(F.col("hour") == F.col("first")).alias("new_visitors"))


def visitor_traffic_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_traffic(read_table(spark, data_dir, "behavior_log"))


def visits(log: DataFrame, gap_s: int = VISIT_GAP_S) -> DataFrame:
    """Visits per user: a user's actions with at most ``gap_s`` seconds from one to the next.

    Actions move to their user once, and both scans find them there in order. Only those of
    very busy users are scanned in time ranges that know the visit before them, so neither
    such a user nor an endless visit fills one task.
    """
    usual, busy = split_large_keys(log.select("user_id", *ACTION), ["user_id"])
    # Actions without a time are scanned apart from their user's others.
    found = _visits(usual.withColumn("timed", F.col("event_time").isNotNull()), ["user_id", "timed"], gap_s, whole_keys=True)
    return found if busy is None else found.unionByName(_visits(busy, ["user_id"], gap_s, whole_keys=False))


def _visits(actions: DataFrame, keys: list[str], gap_s: int, whole_keys: bool) -> DataFrame:
    previous = {f"before_{c}": c for c in ACTION} | {"follows": F.lit(True)}
    known = keyed_previous(actions, keys, ACTION, previous, whole_keys=whole_keys)
    # A re-sent action follows its twin.
    again = reduce(and_, [F.col(f"before_{c}").eqNullSafe(F.col(c)) for c in ACTION], F.col("follows").isNotNull())
    begins = F.col("before_event_time").isNull() | (F.col("event_time") - F.col("before_event_time") > gap_s)
    known = known.where(~again).select(*keys, *ACTION, F.when(begins, 1).alias("begins"))
    numbered = keyed_scan(known, keys, ACTION, [("visit", "count", "begins")], whole_keys=whole_keys)
    items = numbered.groupBy("user_id", "visit", "item_id").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("*").alias("n"),
        F.bool_or(F.trim("behavior") == "buy").alias("bought"))
    return items.groupBy("user_id", "visit").agg(
        F.timestamp_seconds(F.min("first")).alias("visit_start"), F.timestamp_seconds(F.max("last")).alias("visit_end"),
        F.sum("n").alias("actions"), F.count("*").alias("items"), F.bool_or("bought").alias("bought")).drop("visit")


def shop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits(read_table(spark, data_dir, "behavior_log"))


def sales(log: DataFrame) -> DataFrame:
    """Purchases and distinct buyers per day and category, per day, per category and in all.

    A buyer is one row per group before groups are counted, so no task holds the buyers of a whole group.
    """
    bought = log.where(F.trim("behavior") == "buy").select("user_id", "item_id", "category_id", "behavior", "event_time").distinct()
    day, category = F.to_date(F.timestamp_seconds("event_time")), F.col("category_id")
    levels = [("day and category", day, category), ("day", day, None), ("category", None, category), ("all", None, None)]
    groups = F.array(*[F.struct(F.lit(name).alias("level"), (F.lit(None).cast("date") if d is None else d).alias("day"),
                                (F.lit(None).cast("int") if c is None else c).alias("category_id")) for name, d, c in levels])
    buyers = bought.select("user_id", F.explode(groups).alias("g")).groupBy("g.level", "g.day", "g.category_id", "user_id") \
        .agg(F.count("*").alias("n"))
    return buyers.groupBy("level", "day", "category_id").agg(F.sum("n").alias("purchases"), F.count("*").alias("buyers"))


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales(read_table(spark, data_dir, "behavior_log"))


def retention(log: DataFrame) -> DataFrame:
    """For users first seen on the same day, how many are active on each later day."""
    day = F.to_date(F.timestamp_seconds("event_time"))
    users = log.groupBy("user_id").agg(F.min(day).alias("cohort_day"), F.collect_set(day).alias("days"))  # a day is in the set once
    active = users.select("cohort_day", F.explode("days").alias("day")).groupBy(
        "cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(F.count("*").alias("users"))
    everyone = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return active.withColumn("cohort_users", everyone)


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention(read_table(spark, data_dir, "behavior_log"))


# Equivalent SQL (DuckDB) for the same results, over views named after the tables.
ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM behavior_log WHERE trim(behavior, ' ') = 'buy'),
p AS (SELECT a.item_id, o.item_id AS other_item_id, count(*) AS users
      FROM b a JOIN b o ON a.user_id = o.user_id AND a.item_id <> o.item_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY users DESC, other_item_id) AS rk FROM p)
SELECT item_id, other_item_id, users, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 3
"""

PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT user_id, item_id, category_id, trim(behavior, ' ') AS b, event_time AS t
           FROM behavior_log WHERE category_id IS NOT NULL),
v AS (SELECT user_id, item_id, category_id, min(t) AS vt FROM e WHERE b = 'pv' GROUP BY ALL),
c AS (SELECT v.*, (SELECT min(t) FROM e WHERE b = 'cart' AND t >= vt AND e.user_id = v.user_id
                   AND e.item_id = v.item_id AND e.category_id = v.category_id) AS ct FROM v),
p AS (SELECT c.*, (SELECT min(t) FROM e WHERE b = 'buy' AND t >= ct AND e.user_id = c.user_id
                   AND e.item_id = c.item_id AND e.category_id = c.category_id) AS pt FROM c)
SELECT category_id, count(*) AS viewed, count(ct) AS carted, count(pt) AS bought FROM p GROUP BY category_id
"""

VISITOR_TRAFFIC_HOURLY_SQL = """
WITH v AS (SELECT user_id, event_time // 3600 AS h, min(event_time) OVER (PARTITION BY user_id, event_time // 86400) // 3600 AS first
           FROM behavior_log WHERE trim(behavior, ' ') = 'pv')
SELECT make_timestamp(h * 3600 * 1000000) AS hour_start, count(*) AS views, count(DISTINCT user_id) AS visitors,
       count(DISTINCT user_id) FILTER (WHERE h = first) AS new_visitors
FROM v GROUP BY h
"""

SHOP_VISITS_SQL = """
WITH a AS (SELECT DISTINCT user_id, item_id, category_id, behavior, event_time AS t FROM behavior_log),
b AS (SELECT *, lag(t) OVER (PARTITION BY user_id ORDER BY t) AS before FROM a),
v AS (SELECT *, sum(CASE WHEN t - before <= 1800 THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY t) AS visit FROM b)
SELECT user_id, make_timestamp(min(t) * 1000000) AS visit_start, make_timestamp(max(t) * 1000000) AS visit_end, count(*) AS actions,
       count(DISTINCT item_id) AS items, bool_or(trim(behavior, ' ') = 'buy') AS bought
FROM v GROUP BY user_id, visit
"""

SALES_REPORT_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id, category_id, behavior, event_time, CAST(make_timestamp(event_time * 1000000) AS DATE) AS day
           FROM behavior_log WHERE trim(behavior, ' ') = 'buy')
SELECT CASE grouping(day, category_id) WHEN 0 THEN 'day and category' WHEN 1 THEN 'day' WHEN 2 THEN 'category' ELSE 'all' END AS level,
       day, category_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers
FROM b GROUP BY GROUPING SETS ((day, category_id), (day), (category_id), ()) HAVING count(*) > 0
"""

VISITOR_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, event_time // 86400 AS d FROM behavior_log),
c AS (SELECT *, min(d) OVER (PARTITION BY user_id) AS first FROM a)
SELECT CAST(make_timestamp(first * 86400 * 1000000) AS DATE) AS cohort_day, CAST(d - first AS INTEGER) AS days_later, count(*) AS users,
       (SELECT count(DISTINCT user_id) FROM c o WHERE o.first = c.first) AS cohort_users
FROM c GROUP BY first, d
"""
