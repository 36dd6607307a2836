"""Who attacks which accounts: guessing spread over accounts, linked accounts, risky sign-ins.

All jobs read ``login_events``. Only ``fail`` and ``success`` exactly are outcomes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_div
from eventlens.operators.components import connected_components
from eventlens.operators.scan import keyed_previous, keyed_scan
from eventlens.plans.logins import FAIL, SUCCESS, logins

DAY_S = 86_400


def attack_sources(events: DataFrame, span_s: int = DAY_S) -> DataFrame:
    """Per address: the most accounts it failed to enter within ``span_s`` of a failure, and the first such failure.

    A failure of an account at second t counts in the spans that start in the ``span_s``
    seconds up to t, less those that the account's failure before it counts in already.
    These stretches never overlap for one account, so a running sum over where they start
    and end gives the number of accounts. A busy address spreads over tasks by time.
    """
    fails = events.where((F.col("event_type") == FAIL) & F.col("ip").isNotNull()) \
        .select("ip", "user_id", F.col("event_time").alias("t")).distinct()
    known = fails.withColumn("before", F.lag("t").over(Window.partitionBy("ip", "user_id").orderBy("t")))

    def change(at: Column, accounts: int, is_start: bool) -> Column:
        return F.struct(at.alias("t"), F.lit(accounts).alias("accounts"), F.lit(is_start).alias("is_start"))

    t = F.col("t")
    changes = known.select("ip", F.explode(F.array(
        change(F.greatest(t - span_s, "before") + 1, 1, False), change(t, 0, True), change(t + 1, -1, False))).alias("c"))
    moments = changes.groupBy("ip", "c.t").agg(F.sum("c.accounts").alias("change"), F.max("c.is_start").alias("is_start"))
    counts = keyed_scan(moments, ["ip"], ["t"], [("accounts", "sum", "change")]).where("is_start")
    return counts.groupBy("ip").agg(F.max(F.struct("accounts", (-t).alias("earlier"))).alias("most")) \
        .select("ip", "most.accounts", (-F.col("most.earlier")).alias("span_start"))


def login_attack_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return attack_sources(logins(spark, data_dir))


def rings(events: DataFrame) -> DataFrame:
    """Accounts linked by addresses they have signed in from, directly or through other accounts.

    Each account of an address is tied to the address's least account only, which links the
    same accounts as all pairs would.
    """
    used = events.where((F.col("event_type") == SUCCESS) & F.col("ip").isNotNull()).select("ip", "user_id").distinct()
    ties = used.join(used.groupBy("ip").agg(F.min("user_id").alias("least")), "ip").where("user_id != least")
    members = connected_components(ties, "user_id", "least")
    sizes = members.groupBy("component").agg(F.count("*").alias("accounts"))
    return members.join(sizes, "component").select(F.col("node").alias("user_id"), F.col("component").alias("ring_id"), "accounts")


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rings(logins(spark, data_dir))


# Upper bounds (seconds) of the classes of time since the account's attempt before.
PAUSES = [3, 30, 60, 3600]
# An address's or a pair's share of failures is rounded to a class; few attempts pull it to the middle.
SHARE_CLASSES = 6
# Attempts of average risk that each combination of classes is given beforehand.
PRIOR_ATTEMPTS = 3


def _share_class(fails: Column, attempts: Column) -> Column:
    """0 without any attempt, else 1 .. ``SHARE_CLASSES`` by the share of failures."""
    share = (fails + 0.5) / (attempts + 1)
    return F.when(attempts > 0, F.least(F.floor(share * SHARE_CLASSES), F.lit(SHARE_CLASSES - 1)) + 1).otherwise(0)


def risk_scores(events: DataFrame) -> DataFrame:
    """How likely each attempt of the latest day was to fail, learned from the days before.

    An attempt is described by the outcomes that its address, and its account at that address, had on
    other days, and by the time since the account's attempt before. Earlier attempts with the same
    description give the risk. Their own day's outcomes are left out of their
    description, as those of the latest day are, so both are described alike.
    Without earlier attempts every risk is 0.5.
    """
    attempts = events.where(F.col("event_type").isin(FAIL, SUCCESS)).groupBy("event_id").agg(F.min_by(
        F.struct("seq", "user_id", "ip", "event_time", (F.col("event_type") == FAIL).alias("failed")), "seq").alias("e")) \
        .select("event_id", "e.*").withColumn("day", floor_div(F.col("event_time"), DAY_S))
    last = attempts.agg(F.max("day")).first()[0]
    known = keyed_previous(attempts, ["user_id"], ["event_time", "seq"], {"before": "event_time"})
    pause = F.col("event_time") - F.col("before")
    known = known.withColumn("pause", sum((F.coalesce(pause >= s, F.lit(True)).cast("int") for s in PAUSES), F.lit(0)))

    # Outcomes by pair and day, then by address and day: one row each, however many attempts.
    past = F.col("day") < F.lit(last)
    pairs = attempts.where(F.col("ip").isNotNull()).groupBy("ip", "user_id", "day").agg(
        F.count_if(past).alias("n"), F.count_if(past & F.col("failed")).alias("f"))

    def elsewhere(keys: list[str], name: str) -> DataFrame:
        daily = pairs.groupBy(*keys, "day").agg(F.sum("n").alias("n"), F.sum("f").alias("f"))
        total = Window.partitionBy(*keys)
        return daily.select(*keys, "day", _share_class(F.sum("f").over(total) - F.col("f"), F.sum("n").over(total) - F.col("n")).alias(name))

    described = known.join(elsewhere(["ip"], "address"), ["ip", "day"], "left") \
        .join(elsewhere(["ip", "user_id"], "pair"), ["ip", "user_id", "day"], "left") \
        .fillna(0, ["address", "pair"])
    classes = ["pause", "address", "pair"]
    # At most a few hundred combinations of classes.
    seen = described.where(past).groupBy(*classes).agg(F.count("*").alias("n"), F.count_if("failed").alias("f"))
    everything = Window.partitionBy()
    average = F.sum("f").over(everything) / F.sum("n").over(everything)
    learned = seen.select(*classes, ((F.col("f") + PRIOR_ATTEMPTS * average) / (F.col("n") + PRIOR_ATTEMPTS)).alias("risk"))
    usual = attempts.where(past).agg(F.avg(F.col("failed").cast("int"))).first()[0]
    return described.where(F.col("day") == F.lit(last)).join(F.broadcast(learned), classes, "left").select(
        "event_id", "user_id", "event_time", "failed", F.coalesce("risk", F.lit(0.5 if usual is None else usual)).alias("risk"))


def login_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_scores(logins(spark, data_dir))


# Equivalent SQL (DuckDB) for the same results, over views named after the tables.
LOGIN_ATTACK_SOURCES_SQL = """
WITH f AS (SELECT DISTINCT ip, user_id, event_time AS t FROM login_events WHERE event_type = 'fail' AND ip IS NOT NULL),
c AS (SELECT a.ip, a.t, count(DISTINCT b.user_id) AS n
      FROM (SELECT DISTINCT ip, t FROM f) a JOIN f b ON a.ip = b.ip AND b.t >= a.t AND b.t < a.t + 86400 GROUP BY a.ip, a.t)
SELECT ip, n AS accounts, t AS span_start FROM c
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY n DESC, t) = 1
"""
