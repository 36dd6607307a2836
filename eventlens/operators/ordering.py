"""Arrival order at scale.

Several results depend on the order in which rows arrived (``seq``), across
all keys: the watermark of a stream is the largest event time seen so far. A
window over the whole table ordered by ``seq`` would run in one task, so the
order is cut into contiguous ranges (buckets) of about ``rows_per_bucket``
rows. Each bucket is processed by its own task, and what a bucket needs from
the buckets before it is carried by a table with one row per bucket, which is
small by construction and broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import col_of, floor_div

# Rows one task handles in an ordered pass; a bucket of this size sorts in
# executor memory with room to spare. A session can set its own with
# ``spark.eventlens.orderBucketRows``.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
BUCKET_ROWS_CONF = "spark.eventlens.orderBucketRows"
# Upper bound on the number of buckets that most rows fall into. There are at most
# three times as many, which bounds the broadcast carry table (a few bytes per bucket).
MAX_BUCKETS = 200_000
# The share of rows between these ranks decides how wide buckets are, so that a few
# values far away (one wrong clock) do not put all other rows into one bucket.
INNER_RANKS = (0.001, 0.999)


@dataclass(frozen=True)
class OrderBuckets:
    """Contiguous, equal-width ranges of one integer ordering column.

    The first and the last bucket also take all values below and above them.
    ``rows`` is the number of rows that the buckets were made for.
    """

    column: Column
    low: int
    width: int
    count: int
    rows: int = 0

    def bucket(self) -> Column:
        last = min(self.low + self.width * self.count - 1, (1 << 63) - 1)
        inside = F.greatest(F.lit(self.low), F.least(F.lit(last), self.column))
        return F.when(self.column.isNotNull(), floor_div(inside - F.lit(self.low), self.width))


def bucket_rows(df: DataFrame, rows_per_bucket: int | None) -> int:
    """``rows_per_bucket`` if given, else the session setting, else the default."""
    if rows_per_bucket is not None:
        return rows_per_bucket
    return int(df.sparkSession.conf.get(BUCKET_ROWS_CONF, str(DEFAULT_ROWS_PER_BUCKET)))


def order_buckets(df: DataFrame, order_col: Column | str,
                  rows_per_bucket: int | None = None) -> OrderBuckets:
    """Choose buckets over ``order_col`` (integer) from one pass of statistics."""
    rows_per_bucket = bucket_rows(df, rows_per_bucket)
    c = col_of(order_col)
    stats = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi"), F.count(c).alias("n"),
                   F.percentile_approx(c, list(INNER_RANKS)).alias("inner")).first()
    return buckets_from_stats(c, stats["lo"], stats["hi"], stats["n"], rows_per_bucket, stats["inner"])


def buckets_from_stats(c: Column, lo, hi, n: int, rows_per_bucket: int, inner=None) -> OrderBuckets:
    """Buckets over ``c`` given its smallest and largest value and its row count.

    ``inner`` holds the values between which nearly all rows lie, by default
    the smallest and the largest.
    """
    if lo is None:
        return OrderBuckets(c, 0, 1, 1)
    nb = max(1, min(MAX_BUCKETS, math.ceil(n / max(1, rows_per_bucket))))
    if nb == 1:
        return OrderBuckets(c, int(lo), int(hi - lo + 1), 1, n)
    first, last = inner or (lo, hi)
    width = max(1, -(-(last - first + 1) // nb))
    low = max(lo, first - nb * width)
    return OrderBuckets(c, int(low), int(width), int(min(3 * nb, -(-(hi - low + 1) // width))), n)


def arrival_buckets(df: DataFrame, order: list[str], rows_per_bucket: int | None = None) -> OrderBuckets:
    """Buckets over the first column of ``order``: an arrival number or timestamp."""
    first = F.col(order[0])
    if dict(df.dtypes)[order[0]].startswith("timestamp"):
        first = F.unix_micros(first)
    return order_buckets(df, first, rows_per_bucket)


def max_before(df: DataFrame, order: list[str], value: Column | str, out: str,
               rows_per_bucket: int | None = None,
               buckets: OrderBuckets | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` among all rows strictly earlier in ``order``.

    ``order`` must identify rows uniquely; its first column is an integer
    arrival number (such as ``seq``) or an arrival timestamp. The first row
    gets null. This is the watermark a stream delivered in that order would
    hold when the row arrives. ``buckets`` may be passed when the caller
    already knows the range of the first order column.
    """
    v = col_of(value)
    if buckets is None:
        buckets = arrival_buckets(df, order, rows_per_bucket)
    bucket = buckets.bucket().cast("int")
    d = df.withColumn("__obk", bucket).withColumn("__obv", v)
    if buckets.count > 1:  # one bucket per task, also where adaptive execution would join small partitions
        d = d.repartitionById(buckets.count, "__obk")
    within = Window.partitionBy("__obk").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("__obm", F.max("__obv").over(within))
    if buckets.count <= 1:
        return d.withColumnRenamed("__obm", out).drop("__obk", "__obv")
    # One row per bucket: the largest value of all earlier buckets.
    per_bucket = df.select(bucket.alias("__obk"), v.alias("__obv")) \
        .groupBy("__obk").agg(F.max("__obv").alias("__obb"))
    earlier = Window.orderBy("__obk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("__obk", F.max("__obb").over(earlier).alias("__obc"))
    d = d.join(F.broadcast(carry), "__obk", "left")
    return d.withColumn(out, F.greatest("__obm", "__obc")) \
        .drop("__obk", "__obv", "__obm", "__obc")
