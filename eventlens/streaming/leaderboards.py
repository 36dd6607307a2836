"""Streaming leaderboards with Spark's event-time watermark.

The standard streaming form of the hot-items and hot-URL jobs: counts per key
and sliding window with a watermark of ``delay`` behind the largest event
time seen, and a second aggregation per window that keeps the top ``n``.
Both aggregations run in append mode, so each window is emitted once, when the
watermark passes its end, and its state is dropped.

Spark advances the watermark between micro-batches, so rows arriving in the
same micro-batch as a newer event time are still counted; the batch jobs in
``eventlens.plans`` apply the per-row arrival rule exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_per_window(stream: DataFrame, key: str, event_time: Column | str, size: str, slide: str,
                   delay: str, n: int, count: str = "views") -> DataFrame:
    """``window_end, key, count, rank`` rows for the top ``n`` keys of each window.

    Ties are broken by the key ascending. ``event_time`` must be a timestamp.
    """
    ts = F.col(event_time) if isinstance(event_time, str) else event_time
    timed = stream.withColumn("__ts", ts).withWatermark("__ts", delay)
    counts = timed.groupBy(F.window("__ts", size, slide).alias("window"), key) \
        .agg(F.count(F.lit(1)).alias(count))
    ranked = counts.groupBy("window").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col(count)).alias("neg"),
                                                     F.col(key).alias("key")))), 1, n)
        .alias("__top"))
    return ranked.select(F.col("window.end").alias("window_end"),
                         F.posexplode("__top").alias("__pos", "__row")) \
        .select("window_end", F.col("__row.key").alias(key),
                (-F.col("__row.neg")).alias(count), (F.col("__pos") + 1).alias("rank"))
