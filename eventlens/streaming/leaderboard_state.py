"""Sliding-window leaderboards as long-lived, restartable streams with the arrival rule.

Rows arrive in ``seq`` order, one or more files per micro-batch. A window
closes once an arrival carried an event time at or past its end plus the
tolerated delay; rows arriving later miss it. That rule depends on every
row's exact position, which Spark's built-in watermark (advanced once per
micro-batch) cannot express, so each micro-batch runs as a batch job through
``foreachBatch``:

1. the previous batch's largest event time (``seen/batch_id=N-1``) and its
   counts of still-open windows (``merged/batch_id=N-1/closed=false``) are
   read back;
2. each row's watermark is the larger of that time and the largest time of
   the rows before it in the batch; counted rows are tallied per key and
   window, skipping windows already closed for the row, and added to the open
   counts (``merged/batch_id=N``, split by whether the window is now closed);
3. windows closed by this batch are ranked into ``ranked/batch_id=N``.

The carried state is bounded by the open windows, not by the history. Every
write of batch N replaces the folders of batch N, so a batch replayed after a
failure leaves the same files, and a window is ranked in exactly one batch.
At the end of a bounded input, ``finish`` ranks the windows still open.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import seconds_to_us, timestamp_to_us
from eventlens.operators.ordering import bucket_rows, buckets_from_stats, max_before
from eventlens.operators.ranking import top_n
from eventlens.operators.windows import kept_from_watermark, window_agg
from eventlens.plans import items, urls
from eventlens.sources.ingest import parse_access_lines
from eventlens.streaming.runs import path_exists, run_available

SEEN_SCHEMA = "max_time_us bigint"
FINAL = "final"


@dataclass(frozen=True)
class Leaderboard:
    """What a leaderboard ranks and how its windows close.

    ``timed`` turns a micro-batch of raw rows into rows with ``seq``, the
    ranking ``key``, ``__t`` (event time, microseconds) and ``__counted``
    (whether the row is tallied); every timed row advances the watermark.
    """

    key: str
    key_type: str
    timed: Callable[[DataFrame], DataFrame]
    size_us: int
    slide_us: int
    close_delay_us: int
    n: int
    count: str = "views"

    @property
    def counts_schema(self) -> str:
        return f"wend_us bigint, {self.key} {self.key_type}, {self.count} bigint"

    def rank(self, counts: DataFrame) -> DataFrame:
        c = counts.withColumn("window_end", F.timestamp_micros("wend_us"))
        top = top_n(c, ["window_end"], [F.col(self.count).desc(), F.col(self.key).asc()], self.n)
        return top.select("window_end", self.key, self.count, "rank")


def _timed_page_views(batch: DataFrame) -> DataFrame:
    return batch.select("seq", "item_id", seconds_to_us("event_time").alias("__t"),
                        items.is_page_view().alias("__counted"))


def _timed_requests(batch: DataFrame) -> DataFrame:
    parsed = parse_access_lines(batch).rows
    return parsed.select("seq", "url", timestamp_to_us("event_time").alias("__t"),
                         F.lit(True).alias("__counted"))


HOT_ITEMS = Leaderboard("item_id", "bigint", _timed_page_views, items.WINDOW_US, items.SLIDE_US,
                        0, items.TOP_ITEMS)
HOT_URLS = Leaderboard("url", "string", _timed_requests, urls.WINDOW_US, urls.SLIDE_US,
                       urls.DISORDER_US, urls.TOP_URLS)


def _previous(spark: SparkSession, board: Leaderboard, root: str, batch_id: int):
    """The largest event time and the open-window counts left by batch ``batch_id - 1``.

    Every batch leaves both; without them the open windows would be lost, so that is an error.
    """
    if batch_id == 0:
        return None, spark.createDataFrame([], board.counts_schema)
    prev = f"batch_id={batch_id - 1}"
    if not path_exists(spark, f"{root}/seen/{prev}"):
        raise FileNotFoundError(f"state of the previous batch is missing: {root}/seen/{prev}")
    seen = spark.read.schema(SEEN_SCHEMA).parquet(f"{root}/seen/{prev}").first()[0]
    open_path = f"{root}/merged/{prev}/closed=false"
    if not path_exists(spark, open_path):
        return seen, spark.createDataFrame([], board.counts_schema)
    return seen, spark.read.schema(board.counts_schema).parquet(open_path)


def leaderboard_writer(board: Leaderboard, root: str):
    """The foreachBatch function keeping a leaderboard's files under ``root``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_max, open_counts = _previous(spark, board, root, batch_id)
        timed = board.timed(batch).persist(StorageLevel.MEMORY_AND_DISK)
        stats = timed.agg(F.min("seq"), F.max("seq"), F.count("seq"), F.max("__t")).first()
        batch_max = stats[3]
        new_max = prev_max if batch_max is None else \
            batch_max if prev_max is None else max(prev_max, batch_max)
        merged = open_counts
        if batch_max is not None:
            buckets = buckets_from_stats(F.col("seq"), stats[0], stats[1], stats[2],
                                         bucket_rows(timed, None))
            rows = max_before(timed, ["seq"], F.col("__t"), "__wm", buckets=buckets)
            if prev_max is not None:
                rows = rows.withColumn("__wm", F.greatest("__wm", F.lit(prev_max)))
            first_kept = kept_from_watermark(F.col("__wm"), board.close_delay_us, board.size_us,
                                             board.slide_us)
            new = window_agg(rows.where("__counted"), [board.key], F.col("__t"), board.size_us,
                             board.slide_us, [(board.count, "count", F.lit(1))],
                             first_kept=first_kept, rows=buckets.rows)
            new = new.select(F.unix_micros("window_end").alias("wend_us"), board.key, board.count)
            merged = open_counts.unionByName(new).groupBy("wend_us", board.key) \
                .agg(F.sum(board.count).alias(board.count))
        closed = F.lit(True) if new_max is None else \
            F.col("wend_us") + F.lit(board.close_delay_us) <= F.lit(new_max)
        merged.withColumn("closed", closed).write.mode("overwrite").partitionBy("closed") \
            .parquet(f"{root}/merged/batch_id={batch_id}")
        done = f"{root}/merged/batch_id={batch_id}/closed=true"
        ranked = board.rank(spark.read.schema(board.counts_schema).parquet(done)) \
            if path_exists(spark, done) else board.rank(spark.createDataFrame([], board.counts_schema))
        ranked.write.mode("overwrite").parquet(f"{root}/ranked/batch_id={batch_id}")
        spark.createDataFrame([(new_max,)], SEEN_SCHEMA).write.mode("overwrite") \
            .parquet(f"{root}/seen/batch_id={batch_id}")
        timed.unpersist()

    return write


def run_leaderboard(board: Leaderboard, stream: DataFrame, root: str, checkpoint: str) -> None:
    """Process the available deliveries; call again to resume from the checkpoint later."""
    run_available(stream, checkpoint, leaderboard_writer(board, root), output_mode="append")


def finish(spark: SparkSession, board: Leaderboard, root: str) -> None:
    """End of a bounded input: rank every window still open."""
    if not path_exists(spark, f"{root}/seen"):
        return
    last = spark.read.schema(f"{SEEN_SCHEMA}, batch_id int").parquet(f"{root}/seen") \
        .agg(F.max("batch_id")).first()[0]
    open_path = f"{root}/merged/batch_id={last}/closed=false"
    still_open = spark.read.schema(board.counts_schema).parquet(open_path) \
        if path_exists(spark, open_path) else spark.createDataFrame([], board.counts_schema)
    board.rank(still_open).write.mode("overwrite").parquet(f"{root}/ranked/batch_id={FINAL}")


def read_ranked(spark: SparkSession, board: Leaderboard, root: str) -> DataFrame:
    """Every ranked row written so far: window_end, key, count, rank."""
    schema = f"window_end timestamp, {board.key} {board.key_type}, {board.count} bigint, rank int"
    return spark.read.schema(schema).parquet(f"{root}/ranked/*")


