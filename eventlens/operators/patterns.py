"""Event patterns per key: adjacent sequences, followed-by with a deadline, timer bursts.

All three look at a key's events in event-time order (ties by ``seq``) and
need only a bounded stretch of time around each event, so they run on
time blocks with a halo (``with_time_halo``) or on a hot-key-safe scan
(``keyed_scan``), never on all of a key's events in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.frames import BLOCK, HALO, with_time_halo
from eventlens.operators.ordering import order_buckets
from eventlens.operators.scan import keyed_scan

# A time block is at least this many halos long, so halo copies stay a small share.
MIN_BLOCK_HALOS = 8


def _block_width(df: DataFrame, time_us: str, halo_us: int, block_us: int | None) -> int:
    """Block length: as given, else about one ordering bucket of rows, never under 8 halos."""
    if block_us is None:
        block_us = order_buckets(df, F.col(time_us)).width
    return max(block_us, MIN_BLOCK_HALOS * max(1, halo_us))


def strict_sequence(df: DataFrame, key: str, time_us: str, seq: str, steps: list[Column],
                    within_us: int, carry: list[str], block_us: int | None = None) -> DataFrame:
    """Runs of ``len(steps)`` adjacent events of one key, the i-th matching ``steps[i]``.

    Events are ordered by ``time_us`` then ``seq``; a match needs the last
    event's time minus the first's to be below ``within_us``. Matches overlap.
    One row per match with ``<c>_<i>`` for each ``carry`` column and step
    ``i`` (1-based), plus ``key``.
    """
    n = len(steps)
    flags = [F.coalesce(s, F.lit(False)) for s in steps]
    d = df.select(key, time_us, seq, *[c for c in carry if c not in (key, time_us, seq)],
                  *[f.alias(f"__st{i}") for i, f in enumerate(flags)])
    width = _block_width(d, time_us, within_us, block_us)
    blocks = with_time_halo(d, [key], time_us, width, before_us=within_us)
    w = Window.partitionBy(key, BLOCK).orderBy(time_us, seq)
    row = F.struct(*[F.col(c) for c in dict.fromkeys([time_us, *carry])],
                   *[F.col(f"__st{i}") for i in range(n)])
    back = {j: F.lag(row, j).over(w) for j in range(1, n)}
    cols = [F.col(c) for c in d.columns]
    with_back = blocks.select(*cols, F.col(HALO), *[back[j].alias(f"__b{j}") for j in back])

    def at(step: int, c: str) -> Column:
        j = n - 1 - step
        return F.col(c) if j == 0 else F.col(f"__b{j}")[c]

    cond = ~F.col(HALO)
    for i in range(n):
        cond = cond & F.coalesce(at(i, f"__st{i}"), F.lit(False))
    cond = cond & ((F.col(time_us) - at(0, time_us)) < F.lit(within_us))
    out = [F.col(key)] + [at(i, c).alias(f"{c}_{i + 1}") for c in carry for i in range(n)]
    return with_back.where(cond).select(*out)


def first_following(df: DataFrame, keys: list[str], order: list[str], is_end: Column,
                    fields: list[str], out: str = "next_end") -> DataFrame:
    """Add ``out``: the first later row of the same key matching ``is_end`` (a struct of
    ``order`` then ``fields``), or null. A reverse running minimum over a
    hot-key-safe scan; no row pairs are formed."""
    end = F.when(F.coalesce(is_end, F.lit(False)),
                 F.struct(*[F.col(c) for c in dict.fromkeys([*order, *fields])]))
    return keyed_scan(df, keys, order, [(out, "min", end)], inclusive=False, descending=True)


def timer_bursts(df: DataFrame, key: str, time_us: str, seq: str, is_hit: Column,
                 timer_us: int, block_us: int | None = None) -> DataFrame:
    """Bursts of hits collected by a timer ``timer_us`` after each hit.

    Every hit at time t sets a timer; a timer flushes the buffered hits, and a
    non-hit clears the buffer without cancelling timers. With timers firing
    after every event at or before their time, a hit's flush time is
    ``min(hit time in [t - timer, t]) + timer``, and the hit is lost when a
    non-hit follows it (in time, then ``seq`` order) no later than that.
    Returns ``key, flush_us, first_us, last_us, hits`` for bursts of more than
    one hit.
    """
    d = df.select(key, time_us, seq, F.coalesce(is_hit, F.lit(False)).alias("__hit"))
    width = _block_width(d, time_us, timer_us, block_us)
    blocks = with_time_halo(d, [key], time_us, width, before_us=timer_us, after_us=timer_us)
    span = Window.partitionBy(key, BLOCK).orderBy(time_us).rangeBetween(-timer_us, 0)
    later = Window.partitionBy(key, BLOCK).orderBy(F.col(time_us).desc(), F.col(seq).desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    marked = blocks.select(
        "*",
        (F.min(F.when(F.col("__hit"), F.col(time_us))).over(span) + F.lit(timer_us)).alias("__flush"),
        F.min(F.when(~F.col("__hit"), F.col(time_us))).over(later).alias("__next_other"))
    kept = marked.where(~F.col(HALO) & F.col("__hit") &
                        (F.col("__next_other").isNull() | (F.col("__next_other") > F.col("__flush"))))
    return kept.groupBy(key, F.col("__flush").alias("flush_us")).agg(
        F.min(time_us).alias("first_us"), F.max(time_us).alias("last_us"),
        F.count(F.lit(1)).alias("hits")).where(F.col("hits") > 1)
