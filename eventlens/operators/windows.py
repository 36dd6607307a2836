"""Event-time windows: tumbling, sliding (any slide) and per-row lateness bounds.

Windows are ``[start, end)``, aligned to the epoch, and empty windows give
nothing. Times are whole microseconds (see ``eventlens.functions.time``);
window ``k`` starts at ``k * slide`` and ends at ``k * slide + size``.

Sliding aggregates are computed pane by pane: rows are first reduced per key
and pane (the greatest common divisor of size and slide) with map-side partial
aggregation, and only these partial rows are fanned out to the windows that
contain the pane. A 60-minute window sliding by 5 minutes thus costs one hash
update per input row instead of twelve, and hot keys collapse to one partial
row per task before any shuffle. Partial rows meet by key and block of
consecutive windows before they are fanned out, so that their copies stay where
they are made; only a pane at the border of two blocks is sent twice. The number
of tasks follows from the number of copies, so the memory of a task does not grow
with the input.

Lateness is a per-row lower bound on window index (``first_kept``): a row
joins only windows with ``k >= first_kept``. ``kept_from_watermark`` derives
it from the watermark a row meets on arrival.
"""

from __future__ import annotations

from math import ceil, gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import col_of, floor_div, us_to_timestamp

PARTIAL = {"count": ("sum", F.count), "sum": ("sum", F.sum), "min": ("min", F.min),
           "max": ("max", F.max)}
MERGE = {"sum": F.sum, "min": F.min, "max": F.max}
# Windows per block, as a multiple of the windows that hold one row.
BLOCK_SPANS = 8
# Partial rows that one task fans out to windows, copies included (about 140 bytes each in memory).
TASK_ROWS = 2_000_000


def ceil_div(a: Column, b: int) -> Column:
    return floor_div(a + F.lit(b - 1), b)


def first_window(ts_us: Column, size_us: int, slide_us: int) -> Column:
    """Index of the first window that contains the time."""
    return floor_div(ts_us - F.lit(size_us), slide_us) + 1


def last_window(ts_us: Column, slide_us: int) -> Column:
    """Index of the last window that contains the time."""
    return floor_div(ts_us, slide_us)


def kept_from_watermark(watermark_us: Column, delay_us: int, size_us: int,
                        slide_us: int) -> Column:
    """Lowest window index a row may still join, given the watermark it meets.

    A window is closed to a row once ``watermark >= end + delay``, so the row
    joins windows with ``end > watermark - delay``. A null watermark (no row
    arrived before) closes nothing.
    """
    return F.when(watermark_us.isNotNull(),
                  floor_div(watermark_us - F.lit(delay_us + size_us), slide_us) + 1)


def _indices(lo: Column, hi: Column) -> Column:
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def assign_windows(df: DataFrame, ts_us: Column | str, size_us: int, slide_us: int,
                   first_kept: Column | None = None, start: str = "window_start",
                   end: str = "window_end") -> DataFrame:
    """One row per input row and window that holds it (and that it may join)."""
    t = col_of(ts_us)
    lo = first_window(t, size_us, slide_us)
    if first_kept is not None:
        lo = F.greatest(lo, first_kept)
    k = F.explode(_indices(lo, last_window(t, slide_us)))
    return df.withColumn("__wk", k) \
        .withColumn(start, us_to_timestamp(F.col("__wk") * F.lit(slide_us))) \
        .withColumn(end, us_to_timestamp(F.col("__wk") * F.lit(slide_us) + F.lit(size_us))) \
        .drop("__wk")


def window_agg(df: DataFrame, keys: list[str], ts_us: Column | str, size_us: int,
               slide_us: int, aggs: list[tuple[str, str, Column | str]],
               first_kept: Column | None = None, start: str = "window_start",
               end: str = "window_end", rows: int | None = None) -> DataFrame:
    """Aggregate per key and window; ``aggs`` are ``(out, kind, value)`` with
    kind ``count``, ``sum``, ``min`` or ``max`` (``max`` of a struct picks a
    whole row by its leading fields). ``rows`` is about the number of rows in
    ``df``, which sets the number of tasks; sliding windows count them if it is not given."""
    t = col_of(ts_us)
    if size_us == slide_us:
        k = floor_div(t, slide_us)
        d = df.withColumn("__wk", k)
        if first_kept is not None:
            d = d.where(first_kept.isNull() | (F.col("__wk") >= first_kept))
        out = d.groupBy(*keys, "__wk").agg(
            *[PARTIAL[kind][1](col_of(v)).alias(o) for o, kind, v in aggs])
    else:
        pane = gcd(size_us, slide_us)
        d = df.withColumn("__wp", floor_div(t, pane))
        group = [*keys, "__wp"]
        if first_kept is not None:
            d = d.withColumn("__wf", first_kept)
            group.append("__wf")
        partial = d.groupBy(*group).agg(
            *[PARTIAL[kind][1](col_of(v)).alias(f"__wa{i}") for i, (_, kind, v) in enumerate(aggs)])
        pane_start = F.col("__wp") * F.lit(pane)
        lo = ceil_div(pane_start + F.lit(pane - size_us), slide_us)
        if first_kept is not None:
            lo = F.greatest(lo, F.coalesce(F.col("__wf"), lo))
        hi = floor_div(pane_start, slide_us)
        copies = -(-size_us // slide_us)
        block = BLOCK_SPANS * copies
        rows = df.count() if rows is None else rows
        tasks = max(df.sparkSession.sparkContext.defaultParallelism, ceil(rows * copies / TASK_ROWS))
        met = partial.withColumn("__wb", F.explode(_indices(floor_div(lo, block), floor_div(hi, block)))) \
            .repartition(tasks, *keys, "__wb")
        begin = F.col("__wb") * F.lit(block)
        fanned = met.withColumn("__wk", F.explode(_indices(F.greatest(lo, begin), F.least(hi, begin + F.lit(block - 1)))))
        out = fanned.groupBy(*keys, "__wb", "__wk").agg(
            *[MERGE[PARTIAL[kind][0]](F.col(f"__wa{i}")).alias(o)
              for i, (o, kind, _) in enumerate(aggs)])
    return out.select(
        *keys,
        us_to_timestamp(F.col("__wk") * F.lit(slide_us)).alias(start),
        us_to_timestamp(F.col("__wk") * F.lit(slide_us) + F.lit(size_us)).alias(end),
        *[o for o, _, _ in aggs])
