"""Bounded frames over ordered rows of a key, split into blocks with a halo.

A frame such as "this row and the key's 99 before it" needs only a bounded
look-back. Rows are cut into blocks of ``block_rows`` consecutive positions
per key; the last ``preceding`` rows of each block are copied into the next
block as halo rows. Inside each (key, block) an ordinary window over
``rowsBetween(-preceding, 0)`` is then exact for every core row, the halo
copies are dropped afterwards, and no task holds more than one block of a key,
however hot the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventlens.functions.time import col_of, floor_div

DEFAULT_BLOCK_ROWS = 1_000_000
BLOCK = "__blk"
HALO = "__halo"


def with_row_halo(df: DataFrame, keys: list[str], position: str, preceding: int,
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> tuple[DataFrame, WindowSpec]:
    """Cut rows into blocks by ``position`` (1-based per key) and add halo copies.

    Returns the rows with ``__blk`` and ``__halo`` columns and the window
    (partitioned by keys and block, ordered by position) to compute frames on.
    Drop rows with ``__halo`` set once the frame values are computed.
    """
    if preceding >= block_rows:
        raise ValueError("the look-back must be shorter than a block")
    p = F.col(position) - 1
    blk = floor_div(p, block_rows)
    in_tail = F.pmod(p, F.lit(block_rows)) >= F.lit(block_rows - preceding)
    copies = F.when(in_tail & F.lit(preceding > 0),
                    F.array(F.struct(blk.alias("b"), F.lit(False).alias("h")),
                            F.struct((blk + 1).alias("b"), F.lit(True).alias("h")))) \
        .otherwise(F.array(F.struct(blk.alias("b"), F.lit(False).alias("h"))))
    d = df.withColumn("__copy", F.explode(copies)) \
        .withColumn(BLOCK, F.col("__copy.b")).withColumn(HALO, F.col("__copy.h")).drop("__copy")
    return d, Window.partitionBy(*keys, BLOCK).orderBy(position)


def with_time_halo(df: DataFrame, keys: list[str], time_us: Column | str, block_us: int,
                   before_us: int = 0, after_us: int = 0) -> DataFrame:
    """Cut rows into blocks of ``block_us`` of event time and add halo copies.

    A row is a core row of its own block; it is also copied as a halo row into
    the next block when it lies within ``before_us`` of that block's start, and
    into the previous block when it lies within ``after_us`` of this block's
    start. Windows partitioned by keys and ``__blk`` then see every row within
    ``before_us`` before and ``after_us`` after each core row.
    """
    if before_us >= block_us or after_us >= block_us:
        raise ValueError("the halo must be shorter than a block")
    t = col_of(time_us)
    blk = floor_div(t, block_us)
    offset = t - blk * F.lit(block_us)
    core = F.struct(blk.alias("b"), F.lit(False).alias("h"))
    nxt = F.struct((blk + 1).alias("b"), F.lit(True).alias("h"))
    prv = F.struct((blk - 1).alias("b"), F.lit(True).alias("h"))
    to_next = F.lit(before_us > 0) & (offset >= F.lit(block_us - before_us))
    to_prev = F.lit(after_us > 0) & (offset < F.lit(after_us))
    copies = F.array_compact(F.array(core, F.when(to_next, nxt), F.when(to_prev, prv)))
    return df.withColumn("__copy", F.explode(copies)) \
        .withColumn(BLOCK, F.col("__copy.b")).withColumn(HALO, F.col("__copy.h")).drop("__copy")
