"""Top-N per group.

``row_number() <= n`` lets Spark insert a partial group limit before the
shuffle, so each task forwards at most ``n`` rows per group instead of every
candidate; at most ``n`` rows survive per group, ties broken by the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: list[str], order: list[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` and number them from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
