"""Routing rows to named outputs, and label-based selections.

A side output is a route column: each row gets exactly one route, and every
output is a filter on it, so all outputs come from one pass. Writing them
partitions the files by route, one folder per output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, condition: Column, main: str = "main", side: str = "side",
          column: str = "route") -> DataFrame:
    """Add ``column``: ``main`` where ``condition`` is true, else ``side`` (null counts as false)."""
    return df.withColumn(column, F.when(F.coalesce(condition, F.lit(False)), F.lit(main))
                         .otherwise(F.lit(side)))


def select_routes(df: DataFrame, routes: list[str], column: str = "route") -> DataFrame:
    return df.where(F.col(column).isin(*routes))


def write_routes(df: DataFrame, path: str, column: str = "route", fmt: str = "parquet",
                 mode: str = "overwrite") -> None:
    """Write every route to its own folder ``<path>/<column>=<route>`` in one job."""
    df.write.mode(mode).partitionBy(column).format(fmt).save(path)


def label(df: DataFrame, rules: list[tuple[str, Column]], otherwise: str,
          column: str = "label") -> DataFrame:
    """Add the first matching label of ``rules`` (ordered ``(label, condition)``)."""
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(column, expr.otherwise(F.lit(otherwise)) if expr is not None
                         else F.lit(otherwise))
