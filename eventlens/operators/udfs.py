"""User functions where built-in expressions do not reach.

Prefer column expressions (they stay inside generated code); these run user
Python on Arrow batches, never one row per call:

* ``vectorized`` wraps a function of pandas Series as a column function;
* ``aggregate`` wraps a function of pandas Series returning one value as an
  aggregate for ``groupBy().agg`` (batch only; a group's values must fit a task);
* ``table_function`` wraps a class with ``eval`` yielding rows as a table
  function for SQL ``LATERAL`` joins (Arrow-batched);
* ``map_with_resource`` opens a resource (a client, a model, a lookup file)
  once per task and maps every batch of the partition through it;
* ``process_windows`` hands all rows of one key and tumbling window to user
  logic that returns any number of rows (the rows of one window must fit a
  task; windows are short by design).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import col_of, floor_div


def vectorized(fn: Callable[..., pd.Series], return_type: str) -> Callable[..., Column]:
    """A column function evaluated on Arrow batches: ``fn`` maps pandas Series to a Series."""
    return F.pandas_udf(fn, return_type)


def aggregate(fn: Callable[[pd.Series], Any], return_type: str) -> Callable[..., Column]:
    """A user aggregate: ``fn`` reduces a pandas Series to one value per group."""

    def reduce_series(values: pd.Series) -> Any:
        return fn(values)

    return F.pandas_udf(reduce_series, return_type)


def table_function(cls: type, return_type: str, spark=None, name: str | None = None):
    """A table function from ``cls`` (its ``eval`` yields output rows as tuples).

    With ``spark`` and ``name`` it is also registered for SQL, to be used as
    ``SELECT ... FROM t, LATERAL name(t.col)``.
    """
    fn = F.udtf(cls, returnType=return_type, useArrow=True)
    if spark is not None and name:
        spark.udtf.register(name, fn)
    return fn


def map_with_resource(df: DataFrame, open_resource: Callable[[], AbstractContextManager],
                      fn: Callable[[Any, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Map each batch with ``fn(resource, batch)``; the resource opens once per task."""

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with open_resource() as resource:
            for batch in batches:
                yield fn(resource, batch)

    return df.mapInPandas(per_partition, schema)


def process_windows(df: DataFrame, keys: list[str], ts_us: Column | str, size_us: int,
                    fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn`` on all rows of each key and tumbling window of ``size_us``.

    ``fn`` receives the rows with ``window_start`` and ``window_end``
    (timestamps) added and returns rows of ``schema``.
    """
    k = floor_div(col_of(ts_us), size_us)
    framed = df.withColumn("window_start", F.timestamp_micros(k * F.lit(size_us))) \
        .withColumn("window_end", F.timestamp_micros(k * F.lit(size_us) + F.lit(size_us)))
    return framed.groupBy(*keys, "window_start").applyInPandas(fn, schema)
