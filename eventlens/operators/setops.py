"""Bag unions of same-shaped inputs, and merges of differently shaped ones."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate inputs by column name, keeping every duplicate."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def connect(left: DataFrame, right: DataFrame, left_map: Callable[[DataFrame], DataFrame],
            right_map: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Map two inputs of different shapes, each with its own function, into one output.

    Columns one side lacks are null on that side's rows.
    """
    return left_map(left).unionByName(right_map(right), allowMissingColumns=True)
