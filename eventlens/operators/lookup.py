"""Enrichment from a dimension table, and a size-checked broadcast.

A dimension (such as a phone directory) may list a key more than once; it is
first reduced to one row per key with a deterministic choice, so the join
never multiplies fact rows. It is broadcast only when a measured size is under
a budget; otherwise the join shuffles, and adaptive execution may still switch
strategies or split skewed partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task, in bytes of column data.
BROADCAST_BUDGET_BYTES = 256 * 1024 * 1024


def measured_bytes(df: DataFrame) -> int:
    """Column data size of ``df`` in one pass: string bytes, 8 per other value."""
    sizes = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        sizes.append(F.coalesce(F.octet_length(c), F.lit(0)) if dtype == "string" else F.lit(8))
    total = F.sum(sum(sizes[1:], sizes[0]) + F.lit(16)) if sizes else F.lit(0)
    value = df.agg(total.alias("b")).first()["b"]
    return int(value or 0)


def broadcast_if_small(df: DataFrame, budget_bytes: int = BROADCAST_BUDGET_BYTES) -> DataFrame:
    """``broadcast(df)`` when its measured size fits the budget, else ``df`` as is."""
    return F.broadcast(df) if measured_bytes(df) <= budget_bytes else df


def one_name_per_key(directory: DataFrame, key: str, name: str) -> DataFrame:
    """One row per key: the smallest name in byte order, null only if all are null."""
    return directory.groupBy(key).agg(F.min(name).alias(name))


def enrich(facts: DataFrame, dim: DataFrame, key: str, value: str,
           columns: dict[str, str]) -> DataFrame:
    """Replace each fact column by the dimension value of its key, when the key exists.

    ``columns`` maps a fact column to the name of its match flag. A matched
    key takes the dimension value even when that value is null or empty; an
    unmatched one keeps the original. ``dim`` must hold one row per key.
    """
    out = facts
    for i, (column, flag) in enumerate(columns.items()):
        side = dim.select(F.col(key).alias(f"__lk{i}"), F.col(value).alias(f"__lv{i}"),
                          F.lit(True).alias(f"__lm{i}"))
        out = out.join(side, out[column] == side[f"__lk{i}"], "left")
        out = out.withColumn(flag, F.coalesce(F.col(f"__lm{i}"), F.lit(False))) \
            .withColumn(column, F.when(F.col(flag), F.col(f"__lv{i}")).otherwise(F.col(column))) \
            .drop(f"__lk{i}", f"__lv{i}", f"__lm{i}")
    return out
