"""Running aggregates per key in a given order, safe for hot keys.

``Window.partitionBy(key).orderBy(seq)`` puts every row of a key in one task;
when one key holds a third of all rows that task holds a third of the data.
``keyed_scan`` instead partitions by the key *and* a global bucket of the
ordering column, computes the running values inside each (key, bucket), and
adds what the earlier buckets of the same key contribute from a summary table
with one row per (key, bucket). A hot key is thus spread over as many tasks as
there are buckets, and the summary is far smaller than the input.

Supported running aggregates are the associative ones: ``count``, ``sum``,
``min``, ``max`` and ``last`` (the value of the latest row in the frame).
``inclusive=False`` gives the value over the rows strictly before each row, so
``last`` becomes the previous row's value (a ``lag`` of 1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import col_of
from eventlens.operators.ordering import bucket_rows, order_buckets

KINDS = ("count", "sum", "min", "max", "last")
# Groups by hash in which keys are counted, for each bucket that the rows would fill.
GROUPS_PER_BUCKET = 64


def _frame_agg(kind: str, c: Column) -> Column:
    if kind == "count":
        return F.count(c)
    if kind == "sum":
        return F.sum(c)
    if kind == "min":
        return F.min(c)
    if kind == "max":
        return F.max(c)
    if kind == "last":
        return F.last(c)
    raise ValueError(f"unknown running aggregate {kind!r}")


def keyed_scan(df: DataFrame, keys: list[str], order: list[str],
               aggs: list[tuple[str, str, Column | str]], *, inclusive: bool = True,
               descending: bool = False,
               rows_per_bucket: int | None = None, whole_keys: bool = False) -> DataFrame:
    """Add one column per ``(out, kind, value)`` with the running aggregate.

    Rows are ordered by ``order`` (ascending, or descending for a scan from the
    end) within each combination of ``keys``; ``order`` must make rows unique
    and its first column must be an integer or timestamp. Keys are compared
    null-safely, so a null key is a group of its own. With ``whole_keys`` each key is
    scanned in one task (see ``split_large_keys``), and further scans by the same keys and order
    move and sort nothing.
    """
    for _, kind, _ in aggs:
        if kind not in KINDS:
            raise ValueError(f"unknown running aggregate {kind!r}")
    first = F.col(order[0])
    if whole_keys:
        sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
        frame = Window.partitionBy(*keys).orderBy(*sort).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        return df.withColumns({out: _frame_agg(kind, col_of(value)).over(frame) for out, kind, value in aggs})
    if dict(df.dtypes)[order[0]].startswith("timestamp"):
        first = F.unix_micros(first)
    buckets = order_buckets(df, first, rows_per_bucket)
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    bucket = buckets.bucket()
    if descending:
        bucket = -bucket
    # Keys as non-null columns (value or a default, plus a null flag): the window and the
    # join back then partition on the same columns, so the input is shuffled only once.
    part_keys = _null_safe_keys(df, keys)
    part_names = [name for name, _ in part_keys]
    d = df.withColumn("__ksb", bucket)
    for name, expr in part_keys:
        d = d.withColumn(name, expr)
    for i, (_, _, value) in enumerate(aggs):
        d = d.withColumn(f"__ksv{i}", col_of(value))
    upper = 0 if inclusive else -1
    w = Window.partitionBy(*part_names, "__ksb").orderBy(*sort)
    frame = w.rowsBetween(Window.unboundedPreceding, upper)
    for i, (_, kind, _) in enumerate(aggs):
        d = d.withColumn(f"__ksi{i}", _frame_agg(kind, F.col(f"__ksv{i}")).over(frame))
    if any(kind == "last" for _, kind, _ in aggs) and not inclusive:
        d = d.withColumn("__kspos", F.row_number().over(w))

    if buckets.count <= 1:
        for i, (out, _, _) in enumerate(aggs):
            d = d.withColumn(out, F.col(f"__ksi{i}"))
        return d.drop(*[c for c in d.columns if c.startswith("__ks")])

    # Summary of each (key, bucket), then what all earlier buckets of the key carry.
    summary_aggs = []
    for i, (_, kind, _) in enumerate(aggs):
        v = F.col(f"__ksv{i}")
        if kind == "last":
            ordering = F.struct(*[F.col(c) for c in order])
            agg = F.max_by(v, ordering) if not descending else F.min_by(v, ordering)
        else:
            agg = _frame_agg(kind, v)
        summary_aggs.append(agg.alias(f"__ksb{i}"))
    summary_src = df.withColumn("__ksb", bucket)
    for name, expr in part_keys:
        summary_src = summary_src.withColumn(name, expr)
    for i, (_, _, value) in enumerate(aggs):
        summary_src = summary_src.withColumn(f"__ksv{i}", col_of(value))
    summary = summary_src.groupBy(*part_names, "__ksb").agg(*summary_aggs)
    by_key = Window.partitionBy(*part_names).orderBy("__ksb")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    carries = []
    for i, (_, kind, _) in enumerate(aggs):
        b = F.col(f"__ksb{i}")
        if kind == "last":
            carry = F.lag(b).over(by_key)
        elif kind == "count":
            carry = F.sum(b).over(before)
        else:
            carry = _frame_agg(kind, b).over(before)
        carries.append(carry.alias(f"__ksc{i}"))
    carry = summary.select(*part_names, "__ksb", *carries)
    d = d.join(carry, [*part_names, "__ksb"], "left")
    for i, (out, kind, _) in enumerate(aggs):
        inner, outer = F.col(f"__ksi{i}"), F.col(f"__ksc{i}")
        if kind in ("count", "sum"):
            zero = F.lit(0)
            if kind == "sum":
                # A sum over only null values is null, as in a window frame.
                value = F.when(inner.isNull() & outer.isNull(), F.lit(None)) \
                    .otherwise(F.coalesce(inner, zero) + F.coalesce(outer, zero))
            else:
                value = inner + F.coalesce(outer, zero)
        elif kind == "min":
            value = F.least(inner, outer)
        elif kind == "max":
            value = F.greatest(inner, outer)
        elif inclusive:
            value = inner
        else:
            value = F.when(F.col("__kspos") == 1, outer).otherwise(inner)
        d = d.withColumn(out, value)
    return d.drop(*[c for c in d.columns if c.startswith("__ks")])


def split_large_keys(df: DataFrame, keys: list[str], rows_per_bucket: int | None = None) -> tuple[DataFrame, DataFrame | None]:
    """The rows of keys that one task can hold, and the rows of larger keys if there are any.

    Keys are counted in groups by hash, so that counting moves a few numbers only; a group
    with too many rows counts as large.
    """
    most = bucket_rows(df, rows_per_bucket)
    buckets = -(-df.count() // most)
    if buckets > 1:
        group = F.pmod(F.xxhash64(*keys), F.lit(GROUPS_PER_BUCKET * buckets))
        sizes = df.groupBy(group.alias("key_group")).agg(F.count("*").alias("n"))
        large = [r.key_group for r in sizes.where(F.col("n") > most).collect()]
        if large:
            return df.where(~group.isin(large)), df.where(group.isin(large))
    return df, None


def _null_safe_keys(df: DataFrame, keys: list[str]) -> list[tuple[str, Column]]:
    types = dict(df.dtypes)
    out = []
    for i, k in enumerate(keys):
        default = F.lit("") if types[k] == "string" else F.lit(0).cast(types[k])
        out.append((f"__ksn{i}", F.coalesce(F.col(k), default)))
        out.append((f"__ksz{i}", F.isnull(F.col(k))))
    return out


def keyed_row_number(df: DataFrame, keys: list[str], order: list[str], out: str = "rn",
                     rows_per_bucket: int | None = None) -> DataFrame:
    """1-based position of each row within its key in ``order``, hot-key safe."""
    return keyed_scan(df, keys, order, [(out, "count", F.lit(1))],
                      rows_per_bucket=rows_per_bucket)


def keyed_previous(df: DataFrame, keys: list[str], order: list[str],
                   columns: dict[str, Column | str],
                   rows_per_bucket: int | None = None, whole_keys: bool = False) -> DataFrame:
    """For each ``out: value``, the value on the key's previous row (null on its first)."""
    return keyed_scan(df, keys, order, [(o, "last", v) for o, v in columns.items()],
                      inclusive=False, rows_per_bucket=rows_per_bucket, whole_keys=whole_keys)
