"""Operators on their multi-task paths (small buckets and blocks) against plain Spark windows."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.operators import windows
from eventlens.operators.frames import HALO, with_row_halo
from eventlens.operators.ordering import max_before
from eventlens.operators.scan import keyed_scan
from eventlens.plans import logins
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def skewed(spark):
    # One hot key with most rows, a few cold ones, a null key and repeated values.
    rows = [(i * 7 % 1009, "hot" if i % 5 else f"k{i % 3}", i % 13, f"v{i % 4}") for i in range(1009)]
    rows += [(2000 + i, None, i, None) for i in range(20)]
    # A stretch of null values for the hot key, so some buckets sum only nulls.
    rows += [(3000 + i, "hot", None, "n") for i in range(60)] + [(3100, "hot", 5, "z")]
    return spark.createDataFrame(rows, "seq long, key string, x long, s string")


@pytest.mark.parametrize("rows_per_bucket", [37, 400, 10 ** 9])
@pytest.mark.parametrize("descending", [False, True])
def test_keyed_scan_equals_window(spark, skewed, rows_per_bucket, descending):
    aggs = [("n", "count", F.lit(1)), ("s_", "sum", F.col("x")), ("lo", "min", F.col("x")),
            ("hi", "max", F.col("x")), ("last", "last", F.col("s"))]
    inc = keyed_scan(skewed, ["key"], ["seq"], aggs, descending=descending,
                     rows_per_bucket=rows_per_bucket)
    exc = keyed_scan(skewed, ["key"], ["seq"], [(f"p{o}", k, v) for o, k, v in aggs],
                     inclusive=False, descending=descending, rows_per_bucket=rows_per_bucket)
    w = Window.partitionBy("key").orderBy(F.col("seq").desc() if descending else F.col("seq"))
    f = w.rowsBetween(Window.unboundedPreceding, 0)
    b = w.rowsBetween(Window.unboundedPreceding, -1)
    ref = skewed.select(
        "seq", F.count(F.lit(1)).over(f).alias("n"), F.sum("x").over(f).alias("s_"),
        F.min("x").over(f).alias("lo"), F.max("x").over(f).alias("hi"),
        F.last("s").over(f).alias("last"), F.count(F.lit(1)).over(b).alias("pn"),
        F.sum("x").over(b).alias("ps_"), F.min("x").over(b).alias("plo"),
        F.max("x").over(b).alias("phi"), F.lag("s").over(w).alias("plast"))
    got = inc.select("seq", "n", "s_", "lo", "hi", "last").join(
        exc.select("seq", "pn", "ps_", "plo", "phi", "plast"), "seq")
    assert got.exceptAll(ref.select(*got.columns)).count() == 0
    assert ref.count() == got.count()


@pytest.mark.parametrize("rows_per_bucket", [50, 10 ** 9])
def test_max_before_equals_global_window(spark, skewed, rows_per_bucket):
    got = max_before(skewed, ["seq"], F.col("x"), "m", rows_per_bucket=rows_per_bucket)
    ref = skewed.withColumn(
        "m", F.max("x").over(Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)))
    assert got.exceptAll(ref.select(*got.columns)).count() == 0


def test_row_halo_frame_equals_window(spark, skewed):
    numbered = skewed.withColumn("rn", F.row_number().over(Window.partitionBy("key").orderBy("seq")))
    blocks, w = with_row_halo(numbered, ["key"], "rn", 4, block_rows=9)
    got = blocks.select("seq", HALO, F.sum("x").over(w.rowsBetween(-4, 0)).alias("t")) \
        .where(~F.col(HALO)).drop(HALO)
    ref = numbered.select("seq", F.sum("x").over(
        Window.partitionBy("key").orderBy("seq").rowsBetween(-4, 0)).alias("t"))
    assert got.exceptAll(ref).count() == 0 and got.count() == ref.count()


@pytest.mark.parametrize("block_s", [17, 3600])
def test_login_patterns_on_small_time_blocks(spark, block_s):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    events = logins.logins(spark, data_dir)
    con = duck(data_dir)
    assert_same(logins.fail_bursts(events, block_us=block_s * 1_000_000), con,
                logins.LOGIN_FAIL_BURSTS_SQL)
    assert_same(logins.fail_sequence(events, block_us=block_s * 1_000_000), con,
                logins.LOGIN_FAIL_SEQUENCE_SQL)


def _largest_task(df):
    """Rows in the largest task that returns ``df``."""
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_sliding_windows_spread_their_copies_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(windows, "TASK_ROWS", 2000)
    views = spark.range(3000).select("id", (F.col("id") * 1000).alias("t"))
    counts = windows.window_agg(views, ["id"], "t", 12_000, 1000, [("n", "count", F.lit(1))])
    assert counts.count() == 36_000
    assert _largest_task(counts) <= 2 * 2000


def test_ordered_passes_keep_one_bucket_per_task(spark):
    met = max_before(spark.range(4000), ["id"], F.col("id"), "m", rows_per_bucket=100)
    assert met.where("m = id - 1").count() == 3999
    assert _largest_task(met) <= 2 * 100
