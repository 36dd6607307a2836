"""Day tables: repeated and continued loads, and the expected course of sensors (rows made up for the tests)."""

import math

from pyspark.sql import functions as F
from eventlens.plans.warehouse import load_source
from tests.rows import collect, frame

T0 = 1_741_000_000


def test_loading_again_leaves_the_tables_as_they_are(spark, tmp_path):
    root = str(tmp_path)
    rows = [(1, 7, 1, 5, "pv", T0), (2, 7, 1, 5, "pv", T0), (3, 7, 1, None, "pv", T0 + 86_400), (4, 8, 1, None, "buy", T0)]
    later = [(5, 7, 1, None, "pv", T0 + 86_400), (6, 9, 2, 5, "pv", T0)]
    account = [r[2:] for r in collect(load_source(frame(spark, "behavior_log", rows), "behavior_log", root), "day")]
    table = collect(spark.read.parquet(f"{root}/behavior_log"), "seq")
    assert account == [(3, 1, 0, 2), (1, 0, 0, 1)] and [r[0] for r in table] == [1, 3, 4]
    again = [r[2:] for r in collect(load_source(frame(spark, "behavior_log", rows), "behavior_log", root), "day")]
    assert again == account and collect(spark.read.parquet(f"{root}/behavior_log"), "seq") == table
    # A later load knows the rows of earlier ones.
    found = collect(load_source(frame(spark, "behavior_log", later), "behavior_log", root), "day")
    assert [r[2:] for r in found] == [(1, 0, 0, 1), (1, 1, 0, 0)]
    assert [r[0] for r in collect(spark.read.parquet(f"{root}/behavior_log"), "seq")] == [1, 3, 4, 6]


def test_lines_that_do_not_parse_are_kept_apart(spark, tmp_path):
    lines = frame(spark, "sensor_lines", [(1, f"s_1, {T0}, 20.5"), (2, "s_1;1;2"), (3, f"s_1, {T0}, 20.5")])
    for _ in range(2):
        account = collect(load_source(lines, "sensor_lines", str(tmp_path)), F.asc_nulls_first("day"))
        assert [r[2:] for r in account] == [(1, 0, 1, 0), (2, 0, 0, 2)]
        assert [r.line for r in spark.read.parquet(f"{tmp_path}/rejects/sensor_lines").collect()] == ["s_1;1;2"]
