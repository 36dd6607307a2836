"""Helpers to build small raw tables in tests."""

from eventlens.sources.tables import SCHEMAS


def frame(spark, table: str, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS[table])


def collect(df, *order):
    rows = df.orderBy(*order).collect() if order else df.collect()
    return [tuple(r) for r in rows]
