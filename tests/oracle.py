"""Compare a Spark result with equivalent SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

RAW_TABLES = ["behavior_log", "access_log", "login_events", "order_events", "station_calls",
              "phone_directory", "sensor_lines", "text_lines", "topic_records"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def duck_over(tables: dict) -> duckdb.DuckDBPyConnection:
    """DuckDB with the given Spark DataFrames as its tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, df in tables.items():
        con.register(name, df.toArrow())
    return con


def _value(v, digits: int):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return _value(float(v), digits)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_value(x, digits) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item"):
        return _value(v.item(), digits)
    return v


def canonical(rows: list[tuple], digits: int = 9) -> list[tuple]:
    out = [tuple(_value(v, digits) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def _sort_key(row: tuple):
    exact = tuple(repr(v) for v in row if not isinstance(v, float))
    approx = tuple(float(f"{v:.6g}") for v in row if isinstance(v, float))
    return exact, approx


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> bool:
    return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, con, sql: str, digits: int = 9) -> int:
    """Assert equal columns and equal bags of rows; return the row count."""
    got_cols, got = spark_rows(df)
    exp_cols, exp = duck_rows(con, sql)
    assert got_cols == exp_cols
    a, b = canonical(got, digits), canonical(exp, digits)
    if not same_rows(a, b):
        only_got = [r for r in a if r not in set(b)][:5]
        only_exp = [r for r in b if r not in set(a)][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; "
                             f"only in result {only_got}; only expected {only_exp}")
    return len(a)
