"""Event-time columns.

Jobs keep event time as whole microseconds since the epoch (``bigint``) while
they compute, because window arithmetic on integers is exact, and turn it into
``timestamp`` only for output. Inputs come as epoch seconds, epoch
milliseconds, timestamps or ``dd/MM/yyyy:HH:mm:ss`` text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_MS = 1_000
US_PER_S = 1_000_000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_to_us(c: Column | str) -> Column:
    return col_of(c).cast("bigint") * F.lit(US_PER_S)


def millis_to_us(c: Column | str) -> Column:
    return col_of(c).cast("bigint") * F.lit(US_PER_MS)


def timestamp_to_us(c: Column | str) -> Column:
    return F.unix_micros(col_of(c))


def us_to_timestamp(c: Column | str) -> Column:
    return F.timestamp_micros(col_of(c))


def floor_div(a: Column, b: int | Column) -> Column:
    """Integer division rounding toward minus infinity, exact for any sign."""
    b = b if isinstance(b, Column) else F.lit(int(b))
    return F.call_function("div", a - F.pmod(a, b), b)


def parse_log_time(c: Column | str) -> Column:
    """``dd/MM/yyyy:HH:mm:ss`` as a UTC timestamp; null unless it is a real date-time.

    The text must match the pattern exactly (two-digit day, month, hour,
    minute and second, four-digit year) and name a real calendar date.
    """
    text = col_of(c)
    shaped = text.rlike(r"^\d{2}/\d{2}/\d{4}:\d{2}:\d{2}:\d{2}$")
    return F.when(shaped, F.try_to_timestamp(text, F.lit("dd/MM/yyyy:HH:mm:ss")))
