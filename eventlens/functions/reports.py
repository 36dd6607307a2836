"""Text leaderboards: one report per window end, one line per rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE = "=" * 36


def display_time(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.0`` (whole seconds, UTC session)."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit(".0"))


def leaderboard(ranked: DataFrame, group: str, rank: str, line: Column,
                trailer: str = "") -> DataFrame:
    """Join the ranked rows of each ``group`` value into one text report.

    The report is a rule, ``time: <group>``, the rank lines in rank order, a
    closing rule and ``trailer``; every line ends with a newline. A group holds
    at most N ranked rows, so collecting them is bounded.
    """
    lines = ranked.groupBy(group).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), line.alias("l")))).alias("__rows"))
    body = F.array_join(F.transform("__rows", lambda x: F.concat(x["l"], F.lit("\n"))), "")
    report = F.concat(F.lit(RULE + "\n"), F.lit("time: "), display_time(F.col(group)), F.lit("\n"),
                      body, F.lit(RULE + "\n" + trailer))
    return lines.select(group, report.alias("report"))
