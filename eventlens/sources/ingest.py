"""Parsing raw text lines into typed rows, with a rejects output.

Each parser returns ``Parsed(rows, rejects)``: the typed rows of the lines
that parse, and ``seq`` with the raw ``line`` of every line that does not. A
line never fails the job; both outputs come from the same expressions, so
every input line lands in exactly one of them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import jvm_split, jvm_trim
from eventlens.functions.time import parse_log_time
from eventlens.session import scratch_path

WHOLE = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


class Parsed(NamedTuple):
    rows: DataFrame
    rejects: DataFrame

    def write(self, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
        """Write rows to ``<path>/rows`` and rejected lines to ``<path>/rejects``."""
        self.rows.write.mode(mode).format(fmt).save(f"{path}/rows")
        self.rejects.write.mode(mode).format(fmt).save(f"{path}/rejects")

    def stored(self, spark: SparkSession, name: str) -> DataFrame:
        """Write rows and rejects below the session's checkpoint folder; the rows read back."""
        path = scratch_path(spark, name)
        self.write(path)
        return spark.read.schema(self.rows.schema).parquet(f"{path}/rows")


def whole_number(text: Column) -> Column:
    """A long when the text is an optionally signed run of digits in range, else null."""
    return F.when(text.rlike(WHOLE), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """A double when the text is a decimal number (sign, point, exponent), else null."""
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def _fields(lines: DataFrame, line: str, separator: str, keep: list[str],
            count: int, trim: bool, all_fields: bool = False) -> DataFrame:
    """``keep``, the raw line, ``__n`` (number of fields) and ``__f0``.. ``__f{count-1}``.

    The split is computed once in its own projection; each field is then read
    from the array (null past its end), JVM-trimmed when ``trim`` is set. Empty
    fields at the end count only with ``all_fields``.
    """
    parts = F.split(F.col(line), separator, -1) if all_fields else jvm_split(F.col(line), separator)
    split = lines.select(*keep, line, parts.alias("__f"))
    fields = []
    for i in range(count):
        f = F.get(F.col("__f"), i)
        fields.append((jvm_trim(f) if trim else f).alias(f"__f{i}"))
    return split.select(*keep, line, F.size("__f").alias("__n"), *fields)


def _split_parse(typed: DataFrame, line: str, ok: Column, columns: list[Column],
                 keep: list[str]) -> Parsed:
    """Rows of lines that parse, and the rejected lines.

    Each output unpacks a zero-or-one element array built from the typed
    fields. A filter on a computed flag would be pushed below the parsing
    projections with every field expression inlined into it, computing the
    split and casts several times per line; the unpacking stops that.
    """
    good = F.when(F.coalesce(ok, F.lit(False)), F.array(F.struct(*keep, *columns))) \
        .otherwise(F.array().cast(f"array<{_struct_ddl(typed, keep, columns)}>"))
    bad = F.when(F.coalesce(ok, F.lit(False)), F.array().cast(f"array<struct<{_keep_ddl(typed, keep)}"
                                                            f"{line}:string>>")) \
        .otherwise(F.array(F.struct(*keep, F.col(line))))
    rows = typed.select(F.inline(good))
    rejects = typed.select(F.inline(bad))
    return Parsed(rows, rejects)


def _keep_ddl(typed: DataFrame, keep: list[str]) -> str:
    types = dict(typed.dtypes)
    return "".join(f"{k}:{types[k]}," for k in keep)


def _struct_ddl(typed: DataFrame, keep: list[str], columns: list[Column]) -> str:
    probe = typed.select(F.struct(*keep, *columns).alias("s"))
    return probe.schema["s"].dataType.simpleString()


# Epoch seconds of the years 1 to 9999, which every sink can hold.
TIMESTAMP_SECONDS = (-62_135_596_800, 253_402_300_799)


def parse_sensor_lines(lines: DataFrame, line: str = "line",
                       keep: list[str] | None = None) -> Parsed:
    """``id, epoch_seconds, temperature`` lines into ``seq, id, ts, temperature``.

    Split on ``,``; at least three fields, each JVM-trimmed; the second a whole
    number of seconds and the third a decimal temperature. Later fields are
    ignored. ``keep`` names the columns identifying a line (default ``seq``).
    """
    keep = keep or ["seq"]
    f = _fields(lines, line, ",", keep, 3, trim=True)
    typed = f.select(*keep, line, "__n", F.col("__f0").alias("id"),
                     F.when(whole_number(F.col("__f1")).between(*TIMESTAMP_SECONDS),
                            whole_number(F.col("__f1"))).alias("__secs"),
                     decimal_number(F.col("__f2")).alias("temperature"))
    ok = (F.col("__n") >= 3) & F.col("__secs").isNotNull() & F.col("temperature").isNotNull()
    return _split_parse(typed, line, ok, [F.col("id"), F.timestamp_seconds("__secs").alias("ts"),
                                          F.col("temperature")], keep)


def parse_access_lines(lines: DataFrame, line: str = "line",
                       keep: list[str] | None = None) -> Parsed:
    """Web-server log lines into ``seq, ip, user_name, event_time, method, url``.

    Fields are separated by single spaces (a doubled space shifts them). A
    line parses with at least 7 fields and field 3 an exact
    ``dd/MM/yyyy:HH:mm:ss`` date-time, read as UTC; field 4 and fields after 6
    are ignored, and text is kept byte for byte.
    """
    keep = keep or ["seq"]
    f = _fields(lines, line, " ", keep, 7, trim=False, all_fields=True)
    typed = f.select(*keep, line, "__n", F.col("__f0").alias("ip"),
                     F.col("__f2").alias("user_name"),
                     parse_log_time(F.col("__f3")).alias("event_time"),
                     F.col("__f5").alias("method"), F.col("__f6").alias("url"))
    ok = (F.col("__n") >= 7) & F.col("event_time").isNotNull()
    return _split_parse(typed, line, ok, [F.col(c) for c in
                                          ("ip", "user_name", "event_time", "method", "url")], keep)


def parse_call_lines(lines: DataFrame, line: str = "line",
                     keep: list[str] | None = None) -> Parsed:
    """``sid, call_out, call_in, call_type, call_time, duration`` lines into call records.

    Split on ``,``, JVM-trim every field; at least six fields with whole-number
    time and duration; later fields are ignored.
    """
    keep = keep or ["seq"]
    f = _fields(lines, line, ",", keep, 6, trim=True)
    names = ["sid", "call_out", "call_in", "call_type"]
    typed = f.select(*keep, line, "__n", *[F.col(f"__f{i}").alias(n) for i, n in enumerate(names)],
                     whole_number(F.col("__f4")).alias("call_time"),
                     whole_number(F.col("__f5")).alias("duration"))
    ok = (F.col("__n") >= 6) & F.col("call_time").isNotNull() & F.col("duration").isNotNull()
    return _split_parse(typed, line, ok, [F.col(c) for c in [*names, "call_time", "duration"]],
                        keep)
