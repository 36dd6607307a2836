"""File sources: text lines, header-less CSV tables with declared schemas, CSV with rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.ingest import Parsed

CORRUPT = "_corrupt_record"


def read_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Text files as one ``value`` row per line, batch or stream."""
    return (spark.readStream if stream else spark.read).text(path)


def register_csv_table(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    """Register header-less CSV files as table ``name`` with the declared ``schema`` (DDL).

    Nothing is inferred; the table is scanned lazily whenever it is queried.
    """
    spark.read.schema(schema).option("header", False).option("mode", "PERMISSIVE") \
        .csv(path).createOrReplaceTempView(name)
    return spark.table(name)


def read_csv_with_rejects(spark: SparkSession, path: str, key: str, schema: str,
                          required: list[str]) -> Parsed:
    """Header-less CSV whose first field is the line's ``key``, typed by ``schema`` (DDL).

    ``schema`` declares the fields after the key; nothing is inferred. Spaces
    around fields are removed. A line parses when it has exactly the declared
    number of fields after the key, every non-empty field holds a value of
    its type, and every ``required`` field is non-empty; other lines go to the
    rejects output as ``key`` and the raw text after the key. Fields may not
    contain the separator. One pass: the files are read as text and each line
    is parsed with ``from_csv``.
    """
    fields = [f.strip().split() for f in schema.split(",")]
    names = [f[0] for f in fields]
    options = {"ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true",
               "mode": "PERMISSIVE"}
    lines = spark.read.text(path)
    parsed = lines.select(
        F.from_csv("value", f"{key} bigint, {schema}", options).alias("__r"),
        F.regexp_replace("value", r"^[^,]*,", "").alias("line"),
        F.split("value", ",", -1).alias("__raw"))
    ok = (F.size("__raw") == len(names) + 1) & F.col(f"__r.{key}").isNotNull()
    for i, name in enumerate(names):
        text = F.trim(F.get(F.col("__raw"), i + 1))
        value = F.col(f"__r.{name}")
        empty = text.isNull() | (text == "")
        ok = ok & (empty | value.isNotNull())
        if name in required:
            ok = ok & ~empty
    good = F.when(ok, F.array(F.col("__r"))).otherwise(
        F.array().cast(parsed.schema["__r"].dataType.simpleString().join(["array<", ">"])))
    bad = F.when(ok, F.array().cast(f"array<struct<{key}:bigint,line:string>>")).otherwise(
        F.array(F.struct(F.col(f"__r.{key}").alias(key), F.col("line"))))
    return Parsed(parsed.select(F.inline(good)).select(key, *names),
                  parsed.select(F.inline(bad)))
