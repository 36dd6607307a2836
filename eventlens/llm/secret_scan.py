"""Credentials in texts: certain formats by themselves, doubtful parts by the company they keep.

A credential often comes in parts: an identifier, a secret and the endpoint they
open. Some parts have a format of their own and are reported wherever they
stand. A doubtful part, such as a long opaque string or a login name, is
reported only if complementary parts start within ``REACH`` characters of it.

All parts of a text become rows, and an interval join brings each part together
with those around it. It runs as a range frame over the part's position, so a
part meets its neighbours without a row for every pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.corpus import read_table

REACH = 500

# kind: (pattern, least length, role); the first three are certain.
ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": (ASSIGNED, 0, "secret"),
    "access": (r"AKIA[A-Z0-9]+", 20, "identifier"),
    "hex": (r"[0-9a-f]{24,}", 24, "secret"),
    "login": (r"""(?i:\b(?:client_?id|key_?id|account|username|user|login))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
              0, "identifier"),
    "opaque": (r"[A-Za-z0-9+/_-]{32,}={0,2}", 32, "secret"),
    "endpoint": (r"""https?://[A-Za-z0-9.-]+|(?i:\b(?:host|endpoint|server))["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]{4,}""",
                 0, "endpoint"),
}
CERTAIN = ("assign", "access", "hex")


def _parts(text: Column, kind: str) -> Column:
    """All matches of one kind in order, each with the length of the text since the match before."""
    pattern, least, _ = KINDS[kind]
    valid = {
        "assign": lambda m: F.length(F.regexp_extract(m, ASSIGNED, 2)) >= 6,
        "opaque": lambda m: m.rlike("[0-9]") & m.rlike("[A-Z]") & m.rlike("[a-z]"),
    }.get(kind, lambda m: F.length(m) >= least)
    # Splitting at the pattern gives the gaps between the matches, and one more after the last.
    both = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                        F.split(text, pattern, -1).alias("gap"))
    found = F.transform(both, lambda part, at: F.struct(
        F.lit(list(KINDS).index(kind)).alias("kind"), at.alias("at"),
        F.length(part["gap"]).alias("gap"), F.length(part["match"]).alias("size"),
        part["match"].alias("value"), valid(part["match"]).alias("valid")))
    return F.when(text.rlike(pattern), found)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 reach: int = REACH) -> DataFrame:
    """``(row, id_col, kind, start, end, value)``: every reported span of every text.

    Positions count code points from 0, ends exclusive. A text without spans,
    an empty one and a null one give one row with null ``kind``, so that every
    input row is present. ``row`` tells rows that share an id apart. Doubtful
    parts that overlap a certain one are left out.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text.alias("text"))
    parts = F.concat(*[F.coalesce(_parts(F.col("text"), kind), F.array()) for kind in KINDS])
    parts = texts.select("row", "id", F.explode_outer(parts).alias("part")).select("row", "id", "part.*") \
        .repartition("row")
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    parts = parts.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far)) \
        .withColumn("start", F.col("end") - F.col("size"))
    # Of a text in which no part holds, the first one stays as the row without a span.
    whole, first = Window.partitionBy("row"), Window.partitionBy("row").orderBy("kind", "at")
    parts = parts.withColumn("holds", F.coalesce("valid", F.lit(False))) \
        .withColumn("only", (F.row_number().over(first) == 1) & ~F.bool_or("holds").over(whole)).where("holds or only") \
        .withColumns({c: F.when(F.col("holds"), F.col(c)) for c in ("kind", "start", "end", "value")})

    def role(name: str) -> Column:
        return F.col("kind").isin([i for i, k in enumerate(KINDS) if KINDS[k][2] == name])

    certain = F.col("kind") < len(CERTAIN)
    near = Window.partitionBy("row").orderBy("start").rangeBetween(-reach, reach)
    before = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    # From the end of the text on, so that the frame grows row by row.
    after = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    has = {name: F.coalesce(F.max(role(name)).over(near), F.lit(False))
           for name in ("identifier", "secret", "endpoint")}
    covered = F.coalesce(F.max(F.when(certain, F.col("end"))).over(before) > F.col("start"), F.lit(False)) \
        | F.coalesce(F.min(F.when(certain, F.col("start"))).over(after) < F.col("end"), F.lit(False))
    company = F.when(role("secret"), F.col("has_identifier")) \
        .when(role("identifier"), F.col("has_secret")) \
        .otherwise(F.col("has_secret") & F.col("has_identifier"))
    parts = parts.select("*", covered.alias("covered"), *[c.alias(f"has_{n}") for n, c in has.items()])
    kept = F.when(certain | (company & ~F.col("covered")), F.col("kind"))
    # The row of a text whose parts are all left out stays, with nothing in it.
    names = F.array(*[F.lit(k) for k in KINDS])
    return parts.withColumn("rank", kept).select(
        "row", F.col("id").alias(id_col), F.get(names, F.col("rank")).alias("kind"),
        *[F.when(F.col("rank").isNotNull(), F.col(c)).alias(c) for c in ("start", "end", "value")], "rank")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each certain format, all spans, and a digest of the certain ones."""
    spans = find_secrets(read_table(spark, data_dir, "documents"))
    listed = F.sort_array(F.collect_list(F.when(F.col("kind").isNotNull(), F.struct("start", "rank", "end", "kind"))))
    per_doc = spans.groupBy("row", "doc_id").agg(listed.alias("all"))

    def text(parts: Column) -> Column:
        return F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"])), ",")

    certain = F.filter("all", lambda p: p["rank"] < len(CERTAIN))

    def count(kind: str) -> Column:
        return F.size(F.filter("all", lambda p: p["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return per_doc.select("doc_id", *map(count, CERTAIN), F.sha2(text(certain).cast("binary"), 256).alias("base_sha256"),
                          text(F.col("all")).alias("spans"))
