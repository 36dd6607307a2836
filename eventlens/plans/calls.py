"""Call records per base station: routing, counts, change logs, intervals, lookups.

``station_calls`` holds one row per call attempt: station ``sid``, caller
``call_out``, callee ``call_in``, outcome ``call_type``, start ``call_time`` in
epoch milliseconds and ``duration`` in seconds. ``seq`` is the arrival order.
Re-sent records are rows like any other and count again. Only ``call_type``
equal to ``success`` exactly is a successful call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.lookup import broadcast_if_small, enrich, one_name_per_key
from eventlens.operators.routing import route
from eventlens.operators.scan import keyed_previous, keyed_scan
from eventlens.session import written
from eventlens.sources.files import register_csv_table
from eventlens.sources.ingest import Parsed, parse_call_lines
from eventlens.sources.tables import read_table

SUCCESS = "success"
OUTCOMES = ("success", "fail", "busy", "barring")
BLOCK_ROWS = 100
SLIDING_ROWS = 100
SLIDING_EVERY = 10
# Accuracy parameter of the quantile sketch: rank error at most 1/QUANTILE_ACCURACY of n.
QUANTILE_ACCURACY = 2_000


def calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_calls")


def successful(df: DataFrame) -> DataFrame:
    return df.where(F.col("call_type") == SUCCESS)


def calls_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projection of every record: station, renamed type column, time and caller."""
    return calls(spark, data_dir).select(
        "seq", "sid", F.col("call_type").alias("type"), "call_time", "call_out")


def call_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its route: ``main`` for successful calls, ``side`` for the rest."""
    return written(route(calls(spark, data_dir), F.col("call_type") == SUCCESS), "call-routes", "route")


def call_count_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of records per station, all outcomes, re-sent rows included."""
    return calls(spark, data_dir).groupBy("sid").agg(F.count(F.lit(1)).alias("call_count"))


def seconds_by_station_sql(spark: SparkSession, calls_df: DataFrame,
                           view: str = "station_calls") -> DataFrame:
    """Register the calls as table ``view`` and sum successful call seconds per station in SQL."""
    calls_df.createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT sid, SUM(duration) AS total_duration
        FROM {view} WHERE call_type = '{SUCCESS}'
        GROUP BY sid""")


def call_seconds_by_station_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return seconds_by_station_sql(spark, calls(spark, data_dir))


def count_changelog(df: DataFrame) -> DataFrame:
    """Add and retract rows of the running per-station count, in arrival order.

    Each row moves its station's count from c to c + 1: a retract row for c
    (unless c is 0) and an add row for c + 1, both carrying the row's ``seq``.
    """
    numbered = keyed_scan(df.select("seq", "sid"), ["sid"], ["seq"],
                          [("n", "count", F.lit(1))])
    changes = F.when(F.col("n") > 1, F.array(
        F.struct((F.col("n") - 1).alias("call_count"), F.lit(False).alias("is_add")),
        F.struct(F.col("n").alias("call_count"), F.lit(True).alias("is_add")))) \
        .otherwise(F.array(F.struct(F.col("n").alias("call_count"), F.lit(True).alias("is_add"))))
    return numbered.select("seq", "sid", F.explode(changes).alias("c")) \
        .select("seq", "sid", "c.call_count", "c.is_add")


def call_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_changelog(calls(spark, data_dir))


def count_blocks(df: DataFrame, rows: int = BLOCK_ROWS) -> DataFrame:
    """Total seconds per station of each complete block of ``rows`` records in arrival order."""
    numbered = keyed_scan(df.select("seq", "sid", "duration"), ["sid"], ["seq"],
                          [("n", "count", F.lit(1))])
    blocks = numbered.withColumn("block", F.expr(f"(n - 1) div {rows} + 1"))
    return blocks.groupBy("sid", "block").agg(
        F.count(F.lit(1)).alias("__rows"), F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"), F.sum("duration").alias("total_duration")) \
        .where(F.col("__rows") == rows).drop("__rows")


def call_count_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_blocks(calls(spark, data_dir))


def count_sliding(df: DataFrame, rows: int = SLIDING_ROWS, every: int = SLIDING_EVERY) -> DataFrame:
    """Every ``every`` records of a station, the seconds of its last ``rows`` records.

    Running count and running seconds come from one hot-key-safe scan; the
    total over rows n - rows + 1 .. n is the difference of two running sums,
    looked up by an equi-join on (station, position), whose keys are unique.
    """
    if rows % every:
        raise ValueError("the window length must be a multiple of the emit interval")
    scanned = keyed_scan(df.select("seq", "sid", "duration"), ["sid"], ["seq"],
                         [("row_number", "count", F.lit(1)), ("__cum", "sum", F.col("duration"))])
    marks = scanned.where(F.pmod("row_number", F.lit(every)) == 0)
    before = marks.select("sid", (F.col("row_number") + rows).alias("row_number"),
                          F.col("__cum").alias("__before"))
    return marks.join(before, ["sid", "row_number"], "left").select(
        "sid", "row_number", "seq",
        F.least(F.col("row_number"), F.lit(rows)).cast("bigint").alias("rows_in_window"),
        (F.col("__cum") - F.coalesce(F.col("__before"), F.lit(0))).alias("total_duration"))


def call_count_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_sliding(calls(spark, data_dir))


def interval_since_first(df: DataFrame) -> DataFrame:
    """Milliseconds from each callee's first record (in arrival order) to each later one.

    The first record's time is a per-callee aggregate joined back; adaptive
    execution splits the partitions of very busy callees.
    """
    first = df.groupBy("call_in").agg(F.min("seq").alias("__first_seq"),
                                      F.min_by("call_time", "seq").alias("__first_time"))
    return df.join(first, "call_in").where(F.col("seq") != F.col("__first_seq")).select(
        "seq", "call_in", (F.col("call_time") - F.col("__first_time")).alias("interval_ms"))


def call_interval_since_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return interval_since_first(calls(spark, data_dir).select("seq", "call_in", "call_time"))


def interval_since_previous(df: DataFrame) -> DataFrame:
    """Milliseconds between each record and the same callee's previous one in arrival order."""
    prev = keyed_previous(df, ["call_in"], ["seq"], {"__prev": F.col("call_time")})
    return prev.where(F.col("__prev").isNotNull()).select(
        "seq", "call_in", (F.col("call_time") - F.col("__prev")).alias("interval_ms"))


def call_interval_since_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    return interval_since_previous(calls(spark, data_dir).select("seq", "call_in", "call_time"))


def spans(df: DataFrame) -> DataFrame:
    """Both parties of successful calls with start and end as ``yyyy-MM-dd HH:mm:ss`` (UTC)."""
    fmt = "yyyy-MM-dd HH:mm:ss"
    return successful(df).select(
        "seq", "call_out", "call_in",
        F.date_format(F.timestamp_millis("call_time"), fmt).alias("start_time"),
        F.date_format(F.timestamp_millis(F.col("call_time") + F.col("duration") * 1000), fmt)
        .alias("end_time"))


def call_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return spans(calls(spark, data_dir))


def directory_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per phone number (smallest in byte order; null only if all are null)."""
    return one_name_per_key(read_table(spark, data_dir, "phone_directory"), "phone_number", "name")


def lookup_enrich(successful_calls: DataFrame, names: DataFrame) -> DataFrame:
    """Caller and callee numbers replaced by directory names where the number is listed."""
    dim = broadcast_if_small(names)
    out = enrich(successful_calls, dim, "phone_number", "name",
                 {"call_out": "out_matched", "call_in": "in_matched"})
    return out.select("seq", "sid", "call_out", "call_in", "call_type", "call_time", "duration",
                      "out_matched", "in_matched")


def call_lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_enrich(successful(calls(spark, data_dir)), directory_names(spark, data_dir))


def lookup_misses(successful_calls: DataFrame, directory: DataFrame) -> DataFrame:
    """Numbers of successful calls missing from the directory, with caller and callee counts.

    Occurrences are counted per number first (map-side partial aggregation),
    so only distinct numbers meet the directory in the anti-join.
    """
    sides = successful_calls.select(F.explode(F.array(
        F.struct(F.col("call_out").alias("phone_number"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("call_in").alias("phone_number"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )).alias("s")).select("s.*")
    counts = sides.groupBy("phone_number").agg(F.sum("o").cast("bigint").alias("as_caller"),
                                               F.sum("i").cast("bigint").alias("as_callee"))
    known = broadcast_if_small(directory.select("phone_number").distinct())
    return counts.join(known, "phone_number", "left_anti")


def call_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_misses(successful(calls(spark, data_dir)),
                         read_table(spark, data_dir, "phone_directory"))


def daily_summary(df: DataFrame) -> DataFrame:
    """Per station and UTC day: counts by outcome, successful seconds and longest call."""
    ok = F.col("call_type") == SUCCESS
    outcome_counts = [F.count(F.when(F.col("call_type") == o, 1)).alias(o) for o in OUTCOMES]
    return df.groupBy("sid", F.to_date(F.timestamp_millis("call_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), *outcome_counts,
        F.coalesce(F.sum(F.when(ok, F.col("duration"))), F.lit(0)).alias("success_seconds"),
        F.max(F.when(ok, F.col("duration"))).alias("longest_call"))


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_summary(calls(spark, data_dir))


def duration_quantiles(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of successful call seconds per station.

    A mergeable quantile sketch per station is built map-side and merged, so a
    station with very many calls costs bounded memory; each answer is a value
    from the data whose rank is within n / accuracy of the exact one.
    """
    q = F.percentile_approx("duration", F.array(F.lit(0.5), F.lit(0.95)), accuracy)
    return successful(df).groupBy("sid").agg(F.count(F.lit(1)).alias("calls"), q.alias("__q")) \
        .select("sid", "calls", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"))


def call_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_quantiles(calls(spark, data_dir))


# Equivalent SQL (DuckDB) for the same results, over views named after the tables.
CALLS_SELECT_SQL = """
SELECT seq, sid, call_type AS type, call_time, call_out FROM station_calls
"""

CALL_SIDE_OUTPUT_SQL = """
SELECT seq, sid, call_out, call_in, call_type, call_time, duration,
       CASE WHEN call_type = 'success' THEN 'main' ELSE 'side' END AS route
FROM station_calls
"""

CALL_COUNT_BY_STATION_SQL = """
SELECT sid, count(*) AS call_count FROM station_calls GROUP BY sid
"""

CALL_SECONDS_BY_STATION_SQL = """
SELECT sid, CAST(sum(duration) AS BIGINT) AS total_duration
FROM station_calls WHERE call_type = 'success' GROUP BY sid
"""

CALL_COUNT_CHANGELOG_SQL = """
WITH r AS (SELECT seq, sid, row_number() OVER (PARTITION BY sid ORDER BY seq) AS n FROM station_calls)
SELECT seq, sid, n AS call_count, true AS is_add FROM r
UNION ALL
SELECT seq, sid, n - 1 AS call_count, false AS is_add FROM r WHERE n > 1
"""

CALL_COUNT_BLOCKS_SQL = """
WITH r AS (SELECT seq, sid, duration,
                  (row_number() OVER (PARTITION BY sid ORDER BY seq) - 1) // 100 + 1 AS block
           FROM station_calls)
SELECT sid, block, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(sum(duration) AS BIGINT) AS total_duration
FROM r GROUP BY sid, block HAVING count(*) = 100
"""

CALL_COUNT_SLIDING_SQL = """
WITH r AS (
  SELECT sid, seq,
         row_number() OVER (PARTITION BY sid ORDER BY seq) AS n,
         count(*) OVER (PARTITION BY sid ORDER BY seq ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS c,
         sum(duration) OVER (PARTITION BY sid ORDER BY seq
                             ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS s
  FROM station_calls)
SELECT sid, n AS row_number, seq, c AS rows_in_window, CAST(s AS BIGINT) AS total_duration
FROM r WHERE n % 10 = 0
"""

CALL_INTERVAL_SINCE_FIRST_SQL = """
WITH r AS (SELECT seq, call_in, call_time,
                  first_value(call_time) OVER (PARTITION BY call_in ORDER BY seq) AS t0,
                  row_number() OVER (PARTITION BY call_in ORDER BY seq) AS n
           FROM station_calls)
SELECT seq, call_in, call_time - t0 AS interval_ms FROM r WHERE n > 1
"""

CALL_INTERVAL_SINCE_PREVIOUS_SQL = """
WITH r AS (SELECT seq, call_in, call_time,
                  lag(call_time) OVER (PARTITION BY call_in ORDER BY seq) AS prev
           FROM station_calls)
SELECT seq, call_in, call_time - prev AS interval_ms FROM r WHERE prev IS NOT NULL
"""

CALL_SPANS_SQL = """
SELECT seq, call_out, call_in,
       strftime(make_timestamp(call_time * 1000), '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(make_timestamp((call_time + duration * 1000) * 1000), '%Y-%m-%d %H:%M:%S') AS end_time
FROM station_calls WHERE call_type = 'success'
"""

CALL_LOOKUP_ENRICH_SQL = """
WITH d AS (SELECT phone_number, min(name) AS name FROM phone_directory GROUP BY phone_number)
SELECT c.seq, c.sid,
       CASE WHEN o.phone_number IS NOT NULL THEN o.name ELSE c.call_out END AS call_out,
       CASE WHEN i.phone_number IS NOT NULL THEN i.name ELSE c.call_in END AS call_in,
       c.call_type, c.call_time, c.duration,
       o.phone_number IS NOT NULL AS out_matched, i.phone_number IS NOT NULL AS in_matched
FROM station_calls c
LEFT JOIN d o ON c.call_out = o.phone_number
LEFT JOIN d i ON c.call_in = i.phone_number
WHERE c.call_type = 'success'
"""

CALL_LOOKUP_MISSES_SQL = """
WITH s AS (SELECT call_out AS phone_number, 1 AS o, 0 AS i FROM station_calls
           WHERE call_type = 'success'
           UNION ALL
           SELECT call_in, 0, 1 FROM station_calls WHERE call_type = 'success')
SELECT phone_number, CAST(sum(o) AS BIGINT) AS as_caller, CAST(sum(i) AS BIGINT) AS as_callee
FROM s WHERE phone_number NOT IN (SELECT phone_number FROM phone_directory)
GROUP BY phone_number
"""

STATION_DAILY_SUMMARY_SQL = """
SELECT sid, CAST(make_timestamp(call_time * 1000) AS DATE) AS day, count(*) AS calls,
       count(*) FILTER (WHERE call_type = 'success') AS success,
       count(*) FILTER (WHERE call_type = 'fail') AS fail,
       count(*) FILTER (WHERE call_type = 'busy') AS busy,
       count(*) FILTER (WHERE call_type = 'barring') AS barring,
       CAST(coalesce(sum(duration) FILTER (WHERE call_type = 'success'), 0) AS BIGINT)
         AS success_seconds,
       max(duration) FILTER (WHERE call_type = 'success') AS longest_call
FROM station_calls GROUP BY ALL
"""


def calls_from_lines(spark: SparkSession, path: str) -> Parsed:
    """Call records parsed from ``seq, line`` rows stored at ``path`` (declared schema).

    Returns ``Parsed(rows, rejects)``: typed records of the comma-separated
    lines that parse, and ``seq`` with the raw line of those that do not.
    """
    lines = spark.read.schema("seq bigint, line string").parquet(path)
    return parse_call_lines(lines)


def station_csv_table(spark: SparkSession, path: str, name: str = "station_log") -> DataFrame:
    """Register header-less call-record CSV files as table ``name`` (columns f1..f6) and scan it."""
    return register_csv_table(spark, path, name, STATION_CSV_SCHEMA)


# Declared columns of the header-less call-record CSV table.
STATION_CSV_SCHEMA = "f1 string, f2 string, f3 string, f4 string, f5 bigint, f6 bigint"
