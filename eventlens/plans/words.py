"""Word counts over text lines: batch, running, windowed, sessions and published forms.

``text_lines`` holds one line of free text per row with its arrival time
``received_at``. Tokenizers are those of ``eventlens.functions.text``; each job
names the mode it uses. Hot words are common, so running counts use the
hot-key-safe scan and plain counts rely on map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import MODES, tokens
from eventlens.functions.time import US_PER_S, timestamp_to_us, us_to_timestamp
from eventlens.operators.scan import keyed_previous, keyed_scan, split_large_keys
from eventlens.operators.windows import window_agg
from eventlens.session import scratch_path, written
from eventlens.sinks.topic import as_records, write_topic
from eventlens.sources.tables import read_table
from eventlens.streaming.runs import upserted

ARRIVAL_WINDOW_US, ARRIVAL_SLIDE_US = 5 * US_PER_S, 2 * US_PER_S
SESSION_GAP_US = 30 * US_PER_S
HASH_NAME = "t_wc"


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def token_rows(df: DataFrame, mode: str, keep: tuple[str, ...] = ("seq",),
               token: str = "token") -> DataFrame:
    """One row per token of ``line`` under ``mode``: ``keep`` columns, position, token."""
    return df.select(*keep, F.posexplode(tokens("line", mode)).alias("position", token))


def tokenize_all(df: DataFrame) -> DataFrame:
    """Every line tokenized in each of the six modes, with 0-based token positions.

    One scan: each line's six token arrays are tagged with mode and position
    and concatenated, then exploded once.
    """
    def tag(mode: str):
        return lambda t, i: F.struct(F.lit(mode).alias("mode"), i.alias("position"),
                                     t.alias("token"))

    tagged = [F.transform(tokens("line", m), tag(m)) for m in MODES]
    return df.select("seq", F.explode(F.concat(*tagged)).alias("t")) \
        .select("seq", "t.mode", "t.position", "t.token")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize_all(lines(spark, data_dir))


def count_tokens(df: DataFrame, mode: str) -> DataFrame:
    """Occurrences per distinct token of ``mode`` over all lines: word, count."""
    return token_rows(df, mode, token="word").groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens split on single spaces, the empty token included, counted exactly."""
    return count_tokens(lines(spark, data_dir), "space")


def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-insensitive count of words made of ASCII letters, digits and '_', written as CSV files."""
    path = scratch_path(spark, "word-counts")
    counts = count_tokens(lines(spark, data_dir), "word")
    write_counts_csv(counts, path)
    return spark.read.schema(counts.schema).option("header", True).csv(path)


def write_counts_csv(counts: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``word, count`` rows as CSV files with a header line."""
    counts.write.mode(mode).option("header", True).csv(path)


def trimmed_count_sql(spark: SparkSession, df: DataFrame, view: str = "text_lines") -> DataFrame:
    """Word count through a table function in SQL: each trimmed line yields (word, 1) rows."""
    df.createOrReplaceTempView(view)
    trimmed = r"regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+\\z', '')"
    split = (f"CASE WHEN {trimmed} = '' THEN array('') "
             f"ELSE split(regexp_replace({trimmed}, ' +\\\\z', ''), ' ', -1) END")
    return spark.sql(f"""
        SELECT word, SUM(one) AS count
        FROM {view} LATERAL VIEW explode({split}) w AS word
        LATERAL VIEW explode(array(1L)) o AS one
        GROUP BY word""")


def word_count_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return trimmed_count_sql(spark, lines(spark, data_dir))


def running_counts(df: DataFrame, mode: str, token: str) -> DataFrame:
    """Each token with the running count of that exact token in (seq, position) order."""
    toks = token_rows(df, mode, token=token)
    scanned = keyed_scan(toks, [token], ["seq", "position"], [("running_count", "count", F.lit(1))])
    return scanned.select("seq", "position", token, "running_count")


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every white-space separated word with its updated total as it arrives."""
    return running_counts(lines(spark, data_dir), "whitespace", "word")


def running_token_count_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comma-separated token (spaces and case kept) with its running count."""
    return running_counts(lines(spark, data_dir), "comma", "token")


def arrival_window_counts(df: DataFrame) -> DataFrame:
    """Word counts over the last 5 s of arrival time, every 2 s (pane-based)."""
    toks = token_rows(df, "word", keep=("received_at",), token="word")
    return window_agg(toks, ["word"], timestamp_to_us("received_at"), ARRIVAL_WINDOW_US,
                      ARRIVAL_SLIDE_US, [("count", "count", F.lit(1))])


def word_count_arrival_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_window_counts(lines(spark, data_dir)).select(
        "word", "window_start", "window_end", "count")


def sessions(df: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Per word, sessions of arrival time split where two occurrences are over ``gap_us`` apart.

    Gaps-and-islands on two scans: the previous occurrence of the word flags session
    starts, a running sum of the flags numbers the sessions, and an aggregation per
    (word, session) closes them. Occurrences move to their word once, and both scans find
    them there in order; only those of very common words are scanned in time ranges, so
    that no such word fills one task.
    """
    times = token_rows(df, "word", keep=("seq", "received_at"), token="word") \
        .withColumn("__t", timestamp_to_us("received_at")).drop("received_at")
    usual, common = split_large_keys(times, ["word"])
    # Occurrences without a time are scanned apart from their word's others.
    found = _sessions(usual.withColumn("__timed", F.col("__t").isNotNull()), ["word", "__timed"], gap_us, whole_keys=True)
    return found if common is None else found.unionByName(_sessions(common, ["word"], gap_us, whole_keys=False))


def _sessions(times: DataFrame, keys: list[str], gap_us: int, whole_keys: bool) -> DataFrame:
    order = ["__t", "seq", "position"]
    prev = keyed_previous(times, keys, order, {"__prev": F.col("__t")}, whole_keys=whole_keys)
    starts = prev.withColumn("__new", F.when(F.col("__prev").isNull() |
                                             (F.col("__t") - F.col("__prev") > gap_us), 1)
                             .otherwise(0))
    numbered = keyed_scan(starts, keys, order, [("__session", "sum", F.col("__new"))], whole_keys=whole_keys)
    grouped = numbered.groupBy("word", "__session").agg(
        F.min("__t").alias("__s"), F.max("__t").alias("__e"), F.count(F.lit(1)).alias("count"))
    return grouped.select("word", us_to_timestamp("__s").alias("session_start"),
                          us_to_timestamp(F.col("__e") + gap_us).alias("session_end"), "count")


def word_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions(lines(spark, data_dir))


def word_count_hash_upsert(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Upsert each space token's total into the table at ``store``; returns the table's rows.

    ``sinks.keyvalue`` writes the same counts to a key-value server.
    """
    counts = count_tokens(lines(spark, data_dir), "space")
    return upserted(counts, store or scratch_path(spark, "word-hash"), ["word"])


def words_to_topic(spark: SparkSession, data_dir: str, brokers: str | None = None, topic: str = "words") -> DataFrame:
    """Write one record per space token, its value in UTF-8, and return the records as written.

    With ``brokers`` (their addresses) the records are also published to ``topic``.
    """
    tokens_out = token_rows(lines(spark, data_dir), "space", token="value")
    records = written(tokens_out.withColumn("value", F.encode("value", "UTF-8")), "word-records")
    if brokers:
        write_topic(records.select("value"), brokers, topic)
    return records.withColumn("value", F.decode("value", "UTF-8"))


def word_count_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one record per word with its total as text, and return the records as read back.

    A key's latest record holds its total, so records that arrive twice do no harm.
    """
    counts = count_tokens(lines(spark, data_dir), "space")
    records = written(as_records(counts, "count", "word"), "word-count-records")
    return records.select(*[F.decode(c, "UTF-8").alias(c) for c in ("key", "value")])


# Equivalent SQL (DuckDB) for the same results, over views named after the tables.
# JVM-style split: trailing separators dropped, "" gives [''], separators only give [].
def _jvm_split_sql(text: str, sep_regex: str, sep: str) -> str:
    stripped = f"regexp_replace({text}, '({sep_regex})+$', '')"
    return (f"CASE WHEN {text} = '' THEN [''] WHEN {stripped} = '' THEN [] "
            f"ELSE string_split({stripped}, '{sep}') END")


_TRIMMED = r"regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_MODE_SQL = {
    "space": _jvm_split_sql("line", " ", " "),
    "space_nonempty": f"list_filter({_jvm_split_sql('line', ' ', ' ')}, lambda x: x <> '')",
    "trimmed_space": _jvm_split_sql(_TRIMMED, " ", " "),
    "whitespace": r"list_filter(regexp_split_to_array(line, '[ \t\n\x0B\f\r]'), lambda x: x <> '')",
    "comma": _jvm_split_sql("line", ",", ","),
    "word": "list_filter(regexp_split_to_array(lower(line), '[^a-z0-9_]+'), lambda x: x <> '')",
}


def _tokens_sql(mode: str, cols: str = "seq") -> str:
    return (f"SELECT {cols}, unnest(f) AS token, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) "
            f"AS position FROM (SELECT *, {_MODE_SQL[mode]} AS f FROM text_lines)")


TOKENIZE_LINES_SQL = " UNION ALL ".join(
    f"SELECT seq, '{m}' AS mode, position, token FROM ({_tokens_sql(m)})" for m in MODES)

WORD_COUNT_SQL = f"SELECT token AS word, count(*) AS count FROM ({_tokens_sql('space')}) GROUP BY 1"
WORD_COUNT_NORMALIZED_SQL = (f"SELECT token AS word, count(*) AS count FROM ({_tokens_sql('word')}) "
                             "GROUP BY 1")
WORD_COUNT_TRIMMED_SQL = (f"SELECT token AS word, count(*) AS count "
                          f"FROM ({_tokens_sql('trimmed_space')}) GROUP BY 1")
WORD_COUNT_HASH_UPSERT_SQL = WORD_COUNT_SQL
WORD_COUNT_TO_TOPIC_SQL = (f"SELECT token AS key, CAST(count(*) AS VARCHAR) AS value "
                           f"FROM ({_tokens_sql('space')}) GROUP BY 1")
WORDS_TO_TOPIC_SQL = f"SELECT seq, position, token AS value FROM ({_tokens_sql('space')})"

RUNNING_WORD_COUNT_SQL = f"""
SELECT seq, position, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY seq, position ROWS UNBOUNDED PRECEDING)
         AS running_count
FROM ({_tokens_sql('whitespace')})
"""

RUNNING_TOKEN_COUNT_COMMA_SQL = f"""
SELECT seq, position, token,
       count(*) OVER (PARTITION BY token ORDER BY seq, position ROWS UNBOUNDED PRECEDING)
         AS running_count
FROM ({_tokens_sql('comma')})
"""

# A time t (microseconds) lies in the 5 s windows starting at (t // 2 s - i) * 2 s, i = 0..2.
WORD_COUNT_ARRIVAL_WINDOW_SQL = f"""
WITH t AS (SELECT token AS word, epoch_us(received_at) AS us
           FROM ({_tokens_sql('word', 'seq, received_at')})),
w AS (SELECT word, us, (us // 2000000 - i) * 2000000 AS ws FROM t, range(3) r(i))
SELECT word, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       count(*) AS count
FROM w WHERE ws + 5000000 > us GROUP BY word, ws
"""

WORD_SESSION_COUNTS_SQL = f"""
WITH t AS (SELECT token AS word, seq, position, epoch_us(received_at) AS us
           FROM ({_tokens_sql('word', 'seq, received_at')})),
g AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY word ORDER BY us, seq, position)
                          <= 30000000 THEN 0 ELSE 1 END AS new FROM t),
s AS (SELECT *, sum(new) OVER (PARTITION BY word ORDER BY us, seq, position
                               ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT word, make_timestamp(min(us)) AS session_start,
       make_timestamp(max(us) + 30000000) AS session_end, count(*) AS count
FROM s GROUP BY word, sid
"""
