"""Streaming forms with native watermarks and keyed state agree with the batch jobs."""

import pandas as pd
from pyspark.sql import functions as F

from eventlens.operators.udfs import map_with_resource, process_windows, vectorized
from eventlens.plans import calls as calls_plan
from eventlens.plans import items
from eventlens.sources.tables import SCHEMAS, read_table
from eventlens.streaming.leaderboards import top_per_window
from eventlens.streaming.state import interval_since_first_stream
from tests.test_streams import deliver


def run_to_memory(stream, name):
    q = stream.writeStream.format("memory").queryName(name).outputMode("append") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def test_streaming_leaderboard_equals_batch_when_one_batch(spark, small_dir, tmp_path):
    log = read_table(spark, small_dir, "behavior_log")
    inbox = str(tmp_path / "inbox")
    log.coalesce(1).write.parquet(inbox)
    # A far-future page view (made up for the test) closes every real window.
    closer = spark.createDataFrame([(10 ** 12, 1, 1, 1, "pv", 1_900_000_000)],
                                   SCHEMAS["behavior_log"])
    closer.coalesce(1).write.mode("append").parquet(inbox)
    stream = spark.readStream.schema(SCHEMAS["behavior_log"]).option("maxFilesPerTrigger", 1) \
        .parquet(inbox).where(items.is_page_view())
    top = top_per_window(stream, "item_id", F.timestamp_seconds("event_time"), "60 minutes",
                         "5 minutes", "0 seconds", 3)
    run_to_memory(top, "hot_items_stream_test")
    got = spark.table("hot_items_stream_test").select("window_end", "item_id", "views",
                                                      F.col("rank").cast("int"))
    expected = items.hot_items_batch(spark, small_dir)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_interval_since_first_stream_equals_batch(spark, small_dir, tmp_path):
    c = read_table(spark, small_dir, "station_calls")
    inbox = str(tmp_path / "inbox")
    deliver(spark, c, inbox, 3, 0, 3, str(tmp_path))
    stream = spark.readStream.schema(SCHEMAS["station_calls"]).option("maxFilesPerTrigger", 1) \
        .parquet(inbox)
    run_to_memory(interval_since_first_stream(stream), "interval_stream_test")
    got = spark.table("interval_stream_test")
    expected = calls_plan.interval_since_first(c.select("seq", "call_in", "call_time"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_user_function_surfaces(spark, small_dir):
    c = read_table(spark, small_dir, "station_calls")
    minutes = vectorized(lambda s: s // 60, "long")
    assert c.select(minutes("duration").alias("m")).where("m < 0").count() == 0

    class Prefixer:
        """A resource opened once per task (made up for the test)."""

        def __enter__(self):
            return "station:"

        def __exit__(self, *exc):
            return False

    def tag(prefix, batch):
        return pd.DataFrame({"seq": batch["seq"], "tag": prefix + batch["sid"]})

    tagged = map_with_resource(c, Prefixer, tag, "seq long, tag string")
    assert tagged.where(~F.col("tag").startswith("station:station_")).count() == 0

    def digest(rows):
        return pd.DataFrame({"sid": [rows["sid"].iloc[0]],
                             "window_start": [rows["window_start"].iloc[0]],
                             "call_count": [len(rows)],
                             "seqs": [sorted(rows["seq"].tolist())]})

    got = process_windows(c, ["sid"], F.col("call_time") * 1000, 5_000_000, digest,
                          "sid string, window_start timestamp, call_count long, seqs array<long>")
    from eventlens.plans.call_windows import window_digest
    expected = window_digest(c).select("sid", "window_start", "call_count", "seqs")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_fail_pairs_stream_equals_batch(spark, small_dir, tmp_path):
    from eventlens.plans import logins
    from eventlens.streaming.state import fail_pairs_stream
    events = read_table(spark, small_dir, "login_events")
    inbox = str(tmp_path / "inbox")
    deliver(spark, events, inbox, 4, 0, 4, str(tmp_path))
    stream = spark.readStream.schema(SCHEMAS["login_events"]).option("maxFilesPerTrigger", 1) \
        .parquet(inbox)
    run_to_memory(fail_pairs_stream(stream), "fail_pairs_stream_test")
    got = spark.table("fail_pairs_stream_test")
    expected = logins.fail_pairs(events)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_user_aggregate_and_table_function(spark, small_dir):
    from eventlens.operators.udfs import aggregate, table_function
    from eventlens.plans import words
    c = read_table(spark, small_dir, "station_calls")
    longest = aggregate(lambda s: int(s.max()), "long")
    got = c.groupBy("sid").agg(longest("duration").alias("m"))
    expected = c.groupBy("sid").agg(F.max("duration").alias("m"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0

    class TrimmedWords:
        def eval(self, line):
            text = line.strip("".join(chr(i) for i in range(0x21)))
            parts = text.split(" ")
            while len(parts) > 1 and parts[-1] == "":
                parts.pop()
            for p in parts:
                yield p, 1

    table_function(TrimmedWords, "word string, one int", spark, "trimmed_words")
    read_table(spark, small_dir, "text_lines").createOrReplaceTempView("lines_for_udtf")
    got = spark.sql("SELECT w.word, SUM(w.one) AS count FROM lines_for_udtf, "
                    "LATERAL trimmed_words(line) w GROUP BY w.word")
    expected = words.word_count_trimmed(spark, small_dir)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_text_reader_and_keyed_records(spark, small_dir, tmp_path):
    from eventlens.sinks.topic import as_records
    from eventlens.sources.files import read_lines
    from eventlens.plans import words
    path = str(tmp_path / "text")
    lines = read_table(spark, small_dir, "text_lines").select(F.col("line").alias("value"))
    lines.write.text(path)
    assert read_lines(spark, path).exceptAll(lines).count() == 0
    assert read_lines(spark, path, stream=True).isStreaming
    recs = as_records(words.word_count_to_topic(spark, small_dir), "value", "key")
    decoded = {bytes(r["key"]).decode("utf-8"): bytes(r["value"]).decode("utf-8")
               for r in recs.collect()}
    expected = {r["key"]: r["value"] for r in words.word_count_to_topic(spark, small_dir).collect()}
    assert decoded == expected
