"""Sinks with in-memory stand-in clients, file sources, and topic decoding."""

import json
import os
import random
import re

from pyspark.sql import functions as F

from eventlens.functions.text import decode_utf8
from eventlens.plans import calls, items, topics, words
from eventlens.sinks.topic import as_records
from eventlens.sources.files import read_csv_with_rejects, register_csv_table
from eventlens.sources.tables import read_table
from tests.rows import collect


class FakeStore:
    """An in-memory stand-in for a key-value or search service, made up for the tests."""

    def __init__(self, path):
        self.path = path

    def hset(self, name, mapping):
        with open(self.path, "a", encoding="utf-8") as f:
            for k, v in mapping.items():
                f.write(json.dumps([name, k, v]) + "\n")

    def bulk(self, index, docs):
        with open(self.path, "a", encoding="utf-8") as f:
            for d in docs:
                f.write(f"{index}\t{d['sensor_id']}\t{d['timestamp']}\t{d['temperature']}\n")


def by_bytes(data) -> str:
    """UTF-8 text with U+FFFD for each single byte that is none."""
    return re.sub("[\udc80-\udcff]", "\ufffd", bytes(data).decode("utf-8", "surrogateescape"))


def test_every_byte_outside_a_character_is_replaced(spark):
    rng = random.Random(1)
    pieces = ["é".encode(), "中".encode(), "😀".encode(), b"a", b"\xe4\xbd", b"\xed\xa0\x80", b"\xff", b"\x80", b"\xf0\x9f", b"\xc0\xaf", b"\n", b"$1"]
    values = [b"", None, b"\xe4\xbd", ("中é " * 20_000).encode() + b"\xff"] + \
        [b"".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(values)), "i int, b binary").select("i", decode_utf8("b").alias("t")).collect()
    assert {r.i: r.t for r in rows} == {i: None if v is None else by_bytes(v) for i, v in enumerate(values)}


def test_topic_records_are_utf8(spark, small_dir):
    recs = as_records(words.words_to_topic(spark, small_dir), "value")
    tokens = words.words_to_topic(spark, small_dir).collect()
    decoded = [bytes(r["value"]).decode("utf-8") for r in recs.collect()]
    assert sorted(decoded) == sorted(t["value"] for t in tokens)


def test_topic_decoding_matches_python(spark, odd_dir):
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in
           topics.topic_key_values(spark, odd_dir).collect()}
    raw = read_table(spark, odd_dir, "topic_records").collect()
    for r in raw:
        key = by_bytes(r["key"]) if r["key"] is not None else "null"
        value = by_bytes(r["value"]) if r["value"] is not None else "null"
        assert got[(r["topic"], r["partition"], r["offset"])] == (key, value)
    values = {(r[0], r[1], r[2]): r[3] for r in topics.topic_values(spark, odd_dir).collect()}
    assert all(values[k] is None for k, r in
               ((( r["topic"], r["partition"], r["offset"]), r) for r in raw) if r["value"] is None)


def test_topic_word_count_matches_python(spark, odd_dir):
    import re
    counts = {}
    for r in read_table(spark, odd_dir, "topic_records").collect():
        if r["topic"] != "text-lines" or r["value"] is None:
            continue
        text = by_bytes(r["value"]).lower()
        for tok in re.split(r"[^a-z0-9_]+", text):
            if tok:
                counts[tok] = counts.get(tok, 0) + 1
    got = {r["word"]: r["count"] for r in topics.topic_word_count(spark, odd_dir).collect()}
    assert got == counts


def test_csv_table_and_csv_rejects(spark, tmp_path):
    path = str(tmp_path / "calls")
    rows = [("s1", "1", "2", "success", 10, 3), ("s2", "3", "4", "busy", 11, 0)]
    spark.createDataFrame(rows, calls.STATION_CSV_SCHEMA.replace("f5 bigint", "f5 long")) \
        .write.option("header", False).csv(path)
    table = calls.station_csv_table(spark, path, "station_log_test")
    assert sorted(collect(table)) == rows
    assert spark.sql("SELECT count(*) FROM station_log_test").first()[0] == 2
    lines = str(tmp_path / "behavior")
    text = ["1,10,20,5, pv ,100", "2,10,20,,pv,100", "3,10,x,5,pv,100", "4,10,20,5,pv",
            "5,10,20,5,PV,100,9", "6, 11 , 21 , 6 ,buy, 101"]
    spark.createDataFrame([(t,) for t in text], "value string").coalesce(1).write.text(lines)
    parsed = items.behavior_from_csv(spark, lines)
    assert collect(parsed.rows.select("seq", "item_id", "behavior"), "seq") == \
        [(1, 20, "pv"), (6, 21, "buy")]
    assert collect(parsed.rejects, "seq") == [(2, "10,20,,pv,100"), (3, "10,x,5,pv,100"),
                                              (4, "10,20,5,pv"), (5, "10,20,5,PV,100,9")]
    generic = read_csv_with_rejects(spark, lines, "seq", "a bigint, b bigint, c int, d string, "
                                                          "e bigint", ["a"])
    # An empty optional field parses as null; a malformed one rejects the line.
    assert [r[0] for r in collect(generic.rows, "seq")] == [1, 2, 6]
    assert register_csv_table is not None


def test_call_lines_round_trip(spark, small_dir, tmp_path):
    path = str(tmp_path / "lines")
    c = read_table(spark, small_dir, "station_calls")
    line = F.concat_ws(", ", "sid", "call_out", "call_in", "call_type",
                       F.col("call_time").cast("string"), F.col("duration").cast("string"))
    c.select("seq", line.alias("line")).write.parquet(path)
    parsed = calls.calls_from_lines(spark, path)
    assert parsed.rejects.count() == 0
    assert parsed.rows.exceptAll(c).count() == 0 and c.exceptAll(parsed.rows).count() == 0


def test_approximations_within_bounds(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    log = read_table(spark, data_dir, "behavior_log")
    approx = items.hot_items_approx_from(log)
    counts = items.view_counts(log).select("window_end", "item_id", "views")
    third = items.hot_items_from(log, False).groupBy("window_end").agg(F.min("views").alias("c3"))
    j = approx.join(counts, ["window_end", "item_id"], "left").join(third, "window_end")
    bad = j.where(F.col("views").isNull() |
                  (F.abs(F.col("views_estimate") - F.col("views")) > 0.01 * F.col("views")) |
                  (F.col("views") < 0.99 * F.col("c3")))
    assert bad.count() == 0
    assert approx.count() == items.hot_items_from(log, False).count()
    q = calls.duration_quantiles(read_table(spark, data_dir, "station_calls")).collect()
    ok = read_table(spark, data_dir, "station_calls").where("call_type = 'success'")
    by_sid = {}
    for r in ok.select("sid", "duration").collect():
        by_sid.setdefault(r[0], []).append(r[1])
    for r in q:
        values = sorted(by_sid[r["sid"]])
        n = len(values)
        assert r["calls"] == n
        for p, lo, hi in ((r["p50"], 0.49, 0.51), (r["p95"], 0.94, 0.96)):
            first = values.index(p) + 1
            last = n - values[::-1].index(p)
            # Position i covers the rank interval (i - 1, i].
            assert first - 1 <= hi * n and last >= lo * n


def test_outputs_are_written(spark, small_dir, tmp_path):
    from eventlens.operators.routing import write_routes
    from eventlens.plans import orders
    from eventlens.sources.ingest import parse_access_lines
    routed = calls.call_side_output(spark, small_dir)
    write_routes(routed, str(tmp_path / "routes"))
    back = spark.read.parquet(str(tmp_path / "routes"))
    assert back.where("route = 'main'").count() == routed.where("call_type = 'success'").count()
    assert back.count() == routed.count()
    timed = orders.timeout_routes(orders.order_events(spark, small_dir))
    write_routes(timed, str(tmp_path / "orders"))
    paid = spark.read.parquet(str(tmp_path / "orders" / "route=main"))
    assert paid.where("result <> 'order payed successfully'").count() == 0
    parsed = parse_access_lines(read_table(spark, small_dir, "access_log"))
    parsed.write(str(tmp_path / "access"))
    rows = spark.read.parquet(str(tmp_path / "access" / "rows")).count()
    rejects = spark.read.parquet(str(tmp_path / "access" / "rejects")).count()
    assert rows + rejects == read_table(spark, small_dir, "access_log").count() and rejects > 0
    counts = words.word_count_normalized(spark, small_dir)
    words.write_counts_csv(counts, str(tmp_path / "csv"))
    back = spark.read.option("header", True).schema("word string, count long") \
        .csv(str(tmp_path / "csv"))
    assert back.exceptAll(counts).count() == 0 and counts.exceptAll(back).count() == 0


def test_client_factories_need_their_packages():
    import pickle

    import pytest

    from eventlens.sinks.keyvalue import RedisHashClient
    from eventlens.sinks.search import ElasticsearchBulkClient
    import importlib.util
    # The service addresses are made up for the test; nothing connects to them.
    for factory in (RedisHashClient("kv.example", 6379), ElasticsearchBulkClient(["http://es:9200"])):
        assert pickle.loads(pickle.dumps(factory)).__class__ is factory.__class__
    if importlib.util.find_spec("redis") is None:
        with pytest.raises(ImportError):
            RedisHashClient("kv.example")()
    if importlib.util.find_spec("elasticsearch") is None:
        with pytest.raises(ImportError):
            ElasticsearchBulkClient(["http://es:9200"])()


def test_split_keeps_tokens_before_a_final_line_terminator(spark):
    from eventlens.functions.text import tokens
    from eventlens.plans.words import trimmed_count_sql
    lines = ["a \n", "a b \r", "a \u2028"]
    rows = spark.createDataFrame([(t,) for t in lines], "line string")
    assert [r[0] for r in rows.select(tokens("line", "space")).collect()] == [t.split(" ") for t in lines]
    commas = spark.createDataFrame([("x,\n",)], "line string")
    assert commas.select(tokens("line", "comma")).first()[0] == ["x", "\n"]
    counted = {r["word"]: r["count"] for r in trimmed_count_sql(spark, rows, "terminated_lines").collect()}
    assert counted == {"a": 3, "b": 1, "\u2028": 1}


def test_out_of_range_seconds_and_empty_last_fields(spark):
    from eventlens.sources.ingest import parse_access_lines, parse_sensor_lines
    sensor = spark.createDataFrame([(1, "s, 9223372036854775807, 20.5"), (2, "s, 10, 20.5")], "seq long, line string")
    parsed = parse_sensor_lines(sensor)
    assert [r.seq for r in parsed.rows.collect()] == [2] and [r.seq for r in parsed.rejects.collect()] == [1]
    access = spark.createDataFrame([(1, "1.2.3.4 - - 03/03/2025:00:00:00 +0000 GET ")], "seq long, line string")
    assert [r.url for r in parse_access_lines(access).rows.collect()] == [""]
