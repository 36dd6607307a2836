"""Streams stopped and restarted from their checkpoints give the batch results."""

import json
import os

import pytest
from pyspark.sql import functions as F

from eventlens.plans import items
from eventlens.plans.call_streams import call_hourly_files, station_log_lines
from eventlens.sources.tables import SCHEMAS, read_stream_parts, read_table
from eventlens.plans import urls
from eventlens.streaming import counts
from eventlens.streaming import leaderboard_state as boards
from eventlens.streaming.hourly_files import read_hourly_text, start_hourly_text


def deliver(spark, df, folder, parts, start, stop, tmp):
    """Write seq ranges ``start..stop-1`` of ``parts`` as files with rising modification times."""
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    width = (hi - lo) // parts + 1
    os.makedirs(folder, exist_ok=True)
    for p in range(start, stop):
        out = os.path.join(tmp, f"built-{p}")
        df.where((F.col("seq") >= lo + p * width) & (F.col("seq") < lo + (p + 1) * width)) \
            .coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        target = os.path.join(folder, f"d-{p:03d}.parquet")
        os.replace(os.path.join(out, part), target)
        os.utime(target, (1_000_000 + p, 1_000_000 + p))


def test_station_counts_survive_restart(spark, small_dir, tmp_path):
    calls = read_table(spark, small_dir, "station_calls")
    inbox, tmp = str(tmp_path / "inbox"), str(tmp_path)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    deliver(spark, calls, inbox, 4, 0, 2, tmp)
    counts.run_station_counts(read_stream_parts(spark, inbox, "station_calls"), out, ckpt)
    first = {r[0]: r[1] for r in counts.read_station_counts(spark, out).collect()}
    deliver(spark, calls, inbox, 4, 2, 4, tmp)
    counts.run_station_counts(read_stream_parts(spark, inbox, "station_calls"), out, ckpt)
    final = {r[0]: r[1] for r in counts.read_station_counts(spark, out).collect()}
    expected = {r[0]: r[1] for r in calls.groupBy("sid").count().collect()}
    assert final == expected and sum(first.values()) < sum(final.values())


def _board_after_restart(spark, board, table, raw, tmp_path):
    inbox, tmp = str(tmp_path / "inbox"), str(tmp_path)
    root, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    deliver(spark, raw, inbox, 5, 0, 2, tmp)
    boards.run_leaderboard(board, read_stream_parts(spark, inbox, table), root, ckpt)
    deliver(spark, raw, inbox, 5, 2, 5, tmp)
    boards.run_leaderboard(board, read_stream_parts(spark, inbox, table), root, ckpt)
    boards.finish(spark, board, root)
    return boards.read_ranked(spark, board, root)


def test_hot_items_stream_matches_batch_after_restart(spark, small_dir, tmp_path):
    log = read_table(spark, small_dir, "behavior_log")
    got = _board_after_restart(spark, boards.HOT_ITEMS, "behavior_log", log, tmp_path)
    expected = items.hot_items_from(log, in_arrival_order=True)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_hot_urls_stream_matches_batch_after_restart(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "access_log")
    got = _board_after_restart(spark, boards.HOT_URLS, "access_log", raw, tmp_path)
    expected = urls.hot_urls(spark, small_dir)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_hourly_files_hold_every_line_once(spark, small_dir, tmp_path):
    calls = read_table(spark, small_dir, "station_calls")
    inbox, tmp = str(tmp_path / "inbox"), str(tmp_path)
    root, ckpt = str(tmp_path / "files"), str(tmp_path / "ckpt")
    deliver(spark, calls, inbox, 3, 0, 1, tmp)
    stream = station_log_lines(spark.readStream.schema(SCHEMAS["station_calls"]).parquet(inbox))
    start_hourly_text(stream, root, ckpt, available_now=True).awaitTermination()
    deliver(spark, calls, inbox, 3, 1, 3, tmp)
    stream = station_log_lines(spark.readStream.schema(SCHEMAS["station_calls"]).parquet(inbox))
    start_hourly_text(stream, root, ckpt, available_now=True).awaitTermination()
    got = read_hourly_text(spark, root)
    assert got.where(~F.col("bucket").rlike(r"^\d{4}-\d{2}-\d{2}--\d{2}$")).count() == 0
    expected = station_log_lines(calls).withColumnRenamed("value", "line")
    assert got.select("line").exceptAll(expected).count() == 0
    assert expected.exceptAll(got.select("line")).count() == 0


@pytest.mark.parametrize("files", [1, 3])
def test_hourly_files_take_a_table_of_several_files(spark, small_dir, tmp_path, files):
    calls = read_table(spark, small_dir, "station_calls")
    calls.repartition(files).write.parquet(str(tmp_path / "station_calls.parquet"))
    got = call_hourly_files(spark, str(tmp_path)).select("line")
    expected = station_log_lines(calls).withColumnRenamed("value", "line")
    assert got.count() == expected.count() and expected.exceptAll(got).count() == 0


def test_hourly_files_of_an_empty_table_have_no_lines(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "station_calls").where("false").write.parquet(str(tmp_path / "station_calls.parquet"))
    assert call_hourly_files(spark, str(tmp_path)).collect() == []


def test_replayed_batches_leave_the_same_files(spark, small_dir, tmp_path):
    from eventlens.streaming.runs import read_latest, versioned_upsert
    log = read_table(spark, small_dir, "behavior_log")
    lo, hi = log.agg(F.min("seq"), F.max("seq")).first()
    mid = (lo + hi) // 2
    first, second = log.where(F.col("seq") <= mid), log.where(F.col("seq") > mid)
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    writer = boards.leaderboard_writer(boards.HOT_ITEMS, once)
    writer(first, 0)
    writer(second, 1)
    replaying = boards.leaderboard_writer(boards.HOT_ITEMS, twice)
    replaying(first, 0)
    replaying(second, 1)
    replaying(second, 1)          # the last batch runs again after a failure
    for root in (once, twice):
        boards.finish(spark, boards.HOT_ITEMS, root)
    a = boards.read_ranked(spark, boards.HOT_ITEMS, once)
    b = boards.read_ranked(spark, boards.HOT_ITEMS, twice)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
    assert b.exceptAll(items.hot_items_from(log, in_arrival_order=True)).count() == 0
    upsert = versioned_upsert(str(tmp_path / "counts"))
    c = log.groupBy("item_id").count()
    upsert(c, 0)
    upsert(c, 0)
    assert read_latest(spark, str(tmp_path / "counts"), ["item_id"]).count() == c.count()


def test_running_word_counts_upserted_into_a_hash(spark, small_dir, tmp_path):
    from eventlens.plans import words
    from eventlens.sinks.keyvalue import hash_batch_writer
    from eventlens.streaming.runs import run_available
    from tests.test_sinks_and_sources import FakeStore
    lines = read_table(spark, small_dir, "text_lines")
    inbox = str(tmp_path / "inbox")
    deliver(spark, lines, inbox, 3, 0, 3, str(tmp_path))
    path = str(tmp_path / "hash.tsv")
    writer = hash_batch_writer("word", "count", "t_wc", lambda: FakeStore(path))
    stream = read_stream_parts(spark, inbox, "text_lines")
    run_available(counts.running_token_counts(stream), str(tmp_path / "ckpt"), writer)
    final = {}
    for line in open(path, encoding="utf-8"):
        name, k, v = json.loads(line)
        assert name == "t_wc"
        final[k] = int(v)
    expected = {r["word"]: r["count"] for r in
                words.word_count_hash_upsert(spark, small_dir).collect()}
    assert final == expected


def test_leaderboard_refuses_to_go_on_without_its_state(spark, tmp_path, small_dir):
    writer = boards.leaderboard_writer(boards.HOT_ITEMS, str(tmp_path / "board"))
    with pytest.raises(FileNotFoundError, match="previous batch"):
        writer(read_table(spark, small_dir, "behavior_log").limit(10), 1)
