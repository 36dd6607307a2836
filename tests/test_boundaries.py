"""Boundary cases of the jobs on rows built here (values are invented for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from eventlens.functions.text import tokens
from eventlens.functions.time import floor_div
from eventlens.operators.ordering import max_before, order_buckets
from eventlens.plans import call_windows, calls, logins, orders, urls, words
from eventlens.sources.ingest import parse_access_lines, parse_sensor_lines
from tests.rows import collect, frame

T0 = 1_741_000_000  # a second inside the test period, divisible by 5 and by 10


def call(seq, sid, t_ms, duration=0, call_type="success", out="100", callee="200"):
    return (seq, sid, out, callee, call_type, t_ms, duration)


def test_login_pairs_gap_of_two_seconds_does_not_warn(spark):
    rows = [(1, 1, 7, "u", "ip", "fail", T0), (2, 2, 7, "u", "ip", "fail", T0 + 2),
            (3, 3, 7, "u", "ip", "fail", T0 + 3), (4, 4, 7, "u", "ip", "success", T0 + 3),
            (5, 5, 7, "u", "ip", "fail", T0 + 3), (6, 6, 7, "u", "ip", "fail", T0 + 1)]
    got = collect(logins.fail_pairs(frame(spark, "login_events", rows)), "seq")
    # 2 s apart: no warning; 1 s apart: warning; a success resets; negative gap warns.
    assert got == [(3, 7, T0 + 2, T0 + 3, "login fail in 2 seconds."),
                   (6, 7, T0 + 3, T0 + 1, "login fail in 2 seconds.")]


def test_login_pairs_dirty_types_are_not_failures(spark):
    rows = [(1, 1, 7, "u", "ip", "FAIL", T0), (2, 2, 7, "u", "ip", "fail ", T0),
            (3, 3, 7, "u", "ip", "fail", T0)]
    assert logins.fail_pairs(frame(spark, "login_events", rows)).count() == 0


def test_login_sequence_span_of_ten_seconds_is_no_match(spark):
    rows = [(1, 11, 7, "ä", None, "fail", T0), (2, 12, 7, "ä", None, "fail", T0 + 5),
            (3, 13, 7, "ä", None, "fail", T0 + 10), (4, 14, 7, "ä", None, "fail", T0 + 11),
            (5, 15, 8, None, None, "fail", T0), (6, 16, 8, None, None, "fail", T0),
            (7, 17, 8, None, None, "fail", T0)]
    got = collect(logins.fail_sequence(frame(spark, "login_events", rows)), "seq_1")
    # (1,2,3) spans exactly 10 s: no match; (2,3,4) spans 6 s: match; null names skipped.
    assert got == [("ä", 2, 3, 4, 12, 13, 14, T0 + 5, T0 + 10, T0 + 11)]


def test_login_sequence_equal_times_order_by_seq_and_other_event_breaks(spark):
    rows = [(3, 1, 7, "x", None, "fail", T0), (1, 2, 7, "x", None, "fail", T0),
            (2, 3, 7, "x", None, "fail", T0), (4, 4, 7, "x", None, "success", T0 + 1),
            (5, 5, 7, "x", None, "fail", T0 + 1), (6, 6, 7, "x", None, "fail", T0 + 2)]
    got = collect(logins.fail_sequence(frame(spark, "login_events", rows)), "seq_1")
    assert got == [("x", 1, 2, 3, 2, 3, 1, T0, T0, T0)]


def test_login_bursts_timer_rules(spark):
    rows = [(1, 1, 7, "u", None, "fail", T0), (2, 2, 7, "u", None, "fail", T0 + 1),
            (3, 3, 7, "u", None, "fail", T0 + 2),
            # a later burst split by an old timer: flush at T0+12, then T0+13
            (4, 4, 7, "u", None, "fail", T0 + 10), (5, 5, 7, "u", None, "fail", T0 + 11),
            (6, 6, 7, "u", None, "fail", T0 + 12), (7, 7, 7, "u", None, "fail", T0 + 13),
            # a success right after clears the buffer
            (8, 8, 9, "v", None, "fail", T0), (9, 9, 9, "v", None, "fail", T0 + 1),
            (10, 10, 9, "v", None, "success", T0 + 2)]
    got = collect(logins.fail_bursts(frame(spark, "login_events", rows)), "user_id", "flush_time")
    assert got == [(7, T0 + 2, T0, T0 + 2, 3), (7, T0 + 12, T0 + 10, T0 + 12, 3)]


def test_order_timeout_edges(spark):
    rows = [(1, 1, "create", T0), (2, 1, "pay", T0 + 900),          # exactly 900 s: timed out
            (3, 2, "create", T0), (4, 2, "pay", T0 + 10), (5, 2, "pay", T0 + 20),
            (6, 3, "create", T0), (7, 3, "create", T0 + 5), (8, 3, "pay", T0 + 899),
            (9, 4, "pay", T0), (10, 5, "pay", T0), (11, 5, "create", T0),
            (12, 6, "modify", T0), (13, 6, "create", T0), (14, 6, "modify", T0 + 1),
            (15, 6, "pay", T0 + 2)]
    got = collect(orders.timeouts(frame(spark, "order_events", rows)), "create_seq")
    paid, late = "order payed successfully", "order time out"
    assert got == [(1, 1, T0, None, late), (2, 3, T0, T0 + 10, paid), (3, 6, T0, T0 + 899, paid),
                   (3, 7, T0 + 5, T0 + 899, paid), (5, 11, T0, None, late),
                   (6, 13, T0, T0 + 2, paid)]


def test_lookup_missing_duplicate_and_null_names(spark):
    directory = frame(spark, "phone_directory", [("100", "Zoë"), ("100", "Abe"), ("200", None),
                                                 ("300 ", "Space"), ("400", "")])
    rows = [call(1, "s", 0, out="100", callee="200"), call(2, "s", 0, out="300", callee="400"),
            call(3, "s", 0, out="100", callee="999", call_type="fail")]
    c = frame(spark, "station_calls", rows)
    names = calls.one_name_per_key(directory, "phone_number", "name")
    got = collect(calls.lookup_enrich(calls.successful(c), names), "seq")
    assert got == [(1, "s", "Abe", None, "success", 0, 0, True, True),
                   (2, "s", "300", "", "success", 0, 0, False, True)]
    misses = collect(calls.lookup_misses(calls.successful(c), directory), "phone_number")
    assert misses == [("300", 1, 0)]


def test_count_windows_blocks_and_sliding(spark):
    rows = [call(i, "a", i * 1000, duration=i) for i in range(1, 251)] + \
        [call(1000 + i, "b", 0, duration=1) for i in range(5)]
    c = frame(spark, "station_calls", rows)
    blocks = collect(calls.count_blocks(c), "sid", "block")
    assert blocks == [("a", 1, 1, 100, sum(range(1, 101))), ("a", 2, 101, 200, sum(range(101, 201)))]
    sliding = {(r[0], r[1]): r for r in collect(calls.count_sliding(c))}
    assert sliding[("a", 10)] == ("a", 10, 10, 10, sum(range(1, 11)))
    assert sliding[("a", 250)] == ("a", 250, 250, 100, sum(range(151, 251)))
    assert ("b", 5) not in sliding and len(sliding) == 25


def test_window_row_on_end_and_uneven_slide(spark):
    rows = [call(1, "a", 5000), call(2, "a", 4999), call(3, "a", 6000)]
    c = frame(spark, "station_calls", rows)
    tumbling = collect(call_windows.count_tumbling(c), "window_start")
    assert [(r[1].second, r[3]) for r in tumbling] == [(0, 1), (5, 2)]
    uneven = spark.createDataFrame([(1, "a", 6000)], "seq long, sid string, call_time long")
    from eventlens.operators.windows import window_agg
    got = window_agg(uneven, ["sid"], F.col("call_time") * 1000, 5_000_000, 3_000_000,
                     [("n", "count", F.lit(1))])
    starts = sorted(r["window_start"].second for r in got.collect())
    assert starts == [3, 6]   # t = 6 s lies in [3, 8) and [6, 11), not in [0, 5)


def test_longest_call_delay_boundary(spark):
    end_ms = 1_741_000_010_000   # end of the windows starting at end - 10 s and end - 5 s ... )
    rows = [call(1, "x", end_ms + 2999),                              # moves the watermark
            call(2, "a", end_ms - 1, duration=50),                    # closed for [end-10 s, end)
            call(3, "b", end_ms + 2998 - 3000, duration=7)]
    got = collect(call_windows.longest_call(frame(spark, "station_calls", rows), 3000), "sid",
                  "window_end")
    ends = {(r[0], int(r[2].timestamp() * 1000)) for r in got}
    # Row 2 misses the window ending at end_ms (earlier time >= end + 2999) but joins the next.
    assert ("a", end_ms) not in ends and ("a", end_ms + 5000) in ends
    rows = [call(1, "x", end_ms + 2998), call(2, "a", end_ms - 1, duration=50)]
    got = collect(call_windows.longest_call(frame(spark, "station_calls", rows), 3000))
    assert ("a", end_ms) in {(r[0], int(r[2].timestamp() * 1000)) for r in got}


def test_late_rows_corrected_and_rejected(spark):
    # Window [0, 10 s) and [5, 15 s); watermark = earlier max - 2 s; lateness 5 s.
    rows = [call(1, "a", 20_000), call(2, "a", 9_000),     # wm 18 s: rejected by [0,10)
            call(3, "a", 14_000),                           # wm 18 s: [5,15) late -> counted
            call(4, "a", 40_000), call(5, "a", 12_000)]    # wm 38 s: rejected by both
    c = frame(spark, "station_calls", rows)
    late = collect(call_windows.late_rows(c), "seq")
    assert [r[0] for r in late] == [5]
    counts = {(r[1].second, r[3], r[4]) for r in call_windows.late_window_counts(c).collect()}
    # [5, 15): rows 2 and 3 counted late; [0, 10) rejected row 2 and so gives nothing.
    assert counts == {(5, 2, 2), (10, 1, 0), (15, 1, 0), (20, 1, 0), (35, 1, 0), (40, 1, 0)}


def test_tokenizer_modes(spark):
    df = spark.createDataFrame([("",), ("   ",), (" a  b ",), ("\tÉté, cœur,,x,,",), (",,",)],
                               "line string")
    got = {m: [r[0] for r in df.select(tokens("line", m).alias("t")).collect()]
           for m in ["space", "space_nonempty", "trimmed_space", "whitespace", "comma", "word"]}
    assert got["space"] == [[""], [], ["", "a", "", "b"], ["\tÉté,", "cœur,,x,,"], [",,"]]
    assert got["space_nonempty"] == [[], [], ["a", "b"], ["\tÉté,", "cœur,,x,,"], [",,"]]
    assert got["trimmed_space"] == [[""], [""], ["a", "", "b"], ["Été,", "cœur,,x,,"], [",,"]]
    assert got["whitespace"] == [[], [], ["a", "b"], ["Été,", "cœur,,x,,"], [",,"]]
    assert got["comma"] == [[""], ["   "], [" a  b "], ["\tÉté", " cœur", "", "x"], []]
    assert got["word"] == [[], [], ["a", "b"], ["t", "c", "ur", "x"], []]


def test_sessions_move_words_once_and_keep_untimed_ones(spark):
    at = dt.datetime(2025, 3, 1)
    rows = [(1, None, "a a"), (2, at, "a"), (3, at, "a"), (4, at + dt.timedelta(minutes=5), "a b"), (5, at, None)]
    found = words.sessions(frame(spark, "text_lines", rows))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2  # by word, by session
    assert sorted((r.word, r["count"]) for r in found.collect()) == [("a", 2), ("a", 3), ("b", 1)]


def test_sessions_exactly_one_gap_apart(spark):
    base = dt.datetime(2025, 3, 3, 0, 0, 0)
    rows = [(1, base, "ku"), (2, base + dt.timedelta(seconds=30), "ku"),
            (3, base + dt.timedelta(seconds=61), "KU ku")]
    got = collect(words.sessions(frame(spark, "text_lines", rows)), "session_start")
    assert [(r[0], r[3]) for r in got] == [("ku", 2), ("ku", 2)]
    assert got[0][2] == base + dt.timedelta(seconds=60)


def test_parsers_reject_dirty_lines(spark):
    lines = spark.createDataFrame(
        [(1, "s_1, 1741000000, 20.5"), (2, "s_1,1741000000"), (3, "s_1, n/a, 1"),
         (4, "s_1;1741000000;1"), (5, ""), (6, "s_2,\t1741000001,\t-1e2, extra"),
         (7, " s_3 , +5 , .5 ")], "seq long, line string")
    parsed = parse_sensor_lines(lines)
    assert [r[0] for r in collect(parsed.rejects, "seq")] == [2, 3, 4, 5]
    rows = collect(parsed.rows, "seq")
    assert [(r[0], r[1], r[3]) for r in rows] == [(1, "s_1", 20.5), (6, "s_2", -100.0),
                                                   (7, "s_3", 0.5)]
    logs = spark.createDataFrame(
        [(1, "1.2.3.4 - - 03/03/2025:00:00:47 +0000 GET /a?x=1 200 5"),
         (2, "1.2.3.4 - - 31/02/2025:00:00:47 +0000 GET /a"),
         (3, "1.2.3.4 - - 2025-03-03T00:00:47 +0000 GET /a"),
         (4, "1.2.3.4 -  - 03/03/2025:00:00:47 +0000 GET /a"),
         (5, "free text"), (6, "1.2.3.4 - bob 03/03/2025:23:59:59 +0000 POST /b ")],
        "seq long, line string")
    p = parse_access_lines(logs)
    assert [r[0] for r in collect(p.rejects, "seq")] == [2, 3, 4, 5]
    assert [(r[0], r[2], r[4], r[5]) for r in collect(p.rows, "seq")] == \
        [(1, "-", "GET", "/a?x=1"), (6, "bob", "POST", "/b")]


def test_far_values_leave_other_rows_in_buckets_of_the_intended_size(spark):
    times = spark.range(4000).select(F.col("id").alias("seq"), (F.col("id") * 1000 + T0).alias("t"))
    far = spark.createDataFrame([(4000, 4_000_000_000_000), (4001, -(1 << 62)), (4002, None)], "seq long, t long")
    rows = times.unionByName(far)
    buckets = order_buckets(rows, "t", 100)
    filled = rows.groupBy(buckets.bucket().alias("b")).agg(F.count("*").alias("n"), F.min("t"), F.max("t")).collect()
    assert max(r.n for r in filled) <= 200 and len(filled) <= 3 * 41 + 1
    ranges = sorted((r.b, r[2], r[3]) for r in filled if r.b is not None)
    assert all(a[2] < b[1] for a, b in zip(ranges, ranges[1:]))
    one, many = (max_before(rows.where("t is not null"), ["t", "seq"], "seq", "m", n) for n in (10_000, 100))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_floor_division_is_exact(spark):
    values = [(1 << 62) + 1, -(1 << 62) - 1, -7, 7, 0, None]
    got = spark.createDataFrame([(v,) for v in values], "v long").select(floor_div(F.col("v"), 3)).collect()
    assert [r[0] for r in got] == [None if v is None else v // 3 for v in values]


def test_top_n_ties_and_few_keys(spark):
    counts = spark.createDataFrame(
        [(dt.datetime(2025, 3, 3, 1), "/b", 5), (dt.datetime(2025, 3, 3, 1), "/a", 5),
         (dt.datetime(2025, 3, 3, 1), "/c", 1), (dt.datetime(2025, 3, 3, 2), "/z", 2)],
        "window_end timestamp, url string, views long")
    got = collect(urls.ranked_urls(counts, 2), "window_end", "rank")
    assert [(r[1], r[3]) for r in got] == [("/a", 1), ("/b", 2), ("/z", 1)]


def test_late_rows_make_windows_fire_again(spark, small_dir):
    from eventlens.plans.calls import calls as read_calls
    c = read_calls(spark, small_dir)
    firings = call_windows.late_window_firings(c)
    last = firings.groupBy("sid", "window_start", "window_end").agg(
        F.max_by("call_count", "firing").alias("call_count"),
        (F.max("firing")).alias("late_count"))
    final = call_windows.late_window_counts(c)
    assert last.exceptAll(final).count() == 0 and final.exceptAll(last).count() == 0
    rows = [call(1, "a", 20_000), call(2, "a", 9_000), call(3, "a", 14_000)]
    got = collect(call_windows.late_window_firings(frame(spark, "station_calls", rows))
                  .where("window_start = timestamp'1970-01-01 00:00:05'"), "firing")
    # [5, 15): no on-time firing; rows 2 and 3 each make it fire, with 1 then 2 records.
    assert [(r[3], r[4], r[5]) for r in got] == [(1, 2, 1), (2, 3, 2)]


def test_sliding_windows_match_plain_counts_across_blocks(spark):
    import collections
    import random

    from eventlens.operators.windows import window_agg
    rng = random.Random(4)
    rows = [(rng.choice("aab"), rng.randrange(-3000, 3000), rng.choice([None, rng.randrange(-500, 500)])) for _ in range(3000)]
    size, slide = 60, 7
    expected = collections.Counter()
    for key, t, kept in rows:
        for k in range((t - size) // slide + 1, t // slide + 1):
            if kept is None or k >= kept:
                expected[key, k * slide] += 1
    df = spark.createDataFrame(rows, "key string, t long, kept long")
    got = window_agg(df, ["key"], "t", size, slide, [("n", "count", F.lit(1))], F.col("kept"))
    found = got.select("key", F.unix_micros("window_start"), "n").collect()
    assert len(found) == len(expected) and {(k, t): n for k, t, n in found} == expected
