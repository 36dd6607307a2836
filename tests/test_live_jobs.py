"""Live jobs, stopped and restarted, against the same rules over all rows at once (rows made up for the tests)."""

import datetime as dt
import random

import pytest

from eventlens.plans import call_windows, logins, orders, topics
from eventlens.sources.tables import SCHEMAS, read_stream_parts
from eventlens.streaming import alerts, silences, station_monitor
from eventlens.streaming.closing_windows import read_windows, run_windows, sensor_minimum
from eventlens.streaming.corrections import read_corrected, run_corrections
from tests.oracle import assert_same, duck_over
from tests.rows import frame

T0 = 1_741_000_000  # a second at which 10-second windows start


def run_in_parts(spark, table, rows, cuts, folder, job):
    """Deliver rows up to each of ``cuts``, starting the job anew each time."""
    for low, high in zip([0, *cuts], [*cuts, len(rows)]):
        frame(spark, table, rows[low:high]).coalesce(2).write.mode("append").parquet(f"{folder}/inbox")
        job(read_stream_parts(spark, f"{folder}/inbox", table, None), f"{folder}/out", f"{folder}/checkpoint")
    return f"{folder}/out"


@pytest.mark.parametrize("cuts", [[], [1, 40, 41, 250]])
def test_station_monitor_does_not_depend_on_batches(spark, tmp_path, cuts):
    rng = random.Random(3)
    rows = []
    for seq in range(400):
        late = rng.choice([0, 0, 0, 0, 500, 3_000, 7_000, 12_000, 30_000])
        rows.append((seq, rng.choice(["busy", "busy", "calm"]), "1", "2", rng.choice(["success", "fail"]),
                     T0 * 1000 + seq * 300 - late, rng.randrange(5)))
    # The watermark reaches exactly the last millisecond of a window, then one less than the end of lateness.
    rows += [(400, "edge", "1", "2", "success", T0 * 1000 + 201_999, 1), (401, "edge", "1", "2", "success", T0 * 1000 + 199_000, 1)]
    out = run_in_parts(spark, "station_calls", rows, cuts, str(tmp_path), station_monitor.run_monitor)
    station_monitor.finish(spark, out)
    calls = frame(spark, "station_calls", rows)
    db = duck_over({"station_calls": calls})
    assert_same(station_monitor.read_firings(spark, out), db, call_windows.WINDOW_FIRINGS_SQL)
    late = station_monitor.read_late_calls(spark, out, SCHEMAS["station_calls"])
    assert late.count() > 0
    assert_same(late, db, call_windows.CALL_LATE_ROWS_SQL)
    assert_same(call_windows.late_window_counts(calls), db, call_windows.CALL_WINDOW_LATE_COUNTS_SQL)


def test_order_alerts_count_a_payment_a_day_late_and_survive_a_wrong_clock(spark, tmp_path):
    rng = random.Random(4)
    rows = [(1, 1, "create", T0), (2, 2, "create", T0 + 5), (3, 9, "modify", 4_000_000_000)]  # a clock far ahead
    rows += [(seq, rng.randrange(3, 40), rng.choice(["create", "pay", "modify"]), T0 + rng.randrange(200_000)) for seq in range(4, 300)]
    rows += [(300, 1, "pay", T0 + 60), (301, 50, "create", T0 + 199_000)]
    out = run_in_parts(spark, "order_events", rows, [3, 150, 298], str(tmp_path),
                       lambda *a: run_corrections(alerts.ORDER_TIMEOUTS, *a))
    found = read_corrected(spark, alerts.ORDER_TIMEOUTS, out)
    assert found.where("order_id = 1").first()["pay_time"] == T0 + 60
    assert_same(found, duck_over({"order_events": frame(spark, "order_events", rows)}), orders.ORDER_TIMEOUT_SQL)


def test_order_history_is_corrected_and_ignores_a_batch_loaded_again(spark, tmp_path):
    rng = random.Random(14)
    rows = [(seq, rng.randrange(12), rng.choice(["create", "pay", "modify"]), T0 + rng.randrange(50) * 10_000) for seq in range(200)]
    out = run_in_parts(spark, "order_events", rows + rows[40:90], [90, 200], str(tmp_path), lambda *a: run_corrections(alerts.ORDER_HISTORY, *a))
    assert_same(read_corrected(spark, alerts.ORDER_HISTORY, out), duck_over({"order_events": frame(spark, "order_events", rows)}),
                orders.ORDER_STATUS_HISTORY_SQL)


def test_unpaid_orders_are_reported_once_their_deadline_has_passed(spark, tmp_path):
    rows = [(1, 1, "create", T0), (2, 2, "create", T0 + 100), (3, 3, "create", T0 + 880), (4, 3, "pay", T0 + 900)]
    out = run_in_parts(spark, "order_events", rows, [], str(tmp_path), lambda *a: run_corrections(alerts.ORDER_TIMEOUTS, *a))
    assert {r["order_id"] for r in alerts.due_timeouts(spark, out).collect()} == {1, 3}


def sign_ins(seed, n):
    rng = random.Random(seed)
    rows = []
    for seq in range(n):
        user = rng.choice([1, 1, 1, 2, 3])
        day_late = 86_400 * (rng.random() < 0.05)
        rows.append((seq, rng.randrange(n) if rng.random() < 0.05 else n + seq, user, None if user == 3 else f"u{user}", None,
                     rng.choice(["fail", "fail", "fail", "fail", "success", "FAIL"]), T0 + 100_000 + seq - day_late))
    return rows


def test_sign_in_alerts_do_not_depend_on_batches(spark, tmp_path):
    rows = sign_ins(6, 300)
    db = duck_over({"login_events": frame(spark, "login_events", rows)})
    for job, sql, cuts in [(alerts.ATTACK_INCIDENTS, logins.LOGIN_ATTACK_INCIDENTS_SQL, [2, 3, 160]),
                           (alerts.FAIL_BURSTS, logins.LOGIN_FAIL_BURSTS_SQL, [7, 160])]:
        out = run_in_parts(spark, "login_events", rows, cuts, str(tmp_path / job.key), lambda *a: run_corrections(job, *a))
        assert_same(read_corrected(spark, job, out), db, sql)


def test_an_incident_of_a_busy_account_is_found_in_pieces(spark):
    rows = sign_ins(8, 500)
    db = duck_over({"login_events": frame(spark, "login_events", rows)})
    spark.conf.set("spark.eventlens.orderBucketRows", "40")
    try:
        assert_same(logins.attack_incidents(frame(spark, "login_events", rows)), db, logins.LOGIN_ATTACK_INCIDENTS_SQL)
    finally:
        spark.conf.unset("spark.eventlens.orderBucketRows")


def test_sensor_minimum_reads_on_from_where_it_stopped(spark, tmp_path):
    rng = random.Random(11)
    rows, arrived = [], dt.datetime(2025, 3, 3)
    for i in range(300):
        reading = f"s{rng.randrange(3)}, {T0 + i - rng.choice([0, 0, 1, 2, 9, 40])}, {rng.randrange(400) / 10}"
        value = rng.choice([reading.encode()] * 12 + [None, b"\xe4\xbd", b"s1; 5; 6", b""])
        arrived += dt.timedelta(seconds=rng.choice([0, 1]))
        rows.append(("sensor-readings" if i % 9 else "text-lines", rng.randrange(2), i, None, value, arrived))
    cuts = [i for i in (40, 41, 200) if rows[i - 1][5] < rows[i][5]]
    job = sensor_minimum()
    out = run_in_parts(spark, "topic_records", rows, cuts, str(tmp_path), lambda *a: run_windows(job, *a))
    found = read_windows(spark, job, out, ended=True).select("id", "window_start", "window_end", "min_temperature")
    records = frame(spark, "topic_records", rows)
    assert_same(found, duck_over({"topic_records": records}), topics.TOPIC_SENSOR_WINDOW_MIN_SQL)
    readings = sum(r[0] == "sensor-readings" for r in rows)
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() + topics.sensor_records(records).rows.count() == readings
    assert read_windows(spark, job, out).count() < found.count()  # the last windows are still open


def test_a_silence_is_reported_while_it_lasts_and_withdrawn_by_a_late_reading(spark, tmp_path):
    rows = [(1, f"a, {T0}, 1"), (2, f"b, {T0 + 5_000}, 1"),  # a is silent
            (3, f"a, {T0 + 6_000}, 1"),  # a is back
            (4, f"a, {T0 + 3_000}, 1")]  # it had only been late
    out = run_in_parts(spark, "sensor_lines", rows, [2, 3], str(tmp_path), silences.run_alarms)
    notices = silences.read_notices(spark, out).where("id = 'a'").orderBy("batch_id").collect()
    assert [(r["resumed_at"] is not None, r["withdrawn"]) for r in notices] == [(False, False), (True, False), (True, True)]
    assert silences.read_alarms(spark, out).count() == 0
