"""Shop, capacity and billing reports on random rows (made up for the tests) with very busy keys."""

import random

import pytest

from eventlens.operators.together import most_together
from eventlens.plans import billing, orders, shop
from tests.oracle import assert_same, duck_over
from tests.rows import frame

T0 = 1_741_000_000


@pytest.fixture
def small_buckets(spark):
    spark.conf.set("spark.eventlens.orderBucketRows", "60")
    yield
    spark.conf.unset("spark.eventlens.orderBucketRows")


@pytest.mark.parametrize("paired", [1, 6, 1_000])
def test_partners_are_exact_however_large_groups_are(spark, paired):
    rng = random.Random(paired)
    sizes = [60, 55, 50] + [rng.randrange(1, 9) for _ in range(60)]
    rows = [(i, 1000 + user, item, 1, "buy", T0) for user, n in enumerate(sizes)
            for i, item in enumerate(rng.sample(range(80), n))] * 2
    log = frame(spark, "behavior_log", rows)
    found = most_together(log, "user_id", "item_id", 3, paired).toDF("item_id", "other_item_id", "users", "rank")
    assert_same(found, duck_over({"behavior_log": log}), shop.ITEMS_BOUGHT_TOGETHER_SQL)


def test_funnel_and_traffic_on_random_days(spark):
    rng = random.Random(2)
    kinds = ["pv", " pv", "pv ", "PV", "cart", "buy", "Buy", "fav"]
    rows = [(seq, rng.randrange(6), rng.randrange(4), rng.choice([1, 2, None]), rng.choice(kinds), T0 + rng.randrange(40) * 5_000)
            for seq in range(900)]
    log = frame(spark, "behavior_log", rows)
    db = duck_over({"behavior_log": log})
    assert_same(shop.funnel(log), db, shop.PURCHASE_FUNNEL_SQL)
    assert_same(shop.hourly_traffic(log), db, shop.VISITOR_TRAFFIC_HOURLY_SQL)


def test_peak_load_of_a_busy_station_over_midnight(spark, small_buckets):
    rng = random.Random(9)
    midnight = 1_741_046_400_000
    rows = [(seq, rng.choice(["busy"] * 9 + ["calm"]), str(rng.randrange(5)), str(rng.randrange(5)), rng.choice(["success", "fail"]),
             midnight + rng.randrange(-300, 300) * 1000, rng.choice([0, 1, 30, 4_000, 200_000])) for seq in range(800)]
    rows += [(1000 + seq, *row[1:]) for seq, row in enumerate(rows[:50])]
    calls = frame(spark, "station_calls", rows)
    directory = frame(spark, "phone_directory", [("1", "Zoë"), ("1", "Abe"), ("2", None), ("3 ", "Space"), ("4", "")])
    db = duck_over({"station_calls": calls, "phone_directory": directory})
    assert_same(billing.peak_load(calls), db, billing.STATION_PEAK_LOAD_SQL)
    assert_same(billing.statements(calls, directory), db, billing.SUBSCRIBER_STATEMENT_SQL)


def test_only_the_first_payment_of_a_created_order_settles_it(spark):
    rows = [(1, 1, "pay", T0 + 5), (2, 1, "create", T0 + 9), (3, 1, "pay", T0 + 5), (4, 1, "pay", T0), (5, 2, "pay", T0), (6, 3, "create", T0)]
    found = orders.refunds(frame(spark, "order_events", rows)).orderBy("seq").collect()
    assert [tuple(r) for r in found] == [(1, 1, T0 + 5, "already paid"), (3, 1, T0 + 5, "already paid"), (5, 2, T0, "no create")]


def test_visits_sales_and_retention_of_a_busy_user(spark, small_buckets):
    rng = random.Random(21)
    rows = [(seq, rng.choice([1, 1, 1, 2, 3, 4]), rng.randrange(5), rng.choice([1, None]), rng.choice(["pv", "buy", " buy", "Buy"]),
             T0 + rng.randrange(3) * 86_400 + rng.randrange(40) * 900) for seq in range(500)]
    rows += [(1000 + i, 5, 1, 1, "pv", T0 + t) for i, t in enumerate([0, 1_800, 3_601])]
    log = frame(spark, "behavior_log", rows)
    db = duck_over({"behavior_log": log})
    assert_same(shop.visits(log), db, shop.SHOP_VISITS_SQL)
    assert_same(shop.sales(log), db, shop.SALES_REPORT_SQL)
    assert_same(shop.retention(log), db, shop.VISITOR_RETENTION_SQL)


def test_visits_move_actions_to_their_user_once(spark):
    log = frame(spark, "behavior_log", [(1, 1, 1, 1, "pv", T0)])
    plan = shop.visits(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 3  # by user, by item of a visit, by visit


@pytest.mark.parametrize("busy", [False, True])
def test_visits_with_null_and_repeated_rows(spark, busy):
    rows = [(None, 1, None, "pv", T0), (None, 1, None, "pv", T0), (None, 2, 1, "buy", T0 + 60), (0, 1, 1, "pv", T0 + 90),
            (1, None, None, None, T0), (1, None, None, None, T0), (1, 5, 1, "pv", T0 + 9_000)]
    log = frame(spark, "behavior_log", [(seq, *row) for seq, row in enumerate(rows)])
    if busy:
        spark.conf.set("spark.eventlens.orderBucketRows", "1")
    try:
        found = shop.visits(log).selectExpr("user_id", "unix_seconds(visit_start)", "unix_seconds(visit_end)", "actions", "items", "bought").collect()
    finally:
        spark.conf.unset("spark.eventlens.orderBucketRows")
    assert {tuple(r) for r in found} == {(None, T0, T0 + 60, 2, 2, True), (0, T0 + 90, T0 + 90, 1, 1, False),
                                         (1, T0, T0, 1, 1, None), (1, T0 + 9_000, T0 + 9_000, 1, 1, False)}


def test_actions_without_a_time_join_the_first_visits(spark):
    rows = [(1, 7, 1, 1, "buy", None), (2, 7, 1, 1, "buy", None), (3, 7, 2, 1, "pv", T0), (4, 7, 2, 1, "pv", T0 + 9_000)]
    found = shop.visits(frame(spark, "behavior_log", rows)).orderBy("visit_start").collect()
    assert [(r.actions, r["items"], r.bought) for r in found] == [(2, 2, True), (1, 1, False)]
