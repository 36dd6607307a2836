"""Linked accounts and sign-in risks, against plain Python and a plain guess."""

import random

import pytest

from eventlens.plans.account_security import account_rings, login_risk_scores, risk_scores, rings
from eventlens.plans.logins import logins
from tests.rows import collect, frame


def plain_rings(rows):
    group = {}
    by_ip = {}
    for _, _, user, _, ip, kind, _ in rows:
        if kind == "success" and ip is not None:
            by_ip.setdefault(ip, set()).add(user)
    for users in by_ip.values():
        merged = set(users).union(*(group.get(u, ()) for u in users))
        for u in merged:
            group[u] = merged
    return sorted((u, min(g), len(g)) for u, g in group.items() if len(g) > 1)


def test_rings_follow_links_of_any_length(spark):
    rng = random.Random(5)
    rows = [(i, i, rng.randrange(120), None, rng.choice([None, *[f"ip{k}" for k in range(90)]]), rng.choice(["success", "fail"]), i)
            for i in range(200)]
    rows += [(1000 + i, 1000 + i, 500 + i // 2, None, f"chain{(i + 1) // 2}", "success", i) for i in range(60)]  # a long chain
    rows += [(2000 + i, 2000 + i, 900 + i, None, "shared", "success", i) for i in range(300)]  # an address of very many accounts
    assert collect(rings(frame(spark, "login_events", rows + rows[:50])), "user_id") == plain_rings(rows)


def test_rings_of_the_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert collect(account_rings(spark, folder), "user_id") == plain_rings(logins(spark, folder).collect())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_risks_beat_the_plain_guess(spark, small_dir, scale):
    folder = small_dir.replace("sf0.001", scale)
    events = logins(spark, folder).where("event_type in ('fail', 'success')").dropDuplicates(["event_id"]).toPandas()
    day = events["event_time"] // 86_400
    guess = (events["event_type"][day < day.max()] == "fail").mean()
    found = login_risk_scores(spark, folder).toPandas()
    assert sorted(found["event_id"]) == sorted(events["event_id"][day == day.max()])
    assert found["risk"].between(0, 1).all()
    error = ((found["risk"] - found["failed"]) ** 2).mean() / ((guess - found["failed"]) ** 2).mean()
    assert error <= 0.6


def test_outcomes_of_the_latest_day_do_not_matter(spark):
    rng = random.Random(9)
    rows = [(i, i, rng.randrange(9), None, rng.choice([None, "a", "b", "c"]), rng.choice(["success", "fail"]), i * 900) for i in range(400)]
    turned = [(*r[:5], "fail" if r[6] // 86_400 == 4 else r[5], r[6]) for r in rows]
    before, after = (collect(risk_scores(frame(spark, "login_events", r)).select("event_id", "risk"), "event_id") for r in (rows, turned))
    assert before == after and before


def test_risks_without_earlier_days_or_rows(spark):
    assert collect(risk_scores(frame(spark, "login_events", [(1, 1, 1, None, None, "fail", 5)]))) == [(1, 1, 5, True, 0.5)]
    assert collect(risk_scores(frame(spark, "login_events", []))) == []
