"""Property tests: sequence jobs against step-by-step Python models on random small inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventlens.plans import logins, orders
from tests.rows import frame

T0 = 1_741_000_000

events = st.lists(st.tuples(st.integers(0, 1), st.integers(0, 12),
                            st.sampled_from(["fail", "fail", "fail", "success", "FAIL"])),
                  min_size=1, max_size=25)


def timer_model(rows):
    """Each failure sets a timer 2 s later; a non-failure clears the buffer; every timer
    flushes the buffer, reporting it when it holds more than one failure. Timers fire
    after all events at or before their time."""
    out = []
    by_user = {}
    for seq, (user, t, kind) in enumerate(rows):
        by_user.setdefault(user, []).append((t, seq, kind))
    for user, evs in by_user.items():
        evs.sort()
        buffer, timers = [], []
        i = 0
        while i < len(evs) or timers:
            next_event = evs[i][0] if i < len(evs) else None
            due = min(timers) if timers else None
            if due is not None and (next_event is None or due < next_event):
                timers.remove(due)
                if len(buffer) > 1:
                    out.append((user, T0 + due, T0 + min(buffer), T0 + max(buffer), len(buffer)))
                buffer = []
                continue
            t, _, kind = evs[i]
            if kind == "fail":
                buffer.append(t)
                timers.append(t + 2)
            else:
                buffer = []
            i += 1
    return sorted(out)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(events)
def test_fail_bursts_follow_the_timer_model(spark, rows):
    table = [(seq, seq, user, "u", None, kind, T0 + t) for seq, (user, t, kind) in enumerate(rows)]
    got = sorted(tuple(r) for r in logins.fail_bursts(frame(spark, "login_events", table),
                                                      block_us=5_000_000).collect())
    assert got == timer_model(rows)


orders_strategy = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 1500),
                                     st.sampled_from(["create", "pay", "modify"])),
                           min_size=1, max_size=20)


def timeout_model(rows):
    out = []
    by_order = {}
    for seq, (order, t, kind) in enumerate(rows):
        by_order.setdefault(order, []).append((t, seq, kind))
    for order, evs in by_order.items():
        evs.sort()
        for i, (t, seq, kind) in enumerate(evs):
            if kind != "create":
                continue
            pay = next(((pt, ps) for pt, ps, pk in evs[i + 1:] if pk == "pay"), None)
            paid = pay is not None and pay[0] - t < 900
            out.append((order, seq, T0 + t, T0 + pay[0] if paid else None,
                        "order payed successfully" if paid else "order time out"))
    return sorted(out, key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(orders_strategy)
def test_order_timeout_follows_the_model(spark, rows):
    table = [(seq, order, kind, T0 + t) for seq, (order, t, kind) in enumerate(rows)]
    got = sorted((tuple(r) for r in orders.timeouts(frame(spark, "order_events", table)).collect()),
                 key=repr)
    assert got == timeout_model(rows)
