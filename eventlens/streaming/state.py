"""Keyed state in a stream: per-callee intervals and failure pairs.

``applyInPandasWithState`` keeps one small state per key across
micro-batches, checkpointed with the stream. Rows of a key can reach the
function in several chunks and unsorted, so each call orders its rows by
``seq`` before folding them into the state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlens.session import ship_package

INTERVAL_SCHEMA = "seq long, call_in string, interval_ms long"


def _since_first(key: tuple, chunks: Iterator[pd.DataFrame],
                 state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(chunks)).sort_values("seq")
    if state.exists:
        first = state.get[0]
    else:
        first = int(rows["call_time"].iloc[0])
        state.update((first,))
        rows = rows.iloc[1:]
    yield pd.DataFrame({"seq": rows["seq"].astype("int64"), "call_in": rows["call_in"],
                        "interval_ms": (rows["call_time"] - first).astype("int64")})


def interval_since_first_stream(calls: DataFrame) -> DataFrame:
    """Per callee, milliseconds from its first call (in arrival order) to each later one.

    The state per callee is its first call time, kept for as long as the
    stream runs (no expiry), as the callee may call again at any time.
    """
    ship_package(calls.sparkSession)
    return calls.select("seq", "call_in", "call_time").groupBy("call_in").applyInPandasWithState(
        _since_first, INTERVAL_SCHEMA, "first_time long", "append", GroupStateTimeout.NoTimeout)


PAIR_SCHEMA = ("seq long, user_id long, first_fail_time long, last_fail_time long, "
               "message string")
PAIR_STATE = "event_type string, event_time long"


def _fail_pairs(fail: str, gap_s: int, message: str):
    def fold(key: tuple, chunks: Iterator[pd.DataFrame],
             state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks)).sort_values("seq")
        prev_type = rows["event_type"].shift(1)
        prev_time = rows["event_time"].shift(1)
        if state.exists:
            prev_type.iloc[0], prev_time.iloc[0] = state.get
        warn = (rows["event_type"] == fail) & (prev_type == fail) & \
            (rows["event_time"] < prev_time + gap_s)
        last = rows.iloc[-1]
        state.update((last["event_type"], int(last["event_time"])))
        hits = rows[warn]
        if hits.empty:
            return
        yield pd.DataFrame({"seq": hits["seq"].astype("int64"),
                            "user_id": hits["user_id"].astype("int64"),
                            "first_fail_time": prev_time[warn].astype("int64"),
                            "last_fail_time": hits["event_time"].astype("int64"),
                            "message": message})

    return fold


def fail_pairs_stream(events: DataFrame, fail: str = "fail", gap_s: int = 2,
                      message: str = "login fail in 2 seconds.") -> DataFrame:
    """Failure pairs of a stream delivered in ``seq`` order, pairs crossing batches included.

    The state per user is the type and time of its latest event.
    """
    ship_package(events.sparkSession)
    return events.select("seq", "user_id", "event_type", "event_time").groupBy("user_id") \
        .applyInPandasWithState(_fail_pairs(fail, gap_s, message), PAIR_SCHEMA, PAIR_STATE,
                                "append", GroupStateTimeout.NoTimeout)
