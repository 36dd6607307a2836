"""Plan checks: batch jobs stay on the JVM and read only the columns they use."""

import importlib
import inspect

import pytest

MODULES = ["items", "urls", "calls", "call_windows", "sensors", "logins", "orders", "words",
           "topics"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "FlatMapCoGroupsInPandas", "AggregateInPandas")


def jobs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(f"eventlens.plans.{name}")
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and len(params) <= 3:
                out.append((name, fname))
    return out


JOBS = jobs()


@pytest.mark.parametrize("module,job", JOBS, ids=[j for _, j in JOBS])
def test_batch_job_has_no_python_evaluation(spark, small_dir, module, job):
    df = getattr(importlib.import_module(f"eventlens.plans.{module}"), job)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_prune_columns(spark, small_dir):
    from eventlens.plans import calls, items
    plan = calls.calls_select(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<seq:bigint,sid:string,call_out:string,call_type:string," \
           "call_time:bigint>" in plan
    plan = items.hot_items_batch(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<item_id:bigint,behavior:string,event_time:bigint>" in plan


def test_top_n_limits_before_the_shuffle(spark, small_dir):
    from eventlens.plans import items
    plan = items.hot_items_batch(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "Partial" in plan


def test_rows_copied_to_windows_are_not_shuffled(spark, small_dir):
    from eventlens.plans import items
    counts = items.item_view_counts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in counts[:counts.index("Generate explode")]
    ranked = items.hot_items_batch(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert ranked[:ranked.index("Generate explode")].count("Exchange") == 1


def test_hot_items_stay_within_bounds_among_very_many_items(spark):
    from eventlens.plans import items

    once = spark.range(600_000).selectExpr("id + 10 AS item_id")
    hot = spark.range(60).selectExpr("CASE WHEN id < 30 THEN 1 WHEN id < 50 THEN 2 ELSE 3 END AS item_id")
    log = once.unionByName(hot).selectExpr("item_id", "'pv' AS behavior", "3000L AS event_time")
    found = items.hot_items_approx_from(log).collect()
    assert len(found) == 36
    assert {(r.rank, r.item_id, r.views_estimate) for r in found} == {(1, 1, 30.0), (2, 2, 20.0), (3, 3, 10.0)}
