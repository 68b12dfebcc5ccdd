"""Plan properties: no Python UDFs in the models, a broadcast price list, pruned scans."""

from __future__ import annotations

import pytest

from tallyboard.plans import queries

MODELS = ["int_entries_enriched", "int_subscriptions_current", "dim_managers", "fct_subscriptions",
          "mart_manager_health", "metrics_totals", "metrics_cross_model"]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MODELS)
def test_no_python_in_model_plans(spark, sf001, name):
    plan = executed_plan(getattr(queries, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_price_list_is_broadcast(spark, sf001):
    plan = executed_plan(queries.fct_subscriptions(spark, sf001))
    assert "BroadcastHashJoin [plan" in plan


def test_entry_scans_skip_long_text(spark, sf001):
    plan = executed_plan(queries.fct_entries(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "entries.parquet" in line]
    assert scans
    for line in scans:
        assert "description" not in line and "managerNote" not in line and "title" not in line


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_unused_branches_are_dropped(spark, sf001):
    entries = _plan(queries.metric_team_entries(spark, sf001))
    assert entries.count("Relation [") == 2 and "_first_id" not in entries
    revenue = _plan(queries.mrr_by_month(spark, sf001))
    assert revenue.count("Relation [") == 1 and "Window" not in revenue
