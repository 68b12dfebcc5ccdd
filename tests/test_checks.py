"""Checks on deliberately broken made-up rows, where an empty result would prove little."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyboard.operators.checks import Check, accepted_values, not_null, relationships, run_checks, unique
from tallyboard.plans.checks import SUITE, active_lte_total, source_freshness


def test_generic_checks(spark):
    df = spark.createDataFrame(
        [("a", "active"), ("a", "Active"), ("b", " active"), (None, None), ("c", "active")], "k string, status string"
    )
    assert sorted(map(tuple, unique(df, "k").collect())) == [("a", 2)]
    assert not_null(df, "k").count() == 1
    assert sorted(map(tuple, accepted_values(df, "status", ["active"]).collect())) == [(" active", 1), ("Active", 1)]
    parent = spark.createDataFrame([("a",), ("b",)], "k string")
    assert [r.k for r in relationships(df, "k", parent, "k").collect()] == ["c"]


def test_run_checks_counts(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), (None, "z"), ("b", "bad")], "k string, v string")
    parent = spark.createDataFrame([("a",)], "k string")
    models = {"t": df, "p": parent}.get
    checks = [
        Check("t", "unique", "k"),
        Check("t", "not_null", "k"),
        Check("t", "accepted_values", "v", values=("x", "y", "z")),
        Check("t", "relationships", "k", parent="p", field="k"),
        Check("t", "custom", name="never", violations=lambda m: m("t").where(F.lit(False))),
    ]
    got = {(r.check, r.column): (r.failures, r.status) for r in run_checks(models, checks).collect()}
    assert got == {
        ("unique", "k"): (1, "fail"),
        ("not_null", "k"): (1, "fail"),
        ("accepted_values", "v"): (1, "fail"),
        ("relationships", "k"): (1, "fail"),
        ("never", None): (0, "pass"),
    }


def test_suite_has_95_checks():
    assert len(SUITE) == 95


def test_active_lte_total_catches_fan_out(spark):
    managers = spark.createDataFrame([("m1",), ("m2",)], "manager_id string")
    health = spark.createDataFrame([("m1", "healthy"), ("m2", "at_risk")], "manager_id string, health_status string")
    assert active_lte_total(health, managers).count() == 0
    doubled = health.union(health)
    assert [tuple(r) for r in active_lte_total(doubled, managers).collect()] == [(4, 2)]


def test_freshness_limits_trip_only_when_exceeded(spark):
    as_of = dt.datetime(2027, 1, 3, 12)
    frames = {}
    for hours in (25, 26, 49, 50):
        frames[f"s{hours}"] = spark.createDataFrame([(as_of - dt.timedelta(hours=hours),)], "t timestamp")
    frames["empty"] = spark.createDataFrame([(None,)], "t timestamp")
    got = {r.source_table: r.status for r in source_freshness(frames, as_of, columns={k: "t" for k in frames}).collect()}
    assert got == {"s25": "pass", "s26": "warn", "s49": "warn", "s50": "error", "empty": "error"}
