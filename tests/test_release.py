"""Releases: readers see one whole release, and a failing or broken build changes nothing for them."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tallyboard.plans import jobs, queries
from tallyboard.plans.graph import LAYER_OF
from tallyboard.sources.release import Releases, schema_name


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-release-")


def rows(df):
    return sorted(map(str, df.collect()))


def test_all_views_switch_with_one_file(spark):
    releases = Releases(spark, fresh())
    names, (first, second) = ("one", "two"), (releases.new(), releases.new())
    for value, release in enumerate((first, second), 1):
        for name in names:
            releases.write(release, name, spark.createDataFrame([(value,)], "v int"))
    releases.switch(first)
    for name in names:
        releases.define("switch_test", name, f"SELECT * FROM {releases.relation(name)}")
    views = spark.sql("SELECT a.v, b.v FROM switch_test.one a CROSS JOIN switch_test.two b")
    assert [tuple(r) for r in views.collect()] == [(1, 1)]
    releases.switch(second)
    assert [r.v for n in names for r in spark.table(f"switch_test.{n}").collect()] == [2, 2]
    assert releases.read("one").first().v == 2
    releases.switch(first)
    assert [r.v for n in names for r in spark.table(f"switch_test.{n}").collect()] == [1, 1]


def test_a_release_needs_its_checks_to_pass(spark, sf0001):
    root = fresh()
    releases = Releases(spark, f"{root}/gate")
    report = jobs.gated_release(spark, sf0001, root=root, target="gate").collect()
    assert len(report) == 95 and any(r.failures for r in report) and not any(r.released for r in report)
    assert releases.current() is None and not spark.catalog.databaseExists("gate_marts")

    sound = sorted({r.model for r in report} - {r.model for r in report if r.failures})
    assert jobs.gated_release(spark, sf0001, root=root, target="gate", required=sound).first().released
    released = releases.current()
    for model in ("stg_users", "stg_entries", "int_board_team_size", "int_entries_enriched", "dim_managers", "mart_manager_health"):
        view = spark.table(f"{schema_name(LAYER_OF[model], 'gate', 'analytics')}.{model}")
        assert rows(view.drop("_loaded_at")) == rows(getattr(queries, model)(spark, sf0001).drop("_loaded_at")), model

    jobs.gated_release(spark, sf0001, root=root, target="gate")
    assert releases.current() == released


def test_a_broken_build_leaves_the_release(spark):
    releases = Releases(spark, fresh())
    good, bad = releases.new(), releases.new()
    releases.write(good, "t", spark.createDataFrame([(1,)], "v int"))
    releases.switch(good)
    with pytest.raises(Exception):
        releases.write(bad, "t", spark.range(1).select(F.raise_error(F.lit("made-up failure")).cast("int").alias("v")))
    assert releases.current() == good and releases.read("t").first().v == 1
