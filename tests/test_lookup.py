"""Joins whose rows mostly share one key: results, and the split of that key among tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyboard.operators.checks import relationships
from tallyboard.operators.lookup import join_lookup
from tallyboard.plans.models import int_entries_enriched
from tallyboard.plans.staging import stage


@pytest.fixture
def large_tables(spark):
    """Settings under which Spark treats small test tables as too large to broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_keep_their_number(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "z"), (4, "z")], "id int, k string")
    table = spark.createDataFrame([("a", 10), ("b", 20), (None, 30)], "key string, v int")
    assert sorted(join_lookup(rows, table, "k", "key").select("id", "v").collect()) == [(1, 10), (2, 10), (3, None), (4, None), (4, None)]
    assert sorted(r.id for r in join_lookup(rows, table, "k", "key", "left_anti").collect()) == [3, 4, 4]


def test_a_hot_board_is_split(spark, large_tables):
    """70% of the entries lie on one board, and one employee wrote most of them."""
    n = 60_000
    hot = F.col("id") % 10 < 7
    entries = spark.range(0, n, 1, 16).select(
        F.concat(F.lit("e"), "id").alias("entry_id"),
        F.when(hot, F.lit("b0")).otherwise(F.concat(F.lit("b"), F.col("id") % 500)).alias("board_id"),
        F.when(hot, F.lit("u0")).otherwise(F.concat(F.lit("u"), F.col("id") % 900)).alias("employee_id"),
        F.lit(None).cast("string").alias("created_by_user_id"),
        F.lit("other").alias("category"),
        F.lit("published").alias("status"),
        F.lit("shared").alias("visibility"),
        F.date_add(F.lit("2026-01-01").cast("date"), (F.col("id") % 300).cast("int")).alias("entry_date"),
        F.lit("2026-12-01").cast("timestamp").alias("created_at"),
    )
    boards = spark.range(500).select(F.concat(F.lit("b"), "id").alias("board_id"), F.concat(F.lit("u"), "id").alias("manager_id"))
    out = int_entries_enriched(entries, boards)
    assert "skew=true" in executed(out)
    assert out.count() == n
    firsts = out.where("is_first_entry")
    assert firsts.count() == firsts.select("employee_id").distinct().count() == entries.select("employee_id").distinct().count()
    assert "skew=true" in executed(relationships(entries, "board_id", boards, "board_id"))


def test_unused_lookups_leave_the_plan(spark, sf0001):
    entries, boards = (stage(spark.read.parquet(f"{sf0001}/{t}.parquet"), f"stg_{t}") for t in ("entries", "boards"))
    plan = int_entries_enriched(entries, boards).select("entry_id", "status")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
