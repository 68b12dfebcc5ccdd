"""Row operators against brute-force versions on small built rows, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyboard.operators.ordering import asc, desc
from tallyboard.operators.rows import first_event_flag, latest_per_key, previous_row

T = dt.datetime


def _rows(spark):
    # Made-up rows: a hot key "h" spread over several days, NULL keys, NULL
    # order values and ties broken by the unique id.
    data = []
    for i in range(60):
        data.append(("h", T(2026, 1, 1 + i % 9, i % 5), T(2026, 2, 1, i % 3), f"id{i:03d}", i % 4))
    data += [
        ("a", T(2026, 1, 1), T(2026, 1, 1), "a1", 1),
        ("a", T(2026, 1, 1), T(2026, 1, 1), "a0", 2),
        ("a", None, T(2026, 1, 2), "a2", 3),
        ("a", None, None, "a3", 0),
        (None, T(2026, 3, 1), None, "n1", 1),
        (None, T(2026, 3, 1), T(2026, 3, 2), "n0", 2),
        ("b", T(2026, 5, 5), T(2026, 5, 5), "b0", 0),
    ]
    return spark.createDataFrame(data, "k string, t1 timestamp, t2 timestamp, id string, v int")


def test_previous_row_matches_single_window(spark):
    df = _rows(spark)
    order = [asc("t1"), asc("t2"), asc("id")]
    got = previous_row(df, "k", order, ["v", "id"], segment=F.to_date("t1"))
    w = Window.partitionBy("k").orderBy(F.col("t1").asc_nulls_last(), F.col("t2").asc_nulls_last(), "id")
    expected = df.select("id", F.lag("v").over(w).alias("prev_v"), F.lag("id").over(w).alias("prev_id"))
    a = sorted(tuple(r) for r in got.select("id", "prev_v", "prev_id").collect())
    e = sorted(tuple(r) for r in expected.collect())
    assert a == e
    firsts = {r.id for r in got.where(~F.col("has_prev_row")).collect()}
    assert firsts == {"a0", "n0", "b0", min((r.id for r in df.where("k = 'h'").orderBy("t1", "t2", "id").limit(1).collect()))}


def test_latest_per_key_matches_row_number(spark):
    df = _rows(spark)
    order = [desc("t1"), desc("t2"), asc("id")]
    got = latest_per_key(df, ["k"], order, ["id", "v"])
    w = Window.partitionBy("k").orderBy(F.col("t1").desc_nulls_last(), F.col("t2").desc_nulls_last(), "id")
    expected = df.withColumn("rn", F.row_number().over(w)).where("rn = 1").select("k", "id", "v")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_first_event_flag_matches_row_number(spark):
    df = _rows(spark)
    order = [asc("t1"), asc("t2"), asc("id")]
    got = first_event_flag(df, "k", order, "id", F.col("v") > 0, "first")
    w = Window.partitionBy("k").orderBy(F.col("t1").asc_nulls_last(), F.col("t2").asc_nulls_last(), "id")
    ranked = df.where("v > 0").withColumn("rn", F.row_number().over(w)).where("rn = 1").select("id")
    expected = {r.id for r in ranked.collect()}
    flagged = {r.id for r in got.where("first").collect()}
    assert flagged == expected
    assert got.count() == df.count()
