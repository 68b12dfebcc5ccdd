"""Row numbers, neighbours, as-of joins and medians against plain Python, hot keys and ties included."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from tallyboard.operators.as_of import as_of
from tallyboard.operators.medians import exact_median
from tallyboard.operators.ordering import asc
from tallyboard.operators.rows import next_row, numbered
from tallyboard.plans.revenue import billed_revenue_reconciliation


def made_up_rows(seed: int, n: int = 400):
    """(key, time, id): most rows share one key, and several share a time."""
    rng = random.Random(seed)
    start = dt.datetime(2026, 1, 1)
    return [(rng.choice(["hot"] * 8 + ["b", None]), start + dt.timedelta(hours=7 * rng.randrange(60)), i) for i in range(n)]


def test_numbers_and_next_rows(spark):
    rows = made_up_rows(1)
    order = [asc("at"), asc("id")]
    df = next_row(numbered(spark.createDataFrame(rows, "k string, at timestamp, id long"), ["k"], order, "place"), "k", order, ["id"])
    groups = defaultdict(list)
    for k, at, i in rows:
        groups[k].append((at, i))
    wanted = {}
    for g in map(sorted, groups.values()):
        for place, (_, i) in enumerate(g, 1):
            wanted[i] = (place, g[place][1] if place < len(g) else None)
    assert {r.id: (r.place, r.next_id) for r in df.collect()} == wanted


def test_as_of_takes_the_latest_state(spark):
    rows, states = made_up_rows(2), made_up_rows(3, 40)
    left = spark.createDataFrame(rows, "k string, at timestamp, id long")
    right = spark.createDataFrame([(*s, f"s{s[2]}" if s[2] % 5 else None) for s in states], "k string, since timestamp, n long, plan string")
    found = {r.id: r.plan for r in as_of(left, right, "k", "at", ["since", "n"], ["plan"]).collect()}
    for k, at, i in rows:
        latest = max(((since, n) for key, since, n in states if key == k and since <= at), default=None)
        assert found[i] == (f"s{latest[1]}" if latest and latest[1] % 5 else None)


def test_medians(spark):
    rng = random.Random(4)
    groups = {g: [rng.choice([None, *range(-5, 9)]) for _ in range(n)] for g, n in enumerate((1, 2, 3, 10, 501, 800))} | {99: [None]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g int, v int")
    wanted = {g: statistics.median(known) for g, values in groups.items() if (known := [v for v in values if v is not None])}
    assert {r.g: r.m for r in exact_median(df, "g", "v", "m").collect()} == wanted


def test_every_result_of_the_billing_comparison(spark):
    subscriptions = spark.createDataFrame(
        [("matched", "10"), ("unpriced", None), ("unbilled", "10"), ("unexpected", "0"), ("overbilled", "10"), ("underbilled", "10")],
        "subscription_id string, mrr_amount string",
    ).withColumn("mrr_amount", F.col("mrr_amount").cast("decimal(18,2)"))
    span = ("2026-12-15T00:00:00Z", "2027-01-15T00:00:00Z")
    # Made-up payments: one annual, one repeated row, one period charged twice, one that ended.
    payments = [("p1", "matched", "120.00", "annual", "succeeded", *span)] * 2 + [
        ("p2", "overbilled", "10.00", "monthly", "succeeded", *span),
        ("p3", "overbilled", "10.00", "monthly", "succeeded", *span),
        ("p4", "underbilled", "9.99", None, "succeeded", *span),
        ("p5", "unexpected", "1.00", "monthly", "succeeded", *span),
        ("p6", "unbilled", "10.00", "monthly", "succeeded", span[0], "2027-01-01T00:00:00Z"),
        ("p7", "unknown_subscription", "1.00", "monthly", "succeeded", *span),
        ("p8", "unbilled", "10.00", "monthly", "failed", *span),
    ]
    columns = "id string, subscription_id string, amount string, billing_cycle string, status string, period_start string, period_end string"
    found = billed_revenue_reconciliation(subscriptions, spark.createDataFrame(payments, columns), dt.date(2027, 1, 1)).collect()
    assert len(found) == 7 and all(r.subscription_id == r.result for r in found)
