"""Models on a small hand-made fixture with worked expected values.

All ids, dates and plans below are made up for the test. as_of is 2026-06-30.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tallyboard.plans.graph import ModelGraph
from tallyboard.plans.models import int_entries_enriched
from tallyboard.operators.spine import time_spine

D = dt.date


def ts(day: str, year: int = 2026) -> str:
    return f"{year}-{day}T09:00:00+00:00"


@pytest.fixture(scope="module")
def graph(spark):
    users = [
        ("m1", "manager", ts("05-01")),
        ("m2", "manager", ts("05-20")),
        ("m3", "manager", ts("06-02")),
        ("m4", "manager", ts("06-02")),
        ("r1", "reportee", ts("05-01")),
        ("r2", "reportee", ts("05-01")),
        ("r3", "reportee", ts("05-01")),
    ]
    users_df = spark.createDataFrame(
        [(i, i, f"name {i}", f"{i}@example.test", role, None, None, None, None, c, c) for i, role, c in users],
        "id string, authUserId string, fullName string, email string, role string, orgName string, "
        "jobTitle string, linkedinUrl string, birthday string, createdAt string, updatedAt string",
    )
    boards = [("b1", "m1"), ("b2", "m1"), ("b3", "m2"), ("b4", "m3")]
    boards_df = spark.createDataFrame(
        [(b, m, f"board {b}", None, "code", None, None, ts("05-01"), ts("05-01")) for b, m in boards],
        "id string, managerId string, name string, description string, inviteCode string, "
        "inviteCodeExpiresAt string, reviewDate string, createdAt string, updatedAt string",
    )
    members = [("b1", "m1"), ("b1", "r1"), ("b1", "r1"), ("b1", "r2"), ("b2", "r1"), ("b3", "r3")]
    memberships_df = spark.createDataFrame(
        [(f"ms{i}", b, u, ts("05-02")) for i, (b, u) in enumerate(members)],
        "id string, boardId string, userId string, joinedAt string",
    )
    entries = [
        ("e1", "b1", "r1", "draft", "05-30"),
        ("e2", "b1", "r1", "published", "05-31"),
        ("e3", "b2", "r1", "published", "06-16"),
        ("e4", "b1", "m1", "published", "06-29"),
        ("e5", "b3", "r3", "pending_approval", "05-31"),
        ("e6", "b4", "m3", "published", "06-30"),
        ("e7", "bX", "r2", "published", "06-10"),
    ]
    entry_rows = [
        (e, b, emp, emp, "shared", "impact", "t", None, f"2026-{d}", st, None, None, None, ts(d), ts(d))
        for e, b, emp, st, d in entries
    ]
    entries_df = spark.createDataFrame(
        entry_rows + entry_rows[:1],
        "id string, boardId string, employeeId string, createdByUserId string, visibility string, "
        "category string, title string, description string, entryDate string, status string, "
        "certificationUrl string, goalTag string, managerNote string, createdAt string, updatedAt string",
    )
    subs = [
        ("s1", "m1", "pro", "annual", "active", "False", ts("05-01", 2027), ts("05-01")),
        ("s2", "m1", "pro_plus", "annual", "active", "False", ts("06-01", 2027), ts("06-01")),
        ("s3", "m1", "pro", "monthly", "canceled", "False", ts("07-01", 2027), ts("06-10")),
        ("s4", "m2", "pro_plus", "monthly", "past_due", "False", ts("06-20"), ts("05-20")),
        ("s5", "m2", "pro", "monthly", "expired", "False", ts("06-25"), ts("06-01")),
        ("s6", "m2", "free", "monthly", "canceled", "False", ts("06-21"), ts("06-05")),
        ("s7", "m3", "pro", "monthly", "complimentary", "True", None, ts("06-02")),
        ("s8", "m3", "pro", "monthly", "active", "True", ts("07-03"), ts("06-03")),
    ]
    subs_df = spark.createDataFrame(
        [(s, u, None, None, p, c, st, end, comp, cr, cr) for s, u, p, c, st, comp, end, cr in subs],
        "id string, user_id string, dodo_customer_id string, dodo_subscription_id string, plan string, "
        "billing_cycle string, status string, current_period_end string, is_complimentary string, "
        "created_at string, updated_at string",
    )
    raw = {
        "users": users_df,
        "boards": boards_df,
        "memberships": memberships_df,
        "entries": entries_df,
        "subscriptions": subs_df,
    }
    return ModelGraph(spark, raw, as_of="2026-06-30")


def test_team_sizes(graph):
    got = {r.board_id: r.team_size for r in graph.int_board_team_size.collect()}
    assert got == {"b1": 2, "b2": 1, "b3": 1, "b4": 0}


def test_entry_flags(graph):
    got = {r.entry_id: (r.is_self_entry, r.is_first_entry) for r in graph.int_entries_enriched.collect()}
    assert got == {
        "e1": (False, False),
        "e2": (False, True),
        "e3": (False, False),
        "e4": (True, True),
        "e5": (False, False),
        "e6": (True, True),
        "e7": (False, True),
    }


def test_only_exact_repeats_of_entries_collapse(spark):
    """Made-up broken rows: an id with two contents, and missing ids."""
    text = "entry_id string, board_id string, employee_id string, created_by_user_id string, category string, status string, visibility string"
    rows = [("e1", "win"), ("e1", "win"), ("e1", "note"), (None, "win"), (None, "note")]
    day = dt.date(2026, 1, 5)
    entries = spark.createDataFrame(
        [(i, "b1", "u1", "u1", c, "draft", "team", day, dt.datetime(2026, 1, 5)) for i, c in rows],
        f"{text}, entry_date date, created_at timestamp",
    )
    boards = spark.createDataFrame([("b1", "m1")], "board_id string, manager_id string")
    got = [(r.entry_id, r.category) for r in int_entries_enriched(entries, boards).collect()]
    assert len(got) == 4 and set(got) == set(rows)


def test_subscription_transitions_and_revenue(graph):
    got = {r.subscription_id: (r.mrr_amount, r.transition_type) for r in graph.fct_subscriptions.collect()}
    assert got == {
        "s1": (Decimal("8.33"), "new"),
        "s2": (Decimal("12.50"), "upgrade"),
        "s3": (Decimal("0.00"), "churn"),
        "s4": (Decimal("0.00"), "new"),
        "s5": (Decimal("0.00"), "churn"),
        "s6": (Decimal("0.00"), "downgrade"),
        "s7": (Decimal("0.00"), "new"),
        "s8": (Decimal("0.00"), "unchanged"),
    }
    current = {r.user_id: r.subscription_id for r in graph.int_subscriptions_current.collect()}
    assert current == {"m1": "s2", "m2": "s5", "m3": "s8"}


def test_managers_and_health(graph):
    dims = {r.manager_id: r for r in graph.dim_managers.collect()}
    health = {r.manager_id: r for r in graph.mart_manager_health.collect()}
    expected = {
        "m1": ("pro_plus", True, 3, True, D(2026, 6, 16), 3, 2, 14, "healthy"),
        "m2": ("pro", False, 1, False, D(2026, 5, 31), 1, 1, 30, "at_risk"),
        "m3": ("pro", False, 0, False, None, 0, 0, None, "churning"),
        "m4": ("free", False, 0, False, None, 0, 0, None, "churning"),
    }
    for m, (plan, paying, team, act, last, count, recent, days, status) in expected.items():
        d, h = dims[m], health[m]
        assert (d.current_plan, d.is_paying, d.team_size, d.is_activated, d.last_entry_at, d.entry_count) == (
            plan, paying, team, act, last, count,
        )
        assert (h.entries_30d, h.days_since_last_entry, h.health_status) == (recent, days, status)


def test_health_moves_with_as_of(spark, graph):
    later = ModelGraph(spark, graph.raw, as_of="2026-07-01")
    status = {r.manager_id: r.health_status for r in later.mart_manager_health.collect()}
    assert status["m1"] == "at_risk" and status["m2"] == "churning"


def test_metrics(graph):
    m = graph.metrics.query(
        ["total_managers", "active_managers", "paying_managers", "total_team_size_metric", "avg_team_size",
         "conversion_rate", "team_entries", "published_entries", "feature_adoption", "entries_per_manager",
         "team_adoption_rate", "mrr", "new_subscriptions", "churn_count_metric", "churn_rate"]
    ).collect()[0]
    assert (m.total_managers, m.active_managers, m.paying_managers, m.total_team_size_metric) == (4, 1, 1, 4)
    assert m.avg_team_size == 1.0 and m.conversion_rate == 0.25
    assert (m.team_entries, m.published_entries, m.feature_adoption) == (5, 3, 4)
    assert m.entries_per_manager == 1.25 and m.team_adoption_rate == 0.75
    assert m.mrr == Decimal("20.83") and (m.new_subscriptions, m.churn_count_metric) == (3, 2)
    assert abs(m.churn_rate - 2 / 3) < 1e-12


def test_month_to_date(spark, graph):
    spine = time_spine(spark, D(2026, 4, 28), D(2026, 6, 5))
    got = {r.metric_time__day: r.new_managers_mtd for r in graph.metrics.cumulative("new_managers_mtd", spine).collect()}
    assert got[D(2026, 4, 30)] == 0
    assert got[D(2026, 5, 1)] == 1 and got[D(2026, 5, 19)] == 1
    assert got[D(2026, 5, 20)] == 2 and got[D(2026, 5, 31)] == 2
    assert got[D(2026, 6, 1)] == 0 and got[D(2026, 6, 2)] == 2 and got[D(2026, 6, 5)] == 2


def test_null_pricing_cases(spark):
    # Made-up single rows for the NULL rules of the revenue and paying flags.
    from tallyboard.plans.models import int_subscriptions_current
    from tallyboard.functions.pricing import price_list

    t = dt.datetime(2026, 1, 1)
    subs = spark.createDataFrame(
        [
            ("x1", "u1", "pro", "monthly", "active", None, t, t),
            ("x2", "u2", "team", "monthly", "active", False, t, t),
            ("x3", "u3", "pro", None, "active", False, t, t),
        ],
        "subscription_id string, user_id string, plan string, billing_cycle string, status string, "
        "is_complimentary boolean, current_period_end timestamp, updated_at timestamp",
    )
    got = {r.user_id: (r.mrr_amount, r.is_paying) for r in int_subscriptions_current(subs, price_list(spark)).collect()}
    assert got == {"u1": (Decimal("0.00"), None), "u2": (None, False), "u3": (Decimal("10.00"), True)}
