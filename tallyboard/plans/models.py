"""Intermediate models and marts of the work-journal domain.

Every model is a pure function of DataFrames. Aggregation happens before the
joins that would otherwise fan rows out, hot keys are handled by aggregates
with partial aggregation, and the price list (three rows, fixed) is the only
explicit broadcast; adaptive execution picks the strategy for the other joins
from measured sizes, and ``join_lookup`` lets it split the rows of a hot board.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.pricing import PAID_PLANS, mrr_amount, plan_rank
from tallyboard.operators.lookup import join_lookup
from tallyboard.operators.ordering import asc, desc
from tallyboard.operators.rows import first_event_flag, latest_per_key, previous_row

# Minimum staged columns each model reads, so scans and shuffles carry no
# wide text columns (descriptions, messages) they do not need.
ENTRY_COLUMNS = [
    "entry_id",
    "board_id",
    "employee_id",
    "created_by_user_id",
    "category",
    "status",
    "visibility",
    "entry_date",
    "created_at",
]


def int_board_team_size(boards: DataFrame, memberships: DataFrame) -> DataFrame:
    """Team size of every board row: distinct members other than its manager.

    Memberships are reduced to distinct (board, user) pairs first, which
    collapses repeated memberships map-side, then matched to their board. A
    board with no other member, or a NULL manager, gets 0.
    """
    b = boards.select("board_id", "manager_id")
    pairs = memberships.select("board_id", "user_id").where(F.col("user_id").isNotNull()).distinct()
    members = (
        pairs.join(b.select("board_id", F.col("manager_id").alias("_mgr")).distinct(), "board_id", "inner")
        .where(F.col("user_id") != F.col("_mgr"))
        .groupBy("board_id")
        .agg(F.count(F.lit(1)).alias("team_size"))
    )
    return b.join(members, "board_id", "left").select(
        "board_id", "manager_id", F.coalesce(F.col("team_size"), F.lit(0)).cast("bigint").alias("team_size")
    )


def int_entries_enriched(entries: DataFrame, boards: DataFrame) -> DataFrame:
    """One row per entry with its board's manager and two flags.

    ``is_self_entry``: employee and manager are both known and equal.
    ``is_first_entry``: the employee's first published entry by entry date,
    creation time (NULLs last) and entry id, across boards, self-entries included.
    Exact repeated entry rows count once; different rows that share an id all stay,
    so that checks can find them.
    """
    e = entries.select(*ENTRY_COLUMNS).distinct()
    managers = (
        boards.select(F.col("board_id").alias("_board"), "manager_id").where(F.col("_board").isNotNull()).dropDuplicates(["_board"])
    )
    enriched = join_lookup(e, managers, "board_id", "_board").withColumn(
        "is_self_entry",
        F.coalesce(F.col("employee_id") == F.col("manager_id"), F.lit(False)),
    )
    flagged = first_event_flag(
        enriched,
        group="employee_id",
        order=[asc("entry_date"), asc("created_at"), asc("entry_id")],
        id_column="entry_id",
        eligible=F.col("status") == "published",
        flag="is_first_entry",
    )
    return flagged.select(
        "entry_id",
        "board_id",
        "employee_id",
        "created_by_user_id",
        "manager_id",
        "category",
        "status",
        "visibility",
        "entry_date",
        "created_at",
        "is_self_entry",
        "is_first_entry",
    )


def _priced(subscriptions: DataFrame, prices: DataFrame) -> DataFrame:
    return subscriptions.join(F.broadcast(prices.dropDuplicates(["plan"])), "plan", "left").withColumn("mrr_amount", mrr_amount())


def int_subscriptions_current(subscriptions: DataFrame, prices: DataFrame) -> DataFrame:
    """Each subscribed user's current subscription (NULL user_id is one group).

    The current row is the active one first, then the latest period end, then
    the latest update (NULLs last), then the smallest subscription id. Chosen
    by an arg-min aggregate, so a user with very many rows costs no window sort.
    """
    cols = [
        "subscription_id",
        "plan",
        "billing_cycle",
        "status",
        "is_complimentary",
        "current_period_end",
    ]
    s = subscriptions.select("user_id", "updated_at", *cols).withColumn(
        "_not_active", F.when(F.col("status") == "active", F.lit(0)).otherwise(F.lit(1))
    )
    current = latest_per_key(
        s,
        key=["user_id"],
        order=[asc("_not_active"), desc("current_period_end"), desc("updated_at"), asc("subscription_id")],
        columns=cols,
    )
    priced = _priced(current, prices)
    is_active = F.col("status") == "active"
    return priced.select(
        "user_id",
        "subscription_id",
        F.col("plan").alias("current_plan"),
        "billing_cycle",
        "status",
        "is_complimentary",
        "current_period_end",
        is_active.alias("is_active"),
        (is_active & ~F.col("is_complimentary") & F.col("plan").isin(*PAID_PLANS)).alias("is_paying"),
        "mrr_amount",
    )


SUBSCRIPTION_ORDER = [asc("created_at"), asc("updated_at"), asc("subscription_id")]
LAPSED = ("canceled", "expired")


def subscription_steps(subscriptions: DataFrame, prices: DataFrame) -> DataFrame:
    """Every subscription row, priced and classified, with its times and the previous row's plan and status.

    Previous row: same user_id (NULL is one group), by created_at, updated_at,
    subscription_id ascending with NULLs last. First match wins: no previous
    row is ``new``; a canceled or expired row after a row that was neither is
    ``churn``; a higher plan rank is ``upgrade``, a lower one ``downgrade``;
    otherwise ``unchanged``.
    """
    s = subscriptions.select(
        "subscription_id",
        "user_id",
        "plan",
        "billing_cycle",
        "status",
        "is_complimentary",
        "current_period_end",
        "created_at",
        "updated_at",
    ).withColumn("_rank", plan_rank("plan"))
    with_prev = previous_row(
        s,
        key="user_id",
        order=SUBSCRIPTION_ORDER,
        carry=["plan", "status", "_rank"],
    )
    transition = (
        F.when(~F.col("has_prev_row"), F.lit("new"))
        .when(
            F.col("status").isin(*LAPSED)
            & F.col("prev_status").isNotNull()
            & ~F.col("prev_status").isin(*LAPSED),
            F.lit("churn"),
        )
        .when(F.col("_rank") > F.col("prev__rank"), F.lit("upgrade"))
        .when(F.col("_rank") < F.col("prev__rank"), F.lit("downgrade"))
        .otherwise(F.lit("unchanged"))
    )
    return _priced(with_prev, prices).withColumn("transition_type", transition)


def fct_subscriptions(subscriptions: DataFrame, prices: DataFrame) -> DataFrame:
    """The subscription fact table: every subscription row with its revenue and transition."""
    return subscription_steps(subscriptions, prices).select(
        "subscription_id",
        "user_id",
        "plan",
        "billing_cycle",
        "status",
        "is_complimentary",
        "current_period_end",
        "mrr_amount",
        "transition_type",
    )


def dim_managers(
    users: DataFrame,
    team_sizes: DataFrame,
    enriched: DataFrame,
    current_subs: DataFrame,
) -> DataFrame:
    """One row per user whose role is exactly ``manager``.

    Team size sums the board team sizes of the manager's boards (a person on
    two boards counts twice). Entry activity covers the manager's non-self
    entries of any status. Plan and paying flag come from the current
    subscription, defaulting to ``free`` and false.
    """
    managers = users.where(F.col("role") == "manager").select(
        F.col("user_id").alias("manager_id"),
        "email",
        F.to_date("created_at").alias("signup_date"),
    )
    teams = team_sizes.groupBy("manager_id").agg(F.sum("team_size").alias("_team_size"))
    activity = (
        enriched.where(~F.col("is_self_entry"))
        .groupBy("manager_id")
        .agg(
            F.count(F.lit(1)).alias("_entry_count"),
            F.max("entry_date").alias("last_entry_at"),
            F.bool_or(F.col("status") == "published").alias("_activated"),
        )
    )
    subs = current_subs.select(F.col("user_id").alias("manager_id"), "current_plan", "is_paying")
    return (
        managers.join(teams, "manager_id", "left")
        .join(activity, "manager_id", "left")
        .join(subs, "manager_id", "left")
        .select(
            "manager_id",
            "email",
            "signup_date",
            F.coalesce(F.col("current_plan"), F.lit("free")).alias("current_plan"),
            F.coalesce(F.col("is_paying"), F.lit(False)).alias("is_paying"),
            F.coalesce(F.col("_team_size"), F.lit(0)).cast("bigint").alias("team_size"),
            F.coalesce(F.col("_activated"), F.lit(False)).alias("is_activated"),
            "last_entry_at",
            F.coalesce(F.col("_entry_count"), F.lit(0)).cast("bigint").alias("entry_count"),
        )
    )


def dim_teams(boards: DataFrame, team_sizes: DataFrame, current_subs: DataFrame) -> DataFrame:
    """One row per board row with team size and the manager's current plan."""
    sizes = team_sizes.select("board_id", F.col("team_size").alias("_team_size")).dropDuplicates(["board_id"])
    plans = current_subs.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("manager_id"), F.col("current_plan").alias("_plan")
    )
    return (
        boards.select("board_id", "manager_id", "name", "created_at")
        .join(sizes, "board_id", "left")
        .join(plans, "manager_id", "left")
        .select(
            "board_id",
            "manager_id",
            F.col("name").alias("team_name"),
            F.to_date("created_at").alias("created_date"),
            F.coalesce(F.col("_team_size"), F.lit(0)).cast("bigint").alias("team_size"),
            F.coalesce(F.col("_plan"), F.lit("free")).alias("manager_plan"),
        )
    )


def fct_entries(enriched: DataFrame) -> DataFrame:
    """The entry fact table: the enriched entries without creator and creation time."""
    return enriched.select(
        "entry_id",
        "board_id",
        "employee_id",
        "manager_id",
        "category",
        "status",
        "visibility",
        "entry_date",
        "is_self_entry",
        "is_first_entry",
    )


def recency_band(days: str, churning_after: int = 30, at_risk_after: int = 14):
    """``churning`` when unknown or above ``churning_after`` days, ``at_risk`` above ``at_risk_after``."""
    d = F.col(days)
    return (
        F.when(d.isNull() | (d > churning_after), F.lit("churning"))
        .when(d > at_risk_after, F.lit("at_risk"))
        .otherwise(F.lit("healthy"))
    )


def mart_manager_health(managers: DataFrame, enriched: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Manager health on ``as_of``.

    ``entries_30d`` counts non-self entries dated on or after ``as_of`` minus
    30 days (no upper bound, any status). ``days_since_last_entry`` is the gap
    from the last entry date. 14 days is healthy, 30 at risk, more churning.
    """
    day = F.lit(as_of).cast("date")
    recent = (
        enriched.where(~F.col("is_self_entry") & (F.col("entry_date") >= F.date_sub(day, 30)))
        .groupBy("manager_id")
        .agg(F.count(F.lit(1)).alias("_recent"))
    )
    out = managers.select("manager_id", "last_entry_at", "team_size", "current_plan").join(
        recent, "manager_id", "left"
    )
    out = out.withColumn("days_since_last_entry", F.datediff(day, F.col("last_entry_at")))
    return out.select(
        "manager_id",
        "last_entry_at",
        F.coalesce(F.col("_recent"), F.lit(0)).cast("bigint").alias("entries_30d"),
        "team_size",
        "current_plan",
        "days_since_last_entry",
        recency_band("days_since_last_entry").alias("health_status"),
    )
