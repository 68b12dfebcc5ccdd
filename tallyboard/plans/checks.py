"""The declared data checks of the domain, its two custom checks and source freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.checks import Check, run_checks

SUBSCRIPTION_STATUSES = ("active", "canceled", "past_due", "expired", "complimentary")
PLANS = ("free", "pro", "pro_plus")


def mrr_never_negative(fct_subscriptions: DataFrame) -> DataFrame:
    """Subscription rows whose revenue is below zero (NULL is not a violation)."""
    return fct_subscriptions.where(F.col("mrr_amount") < 0).select("subscription_id", "mrr_amount")


def active_lte_total(health: DataFrame, managers: DataFrame) -> DataFrame:
    """One row when non-churning health rows outnumber manager rows, else none.

    Each side is reduced to one row by its own aggregate; the two are put side
    by side with a union and a pick, so no join can multiply either count.
    """
    active = health.agg(
        F.count(F.when(F.col("health_status") != "churning", F.lit(1))).alias("active_count"),
        F.lit(None).cast("bigint").alias("total_count"),
    )
    total = managers.agg(
        F.lit(None).cast("bigint").alias("active_count"),
        F.count(F.lit(1)).alias("total_count"),
    )
    both = active.unionByName(total).agg(
        F.max("active_count").alias("active_count"), F.max("total_count").alias("total_count")
    )
    return both.where(F.col("active_count") > F.col("total_count"))


# Record time that tells how fresh each staged source is.
FRESHNESS_COLUMN = {
    "stg_users": "updated_at",
    "stg_boards": "updated_at",
    "stg_memberships": "joined_at",
    "stg_entries": "updated_at",
    "stg_subscriptions": "updated_at",
    "stg_announcements": "updated_at",
    "stg_announcement_reactions": "created_at",
    "stg_support_requests": "created_at",
    "stg_usage_events": "created_at",
}


def source_freshness(
    staged: dict[str, DataFrame],
    as_of: dt.datetime | str,
    warn_hours: float = 25,
    error_hours: float = 49,
    columns: dict[str, str] = FRESHNESS_COLUMN,
) -> DataFrame:
    """Newest record time of each source, its age in hours at ``as_of`` and a status.

    ``pass`` up to ``warn_hours``, ``warn`` up to ``error_hours``, ``error``
    beyond that or when a source has no record time. A limit trips only when
    exceeded; a record later than ``as_of`` has a negative age and passes.
    """
    now = F.lit(as_of).cast("timestamp")
    parts = None
    for name, df in staged.items():
        one = df.agg(F.max(columns[name]).alias("max_loaded_at")).select(
            F.lit(name).alias("source_table"), "max_loaded_at"
        )
        parts = one if parts is None else parts.unionByName(one)
    age = (F.unix_micros(now) - F.unix_micros(F.col("max_loaded_at"))) / F.lit(3_600_000_000.0)
    with_age = parts.withColumn("age_hours", age.cast("double"))
    status = (
        F.when(F.col("age_hours").isNull() | (F.col("age_hours") > error_hours), F.lit("error"))
        .when(F.col("age_hours") > warn_hours, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return with_age.select("source_table", "max_loaded_at", "age_hours", status.alias("status"))


def _u(model, column):
    return [Check(model, "unique", column), Check(model, "not_null", column)]


def _nn(model, *columns):
    return [Check(model, "not_null", c) for c in columns]


def _av(model, column, values):
    return [Check(model, "accepted_values", column, values=tuple(values))]


def _rel(model, column, parent, field):
    return [Check(model, "relationships", column, parent=parent, field=field)]


# The 95 declared checks: 93 generic ones over staging, intermediate models,
# marts, the price list and the time spine, plus two custom checks.
SUITE: list[Check] = [
    *_u("stg_users", "user_id"),
    *_av("stg_users", "role", ["manager", "reportee"]),
    *_u("stg_boards", "board_id"),
    *_u("stg_memberships", "membership_id"),
    *_nn("stg_memberships", "board_id"),
    *_rel("stg_memberships", "board_id", "stg_boards", "board_id"),
    *_nn("stg_memberships", "user_id"),
    *_rel("stg_memberships", "user_id", "stg_users", "user_id"),
    *_u("stg_entries", "entry_id"),
    *_nn("stg_entries", "board_id"),
    *_rel("stg_entries", "board_id", "stg_boards", "board_id"),
    *_av("stg_entries", "visibility", ["shared", "manager_private"]),
    *_u("stg_announcements", "announcement_id"),
    *_nn("stg_announcements", "board_id"),
    *_rel("stg_announcements", "board_id", "stg_boards", "board_id"),
    *_u("stg_announcement_reactions", "reaction_id"),
    *_av("stg_announcement_reactions", "reaction", ["thumbs_up", "heart", "tada", "eyes"]),
    *_u("stg_subscriptions", "subscription_id"),
    *_nn("stg_subscriptions", "user_id"),
    *_rel("stg_subscriptions", "user_id", "stg_users", "user_id"),
    *_av("stg_subscriptions", "plan", PLANS),
    *_av("stg_subscriptions", "status", SUBSCRIPTION_STATUSES),
    *_u("stg_support_requests", "support_request_id"),
    *_u("stg_usage_events", "usage_event_id"),
    *_u("int_entries_enriched", "entry_id"),
    *_nn("int_entries_enriched", "is_self_entry", "is_first_entry"),
    *_u("int_board_team_size", "board_id"),
    *_nn("int_board_team_size", "team_size"),
    *_u("int_subscriptions_current", "user_id"),
    *_nn("int_subscriptions_current", "is_paying", "mrr_amount"),
    *_u("dim_managers", "manager_id"),
    *_rel("dim_managers", "manager_id", "stg_users", "user_id"),
    *_nn("dim_managers", "current_plan"),
    *_av("dim_managers", "current_plan", PLANS),
    *_nn("dim_managers", "is_paying", "team_size", "is_activated", "entry_count"),
    *_u("dim_teams", "board_id"),
    *_nn("dim_teams", "manager_id"),
    *_rel("dim_teams", "manager_id", "dim_managers", "manager_id"),
    *_nn("dim_teams", "team_size", "manager_plan"),
    *_av("dim_teams", "manager_plan", PLANS),
    *_u("fct_entries", "entry_id"),
    *_nn("fct_entries", "board_id"),
    *_rel("fct_entries", "board_id", "dim_teams", "board_id"),
    *_nn("fct_entries", "status"),
    *_av("fct_entries", "status", ["draft", "pending_approval", "published"]),
    *_av("fct_entries", "visibility", ["shared", "manager_private"]),
    *_nn("fct_entries", "is_self_entry", "is_first_entry"),
    *_u("fct_subscriptions", "subscription_id"),
    *_nn("fct_subscriptions", "user_id"),
    *_rel("fct_subscriptions", "user_id", "stg_users", "user_id"),
    *_av("fct_subscriptions", "plan", PLANS),
    *_nn("fct_subscriptions", "status"),
    *_av("fct_subscriptions", "status", SUBSCRIPTION_STATUSES),
    *_nn("fct_subscriptions", "mrr_amount", "transition_type"),
    *_av("fct_subscriptions", "transition_type", ["new", "upgrade", "downgrade", "churn", "unchanged"]),
    *_u("mart_manager_health", "manager_id"),
    *_rel("mart_manager_health", "manager_id", "dim_managers", "manager_id"),
    *_nn("mart_manager_health", "entries_30d", "team_size", "health_status"),
    *_av("mart_manager_health", "health_status", ["healthy", "at_risk", "churning"]),
    *_u("plan_pricing", "plan"),
    *_av("plan_pricing", "plan", PLANS),
    *_nn("plan_pricing", "monthly_price", "annual_price"),
    *_u("time_spine", "date_day"),
    Check(
        "fct_subscriptions",
        "custom",
        name="mrr_never_negative",
        violations=lambda m: mrr_never_negative(m("fct_subscriptions")),
    ),
    Check(
        "mart_manager_health",
        "custom",
        name="active_managers_lte_total",
        violations=lambda m: active_lte_total(m("mart_manager_health"), m("dim_managers")),
    ),
]


def run_suite(models, checks: list[Check] = SUITE) -> DataFrame:
    """All declared checks over the models: ``model, check, column, failures, status``."""
    return run_checks(models, checks).orderBy("_order").drop("_order")
