"""Reference SQL for the models and metric reports, for testing against DuckDB.

Each ``sql/<name>.sql`` file states one model or report over the models it
names, in plain SQL written independently of the DataFrame code (windows and
correlated subqueries where the DataFrame code uses aggregates). A full
statement for a name puts every model it depends on in front as a ``WITH``
clause, so it runs over the raw tables alone.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

_STAGING = [
    "stg_users",
    "stg_boards",
    "stg_memberships",
    "stg_entries",
    "stg_subscriptions",
    "stg_announcements",
    "stg_announcement_reactions",
    "stg_support_requests",
    "stg_usage_events",
]
_MANAGERS = ["dim_managers"]
_ENTRIES = ["fct_entries"]
_SUBS = ["fct_subscriptions"]

# Models each statement reads directly.
DEPENDS: dict[str, list[str]] = {
    **{name: [] for name in _STAGING},
    "plan_pricing": [],
    "time_spine": [],
    "int_board_team_size": ["stg_boards", "stg_memberships"],
    "int_entries_enriched": ["stg_entries", "stg_boards"],
    "int_subscriptions_current": ["stg_subscriptions", "plan_pricing"],
    "dim_managers": ["stg_users", "int_board_team_size", "int_entries_enriched", "int_subscriptions_current"],
    "dim_teams": ["stg_boards", "int_board_team_size", "int_subscriptions_current"],
    "fct_entries": ["int_entries_enriched"],
    "fct_subscriptions": ["stg_subscriptions", "plan_pricing"],
    "mart_manager_health": ["dim_managers", "int_entries_enriched"],
    "metric_total_managers": _MANAGERS,
    "metric_active_managers": _MANAGERS,
    "metric_paying_managers": _MANAGERS,
    "metric_total_team_size_metric": _MANAGERS,
    "metric_avg_team_size": _MANAGERS,
    "metric_conversion_rate": _MANAGERS,
    "metric_team_entries": _ENTRIES,
    "metric_published_entries": _ENTRIES,
    "metric_feature_adoption": _ENTRIES,
    "metric_entries_per_manager": _ENTRIES + _MANAGERS,
    "metric_team_adoption_rate": _ENTRIES + _MANAGERS,
    "metric_mrr": _SUBS,
    "metric_new_subscriptions": _SUBS,
    "metric_churn_count_metric": _SUBS,
    "metric_churn_rate": _SUBS,
    "metric_new_managers_mtd": _MANAGERS + ["time_spine"],
    "metrics_totals": _MANAGERS + _ENTRIES + _SUBS,
    "metrics_by_time": _ENTRIES,
    "metrics_by_dimension": _ENTRIES,
    "metrics_entity_join": _SUBS + _MANAGERS,
    "metrics_ratio": _MANAGERS,
    "metrics_derived": _MANAGERS,
    "metrics_cross_model": _ENTRIES + _MANAGERS,
    "metrics_cumulative": _MANAGERS + ["time_spine"],
    "metrics_gap_fill": _ENTRIES + ["time_spine"],
    "metrics_by_fiscal_year": _ENTRIES,
    "mrr_by_month": _SUBS,
    "feature_usage_by_plan": ["stg_usage_events", "int_subscriptions_current"],
    "announcement_engagement": ["stg_announcements", "stg_announcement_reactions"],
    "support_load": ["stg_support_requests", "int_subscriptions_current"],
    "subscription_lifecycle": ["stg_subscriptions", "fct_subscriptions"],
    "user_revenue": ["stg_subscriptions", "fct_subscriptions"],
    "mrr_movements": ["user_revenue"],
    "subscriber_retention": ["user_revenue"],
    "billed_revenue_reconciliation": _SUBS,
    "manager_health_history": ["stg_users", "int_entries_enriched"],
    "manager_metric_trends": ["stg_users", "fct_entries"],
    "activation_funnel": ["dim_managers", "stg_boards", "int_entries_enriched"],
    "org_activity_history": ["stg_users", "stg_entries"],
    "usage_quota_ledger": ["stg_usage_events", "stg_subscriptions"],
    "check_unique": ["stg_entries"],
    "check_not_null": ["stg_boards"],
    "check_accepted_values": ["stg_subscriptions"],
    "check_relationships": ["stg_entries", "stg_boards"],
    "check_mrr_never_negative": _SUBS,
    "check_active_lte_total": ["mart_manager_health", "dim_managers"],
    "check_source_freshness": _STAGING,
}


@cache
def statement_body(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _ordered_deps(name: str, seen: list[str]) -> None:
    for dep in DEPENDS[name]:
        if dep not in seen:
            _ordered_deps(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    """A self-contained statement for ``name`` over the raw tables."""
    deps: list[str] = []
    _ordered_deps(name, deps)
    body = statement_body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{statement_body(d)}\n)" for d in deps)
    return f"WITH {ctes}\n{body}" if not body.lstrip().upper().startswith("WITH ") else (
        f"WITH {ctes},\n{body.lstrip()[5:]}"
    )


def reference_names() -> list[str]:
    return [n for n in DEPENDS if (SQL_DIR / f"{n}.sql").exists()]
