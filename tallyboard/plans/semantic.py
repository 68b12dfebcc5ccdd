"""The three semantic models and sixteen metrics of the domain.

* managers (``dim_managers``): manager counts, activation, paying, team size.
* entries (``fct_entries``): team entries, published team entries, first entries.
* subscriptions (``fct_subscriptions``): revenue, new subscriptions, churn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.ratios import ratio
from tallyboard.operators.metrics import Measure, Metric, SemanticLayer, SemanticModel


def managers_model(dim_managers: DataFrame) -> SemanticModel:
    return SemanticModel(
        name="managers",
        table=dim_managers,
        primary_entity=("manager", "manager_id"),
        time_dimension="signup_date",
        dimensions=["current_plan", "is_paying", "is_activated"],
        measures=[
            Measure("manager_count", "count_distinct", column="manager_id"),
            Measure("activated_manager_count", "count_where", predicate=lambda: F.col("is_activated")),
            Measure("paying_manager_count", "count_where", predicate=lambda: F.col("is_paying")),
            Measure("total_team_size", "sum", column="team_size"),
        ],
    )


def entries_model(fct_entries: DataFrame) -> SemanticModel:
    return SemanticModel(
        name="entries",
        table=fct_entries,
        primary_entity=("entry", "entry_id"),
        time_dimension="entry_date",
        dimensions=["category", "status", "is_self_entry", "is_first_entry"],
        foreign_entities={"manager": "manager_id"},
        measures=[
            Measure("team_entry_count", "count_where", predicate=lambda: ~F.col("is_self_entry")),
            Measure(
                "published_team_entry_count",
                "count_where",
                predicate=lambda: ~F.col("is_self_entry") & (F.col("status") == "published"),
            ),
            Measure(
                "first_entry_count",
                "count_where",
                predicate=lambda: F.col("is_first_entry") & (F.col("status") == "published"),
            ),
            Measure("total_entry_count", "count_distinct", column="entry_id"),
        ],
    )


def subscriptions_model(fct_subscriptions: DataFrame) -> SemanticModel:
    return SemanticModel(
        name="subscriptions",
        table=fct_subscriptions,
        primary_entity=("subscription", "subscription_id"),
        time_dimension="current_period_end",
        dimensions=["plan", "billing_cycle", "status", "transition_type"],
        foreign_entities={"manager": "user_id"},
        measures=[
            Measure("mrr_amount", "sum", column="mrr_amount"),
            Measure("churn_count", "count_where", predicate=lambda: F.col("transition_type") == "churn"),
            Measure("new_subscription_count", "count_where", predicate=lambda: F.col("transition_type") == "new"),
        ],
    )


METRICS = [
    Metric("total_managers", "simple", measure="manager_count"),
    Metric("new_managers_mtd", "cumulative", measure="manager_count", period="month"),
    Metric("active_managers", "simple", measure="activated_manager_count"),
    Metric("paying_managers", "simple", measure="paying_manager_count"),
    Metric("total_team_size_metric", "simple", measure="total_team_size"),
    Metric(
        "avg_team_size",
        "derived",
        inputs=(("total_team_size_metric", "team_total"), ("total_managers", "manager_total")),
        expr=lambda m: ratio(m["team_total"], m["manager_total"]),
    ),
    Metric("conversion_rate", "ratio", numerator="paying_managers", denominator="total_managers"),
    Metric("team_entries", "simple", measure="team_entry_count"),
    Metric("published_entries", "simple", measure="published_team_entry_count"),
    Metric("feature_adoption", "simple", measure="first_entry_count"),
    Metric(
        "entries_per_manager",
        "derived",
        inputs=(("team_entries", "team_entries"), ("total_managers", "total_managers")),
        expr=lambda m: ratio(m["team_entries"], m["total_managers"]),
    ),
    Metric(
        "team_adoption_rate",
        "derived",
        inputs=(("published_entries", "published_entries"), ("total_managers", "total_managers")),
        expr=lambda m: ratio(m["published_entries"], m["total_managers"]),
    ),
    Metric("mrr", "simple", measure="mrr_amount"),
    Metric("new_subscriptions", "simple", measure="new_subscription_count"),
    Metric("churn_count_metric", "simple", measure="churn_count"),
    Metric("churn_rate", "ratio", numerator="churn_count_metric", denominator="new_subscriptions"),
]

# Every metric that is not cumulative, in reporting order.
TOTAL_METRICS = [
    "total_managers",
    "active_managers",
    "paying_managers",
    "total_team_size_metric",
    "avg_team_size",
    "conversion_rate",
    "team_entries",
    "published_entries",
    "feature_adoption",
    "entries_per_manager",
    "team_adoption_rate",
    "mrr",
    "new_subscriptions",
    "churn_count_metric",
    "churn_rate",
]


def semantic_layer(dim_managers: DataFrame, fct_entries: DataFrame, fct_subscriptions: DataFrame) -> SemanticLayer:
    return SemanticLayer(
        [managers_model(dim_managers), entries_model(fct_entries), subscriptions_model(fct_subscriptions)],
        METRICS,
    )
