"""Named jobs over a folder of raw tables: models, metrics and metric reports.

Each function takes a session and the folder holding the raw Parquet tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators.as_of import as_of
from tallyboard.operators.ordering import asc
from tallyboard.operators.rows import numbered
from tallyboard.operators.tables import snapshot
from tallyboard.plans import forecast, revenue, teams
from tallyboard.plans.models import subscription_steps
from tallyboard.session import configure
from tallyboard.sources.raw import read_table
from tallyboard.plans.graph import DEFAULT_AS_OF, ModelGraph
from tallyboard.plans.semantic import TOTAL_METRICS
from tallyboard.plans.staging import SOURCE_OF, stage, staged_columns

RAW_TABLES = tuple(SOURCE_OF.values()) + ("users_next",)


class _LazyTables(dict):
    """Raw tables of a folder, scanned on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self._spark, self._folder = spark, folder

    def __missing__(self, name: str) -> DataFrame:
        df = read_table(self._spark, self._folder, name)
        self[name] = df
        return df


def graph(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF) -> ModelGraph:
    """The model graph over the raw tables of ``folder``."""
    configure(spark)
    return ModelGraph(spark, _LazyTables(spark, folder), as_of=as_of)


# -- staging ---------------------------------------------------------------
def stg_users(spark, folder):
    return graph(spark, folder).model("stg_users")


def stg_boards(spark, folder):
    return graph(spark, folder).model("stg_boards")


def stg_memberships(spark, folder):
    return graph(spark, folder).model("stg_memberships")


def stg_entries(spark, folder):
    return graph(spark, folder).model("stg_entries")


def stg_subscriptions(spark, folder):
    return graph(spark, folder).model("stg_subscriptions")


def stg_announcements(spark, folder):
    return graph(spark, folder).model("stg_announcements")


def stg_announcement_reactions(spark, folder):
    return graph(spark, folder).model("stg_announcement_reactions")


def stg_support_requests(spark, folder):
    return graph(spark, folder).model("stg_support_requests")


def stg_usage_events(spark, folder):
    return graph(spark, folder).model("stg_usage_events")


# -- intermediate models and marts -------------------------------------------
def int_board_team_size(spark, folder):
    return graph(spark, folder).int_board_team_size


def int_entries_enriched(spark, folder):
    return graph(spark, folder).int_entries_enriched


def int_subscriptions_current(spark, folder):
    return graph(spark, folder).int_subscriptions_current


def dim_managers(spark, folder):
    return graph(spark, folder).dim_managers


def dim_teams(spark, folder):
    return graph(spark, folder).dim_teams


def fct_entries(spark, folder):
    return graph(spark, folder).fct_entries


def fct_subscriptions(spark, folder):
    return graph(spark, folder).fct_subscriptions


def mart_manager_health(spark, folder):
    return graph(spark, folder).mart_manager_health


# -- single metrics ----------------------------------------------------------
def _metric(spark, folder, name: str) -> DataFrame:
    return graph(spark, folder).metrics.query([name])


def metric_total_managers(spark, folder):
    return _metric(spark, folder, "total_managers")


def metric_active_managers(spark, folder):
    return _metric(spark, folder, "active_managers")


def metric_paying_managers(spark, folder):
    return _metric(spark, folder, "paying_managers")


def metric_total_team_size_metric(spark, folder):
    return _metric(spark, folder, "total_team_size_metric")


def metric_avg_team_size(spark, folder):
    return _metric(spark, folder, "avg_team_size")


def metric_conversion_rate(spark, folder):
    return _metric(spark, folder, "conversion_rate")


def metric_team_entries(spark, folder):
    return _metric(spark, folder, "team_entries")


def metric_published_entries(spark, folder):
    return _metric(spark, folder, "published_entries")


def metric_feature_adoption(spark, folder):
    return _metric(spark, folder, "feature_adoption")


def metric_entries_per_manager(spark, folder):
    return _metric(spark, folder, "entries_per_manager")


def metric_team_adoption_rate(spark, folder):
    return _metric(spark, folder, "team_adoption_rate")


def metric_mrr(spark, folder):
    return _metric(spark, folder, "mrr")


def metric_new_subscriptions(spark, folder):
    return _metric(spark, folder, "new_subscriptions")


def metric_churn_count_metric(spark, folder):
    return _metric(spark, folder, "churn_count_metric")


def metric_churn_rate(spark, folder):
    return _metric(spark, folder, "churn_rate")


def metric_new_managers_mtd(spark, folder):
    g = graph(spark, folder)
    return g.metrics.cumulative("new_managers_mtd", g.time_spine)


# -- metric reports ------------------------------------------------------------
def metrics_totals(spark, folder):
    """All non-cumulative metrics in one row; each model aggregated on its own."""
    return graph(spark, folder).metrics.query(TOTAL_METRICS)


def metrics_by_time(spark, folder):
    """Entry metrics by week (Monday) of the entry date."""
    return graph(spark, folder).metrics.query(
        ["team_entries", "published_entries", "feature_adoption"], ["metric_time__week"]
    )


def metrics_by_dimension(spark, folder):
    """Entry metrics by category and status, with the distinct entry count."""
    return graph(spark, folder).metrics.query(
        ["team_entries", "published_entries", "total_entry_count"], ["category", "status"]
    )


def metrics_entity_join(spark, folder):
    """Revenue and churn by the current plan of the subscribing manager."""
    return graph(spark, folder).metrics.query(["mrr", "churn_count_metric"], ["manager__current_plan"])


def metrics_ratio(spark, folder):
    """Conversion rate by sign-up month, taken from the month's sums."""
    return graph(spark, folder).metrics.query(
        ["paying_managers", "total_managers", "conversion_rate"], ["metric_time__month"]
    )


def metrics_derived(spark, folder):
    """Average team size by sign-up quarter."""
    return graph(spark, folder).metrics.query(["avg_team_size"], ["metric_time__quarter"])


def metrics_cross_model(spark, folder):
    """Entries per manager and team adoption rate by month across two models."""
    return graph(spark, folder).metrics.query(
        ["team_entries", "published_entries", "total_managers", "entries_per_manager", "team_adoption_rate"],
        ["metric_time__month"],
    )


def metrics_cumulative(spark, folder):
    """Month-to-date new managers on the last day of each spine month."""
    g = graph(spark, folder)
    daily = g.metrics.cumulative("new_managers_mtd", g.time_spine)
    return daily.where(F.col("metric_time__day") == F.last_day("metric_time__day")).select(
        F.trunc("metric_time__day", "month").alias("metric_time__month"), "new_managers_mtd"
    )


def metrics_gap_fill(spark, folder):
    """Daily team entries for every spine day; days without entries are NULL."""
    g = graph(spark, folder)
    return g.metrics.gap_filled(["team_entries"], g.time_spine)


def metrics_by_fiscal_year(spark, folder):
    """Entry metrics by April-to-March financial year."""
    out = graph(spark, folder).metrics.query(["team_entries", "published_entries"], ["metric_time__fiscal_year"])
    return out.withColumnRenamed("metric_time__fiscal_year", "fiscal_year_start")


def mrr_by_month(spark, folder):
    """Raw subscriptions to revenue per month of billing period end."""
    return graph(spark, folder).metrics.query(["mrr"], ["metric_time__month"])


# -- engagement ------------------------------------------------------------------
def feature_usage_by_plan(spark, folder):
    """Distinct events and users per product feature and the plan its users are on now.

    Users without a subscription count as free. Events are reduced to one row
    per feature and user before they meet the plans.
    """
    g = graph(spark, folder)
    events = g.model("stg_usage_events").select("usage_event_id", "feature", "user_id").distinct()
    per_user = events.groupBy("feature", "user_id").agg(F.count("usage_event_id").alias("events"))
    plans = g.model("int_subscriptions_current").select("user_id", "current_plan")
    return (
        per_user.join(plans, "user_id", "left")
        .groupBy("feature", F.coalesce("current_plan", F.lit("free")).alias("current_plan"))
        .agg(F.sum("events").alias("events"), F.count("user_id").alias("users"))
    )


REACTIONS = ("thumbs_up", "heart", "tada", "eyes")


def announcement_engagement(spark, folder):
    """Reactions by type to each announcement, and to all of a board's on a row without announcement_id.

    Reactions are first counted per announcement and user, so a much-read
    announcement reaches the joins as one row per user.
    """
    g = graph(spark, folder)
    announcements = g.model("stg_announcements").select("board_id", "announcement_id")
    reaction = F.col("reaction")
    known = [F.count(F.when(reaction == r, 1)).alias(r) for r in REACTIONS]
    counts = (
        g.model("stg_announcement_reactions").groupBy("announcement_id", "user_id").agg(F.count("*").alias("reactions"), *known)
    )
    joined = announcements.join(counts, "announcement_id", "left")
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("reactions", *REACTIONS)]
    each = joined.groupBy("board_id", "announcement_id").agg(F.lit(1).cast("bigint").alias("announcements"), *totals, F.count("user_id").alias("reactors"))
    readers = joined.groupBy("board_id", "user_id").agg(*totals)
    posts = announcements.groupBy("board_id").agg(F.count("*").alias("announcements"))
    boards = readers.groupBy("board_id").agg(*totals, F.count("user_id").alias("reactors")).join(posts, "board_id")
    other = F.col("reactions") - sum((F.col(r) for r in REACTIONS), F.lit(0))
    return each.unionByName(boards.withColumn("announcement_id", F.lit(None).cast("string"))).select(
        "board_id", "announcement_id", "announcements", "reactions", *REACTIONS, other.alias("other_reactions"), "reactors"
    )


def support_load(spark, folder):
    """Support requests by week, type and whether the requester pays now; unknown requesters do not."""
    g = graph(spark, folder)
    requests = g.model("stg_support_requests").groupBy("user_id", F.to_date(F.date_trunc("week", "created_at")).alias("week"), "request_type")
    paying = g.int_subscriptions_current.select("user_id", "is_paying")
    counts = requests.agg(F.count("*").alias("requests")).join(paying, "user_id", "left")
    return counts.groupBy("week", "request_type", F.coalesce("is_paying", F.lit(False)).alias("is_paying")).agg(F.sum("requests").alias("requests"))


def usage_quota_ledger(spark, folder):
    """Every usage event with its place in the user's quarter for that feature, and the plan in force."""
    g = graph(spark, folder)
    events = g.model("stg_usage_events").select("usage_event_id", "user_id", "feature", "created_at").distinct()
    events = events.withColumn("quarter", F.trunc("created_at", "quarter"))
    order = [asc("created_at"), asc("usage_event_id")]
    placed = numbered(events, ["user_id", "feature", "quarter"], order, "used_in_quarter")
    plans = g.model("stg_subscriptions").select("user_id", F.col("created_at").alias("since"), "updated_at", "subscription_id", "plan")
    ledger = as_of(placed, plans, "user_id", "created_at", ["since", "updated_at", "subscription_id"], ["plan"])
    return ledger.withColumn("plan", F.coalesce("plan", F.lit("free")))


# -- revenue over time -------------------------------------------------------------
def _steps(spark, folder):
    g = graph(spark, folder)
    return subscription_steps(g.model("stg_subscriptions"), g.plan_pricing)


def subscription_lifecycle(spark, folder):
    """Each user's plan stages with the transition that began them and their length in days."""
    return revenue.subscription_lifecycle(_steps(spark, folder), DEFAULT_AS_OF)


def mrr_movements(spark, folder):
    """Recurring revenue of every month from opening to closing balance."""
    return revenue.mrr_movements(_steps(spark, folder))


def subscriber_retention(spark, folder):
    """How many users and how much revenue remain of each month's new payers."""
    return revenue.subscriber_retention(_steps(spark, folder))


def billed_revenue_reconciliation(spark, folder):
    """Recurring revenue of each subscription against its payments."""
    g = graph(spark, folder)
    return revenue.billed_revenue_reconciliation(g.fct_subscriptions, read_table(spark, folder, "payments"), DEFAULT_AS_OF)


# -- managers over time --------------------------------------------------------------
def manager_health_history(spark, folder):
    """Every manager's health band on every day since sign-up."""
    g = graph(spark, folder)
    return teams.manager_health_history(g.model("stg_users"), g.int_entries_enriched)


def manager_metric_trends(spark, folder):
    """Every manager's monthly metrics with the month and the year before."""
    g = graph(spark, folder)
    return teams.manager_metric_trends(g.model("stg_users"), g.fct_entries)


def activation_funnel(spark, folder):
    """How far each month's new managers got, and how long activation took."""
    g = graph(spark, folder)
    return teams.activation_funnel(g.dim_managers, g.model("stg_boards"), g.int_entries_enriched)


def org_activity_history(spark, folder):
    """Entries by month and by the organisation and job title their employee had at the time."""
    history = None
    for extract in ("users", "users_next"):
        staged = stage(read_table(spark, folder, extract), "stg_users", with_load_stamp=False)
        history = snapshot(history, staged, "user_id", "updated_at", staged_columns("stg_users"))
    return teams.org_activity_history(graph(spark, folder).model("stg_entries"), history)


def churn_forecast(spark, folder):
    """Which managers' teams will fall silent, forecast at the start of each month."""
    g = graph(spark, folder)
    return forecast.churn_forecast(g.model("stg_users"), g.model("stg_boards"), g.int_entries_enriched)


# -- data checks -----------------------------------------------------------------
def check_unique(spark, folder):
    """Entry ids that occur in more than one staged row."""
    from tallyboard.operators.checks import unique

    return unique(graph(spark, folder).model("stg_entries"), "entry_id")


def check_not_null(spark, folder):
    """Boards without a manager, reported by board id."""
    from tallyboard.operators.checks import not_null

    return not_null(graph(spark, folder).model("stg_boards"), "manager_id", ["board_id"])


def check_accepted_values(spark, folder):
    """Subscription statuses outside the known list."""
    from tallyboard.operators.checks import accepted_values
    from tallyboard.plans.checks import SUBSCRIPTION_STATUSES

    return accepted_values(graph(spark, folder).model("stg_subscriptions"), "status", list(SUBSCRIPTION_STATUSES))


def check_relationships(spark, folder):
    """Entries whose board does not exist."""
    from tallyboard.operators.checks import relationships

    g = graph(spark, folder)
    return relationships(g.model("stg_entries"), "board_id", g.model("stg_boards"), "board_id", ["entry_id", "board_id"])


def check_mrr_never_negative(spark, folder):
    from tallyboard.plans.checks import mrr_never_negative

    return mrr_never_negative(graph(spark, folder).fct_subscriptions)


def check_active_lte_total(spark, folder):
    from tallyboard.plans.checks import active_lte_total

    g = graph(spark, folder)
    return active_lte_total(g.mart_manager_health, g.dim_managers)


FRESHNESS_AS_OF = "2027-01-01T12:00:00Z"


def check_source_freshness(spark, folder, as_of: str = FRESHNESS_AS_OF):
    from tallyboard.plans.checks import source_freshness
    from tallyboard.plans.graph import STAGING_MODELS

    g = graph(spark, folder)
    return source_freshness({name: g.model(name) for name in STAGING_MODELS}, as_of)
