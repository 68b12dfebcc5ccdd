"""Managers and their teams over time: daily health, monthly trends, and the way from sign-up to payment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.operators.as_of import as_of
from tallyboard.operators.medians import exact_median
from tallyboard.plans.models import recency_band
from tallyboard.plans.revenue import FIRST_MONTH, LAST_MONTH

FIRST_DAY, LAST_DAY = dt.date(2024, 1, 1), dt.date(2026, 12, 31)


def manager_health_history(users: DataFrame, enriched: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Each manager's health band on every day since sign-up, with the band of the day before.

    A manager's distinct entry dates cut time into stretches with the same last
    entry; only these are spread over days, so entries never meet days.
    """
    managers = users.where("role = 'manager'").select(
        F.col("user_id").alias("manager_id"), F.greatest(F.to_date("created_at"), F.lit(first)).alias("_from")
    )
    dates = enriched.where(~F.col("is_self_entry") & (F.col("entry_date") <= F.lit(last))).select("manager_id", "entry_date").distinct()
    # The row without a date is the stretch before the first entry.
    marks = managers.join(
        dates.unionByName(managers.select("manager_id", F.lit(None).cast("date").alias("entry_date"))), "manager_id"
    )
    by_date = Window.partitionBy("manager_id").orderBy(F.col("entry_date").asc_nulls_first())
    stretches = marks.select(
        "manager_id",
        F.col("entry_date").alias("last_entry_at"),
        F.lag("entry_date").over(by_date).alias("_before"),
        "_from",
        F.greatest("_from", "entry_date").alias("_start"),
        F.coalesce(F.date_sub(F.lead("entry_date").over(by_date), 1), F.lit(last)).alias("_end"),
    ).where("_start <= _end")
    days = stretches.withColumn("day", F.explode(F.sequence("_start", "_end")))
    gap = F.datediff("day", "last_entry_at")
    # On the day of an entry, the day before still looked back to the entry before.
    earlier = F.when(F.col("day") == F.col("last_entry_at"), F.col("_before")).otherwise(F.col("last_entry_at"))
    days = days.withColumns({"days_since_last_entry": gap, "_gap_before": F.datediff(F.date_sub("day", 1), earlier)})
    return days.select(
        "manager_id",
        "day",
        "last_entry_at",
        "days_since_last_entry",
        recency_band("days_since_last_entry").alias("health_status"),
        F.when(F.col("day") > F.col("_from"), recency_band("_gap_before")).alias("previous_status"),
    )


def manager_metric_trends(users: DataFrame, entries: DataFrame) -> DataFrame:
    """Each manager's monthly entry metrics against the month and the year before, months without entries included."""
    team, published = ~F.col("is_self_entry"), F.col("status") == "published"
    metrics = {
        "team_entries": team,
        "published_entries": team & published,
        "feature_adoption": F.col("is_first_entry") & published,
    }
    month = F.trunc("entry_date", "month").alias("month")
    counts = entries.groupBy("manager_id", month).agg(*[F.count_if(rule).alias(name) for name, rule in metrics.items()])
    months = F.explode(F.sequence(F.lit(FIRST_MONTH), F.lit(LAST_MONTH), F.expr("interval 1 month")))
    managers = users.where("role = 'manager'").select(F.col("user_id").alias("manager_id"), months.alias("month"))
    values = [F.struct(F.lit(name).alias("metric"), F.coalesce(name, F.lit(0)).alias("value")) for name in metrics]
    dense = managers.join(counts, ["manager_id", "month"], "left").select("manager_id", "month", F.inline(F.array(*values)))
    in_order = Window.partitionBy("manager_id", "metric").orderBy("month")
    change = F.col("value") - F.col("previous_value")
    return dense.select(
        "manager_id",
        "metric",
        "month",
        "value",
        F.lag("value").over(in_order).alias("previous_value"),
        F.lag("value", 12).over(in_order).alias("year_ago_value"),
    ).select("*", change.alias("change"), F.try_divide(change, "previous_value").alias("change_rate"))


def activation_funnel(managers: DataFrame, boards: DataFrame, enriched: DataFrame) -> DataFrame:
    """How many of each month's new managers have a board, a team, activity and a paid plan, and the median days to activation."""
    owners = boards.select("manager_id", F.lit(True).alias("_board")).distinct()
    published = enriched.where(~F.col("is_self_entry") & (F.col("status") == "published"))
    firsts = published.groupBy("manager_id").agg(F.min("entry_date").alias("_first"))
    new = managers.join(owners, "manager_id", "left").join(firsts, "manager_id", "left").select(
        F.trunc("signup_date", "month").alias("signup_month"),
        "_board",
        "team_size",
        "is_activated",
        "is_paying",
        F.when(F.col("is_activated"), F.datediff("_first", "signup_date")).alias("_days"),
    )
    stages = new.groupBy("signup_month").agg(
        F.count("*").alias("managers"),
        F.count("_board").alias("with_board"),
        F.count_if(F.col("team_size") > 0).alias("with_team"),
        F.count_if("is_activated").alias("activated"),
        F.count_if("is_paying").alias("paying"),
    )
    return stages.join(exact_median(new, "signup_month", "_days", "median_days_to_activation"), "signup_month", "left")


def org_activity_history(entries: DataFrame, history: DataFrame) -> DataFrame:
    """Entries and their authors by month and the organisation and job title held when each entry was logged.

    ``history`` is the type-2 history of users. An entry older than its
    employee's first version takes that version; without a history both are
    NULL, which is a group of its own. Copies of an entry count once.
    """
    versions = Window.partitionBy("user_id").orderBy("valid_from", "scd_id")
    # A missing start sorts before every time, so the first version has always been in force.
    since = F.when(F.row_number().over(versions) > 1, F.col("valid_from"))
    held = history.select(F.col("user_id").alias("employee_id"), since.alias("since"), "scd_id", "org_name", "job_title")
    logged = entries.select("entry_id", "employee_id", "created_at").distinct()
    return (
        as_of(logged, held, "employee_id", "created_at", ["since", "scd_id"], ["org_name", "job_title"])
        .groupBy(F.trunc("created_at", "month").alias("month"), "org_name", "job_title")
        .agg(F.count("*").alias("entries"), F.count_distinct("employee_id").alias("employees"))
    )
