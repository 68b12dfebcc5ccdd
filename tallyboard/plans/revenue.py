"""Revenue and subscriptions over time: plan stages, monthly movements, retention, billing.

All start from the classified subscription rows. A user's revenue at the end of
a month is that of the latest row created before it; users are reduced to one
row for each month in which something changed before anything is compared.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.operators.ordering import sort_key
from tallyboard.operators.rows import next_row, numbered
from tallyboard.plans.models import LAPSED, SUBSCRIPTION_ORDER

FIRST_MONTH, LAST_MONTH = dt.date(2024, 1, 1), dt.date(2026, 12, 1)
MONEY = "decimal(28,2)"


def _instant(day: dt.date) -> Column:
    return F.lit(day).cast("timestamp")


def subscription_lifecycle(steps: DataFrame, as_of: dt.date) -> DataFrame:
    """Runs of a user's consecutive rows with equal plan and equal lapse, numbered, with the days each lasted."""
    lapsed = {c: F.coalesce(F.col(c).isin(*LAPSED), F.lit(False)) for c in ("status", "prev_status")}
    starts = (
        ~F.col("has_prev_row") | ~F.col("plan").eqNullSafe(F.col("prev_plan")) | (lapsed["status"] != lapsed["prev_status"])
    )
    stages = steps.where(starts).select(
        "user_id", "plan", lapsed["status"].alias("is_lapsed"), "transition_type", "created_at", "updated_at", "subscription_id"
    )
    followed = next_row(numbered(stages, ["user_id"], SUBSCRIPTION_ORDER, "stage"), "user_id", SUBSCRIPTION_ORDER, ["created_at"])
    end = F.coalesce("next_created_at", _instant(as_of))
    return followed.select(
        "user_id",
        "stage",
        "plan",
        "is_lapsed",
        "transition_type",
        F.col("created_at").alias("started_at"),
        F.col("next_created_at").alias("ended_at"),
        ((F.unix_micros(end) - F.unix_micros("created_at")) / F.lit(86_400_000_000)).alias("duration_days"),
    )


def _changes(steps: DataFrame) -> DataFrame:
    """``user_id, month, amount, before, until``: revenue at the end of each month with new rows.

    Rows from before the first month count for the month before it; ``until`` is
    the month of the user's next change, or the one after the last.
    """
    past = F.lit(FIRST_MONTH - dt.timedelta(days=31)).cast("date")
    known = steps.where(F.col("created_at") < F.add_months(F.lit(LAST_MONTH), 1).cast("timestamp")).withColumn(
        "month", F.greatest(F.trunc("created_at", "month"), past)
    )
    latest = known.groupBy("user_id", "month").agg(
        F.max_by(F.coalesce("mrr_amount", F.lit(0).cast("decimal(18,2)")), sort_key(SUBSCRIPTION_ORDER, dict(known.dtypes))).alias("amount")
    )
    by_month = Window.partitionBy("user_id").orderBy("month")
    return latest.select(
        "*",
        F.coalesce(F.lag("amount").over(by_month), F.lit(0).cast("decimal(18,2)")).alias("before"),
        F.coalesce(F.lead("month").over(by_month), F.add_months(F.lit(LAST_MONTH), 1)).alias("until"),
    )


def _months(first: Column) -> Column:
    return F.explode(F.sequence(first, F.lit(LAST_MONTH), F.expr("interval 1 month")))


def mrr_movements(steps: DataFrame) -> DataFrame:
    """Opening and closing revenue of every month, and the new, added, reduced and lost revenue between them."""
    amount, before = F.col("amount"), F.col("before")
    kinds = {
        "new_mrr": (before == 0) & (amount > 0),
        "expansion_mrr": (before > 0) & (amount > before),
        "contraction_mrr": (amount > 0) & (amount < before),
        "churned_mrr": (before > 0) & (amount == 0),
    }
    sums = [F.sum(F.when(kind, F.abs(amount - before)).otherwise(0)).alias(name) for name, kind in kinds.items()]
    moved = _changes(steps).groupBy("month").agg(F.sum(amount - before).alias("_change"), *sums)
    months = moved.sparkSession.range(1).select(_months(F.add_months(F.lit(FIRST_MONTH), -1)).alias("month"))
    # From here on there is one row a month.
    closing = F.sum(F.coalesce("_change", F.lit(0))).over(Window.orderBy("month"))
    ledger = months.join(moved, "month", "left").withColumn("closing_mrr", closing)
    ledger = ledger.withColumn("opening_mrr", F.lag("closing_mrr").over(Window.orderBy("month")))
    columns = ["opening_mrr", *kinds, "closing_mrr"]
    return ledger.where(F.col("month") >= F.lit(FIRST_MONTH)).select("month", *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in columns])


def subscriber_retention(steps: DataFrame) -> DataFrame:
    """Users and revenue left of each month's new payers, for that month and all later ones."""
    paying = _changes(steps).withColumn("month", F.greatest("month", F.lit(FIRST_MONTH))).where("amount > 0 AND month < until")
    paying = paying.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    # Each stretch of paying adds at its first month and takes away after its last.
    edges = paying.select(
        "cohort_month",
        F.inline(
            F.array(
                F.struct(F.col("month"), F.lit(1).alias("users"), F.col("amount").cast(MONEY).alias("amount")),
                F.struct(F.col("until").alias("month"), F.lit(-1).alias("users"), (-F.col("amount")).cast(MONEY).alias("amount")),
            )
        ),
    )
    edges = edges.groupBy("cohort_month", "month").agg(F.sum("users").alias("_users"), F.sum("amount").alias("_amount"))
    dense = edges.select("cohort_month").distinct().select("cohort_month", _months(F.col("cohort_month")).alias("month"))
    so_far = Window.partitionBy("cohort_month").orderBy("month")
    kept = dense.join(edges, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "month",
        F.sum(F.coalesce("_users", F.lit(0))).over(so_far).alias("retained_users"),
        F.sum(F.coalesce("_amount", F.lit(0))).over(so_far).cast(MONEY).alias("retained_mrr"),
    )
    first = {c: F.first(c).over(so_far) for c in ("retained_users", "retained_mrr")}
    return kept.select(
        "cohort_month",
        "month",
        first["retained_users"].alias("cohort_users"),
        "retained_users",
        "retained_mrr",
        (F.col("retained_users") / first["retained_users"]).alias("user_retention"),
        (F.col("retained_mrr").cast("double") / first["retained_mrr"].cast("double")).alias("revenue_retention"),
    )


def billed_revenue_reconciliation(subscriptions: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Each subscription's recurring revenue against what its payments for ``as_of`` bill a month.

    Payments of unknown subscriptions have rows of their own. Copies of a payment count once.
    """
    now = _instant(as_of)
    current = (F.col("period_start").cast("timestamp") <= now) & (F.col("period_end").cast("timestamp") > now)
    amount = F.col("amount").cast("decimal(18,2)")
    monthly = F.when(F.col("billing_cycle") == "annual", F.round(amount / 12, 2)).otherwise(amount)
    billed = (
        payments.where((F.col("status") == "succeeded") & current)
        .distinct()
        .groupBy("subscription_id")
        .agg(F.sum(monthly.cast("decimal(18,2)")).cast(MONEY).alias("billed_mrr"))
    )
    known = subscriptions.select("subscription_id", "mrr_amount", F.lit(True).alias("_known"))
    both = known.join(billed, "subscription_id", "full").withColumn("billed_mrr", F.coalesce("billed_mrr", F.lit(0).cast(MONEY)))
    both = both.withColumn("difference", (F.col("billed_mrr") - F.col("mrr_amount")).cast(MONEY))
    result = (
        F.when(F.col("_known").isNull(), "unknown_subscription")
        .when(F.col("mrr_amount").isNull(), "unpriced")
        .when(F.col("difference") == 0, "matched")
        .when(F.col("billed_mrr") == 0, "unbilled")
        .when(F.col("mrr_amount") == 0, "unexpected")
        .when(F.col("difference") > 0, "overbilled")
        .otherwise("underbilled")
    )
    return both.select("subscription_id", "mrr_amount", "billed_mrr", "difference", result.alias("result"))
