"""Forecast which managers' teams will fall silent in the month ahead.

At the first of each month a manager falls into a class: how long the team has
been silent, and how much it wrote in the year before. The forecast is the share
of that class that went on to write nothing for 31 days in earlier months, as
far as was known on the forecast date. Shares of small classes lean towards those
of all teams silent for as long.

Everything learnt is a count per class and month, so the table that forecasts are
looked up in has a size set by the calendar and not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.operators.lookup import join_lookup

FIRST_FORECAST, LAST_FORECAST = dt.date(2026, 1, 1), dt.date(2026, 12, 1)


def _month_after(instant: str | Column) -> Column:
    return F.add_months(F.trunc(instant, "month"), 1)


def _months(first: dt.date | Column, last: dt.date) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month")))


def team_months(users: DataFrame, boards: DataFrame, enriched: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each manager at the first of every month since sign-up, with what was known of the team then.

    ``last_entry_at`` and ``year_entries`` (team entries dated in the twelve months
    before) count only entries that had been logged, on boards that existed.
    ``heard_from`` is the first of the month from which a team entry dated on that
    day or the 30 after it was known, NULL if there is none.

    Every entry becomes a few marks on months, which add up before they are
    shuffled; entries never meet all months.
    """
    created = boards.groupBy(F.col("board_id").alias("_board")).agg(F.min("created_at").alias("_board_created"))
    team = join_lookup(enriched.where(~F.col("is_self_entry")), created, "board_id", "_board")
    never = F.add_months(F.lit(last), 1)
    known = F.when(F.col("created_at").isNotNull(), _month_after(F.greatest("created_at", "_board_created")))
    month = F.trunc("entry_date", "month")
    team = team.select("manager_id", "entry_date", month.alias("_month"), F.coalesce(known, never).alias("_known"))

    def mark(at: Column, change: int = 0, dated: Column | None = None, heard: Column | None = None) -> Column:
        none = F.lit(None).cast("date")
        return F.struct(
            at.alias("month"),
            F.lit(change).alias("change"),
            (none if dated is None else dated).alias("dated"),
            (none if heard is None else heard).alias("heard"),
        )

    before = F.add_months("_month", -1)
    marks = F.array(
        mark(F.greatest("_known", F.lit(first)), 1, dated=F.col("entry_date")),
        mark(F.greatest(F.add_months("_month", 13), "_known", F.lit(first)), -1),
        mark(F.col("_month"), heard=F.col("_known")),
        # The 31 days from the first of a short month reach into the next one.
        mark(F.when(F.col("entry_date") <= F.date_add(before, 30), before), heard=F.col("_known")),
    )
    changes = (
        team.select("manager_id", F.inline(marks))
        .where(F.col("month").between(F.lit(first), F.lit(last)))
        .groupBy("manager_id", "month")
        .agg(F.sum("change").alias("_change"), F.max("dated").alias("_dated"), F.min("heard").alias("heard_from"))
    )
    managers = users.where((F.col("role") == "manager") & (_month_after("created_at") <= F.lit(last)))
    months = managers.select(F.col("user_id").alias("manager_id"), F.to_date("created_at").alias("signup_date")).distinct()
    months = months.select("*", _months(first, last).alias("month"))
    so_far = Window.partitionBy("manager_id").orderBy("month")
    return (
        months.join(changes, ["manager_id", "month"], "left")
        .select(
            "manager_id",
            "month",
            "signup_date",
            F.max("_dated").over(so_far).alias("last_entry_at"),
            F.coalesce(F.sum("_change").over(so_far), F.lit(0)).alias("year_entries"),
            "heard_from",
        )
        .where("signup_date < month")
    )


def _doubling(value: Column, most: int) -> Column:
    """0 for values below 1, and 1 more each time ``value`` + 1 doubles, up to ``most``."""
    return F.least(F.floor(F.log2(value + 1)), F.lit(most)).cast("int")


def churn_forecast(
    users: DataFrame,
    boards: DataFrame,
    enriched: DataFrame,
    first: dt.date = FIRST_FORECAST,
    last: dt.date = LAST_FORECAST,
    history_years: int = 2,
    weight: float = 5.0,
) -> DataFrame:
    """The probability, at the first of each month, that a manager's team writes nothing for 31 days, and whether it did.

    Learns from the ``history_years`` before ``first`` and all months up to the
    forecast. ``weight`` is how many managers the share of the wider class counts
    for in that of a narrower one. Without any history every team gets 0.5.
    """
    known = team_months(users, boards, enriched, first.replace(year=first.year - history_years), last)
    silent = F.greatest(F.datediff("month", "last_entry_at"), F.lit(0))
    # Teams that never wrote are told apart by how long ago their manager signed up.
    waiting = -1 - _doubling(F.datediff("month", "signup_date") / 30, 4)
    half_steps = F.least(F.floor(2 * F.log2(silent / 7 + 1)), F.lit(11)).cast("int")
    classed = known.withColumns({"_silence": F.coalesce(half_steps, waiting), "_volume": _doubling(F.col("year_entries"), 6)})

    counts = classed.groupBy("_silence", "_volume", "month", "heard_from").agg(F.count("*").alias("_n"))
    over = F.date_add("month", 30) < F.col("forecast_date")
    unheard = F.col("heard_from").isNull() | (F.col("heard_from") > F.col("forecast_date"))
    learnt = (
        counts.select("*", _months(first, last).alias("forecast_date"))
        .groupBy("forecast_date", "_silence", "_volume")
        .agg(F.sum(F.when(over & unheard, F.col("_n")).otherwise(0)).alias("_quiet"), F.sum(F.when(over, F.col("_n")).otherwise(0)).alias("_all"))
    )
    share = F.lit(0.5)
    for group in (["forecast_date"], ["forecast_date", "_silence"], ["forecast_date", "_silence", "_volume"]):
        whole = Window.partitionBy(*group)
        share = (F.sum("_quiet").over(whole) + weight * share) / (F.sum("_all").over(whole) + weight)
    shares = learnt.select("forecast_date", "_silence", "_volume", share.alias("churn_probability"))
    return (
        classed.where(F.col("month") >= F.lit(first))
        .withColumnRenamed("month", "forecast_date")
        .join(shares, ["forecast_date", "_silence", "_volume"])
        .select("manager_id", "forecast_date", "churn_probability", F.col("heard_from").isNull().alias("churned"))
    )
