"""Exact medians without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """``group`` and the median of its non-NULL ``value``; of an even number, the mean of the middle two.

    Rows are counted by value first, so only distinct values are put in order.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("_rows"))
    upto = F.sum("_rows").over(Window.partitionBy(group).orderBy(value))
    total = F.sum("_rows").over(Window.partitionBy(group))
    placed = counts.select("*", upto.alias("_upto"), total.alias("_total"))

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("_upto") - F.col("_rows") < place) & (place <= F.col("_upto")), F.col(value)))

    middle = at(F.expr("(_total + 1) div 2")) + at(F.expr("_total div 2 + 1"))
    return placed.groupBy(group).agg((middle / 2).cast("double").alias(name))
