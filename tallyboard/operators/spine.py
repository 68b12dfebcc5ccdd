"""The time spine: one row per day between two dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = dt.date(2020, 1, 1)
DEFAULT_END = dt.date(2030, 12, 31)


def time_spine(
    spark: SparkSession,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    column: str = "date_day",
) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive (4,018 days by default)."""
    days = (end - start).days + 1
    if days < 0:
        raise ValueError("spine end precedes its start")
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(column))
