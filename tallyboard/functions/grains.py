"""Time grains for metric queries.

A grain maps a date to the first day of its period. Weeks start on Monday.
``trunc`` returns NULL for the day grain, so that grain is a plain date cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "quarter", "year", "fiscal_year")


def truncate_to_grain(col: Column | str, grain: str) -> Column:
    """First day of the period of ``grain`` that contains the date ``col``."""
    c = F.col(col) if isinstance(col, str) else col
    d = c.cast("date")
    if grain == "day":
        return d
    if grain in ("week", "month", "quarter", "year"):
        return F.trunc(d, grain)
    if grain == "fiscal_year":
        return fiscal_year_start(d)
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def fiscal_year_start(col: Column | str, first_month: int = 4) -> Column:
    """April 1 of the year in which the date's April-to-March year begins.

    Dates from April 1 of year Y to March 31 of Y+1 map to Y-04-01.
    """
    d = (F.col(col) if isinstance(col, str) else col).cast("date")
    start_year = F.when(F.month(d) >= first_month, F.year(d)).otherwise(F.year(d) - 1)
    return F.make_date(start_year, F.lit(first_month), F.lit(1))
