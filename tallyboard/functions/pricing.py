"""Plan prices, plan ranks and the monthly-recurring-revenue rule."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_SCHEMA = T.StructType(
    [
        T.StructField("plan", T.StringType()),
        T.StructField("monthly_price", T.DecimalType(18, 2)),
        T.StructField("annual_price", T.DecimalType(18, 2)),
    ]
)

# The plan price list (plan, monthly price, annual price), in US dollars.
DEFAULT_PRICES = [
    ("free", Decimal("0.00"), Decimal("0.00")),
    ("pro", Decimal("10.00"), Decimal("100.00")),
    ("pro_plus", Decimal("15.00"), Decimal("150.00")),
]

# Plan order used to tell upgrades from downgrades; unknown or NULL plans rank -1.
PLAN_RANKS = {"free": 0, "pro": 1, "pro_plus": 2}

PAID_PLANS = ("pro", "pro_plus")


def price_list(spark: SparkSession, rows=None) -> DataFrame:
    """The price list as a typed DataFrame (three rows unless ``rows`` is given)."""
    return spark.createDataFrame(rows if rows is not None else DEFAULT_PRICES, PRICE_SCHEMA)


def plan_rank(plan: Column | str) -> Column:
    """Rank of a plan: free 0, pro 1, pro_plus 2, anything else or NULL -1."""
    p = F.col(plan) if isinstance(plan, str) else plan
    expr = None
    for name, rank in PLAN_RANKS.items():
        expr = F.when(p == name, F.lit(rank)) if expr is None else expr.when(p == name, F.lit(rank))
    return expr.otherwise(F.lit(-1))


def mrr_amount(
    status: str = "status",
    is_complimentary: str = "is_complimentary",
    billing_cycle: str = "billing_cycle",
    monthly_price: str = "monthly_price",
    annual_price: str = "annual_price",
) -> Column:
    """Monthly recurring revenue of one subscription row, as decimal(18,2).

    An active, non-complimentary row pays the monthly price, or a twelfth of
    the annual price (rounded half up to cents) on annual billing; a NULL
    cycle is priced monthly and an unknown plan (no price) gives NULL. Every
    other row, including a NULL complimentary flag, gives 0.00.
    """
    paying = (F.col(status) == "active") & (F.col(is_complimentary) == F.lit(False))
    price = F.when(
        F.col(billing_cycle) == "annual",
        (F.col(annual_price) / F.lit(12)).cast(T.DecimalType(18, 2)),
    ).otherwise(F.col(monthly_price))
    return (
        F.when(paying, price)
        .otherwise(F.lit(Decimal("0.00")))
        .cast(T.DecimalType(18, 2))
    )
