"""Column expressions shared by the models: casts, pricing and time grains."""

from tallyboard.functions.casts import cast_to
from tallyboard.functions.grains import fiscal_year_start, truncate_to_grain
from tallyboard.functions.pricing import mrr_amount, plan_rank, price_list
from tallyboard.functions.ratios import ratio

__all__ = [
    "cast_to",
    "fiscal_year_start",
    "mrr_amount",
    "plan_rank",
    "price_list",
    "ratio",
    "truncate_to_grain",
]
