"""The model graph: every staging view, intermediate model and mart from raw tables.

``ModelGraph`` builds each model lazily from the raw tables and caches the
DataFrame (the plan, not the data), so a model used by several marts is one
logical subplan. Nothing executes until an action or a write.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tallyboard.functions.pricing import price_list
from tallyboard.operators.spine import time_spine
from tallyboard.plans import models as m
from tallyboard.plans.semantic import semantic_layer
from tallyboard.plans.staging import SOURCE_OF, stage

STAGING_MODELS = list(SOURCE_OF)
INTERMEDIATE_MODELS = ["int_board_team_size", "int_entries_enriched", "int_subscriptions_current"]
MART_MODELS = ["dim_managers", "dim_teams", "fct_entries", "fct_subscriptions", "mart_manager_health"]
# Dependency order of a full build: staging, intermediate, marts, then the spine.
BUILD_ORDER = STAGING_MODELS + INTERMEDIATE_MODELS + MART_MODELS + ["time_spine"]
LAYER_OF = {
    **{n: "staging" for n in STAGING_MODELS},
    **{n: "intermediate" for n in INTERMEDIATE_MODELS},
    **{n: "marts" for n in MART_MODELS},
    "plan_pricing": "staging",
    "time_spine": None,
}
KIND_OF = {
    **{n: "view" for n in STAGING_MODELS + INTERMEDIATE_MODELS},
    **{n: "table" for n in MART_MODELS},
    "plan_pricing": "table",
    "time_spine": "table",
}

DEFAULT_AS_OF = dt.date(2027, 1, 1)


class ModelGraph:
    def __init__(
        self,
        spark: SparkSession,
        raw: dict[str, DataFrame],
        as_of: dt.date | str = DEFAULT_AS_OF,
        loaded_at: Column | None = None,
        prices: DataFrame | None = None,
        spine_start: dt.date | None = None,
        spine_end: dt.date | None = None,
    ):
        self.spark = spark
        self.raw = raw
        self.as_of = as_of
        self.loaded_at = loaded_at
        self._prices = prices
        self._spine_bounds = {k: v for k, v in (("start", spine_start), ("end", spine_end)) if v is not None}
        self._staged: dict[str, DataFrame] = {}

    def staged(self, model: str) -> DataFrame:
        if model not in self._staged:
            self._staged[model] = stage(self.raw[SOURCE_OF[model]], model, self.loaded_at)
        return self._staged[model]

    def model(self, name: str) -> DataFrame:
        if name in SOURCE_OF:
            return self.staged(name)
        return getattr(self, name)

    def reuse(self, name: str, written: DataFrame) -> None:
        """Build later models on ``written``, the stored rows of model ``name``, instead of its plan."""
        setattr(self, name, written)

    @cached_property
    def plan_pricing(self) -> DataFrame:
        return self._prices if self._prices is not None else price_list(self.spark)

    @cached_property
    def time_spine(self) -> DataFrame:
        return time_spine(self.spark, **self._spine_bounds)

    @cached_property
    def int_board_team_size(self) -> DataFrame:
        return m.int_board_team_size(self.staged("stg_boards"), self.staged("stg_memberships"))

    @cached_property
    def int_entries_enriched(self) -> DataFrame:
        return m.int_entries_enriched(self.staged("stg_entries"), self.staged("stg_boards"))

    @cached_property
    def int_subscriptions_current(self) -> DataFrame:
        return m.int_subscriptions_current(self.staged("stg_subscriptions"), self.plan_pricing)

    @cached_property
    def dim_managers(self) -> DataFrame:
        return m.dim_managers(
            self.staged("stg_users"),
            self.int_board_team_size,
            self.int_entries_enriched,
            self.int_subscriptions_current,
        )

    @cached_property
    def dim_teams(self) -> DataFrame:
        return m.dim_teams(self.staged("stg_boards"), self.int_board_team_size, self.int_subscriptions_current)

    @cached_property
    def fct_entries(self) -> DataFrame:
        return m.fct_entries(self.int_entries_enriched)

    @cached_property
    def fct_subscriptions(self) -> DataFrame:
        return m.fct_subscriptions(self.staged("stg_subscriptions"), self.plan_pricing)

    @cached_property
    def mart_manager_health(self) -> DataFrame:
        return m.mart_manager_health(self.dim_managers, self.int_entries_enriched, self.as_of)

    @cached_property
    def metrics(self):
        return semantic_layer(self.dim_managers, self.fct_entries, self.fct_subscriptions)
