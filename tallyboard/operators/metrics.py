"""A small semantic layer: measures over models, metrics over measures.

A :class:`SemanticModel` is a table with entities (key columns), one time
dimension, other dimensions and measures. A :class:`Metric` is simple (one
measure), a ratio of two metrics, a derived expression over aliased metrics,
or cumulative to date within a period.

:meth:`SemanticLayer.query` aggregates each model on its own, grouped by the
requested dimensions, then aligns the models' results by a union and a
per-group pick instead of joins, so no model's rows can multiply another's.
NULL group values match each other. Quotients are taken after aggregation.

Group-by names:

* ``metric_time__<grain>``: each model's own time dimension at that grain.
* ``<dimension>``: a dimension of the model.
* ``<entity>``: an entity key of the model.
* ``<entity>__<dimension>``: a dimension of the entity's primary model, reached
  many-to-one from a model that refers to the entity. Facts without a match
  form a NULL group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.functions.grains import truncate_to_grain
from tallyboard.functions.ratios import ratio
from tallyboard.operators.lookup import join_lookup


@dataclass(frozen=True)
class Measure:
    """An aggregate over a model's rows.

    ``kind`` is ``count_distinct`` (of ``column``), ``sum`` (of ``column``) or
    ``count_where`` (rows where ``predicate`` is true; 0 when none).
    """

    name: str
    kind: str
    column: str | None = None
    predicate: Callable[[], Column] | None = None

    def aggregate(self) -> Column:
        if self.kind == "count_distinct":
            return F.countDistinct(F.col(self.column))
        if self.kind == "sum":
            return F.sum(F.col(self.column))
        if self.kind == "count_where":
            return F.count(F.when(self.predicate(), F.lit(1)))
        raise ValueError(f"unknown measure kind {self.kind!r}")


@dataclass
class SemanticModel:
    name: str
    table: DataFrame
    primary_entity: tuple[str, str]
    time_dimension: str
    dimensions: list[str]
    measures: list[Measure]
    foreign_entities: dict[str, str] = field(default_factory=dict)

    def measure(self, name: str) -> Measure | None:
        return next((m for m in self.measures if m.name == name), None)

    def entity_column(self, entity: str) -> str | None:
        if self.primary_entity[0] == entity:
            return self.primary_entity[1]
        return self.foreign_entities.get(entity)


@dataclass(frozen=True)
class Metric:
    """``simple`` (measure), ``ratio`` (numerator / denominator metrics),
    ``derived`` (expr over ``inputs``: pairs of metric name and alias) or
    ``cumulative`` (measure to date within ``period``)."""

    name: str
    kind: str
    measure: str | None = None
    numerator: str | None = None
    denominator: str | None = None
    inputs: tuple[tuple[str, str], ...] = ()
    expr: Callable[[dict[str, Column]], Column] | None = None
    period: str = "month"


def _mcol(model: str, measure: str) -> str:
    return f"__{model}__{measure}"


class SemanticLayer:
    def __init__(self, models: list[SemanticModel], metrics: list[Metric]):
        self.models = {m.name: m for m in models}
        self.metrics = {m.name: m for m in metrics}

    # -- resolution -------------------------------------------------------
    def _model_of_measure(self, measure: str) -> SemanticModel:
        owners = [m for m in self.models.values() if m.measure(measure) is not None]
        if len(owners) != 1:
            raise KeyError(f"measure {measure!r} is defined by {len(owners)} models")
        return owners[0]

    def _measures_needed(self, name: str, acc: set[tuple[str, str]]) -> None:
        metric = self.metrics.get(name)
        if metric is None:
            model = self._model_of_measure(name)
            acc.add((model.name, name))
            return
        if metric.kind == "simple":
            acc.add((self._model_of_measure(metric.measure).name, metric.measure))
        elif metric.kind == "ratio":
            self._measures_needed(metric.numerator, acc)
            self._measures_needed(metric.denominator, acc)
        elif metric.kind == "derived":
            for inp, _ in metric.inputs:
                self._measures_needed(inp, acc)
        else:
            raise ValueError(f"cumulative metric {name!r} needs cumulative()")

    def _metric_column(self, name: str) -> Column:
        metric = self.metrics.get(name)
        if metric is None:
            return F.col(_mcol(self._model_of_measure(name).name, name))
        if metric.kind == "simple":
            return F.col(_mcol(self._model_of_measure(metric.measure).name, metric.measure))
        if metric.kind == "ratio":
            return ratio(self._metric_column(metric.numerator), self._metric_column(metric.denominator))
        if metric.kind == "derived":
            return metric.expr({alias: self._metric_column(inp) for inp, alias in metric.inputs})
        raise ValueError(f"cumulative metric {name!r} needs cumulative()")

    def _group_column(self, model: SemanticModel, table: DataFrame, name: str) -> tuple[DataFrame, Column]:
        if name.startswith("metric_time__"):
            grain = name[len("metric_time__"):]
            return table, truncate_to_grain(model.time_dimension, grain).alias(name)
        if name in model.dimensions:
            return table, F.col(name).alias(name)
        if model.entity_column(name) is not None:
            return table, F.col(model.entity_column(name)).alias(name)
        if "__" in name:
            entity, dim = name.split("__", 1)
            fk = model.entity_column(entity)
            owner = next(
                (m for m in self.models.values() if m.primary_entity[0] == entity and dim in m.dimensions),
                None,
            )
            if fk is None or owner is None:
                raise ValueError(f"{model.name} cannot reach {name!r} many-to-one")
            pk = owner.primary_entity[1]
            lookup = (
                owner.table.where(F.col(pk).isNotNull())
                .select(F.col(pk).alias("_entity_key"), F.col(dim).alias(name))
                .dropDuplicates(["_entity_key"])
            )
            return join_lookup(table, lookup, fk, "_entity_key"), F.col(name)
        raise ValueError(f"{model.name} has no dimension {name!r}")

    # -- queries ----------------------------------------------------------
    def query(self, metrics: list[str], group_by: list[str] = ()) -> DataFrame:
        """Aggregate the requested metrics (or bare measures), grouped by ``group_by``."""
        group_by = list(group_by)
        needed: set[tuple[str, str]] = set()
        for name in metrics:
            self._measures_needed(name, needed)
        per_model: dict[str, list[str]] = {}
        for model_name, measure in sorted(needed):
            per_model.setdefault(model_name, []).append(measure)

        parts = []
        for model_name, measures in per_model.items():
            model = self.models[model_name]
            table, keys = model.table, []
            for g in group_by:
                table, col = self._group_column(model, table, g)
                keys.append(col)
            aggs = [model.measure(m).aggregate().alias(_mcol(model_name, m)) for m in measures]
            parts.append(table.groupBy(*keys).agg(*aggs) if keys else table.agg(*aggs))

        if len(parts) == 1:
            aligned = parts[0]
        else:
            unioned = parts[0]
            for p in parts[1:]:
                unioned = unioned.unionByName(p, allowMissingColumns=True)
            value_cols = [c for c in unioned.columns if c not in group_by]
            picks = [F.max(c).alias(c) for c in value_cols]
            aligned = unioned.groupBy(*group_by).agg(*picks) if group_by else unioned.agg(*picks)
        return aligned.select(*group_by, *[self._metric_column(m).alias(m) for m in metrics])

    def cumulative(self, metric: str, spine: DataFrame, day_column: str = "date_day") -> DataFrame:
        """Value to date within each period for every spine day; 0 before the period's first row.

        A distinct count is reduced to each key's first day per period, then
        counted per day and summed running within the period, so no distinct
        aggregate runs inside a window.
        """
        m = self.metrics[metric]
        if m.kind != "cumulative":
            raise ValueError(f"{metric!r} is not cumulative")
        model = self._model_of_measure(m.measure)
        meas = model.measure(m.measure)
        day = F.col(model.time_dimension).cast("date")
        base = model.table.where(day.isNotNull())
        if meas.kind == "count_distinct":
            firsts = (
                base.where(F.col(meas.column).isNotNull())
                .groupBy(truncate_to_grain(day, m.period).alias("_period"), F.col(meas.column))
                .agg(F.min(day).alias("_day"))
            )
            daily = firsts.groupBy("_day").agg(F.count(F.lit(1)).alias("_value"))
        else:
            daily = base.groupBy(day.alias("_day")).agg(meas.aggregate().alias("_value"))
        s = spine.select(F.col(day_column).alias("metric_time__day"))
        filled = s.join(daily, s["metric_time__day"] == daily["_day"], "left")
        w = (
            Window.partitionBy(truncate_to_grain("metric_time__day", m.period))
            .orderBy("metric_time__day")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        running = F.sum(F.coalesce(F.col("_value"), F.lit(0))).over(w)
        return filled.select("metric_time__day", running.cast("bigint").alias(metric))

    def gap_filled(self, metrics: list[str], spine: DataFrame, day_column: str = "date_day") -> DataFrame:
        """Daily metrics for every spine day; a day with no rows gives NULL (no fill value)."""
        daily = self.query(metrics, ["metric_time__day"])
        s = spine.select(F.col(day_column).alias("metric_time__day"))
        return s.join(daily, "metric_time__day", "left").select("metric_time__day", *metrics)
