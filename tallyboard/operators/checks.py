"""Data-quality checks.

A check returns the rows that violate it; an empty result passes. The
generic checks are uniqueness, not-null, accepted values and relationships.

:func:`run_checks` evaluates many declared checks with few passes over the
data: all not-null and accepted-values checks of one table share one
aggregate, each uniqueness check is one grouped count, and each relationship
check is one anti join. It returns one row per check with its failure count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.lookup import join_lookup


def unique(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``column`` seen in more than one row, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def not_null(df: DataFrame, column: str, report: list[str] | None = None) -> DataFrame:
    """Rows whose ``column`` is NULL (repeated rows reported as often as they occur)."""
    return df.where(F.col(column).isNull()).select(*(report or df.columns))


def accepted_values(df: DataFrame, column: str, values: list[str], count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values outside ``values`` (compared exactly), with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def relationships(
    df: DataFrame, column: str, parent: DataFrame, field_name: str, report: list[str] | None = None
) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``field_name`` of ``parent``."""
    keys = parent.select(F.col(field_name).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    child = df.where(F.col(column).isNotNull())
    orphans = join_lookup(child, keys, column, "_parent_key", "left_anti")
    return orphans.select(*(report or df.columns))


@dataclass(frozen=True)
class Check:
    """One declared check of a model.

    ``kind`` is ``unique``, ``not_null``, ``accepted_values``, ``relationships``
    or ``custom``. For ``relationships``, ``parent`` names the parent model and
    ``field`` its key. A ``custom`` check gives ``violations``, a function of the
    models that returns violating rows.
    """

    model: str
    kind: str
    column: str | None = None
    values: tuple[str, ...] = ()
    parent: str | None = None
    field: str | None = None
    name: str | None = None
    violations: Callable[[Callable[[str], DataFrame]], DataFrame] | None = None

    @property
    def label(self) -> str:
        return self.name or self.kind


def _result(model: str, check: str, column: str | None, failures) -> list:
    return [
        F.lit(model).alias("model"),
        F.lit(check).alias("check"),
        F.lit(column).cast("string").alias("column"),
        failures.cast("bigint").alias("failures"),
    ]


def _zero_filled(counts: DataFrame, indices: list[int]) -> DataFrame:
    """Counts per check index, with 0 for indices that produced no rows."""
    zeros = counts.sparkSession.createDataFrame([(i, 0) for i in indices], "_order int, _n bigint")
    return counts.unionByName(zeros).groupBy("_order").agg(F.sum("_n").alias("_n"))


def run_checks(models: Callable[[str], DataFrame], checks: list[Check]) -> DataFrame:
    """Failure count and status of every check: ``_order, model, check, column, failures, status``.

    Per table, all not-null and accepted-values checks are one aggregate and all
    uniqueness checks one shuffle (each row emits one (check, value) pair per
    unique column). Relationship and custom checks are one job each.
    """
    indexed = list(enumerate(checks))
    by_model: dict[str, list[tuple[int, Check]]] = {}
    for i, c in indexed:
        by_model.setdefault(c.model, []).append((i, c))

    counts: list[DataFrame] = []
    for model, items in by_model.items():
        df = models(model)
        row_level = [(i, c) for i, c in items if c.kind in ("not_null", "accepted_values")]
        if row_level:
            aggs = []
            for i, c in row_level:
                col = F.col(c.column)
                cond = col.isNull() if c.kind == "not_null" else (col.isNotNull() & ~col.isin(*c.values))
                aggs.append(F.struct(F.lit(i).alias("_order"), F.count(F.when(cond, F.lit(1))).alias("_n")))
            counts.append(df.agg(F.array(*aggs).alias("_a")).select(F.explode("_a").alias("_r")).select("_r.*"))
        uniques = [(i, c) for i, c in items if c.kind == "unique"]
        if uniques:
            pairs = F.explode(
                F.array(*[F.struct(F.lit(i).alias("_order"), F.col(c.column).cast("string").alias("_v")) for i, c in uniques])
            )
            repeated = (
                df.select(pairs.alias("_p"))
                .select("_p.*")
                .where(F.col("_v").isNotNull())
                .groupBy("_order", "_v")
                .agg(F.count(F.lit(1)).alias("_rows"))
                .where(F.col("_rows") > 1)
                .groupBy("_order")
                .agg(F.count(F.lit(1)).alias("_n"))
            )
            counts.append(_zero_filled(repeated, [i for i, _ in uniques]))

    for i, c in indexed:
        if c.kind == "relationships":
            rows = relationships(models(c.model), c.column, models(c.parent), c.field, [c.column])
        elif c.kind == "custom":
            rows = c.violations(models)
        elif c.kind in ("not_null", "accepted_values", "unique"):
            continue
        else:
            raise ValueError(f"unknown check kind {c.kind!r}")
        counts.append(rows.agg(F.lit(i).alias("_order"), F.count(F.lit(1)).alias("_n")))

    out = counts[0]
    for p in counts[1:]:
        out = out.unionByName(p)
    spark = out.sparkSession
    labels = spark.createDataFrame(
        [(i, c.model, c.label, c.column) for i, c in indexed],
        "_order int, model string, check string, column string",
    )
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    return (
        F.broadcast(labels)
        .join(out.select(F.col("_order").cast("int").alias("_order"), F.col("_n").cast("bigint").alias("failures")), "_order")
        .select("_order", "model", "check", "column", "failures", status.alias("status"))
    )
