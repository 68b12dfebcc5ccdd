"""As-of join: each row with what was in force at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.operators.rows import _plain_keys


def as_of(rows: DataFrame, states: DataFrame, key: str, time: str, order: list[str], carry: list[str]) -> DataFrame:
    """Attach ``carry`` from the latest of ``states`` of the same ``key`` at or before each row's ``time``.

    ``order`` names the columns that sequence the states, their time first; NULL
    ``carry`` values are attached like others, and rows before any state get NULL.
    Both sides are sequenced together, one day of a key at a time, and each day
    starts from the last state of the days before: a key of any size spreads over
    tasks, and rows never multiply.
    """
    moment = F.struct(F.col(order[0]).alias("t"), F.lit(0).alias("side"), F.struct(*order[1:]).alias("tie"))
    state = states.select(key, moment.alias("_at"), F.struct(*carry).alias("_state"))
    tie = F.lit(None).cast(state.schema["_at"].dataType["tie"].dataType)
    asked = rows.select(key, F.struct(F.col(time).alias("t"), F.lit(1).alias("side"), tie.alias("tie")).alias("_at"), F.struct("*").alias("_row"))
    both = state.unionByName(asked, allowMissingColumns=True).withColumn("_day", F.to_date("_at.t"))
    both, keys = _plain_keys(both, [key, "_day"])

    last_of_day = both.groupBy(*keys).agg(F.first("_day").alias("_day"), F.max_by("_state", F.when(F.col("_state").isNotNull(), F.col("_at"))).alias("_last"))
    earlier = Window.partitionBy(keys[0]).orderBy(F.col("_day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    carried = last_of_day.select(*keys, F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    so_far = Window.partitionBy(*keys).orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    current = both.withColumn("_now", F.last("_state", ignorenulls=True).over(so_far)).where(F.col("_row").isNotNull())
    found = F.coalesce("_now", "_carried")
    return current.join(carried, keys).select("_row.*", *[found[c].alias(c) for c in carry])
