"""Row-selection operators: latest row per key, first event flag, neighbouring rows, row numbers.

All are built to survive a hot key holding a large share of the rows:

* ``latest_per_key`` and ``first_event_flag`` are hash aggregates with an
  arg-min over an order struct. Partial aggregation collapses each key per map
  task before the shuffle, so a hot key moves one row per task, not all its rows.
* ``previous_row`` splits each key's sequence into ordered segments (by
  default one per day of the leading order column). A window runs inside each
  (key, segment); the last row of each segment is found by an aggregate and
  handed to the next segment of the key, so no task has to sort a whole hot key.
  ``next_row`` and ``numbered`` work the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.operators.ordering import Term, sort_key, window_order


def _dtypes(df: DataFrame) -> dict[str, str]:
    return dict(df.dtypes)


def latest_per_key(df: DataFrame, key: list[str], order: list[Term], columns: list[str]) -> DataFrame:
    """One row per distinct ``key`` (NULL is a key of its own): the first row by ``order``.

    ``order`` must end in a unique column for the choice to be deterministic.
    Returns ``key`` plus ``columns`` of the chosen row.
    """
    payload = F.struct(*[F.col(c).alias(c) for c in columns])
    ranked = F.min_by(payload, sort_key(order, _dtypes(df))).alias("_row")
    return df.groupBy(*key).agg(ranked).select(*key, *[F.col(f"_row.{c}").alias(c) for c in columns])


def _plain_keys(df: DataFrame, columns: list[str]) -> tuple[DataFrame, list[str]]:
    """Add text keys that are never NULL and stand for the same groups as ``columns``.

    Joined to an aggregate on such plain keys, Spark can tell that no row
    multiplies, and drops the whole branch when its result is not used.
    """
    keys = {f"_key{i}": F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for i, c in enumerate(columns)}
    return df.withColumns(keys), list(keys)


def first_event_flag(
    df: DataFrame,
    group: str,
    order: list[Term],
    id_column: str,
    eligible: Column,
    flag: str,
) -> DataFrame:
    """Flag, per ``group`` value, the first eligible row by ``order``.

    ``id_column`` must be unique in ``df``; it is the last tie-break. NULL
    group values form one group. Every other row gets false.
    """
    keyed, keys = _plain_keys(df, [group])
    firsts = keyed.where(eligible).groupBy(*keys).agg(F.min_by(F.col(id_column), sort_key(order, _dtypes(df))).alias("_first_id"))
    firsts = firsts.withColumnsRenamed({k: f"_of{k}" for k in keys})
    # Joined on the id as well, the rows of a hot group spread over all tasks.
    met = reduce(Column.__and__, [F.col(k) == F.col(f"_of{k}") for k in keys], F.col(id_column) == F.col("_first_id"))
    is_first = F.coalesce(eligible & F.col("_first_id").isNotNull(), F.lit(False))
    return keyed.join(firsts, met, "left").select(*df.columns, is_first.alias(flag))


def _neighbour(df: DataFrame, key: str, order: list[Term], carry: list[str], prefix: str, segment: Column | None, after: bool):
    if order[0].descending:
        raise ValueError("neighbouring rows are found in segments of the leading order column, which must ascend")
    seg = segment if segment is not None else F.to_date(F.col(order[0].column))
    carried = F.struct(*[F.col(c).alias(c) for c in carry])
    base = df.withColumn("_seg", seg)
    step, edge = (F.lead, F.min_by) if after else (F.lag, F.max_by)

    in_segment = Window.partitionBy(key, "_seg").orderBy(*window_order(order))
    d = base.withColumn("_near_in", step(carried).over(in_segment))

    at_edge = base.groupBy(key, "_seg").agg(edge(carried, sort_key(order, _dtypes(df))).alias("_edge"))
    by_segment = Window.partitionBy(key).orderBy(F.col("_seg").asc_nulls_last())
    across = at_edge.withColumn("_near_seg", step("_edge").over(by_segment)).select(key, "_seg", "_near_seg")
    d, keys = _plain_keys(d, [key, "_seg"])
    across, _ = _plain_keys(across, [key, "_seg"])
    near = F.coalesce(F.col("_near_in"), F.col("_near_seg"))
    return d.join(across.groupBy(*keys).agg(F.first("_near_seg").alias("_near_seg")), keys, "left").select(
        *df.columns,
        *[near[c].alias(prefix + c) for c in carry],
        near.isNotNull().alias(f"has_{prefix}row"),
    )


def previous_row(
    df: DataFrame, key: str, order: list[Term], carry: list[str], prefix: str = "prev_", segment: Column | None = None
) -> DataFrame:
    """Attach ``prefix + c`` for each ``carry`` column: its value on the row just before.

    Rows are sequenced per ``key`` (NULL forms one group) by ``order`` with
    NULLs last; ``order`` must end in a unique column. ``has_<prefix>row`` is
    false on the first row of a key. ``segment`` must be non-decreasing along
    the order; it defaults to the date of the first order column.
    """
    return _neighbour(df, key, order, carry, prefix, segment, after=False)


def next_row(
    df: DataFrame, key: str, order: list[Term], carry: list[str], prefix: str = "next_", segment: Column | None = None
) -> DataFrame:
    """Like ``previous_row``, for the row just after."""
    return _neighbour(df, key, order, carry, prefix, segment, after=True)


def numbered(df: DataFrame, key: list[str], order: list[Term], name: str, segment: Column | None = None) -> DataFrame:
    """Add ``name``: the row's place from 1 within its ``key`` by ``order``, NULLs last.

    Rows are numbered inside segments, and each segment starts where the counts of the earlier ones end.
    """
    seg = segment if segment is not None else F.to_date(F.col(order[0].column))
    base, keys = _plain_keys(df.withColumn("_seg", seg), [*key, "_seg"])
    groups = keys[:-1]
    inside = Window.partitionBy(*keys).orderBy(*window_order(order))
    earlier = Window.partitionBy(*groups).orderBy(F.col("_seg").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    sizes = base.groupBy(*keys).agg(F.count("*").alias("_rows"), F.first("_seg").alias("_seg"))
    before = sizes.select(*keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return (
        base.withColumn("_inside", F.row_number().over(inside))
        .join(before, keys)
        .select(*df.columns, (F.col("_before") + F.col("_inside")).alias(name))
    )
