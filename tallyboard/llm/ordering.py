"""Running totals over a global order, computed without gathering any group in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no more than the
    tasks it was running, and values such as partition numbers stay as written.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def same_key(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Join condition that treats NULL as a key of its own."""
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in columns])


def row_key() -> Column:
    """doc_id and a digest of the text: tells rows apart whose doc_id repeats or is missing."""
    return F.struct(F.col("doc_id"), F.sha2(F.coalesce(F.col("text"), F.lit("")), 256).alias("text_sha256"))


def only(documents: DataFrame, stay: DataFrame) -> DataFrame:
    """The documents that ``stay`` lists by doc_id and text_sha256, one row for each, in all their columns."""
    listed = stay.select(F.struct("doc_id", "text_sha256").alias("_row"))
    return documents.withColumn("_row", row_key()).join(listed, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def running_total(df: DataFrame, value: str, order: list[str], group: list[str] | None = None, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same group.

    Rows are dealt to tasks by ranges of (group, order), so a group of any size
    spreads over as many tasks as it needs. Each range adds up its own rows, and
    only one sum per range and group goes into the table of offsets. ``order``
    should identify a row; rows equal in all of it may take each other's place.
    """
    group = group or []
    dealt = stored(
        df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()), "ranges"
    )
    keys = ["_range", *group]
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(*keys)
        .agg(F.sum(value).alias("_sum"))
        .select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    )
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = dealt.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(offsets, same_key(summed, offsets, keys), "left").select(
        *[summed[c] for c in df.columns], (F.col("_inside") + F.col("_offset")).alias(name)
    )
