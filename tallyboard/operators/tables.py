"""Next-state computations for tables: upsert, key removal and type-2 snapshots.

Each function returns the next content of a table as a DataFrame; writing it
(atomically, as a new version) is the store's job. All joins are equi-joins on
keys, so they shuffle by key or broadcast a side that adaptive execution has
measured small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Every batch row, plus every target row whose ``key`` does not occur in the batch."""
    keys = batch.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    kept = target.join(keys, target[key] == keys["_k"], "left_anti")
    return kept.unionByName(batch)


def new_rows(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Batch rows whose ``key`` the target does not hold yet."""
    keys = target.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return batch.join(keys, batch[key] == keys["_k"], "left_anti")


def without_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not among ``keys`` (a one-column frame)."""
    k = keys.select(F.col(keys.columns[0]).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return df.join(k, df[column] == k["_k"], "left_anti")


def keys_where(df: DataFrame, column: str, predicate: Column) -> DataFrame:
    """Distinct non-NULL ``column`` values of rows matching ``predicate``."""
    return df.where(predicate).select(F.col(column).alias("_k")).where(F.col("_k").isNotNull()).distinct()


def keys_referencing(df: DataFrame, column: str, ref_column: str, keys: DataFrame) -> DataFrame:
    """Distinct ``column`` values of rows whose ``ref_column`` is among ``keys``."""
    k = keys.select(F.col(keys.columns[0]).alias("_ref"))
    return (
        df.join(k, df[ref_column] == k["_ref"], "left_semi")
        .select(F.col(column).alias("_k"))
        .where(F.col("_k").isNotNull())
        .distinct()
    )


def _version_id(key: str, updated_at: str) -> Column:
    stamp = F.date_format(F.col(updated_at), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.md5(F.concat_ws("|", F.col(key), stamp))


def snapshot(
    history: DataFrame | None,
    batch: DataFrame,
    key: str,
    updated_at: str,
    columns: list[str],
) -> DataFrame:
    """Apply one batch to a type-2 history (timestamp strategy).

    A new key opens a version with ``valid_from = updated_at`` and NULL
    ``valid_to``. A strictly later ``updated_at`` closes the open version at
    that instant and opens a new one; an equal or earlier one changes nothing,
    even if attributes differ. Keys missing from the batch stay open. Rows with
    a NULL key or NULL ``updated_at`` are ignored, and a batch holding one key
    several times contributes its latest row. Replaying a batch is a no-op.
    ``scd_id`` is an MD5 of the key and ``updated_at``.
    """
    b = batch.select(*columns).where(F.col(key).isNotNull() & F.col(updated_at).isNotNull())
    row_hash = F.xxhash64(*[F.col(c) for c in columns])
    latest = b.withColumn("_h", row_hash).groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(F.col(updated_at), F.col("_h"))).alias("_r")
    )
    b = latest.select("_r.*")

    def opened(df: DataFrame) -> DataFrame:
        return df.select(
            *columns,
            _version_id(key, updated_at).alias("scd_id"),
            F.col(updated_at).alias("valid_from"),
            F.lit(None).cast("timestamp").alias("valid_to"),
        )

    if history is None:
        return opened(b)

    is_open = F.col("valid_to").isNull()
    open_rows = history.where(is_open)
    closed_rows = history.where(~is_open)
    o = open_rows.alias("o")
    n = b.alias("n")
    pairs = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "inner").where(
        F.col(f"n.{updated_at}") > F.col(f"o.{updated_at}")
    )
    closing = pairs.select(*[F.col(f"o.{c}") for c in history.columns if c != "valid_to"],
                           F.col(f"n.{updated_at}").alias("valid_to"))
    reopened = opened(pairs.select(*[F.col(f"n.{c}").alias(c) for c in columns]))
    changed_keys = pairs.select(F.col(f"n.{key}").alias("_k"))
    still_open = open_rows.join(changed_keys, open_rows[key] == changed_keys["_k"], "left_anti")
    known = history.select(F.col(key).alias("_k")).distinct()
    fresh = opened(b.join(known, b[key] == known["_k"], "left_anti"))
    return (
        closed_rows.unionByName(closing.select(*history.columns))
        .unionByName(still_open)
        .unionByName(reopened)
        .unionByName(fresh)
    )
