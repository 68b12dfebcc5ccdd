"""Bring landed tables up to date from a later extract, writing only what changed.

Each table has a loading strategy:

* ``incremental``: rows with a new id, and rows updated later than the landed
  row of their id, which they replace;
* ``append``: rows with a new id, however late they arrive;
* ``full``: everything, for small tables without an update time.

New and changed rows are found on ids and times alone. Whole rows, with their wide
text columns, stay in the task that reads them: only those whose id repeats within
an extract move between tasks. Every table switches in one commit, so a stopped run can
be started again and ends in the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.ordering import stored
from tallyboard.sources.raw import to_raw
from tallyboard.sources.store import TableStore


@dataclass(frozen=True)
class Loading:
    """How a raw table is kept current, and its columns of creation and update time."""

    strategy: str
    created: str
    updated: str | None = None


LOADING = {
    "users": Loading("incremental", "createdAt", "updatedAt"),
    "boards": Loading("incremental", "createdAt", "updatedAt"),
    "memberships": Loading("full", "joinedAt"),
    "entries": Loading("incremental", "createdAt", "updatedAt"),
    "announcements": Loading("incremental", "createdAt", "updatedAt"),
    "announcement_reactions": Loading("full", "createdAt"),
    "subscriptions": Loading("incremental", "created_at", "updated_at"),
    "usage_events": Loading("append", "created_at"),
    "support_requests": Loading("full", "createdAt"),
}


def not_landed(store: TableStore, name: str, batch: DataFrame, key: str, created: str, updated: str | None = None) -> DataFrame:
    """The rows of ``batch`` that the table lacks, or holds in an older state by ``updated``.

    Rows of one key share their creation time, so only stored data of the
    batch's times is looked at, and of it only the key and the times. Rows created
    after all of that are new; the others are looked up by key. Rows without a key
    count as landed.
    """
    instant = F.unix_micros(F.col(created).cast("timestamp"))
    low, high = batch.agg(F.min(instant), F.max(instant)).first()
    landed = store.read(name, within=None if low is None else (low, high))
    if landed is None:
        return batch.where(F.col(key).isNotNull())
    latest = landed.agg(F.max(instant)).first()[0]
    is_new = F.coalesce(instant > F.lit(latest), instant.isNotNull())
    columns = [F.col(key).alias("_key")] + ([F.col(updated).cast("timestamp").alias("_held")] if updated else [])
    held = landed.select(*columns)
    same = F.col(key) == F.col("_key")
    if updated:
        same &= ~F.coalesce(F.col(updated).cast("timestamp") > F.col("_held"), F.lit(False))
    earlier = batch.where(~is_new)
    missing = earlier.select(key, *([updated] if updated else [])).join(held, same, "left_anti").select(key).distinct()
    # Once stored, their size is known, and Spark takes few keys to the rows instead of all rows to the keys.
    found = earlier.join(stored(missing, "missing-keys"), key, "left_semi").select(*batch.columns)
    return batch.where(is_new & F.col(key).isNotNull()).unionByName(found)


def without_copies(rows: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """``rows.distinct()`` for rows taken from ``batch``, moving only those whose key repeats there."""
    digest = F.xxhash64(key)
    repeated = stored(batch.groupBy(digest.alias("_digest")).count().where("count > 1").select("_digest"), "repeated-keys")
    met = digest == F.col("_digest")
    return rows.join(repeated, met, "left_anti").unionByName(rows.join(repeated, met, "left_semi").distinct())


def refresh_table(store: TableStore, name: str, source: DataFrame, loading: Loading) -> int:
    """Bring one landed table up to date with ``source``; returns the rows written."""
    raw = to_raw(source)
    if loading.strategy == "full":
        return store.refresh(name, raw.distinct()).rows
    changed = without_copies(not_landed(store, name, raw, "id", loading.created, loading.updated), raw, "id")
    if loading.strategy == "append":
        return store.append(name, changed, track=loading.created).rows
    return store.replace_rows(name, changed, "id", track=loading.created).rows


def refresh_tables(
    spark: SparkSession, sources: dict[str, DataFrame], store: TableStore, loading: dict[str, Loading] | None = None
) -> DataFrame:
    """Bring all landed tables up to date; ``table_name, strategy, rows_written, row_count`` for each."""
    loading = loading or LOADING
    rows = []
    for name, source in sources.items():
        written = refresh_table(store, name, source, loading[name])
        landed = store.read(name)
        rows.append((name, loading[name].strategy, written, 0 if landed is None else landed.count()))
    return spark.createDataFrame(rows, "table_name string, strategy string, rows_written bigint, row_count bigint")
