"""Landing source tables into the raw layer, with an audit trail.

Each source is read completely, turned into raw text (names, order and NULLs
kept), stamped with the run's load instant in ``_loaded_at`` and swapped in as
one atomic full refresh. An empty source is skipped and its table keeps its
previous content. Tables are landed in a fixed order and the first failure
stops the run: earlier tables stay refreshed, later ones are untouched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.sources.raw import SOURCE_TABLES, to_raw
from tallyboard.sources.store import TableStore

AUDIT_SCHEMA = "table_name string, row_count bigint, status string, loaded_at timestamp"


@dataclass(frozen=True)
class Landed:
    table_name: str
    row_count: int
    status: str  # loaded, skipped or failed


def _stamp(instant: dt.datetime) -> str:
    return instant.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")


def ingest(
    spark: SparkSession,
    readers: dict[str, Callable[[], DataFrame]],
    raw: TableStore,
    loaded_at: dt.datetime | None = None,
    order: tuple[str, ...] = SOURCE_TABLES,
    audit: TableStore | None = None,
) -> list[Landed]:
    """Land every source in ``order``; append one audit row per attempted table."""
    started = loaded_at or dt.datetime.now(dt.timezone.utc)
    stamp = _stamp(started)
    results: list[Landed] = []
    try:
        for name in order:
            try:
                frame = to_raw(readers[name]()).withColumn("_loaded_at", F.lit(stamp))
                written = raw.refresh(name, frame)
            except Exception:
                results.append(Landed(name, 0, "failed"))
                raise
            results.append(Landed(name, written.rows, written.status))
    finally:
        if audit is not None and results:
            rows = [(r.table_name, r.row_count, r.status, started) for r in results]
            audit.append("load_audit", spark.createDataFrame(rows, AUDIT_SCHEMA))
    return results


def landed_counts(spark: SparkSession, results: list[Landed]) -> DataFrame:
    return spark.createDataFrame(
        [(r.table_name, r.row_count) for r in results], "table_name string, row_count bigint"
    )


def reconcile(spark: SparkSession, sources: dict[str, DataFrame], raw: TableStore) -> DataFrame:
    """Rows per source against rows in its landed raw table; ``matched`` when equal."""
    parts = None
    for name, src in sources.items():
        landed = raw.read(name)
        src_count = src.agg(F.count(F.lit(1)).alias("source_rows"))
        if landed is None:
            landed_count = spark.createDataFrame([(0,)], "landed_rows bigint")
        else:
            landed_count = landed.agg(F.count(F.lit(1)).alias("landed_rows"))
        one = (
            src_count.select(F.lit(name).alias("table_name"), "source_rows", F.lit(None).cast("bigint").alias("landed_rows"))
            .unionByName(
                landed_count.select(F.lit(name).alias("table_name"), F.lit(None).cast("bigint").alias("source_rows"), "landed_rows")
            )
            .groupBy("table_name")
            .agg(F.max("source_rows").alias("source_rows"), F.max("landed_rows").alias("landed_rows"))
        )
        parts = one if parts is None else parts.unionByName(one)
    return parts.select(
        "table_name", "source_rows", "landed_rows", (F.col("source_rows") == F.col("landed_rows")).alias("matched")
    )
