"""Incremental landing of append-only and changing tables.

Both jobs read a stream of raw rows, stage them, and commit each micro-batch
to a :class:`~tallyboard.sources.store.TableStore` table tagged with the batch
id. Structured Streaming records source offsets (and any operator state) in
the checkpoint only after the sink returns, so a stopped job replays at most
the last batch. The tag names the stream and the batch, so the replay writes
nothing twice, and another stream into the same table never takes a batch for
one of its own.

* Usage events are compared with the landed table by id, so an event is kept
  however late it arrives, and a repeated one is dropped however long after its
  first copy, by whichever stream. Copies of an event carry the same time, so a
  batch only looks at data of its own times, and no state grows with the table.
* Entries are merged by id keeping the row with the latest ``updated_at``.
  Each batch appends what the table lacks as a segment, so a repeated full
  extract writes only its changes. Rows later than the table's stored progress
  are changes by themselves; earlier ones are compared with the table, so a late
  row of a new id still gets in. The current table is the latest row per id over
  all segments, computed by a partial aggregate. Segments of like size are
  merged when there are more than ``compact_every`` of them, so each row is
  rewritten a logarithmic number of times.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyboard.operators.ordering import asc, desc
from tallyboard.operators.rows import latest_per_key
from tallyboard.plans.staging import stage, staged_columns
from tallyboard.sources.files import Files
from tallyboard.sources.incremental import not_landed
from tallyboard.sources.store import TableStore

def _batch_tag(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """Names one batch of one stream, by the id Spark keeps in the stream's checkpoint."""
    stream = json.loads(Files(spark).read_text(f"{checkpoint.rstrip('/')}/metadata"))["id"]
    return f"{stream}-batch{batch_id:012d}"


def land_usage_events(
    raw_stream: DataFrame,
    store: TableStore,
    checkpoint: str,
    name: str = "usage_events",
    available_now: bool = True,
) -> StreamingQuery:
    """Start landing staged usage events, each event id once."""
    spark = raw_stream.sparkSession
    staged = stage(raw_stream, "stg_usage_events", with_load_stamp=False)

    def commit(batch: DataFrame, batch_id: int) -> None:
        events = batch.where(F.col("usage_event_id").isNotNull()).dropDuplicates(["usage_event_id"])
        unknown = not_landed(store, name, events, "usage_event_id", "created_at")
        store.append(name, unknown, tag=_batch_tag(spark, checkpoint, batch_id), track="created_at")

    writer = staged.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


ENTRY_COLUMNS = staged_columns("stg_entries")


def _latest_entries(df: DataFrame) -> DataFrame:
    keyed = df.where(F.col("entry_id").isNotNull()).withColumn("_h", F.xxhash64(*[F.col(c) for c in ENTRY_COLUMNS]))
    return latest_per_key(keyed, ["entry_id"], [desc("updated_at"), asc("_h")], ENTRY_COLUMNS[1:])


def _unknown_entries(batch: DataFrame, store: TableStore, name: str) -> DataFrame:
    """The batch's entries that the table does not hold in this or a later state."""
    progress = store.progress(name)
    if progress is None:
        return _latest_entries(batch)
    later = F.coalesce(F.unix_micros("updated_at") > progress, F.lit(False))
    earlier = _latest_entries(batch.where(~later))
    held = store.read(name).groupBy(F.col("entry_id").alias("_id")).agg(F.max("updated_at").alias("_held"))
    outdated = F.col("updated_at").isNull() | F.coalesce(F.col("updated_at") <= F.col("_held"), F.lit(False))
    missing = earlier.join(held, (F.col("entry_id") == F.col("_id")) & outdated, "left_anti")
    return _latest_entries(batch.where(later)).unionByName(missing)


def _merge_like_sizes(store: TableStore, name: str, most: int) -> None:
    """Merge segments until no more than ``most`` have row counts of the same order of magnitude."""
    while True:
        tiers: dict[int, list[str]] = {}
        for segment, rows in store.segment_rows(name).items():
            tiers.setdefault(int(math.log(max(rows, 1), most + 1)), []).append(segment)
        crowded = [tier for tier in tiers if len(tiers[tier]) > most]
        if not crowded:
            return
        store.merge_segments(name, tiers[min(crowded)], lambda rows: _latest_entries(rows).select(*ENTRY_COLUMNS))


def current_entries(store: TableStore, name: str = "entries_current") -> DataFrame | None:
    """The merged table: per entry id, the row with the latest ``updated_at``."""
    log = store.read(name)
    return None if log is None else _latest_entries(log).select(*ENTRY_COLUMNS)


def merge_entries(
    raw_stream: DataFrame,
    store: TableStore,
    checkpoint: str,
    name: str = "entries_current",
    compact_every: int = 16,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging a stream of changed raw entry rows into ``name`` by entry id."""
    staged = stage(raw_stream, "stg_entries", with_load_stamp=False)

    def commit(batch: DataFrame, batch_id: int) -> None:
        tag = _batch_tag(raw_stream.sparkSession, checkpoint, batch_id)
        store.append(name, _unknown_entries(batch, store, name).select(*ENTRY_COLUMNS), tag=tag, track="updated_at")
        _merge_like_sizes(store, name, compact_every)

    writer = staged.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def raw_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 1000) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder or a glob) in arrival order, ``files_per_batch`` at a time."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)
