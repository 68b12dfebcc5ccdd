"""Versioned Parquet tables with atomic switches.

Layout under the store root, per table::

    <name>/_data/<segment>/part-*.parquet    immutable data folders
    <name>/_commits/<seq>.json               one file per committed state

A commit file lists the data folders that make up the table with their row
counts and, if writes keep track of a time column, the earliest and latest
instant in each, so that lookups skip folders of other times. Rows replaced by
key stay where they are; the commit names the folder with the keys that no
longer count in older folders. Readers use the commit with the highest sequence number. Every change first writes its data
aside in a new folder, then publishes one new commit file by renaming a
finished temporary file into place, which is the single step that switches
readers. A failed write never reaches that step, so the live table stays
whole; an empty refresh is skipped unless asked for.

The store removes only folders it wrote itself in the same run: a superseded
folder from an earlier run is left in place (no reader can reach it through
the current commit).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.sources.files import Files


@dataclass(frozen=True)
class WriteResult:
    table: str
    rows: int
    status: str  # loaded, skipped or appended
    commit: int | None


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark)
        self._own: set[str] = set()

    # -- layout -------------------------------------------------------------
    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commits(self, name: str) -> list[int]:
        out = []
        for n in self.files.names(f"{self._table(name)}/_commits"):
            if n.endswith(".json") and n[:-5].isdigit():
                out.append(int(n[:-5]))
        return sorted(out)

    def _state(self, name: str) -> dict:
        commits = self._commits(name)
        if not commits:
            return {"segments": {}, "spans": {}, "replaced": {}}
        return json.loads(self.files.read_text(f"{self._table(name)}/_commits/{commits[-1]:010d}.json"))

    def current_segments(self, name: str) -> list[str] | None:
        return list(self.segment_rows(name)) if self.exists(name) else None

    def segment_rows(self, name: str) -> dict[str, int]:
        """Rows of each data folder of the latest commit."""
        return self._state(name)["segments"]

    def progress(self, name: str) -> int | None:
        """The latest instant, in microseconds since 1970, among the rows of tracked writes."""
        return max((latest for _, latest in self._state(name)["spans"].values()), default=None)

    def exists(self, name: str) -> bool:
        return bool(self._commits(name))

    def _folder(self, name: str, segment: str) -> str:
        return f"{self._table(name)}/_data/{segment}"

    def read(self, name: str, within: tuple[int, int] | None = None) -> DataFrame | None:
        """The table as of its latest commit, or None before the first one.

        With ``within``, an earliest and a latest instant in microseconds, data
        folders tracked to hold only rows of other times are left out.
        """
        if not self.exists(name):
            return None
        state = self._state(name)
        groups: dict[tuple[str, ...], list[str]] = {}
        for segment in state["segments"]:
            low, high = state["spans"].get(segment) or (None, None)
            if within is None or low is None or (low <= within[1] and high >= within[0]):
                newer = tuple(keys for keys, older in state["replaced"].items() if segment in older)
                groups.setdefault(newer, []).append(self._folder(name, segment))
        parts = []
        for newer, folders in groups.items():
            rows = self.spark.read.parquet(*folders)
            if newer:
                keys = self.spark.read.parquet(*[self._folder(name, k) for k in newer])
                rows = rows.join(keys, rows[keys.columns[0]] == keys[keys.columns[0]], "left_anti")
            parts.append(rows)
        if not parts:
            return self.spark.read.parquet(self._folder(name, next(iter(state["segments"])))).limit(0)
        return reduce(DataFrame.unionByName, parts)

    def read_since(self, name: str, segments: list[str]) -> DataFrame:
        """The rows in data folders other than ``segments``, those of an earlier state of the table.

        Merged folders are new as a whole, and rows that were replaced since they came are included.
        """
        new = [self._folder(name, s) for s in self.segment_rows(name) if s not in segments]
        return self.spark.read.parquet(*new) if new else self.read(name).limit(0)

    def relation(self, name: str) -> str:
        """SQL for the rows of a fully refreshed table as of its latest commit."""
        return "(" + " UNION ALL ".join(f"SELECT * FROM parquet.`{self._folder(name, s)}`" for s in self.segment_rows(name)) + ")"

    # -- writes -------------------------------------------------------------
    def _write_aside(self, name: str, df: DataFrame, tag: str = "s") -> tuple[str, int]:
        segment = f"{tag}-{uuid.uuid4().hex}"
        path = f"{self._table(name)}/_data/{segment}"
        self._own.add(path)
        try:
            df.write.parquet(path)
        except Exception:
            self.files.delete(path)
            raise
        rows = self.spark.read.parquet(path).count()
        return segment, rows

    def _span(self, name: str, segment: str, track: str) -> list[int] | None:
        """The earliest and latest instant of ``track`` in a data folder."""
        instant = F.unix_micros(F.col(track).cast("timestamp"))
        low, high = self.spark.read.parquet(self._folder(name, segment)).agg(F.min(instant), F.max(instant)).first()
        return None if low is None else [low, high]

    def _commit(self, name: str, segments: dict[str, int], spans: dict | None = None, replaced: dict | None = None) -> int:
        commits = self._commits(name)
        seq = (commits[-1] + 1) if commits else 1
        folder = f"{self._table(name)}/_commits"
        self.files.mkdirs(folder)
        tmp = f"{folder}/.pending-{uuid.uuid4().hex}"
        self.files.write_text(tmp, json.dumps({"segments": segments, "spans": spans or {}, "replaced": replaced or {}}))
        if not self.files.rename(tmp, f"{folder}/{seq:010d}.json"):
            self.files.delete(tmp)
            raise RuntimeError(f"{name}: commit {seq} was taken by another writer")
        return seq

    def _drop_own(self, name: str, segments: list[str]) -> None:
        for s in segments:
            path = f"{self._table(name)}/_data/{s}"
            if path in self._own:
                self.files.delete(path)
                self._own.discard(path)

    def refresh(
        self, name: str, df: DataFrame, allow_empty: bool = False, tag: str = "s", switched: Callable[[], None] | None = None
    ) -> WriteResult:
        """Replace the table's content with ``df``; skip empty input unless allowed.

        ``switched`` runs between the commit and the removal of the previous
        data, to repoint whoever reads that by path.
        """
        segment, rows = self._write_aside(name, df, tag)
        if rows == 0 and not allow_empty:
            self._drop_own(name, [segment])
            return WriteResult(name, 0, "skipped", None)
        state = self._state(name)
        previous = [*state["segments"], *state["replaced"]]
        seq = self._commit(name, {segment: rows})
        if switched:
            switched()
        self._drop_own(name, [s for s in previous if s != segment])
        return WriteResult(name, rows, "loaded", seq)

    def merge_segments(self, name: str, segments: list[str], merge: Callable[[DataFrame], DataFrame]) -> None:
        """Put one data folder, made by ``merge`` from the rows of ``segments``, in their place."""
        rows = self.spark.read.parquet(*[self._folder(name, s) for s in segments])
        merged, count = self._write_aside(name, merge(rows), "merged")
        state = self._state(name)
        kept = {s: n for s, n in state["segments"].items() if s not in segments}
        spans = {s: span for s, span in state["spans"].items() if s not in segments}
        past = [state["spans"][s] for s in segments if s in state["spans"]]
        if past:
            spans[merged] = [min(low for low, _ in past), max(high for _, high in past)]
        self._commit(name, kept | {merged: count}, spans, state["replaced"])
        self._drop_own(name, segments)

    def replace_rows(self, name: str, df: DataFrame, key: str, track: str | None = None, most: int = 8) -> WriteResult:
        """Add the rows of ``df`` in place of those the table holds under the same ``key``.

        Only the new rows and the keys they replace are written; one commit
        brings in both. Once more than ``most`` such sets of keys have gathered,
        the live rows move to one folder, so reads stay cheap.
        """
        segment, rows = self._write_aside(name, df)
        if rows == 0:
            self._drop_own(name, [segment])
            return WriteResult(name, 0, "skipped", None)
        state = self._state(name)
        spans, replaced = state["spans"], state["replaced"]
        if track and (span := self._span(name, segment, track)):
            spans = spans | {segment: span}
        live = self.read(name)
        if live is not None:
            added = self.spark.read.parquet(self._folder(name, segment)).select(key)
            keys, count = self._write_aside(name, added.join(live.select(key), key, "left_semi").distinct(), "keys")
            if count:
                replaced = replaced | {keys: list(state["segments"])}
            else:
                self._drop_own(name, [keys])
        seq = self._commit(name, state["segments"] | {segment: rows}, spans, replaced)
        if len(replaced) > most:
            past = self._state(name)
            whole, count = self._write_aside(name, self.read(name), "whole")
            low, high = zip(*past["spans"].values()) if past["spans"] else ((), ())
            seq = self._commit(name, {whole: count}, {whole: [min(low), max(high)]} if low else {})
            self._drop_own(name, [*past["segments"], *past["replaced"]])
        return WriteResult(name, rows, "appended", seq)

    def append(self, name: str, df: DataFrame, tag: str | None = None, track: str | None = None) -> WriteResult:
        """Add the rows of ``df``; an empty batch commits nothing.

        With a ``tag`` the append happens at most once: if a committed segment
        already carries the tag (a replayed micro-batch), nothing is written. The
        rows are still evaluated, which a stream needs to commit its state.
        ``track`` names a time column whose earliest and latest value the commit keeps.
        """
        if tag is not None and any(s.startswith(f"{tag}-") for s in (self.current_segments(name) or [])):
            df.write.format("noop").mode("overwrite").save()
            return WriteResult(name, 0, "skipped", None)
        segment, rows = self._write_aside(name, df, tag or "s")
        if rows == 0:
            self._drop_own(name, [segment])
            return WriteResult(name, 0, "skipped", None)
        state = self._state(name)
        span = self._span(name, segment, track) if track else None
        spans = state["spans"] | ({segment: span} if span else {})
        seq = self._commit(name, state["segments"] | {segment: rows}, spans, state["replaced"])
        return WriteResult(name, rows, "appended", seq)
