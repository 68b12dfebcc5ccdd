"""Updated marts equal marts built whole, whatever changed, and also after an update that was stopped."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyboard.plans.graph import ModelGraph
from tallyboard.plans.mart_updates import MARTS, SOURCES, update_marts
from tallyboard.sources.incremental import refresh_tables
from tallyboard.sources.raw import read_table
from tallyboard.sources.store import TableStore

THEN, NOW = dt.date(2026, 10, 1), dt.date(2027, 1, 1)
LATER = "2027-02-01T00:00:00+00:00"


def stores(spark):
    base = tempfile.mkdtemp(prefix="run-marts-")
    return TableStore(spark, f"{base}/raw"), TableStore(spark, f"{base}/marts")


def keyed(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def whole(spark, landed):
    graph = ModelGraph(spark, {n: landed.read(n) for n in SOURCES}, as_of=NOW)
    return {name: keyed(graph.model(name), key) for name, (key, _, _) in MARTS.items()}


def stored(marts):
    return {name: keyed(marts.read(name), key) for name, (key, _, _) in MARTS.items()}


def edited(sources):
    """Made-up edits of every kind: moved entries and boards, other authors, plans, names and members."""

    def put(df, column, n, updated):
        """Give one in ``n`` rows the smallest value of ``column`` and a later update."""
        hit = F.crc32("id") % n == 0
        low = df.agg(F.min(column)).first()[0]
        new = {column: low, updated: LATER}
        return df.withColumns({c: F.when(hit, F.lit(v)).otherwise(F.col(c)) for c, v in new.items()})

    out = dict(sources)
    out["entries"] = put(put(sources["entries"], "employeeId", 40, "updatedAt"), "boardId", 60, "updatedAt")
    out["boards"] = put(sources["boards"], "managerId", 5, "updatedAt")
    out["subscriptions"] = put(sources["subscriptions"], "plan", 10, "updated_at")
    out["users"] = put(sources["users"], "email", 10, "updatedAt")
    out["memberships"] = sources["memberships"].where(F.crc32("id") % 6 > 0)
    return out


def test_updated_marts_equal_whole_builds(spark, odd):
    landed, marts = stores(spark)
    sources = {n: read_table(spark, odd, n) for n in SOURCES}
    refresh_tables(spark, {n: df.where(F.crc32("id") % 4 > 0) for n, df in sources.items()}, landed)
    update_marts(spark, landed, marts, THEN)
    before = stored(marts)
    refresh_tables(spark, edited(sources), landed)
    report = {r.model: r for r in update_marts(spark, landed, marts, NOW).collect()}
    wanted = whole(spark, landed)
    assert stored(marts) == wanted
    for model, found in wanted.items():
        new = found.keys() - before[model].keys()
        differ = sum(found[k] != before[model][k] for k in found.keys() & before[model].keys())
        assert tuple(report[model]) == (model, len(new), differ, len(found))
    again = update_marts(spark, landed, marts, NOW)
    assert again.agg(F.sum("rows_inserted"), F.sum("rows_updated")).first() == (0, 0)


def test_a_stopped_update_ends_in_the_same_marts(spark, sf0001, monkeypatch):
    landed, marts = stores(spark)
    sources = {n: read_table(spark, sf0001, n) for n in SOURCES}
    refresh_tables(spark, sources, landed)
    update_marts(spark, landed, marts, THEN)
    refresh_tables(spark, edited(sources), landed)
    replace = TableStore.replace_rows

    def stop_at_managers(store, name, *args):
        if name == "dim_managers":
            raise RuntimeError("made-up stop")
        return replace(store, name, *args)

    monkeypatch.setattr(TableStore, "replace_rows", stop_at_managers)
    with pytest.raises(RuntimeError):
        update_marts(spark, landed, marts, THEN)
    monkeypatch.undo()
    update_marts(spark, landed, marts, NOW)
    assert stored(marts) == whole(spark, landed)


def test_sources_have_to_land_first(spark):
    landed, marts = stores(spark)
    with pytest.raises(ValueError, match="users"):
        update_marts(spark, landed, marts, NOW)
