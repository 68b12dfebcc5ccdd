"""Keep the marts current after incremental refreshes, rebuilding only what new and changed rows reach.

A changed row can alter mart rows other than its own: an entry logged late takes
``is_first_entry`` from another, a new member changes a team's size, and an entry
that moves to another board changes two managers. So each update first gathers the
keys that the changes reach, before and after: employees, subscribers, managers and
boards. Whole groups of these keys are built anew, and of the result only rows that
differ are written.

The keys are stored before the first mart changes and kept until the last one has.
An update that was stopped and is started again adds them to its own, since some
marts may no longer show what was there before. Landed rows never disappear except
from memberships, which arrive whole and are compared board by board.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.plans import models as m
from tallyboard.plans.graph import ModelGraph
from tallyboard.plans.staging import SOURCE_OF, stage
from tallyboard.sources.store import TableStore

# Each mart's key, and the column and kind of key by which it is rebuilt, in dependency order.
MARTS = {
    "fct_entries": ("entry_id", "employee_id", "employee"),
    "fct_subscriptions": ("subscription_id", "user_id", "subscriber"),
    "dim_managers": ("manager_id", "manager_id", "manager"),
    "dim_teams": ("board_id", "board_id", "board"),
    "mart_manager_health": ("manager_id", "manager_id", "manager"),
}
CHANGING = ("stg_users", "stg_boards", "stg_entries", "stg_subscriptions")
SOURCES = tuple(SOURCE_OF[model] for model in (*CHANGING, "stg_memberships"))


def _within(rows: DataFrame, column: str, keys: DataFrame, kind: str) -> DataFrame:
    """The rows whose ``column`` is among the keys of a kind; NULL is a key too."""
    wanted = keys.where(F.col("kind") == kind).select(F.col("id").alias("_id"))
    return rows.join(wanted, F.col(column).eqNullSafe(F.col("_id")), "left_semi")


def _keys(rows: DataFrame, **kinds: str) -> DataFrame:
    """``kind, id`` for every row and each ``kind=column``."""
    return rows.select(F.inline(F.array(*[F.struct(F.lit(kind.rstrip("_")).alias("kind"), F.col(c).alias("id")) for kind, c in kinds.items()])))


def reached_keys(graph: ModelGraph, marts: TableStore, changed: dict[str, DataFrame]) -> DataFrame:
    """``kind, id`` of every group that the changed staged rows touch, now or as the marts last showed it."""
    teams = marts.read("dim_teams").select("board_id", F.col("manager_id").alias("_was"), F.col("team_size").alias("_size"))
    boards = graph.int_board_team_size
    same_manager = F.col("manager_id").eqNullSafe(F.col("_was")) & F.col("_size").isNotNull()
    moved = boards.join(teams, "board_id", "left").where(~same_manager | (F.col("team_size") != F.col("_size")))

    entries = changed["stg_entries"].select("entry_id", "employee_id", "board_id")
    held = marts.read("fct_entries").select("entry_id", "employee_id", "board_id", "manager_id")
    edited = held.join(entries, "entry_id", "left_semi")
    reassigned = held.join(moved.where(~same_manager), "board_id", "left_semi")
    now = entries.join(boards.select("board_id", "manager_id"), "board_id", "left")

    subscriptions = changed["stg_subscriptions"].select("subscription_id", "user_id")
    billed = marts.read("fct_subscriptions").join(subscriptions, "subscription_id", "left_semi")
    subscribers = subscriptions.select("user_id").unionByName(billed.select("user_id")).distinct()
    renewed = boards.join(subscribers, F.col("manager_id") == F.col("user_id"), "left_semi")
    parts = [
        _keys(edited.unionByName(reassigned).unionByName(now.select(*held.columns)), employee="employee_id", manager="manager_id"),
        _keys(moved, board="board_id", manager="manager_id", manager_="_was"),
        _keys(changed["stg_boards"], board="board_id", manager="manager_id"),
        _keys(changed["stg_users"], manager="user_id"),
        _keys(subscribers, subscriber="user_id", manager="user_id"),
        _keys(renewed, board="board_id"),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def _rebuilt(name: str, graph: ModelGraph, marts: TableStore, keys: DataFrame, as_of: dt.date, new_day: bool) -> DataFrame:
    """The rows of a mart for the reached groups, from landed tables and the marts before it."""
    if name == "fct_entries":
        return m.fct_entries(m.int_entries_enriched(_within(graph.staged("stg_entries"), "employee_id", keys, "employee"), graph.staged("stg_boards")))
    if name == "fct_subscriptions":
        return m.fct_subscriptions(_within(graph.staged("stg_subscriptions"), "user_id", keys, "subscriber"), graph.plan_pricing)
    if name == "mart_manager_health":
        # Time passes for every manager, so a new day leaves no group out.
        parts = [marts.read("dim_managers"), marts.read("fct_entries")]
        return m.mart_manager_health(*(parts if new_day else [_within(p, "manager_id", keys, "manager") for p in parts]), as_of)
    current = m.int_subscriptions_current(_within(graph.staged("stg_subscriptions"), "user_id", keys, "manager"), graph.plan_pricing)
    if name == "dim_teams":
        return m.dim_teams(_within(graph.staged("stg_boards"), "board_id", keys, "board"), graph.int_board_team_size, current)
    return m.dim_managers(
        _within(graph.staged("stg_users"), "user_id", keys, "manager"),
        _within(graph.int_board_team_size, "manager_id", keys, "manager"),
        _within(marts.read("fct_entries"), "manager_id", keys, "manager"),
        current,
    )


def _differing(rows: DataFrame, held: DataFrame, key: str) -> DataFrame:
    """The rows that ``held`` lacks or holds with another value in any column, NULL equal to NULL."""
    old = held.select(F.col(key).alias("_key"), F.struct(*rows.columns).alias("_old"))
    return rows.join(old, (F.col(key) == F.col("_key")) & F.struct(*rows.columns).eqNullSafe(F.col("_old")), "left_anti")


def update_marts(spark: SparkSession, landed: TableStore, marts: TableStore, as_of: dt.date) -> DataFrame:
    """Bring the five marts up to date with the landed tables; ``model, rows_inserted, rows_updated, row_count`` for each.

    The first update builds them whole. All five source tables must have landed.
    """
    missing = [n for n in SOURCES if not landed.exists(n)]
    if missing:
        raise ValueError(f"not landed yet: {', '.join(missing)}")
    seen = {n: landed.current_segments(n) for n in SOURCES}
    graph = ModelGraph(spark, {n: landed.read(n) for n in SOURCES}, as_of=as_of)
    # Nearly every step asks for boards and their team sizes, so these are worked out once.
    marts.refresh("int_board_team_size", graph.int_board_team_size, allow_empty=True)
    graph.reuse("int_board_team_size", marts.read("int_board_team_size"))
    progress = marts.read("progress")
    if progress is None:
        for name in MARTS:
            marts.refresh(name, graph.model(name), allow_empty=True)
            if name == "fct_entries":
                # The other marts need no column of the enriched entries that this one lacks.
                graph.reuse("int_entries_enriched", marts.read(name))
            elif name == "dim_managers":
                graph.reuse(name, marts.read(name))
        counts = {name: marts.read(name).count() for name in MARTS}
        report = [(name, n, 0, n) for name, n in counts.items()]
    else:
        past = progress.collect()
        done = {n: [r.segment for r in past if r.source == n] for n in SOURCES}
        changed = {model: stage(landed.read_since(SOURCE_OF[model], done[SOURCE_OF[model]]), model) for model in CHANGING}
        keys, unfinished = reached_keys(graph, marts, changed), marts.read("reached_keys")
        if unfinished is not None:
            keys = keys.unionByName(unfinished).distinct()
        marts.refresh("reached_keys", keys, allow_empty=True)
        keys, new_day = marts.read("reached_keys"), past[0].as_of != as_of
        report = []
        for name, (key, column, kind) in MARTS.items():
            held = marts.read(name)
            before = held.count()
            if not (new_day and name == "mart_manager_health"):
                held = _within(held, column, keys, kind)
            written = marts.replace_rows(name, _differing(_rebuilt(name, graph, marts, keys, as_of, new_day), held, key), key).rows
            after = marts.read(name).count()
            report.append((name, after - before, written - (after - before), after))
    steps = [(n, segment, as_of) for n, segments in seen.items() for segment in segments]
    marts.refresh("progress", spark.createDataFrame(steps, "source string, segment string, as_of date"))
    if progress is not None:
        marts.refresh("reached_keys", marts.read("reached_keys").limit(0), allow_empty=True)
    return spark.createDataFrame(report, "model string, rows_inserted bigint, rows_updated bigint, row_count bigint")
