"""Jobs that write tables: landing, refreshes, merges, history, publishing and builds.

Each job takes the session, the folder of source tables and optionally the
folder it owns for its output (``root``); by default it takes a new folder
under the session's checkpoint directory. Jobs return the resulting table read
back from storage.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators.tables import keys_referencing, keys_where, new_rows, snapshot, upsert, without_keys
from tallyboard.plans.checks import run_suite, source_freshness
from tallyboard.plans.deidentify import column_profile, deidentified
from tallyboard.plans.graph import BUILD_ORDER, KIND_OF, LAYER_OF, ModelGraph
from tallyboard.plans.staging import LOADED_AT, SOURCE_OF, stage, staged_columns, staging_sql
from tallyboard.session import configure, run_folder
from tallyboard.sources.ingest import AUDIT_SCHEMA, ingest, landed_counts, reconcile
from tallyboard.sources.raw import SOURCE_TABLES, read_table, to_raw
from tallyboard.sources.release import Releases, schema_name
from tallyboard.sources.store import TableStore

DAILY_AS_OF = dt.date(2027, 1, 1)


def _root(spark: SparkSession, name: str, root: str | None) -> str:
    configure(spark)
    return root or run_folder(spark, name)


# -- raw layer -----------------------------------------------------------------
def raw_landing(spark, folder):
    """The subscriptions table in raw form: every column text, names and NULLs kept."""
    configure(spark)
    return to_raw(read_table(spark, folder, "subscriptions"))


def atomic_refresh(spark, folder, root: str | None = None):
    """Refresh a live ``boards`` table from the source twice; returns the live table."""
    store = TableStore(spark, _root(spark, "atomic_refresh", root))
    boards = read_table(spark, folder, "boards")
    store.refresh("boards", boards)
    store.refresh("boards", boards)
    return store.read("boards")


def append_rows(spark, folder, root: str | None = None):
    """Append the users of the later extract that are new; returns the target.

    The number of rows added goes to the audit table.
    """
    store = TableStore(spark, _root(spark, "append_rows", root))
    store.refresh("users", read_table(spark, folder, "users"))
    batch = new_rows(store.read("users"), read_table(spark, folder, "users_next"), "id").drop("_k")
    added = store.append("users", batch)
    record = [("users", added.rows, added.status, dt.datetime.now(dt.timezone.utc))]
    store.append("load_audit", spark.createDataFrame(record, AUDIT_SCHEMA))
    return store.read("users")


def upsert_users(spark, folder, root: str | None = None):
    """Merge the later users extract into users by id; returns the merged table."""
    store = TableStore(spark, _root(spark, "upsert_users", root))
    store.refresh("users", read_table(spark, folder, "users"))
    store.refresh("users", upsert(store.read("users"), read_table(spark, folder, "users_next"), "id"))
    return store.read("users")


SEED_EMAIL = "seed.%@example.com"


def cascade_delete_seed_users(spark, folder, root: str | None = None):
    """Delete seeded test users with their boards, board content and own records.

    Returns ``table_name, rows_before, rows_after`` for the nine tables. The
    key sets are computed once and checkpointed before any table is rewritten.
    """
    store = TableStore(spark, _root(spark, "cascade_delete", root))
    for name in SOURCE_TABLES:
        store.refresh(name, read_table(spark, folder, name), allow_empty=True)
    before = {name: store.read(name).count() for name in SOURCE_TABLES}
    cascade_delete(store)
    after = {name: store.read(name).count() for name in SOURCE_TABLES}
    return spark.createDataFrame(
        [(n, before[n], after[n]) for n in SOURCE_TABLES], "table_name string, rows_before bigint, rows_after bigint"
    )


def cascade_delete(store: TableStore, pattern: str = SEED_EMAIL) -> None:
    """Remove users whose email matches ``pattern`` (LIKE, case-sensitive) and what hangs off them."""
    users, boards = store.read("users"), store.read("boards")
    seeded = F.col("email").like(pattern)
    doomed_users = keys_where(users, "id", seeded).checkpoint()
    doomed_managers = keys_where(users, "id", seeded & (F.col("role") == "manager"))
    doomed_boards = keys_referencing(boards, "id", "managerId", doomed_managers).checkpoint()
    by_board = {"boards": "id", "entries": "boardId", "memberships": "boardId", "announcements": "boardId"}
    by_user = {"users": "id", "subscriptions": "user_id", "support_requests": "userId", "usage_events": "user_id"}
    for name, column in by_board.items():
        store.refresh(name, without_keys(store.read(name), column, doomed_boards), allow_empty=True)
    for name, column in by_user.items():
        store.refresh(name, without_keys(store.read(name), column, doomed_users), allow_empty=True)


HISTORY_COLUMNS = staged_columns("stg_users")


def scd2_users(spark, folder, root: str | None = None):
    """Type-2 user history after the first and the later users extract."""
    store = TableStore(spark, _root(spark, "scd2_users", root))
    for source in ("users", "users_next"):
        update_history(store, stage(read_table(spark, folder, source), "stg_users", with_load_stamp=False))
    return store.read("users_history")


def update_history(store: TableStore, staged_users: DataFrame, name: str = "users_history") -> None:
    nxt = snapshot(store.read(name), staged_users, "user_id", "updated_at", HISTORY_COLUMNS)
    store.refresh(name, nxt, allow_empty=True)


def deidentified_copy(spark, folder, root: str | None = None, secret: str | None = None):
    """Copy the nine sources without personal data; one row per copied column with its counts.

    The same ``secret`` gives the same pseudonyms again; without one, each run
    draws its own. Spark's plans and event logs hold the secret, so keep those of
    this job from the people who get the copy.
    """
    store = TableStore(spark, _root(spark, "deidentified", root))
    secret = secret or secrets.token_hex(32)
    for name in SOURCE_TABLES:
        store.refresh(name, deidentified(read_table(spark, folder, name), name, secret), allow_empty=True)
    return column_profile({name: store.read(name) for name in SOURCE_TABLES})


# -- landing with reports ------------------------------------------------------
def _readers(spark, folder):
    return {name: (lambda n=name: read_table(spark, folder, n)) for name in SOURCE_TABLES}


def ingest_tables(spark, folder, root: str | None = None):
    """Land the nine sources; ``table_name, row_count`` per table."""
    raw = TableStore(spark, f"{_root(spark, 'ingest', root)}/raw")
    return landed_counts(spark, ingest(spark, _readers(spark, folder), raw))


def load_audit_log(spark, folder, root: str | None = None):
    """The audit rows one landing run appends."""
    base = _root(spark, "ingest_audit", root)
    audit = TableStore(spark, f"{base}/audit")
    before = audit.current_segments("load_audit") or []
    ingest(spark, _readers(spark, folder), TableStore(spark, f"{base}/raw"), audit=audit)
    segments = [s for s in audit.current_segments("load_audit") if s not in before]
    return spark.read.parquet(*[f"{audit.root}/load_audit/_data/{s}" for s in segments])


def row_count_reconciliation(spark, folder, root: str | None = None):
    """Source rows against landed rows per table after one landing run."""
    raw = TableStore(spark, f"{_root(spark, 'reconcile', root)}/raw")
    ingest(spark, _readers(spark, folder), raw)
    return reconcile(spark, {n: read_table(spark, folder, n) for n in SOURCE_TABLES}, raw)


# -- building and publishing ---------------------------------------------------
PUBLISHED = ["plan_pricing"] + BUILD_ORDER


def build_models(graph: ModelGraph, releases: Releases, release: str) -> dict[str, DataFrame]:
    """Build every model in dependency order for ``release``, each on the stored rows of those before it.

    Staging models stay projections of the raw tables. All others are stored,
    intermediate ones too: most marts and checks need them.
    """
    built: dict[str, DataFrame] = {}
    for model in PUBLISHED:
        built[model] = graph.model(model)
        if model not in SOURCE_OF:
            built[model] = releases.write(release, model, built[model])
            graph.reuse(model, built[model])
    return built


def publish(
    releases: Releases, release: str, raw: dict[str, DataFrame], relations: dict[str, str], target: str, default_schema: str = "analytics"
) -> None:
    """Make ``release`` current and let every model's lasting view, under its schema, follow it.

    ``relations`` gives the SQL by which staging views read the raw tables.
    """
    releases.switch(release)
    for model in PUBLISHED:
        source = SOURCE_OF.get(model)
        query = staging_sql(model, relations[source], LOADED_AT in raw[source].columns) if source else f"SELECT * FROM {releases.relation(model)}"
        releases.define(schema_name(LAYER_OF[model], target, default_schema), model, query)


def _folder_relations(folder: str) -> dict[str, str]:
    return {n: f"parquet.`{folder.rstrip('/')}/{n}.parquet`" for n in SOURCE_OF.values()}


def _build_folder(spark, folder: str, base: str, target: str) -> dict[str, DataFrame]:
    """Build and publish every model from a folder of raw tables."""
    raw = {n: read_table(spark, folder, n) for n in SOURCE_OF.values()}
    releases, release = Releases(spark, f"{base}/{target}"), Releases.new()
    built = build_models(ModelGraph(spark, raw, as_of=DAILY_AS_OF), releases, release)
    publish(releases, release, raw, _folder_relations(folder), target)
    return built


def materialize_models(spark, folder, root: str | None = None):
    """Publish all models for the dev and prod targets; one row per (target, model)."""
    base = _root(spark, "materialize", root)
    rows = []
    for target in ("dev", "prod"):
        _build_folder(spark, folder, base, target)
        rows += [(target, model, schema_name(LAYER_OF[model], target, "analytics"), KIND_OF[model]) for model in PUBLISHED]
    return spark.createDataFrame(rows, "target string, model string, schema_name string, kind string")


def transform_build(spark, folder, root: str | None = None, target: str = "dev"):
    """Build and publish every model, run the checks, report ``model, row_count``."""
    base = _root(spark, "transform_build", root)
    built = _build_folder(spark, folder, base, target)
    TableStore(spark, f"{base}/checks").append("check_results", run_suite(built.__getitem__))
    return spark.createDataFrame([(m, built[m].count()) for m in BUILD_ORDER], "model string, row_count bigint")


def gated_release(spark, folder, root: str | None = None, target: str = "prod", as_of: dt.date = DAILY_AS_OF, required: list[str] | None = None):
    """Build everything apart from what readers see, and switch them over only if the checks pass.

    The raw tables, models and check results of the release are stored side by
    side; a failing or broken build leaves the current release untouched.
    ``required`` limits the checks that have to pass to those of some models.
    Returns every check with its failures and whether the release went out.
    """
    releases, release = Releases(spark, f"{_root(spark, 'release', root)}/{target}"), Releases.new()
    stamp = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    raw = {
        n: releases.write(release, f"raw/{n}", to_raw(read_table(spark, folder, n)).withColumn(LOADED_AT, stamp)) for n in SOURCE_OF.values()
    }
    built = build_models(ModelGraph(spark, raw, as_of=as_of), releases, release)
    results = releases.write(release, "check_results", run_suite(built.__getitem__))
    blocking = results.where("failures > 0")
    if required is not None:
        blocking = blocking.where(F.col("model").isin(required))
    passed = blocking.isEmpty()
    if passed:
        publish(releases, release, raw, {n: releases.relation(f"raw/{n}") for n in raw}, target)
    return results.withColumn("released", F.lit(passed))


def check_suite(spark, folder, root: str | None = None):
    """Every declared check over freshly published models."""
    base = _root(spark, "check_suite", root)
    return run_suite(_build_folder(spark, folder, base, "dev").__getitem__)


def replace_date(store: TableStore, name: str, rows: DataFrame, run_date: dt.date) -> None:
    """Put the rows of one run date in the place of those an earlier run of that date left."""
    dated = rows.withColumn("run_date", F.lit(run_date))
    kept = store.read(name)
    store.refresh(name, dated if kept is None else kept.where(F.col("run_date") != F.lit(run_date)).unionByName(dated), allow_empty=True)


def daily_refresh(spark, folder, root: str | None = None, as_of: dt.date = DAILY_AS_OF, target: str = "prod"):
    """The daily job: land, build, publish, update user history, check, report freshness.

    Returns the published manager health mart for ``as_of``. Check failures
    are recorded, not raised. Every step writes through atomic swaps, so
    running again, or again after a stop, ends in the same state.
    """
    base = _root(spark, "daily_refresh", root)
    raw = TableStore(spark, f"{base}/raw")
    ingest(spark, _readers(spark, folder), raw, audit=TableStore(spark, f"{base}/audit"))
    landed = {n: raw.read(n) for n in SOURCE_TABLES}
    # A source that never had a row is built from its columns alone.
    landed = {
        n: to_raw(read_table(spark, folder, n)).limit(0).withColumn("_loaded_at", F.lit("")) if df is None else df
        for n, df in landed.items()
    }
    releases, release = Releases(spark, f"{base}/{target}"), Releases.new()
    built = build_models(ModelGraph(spark, landed, as_of=as_of), releases, release)
    for n in landed:
        if not raw.exists(n):
            releases.write(release, f"raw/{n}", landed[n])
    relations = {n: raw.relation(n) if raw.exists(n) else releases.relation(f"raw/{n}") for n in landed}
    publish(releases, release, landed, relations, target)
    state = TableStore(spark, f"{base}/state")
    update_history(state, stage(landed["users"], "stg_users", with_load_stamp=False))
    replace_date(state, "check_results", run_suite(built.__getitem__), as_of)
    staged = {m: built[m] for m in SOURCE_OF}
    as_of_instant = dt.datetime.combine(as_of, dt.time(), dt.timezone.utc)
    replace_date(state, "source_freshness", source_freshness(staged, as_of_instant), as_of)
    return built["mart_manager_health"]


# -- incremental landing ---------------------------------------------------------
def incremental_usage_events(spark, folder, root: str | None = None):
    """Land usage events as a stream, each event once; returns the landed table."""
    from tallyboard.streaming.landing import land_usage_events, raw_stream

    base = _root(spark, "usage_stream", root)
    source = f"{folder.rstrip('/')}/usage_events*.parquet"
    store = TableStore(spark, f"{base}/tables")
    stream = raw_stream(spark, source, read_table(spark, folder, "usage_events").schema)
    land_usage_events(stream, store, f"{base}/checkpoint").awaitTermination()
    return store.read("usage_events")


def incremental_entries_merge(spark, folder, root: str | None = None):
    """Merge entries as a stream of changed rows by id; returns the merged table."""
    from tallyboard.streaming.landing import current_entries, merge_entries, raw_stream

    base = _root(spark, "entries_stream", root)
    source = f"{folder.rstrip('/')}/entries*.parquet"
    store = TableStore(spark, f"{base}/tables")
    stream = raw_stream(spark, source, read_table(spark, folder, "entries").schema)
    merge_entries(stream, store, f"{base}/checkpoint").awaitTermination()
    return current_entries(store)
