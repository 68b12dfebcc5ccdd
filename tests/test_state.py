"""Written tables: atomic refresh, append, upsert, cascade delete, history, paging, streams."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyboard.operators.tables import snapshot, upsert
from tallyboard.plans import jobs
from tallyboard.sources.paged import extract
from tallyboard.sources.raw import read_table, to_raw
from tallyboard.sources.store import TableStore


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_skips_empty_and_survives_failure(spark):
    store = TableStore(spark, fresh("store"))
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    assert store.refresh("t", df.limit(0)).status == "skipped"
    assert store.read("t") is None
    store.refresh("t", df)
    assert rows(store.read("t")) == [(1, "a"), (2, "b")]
    broken = df.withColumn("v", F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("v")))
    with pytest.raises(Exception):
        store.refresh("t", broken)
    assert rows(store.read("t")) == [(1, "a"), (2, "b")]
    store.refresh("t", df.limit(0))
    assert rows(store.read("t")) == [(1, "a"), (2, "b")]
    store.refresh("t", df.where("id = 1"))
    store.refresh("t", df.where("id = 1"))
    assert rows(store.read("t")) == [(1, "a")]


def test_tagged_append_happens_once(spark):
    store = TableStore(spark, fresh("append"))
    batch = spark.createDataFrame([(1,), (1,)], "id int")
    assert store.append("t", batch, tag="batch1").rows == 2
    assert store.append("t", batch, tag="batch1").status == "skipped"
    assert store.append("t", batch.limit(0)).status == "skipped"
    assert store.read("t").count() == 2


def test_upsert_replaces_by_key_and_replays(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "id string, v int")
    batch = spark.createDataFrame([("b", 20), ("d", 40)], "id string, v int")
    once = upsert(target, batch, "id")
    assert rows(once) == [("a", 1), ("b", 20), ("c", 3), ("d", 40)]
    assert rows(upsert(once, batch, "id")) == rows(once)


def test_history_rules(spark):
    cols = ["user_id", "job_title", "updated_at"]
    t = dt.datetime
    b1 = spark.createDataFrame(
        [("u1", "dev", t(2026, 1, 1)), ("u2", "ops", t(2026, 1, 1)), (None, "x", t(2026, 1, 1))],
        "user_id string, job_title string, updated_at timestamp",
    )
    # u1 changes later, u2 changes with an earlier stamp, u3 is new, u2's
    # equal-stamp copy must not open a version.
    b2 = spark.createDataFrame(
        [("u1", "lead", t(2026, 2, 1)), ("u2", "sec", t(2025, 12, 1)), ("u3", "qa", t(2026, 2, 1))],
        "user_id string, job_title string, updated_at timestamp",
    )
    h1 = snapshot(None, b1, "user_id", "updated_at", cols)
    h2 = snapshot(h1, b2, "user_id", "updated_at", cols)
    got = sorted((r.user_id, r.job_title, r.valid_from, r.valid_to) for r in h2.collect())
    assert got == [
        ("u1", "dev", t(2026, 1, 1), t(2026, 2, 1)),
        ("u1", "lead", t(2026, 2, 1), None),
        ("u2", "ops", t(2026, 1, 1), None),
        ("u3", "qa", t(2026, 2, 1), None),
    ]
    h3 = snapshot(h2, b2, "user_id", "updated_at", cols)
    assert rows(h3) == rows(h2)
    assert h2.select("scd_id").distinct().count() == 4


def test_scd2_job_on_tables(spark, sf001):
    hist = jobs.scd2_users(spark, sf001, root=fresh("scd2"))
    assert hist.groupBy("user_id", "valid_from").count().where("count > 1").count() == 0
    open_rows = hist.where("valid_to IS NULL")
    assert open_rows.groupBy("user_id").count().where("count > 1").count() == 0
    users = read_table(spark, sf001, "users").select("id")
    nxt = read_table(spark, sf001, "users_next").select("id")
    assert open_rows.count() == users.union(nxt).distinct().count()


def test_cascade_delete(spark, sf001):
    out = {r.table_name: (r.rows_before, r.rows_after) for r in jobs.cascade_delete_seed_users(spark, sf001, root=fresh("cascade")).collect()}
    users = read_table(spark, sf001, "users")
    seeded = users.where(F.col("email").like("seed.%@example.com"))
    assert out["users"][0] - out["users"][1] == seeded.count()
    assert out["announcement_reactions"][0] == out["announcement_reactions"][1]
    boards = read_table(spark, sf001, "boards")
    doomed_boards = boards.join(seeded.where("role = 'manager'"), boards.managerId == seeded.id, "left_semi")
    assert out["boards"][0] - out["boards"][1] == doomed_boards.count()


class ListPages:
    """A capped source over a Python list, for boundary tests."""

    def __init__(self, n):
        self.data = [(i, f"row {i}") for i in range(n)]
        self.calls = 0

    def page(self, offset, limit):
        return self.data[offset : offset + min(limit, 1000)]


@pytest.mark.parametrize("n", [0, 999, 1000, 1001, 1863])
def test_paged_reader_boundaries(spark, n):
    df = extract(spark, ListPages(n), "i long, s string", page_size=1000, pages_per_task=1)
    got = [r.i for r in df.collect()]
    assert sorted(got) == list(range(n))


def test_raw_landing_keeps_text_and_nulls(spark):
    df = spark.createDataFrame(
        [(" A ", True, float("nan"), None), ("b", False, 1.5, dt.datetime(2026, 1, 2, 3, 4, 5))],
        "s string, b boolean, x double, t timestamp",
    )
    got = to_raw(df).collect()
    assert [tuple(r) for r in got] == [
        (" A ", "True", None, None),
        ("b", "False", "1.5", "2026-01-02T03:04:05.000000+00:00"),
    ]
    assert to_raw(df).columns == ["s", "b", "x", "t"]


def test_usage_stream_restart_lands_each_event_once(spark, sf001):
    from tallyboard.streaming.landing import land_usage_events, raw_stream

    src = read_table(spark, sf001, "usage_events")
    feed = fresh("feed")
    base = fresh("usage")
    store = TableStore(spark, f"{base}/tables")
    parts = src.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{feed}/batch{i}")
    land_usage_events(raw_stream(spark, f"{feed}/*", src.schema), store, f"{base}/ck").awaitTermination()
    parts[2].union(parts[0].limit(5)).coalesce(1).write.parquet(f"{feed}/batch2")
    land_usage_events(raw_stream(spark, f"{feed}/*", src.schema), store, f"{base}/ck").awaitTermination()
    landed = store.read("usage_events")
    assert landed.count() == src.select("id").distinct().count()
    assert landed.select("usage_event_id").distinct().count() == landed.count()


def test_entries_merge_keeps_latest(spark):
    from tallyboard.streaming.landing import current_entries, merge_entries, raw_stream

    cols = [
        "id", "boardId", "employeeId", "createdByUserId", "visibility", "category", "title", "description",
        "entryDate", "status", "certificationUrl", "goalTag", "managerNote", "createdAt", "updatedAt",
    ]
    schema = ", ".join(f"{c} string" for c in cols)

    def row(i, status, updated):
        return (i, "b", "u", "u", "shared", "impact", "t", None, "2026-01-01", status, None, None, None,
                "2026-01-01T00:00:00+00:00", updated)

    feed, base = fresh("efeed"), fresh("emerge")
    store = TableStore(spark, f"{base}/tables")
    spark.createDataFrame([row("e1", "draft", "2026-01-01T00:00:00+00:00"), row("e2", "draft", "2026-01-01T00:00:00+00:00")], schema).coalesce(1).write.parquet(f"{feed}/b0")
    spark.createDataFrame([row("e1", "published", "2026-01-05T00:00:00+00:00")], schema).coalesce(1).write.parquet(f"{feed}/b1")
    # An older change of e1 arriving late must not win.
    spark.createDataFrame([row("e1", "pending_approval", "2026-01-03T00:00:00+05:30")], schema).coalesce(1).write.parquet(f"{feed}/b2")
    sch = spark.read.parquet(f"{feed}/b0").schema
    merge_entries(raw_stream(spark, f"{feed}/*", sch), store, f"{base}/ck", compact_every=1).awaitTermination()
    got = {r.entry_id: r.status for r in current_entries(store).collect()}
    assert got == {"e1": "published", "e2": "draft"}


def test_landing_stops_at_first_failure(spark, sf0001):
    from tallyboard.sources.ingest import ingest

    base = fresh("ingest_fail")
    raw, audit = TableStore(spark, f"{base}/raw"), TableStore(spark, f"{base}/audit")
    readers = {n: (lambda n=n: read_table(spark, sf0001, n)) for n in ("users", "boards", "memberships")}
    ingest(spark, readers, raw, order=("users", "boards", "memberships"), audit=audit)
    before = {n: raw.read(n).count() for n in ("users", "boards", "memberships")}

    def broken():
        df = read_table(spark, sf0001, "boards")
        return df.withColumn("name", F.raise_error(F.lit("made-up failure for the test")))

    readers["users"] = lambda: read_table(spark, sf0001, "users").limit(3)
    readers["boards"] = broken
    with pytest.raises(Exception):
        ingest(spark, readers, raw, order=("users", "boards", "memberships"), audit=audit)
    assert raw.read("users").count() == 3
    assert raw.read("boards").count() == before["boards"]
    assert raw.read("memberships").count() == before["memberships"]
    audit_rows = audit.read("load_audit").collect()
    assert len(audit_rows) == 5
    last_run = max(r.loaded_at for r in audit_rows)
    assert sorted((r.table_name, r.status) for r in audit_rows if r.loaded_at == last_run) == [
        ("boards", "failed"),
        ("users", "loaded"),
    ]


def test_daily_refresh_rerun_is_stable(spark, sf0001):
    root = fresh("daily")
    first = rows(jobs.daily_refresh(spark, sf0001, root=root))
    second = rows(jobs.daily_refresh(spark, sf0001, root=root))
    assert first == second
    from tallyboard.plans import queries

    assert first == rows(queries.mart_manager_health(spark, sf0001))
    history = TableStore(spark, f"{root}/state").read("users_history")
    assert history.where("valid_to IS NOT NULL").count() == 0


def test_second_stream_into_a_table_loses_nothing(spark, sf0001):
    from tallyboard.streaming.landing import land_usage_events, raw_stream

    src = spark.read.parquet(f"{sf0001}/usage_events.parquet").dropDuplicates(["id"])
    base = fresh("two-streams")
    store = TableStore(spark, f"{base}/tables")
    for part in (0, 1):
        src.where(F.pmod(F.hash("id"), F.lit(2)) == part).write.parquet(f"{base}/feed{part}/day")
        stream = raw_stream(spark, f"{base}/feed{part}/*", src.schema)
        land_usage_events(stream, store, f"{base}/ck{part}").awaitTermination()
    assert store.read("usage_events").count() == src.count()


def test_stream_stopped_after_table_commit_goes_on(spark, sf0001):
    from tallyboard.sources.files import Files
    from tallyboard.streaming.landing import land_usage_events, raw_stream

    src = spark.read.parquet(f"{sf0001}/usage_events.parquet").dropDuplicates(["id"])
    base = fresh("stopped-stream")
    store = TableStore(spark, f"{base}/tables")
    src.write.parquet(f"{base}/feed/day")
    land_usage_events(raw_stream(spark, f"{base}/feed/*", src.schema), store, f"{base}/ck").awaitTermination()
    # As if the job had stopped before it noted the batch as done.
    for name in ("0", ".0.crc"):
        Files(spark).delete(f"{base}/ck/commits/{name}")
    land_usage_events(raw_stream(spark, f"{base}/feed/*", src.schema), store, f"{base}/ck").awaitTermination()
    assert store.read("usage_events").count() == src.count()


def test_daily_refresh_replaces_its_own_results(spark, sf0001):
    root = fresh("daily-twice")
    for _ in range(2):
        jobs.daily_refresh(spark, sf0001, root=root)
    state = TableStore(spark, f"{root}/state")
    assert state.read("check_results").count() == 95
    assert state.read("source_freshness").count() == 9


def test_entries_merge_writes_only_changes(spark, sf0001):
    from tallyboard.streaming.landing import current_entries, merge_entries, raw_stream

    src = spark.read.parquet(f"{sf0001}/entries.parquet").where("id IS NOT NULL").dropDuplicates(["id"])
    late = src.orderBy("updatedAt", "id").limit(1)
    base = fresh("re-extract")
    store = TableStore(spark, f"{base}/tables")

    def land(df):
        df.write.parquet(f"{base}/feed/{len(extracts)}")
        extracts.append(df)
        merge_entries(raw_stream(spark, f"{base}/feed/*", src.schema), store, f"{base}/ck").awaitTermination()
        return store.read("entries_current").count()

    extracts = []
    first = src.join(late.select("id"), "id", "left_anti").select(*src.columns)
    assert land(first) == src.count() - 1
    assert land(first) == src.count() - 1
    # The same extract with the oldest entry, not seen so far, and one entry changed for the test.
    changed = first.limit(1).withColumns({"status": F.lit("made up"), "updatedAt": F.lit("2030-01-01T00:00:00+00:00")})
    rest = first.join(changed.select("id"), "id", "left_anti").select(*src.columns)
    assert land(rest.union(late).union(changed)) == src.count() + 1
    got = current_entries(store)
    assert got.count() == src.count()
    assert got.where("status = 'made up'").count() == 1


def test_segments_of_like_size_are_merged(spark, sf0001):
    from tallyboard.streaming.landing import current_entries, merge_entries, raw_stream

    src = spark.read.parquet(f"{sf0001}/entries.parquet").where("id IS NOT NULL").dropDuplicates(["id"])
    base = fresh("tiers")
    store = TableStore(spark, f"{base}/tables")
    for part in range(6):
        src.where(F.pmod(F.hash("id"), F.lit(6)) == part).coalesce(1).write.parquet(f"{base}/feed/{part}")
    stream = raw_stream(spark, f"{base}/feed/*", src.schema, files_per_batch=1)
    merge_entries(stream, store, f"{base}/ck", compact_every=2).awaitTermination()
    assert len(store.current_segments("entries_current")) <= 4
    assert rows(current_entries(store).select("entry_id")) == rows(src.select("id"))


def test_build_publishes_every_model_from_stored_ones(spark, sf0001):
    from tallyboard.plans import queries

    root = fresh("build")
    built = {r.model: r.row_count for r in jobs.transform_build(spark, sf0001, root=root).collect()}
    assert len(built) == 18
    for model in ("stg_entries", "int_entries_enriched", "dim_managers", "fct_entries", "mart_manager_health"):
        assert built[model] == getattr(queries, model)(spark, sf0001).count()
    for model in ("dim_managers", "fct_entries", "mart_manager_health"):
        assert rows_of(spark.table(f"dev_marts.{model}")) == rows_of(getattr(queries, model)(spark, sf0001))
    assert TableStore(spark, f"{root}/checks").read("check_results").count() == 95


def rows_of(df):
    return sorted(map(str, df.collect()))
