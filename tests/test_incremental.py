"""Incremental refreshes: what is written, what the tables hold afterwards, and where lookups read."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tallyboard.sources.incremental import LOADING, Loading, refresh_table, refresh_tables
from tallyboard.sources.raw import SOURCE_TABLES, read_table
from tallyboard.sources.store import TableStore

INCREMENTAL = Loading("incremental", "created", "updated")
SCHEMA = "id string, created string, updated string, v string"


def store_of(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="run-incremental-"))


def day(n: int, offset: str = "+00:00") -> str:
    return f"2026-01-{n:02}T00:00:00{offset}"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_only_new_and_later_rows_are_written(spark):
    store = store_of(spark)
    first = [("a", day(1), day(1), "1"), ("b", day(1), day(3), "1"), ("c", day(2), day(2), "1"), ("c", day(2), day(2), "1")]
    assert refresh_table(store, "t", spark.createDataFrame(first, SCHEMA), INCREMENTAL) == 3
    # b is older as an instant though its text is greater; a changed, c did not, d is new and late.
    later = [("a", day(1), day(4), "2"), ("b", day(1), day(3, "+05:30"), "2"), ("c", day(2), day(2), "1"), ("d", day(1), day(1), "2")]
    second = spark.createDataFrame(later, SCHEMA)
    assert refresh_table(store, "t", second, INCREMENTAL) == 2
    assert rows(store.read("t")) == sorted([later[0], first[1], first[2], later[3]])
    assert refresh_table(store, "t", second, INCREMENTAL) == 0


def test_whole_rows_stay_in_the_task_that_reads_them(spark):
    """Each data file then holds the rows of one part of the extract, also when some of its rows have landed before."""
    store = store_of(spark)
    for n in (400, 800):
        number = F.col("id")
        created = F.timestamp_seconds(number).cast("string")
        batch = spark.range(n, numPartitions=n // 100).select(number.cast("string"), created.alias("created"), created.alias("updated"), F.lit("1").alias("v"))
        assert refresh_table(store, "t", batch, INCREMENTAL) == 400
        number = F.col("id").cast("int")
        files = store.read("t").groupBy(F.input_file_name()).agg(F.min(number), F.max(number), F.count("*")).collect()
        assert sorted(tuple(f)[1:] for f in files) == [(i, i + 99, 100) for i in range(0, n, 100)]


def test_many_replacements_gather_into_one_folder(spark):
    store = store_of(spark)
    for n in range(1, 13):
        batch = [("a", day(1), day(n), str(n)), (f"x{n}", day(n), day(n), str(n))]
        store_rows = refresh_table(store, "t", spark.createDataFrame(batch, SCHEMA), INCREMENTAL)
        assert store_rows == 2
    assert store.read("t").count() == 13
    assert [r.v for r in store.read("t").where("id = 'a'").collect()] == ["12"]
    assert len(store.current_segments("t")) < 6


def test_a_failed_refresh_changes_nothing_and_can_be_repeated(spark):
    store = store_of(spark)
    refresh_table(store, "t", spark.createDataFrame([("a", day(1), day(1), "1")], SCHEMA), INCREMENTAL)
    batch = spark.createDataFrame([("a", day(1), day(2), "2"), ("b", day(2), day(2), "2")], SCHEMA)
    broken = batch.withColumn("v", F.when(F.col("id") == "b", F.raise_error(F.lit("made-up failure"))).otherwise(F.col("v")))
    with pytest.raises(Exception):
        refresh_table(store, "t", broken, INCREMENTAL)
    assert rows(store.read("t")) == [("a", day(1), day(1), "1")]
    assert refresh_table(store, "t", batch, INCREMENTAL) == 2


def test_lookups_skip_data_of_other_times(spark):
    store = store_of(spark)
    for n in (1, 10, 20):
        store.append("t", spark.createDataFrame([(f"e{n}", day(n))], "id string, created string"), track="created")
    at = {n: spark.createDataFrame([(day(n),)], "d string").select(F.unix_micros(F.col("d").cast("timestamp"))).first()[0] for n in (9, 11, 25)}
    assert rows(store.read("t", within=(at[9], at[11]))) == [("e10", day(10))]
    assert store.read("t", within=(at[25], at[25])).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_all_tables_equal_their_sources(spark, name):
    from tests.conftest import data_root

    store = store_of(spark)
    sources = {n: read_table(spark, str(data_root() / name), n) for n in SOURCE_TABLES}
    half = {n: df.where(F.crc32("id") % 2 == 0) for n, df in sources.items()}
    refresh_tables(spark, half, store)
    found = {r.table_name: r for r in refresh_tables(spark, sources, store).collect()}
    for n, source in sources.items():
        wanted = source.where("id IS NOT NULL").distinct() if LOADING[n].strategy != "full" else source.distinct()
        assert rows(store.read(n).na.fill("NULL")) == rows(wanted.na.fill("NULL")), n
        assert found[n].row_count == wanted.count()
    again = refresh_tables(spark, sources, store).where("strategy <> 'full'")
    assert again.agg(F.sum("rows_written")).first()[0] == 0


def test_a_new_stream_lands_no_event_twice(spark, sf0001):
    from tallyboard.streaming.landing import land_usage_events, raw_stream

    source = read_table(spark, sf0001, "usage_events")
    store = store_of(spark)
    for checkpoint in ("one", "two"):
        stream = raw_stream(spark, f"{sf0001}/usage_events*.parquet", source.schema)
        land_usage_events(stream, store, f"{store.root}/{checkpoint}").awaitTermination()
    assert store.read("usage_events").count() == source.select("id").distinct().count()
