"""The copy without personal data: counts, joins and what must not remain."""

from __future__ import annotations

import pytest

from tallyboard.plans.deidentify import column_profile, pseudonym, treatment
from tallyboard.plans.jobs import deidentified_copy
from tallyboard.sources.raw import SOURCE_TABLES, read_table
from tallyboard.sources.store import TableStore


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_copy_keeps_counts_and_joins(spark, request, tmp_path, folder_name):
    folder = request.getfixturevalue(folder_name)
    profile = {r[:3]: r[3:] for r in deidentified_copy(spark, folder, str(tmp_path), "made up for the test").collect()}
    source = {r[:3]: r[3:] for r in column_profile({n: read_table(spark, folder, n) for n in SOURCE_TABLES}).collect()}
    assert profile.keys() == source.keys()
    for column, counts in source.items():
        assert profile[column][:2] == counts[:2]
        assert profile[column][2] == (min(counts[2], 1) if column[2] == "redacted" else counts[2])

    store = TableStore(spark, str(tmp_path))
    copy, original = store.read("entries"), read_table(spark, folder, "entries")

    def joined(entries, boards):
        return entries.join(boards, entries["boardId"] == boards["id"]).count()

    assert joined(copy, store.read("boards")) == joined(original, read_table(spark, folder, "boards"))
    kept = {r.id for r in original.select("id").collect() if r.id}
    assert not kept & {value for r in copy.collect() for value in r}


def test_pseudonyms_depend_on_the_secret(spark):
    df = spark.createDataFrame([("a",), ("b",), ("",), (None,)], "v string")
    first, again, other = ([r[0] for r in df.select(pseudonym(df.v, s)).collect()] for s in ("one", "one", "two"))
    assert first == again and first[3] is None
    assert len({*first[:3], *other[:3]}) == 6
    assert [treatment("users", c) for c in ("id", "authUserId", "email", "role")] == ["key", "key", "redacted", "kept"]


def test_profile_lists_empty_tables(spark):
    empty = spark.createDataFrame([], "id string, message string")
    rows = column_profile({"support_requests": empty}).collect()
    assert sorted(map(tuple, rows)) == [
        ("support_requests", "id", "key", 0, 0, 0),
        ("support_requests", "message", "redacted", 0, 0, 0),
    ]
