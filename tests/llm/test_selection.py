"""Sharding, mixing and the three kinds of duplicates, against plain Python over small tables."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import pytest

from tallyboard.llm import mixing
from tallyboard.llm.hilbert import curve_index
from tallyboard.llm.mixing import apportion, mix, mixed_documents, targets
from tallyboard.llm.nearest import hilbert_keys
from tallyboard.llm.recipes import chunks, drop_equal_texts, equal_texts
from tallyboard.llm.repeats import without_repeats
from tallyboard.llm.sharding import first_rank, shard_documents, write_shards
from tallyboard.llm.simhash import drop_near_duplicates, fingerprint, fingerprints, linked, near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string, kept string"


def table(spark, texts, ids=None):
    """Documents with columns whose names clash with results."""
    rows = [
        (i, t, [None, "en", "de"][k % 3], [None, "a", "b", "a"][k % 4], len(t or ""), "x", "y", "z")
        for k, (i, t) in enumerate(zip(ids or range(len(texts)), texts, strict=True))
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, NULL, empty, very long, without spaces, shared passages, a periodic text."""
    rng = random.Random(4)
    words = ["alpha", "Beta", "gamma,", "délta", "über", "x", "日本", "e"]
    passage = " ".join(rng.choices(words, k=120))
    out = [" ".join(rng.choices(words, k=rng.choice([1, 2, 5, 80, 300]))) for _ in range(40)]
    out += [None, "", " \n\t", "a" * 30_000, " ".join(rng.choices(words, k=9000)), "ab" * 400]
    out += [out[10]] * 30 + [out[11] + " tail"] * 3
    out += [f"{i} {passage} {i * 7}" for i in range(25)] + [passage[3:-3], passage[50:300]]
    return out


def test_curve_visits_neighbours(spark):
    cells = [(x, y, z) for x in range(8) for y in range(8) for z in range(8)]
    df = spark.createDataFrame(cells, "x int, y int, z int")
    got = {tuple(r[:3]): r[3] for r in df.select("*", curve_index([df.x, df.y, df.z], 3)).collect()}
    assert sorted(got.values()) == list(range(512))
    path = sorted(got, key=got.get)
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(path, path[1:]))
    import numpy as np

    assert list(hilbert_keys(np.array(cells), 3)) == [got[c] for c in cells]


def test_shards_are_equal_runs(spark, texts, tmp_path):
    docs = table(spark, texts)
    assigned = shard_documents(docs, 7)
    rows = assigned.collect()
    by = defaultdict(list)
    for r in rows:
        by[r.shard].append(r.slot)
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(sorted(s) == list(range(len(s))) for s in by.values())
    assert set(by) == set(range(7)) and max(map(len, by.values())) - min(map(len, by.values())) <= 1
    write_shards(docs.drop("shard"), assigned, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 7


def test_written_shards_keep_missing_and_repeated_ids(spark, tmp_path):
    docs = table(spark, ["a", "b", "b", None, "c"], [None, 1, 1, 2, None])
    write_shards(docs, shard_documents(docs, shards=2), str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter((r.doc_id, r.text) for r in written.collect()) == Counter((r.doc_id, r.text) for r in docs.collect())
    assert {r.shard for r in written.collect()} == {0, 1}


def test_slots_of_very_large_tables(spark):
    last = spark.sql("SELECT 15 AS shard").select(first_rank(3_000_000_000, 16)).first()[0]
    assert last == 2_812_500_000


def test_apportionment_gives_highest_quotients():
    rng = random.Random(2)
    for _ in range(30):
        weights = [rng.choice([0.0, 1.0, 2.0, 5.5, 40.0]) + 0.1 for _ in range(rng.randint(1, 9))]
        seats = [rng.randint(0, 12) for _ in range(4)]
        held = [0] * len(weights)
        for _ in range(sum(seats)):
            best = max(range(len(weights)), key=lambda i: (weights[i] / (2 * held[i] + 1), -i))
            held[best] += 1
        got = apportion(weights, seats)
        assert [sum(q) for q in got] == held
        assert [sum(q[j] for q in got) for j in range(4)] == seats


def test_targets_share_out_the_excess():
    assert targets([100, 100, 100], [5, 2, 1], 450, 2) == [200, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert targets([], [], 0, 2) == []


def test_mix_meets_targets(spark, texts):
    docs = table(spark, texts)
    rows = mix(docs, block=8).collect()
    again = mix(docs.repartition(5), block=8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert {(r.doc_id, r.taken) for r in rows} == {(r.doc_id, r.taken) for r in again}
    taken, goal = Counter(), {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode().split()) and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        goal[r.source] = r.target
    assert set(goal) == {None, "a", "b"}
    assert all(abs(taken[s] - goal[s]) <= 0.5 for s in goal)
    out = mixed_documents(docs, block=8)
    assert out.columns == docs.columns
    words = Counter()
    for r in out.collect():
        words[r.doc_id] += len((r.text or "").encode().split())
        assert (texts[r.doc_id] or "").startswith(r.text or "")
    assert words == Counter({r.doc_id: r.taken for r in rows if r.taken})


def test_small_sources_reach_their_targets(spark):
    """Targets far below a block, alone and beside a source that holds most words."""
    tiny = [(i, "w " * 20, f"s{i:03}") for i in range(300)]
    for rows in (tiny, [*tiny, (300, "w " * 50_000, "large")]):
        got = mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
        assert len(got) == len(rows)
        assert all(r.taken > 0 and abs(r.taken - r.target) <= 0.5 for r in got)


@pytest.mark.parametrize("share", [1.5, 3])
def test_more_sources_than_the_driver_takes(spark, share):
    """Small, large, empty and missing sources get the same words with and without a table on the driver."""
    rows = [(i, "w " * (i * i % 97 * (50 if i % 9 == 0 else 1)), f"s{i % 60}" if i % 60 else None) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    few, many = ({r.doc_id: r for r in mix(docs, share=share, max_sources=n).collect()} for n in (60, 59))
    assert len(few) == len(many) == len(rows)
    for i, r in few.items():
        assert many[i].target == pytest.approx(r.target)
        assert (many[i].source_size, many[i].taken, many[i].shards) == (r.source_size, r.taken, r.shards)


def test_quotas_choose_the_words(spark, texts, monkeypatch):
    """Every document's words in every shard, laid out one by one; without quotas the mix is empty."""
    docs, block, shards = table(spark, texts), 8, 3
    rows = mix(docs, block=block, shards=shards).collect()
    names = sorted({r.source for r in rows}, key=lambda s: (s is None, s or ""))
    goal = {r.source: round(r.target) for r in rows}
    blocks = [-(-goal[s] // block) for s in names]
    ends = [sum(blocks) * j // shards for j in range(shards + 1)]
    # Seats one at a time: the highest quotient wins, ties to the earlier source.
    held, wanted, position = [0] * len(names), Counter(), dict.fromkeys(names, 0)
    ring = {s: [r.doc_id for r in sorted(rows, key=lambda r: r.start) if r.source == s for _ in range(r.size)] for s in names}
    for shard in range(shards):
        for _ in range(ends[shard + 1] - ends[shard]):
            i = max(range(len(names)), key=lambda i: (blocks[i] / (2 * held[i] + 1), -i))
            held[i] += 1
            for _ in range(min(block, goal[names[i]] - position[names[i]])):
                wanted[ring[names[i]][position[names[i]] % len(ring[names[i]])], shard] += 1
                position[names[i]] += 1
    assert {(r.doc_id, g.shard): g.words for r in rows for g in r.shards} == dict(wanted)
    assert all(r.taken == sum(g.words for g in r.shards) for r in rows)
    monkeypatch.setattr(mixing, "apportion", lambda weights, seats: [[0] * len(seats) for _ in weights])
    assert not any(r.taken for r in mix(docs, block=block).collect())


@pytest.mark.parametrize("bits", [64, 9])
def test_equal_texts(spark, texts, bits):
    """With few identifier bits chunks collide until a seed separates them."""
    docs = table(spark, texts)
    if bits == 9:
        docs = docs.where("doc_id < 12")
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    for r in equal_texts(docs, bits).collect():
        text = texts[r.doc_id] or ""
        assert (r.keep_id, r.group_size) == (max(groups[text]), len(groups[text]))
        assert r.kept == (r.doc_id == r.keep_id) and r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    left = drop_equal_texts(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(map(max, groups.values()))


def test_chunks_put_together_are_the_text(spark, texts):
    from pyspark.sql import functions as F

    df = table(spark, texts).where("text is not null").select("text", F.array_join(chunks(F.col("text")), "").alias("joined"))
    assert df.where("text <> joined").count() == 0


def test_fingerprint_counts_bits(spark):
    import xxhash

    text = "One two  THREE four\tfive one two three Ä"
    words = "one two three four five one two three Ä".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) == bits
    assert fingerprint(None) == fingerprint("  ") == 0
    assert fingerprint("Two  words") == xxhash.xxh64_intdigest("two words", 42)
    row = spark.createDataFrame([(1, "two words")], "doc_id long, text string")
    assert fingerprints(row).first().fp == row.selectExpr("xxhash64(text)").first()[0]


@pytest.mark.parametrize("dense", [2, 4096])
def test_links_join_all_close_fingerprints(spark, dense):
    rng = random.Random(9)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values)[:20]:
        for _ in range(12):
            values.add(v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    fps = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    got = linked(spark.createDataFrame([(v,) for v in fps], "fp long"), dense=dense).collect()
    close = {(a, b) for a in fps for b in fps if a > b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= 2 for r in got)

    def groups(links):
        root = {v: v for v in fps}

        def find(v):
            while root[v] != v:
                v = root[v]
            return v

        for a, b in links:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        return {v: find(v) for v in fps}

    assert groups((r.a, r.b) for r in got) == groups(close)


def test_near_duplicate_groups(spark, texts):
    docs = table(spark, texts)
    fps = [fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(fps):
            for j, b in enumerate(fps):
                if (a ^ b).bit_count() <= 2 and component[j] < component[i]:
                    component[i], changed = component[j], True
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(len(texts))] == component
    assert [got[i].fp & (2**64 - 1) for i in range(len(texts))] == fps
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(set(component))


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_repeats_removed(spark, texts, crowd):
    length = 60
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[p : p + length] for t in raw for p in range(len(t) - length + 1))
    got = {r.doc_id: r for r in without_repeats(table(spark, texts), length, 16, crowd).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(raw):
        gone = bytearray(len(text))
        for p in range(len(text) - length + 1):
            if seen[text[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = bytes(gone).split(b"\0")
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (len(text), sum(gone), kept), i
        assert got[i].n_spans == sum(1 for s in spans if s)


@pytest.mark.parametrize("job", [drop_equal_texts, drop_near_duplicates, lambda docs: mixed_documents(docs, share=2, block=1)])
def test_texts_under_missing_or_repeated_ids_stay(spark, job):
    different = ["one two three four", "red green blue", "north south east west up", "a b c d e f g", "só là mi fa"]
    docs = table(spark, [*different, different[1], different[3]], [5, 5, None, None, 6, 9, 7])
    left = job(docs)
    assert left.columns == docs.columns
    assert {r.text for r in left.collect()} == set(different)
    if job in (drop_equal_texts, drop_near_duplicates):
        assert left.count() == len(different)


def test_empty_and_repeated_rows(spark, texts):
    none = table(spark, [])
    for job in (shard_documents, mix, mixed_documents, equal_texts, drop_equal_texts, near_duplicates, drop_near_duplicates, without_repeats):
        assert job(none).count() == 0
    rows = table(spark, ["same text here"] * 3 + [None, "x " * 300] * 2, [5, 5, None, None, 6, 7, 6])
    for job in (shard_documents, mix, equal_texts, near_duplicates, without_repeats):
        assert job(rows).count() == 7, job
