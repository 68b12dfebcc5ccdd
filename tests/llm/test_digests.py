"""Fingerprints of improbable passages: their choice against a plain version, and what likeness tells apart."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tallyboard.llm import digests
from tallyboard.llm.digests import LEAST, LEVELS, WINDOW, fingerprint, level_ranks, likeness


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("etaoinshrdlucmfwäé", k=rng.randint(2, 9))) for _ in range(n))


def level(window: bytes) -> float:
    shares = [n / WINDOW for n in Counter(window).values()]
    return -sum(p * math.log2(p) for p in shares) / math.log2(WINDOW) * (LEVELS - 1)


def test_entropy_levels_across_runs(monkeypatch):
    data = (words(random.Random(1), 300) + "a" * 50).encode()
    whole = digests.entropy_levels(np.frombuffer(data, np.uint8))
    assert all(abs(level(data[i : i + WINDOW]) - found) <= 1.01 for i, found in enumerate(whole))
    monkeypatch.setattr(digests, "RUN_BYTES", 100)
    assert np.array_equal(digests.entropy_levels(np.frombuffer(data, np.uint8)), whole)


def test_features_are_the_rarest_of_their_neighbours():
    rng = random.Random(2)
    texts = [words(rng, rng.randint(0, 60)).encode() for _ in range(40)] + [b"", b"abc", b"x" * WINDOW, b"x" * 400]
    ranks = np.random.default_rng(3).permutation(LEVELS)
    owner, hashes = digests.features(texts, ranks)
    for i, text in enumerate(texts):
        rank = ranks[digests.entropy_levels(np.frombuffer(text, np.uint8))].tolist()
        wins = Counter()
        for start in range(1 - WINDOW, len(rank)) if rank else []:
            near = range(max(start, 0), min(start + WINDOW, len(rank)))
            wins[min(near, key=lambda p: (rank[p], p))] += 1
        chosen = {text[p : p + WINDOW] for p, n in wins.items() if n >= LEAST} if rank else {text} - {b""}
        assert len(chosen) == np.count_nonzero(owner == i)
    assert len(set(hashes.tolist())) > len(hashes) * 0.9


def test_likeness_tells_edited_from_other_texts(spark):
    rng = random.Random(4)
    texts = [words(rng, n) for n in (20, 80, 400, 3000)]
    rows = [(t, t[: len(t) * 3 // 4] + words(rng, 4000)[: len(t) // 4], words(rng, 400)) for t in texts]
    df = spark.createDataFrame([*rows, ("", None, "a"), (None, "", "a")], "text string, edited string, other string")
    ranks = level_ranks(df)
    same, edited, other = [fingerprint(F.col(c), ranks) for c in df.columns]
    found = df.select(same.alias("a"), edited.alias("b"), other.alias("c")).select(
        "a", "b", likeness(F.col("a"), F.col("a")), likeness(F.col("a"), F.col("b")), likeness(F.col("b"), F.col("a")), likeness(F.col("a"), F.col("c"))
    )
    *long, empty, null = [tuple(r) for r in found.collect()]
    assert empty == null == ("0:", "0:", 1, 1, 1, 0)
    for _, _, itself, near, back, far in long:
        assert itself == 1 and 0.4 < near < 0.95 and near == back and far < 0.1


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert none.select(fingerprint(F.col("text"), level_ranks(none))).count() == 0
