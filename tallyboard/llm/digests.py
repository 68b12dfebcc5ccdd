"""Fingerprints of texts made of their most improbable passages, and their likeness.

Every window of bytes has an entropy. How rare that entropy is in the corpus
ranks the windows of a text, and those rarer than their neighbours are its
features. Features go into a chain of Bloom filters of fixed size, a new one
whenever the last is full. Two chains are alike as far as their filters share
more bits than chance would have it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.perfect_hash import mixed

WINDOW = 16
# A feature is the rarest window in at least LEAST of the WINDOW stretches of WINDOW windows that hold it.
LEAST = 12
LEVELS = 1000
FILTER_BITS = 2048
FILTER_FEATURES = 160
FEATURE_BITS = 5
RUN_BYTES = 1 << 18

# What one more occurrence of a byte takes off the entropy of a window; whole numbers keep sums exact.
_TERMS = np.array([0, *(c * np.log2(c) for c in range(1, WINDOW + 1))])
_STEPS = np.round(np.diff(_TERMS) * 1e6 / WINDOW).astype(np.int64)
_HIGHEST = np.log2(WINDOW) * 1e6


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """For each window of ``data``, its entropy in LEVELS steps of the highest possible."""
    n = len(data) - WINDOW + 1
    if n > RUN_BYTES:
        starts = range(0, n, RUN_BYTES)
        return np.concatenate([entropy_levels(data[i : i + RUN_BYTES + WINDOW - 1]) for i in starts])
    if n <= 0:
        return np.zeros(0, np.int16)
    before, after = np.zeros((2, len(data)), np.uint8)
    for k in range(1, WINDOW):
        same = (data[k:] == data[:-k]).view(np.uint8)
        before[k:] += same
        after[:-k] += same
    # The first window is counted byte by byte; each next one loses a byte and gains one.
    first = sum(int(_STEPS[np.count_nonzero(data[:i] == data[i])]) for i in range(WINDOW))
    change = _STEPS[before[WINDOW:]] - _STEPS[after[: n - 1]]
    repeated = first + np.concatenate([[0], np.cumsum(change)])
    return np.clip((_HIGHEST - repeated) * (LEVELS - 1) / _HIGHEST, 0, LEVELS - 1).astype(np.int16)


def _runs(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """The texts in turn, about RUN_BYTES at a time."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size > RUN_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


def _texts(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of one text at a time; NULL is empty."""
    return (text.as_py() or b"" for text in column.cast(pa.binary()))


def _laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes in a row behind a gap, where each text starts, and the places where a whole window of one text starts."""
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum([WINDOW, *sizes[:-1]])
    data = np.frombuffer(b"".join([bytes(WINDOW), *texts, bytes(WINDOW)]), np.uint8)
    room = np.repeat(starts + sizes, sizes) - np.arange(WINDOW, WINDOW + sizes.sum())
    return data, starts, np.flatnonzero(room >= WINDOW) + WINDOW


def level_ranks(documents: DataFrame) -> np.ndarray:
    """Rank of every entropy level, 0 for the one that the fewest windows of all whole texts have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for run in _runs(_texts(batch["text"])):
                data, _, windows = _laid_out(run)
                total += np.bincount(entropy_levels(data)[windows], minlength=LEVELS)
        yield pa.record_batch([np.arange(LEVELS), total], ["level", "windows"])

    counted = documents.select("text").mapInArrow(count, "level long, windows long")
    windows = np.zeros(LEVELS, np.int64)
    for level, number in counted.groupBy("level").agg(F.sum("windows")).collect():
        windows[level] = number
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.argsort(windows, kind="stable")] = np.arange(LEVELS)
    return ranks


def features(texts: list[bytes], ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and a 64-bit hash for each feature, in order, each once a text.

    A text shorter than a window is a feature by itself; an empty one has none.
    """
    data, starts, windows = _laid_out(texts)
    rank = np.full(len(data), LEVELS, np.int64)
    rank[windows] = ranks[entropy_levels(data)[windows]]
    # The rarest of WINDOW neighbours, the first of equals. Gaps between texts are as wide, so texts never compete.
    rarest = rank * len(data) + np.arange(len(data))
    width = 1
    while width < WINDOW:
        rarest = np.minimum(rarest[:-width], rarest[width:])
        width *= 2
    wins = np.bincount(rarest[rarest < LEVELS * len(data)] % len(data), minlength=len(data))
    chosen = np.flatnonzero(wins >= LEAST)
    words = data[chosen[:, None] + np.arange(WINDOW)].view(np.uint64)
    hashes = np.zeros(len(chosen), np.uint64)
    for i in range(words.shape[1]):
        hashes = mixed(hashes ^ words[:, i], i)
    owner = np.searchsorted(starts, chosen, "right") - 1
    short = [i for i, t in enumerate(texts) if 0 < len(t) < WINDOW]
    whole = [int.from_bytes(hashlib.blake2b(texts[i], digest_size=8).digest()) for i in short]
    owner = np.concatenate([owner, np.array(short, np.int64)])
    hashes = np.concatenate([hashes, np.array(whole, np.uint64)])
    order = np.lexsort((hashes, owner))
    repeated = (np.diff(owner[order], prepend=-1) == 0) & (np.diff(hashes[order], prepend=0) == 0)
    kept = np.sort(order[~repeated])
    kept = kept[np.argsort(owner[kept], kind="stable")]
    return owner[kept], hashes[kept]


def chains(texts: list[bytes], ranks: np.ndarray) -> list[str]:
    """The fingerprint of each text: its number of features and its Bloom filters in base64."""
    owner, hashes = features(texts, ranks)
    counts = np.bincount(owner, minlength=len(texts))
    filters = -(-counts // FILTER_FEATURES)
    firsts = np.cumsum(counts) - counts
    number = (np.cumsum(filters) - filters)[owner] + (np.arange(len(owner)) - firsts[owner]) // FILTER_FEATURES
    bits = np.zeros((filters.sum(), FILTER_BITS), bool)
    for i in range(FEATURE_BITS):
        bits[number, (hashes >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)] = True
    parts = np.split(np.packbits(bits, axis=1), np.cumsum(filters)[:-1])
    return [f"{n}:{base64.b64encode(p.tobytes()).decode()}" for n, p in zip(counts.tolist(), parts)]


def fingerprint(text: Column, ranks: np.ndarray) -> Column:
    """The fingerprint of a text column; NULL counts as empty. Equal texts have equal fingerprints."""

    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([chain for run in _runs(_texts(texts)) for chain in chains(run, ranks)], pa.string())

    return digest(text)


def _read(chain: str) -> tuple[np.ndarray, np.ndarray]:
    """The filters of a fingerprint and how many features each one holds."""
    count, _, filters = chain.partition(":")
    rows = np.frombuffer(base64.b64decode(filters), np.uint8).reshape(-1, FILTER_BITS // 8)
    held = np.full(len(rows), FILTER_FEATURES)
    held[-1:] = int(count) - FILTER_FEATURES * (len(rows) - 1)
    return rows, held


def _alike(one: str, other: str) -> float:
    if one == other:
        return 1.0
    (a, held_a), (b, held_b) = _read(one), _read(other)
    if not len(a) or not len(b):
        return 0.0
    bits_a, bits_b = [np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b)]
    shared = np.array([np.bitwise_count(b & row).sum(axis=1, dtype=np.int64) for row in a])
    chance = np.outer(bits_a, bits_b) / FILTER_BITS
    most = np.maximum.outer(bits_a, bits_b)
    score = np.clip((shared - chance) / np.maximum(most - chance, 1), 0, 1)
    return float(min(np.average(score.max(axis=1), weights=held_a), np.average(score.max(axis=0), weights=held_b)))


def likeness(one: Column, other: Column) -> Column:
    """From 0 to 1, how much two fingerprints share.

    Each filter is held against the one most like it in the other chain: bits in
    common beyond chance, as a part of those of the fuller filter. The mean over a
    chain counts filters by their features, and the lower mean of both chains holds.
    """

    @F.arrow_udf("double")
    def compare(ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array([_alike(a.as_py(), b.as_py()) for a, b in zip(ones, others)], pa.float64())

    return compare(one, other)
