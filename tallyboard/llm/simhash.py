"""Near duplicates by SimHash, with pigeonring filtering of the candidate pairs."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.components import components
from tallyboard.llm.ordering import only, row_key, stored

_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_LANES = np.arange(8, dtype=np.int64) * 256
_WORDS = 1 << 18


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64 bits, each set if it is set in over half the XXH64 hashes of the text's word shingles.

    Words lie between ASCII white space, A-Z in lower case; repeats count. A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    count, bits = len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, count, _WORDS):
        part = words[at : at + _WORDS + size - 1]
        joined = b" ".join(part)
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        n = len(part) - size + 1
        spans = zip(starts[:n].tolist(), ends[size - 1 :].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
        lanes = hashes.view(np.uint8).reshape(-1, 8) + _LANES
        bits += (np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BITS).ravel()
    return int.from_bytes(np.packbits(2 * bits > count, bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, text_sha256 and fp, the text's fingerprint as a signed long; every row, NULL text as an empty one."""

    @F.pandas_udf("long")
    def signed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in batch], np.uint64).view(np.int64))

    return documents.select(row_key().alias("row"), signed("text").alias("fp")).select("row.*", "fp")


def _segment(fp: Column, start: int, width: int) -> Column:
    """``width`` bits of the ring of 64 bits, from ``start`` on."""
    mask = F.lit((1 << width) - 1).cast("long")
    if start + width <= 64:
        return F.shiftrightunsigned(fp, start).bitwiseAND(mask)
    low = F.shiftrightunsigned(fp, start)
    return low.bitwiseOR(F.shiftleft(fp, 64 - start)).bitwiseAND(mask)


def _spanning_links(turn: int, fps: np.ndarray, distance: int, segments: int) -> Iterator[tuple[int, int]]:
    """Links that join all of ``fps`` up to ``distance`` bits apart, one less than there are in each group.

    The chain that starts at segment ``turn`` is followed first: its first k
    segments may differ in k * distance / segments bits. Only what passes is
    compared over all bits.
    """
    width = 64 // segments
    start = np.uint64(turn * width)
    turned = fps.view(np.uint64)
    turned = turned >> start | turned << np.uint64(64 - turn * width) if turn else turned
    prefixes = [(np.uint64((1 << k * width) - 1), k * distance // segments) for k in range(segments // distance, segments)]
    open_ = np.arange(len(fps))
    while len(open_):
        reached, open_ = [open_[0]], open_[1:]
        while reached and len(open_):
            node = reached.pop()
            differing = turned[open_] ^ turned[node]
            near = np.ones(len(open_), bool)
            for prefix, budget in prefixes:
                near &= np.bitwise_count(differing & prefix) <= budget
            near[near] = np.bitwise_count(differing[near]) <= distance
            yield from ((int(fps[other]), int(fps[node])) for other in open_[near])
            reached += open_[near].tolist()
            open_ = open_[~near]


def linked(fps: DataFrame, distance: int = 2, segments: int = 16, dense: int = 4096) -> DataFrame:
    """Links (a, b) that join all different fingerprints at most ``distance`` bits apart.

    The 64 bits are a ring of ``segments``. If two fingerprints differ in at most
    ``distance`` bits, some segment starts a chain in which the first k segments
    together differ in at most k * distance / segments bits, for every k. While
    that budget is below one bit the segments are equal, so they are the key
    that brings candidates together; the rest of the chain prunes them.

    Within a key only links that join something new are given, not all pairs. A
    key shared by more than ``dense`` fingerprints does not go to one task: these
    meet at the values one bit away from each. Two fingerprints up to 2 bits
    apart have such a value in common and all that share one are at most 2 bits
    apart, so each is linked to the smallest of them. That holds for a distance
    of 2.
    """
    if 64 % segments or distance != 2:
        raise ValueError("segments must divide 64; only a distance of 2 is supported")
    width = 64 // segments
    equal = (segments - 1) // distance
    keys = F.array(*[F.struct(F.lit(s).alias("turn"), _segment(F.col("fp"), s * width, equal * width).alias("key")) for s in range(segments)])
    keyed = fps.select("fp", F.explode(keys).alias("k")).select("fp", "k.turn", "k.key")
    sizes = keyed.groupBy("turn", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(keyed.join(sizes, ["turn", "key"]), "keys")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in chain(batches, [None]):
            part = pa.Table.from_batches([batch]) if batch is not None else held and held.slice(0, 0)
            if part is None:
                return
            both = pa.concat_tables([held, part]) if held is not None else part
            turn, key, fp = (both.column(c).to_numpy() for c in ("turn", "key", "fp"))
            starts = np.flatnonzero(np.concatenate(([True], (turn[1:] != turn[:-1]) | (key[1:] != key[:-1])))) if len(fp) else np.zeros(0, int)
            # The last key may go on in the next batch.
            ends = [*starts[1:].tolist(), len(fp)] if batch is None else starts[1:].tolist()
            links = [x for a, z in zip(starts.tolist(), ends) for x in _spanning_links(int(turn[a]), fp[a:z], distance, segments)]
            held = both.slice(starts[-1]) if len(starts) else both
            columns = list(zip(*links)) or [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])

    sparse = shared.where(F.col("n") <= dense).select("turn", "key", "fp")
    pairs = sparse.repartition("turn", "key").sortWithinPartitions("turn", "key").mapInArrow(compare, "a long, b long")

    crowded = shared.where(F.col("n") > dense).select("fp").distinct()
    near = F.concat(F.array("fp"), F.array(*[F.col("fp").bitwiseXOR(F.shiftleft(F.lit(1).cast("long"), i)) for i in range(64)]))
    around = crowded.select("fp", F.explode(near).alias("value"))
    least = around.groupBy("value").agg(F.min("fp").alias("b"), F.max("fp").alias("most")).where("b < most").drop("most")
    through = around.join(least, "value").select(F.col("fp").alias("a"), "b").where("a <> b")
    return pairs.union(through).distinct()


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates.

    Returns doc_id, text_sha256, fp, component_id, the smallest doc_id reachable
    over fingerprints at most ``distance`` bits apart, and root, the fingerprint
    that names the group where no row of it has a doc_id. NULL and empty texts have
    fingerprint 0 and are linked like any other; repeated rows are reported each;
    other columns are ignored.
    """
    marked = stored(fingerprints(documents, shingle), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = stored(components(linked(distinct.select("fp"), distance)), "roots")
    members = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    members = stored(members, "members")
    named = members.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = members.join(named, "root").select("fp", "component_id", "root")
    return marked.join(classes, "fp").select("doc_id", "text_sha256", "fp", "component_id", "root")


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One document of each group of near duplicates, in all its columns.

    It is the one with the smallest doc_id. A row without doc_id stays only where
    its group has no other; of different texts under one doc_id one stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_sha256")).alias("first")
    return only(documents, near_duplicates(documents, shingle, distance).groupBy("root").agg(first).select("first.*"))
