"""Approximate nearest neighbours over several shifted Hilbert orderings.

Each ordering projects the vectors onto a few random axes, shifts the grid and
sorts along a Hilbert curve. Neighbours that one curve tears apart lie close on
another. A query looks through a window of each ordering, and the windows' rows
are merged and ranked by their true distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.ordering import running_total, stored

AXES, BITS = 4, 6


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Hilbert curve index of each row of grid coordinates from 0 to 2**bits - 1."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(len(x)):
            upper = (x[axis] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(upper, low, swap)
            if axis:
                x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    fix = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        fix ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= fix
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level) & 1
    return key


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """id and v of the rows that can be compared: no NULL, non-finite or missing parts, not all zero.

    Rows that repeat an id count once; rows without an id are left out.
    """

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    v = F.col(vector)
    good = vectors.where(F.col(key).isNotNull() & v.isNotNull() & F.forall(v, finite) & F.exists(v, lambda x: x != 0))
    return good.select(F.col(key).alias("id"), v.alias("v")).dropDuplicates(["id"])


def _closest(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest rows of each query in this block, ranked by distance in double precision, then id."""
    out: list[tuple[int, int, float]] = []
    if len(rows) and len(queries):
        ids, x = rows["id"].to_numpy(), np.stack(rows["v"]).astype(np.float64)
        q = np.stack(queries["v"]).astype(np.float64)
        norms = (x * x).sum(1)
        for i in range(0, len(q), 256):
            part = q[i : i + 256]
            rough = norms + (part * part).sum(1)[:, None] - 2 * part @ x.T
            for own, point, near in zip(queries["id"].iloc[i : i + 256], part, rough):
                near[ids == own] = np.inf
                bound = np.partition(near, k - 1)[k - 1] if len(near) > k else np.inf
                # All within rounding of the k-th are measured exactly, so ties fall to the smaller id.
                at = np.flatnonzero((near <= bound + 1e-9 * (1 + abs(bound))) & (near < np.inf))
                exact = np.sqrt(((x[at] - point) ** 2).sum(1))
                out += [(own, ids[at[j]], exact[j]) for j in np.lexsort((ids[at], exact))[:k]]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest(
    vectors: DataFrame,
    is_query: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 10,
    curves: int = 10,
    share: float = 0.15,
    least: int = 500,
    sample: int = 10_000,
    piece: int = 20_000,
    seed: int = 3,
) -> DataFrame:
    """For each query row the ``k`` nearest others found: query_id, rank, vec_id and score.

    Every usable row is on each of ``curves`` orderings; grid lines come from a
    sample of at most ``sample`` vectors. A window holds ``share`` of all rows,
    at least ``least`` on either side of the query, so small tables are searched
    whole. Windows are compared in blocks of at most ``piece`` rows and queries.
    Vectors of different lengths have no distance: each length is searched by itself.
    """
    rows = stored(usable(vectors, key, vector), "vectors")
    queries = vectors.where(is_query).select(F.col(key).alias("id")).distinct()
    lengths = sorted(r["n"] for r in rows.select(F.size("v").alias("n")).distinct().collect())
    alike = [rows.where(F.size("v") == n) for n in lengths] or [rows]
    return reduce(DataFrame.union, [_search(r, queries, k, curves, share, least, sample, piece, seed) for r in alike])


def _search(
    rows: DataFrame, queries: DataFrame, k: int, curves: int, share: float, least: int, sample: int, piece: int, seed: int
) -> DataFrame:
    """``nearest`` among ``rows`` of one length, for those that ``queries`` lists."""
    n = rows.count()
    chosen = F.broadcast(rows.select("id").orderBy(F.xxhash64("id"), "id").limit(sample))
    fitted = np.array([r["v"] for r in rows.join(chosen, "id").orderBy("id").select("v").collect()], float)
    if not n:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    rng = np.random.default_rng(seed)
    axes = [np.linalg.qr(rng.normal(size=(fitted.shape[1], min(AXES, fitted.shape[1]))))[0] for _ in range(curves)]
    shifts = rng.uniform(0, 1, (curves, AXES))
    ranks = np.linspace(0, 1, 257)
    lines = [np.quantile(fitted @ a, ranks, axis=0) for a in axes]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = np.stack(b["v"]).astype(float) if len(b) else np.zeros((0, fitted.shape[1]))
            for curve, (a, line, shift) in enumerate(zip(axes, lines, shifts)):
                y = x @ a
                level = np.stack([np.interp(y[:, j], line[:, j], ranks) + shift[j] for j in range(y.shape[1])], 1) / 2
                cells = np.minimum((level * (1 << BITS)).astype(int), (1 << BITS) - 1)
                yield pd.DataFrame({"id": b["id"], "curve": curve, "key": hilbert_keys(cells, BITS)})

    keyed = rows.mapInPandas(place, "id long, curve int, key long").withColumn("one", F.lit(1).cast("long"))
    blocks = 32
    half = max(int(share * n / 2), least)
    ordered = stored(running_total(keyed, "one", ["key", "id"], ["curve"], "place").select("id", "curve", "place"), "places")
    asked = rows.join(queries, "id")
    q = asked.count()
    # Blocks too large for one task are dealt out in pieces, of rows and of queries alike.
    row_pieces, query_pieces = n // blocks // piece + 1, q // piece + 1

    block = F.floor(F.col("place") * blocks / n).cast("int")
    dealt = (
        ordered.join(rows, "id")
        .withColumn("query_piece", F.explode(F.sequence(F.lit(0), F.lit(query_pieces - 1))))
        .select("id", "v", "curve", block.alias("block"), (F.col("place") % row_pieces).cast("int").alias("piece"), "query_piece")
    )
    start = F.greatest(F.least(F.col("place") - half, F.lit(n - 2 * half)), F.lit(0))
    first, last = (F.floor(x * blocks / n).cast("int") for x in (start, F.least(start + 2 * half, F.lit(n - 1))))
    probes = (
        ordered.join(asked, "id")
        .withColumn("block", F.explode(F.sequence(first, last)))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(row_pieces - 1))))
        .select("id", "v", "curve", "block", "piece", F.pmod(F.xxhash64("id"), F.lit(query_pieces)).cast("int").alias("query_piece"))
    )
    probes = stored(probes, "probes")
    keys = ["curve", "block", "piece", "query_piece"]
    found = (
        dealt.groupBy(*keys)
        .cogroup(probes.groupBy(*keys))
        .applyInPandas(lambda a, b: _closest(a, b, k), "query_id long, vec_id long, score double")
    )
    best = F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, k)
    return (
        found.groupBy("query_id")
        .agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("place", "b"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "b.vec_id", "b.score")
    )
