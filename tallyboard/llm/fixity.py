"""Audit copies of an archive with Merkle trees over ordered offset ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.ordering import stored

FAN = 16


def _digest(order: str) -> Column:
    """One hash over the group's hashes, in order and with their places."""
    parts = F.array_sort(F.collect_list(F.struct(F.col(order).alias("at"), "digest")))
    texts = F.transform(parts, lambda p: F.concat_ws(":", p["at"].cast("string"), F.hex(p["digest"])))
    return F.unhex(F.sha2(F.array_join(texts, "\n"), 256))


def merkle_trees(records: DataFrame, span: int = 1 << 18) -> list[DataFrame]:
    """The levels of one tree per file, leaves first, as file, node and digest.

    A leaf covers the records that start in ``span`` bytes of the file, an inner
    node up to 16 nodes below it, so no group grows with the archive. ``records``
    has file, offset and digest.
    """
    leaf = records.groupBy("file", F.floor(F.col("offset") / span).alias("node")).agg(_digest("offset").alias("digest"))
    levels = [stored(leaf, "leaves")]
    while levels[-1].where("node > 0").limit(1).count():
        below = levels[-1].select("file", F.floor(F.col("node") / FAN).alias("parent"), "node", "digest")
        levels.append(stored(below.groupBy("file", F.col("parent").alias("node")).agg(_digest("node").alias("digest")), "nodes"))
    return levels


def _differing(one: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Full comparison of two tables by ``keys``; rows whose digests differ or that one side lacks."""
    a = one.withColumnsRenamed({c: f"{c}_a" for c in one.columns if c not in keys})
    b = other.withColumnsRenamed({c: f"{c}_b" for c in other.columns if c not in keys})
    return a.join(b, keys, "full").where(~F.col("digest_a").eqNullSafe(F.col("digest_b")))


def audit(original: DataFrame, replica: DataFrame, span: int = 1 << 18) -> DataFrame:
    """Records of ``replica`` that are not as in ``original``.

    Roots are compared first, then only the children of nodes that differ, down
    to the records themselves. Returns file, offset, state (changed, missing or
    added), record_id and both digests; nothing for equal copies. Of records that
    repeat a file and offset each is compared with each. Trees of unequal height
    are compared from the height of the lower one.
    """
    one, other = merkle_trees(original, span), merkle_trees(replica, span)
    height = min(len(one), len(other))
    suspects: DataFrame | None = None
    for level in reversed(range(height)):
        sides = [one[level], other[level]]
        if suspects is not None:
            under = suspects
            sides = [
                s.withColumn("parent", F.floor(F.col("node") / FAN)).join(under, ["file", "parent"], "left_semi").drop("parent")
                for s in sides
            ]
        found = stored(_differing(*sides, ["file", "node"]).select("file", F.col("node").alias("parent")), "suspects")
        suspects = found
    ranged = [
        r.withColumn("parent", F.floor(F.col("offset") / span)).join(suspects, ["file", "parent"], "left_semi")
        .select("file", "offset", "record_id", "digest")
        for r in (original, replica)
    ]
    state = F.when(F.col("digest_b").isNull(), "missing").when(F.col("digest_a").isNull(), "added").otherwise("changed")
    return _differing(*ranged, ["file", "offset"]).select(
        "file",
        "offset",
        state.alias("state"),
        F.coalesce("record_id_a", "record_id_b").alias("record_id"),
        F.lower(F.hex("digest_a")).alias("expected_sha256"),
        F.lower(F.hex("digest_b")).alias("found_sha256"),
    )
