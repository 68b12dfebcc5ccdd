"""Cut a table into equal shards along a Hilbert curve through its metadata.

Each shard covers a narrow range of every dimension, so a reader that filters on
one or more of them can skip most files by their minimum and maximum values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.llm.hilbert import curve_index
from tallyboard.llm.ordering import running_total, same_key, stored


def _levels(cells: DataFrame, dim: str, bits: int, rows: int) -> DataFrame:
    """Each value of ``dim`` with its level: the share of rows with a smaller value, in 2**bits steps."""
    counts = cells.groupBy(dim).agg(F.sum("_rows").alias("_rows"))
    level = F.floor(F.col("before") * (1 << bits) / F.lit(rows))
    return running_total(counts, "_rows", [dim]).select(dim, level.alias(f"_level_{dim}"))


def curve_positions(df: DataFrame, dims: list[str], bits: int = 6) -> DataFrame:
    """Add ``curve``: where the row's values of ``dims`` lie on a Hilbert curve.

    A dimension is quantised by rank, so a few frequent values do not crowd one
    corner of the grid. NULL sorts first and is a value like any other. Give
    continuous measures in classes: the levels and the curve are worked out once
    per distinct combination of values, not per row.
    """
    rows = max(df.count(), 1)
    cells = stored(df.groupBy(*dims).agg(F.count("*").alias("_rows")), "cells")
    placed = cells
    for dim in dims:
        levels = _levels(cells, dim, bits, rows)
        placed = placed.join(levels, same_key(placed, levels, [dim]), "left").drop(levels[dim])
    curve = curve_index([F.col(f"_level_{d}") for d in dims], bits)
    placed = placed.select(*dims, curve.alias("curve"))
    return df.join(placed, same_key(df, placed, dims), "left").select(*[df[c] for c in df.columns], placed["curve"])


def first_rank(rows: int, shards: int) -> Column:
    """The rank of the first row in a row's ``shard``, when ``rows`` are cut into equal runs."""
    return F.expr(f"(bigint(shard) * {rows} + {shards - 1}) div {shards}")


def cut_shards(df: DataFrame, order: list[str], shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``: equal runs of the rows in ``order``, and the place in the run.

    Row counts of shards differ by one at most; slots count from 0 without gaps.
    """
    rows = df.count()
    ranked = running_total(df.withColumn("_one", F.lit(1).cast("long")), "_one", order, name="_rank")
    shard = F.expr(f"_rank * {shards} div {max(rows, 1)}")
    return (
        ranked.withColumn("shard", shard.cast("int"))
        .withColumn("slot", (F.col("_rank") - first_rank(rows, shards)).cast("long"))
        .drop("_one", "_rank")
    )


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Assign every document to one of ``shards`` shards of equal row count.

    The curve runs through language, source and length class (quarter powers of
    two); equal texts of one place on the curve stay next to each other. Returns
    doc_id, size (UTF-8 bytes plus 1), text_crc32, lang, source, curve, shard
    and slot. A NULL text counts as empty; repeated rows each get a slot; an
    empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    rows = documents.select(
        "doc_id",
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        "lang",
        "source",
        F.floor(F.log2(size) * 4).cast("int").alias("length_class"),
    )
    placed = curve_positions(rows, ["lang", "source", "length_class"])
    return cut_shards(placed, ["curve", "text_crc32", "doc_id"], shards)


def write_shards(documents: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write the documents as one folder per shard, in curve order, ready for pruning.

    Rows find their places by doc_id, size and checksum of the text; of rows equal
    in these, NULL included, each takes one place. A column ``shard`` gives way to the new one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = ["doc_id", "_size", "_crc"]
    copy = F.row_number().over(Window.partitionBy(*key).orderBy(F.lit(0)))
    rows = documents.drop("shard").withColumns({"_size": F.octet_length(text).cast("long") + 1, "_crc": F.crc32(text)})
    places = assigned.select("doc_id", F.col("size").alias("_size"), F.col("text_crc32").alias("_crc"), "shard", "slot")
    rows, places = rows.withColumn("_copy", copy), places.withColumn("_copy", copy)
    placed = rows.join(places, same_key(rows, places, [*key, "_copy"])).select(
        *[rows[c] for c in documents.columns if c != "shard"], "shard", F.col("slot").alias("_slot")
    )
    placed.repartitionByRange("shard", "_slot").sortWithinPartitions("shard", "_slot").drop("_slot").write.partitionBy("shard").parquet(path)
