"""Exact deduplication by chunk recipes.

A text is cut where its own content says so, each distinct chunk gets one
verified identifier, and two texts are equal when their ordered lists of
identifiers are. After the chunks only these short lists move between tasks,
however long and however often repeated the documents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.ordering import only, stored

# A chunk ends after the first sentence end, line end or "e " beyond 512
# characters, and after 4,096 in any case.
CHUNK = r"(?s).{512,4095}?(?:(?<=[.\n])|(?<=e )|\z)|.{1,4096}"


def chunks(text: Column) -> Column:
    """The text's chunks in order; put together they are the text. Empty text: no chunks."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _identifier(chunk: Column, seed: int, bits: int) -> Column:
    """A 128-bit identifier; fewer ``bits`` of its first half only serve to provoke collisions."""
    first = F.xxhash64(F.lit(seed), chunk)
    if bits < 64:
        return F.struct(F.shiftrightunsigned(first, 64 - bits).alias("a"), F.lit(0).cast("long").alias("b"))
    return F.struct(first.alias("a"), F.xxhash64(chunk, F.lit(seed)).alias("b"))


def verified_seed(texts: DataFrame, column: str, bits: int = 64, tries: int = 20) -> int:
    """The first seed under which no two different chunks of the table share an identifier.

    Every distinct chunk is compared by its characters: the chunks are
    deduplicated by value, map-side first, and an identifier that then still
    occurs twice stands for two different chunks.
    """
    distinct = texts.select(F.explode(chunks(F.col(column))).alias("chunk"))
    for seed in range(tries):
        identified = distinct.select("chunk", _identifier(F.col("chunk"), seed, bits).alias("id")).distinct()
        if identified.groupBy("id").count().where("count > 1").isEmpty():
            return seed
    raise ValueError(f"no seed out of {tries} separates the chunks")


def equal_texts(documents: DataFrame, bits: int = 64) -> DataFrame:
    """One row per document with its group of equal texts and the row of it that stays.

    Returns doc_id, keep_id (the group's largest doc_id), group_size, kept and
    text_sha256. NULL counts as empty text. Rows that repeat a doc_id and text
    are all reported, with the same decision. Other columns are ignored.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    seed = verified_seed(texts, "text", bits)
    recipe = F.transform(chunks(F.col("text")), lambda c: _identifier(c, seed, bits))
    listed = stored(texts.select("doc_id", recipe.alias("recipe"), F.sha2("text", 256).alias("text_sha256")), "recipes")
    groups = listed.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return listed.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_equal_texts(documents: DataFrame) -> DataFrame:
    """The documents without all but one row of each group of equal texts.

    Every different text stays once, also where its doc_id is NULL or repeats
    that of another text.
    """
    return only(documents, equal_texts(documents).where("kept"))
