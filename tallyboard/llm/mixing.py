"""Mix sources to target weights by Sainte-Laguë apportionment of equal-token blocks."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.ordering import row_key, running_total, same_key, stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


@dataclass(frozen=True)
class Share:
    """What one source gives to the mix: its target, that in whole words, and how many blocks each shard takes."""

    source: str | None
    size: int
    target: float
    words: int
    quotas: list[int]


def targets(sizes: list[int], weights: list[float], total: float, repeats: float) -> list[float]:
    """Split ``total`` by weight; a target stops at ``repeats`` times its size, the excess is shared anew."""
    out = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), total
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > repeats * sizes[i]}
        if not full:
            for i in open_:
                out[i] = left * weights[i] / weight
            break
        for i in full:
            out[i] = float(repeats * sizes[i])
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def apportion(weights: list[float], seats: list[int]) -> list[list[int]]:
    """Seats for each weight in each of the consecutive rounds ``seats``, by highest quotients.

    The next seat always goes to the largest weight / (2 * seats held + 1). Most
    seats of a long run are settled by rounding with a common divisor; the heap
    gives out the rest one by one, ties to the earlier entry.
    """
    held = [0] * len(weights)
    out, total = [], sum(weights)
    goal = 0
    for round_ in seats:
        goal += round_
        before = list(held)
        if total > 0:
            # Below the fair share by the number of entries, no one is ahead of their due.
            safe = max(0.0, goal - len(weights)) / total
            held = [max(h, int(safe * w + 0.5)) for h, w in zip(held, weights, strict=True)]
            queue = [(-w / (2 * h + 1), i) for i, (w, h) in enumerate(zip(weights, held, strict=True)) if w > 0]
            heapq.heapify(queue)
            for _ in range(goal - sum(held)):
                _, i = queue[0]
                held[i] += 1
                heapq.heapreplace(queue, (-weights[i] / (2 * held[i] + 1), i))
        out.append([h - b for h, b in zip(held, before, strict=True)])
    return [list(x) for x in zip(*out, strict=True)]


def shard_ends(blocks: int, shards: int) -> list[int]:
    """How many blocks the shards up to each one hold together: equal numbers, as far as they divide."""
    return [blocks * (j + 1) // shards for j in range(shards)]


def plan(
    sizes: dict[str | None, int], pattern: tuple[float, ...], share: float, repeats: float, block: int, shards: int
) -> list[Share]:
    """Targets, words and block quotas of all sources, in code point order with NULL last.

    The last block of a source may be partial, so that a source smaller than a block has one too.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    counts = [sizes[s] for s in names]
    goals = targets(counts, [pattern[i % len(pattern)] for i in range(len(names))], share * sum(counts), repeats)
    words = [min(round(t), int(repeats * n)) for t, n in zip(goals, counts, strict=True)]
    blocks = [-(-n // block) for n in words]
    ends = shard_ends(sum(blocks), shards)
    quotas = apportion(blocks, [b - a for a, b in pairwise([0, *ends])]) if names else []
    return [Share(*x) for x in zip(names, counts, goals, words, quotas, strict=True)]


def apportion_many(sources: DataFrame, ends: list[int]) -> DataFrame:
    """Add ``quotas`` to sources with ``blocks`` and ``place``: as ``apportion``, for any number of sources.

    By the end of a shard that closes after a share t of all blocks, each source
    has about t times its own. What all surely have by then is counted at once; only
    seats whose quotients lie near the border, a few for each source, are ranked.
    """
    count, total = sources.agg(F.count("*"), F.coalesce(F.sum("blocks"), F.lit(0))).first()
    total = max(total, 1)
    borders = F.array(*[F.struct(F.lit(j).alias("shard"), F.lit(e).cast("long").alias("end")) for j, e in enumerate(ends)])

    def due(seats: Column) -> Column:
        return F.least(F.floor(F.greatest(seats, F.lit(0)) / total * F.col("blocks") + 0.5), F.col("blocks"))

    near = sources.select("place", "blocks", F.inline(borders))
    near = stored(near.select("*", due(F.col("end") - count).alias("sure"), due(F.col("end") + count).alias("most")), "borders")
    left = near.groupBy("shard").agg((F.first("end") - F.sum("sure")).alias("left"))
    seats = near.where("most > sure").select("shard", "place", "blocks", F.explode(F.sequence("sure", F.col("most") - 1)).alias("seat"))
    seats = seats.select("shard", "place", "seat", (-F.col("blocks") / (2 * F.col("seat") + 1)).alias("quotient"), F.lit(1).alias("one"))
    ranked = running_total(seats, "one", ["quotient", "place", "seat"], ["shard"], "rank")
    won = ranked.join(F.broadcast(left), "shard").where("rank < left").groupBy("shard", "place").agg(F.count("*").alias("won"))
    held = near.join(won, ["shard", "place"], "left").select("place", "shard", (F.col("sure") + F.coalesce("won", F.lit(0))).alias("held"))
    so_far = held.groupBy("place").agg(F.array_sort(F.collect_list(F.struct("shard", "held"))).alias("so_far"))
    quotas = F.transform("so_far", lambda x, j: x["held"] - F.when(j > 0, F.get("so_far", j - 1)["held"]).otherwise(0))
    return sources.join(so_far.select("place", quotas.alias("quotas")), "place")


def plan_many(
    sizes: DataFrame, pattern: tuple[float, ...], share: float, repeats: float, block: int, shards: int
) -> DataFrame:
    """source, source_size, target, words and quotas as in ``plan``, for more sources than fit the driver.

    ``sizes`` has one row per source. In order of size by weight, a source is full
    if its part of what the earlier ones leave is more than it can give; the others
    share what all full ones leave.
    """
    listed = sizes.select("source", "size", F.col("source").isNull().alias("last"), F.lit(1).alias("one"))
    placed = running_total(listed, "one", ["last", "source"], name="place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in pattern]), (F.col("place") % len(pattern) + 1).cast("int"))
    weighed = placed.select("source", "size", "place", weight.alias("weight")).withColumn("ratio", F.col("size") / F.col("weight"))
    order = ["ratio", "source"]
    ranked = running_total(running_total(weighed, "weight", order, name="weight_before"), "size", order, name="size_before")
    words, weights = ranked.agg(F.sum("size"), F.sum("weight")).first()
    total, most = share * words, F.col("size") * float(repeats)
    left = total - F.col("size_before") * float(repeats)
    ranked = ranked.withColumn("full", left * F.col("weight") / (weights - F.col("weight_before")) > most)
    given, gone = ranked.where("full").agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0.0))).first()
    level = (total - repeats * given) / (weights - gone) if gone < weights else 0.0
    target = F.when(F.col("full"), most).otherwise(F.col("weight") * level)
    words = F.least(F.bround(target).cast("long"), F.floor(most))
    planned = ranked.select("source", F.col("size").alias("source_size"), "place", target.alias("target"), words.alias("words"))
    planned = stored(planned.withColumn("blocks", F.ceil(F.col("words") / block)), "targets")
    blocks = planned.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    return apportion_many(planned, shard_ends(blocks, shards)).drop("place", "blocks")


def mix(
    documents: DataFrame,
    pattern: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    repeats: float = 2,
    block: int = 128,
    shards: int = 16,
    seed: int = 7,
    max_sources: int = 100_000,
) -> DataFrame:
    """How many words of each document go into the mix.

    Each source's documents lie in a seeded order on a ring of words, cut into
    blocks of ``block`` words. Shards hold equal numbers of blocks; highest quotients
    say how many of them each source gives to each shard. The quotas take the
    ring's blocks in turn, shard by shard, so words repeat only after all others of
    the source were taken. The last block is cut where the source reaches its
    rounded target, so a source whose target is less than a block still gives its words.
    Returns doc_id, text_sha256, size, source, source_size, target, start (the document's
    first word on the ring), passes (full turns of the ring), cut (words of
    the last, partial turn), taken, and shards (those that take words of the
    document, with their number).

    One row per source reaches the driver, up to ``max_sources``; the targets of
    more sources than that are worked out in Spark. NULL is a source of its own, NULL text has no words; repeated rows
    count as further documents; other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(row_key().alias("row"), "source", word_count(F.col("text")).alias("size"))
    # Sorting reads its input twice; the texts are read only once, for these narrow rows.
    rows = stored(rows.select("row.*", "source", "size"), "sizes")
    rows = rows.withColumn("_turn", F.xxhash64(F.lit(seed), F.col("doc_id")))
    laid = running_total(rows, "size", ["_turn", "doc_id", "text_sha256"], ["source"], "start")
    totals = laid.groupBy("source").agg(F.sum("size").alias("size"))
    found = totals.limit(max_sources + 1).collect()
    if len(found) > max_sources:
        table = plan_many(totals, pattern, share, repeats, block, shards)
    else:
        shares = plan({r["source"]: r["size"] for r in found}, pattern, share, repeats, block, shards)
        table = F.broadcast(
            spark.createDataFrame(
                [(s.source, s.size, s.target, s.words, s.quotas) for s in shares],
                "source string, source_size long, target double, words long, quotas array<long>",
            )
        )
    ring = F.greatest(F.col("source_size"), F.lit(1))
    ends = F.transform(
        F.sequence(F.lit(0), F.lit(shards)),
        lambda j: F.least(F.aggregate(F.slice("quotas", 1, j), F.lit(0).cast("long"), lambda a, q: a + q) * block, F.col("words")),
    )
    table = table.withColumn("ends", ends).drop("quotas", "words")

    def last_turn(end: Column) -> Column:
        return F.least(F.greatest(end - F.floor(end / ring) * ring - F.col("start"), F.lit(0)), F.col("size"))

    def up_to(end: Column) -> Column:
        return F.floor(end / ring) * F.col("size") + last_turn(end)

    end = F.element_at("ends", -1)
    given = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda j: F.struct(j.alias("shard"), (up_to(F.get("ends", j + 1)) - up_to(F.get("ends", j))).alias("words")),
    )
    return laid.join(table, same_key(laid, table, ["source"]), "left").select(
        laid["doc_id"],
        "text_sha256",
        "size",
        laid["source"],
        "source_size",
        "target",
        "start",
        F.floor(end / ring).alias("passes"),
        last_turn(end).alias("cut"),
        up_to(end).alias("taken"),
        F.filter(given, lambda g: g["words"] > 0).alias("shards"),
    )


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its first ``words`` words, white space kept."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), F.lit(1), words), "")


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents as the mix takes them, in the columns they came with.

    A document comes once for each full turn of its source's ring, and once more
    if the last, partial turn reaches it; there the text ends after the last word
    taken, which cuts one document per source at most. Rows that repeat a doc_id
    and text share one decision.
    """
    taken = mix(documents, **options).withColumn("_row", F.struct("doc_id", "text_sha256")).dropDuplicates(["_row"])
    size = F.col("size")
    copies = F.concat(
        F.array_repeat(size, F.col("passes").cast("int")),
        F.when(F.col("cut") > 0, F.array("cut")).otherwise(F.array().cast("array<bigint>")),
    )
    words = taken.select("_row", size.alias("_size"), F.explode(copies).alias("_words"))
    text = F.col("text")
    cut = F.when(F.col("_words") < F.col("_size"), first_words(text, F.col("_words").cast("int"))).otherwise(text)
    columns = [cut.alias("text") if c == "text" else F.col(c) for c in documents.columns]
    return documents.withColumn("_row", row_key()).join(words, "_row").select(*columns)
