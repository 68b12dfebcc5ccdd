"""A hidden Markov language model over whole documents.

Latent states emit word classes: each of the most frequent words is a class of its
own, the others share classes by their last letters. Within a class a word has
its share of the class's corpus count, so every word of the corpus counts,
however rare. The state sequence follows what unigram counts cannot: language,
formatting and topic stay the same from word to word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.ordering import stored

# The end of a text is a class of its own.
END = 0


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case; NULL has none."""
    return (text or "").encode("utf-8", "replace").lower().split()


@dataclass
class Hmm:
    """Start and transition probabilities, and for each class (row) the probability in each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @staticmethod
    def seeded(states: int, share: np.ndarray, seed: int) -> Hmm:
        """States that stay put nine times in ten and emit near the corpus shares of the classes."""
        rng = np.random.default_rng(seed)
        emit = share[:, None] * rng.uniform(0.5, 1.5, (len(share), states))
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return Hmm(np.full(states, 1 / states), move, emit / emit.sum(0))

    @staticmethod
    def estimated(counts: np.ndarray, states: int, share: np.ndarray) -> Hmm:
        """Maximum likelihood of expected counts, smoothed by half a count to each start and move and the class shares."""
        start, move, emit = counts[:states], counts[states : states * (states + 1)], counts[states * (states + 1) :]
        start, move = start + 0.5, move.reshape(states, states) + 0.5
        emit = emit.reshape(-1, states) + share[:, None]
        return Hmm(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def _packed(sequences: list[np.ndarray], window: int = 1024) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sequences of like length side by side: their numbers, their classes by (step, sequence), their lengths.

    The longer they are, the fewer lie side by side, so that neither the classes
    nor the states of ``window`` steps take more room for long sequences.
    """
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    i = 0
    while i < len(order):
        longest = max(len(sequences[order[i]]), 1)
        rows = max(min((1 << 19) // min(longest, window), (1 << 23) // longest), 1)
        part = order[i : i + rows]
        i += rows
        sizes = np.array([len(sequences[k]) for k in part])
        grid = np.zeros((sizes[0], len(part)), np.uint16)
        for column, k in enumerate(part):
            grid[: sizes[column], column] = sequences[k]
        yield part, grid, sizes


def log_likelihood(model: Hmm, sequences: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each whole class sequence, by the forward recursion scaled at every step."""
    out = np.zeros(len(sequences))
    for part, grid, sizes in _packed(sequences):
        alive = np.searchsorted(-sizes, -np.arange(len(grid)), side="left")
        total = np.zeros(len(part))
        state = np.broadcast_to(model.start, (len(part), len(model.start)))
        for step, n in enumerate(alive):
            state = (state[:n] @ model.move if step else state[:n]) * model.emit[grid[step, :n]]
            scale = state.sum(1)
            total[:n] += np.log10(scale)
            state = state / scale[:, None]
        out[part] = total
    return out


def expected_counts(model: Hmm, sequences: list[np.ndarray], window: int = 1024) -> np.ndarray:
    """Baum-Welch counts of starts, moves and emissions over whole sequences, in one array.

    Only the forward states at window borders are kept; those inside a window are
    worked out again on the way back, so memory does not grow with the longest sequence.
    """
    states, classes = len(model.start), len(model.emit)
    # A product with ones adds up many short rows faster than sum().
    ones = np.ones(states)
    starts, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros((classes, states))
    for _, grid, sizes in _packed(sequences, window):
        alive = np.searchsorted(-sizes, -np.arange(len(grid)), side="left")

        def follow(first: int, state: np.ndarray, grid: np.ndarray = grid, alive: np.ndarray = alive) -> tuple[np.ndarray, ...]:
            width = alive[first]
            emitted = model.emit[grid[first : first + window, :width]]
            forward, scales = np.zeros(emitted.shape), np.ones(emitted.shape[:2])
            for t, n in enumerate(alive[first : first + window]):
                now = (state[:n] @ model.move if first + t else state) * emitted[t, :n]
                scales[t, :n] = now @ ones
                state = forward[t, :n] = now / scales[t, :n, None]
            return emitted, forward, scales

        borders = range(0, len(grid), window)
        before = [model.start]
        for first in borders:
            emitted, forward, scales = follow(first, before[-1])
            before.append(forward[-1, : alive[min(first + window, len(grid)) - 1]].copy())
        backward, ahead = np.ones((len(sizes), states)), np.zeros((0, states))
        for i, first in reversed(list(enumerate(borders))):
            if first != borders[-1]:
                emitted, forward, scales = follow(first, before[i])
            for t in range(len(forward) - 1, -1, -1):
                n, m = alive[first + t], len(ahead)
                moves += model.move * (forward[t, :m].T @ ahead)
                backward[:m] = ahead @ model.move.T
                ahead = emitted[t, :n] * backward[:n] / scales[t, :n, None]
                forward[t, :n] *= backward[:n]
            part = grid[first : first + window, : forward.shape[1]]
            seen = np.arange(first, first + len(part))[:, None] < sizes[None, : forward.shape[1]]
            cells = part[seen].astype(np.int64)[:, None] * states + np.arange(states)
            emits += np.bincount(cells.ravel(), forward[seen].ravel(), emits.size).reshape(emits.shape)
        starts += forward[0].sum(0)
    return np.concatenate([starts, moves.ravel(), emits.ravel()])


def _word_counts(documents: DataFrame) -> DataFrame:
    """word and c, its count over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                found: Counter[bytes] = Counter()
                for text in batch.column(0).slice(i, 500).to_pylist():
                    found.update(tokens(text))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "c"]
                )

    return documents.select("text").mapInArrow(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(s, "<u2") for s in column.to_pylist()]


def _train(encoded: DataFrame, model: Hmm, share: np.ndarray, passes: int, parts: int = 1) -> Hmm:
    """Re-estimate from all documents, each in full, so that rare kinds of text can get states too.

    In each of ``passes`` every document is counted once. The model is estimated
    anew after every one of ``parts`` of them, from the latest counts of all parts,
    so it gets as far as with many more passes that estimate once.
    """
    states = len(model.start)
    size = states * (1 + states + len(share))
    counts = np.zeros((parts, size))
    for step in range(passes * parts):

        def gather(batches: Iterator[pa.RecordBatch], model: Hmm = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                total += expected_counts(model, _sequences(batch.column(0)))
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(total[cells])], ["cell", "n"])

        part = encoded.where(F.pmod(F.xxhash64("row"), F.lit(parts)) == step % parts)
        summed = part.select("classes").mapInArrow(gather, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
        counts[step % parts] = 0
        for cell, n in summed.collect():
            counts[step % parts, cell] = n
        model = Hmm.estimated(counts.sum(0), states, share)
    return model


def score_documents(
    documents: DataFrame,
    training: DataFrame,
    states: int = 8,
    own: int = 4000,
    shared: int = 2000,
    head: int = 500_000,
    passes: int = 5,
    parts: int = 4,
    seed: int = 5,
) -> DataFrame:
    """Log10 probability of every whole text under the model and under unigram counts.

    ``training`` is a boolean column of ``documents``: word counts and the model
    come from its true rows. Returns doc_id, training, n_tokens (words and one
    end), n_known (those seen in training), train_tokens, base_score and score.

    Words are counted over all training texts. Those that make up at least one in
    ``head`` words, so at most ``head`` of them, go to every task; the others are
    joined to their counts. Both scores give an unseen word half a count. NULL is an empty
    text; repeated rows are scored each; without training rows all words are unseen.
    """
    rows = documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    counts = stored(_word_counts(rows.where("training")), "word-counts")
    texts = rows.where("training").count()
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    total, distinct = total + texts, distinct + (texts > 0)
    often = counts.where(F.col("c") * head >= total).collect()
    frequent = sorted(((bytes(r["word"]), r["c"]) for r in often), key=lambda w: (-w[1], w[0]))

    # A shared class holds the words of one group of endings, less those with a class of their own.
    ending = F.crc32(F.expr("substring(word, greatest(length(word) - 2, 1), 3)")) % shared
    words, kinds = np.zeros(shared), np.zeros(shared)
    for r in counts.groupBy(ending.alias("e")).agg(F.sum("c").alias("c"), F.count("*").alias("v")).collect():
        words[r["e"]], kinds[r["e"]] = r["c"], r["v"]
    mass = np.zeros(1 + own + shared)
    mass[END] = texts
    for i, (word, c) in enumerate(frequent[:own]):
        mass[1 + i] = c
        words[crc32(word[-3:]) % shared] -= c
        kinds[crc32(word[-3:]) % shared] -= 1
    mass[1 + own :] = words
    share = (mass + 0.5) / (mass + 0.5).sum()
    room = np.log10(words + 0.5 * (kinds + 1))

    # Of each frequent word: class, log10 of its count, and log10 of its share of the class.
    known = {}
    for i, (word, c) in enumerate(frequent):
        shape, log = crc32(word[-3:]) % shared, float(np.log10(c + 0.5))
        known[word] = (1 + i, log, 0.0) if i < own else (1 + own + shape, log, log - float(room[shape]))
    end_log = float(np.log10(texts + 0.5))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part, out = batch.slice(i, 500), []
                for text in part.column("text").to_pylist():
                    said = tokens(text)
                    place, base, within, seen, rare, times = {}, end_log, 0.0, int(texts > 0), [], []
                    for word, n in Counter(said).items():
                        if found := known.get(word):
                            place[word], log, part_of = found
                            base += n * log
                            within += n * part_of
                            seen += n
                        else:
                            shape = crc32(word[-3:]) % shared
                            place[word] = 1 + own + shape
                            within -= n * room[shape]
                            rare.append(word)
                            times.append(n)
                    sequence = np.array([*map(place.__getitem__, said), END], "<u2").tobytes()
                    out.append((sequence, len(said) + 1, seen, base, within, rare, times))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), _ENCODED.values(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("training"), *columns], ["doc_id", "training", *_ENCODED]
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, training boolean, classes binary, n_tokens long, n_known long, base double, within double, "
        "rare array<binary>, times array<long>"
    )
    encoded = stored(rows.mapInArrow(encode, schema).withColumn("row", F.monotonically_increasing_id()), "encoded")

    rare = encoded.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", F.col("w.rare").alias("word"), "w.times")
    found = (
        rare.join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("rare_log"),
            F.sum(F.when(F.col("c").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        )
    )
    model = _train(encoded.where("training"), Hmm.seeded(states, share, seed), share, passes, parts)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                part = batch.slice(i, 2000)
                path = log_likelihood(model, _sequences(part.column("classes")))
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(path)], ["row", "path"])

    paths = encoded.select("row", "classes").mapInArrow(follow, "row long, path double")
    rare_log, rare_known = F.coalesce("rare_log", F.lit(0.0)), F.coalesce("rare_known", F.lit(0))
    every = float(np.log10(total + 0.5 * (distinct + 1)))
    return (
        encoded.drop("classes", "rare", "times")
        .join(found, "row", "left")
        .join(paths, "row")
        .select(
            "doc_id",
            "training",
            "n_tokens",
            (F.col("n_known") + rare_known).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base") + rare_log - F.col("n_tokens") * every).alias("base_score"),
            (F.col("path") + F.col("within") + rare_log).alias("score"),
        )
    )


_ENCODED = {
    "classes": pa.binary(),
    "n_tokens": pa.int64(),
    "n_known": pa.int64(),
    "base": pa.float64(),
    "within": pa.float64(),
    "rare": pa.list_(pa.binary()),
    "times": pa.list_(pa.int64()),
}
