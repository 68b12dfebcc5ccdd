"""Toxicity scores from subword embeddings averaged into a linear softmax.

A text is the bag of its words' character n-grams; a word repeated in a row counts
once. The n-grams' vectors are averaged over the text and a softmax tells toxic from clean; vectors and softmax are trained
together. A misspelt insult shares most n-grams, and so most of its vector, with
the spelling seen in training.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 16
# The average is taken per SCALE n-grams, about ten words, so that steps of one
# size suit the vectors and the softmax. PRIOR neutral n-grams join each text, so
# that a few rare syllables do not decide over a short one.
SCALE = 100.0
PRIOR = 1500.0
DECAY = 0.05

# Bytes that make up words: letters and digits, lower-cased, and all bytes of
# non-ASCII letters. Everything else separates words and becomes one space.
_FOLD = np.full(256, 32, np.uint8)
for _c in range(256):
    if _c >= 128 or chr(_c).isalnum():
        _FOLD[_c] = ord(chr(_c).lower()) if _c < 128 else _c


def _pieces(texts: Iterable[str | None], words: int = 1 << 15) -> Iterator[tuple[int, bytes]]:
    """Each text's number and its words between single spaces, in pieces of bounded length."""
    for row, text in enumerate(texts):
        found = (text or "").lower().encode("utf-8", "replace").split()
        found = [w for w, last in zip(found, [b"", *found]) if w != last]
        for i in range(0, len(found), words):
            yield row, b" " + b" ".join(found[i : i + words]) + b" "


def _blocks(pieces: Iterable[tuple[int, bytes]], size: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces put together to about ``size`` bytes: texts' numbers, where each piece starts, folded bytes."""
    rows, held, total = [], [], 0
    for row, piece in chain(pieces, [(-1, b"")]):
        if held and (row < 0 or total + len(piece) > size):
            starts = np.cumsum([0, *map(len, held)])
            yield np.array(rows), starts, _FOLD[np.frombuffer(b"".join(held), np.uint8)]
            rows, held, total = [], [], 0
        rows.append(row)
        held.append(piece)
        total += len(piece)


def _grams(folded: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n: positions where an n-gram lies within one word and its two borders, and its bucket."""
    wide = folded.astype(np.uint32)
    space = np.concatenate(([0], np.cumsum(folded == 32)))
    code = np.zeros(len(folded), np.uint32)
    for n in range(1, max(GRAMS) + 1):
        size = len(folded) - n + 1
        if size <= 0:
            return
        code = code[:size] * np.uint32(0x01000193) + wide[n - 1 :]
        if n not in GRAMS:
            continue
        at = np.flatnonzero(space[n - 1 : n - 1 + size] == space[1 : 1 + size])
        mixed = code[at] * np.uint32(0x9E3779B1) + np.uint32(n)
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x85EBCA6B)
        yield at, (mixed >> np.uint32(16)).astype(np.int32) % BUCKETS


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's n-grams and how often each occurs."""
    total = np.zeros(BUCKETS, np.float32)
    for _, _, folded in _blocks(_pieces([text])):
        for _, bucket in _grams(folded):
            total += np.bincount(bucket, minlength=BUCKETS)
    buckets = np.flatnonzero(total).astype(np.int32)
    return buckets, total[buckets]


@dataclass(frozen=True)
class ToxicityModel:
    """``weight``: each bucket's part in the difference of the two class scores; the softmax is linear in it."""

    weight: np.ndarray
    bias: float

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability of toxic for each text; one without n-grams gets the bias alone."""
        texts = list(texts)
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for rows, starts, folded in _blocks(_pieces(texts)):
            weight, grams = np.zeros(len(folded), np.float32), np.zeros(len(folded), np.float32)
            for at, bucket in _grams(folded):
                weight[at] += self.weight[bucket]
                grams[at] += 1
            np.add.at(total, rows, np.add.reduceat(weight, starts[:-1], dtype=np.float64))
            np.add.at(count, rows, np.add.reduceat(grams, starts[:-1], dtype=np.float64))
        return 1 / (1 + np.exp(-np.clip(total / (count + PRIOR) + self.bias, -60, 60)))


def train(
    bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int = 8, epochs: int = 10, rate: float = 0.1, seed: int = 1
) -> ToxicityModel:
    """Fit bucket vectors and the softmax together with Adam on mini-batches of bags."""
    if len(bags) == 0 or len(set(labels.tolist())) < 2:
        share = (labels.sum() + 0.1) / (len(labels) + 1)
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32), rng.normal(0, 0.5, (size, 2)).astype(np.float32), np.zeros(2, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    batch, step = 128, 0
    for epoch in range(epochs):
        order = rng.permutation(len(bags))
        for i in range(0, len(order), batch):
            rows = order[i : i + batch]
            x = np.zeros((len(rows), BUCKETS), np.float32)
            for k, row in enumerate(rows):
                buckets, counts = bags[row]
                if len(counts):
                    x[k, buckets] = counts * (SCALE / (counts.sum() + PRIOR))
            vectors, soft, bias = params
            hidden = x @ vectors
            logits = hidden @ soft + bias
            logits -= logits.max(1, keepdims=True)
            p = np.exp(logits)
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(rows)), labels[rows]] -= 1
            p /= len(rows)
            grads = [x.T @ (p @ soft.T), hidden.T @ p, p.sum(0)]
            step += 1
            now = rate * (1 - epoch / epochs)
            for q, g, (m, v) in zip(params, grads, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                q -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8) + DECAY * now * q
    vectors, soft, bias = params
    return ToxicityModel(SCALE * (vectors @ (soft[:, 1] - soft[:, 0])), float(bias[1] - bias[0]))


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = 8000, seed: int = 11) -> ToxicityModel:
    """Train on a seeded sample of at most ``max_rows`` documents with a 0 or 1 in ``labels.toxic``.

    Only text and label are used. One task reads the bounded sample and trains;
    only the weights come back. Labels other than 0 and 1, or without a
    document, are left out. Without both classes every text gets the same score, a low
    one without labels.
    """
    marked = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = marked.dropDuplicates(["doc_id"]).orderBy(F.xxhash64(F.lit(seed), F.col("doc_id")), "doc_id").limit(max_rows)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = sorted(
            ((doc, int(toxic), gram_counts(text)) for b in batches for doc, text, toxic in zip(b.doc_id, b.text, b.toxic)),
            key=lambda row: row[:2],
        )
        model = train([bag for _, _, bag in rows], np.array([toxic for _, toxic, _ in rows], int))
        yield pd.DataFrame({"weight": [model.weight.astype("<f4").tobytes()], "bias": [model.bias]})

    row = sample.repartition(1).mapInPandas(learn, "weight binary, bias double").first()
    if row is None:
        return train([], np.zeros(0, int))
    return ToxicityModel(np.frombuffer(row["weight"], "<f4"), row["bias"])


def score(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1) and predicted (1 from ``threshold`` on).

    NULL counts as an empty text, which gets a score too; repeated rows are
    scored one by one; other columns are ignored.
    """

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            scores = model.scores(b.text)
            yield pd.DataFrame({"doc_id": b.doc_id, "score": scores, "predicted": (scores >= threshold).astype("int32")})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(judge, f"doc_id {kind}, score double, predicted int")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The documents whose text scores below ``threshold``, in all their columns."""

    @F.pandas_udf("double")
    def toxicity(text: pd.Series) -> pd.Series:
        return pd.Series(model.scores(text))

    return documents.where(toxicity(documents["text"]) < threshold)
