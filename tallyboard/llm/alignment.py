"""Align the tokens of two vocabularies, and count which tokens meet across a corpus.

Both vocabularies cut the same bytes, so tokens whose byte ranges overlap are
linked. The distinct pairs of linked tokens get a minimal perfect hash; tasks add
document counts up in dense vectors indexed by it, and the vectors are summed in
a tree. A second pass aligns the documents again and looks its pairs up, checking
each against the key stored at its number.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.bpe import _byte_letters
from tallyboard.llm.ordering import stored
from tallyboard.llm.perfect_hash import PerfectHash, bucket_levels, bucket_of

# How byte-level vocabularies of this kind split text before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RUN_BYTES = 2_000_000
SECTION = 1 << 16


class ByteVocabulary:
    """A byte-level BPE vocabulary from its JSON file; strings of special tokens are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"] for t in spec["added_tokens"]}
        letters = {letter: byte for byte, letter in _byte_letters().items()}
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.tokens = [b""] * (max(spec["model"]["vocab"].values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self._coder = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._coder.encode_ordinary(" " + text) for text in texts]


class PieceVocabulary:
    """A sentencepiece vocabulary, which puts a space in front of a text itself."""

    def __init__(self, path: str):
        self._coder = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self._coder.get_piece_size())
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if self._coder.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, map(self._coder.id_to_piece, ids))
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._coder.encode(texts, num_threads=1)


@lru_cache(1)
def _vocabularies(byte_vocabulary: str, piece_vocabulary: str) -> tuple[ByteVocabulary, PieceVocabulary]:
    """Both vocabularies, kept for the later tasks of a worker."""
    return ByteVocabulary(byte_vocabulary), PieceVocabulary(piece_vocabulary)


@dataclass
class Widths:
    """Token lengths in bytes of both vocabularies."""

    a: np.ndarray
    b: np.ndarray

    @property
    def kinds(self) -> tuple[str, str]:
        """The narrowest integer types that hold the ids."""
        return tuple(np.min_scalar_type(len(w)).str for w in (self.a, self.b))


class Run:
    """Some documents' tokens side by side, with every overlap of an A and a B token as one link.

    Each link ends where either token ends, so the links are the stretches between the ends of both.
    """

    def __init__(self, batch: pa.RecordBatch, widths: Widths):
        kinds = widths.kinds
        ids = [[np.frombuffer(v or b"", kind) for v in batch[c].to_pylist()] for c, kind in zip(("a", "b"), kinds)]
        self.counts = [np.array([len(v) for v in side], np.int64) for side in ids]
        self.a, self.b = [np.concatenate(side).astype(np.int64) for side in ids]
        ends = np.cumsum(widths.a[self.a]), np.cumsum(widths.b[self.b])
        at = np.zeros((2, int(ends[0][-1]) + 1 if len(self.a) else 1), bool)
        at[0, ends[0]] = at[1, ends[1]] = True
        both = at[0] & at[1]
        self.last_a, self.last_b = both[ends[0]], both[ends[1]]
        stretch = np.flatnonzero(at[0] | at[1])
        closes = at[:, stretch]
        self.link_a, self.link_b = np.cumsum(closes, axis=1) - closes
        self.pairs = self.a[self.link_a] * len(widths.b) + self.b[self.link_b]
        self.document = np.repeat(np.arange(len(batch)), self.counts[0])[self.link_a]

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """The links' ``values`` summed in each document."""
        return totals(values, np.bincount(self.document, minlength=len(self.counts[0])))


def totals(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive ``values``, as many of them as ``sizes`` says."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about RUN_BYTES, or one row where that is longer."""
    for batch in batches:
        size = sum(pc.fill_null(pc.binary_length(batch[c]), 0).to_numpy() for c in ("a", "b"))
        run = np.cumsum(size) // RUN_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _encode(name_a: str, name_b: str, widths: Widths) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _vocabularies(SparkFiles.get(name_a), SparkFiles.get(name_b))
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                texts = [text or "" for text in part["text"].to_pylist()]
                columns: tuple[list, list] = ([], [])
                for text, ids_a, ids_b in zip(texts, a.encode(texts), b.encode(texts)):
                    wanted = f" {text}".encode()
                    same = text and all(b"".join(map(v.tokens.__getitem__, ids)) == wanted for v, ids in ((a, ids_a), (b, ids_b)))
                    for column, ids, kind in zip(columns, (ids_a, ids_b), widths.kinds):
                        column.append(np.array(ids, kind).tobytes() if same else None)
                tokens = [pa.array(c, pa.binary()) for c in columns]
                yield pa.record_batch([part["row"], part["doc_id"], *tokens], ["row", "doc_id", "a", "b"])

    return encode


def _count_pairs(widths: Widths, most: int = 1_000_000) -> Callable:
    """Distinct pairs with the number of documents that link them, added up within the task."""

    def added(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(pairs, kind="stable")
        pairs, counts = pairs[order], counts[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        return pairs[first], np.add.reduceat(counts, first) if len(first) else counts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _runs(batches):
            run = Run(batch, widths)
            # Sorted by pair, then document: repeats within a document lie side by side.
            once = np.unique(run.pairs * len(batch) + run.document) // len(batch)
            held = added(np.concatenate([held[0], once]), np.concatenate([held[1], np.ones(len(once), np.int64)]))
            if len(held[0]) > most:
                yield pa.record_batch([*held], ["pair", "count"])
                held = held[0][:0], held[1][:0]
        yield pa.record_batch([*held], ["pair", "count"])

    return count


def _build(buckets: int) -> Callable:
    """The levels of the perfect hash for each bucket of pairs; a task has its buckets whole."""
    schema = pa.schema([("bucket", pa.int64()), ("pairs", pa.binary()), ("levels", pa.list_(pa.binary()))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.concatenate([np.zeros(0, np.int64), *[b["pair"].to_numpy() for b in batches]])
        pairs = pairs[np.argsort(bucket_of(pairs, buckets), kind="stable")]
        numbers, starts = np.unique(bucket_of(pairs, buckets), return_index=True)
        for number, keys in zip(numbers.tolist(), np.split(pairs, starts[1:])):
            levels = [level.tobytes() for level in bucket_levels(keys)]
            yield pa.RecordBatch.from_pylist([{"bucket": number, "pairs": keys.tobytes(), "levels": levels}], schema)

    return build


def _numbered(pairs: DataFrame, bucket_size: int = 20_000) -> tuple[PerfectHash, np.ndarray]:
    """A perfect hash of the distinct ``pairs``, and the pair at each of its numbers."""
    buckets = pairs.count() // bucket_size + 1
    built = pairs.repartition(bucket_of(F.col("pair"), buckets)).mapInArrow(
        _build(buckets), "bucket long, pairs binary, levels array<binary>"
    )
    levels: list[list[np.ndarray]] = [[] for _ in range(buckets)]
    keys = [np.zeros(0, np.int64)]
    for row in built.toArrow().to_pylist():
        levels[row["bucket"]] = [np.frombuffer(level, bool) for level in row["levels"]]
        keys.append(np.frombuffer(row["pairs"], np.int64))
    number_of = PerfectHash(levels)
    pair_at = np.full(number_of.size + 1, -1, np.int64)
    keys = np.concatenate(keys)
    pair_at[number_of(keys)] = keys
    return number_of, pair_at


_VECTORS = pa.schema([("section", pa.int64()), ("counts", pa.binary())])


def _vectors(sections: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch([list(sections), [v.tobytes() for v in sections.values()]], schema=_VECTORS)


def _fill(number_of) -> Callable:
    """Add the task's counts up in a dense vector indexed by the pairs' numbers, cut into sections."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros((number_of.value.size // SECTION + 1, SECTION), np.int64)
        for batch in batches:
            np.add.at(vector.ravel(), number_of.value(batch["pair"].to_numpy()), batch["count"].to_numpy())
        yield _vectors({i: v for i, v in enumerate(vector) if v.any()})

    return fill


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum vectors of the same section; rows come sorted by section."""
    section, total = -1, np.zeros(SECTION, np.int64)
    for batch in batches:
        for number, counts in zip(batch["section"].to_pylist(), batch["counts"].to_pylist()):
            if number != section:
                if section >= 0:
                    yield _vectors({section: total})
                section, total = number, np.zeros(SECTION, np.int64)
            total += np.frombuffer(counts, np.int64)
    if section >= 0:
        yield _vectors({section: total})


def _tree_sum(counted: DataFrame, number_of: PerfectHash, branches: int = 16) -> np.ndarray:
    """The corpus-wide count at every number: vectors of tasks are summed by branch, then over all branches."""
    shared = counted.sparkSession.sparkContext.broadcast(number_of)
    vectors = counted.mapInArrow(_fill(shared), "section long, counts binary")
    for node in ([F.spark_partition_id() % branches], []):
        dealt = vectors.repartition("section", *node).sortWithinPartitions("section")
        vectors = dealt.mapInArrow(_add, "section long, counts binary")
    total = np.zeros((number_of.size // SECTION + 1, SECTION), np.int64)
    for row in vectors.toArrow().to_pylist():
        total[row["section"]] = np.frombuffer(row["counts"], np.int64)
    return total.ravel()[: number_of.size + 1]


@dataclass
class Counts:
    """Document counts of pairs by their number, each beside the pair it belongs to."""

    number_of: PerfectHash
    pair_at: np.ndarray
    counts: np.ndarray

    def __call__(self, pairs: np.ndarray) -> np.ndarray:
        """Counts of the pairs; 0 for a pair that is not among the counted ones."""
        number = self.number_of(pairs)
        return np.where(self.pair_at[number] == pairs, self.counts[number], 0)


@lru_cache(2)
def _names(size: int, marks: str) -> np.ndarray:
    """Every id in decimal followed by either of two marks."""
    return np.array([[f"{i}{m}".encode() for m in marks] for i in range(size)])


def _digests(run: Run, names: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """Of ``a1,a2|b1;a3|b2,b3`` for each document: a group reaches from one end that A and B share to the next."""
    ends_a, ends_b = [np.concatenate([[0], np.flatnonzero(last) + 1]) for last in (run.last_a, run.last_b)]
    group_a, group_b = np.cumsum(run.last_a) - run.last_a, np.cumsum(run.last_b) - run.last_b
    written = np.empty(len(run.a) + len(run.b), np.promote_types(names[0].dtype, names[1].dtype))
    written[np.arange(len(run.a)) + ends_b[group_a]] = names[0][run.a, run.last_a.astype(int)]
    written[np.arange(len(run.b)) + ends_a[group_b + 1]] = names[1][run.b, run.last_b.astype(int)]
    cuts = np.cumsum(run.counts[0] + run.counts[1]).tolist()
    texts = [written[i:j].tobytes().replace(b"\0", b"")[:-1] for i, j in zip([0, *cuts], cuts)]
    return [hashlib.sha256(t).hexdigest() if t else "" for t in texts]


def _look_up(widths: Widths, counts, highest: np.ndarray, describe: bool) -> Callable:
    """Align documents again and look their pairs up; what does not depend on the counts only if ``describe``."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = _names(len(widths.a), ",|"), _names(len(widths.b), ",;")
        for batch in _runs(batches):
            run = Run(batch, widths)
            found = counts.value(run.pairs)
            best = (found > 0) & (found == highest[run.pairs // len(widths.b)])
            about, text = [np.zeros(len(batch), np.int64)] * 4, [""] * len(batch)
            if describe:
                links = run.per_document(np.ones(len(run.pairs), np.int64))
                about, text = [*run.counts, totals(run.last_a, run.counts[0]), links], _digests(run, names)
            sums = [run.per_document(best), run.per_document(found)]
            yield pa.record_batch([batch["row"], batch["doc_id"], *about, *sums, text], ["row", "doc_id", *_SUMS, "groups_sha256"])

    return look_up


_SUMS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def align(documents: DataFrame, byte_vocabulary: str, piece_vocabulary: str, held: int = 4_000_000) -> DataFrame:
    """How two vocabularies cut every document, and how usual its links are in the corpus.

    Returns doc_id; ``n_a`` and ``n_b`` tokens of the byte-level and the piece
    vocabulary; ``n_groups`` between shared ends; ``n_links`` of overlapping
    tokens; ``n_best``, those as frequent as any of their A token; ``count_sum``,
    the documents that hold each link's pair, summed; and a digest of the groups.
    A text that is NULL, empty or not restored exactly by both has zeros and an
    empty digest. Every row counts as a document of its own; other columns are ignored.

    The paths name the vocabulary files, which go to every executor. Tasks hold
    the counts of at most about ``held`` pairs (28 bytes each); of more, each part
    takes a pass of its own over the token ids.
    """
    sc = documents.sparkSession.sparkContext
    for path in (byte_vocabulary, piece_vocabulary):
        sc.addFile(path)
    names = [p.rstrip("/").rsplit("/", 1)[-1] for p in (byte_vocabulary, piece_vocabulary)]
    both = _vocabularies(*map(SparkFiles.get, names))
    widths = Widths(*[np.array([len(t) for t in v.tokens], np.int64) for v in both])

    key = f"row long, doc_id {documents.schema['doc_id'].dataType.simpleString()}"
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    encoded = stored(rows.mapInArrow(_encode(*names, widths), f"{key}, a binary, b binary"), "token-ids")
    counted = stored(encoded.select("a", "b").mapInArrow(_count_pairs(widths), "pair long, count long"), "pair-counts")
    distinct = stored(counted.select("pair").distinct(), "pairs")

    parts = distinct.count() // held + 1
    counts = []
    highest = np.zeros(len(widths.a), np.int64)
    for part in range(parts):
        here = F.col("pair") % parts == part
        number_of, pair_at = _numbered(distinct.where(here))
        found = Counts(number_of, pair_at, _tree_sum(counted.where(here), number_of))
        np.maximum.at(highest, pair_at[:-1] // len(widths.b), found.counts[:-1])
        counts.append(sc.broadcast(found))
    schema = f"{key}, {', '.join(f'{c} long' for c in _SUMS)}, groups_sha256 string"
    passes = [encoded.mapInArrow(_look_up(widths, c, highest, i == 0), schema) for i, c in enumerate(counts)]
    if parts == 1:
        return passes[0].drop("row")
    sums = [F.sum(c).alias(c) for c in _SUMS]
    return (
        reduce(DataFrame.union, passes)
        .groupBy("row")
        .agg(F.first("doc_id").alias("doc_id"), *sums, F.max("groups_sha256").alias("groups_sha256"))
        .drop("row")
    )
