"""Remove byte strings that occur more than once in a corpus.

A string of ``LENGTH`` bytes is found by its anchor, the 32-byte gram in it with
the smallest hash, which equal strings share. Only anchors that occur twice are
looked at further: the text around them is ordered as suffixes to the right and
prefixes to the left, and neighbours in these orders tell which strings repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.ordering import same_key, stored
from tallyboard.llm.suffix_sort import common_prefix, deep_shallow_sorted

LENGTH, GRAM = 200, 32
_BLOCK = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)
_ODD = 0x9E3779B97F4A7C15
KEY = ["doc_id", "crc"]


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Anchors:
    """Finds the anchors of all strings of ``length`` bytes in a block of texts."""

    def __init__(self, length: int = LENGTH, gram: int = GRAM):
        self.length, self.gram = length, gram
        self.up, self.down = _powers(_ODD), _powers(pow(_ODD, -1, 1 << 64))

    def _smallest(self, values: np.ndarray, width: int) -> np.ndarray:
        """Minimum of each run of ``width`` values."""
        size = len(values) - width + 1
        padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
        padded[: len(values)] = values
        grid = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(grid, 1).ravel()
        back = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
        return np.minimum(back[:size], ahead[width - 1 : width - 1 + size])

    def find(self, block: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First and last start of each run of strings that share an anchor, the anchor's place and hash.

        ``ends`` has, in order, where each text of the block ends; strings do not cross an end.
        """
        raw = np.frombuffer(block, np.uint8).astype(np.uint64) + np.uint64(1)
        size = len(raw) - self.length + 1
        if size <= 0:
            none = np.zeros(0, np.int64)
            return none, none, none, none
        sums = np.concatenate(([np.uint64(0)], np.cumsum(raw * self.up[: len(raw)], dtype=np.uint64)))
        grams = (sums[self.gram :] - sums[: -self.gram]) * self.down[: len(raw) - self.gram + 1]
        grams ^= grams >> np.uint64(29)
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        grams ^= grams >> np.uint64(32)
        placed = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        anchor = (self._smallest(placed, self.length - self.gram + 1) & _PLACE).astype(np.int64)
        # Strings that run over the end of their text do not count.
        text_end = np.repeat(ends, np.diff(np.concatenate(([0], ends))))[:size]
        anchor[np.arange(size) + self.length > text_end] = -1
        cut = np.flatnonzero(np.diff(anchor)) + 1
        first, last = np.concatenate(([0], cut)), np.concatenate((cut - 1, [size - 1]))
        keep = anchor[first] >= 0
        first, last = first[keep], last[keep]
        return first, last, anchor[first], grams[anchor[first]].view(np.int64)


def _blocks(texts: list[bytes], length: int) -> Iterator[tuple[list[int], list[int], list[int], bytes]]:
    """Texts put together to blocks; long ones in parts that overlap by a string less one byte.

    Gives the texts' numbers, where in the text each part starts, where in the
    block each part ends, and the bytes.
    """
    rows: list[int] = []
    offsets: list[int] = []
    ends: list[int] = []
    held: list[bytes] = []
    total = 0
    for row, text in enumerate(texts):
        step = _BLOCK - length + 1
        for at in range(0, max(len(text) - length + 1, 0), step):
            part = text[at : at + _BLOCK]
            if total + len(part) > _BLOCK:
                yield rows, offsets, ends, b"".join(held)
                rows, offsets, ends, held, total = [], [], [], [], 0
            total += len(part)
            rows.append(row)
            offsets.append(at)
            ends.append(total)
            held.append(part)
    if held:
        yield rows, offsets, ends, b"".join(held)


def _repeated(group: list[tuple[bytes, int]], length: int) -> list[list[tuple[int, int]]]:
    """For different contexts around one anchor, given with the anchor's place: which string starts repeat.

    A string that starts d bytes before its anchor repeats if another context
    agrees with it in the d bytes before and in the rest from the anchor on. The
    sorted orders of both sides number the classes of equal bytes for every d.
    """
    lefts = [c[:at][::-1] for c, at in group]
    rights = [c[at:] for c, at in group]
    low = [length - len(r) for r in rights]
    if len(group) == 2:
        most = min(common_prefix(*lefts), len(lefts[0]), len(lefts[1]))
        least = max(length - common_prefix(*rights), 0)
        return [[(at - most, at - least)] if least <= most else [] for _, at in group]

    distances = np.arange(max(map(len, lefts)) + 1)

    def classes(side: list[bytes], needed: np.ndarray) -> np.ndarray:
        order = deep_shallow_sorted(list(set(side)))
        shared = np.array([-1] + [common_prefix(a, b) for a, b in zip(order, order[1:])])
        number = np.cumsum(shared[:, None] < needed[None, :], 0)
        place = {text: i for i, text in enumerate(order)}
        return number[[place[text] for text in side]]

    both = classes(lefts, distances) * (len(group) + 1) + classes(rights, length - distances)
    sizes, lows = np.array([len(x) for x in lefts]), np.array(low)
    outside = (distances[None, :] > sizes[:, None]) | (distances[None, :] < lows[:, None])
    both = np.where(outside, -1 - np.arange(len(group))[:, None], both)
    order = np.argsort(both, 0, kind="stable")
    ranked = np.take_along_axis(both, order, 0)
    equal = np.zeros((len(group) + 1, len(distances)), bool)
    equal[1:-1] = ranked[1:] == ranked[:-1]
    found = np.zeros_like(both, bool)
    np.put_along_axis(found, order, equal[1:] | equal[:-1], 0)
    out = []
    for (_, at), row in zip(group, found):
        edge = np.flatnonzero(np.diff(np.concatenate(([0], row.astype(np.int8), [0]))))
        out.append([(at - int(b) + 1, at - int(a)) for a, b in zip(edge[::2], edge[1::2])])
    return out


def _packed(documents: DataFrame) -> DataFrame:
    """The documents' key columns and compressed texts, which take a third of the room between tasks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1)
        for b in batches:
            for i in range(0, b.num_rows, 500):
                part = b.slice(i, 500)
                texts = [press.compress((t or "").encode("utf-8", "replace")) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("crc"), pa.array(texts, pa.binary())], [*KEY, "packed"])

    return documents.mapInArrow(pack, f"{_key_schema(documents)}, packed binary")


def _key_schema(documents: DataFrame) -> str:
    return f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, crc long"


def _anchors(documents: DataFrame, length: int, gram: int) -> DataFrame:
    """A row for each run of strings with one anchor: where they start, the anchor's hash, and one of all their bytes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Anchors(length, gram)
        for b in batches:
            for i in range(0, b.num_rows, 500):
                part = b.slice(i, 500)
                texts = [(t or "").encode("utf-8", "replace") for t in part.column("text").to_pylist()]
                for rows, offsets, ends, block in _blocks(texts, length):
                    first, last, at, gram_hash = finder.find(block, np.array(ends))
                    piece = np.searchsorted(ends, first, side="right")
                    row = pa.array(np.array(rows)[piece])
                    shift = np.array(offsets)[piece] - np.array([0, *ends[:-1]])[piece]
                    whole = [xxhash.xxh3_64_intdigest(block[a : z + length]) for a, z in zip(first.tolist(), last.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("doc_id").take(row),
                            part.column("crc").take(row),
                            *[pa.array(x + shift) for x in (first, last, at)],
                            pa.array(gram_hash),
                            pa.array(np.array(whole, np.uint64).view(np.int64)),
                        ],
                        [*KEY, "first", "last", "at", "gram", "context"],
                    )

    columns = "first long, last long, at long, gram long, context long"
    return documents.mapInArrow(scan, f"{_key_schema(documents)}, {columns}")


def repeated_starts(documents: DataFrame, length: int = LENGTH, gram: int = GRAM, crowd: int = 20_000) -> DataFrame:
    """first and last start of the runs of strings that start elsewhere too, by doc_id and crc.

    Contexts with equal bytes are counted, not compared. Different contexts of
    one anchor are sorted in one task, up to ``crowd`` of them; where a passage
    has more surroundings than that, its strings are counted one by one instead,
    which spreads over all tasks.
    """
    anchors = _anchors(documents, length, gram)
    twice = anchors.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    shared = stored(anchors.join(twice, "gram"), "anchors")
    contexts = shared.groupBy("gram", "context").agg(F.count("*").alias("n"), F.min(F.struct(*KEY, "first", "last", "at")).alias("one"))
    contexts = stored(contexts, "contexts")
    several = contexts.where("n > 1").select("gram", "context")
    whole = shared.join(several, ["gram", "context"]).select(*KEY, "first", "last")

    surroundings = contexts.groupBy("gram").agg(F.count("*").alias("around")).where("around > 1")
    wanted = (
        contexts.join(surroundings, "gram")
        .select("one.*", "gram", "around")
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("first", "last", "at", "gram", "around")).alias("places"))
    )
    packed = _packed(documents)
    texts = packed.join(wanted, same_key(packed, wanted, KEY)).select(*[packed[k] for k in KEY], "packed", "places")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for b in batches:
            for i in range(b.num_rows):
                text = unpack.decompress(b.column("packed")[i].as_py())
                places = b.column("places")[i].values
                first, last = places.field("first").to_pylist(), places.field("last").to_pylist()
                bytes_ = [text[a : z + length] for a, z in zip(first, last)]
                row = pa.array([i] * len(places))
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id").take(row), b.column("crc").take(row), *[places.field(k) for k in ("first", "at", "gram", "around")], pa.array(bytes_, pa.binary())],
                    [*KEY, "first", "at", "gram", "around", "bytes"],
                )

    columns = "first long, at long, gram long, around long, bytes binary"
    pieces = stored(texts.mapInArrow(cut, f"{_key_schema(documents)}, {columns}"), "pieces")
    spans = f"{_key_schema(documents)}, first long, last long"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: list[dict]) -> list[tuple]:
            group = [(r["bytes"], r["at"] - r["first"]) for r in rows]
            return [(r["doc_id"], r["crc"], r["first"] + a, r["first"] + z) for r, found in zip(rows, _repeated(group, length)) for a, z in found]

        group: list[dict] = []
        for b in batches:
            out = []
            for r in b.to_pylist():
                if group and group[0]["gram"] != r["gram"]:
                    out += result(group) if len(group) > 1 else []
                    group = []
                group.append(r)
            yield _rows(out, b)
        if len(group) > 1:
            yield _rows(result(group), b)

    def _rows(out: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
        types = [like.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.int64()]
        columns = list(zip(*out)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*KEY, "first", "last"])

    sorted_out = pieces.where(F.col("around") <= crowd).repartition("gram").sortWithinPartitions("gram").mapInArrow(compare, spans)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                text, first = b.column("bytes")[i].as_py(), b.column("first")[i].as_py()
                starts = range(len(text) - length + 1)
                row = pa.array([i] * len(starts))
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id").take(row), b.column("crc").take(row), pa.array([first + s for s in starts]), pa.array([xxhash.xxh3_128_digest(text[s : s + length]) for s in starts])],
                    [*KEY, "first", "string"],
                )

    strings = pieces.where(F.col("around") > crowd).mapInArrow(single, f"{_key_schema(documents)}, first long, string binary")
    again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    counted = strings.join(again, "string").select(*KEY, "first", F.col("first").alias("last"))
    return whole.union(sorted_out).union(counted)


def without_repeats(documents: DataFrame, length: int = LENGTH, gram: int = GRAM, crowd: int = 20_000) -> DataFrame:
    """What is left of every text when all bytes of strings that start elsewhere too are removed.

    Every string of ``length`` UTF-8 bytes within a text counts, judged on the
    texts as they came, overlaps included. Returns doc_id, n_bytes, n_removed,
    n_spans (runs removed) and kept, the remaining bytes. NULL is an empty text;
    rows that repeat a doc_id and text repeat each other; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", F.crc32(text).alias("crc"), text.alias("text"))
    runs = repeated_starts(rows, length, gram, crowd).groupBy(*KEY).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    packed = _packed(rows)
    joined = packed.join(runs, same_key(packed, runs, KEY), "left").select(packed["doc_id"], "packed", "runs")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for b in batches:
            for i in range(0, b.num_rows, 500):
                part, out = b.slice(i, 500), []
                for blob, found in zip(part.column("packed").to_pylist(), part.column("runs")):
                    raw = unpack.decompress(blob)
                    spans: list[list[int]] = []
                    if found.is_valid:
                        first, last = (found.values.field(k).to_numpy() for k in ("first", "last"))
                        order = np.argsort(first, kind="stable")
                        for a, z in zip(first[order].tolist(), (last[order] + length).tolist()):
                            if spans and a <= spans[-1][1]:
                                spans[-1][1] = max(spans[-1][1], z)
                            else:
                                spans.append([a, z])
                    edges = [0, *[x for s in spans for x in s], len(raw)]
                    kept = b"".join([raw[a:z] for a, z in zip(edges[::2], edges[1::2])])
                    out.append((len(raw), len(raw) - len(kept), len(spans), kept))
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
