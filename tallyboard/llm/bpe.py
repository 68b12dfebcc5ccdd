"""Byte-pair encoding by forced boundaries, and decoding.

Two neighbouring bytes that no vocabulary token holds side by side can never end
up in one token. Words are cut at every such pair, the fragments are merged
independently and their tokens put together.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from tokenizers.models import BPE


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary: printable Latin-1 as it is, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


# Letters and digits up to U+024F, where lower-casing and normal form are the
# same in every Unicode version; other texts take the general expressions.
_SIMPLE = re.compile("[\t\n\r -~ -ɏ]*")
_RANGE = [chr(c) for c in range(0x250)]
_L = "".join(re.escape(c) for c in _RANGE if unicodedata.category(c)[0] == "L")
_N = "".join(re.escape(c) for c in _RANGE if unicodedata.category(c)[0] == "N")
_SHORT = "'s|'t|'re|'ve|'m|'ll|'d"


class WordPieceEncoder:
    """Encoder and decoder for a byte-level BPE vocabulary with word-end tokens, read from its JSON file.

    The vocabulary normalises to NFC and lower case, splits words by its own
    pattern and drops white space, so decoding gives the tokens with a space
    between them. Strings of special tokens in a text become those tokens.
    """

    def __init__(self, content: str, cached: int = 200_000):
        spec = json.loads(content)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in (self.ids | self.special).items()}
        self.tokens = [names.get(i, "") for i in range(max(names) + 1)]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.inner = BPE(vocab=self.ids, merges=merges)
        self.final = BPE(vocab=self.ids, merges=merges, end_of_word_suffix=self.end)
        self.letters = _byte_letters()
        within = [t.removesuffix(self.end) for t in self.ids]
        self.joined = {pair for t in within for pair in zip(t, t[1:])}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.simple_word = re.compile(f"{_SHORT}|[{_L}]+|[{_N}]|[^\\s{_L}{_N}]+")
        self.any_word = regex.compile(rf"{_SHORT}|[\p{{L}}]+|[\p{{N}}]|[^\s\p{{L}}\p{{N}}]+")
        self.word = lru_cache(cached)(self._word)

    def fragments(self, letters: str) -> list[str]:
        """The word cut at every pair of bytes that no token holds."""
        cuts = [i for i, pair in enumerate(zip(letters, letters[1:]), 1) if pair not in self.joined]
        if not cuts:
            return [letters]
        return [letters[a:b] for a, b in zip([0, *cuts], [*cuts, len(letters)])]

    def _word(self, word: str) -> tuple[int, ...]:
        letters = "".join([self.letters[b] for b in word.encode("utf-8", "replace")])
        *inner, last = self.fragments(letters)
        return tuple([t.id for f in inner for t in self.inner.tokenize(f)] + [t.id for t in self.final.tokenize(last)])

    def _words(self, text: str) -> list[str]:
        if _SIMPLE.fullmatch(text):
            return self.simple_word.findall(text.lower())
        text = "".join([c.lower() for c in unicodedata.normalize("NFC", text)])
        return self.any_word.findall(text)

    def encode(self, text: str | None) -> array:
        """The ids of the whole text; NULL counts as empty."""
        ids = array("I")
        for part in self.split_special.split(text or "") if self.split_special else [text or ""]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                words = self._words(part)
                # Very long words would crowd the cache out of memory.
                look = self.word if max(map(len, words), default=0) < 64 else self._word
                ids.extend(chain.from_iterable(map(look, words)))
        return ids

    def decode(self, ids) -> str:
        """The tokens with a space between each two; special tokens are kept."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in ids])


def encode_documents(documents: DataFrame, vocabulary: str, with_ids: bool = True) -> DataFrame:
    """Encode every whole text, decode it again, and digest both.

    Returns doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit
    integers), decoded_sha256 (UTF-8) and, ``with_ids``, the token ids. NULL is
    an empty text; repeated rows are encoded each; other columns are ignored.
    ``vocabulary`` is the path of the JSON file, which goes to every executor.
    """
    documents.sparkSession.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rsplit("/", 1)[-1]
    columns = ["n_tokens", "ids_sha256", "decoded_sha256"]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            coder = WordPieceEncoder(file.read())
        for b in batches:
            for i in range(0, len(b), 1000):
                part, rows, kept = b.iloc[i : i + 1000], [], []
                for text in part["text"]:
                    ids = coder.encode(text)
                    little = np.asarray(ids, "<u4").tobytes()
                    decoded = coder.decode(ids).encode()
                    rows.append((len(ids), hashlib.sha256(little).hexdigest(), hashlib.sha256(decoded).hexdigest()))
                    kept.append(np.asarray(ids, np.int32))
                out = pd.DataFrame(rows, columns=columns).assign(doc_id=part["doc_id"].values)
                yield out.assign(ids=kept) if with_ids else out

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select("doc_id", "text").mapInPandas(encode, schema + ", ids array<int>" * with_ids)
