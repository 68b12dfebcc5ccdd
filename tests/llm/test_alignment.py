"""Alignment of two vocabularies against a plain version with the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tallyboard.llm.alignment import align
from tallyboard.llm.perfect_hash import PerfectHash, bucket_levels, bucket_of


def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def expected(texts) -> list[tuple]:
    """The result of each text, linking every two tokens whose byte ranges overlap."""
    a, b = Tokenizer.from_file(paths()[0]), sentencepiece.SentencePieceProcessor(model_file=paths()[1])
    a.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in plain)}
    documents = []
    for text in texts:
        wanted = f" {text or ''}".encode()
        ids_a, ids_b = a.encode(wanted.decode(), add_special_tokens=False).ids, b.encode(text or "")
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != wanted or b"".join(bytes_b) != wanted:
            documents.append(([], [], [], ""))
            continue
        ends_a, ends_b = [np.cumsum([len(t) for t in side]).tolist() for side in (bytes_a, bytes_b)]
        links = [
            (ids_a[i], ids_b[j])
            for i, end_a in enumerate(ends_a)
            for j, end_b in enumerate(ends_b)
            if end_a > end_b - len(bytes_b[j]) and end_b > end_a - len(bytes_a[i])
        ]
        groups, low = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            inside = [",".join(str(i) for i, e in zip(ids, ends) if low < e <= end) for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))]
            groups.append("|".join(inside))
            low = end
        documents.append((ids_a, ids_b, links, ";".join(groups)))
    held = Counter(pair for d in documents for pair in set(d[2]))
    highest: dict = {}
    for (token, _), n in held.items():
        highest[token] = max(n, highest.get(token, 0))
    return [
        (len(x), len(y), len(groups.split(";")) if groups else 0, len(links), sum(held[p] == highest[p[0]] for p in links),
         sum(held[p] for p in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for x, y, links, groups in documents
    ]


@pytest.mark.parametrize("held", [100, 4_000_000])
def test_alignment_matches_plain_version(spark, held):
    rng = random.Random(3)
    words = ["the", "Größe", "naïve", "123", "don't", "\n\n", "  ", "<|endoftext|>", "</s>", "日本語", "🙂", "\t", "Straßenbahn", "a▁b", "é"]
    texts = [None, "", " ", "x", "▁", "▁ a", "\0", "the the"] + [" ".join(rng.choices(words[:13], k=rng.randint(1, 40))) for _ in range(60)]
    texts += [" ".join(rng.choices(words, k=30)) for _ in range(20)] + ["the cat " * 300] * 2
    rows = [(i // 2, t, 1) for i, t in enumerate(texts)]
    found = align(spark.createDataFrame(rows, "doc_id long, text string, n_a int"), *paths(), held=held)
    assert Counter(map(tuple, found.collect())) == Counter((r[0], *e) for r, e in zip(rows, expected(texts)))


def test_alignment_of_nothing(spark):
    assert align(spark.createDataFrame([], "doc_id string, text string"), *paths()).count() == 0
    only_empty = spark.createDataFrame([("a", None), (None, "")], "doc_id string, text string")
    assert sorted(map(tuple, align(only_empty, *paths()).collect()), key=str) == [("a", *[0] * 6, ""), (None, *[0] * 6, "")]


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 31, 50_000)) * 32_000
    numbering = PerfectHash([bucket_levels(keys[bucket_of(keys, 7) == b]) for b in range(7)])
    assert numbering.size == len(keys) and np.array_equal(np.sort(numbering(keys)), np.arange(len(keys)))
