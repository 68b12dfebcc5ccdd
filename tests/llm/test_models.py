"""Toxicity, tokens, nearest vectors, the language model and the archive audit."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyboard.llm import toxicity
from tallyboard.llm.bpe import WordPieceEncoder, encode_documents
from tallyboard.llm.fixity import audit
from tallyboard.llm.hmm import Hmm, _train, expected_counts, log_likelihood, score_documents
from tallyboard.llm.nearest import nearest
from tallyboard.llm.suffix_sort import deep_shallow_sorted
from tallyboard.llm.warc import read_archive, write_archive


def test_suffixes_are_sorted():
    rng = random.Random(1)
    base = bytes(rng.choices(b"ab", k=300))
    strings = list({base[i : i + n] for i in range(150) for n in (3, 40, 120)} | {base[:n] for n in range(60)} | {b"\0", b"\0\0", b""})
    assert deep_shallow_sorted(strings) == sorted(strings)
    assert deep_shallow_sorted(strings, shallow=0) == sorted(strings)


@pytest.fixture(scope="module")
def marked(spark):
    """Made-up texts, the toxic ones with a few made-up insults."""
    rng = random.Random(3)
    syllables = ["ta", "ri", "mon", "sel", "ku", "ven", "dor", "li"]
    rows = []
    for i in range(900):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(15, 150))]
        if toxic := i % 4 == 0:
            for _ in range(len(words) // 20 + 1):
                words[rng.randrange(len(words))] = rng.choice(["zwackbrain", "Gruffhead!", "flobwit"])
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()


def test_toxicity_held_out(spark, marked):
    model = toxicity.fit(marked.select("doc_id", "text"), marked.where("doc_id % 3 > 0").select("doc_id", "toxic"))
    got = toxicity.score(marked, model).join(marked, "doc_id").where("doc_id % 3 = 0")
    wrong = got.where("predicted <> toxic").count()
    assert wrong <= 0.05 * got.count()
    spelt = model.scores(["ri flobwitt ku " + "ta ri " * 5, "ri montari ku " + "ta ri " * 5])
    assert spelt[0] > spelt[1]
    odd = spark.createDataFrame([(1, None, 0), (1, None, 0), (2, "", 1), (None, "flobwit " * 40_000, 1)], marked.schema)
    assert toxicity.score(odd, model).where("score between 0 and 1").count() == 4
    assert toxicity.score(odd.limit(0), model).count() == 0
    assert toxicity.drop_toxic(marked, model).columns == marked.columns
    flat = toxicity.fit(marked, marked.limit(0).select("doc_id", "toxic"))
    assert list(flat.scores(["a", None])) == [pytest.approx(0.1)] * 2


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library, own = Tokenizer.from_file(path), WordPieceEncoder(open(path, encoding="utf-8").read())
    rng = random.Random(7)
    letters = "abcABst'é́ßΣσİ½²\n\t.,!?<|>01日한👍‍ \x85\x1c"
    texts = ["".join(rng.choices(letters, k=40)) for _ in range(500)]
    texts += ["", "a<|endoftext|>b", "<|ENDOFTEXT|>", "It's we'LL 'd", "a" * 20_000, "ΑΣ σας"]
    for text in texts:
        there = library.encode(text, add_special_tokens=False).ids
        assert list(own.encode(text)) == there
        assert own.decode(there) == library.decode(there, skip_special_tokens=False)
    df = spark.createDataFrame([*enumerate(texts), (None, None), (None, None)], "doc_id long, text string")
    got = encode_documents(df, path).collect()
    assert len(got) == len(texts) + 2
    assert all(r.ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids for r in got if r.doc_id is not None)
    assert encode_documents(df.limit(0), path).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 16))
    x[100:400] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5001, [0.0] * 16), (5100, [math.nan] * 16), (5200, [None] * 16), (5300, [1.0]), (None, [1.0] * 16), rows[7]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in nearest(df, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert sorted(got) == list(range(0, 3000, 100))
    found = 0
    for q, near in got.items():
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(3000), d)) if i != q][:10]
        assert len(near) == 10 and near == sorted(near) and all(s == pytest.approx(d[i], abs=1e-12) for s, i in near)
        found += len({i for _, i in near} & set(best))
    assert found >= 0.9 * 10 * len(got)
    assert [i for _, i in got[200]] == [i for i in range(100, 111) if i != 200][:10]
    few = nearest(df.where("vec_id < 4"), F.col("vec_id") % 100 == 0)
    assert few.count() == 3
    assert nearest(df.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_vectors_of_each_length_are_searched(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=3 if i % 3 else 2).tolist()) for i in range(60)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=4).collect()
    assert len(found) == 24
    for query, x in rows[::10]:
        near = sorted((math.dist(x, y), i) for i, y in rows if i != query and len(y) == len(x))[:4]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == [i for _, i in near]


def _path_sums(model, sequence):
    """Probability of a sequence by summing over all state paths."""
    state = model.start * model.emit[sequence[0]]
    for s in sequence[1:]:
        state = (state @ model.move) * model.emit[s]
    return state.sum()


def test_forward_recursion_and_training():
    rng = np.random.default_rng(2)
    share = np.full(6, 1 / 6)
    # Two kinds of made-up sequences, each with its own half of the classes.
    data = [rng.integers(0, 3, n) + 3 * (n % 2) for n in rng.integers(1, 40, 300)]
    model = Hmm.seeded(2, share, 1)
    assert np.allclose(10 ** log_likelihood(model, data[:20]), [_path_sums(model, s) for s in data[:20]])
    totals = []
    for _ in range(15):
        totals.append(log_likelihood(model, data).sum())
        counts = expected_counts(model, data)
        assert counts[:2].sum() == pytest.approx(len(data)) and counts[6:].sum() == pytest.approx(sum(map(len, data)))
        model = Hmm.estimated(counts, 2, share)
    assert totals[-1] > totals[0] + 50


def test_training_counts_moves_between_windows():
    rng = np.random.default_rng(4)
    data = [rng.integers(0, 6, n) for n in (1, 5, 9, 10, 11, 40, 40, 57)]
    model = Hmm.seeded(3, np.full(6, 1 / 6), 1)
    whole = expected_counts(model, data, window=100)
    assert whole[:3].sum() == pytest.approx(len(data))
    assert whole[3:12].sum() == pytest.approx(sum(len(s) - 1 for s in data))
    for window in (1, 5, 10):
        assert np.allclose(expected_counts(model, data, window=window), whole)


def test_every_training_pass_counts_all_texts_in_full(spark):
    """The second half of a long made-up text has classes that occur nowhere else."""
    rng = np.random.default_rng(3)
    share = np.full(6, 1 / 6)
    data = [rng.integers(0, 3, n) for n in (20_000, 50, 7)]
    data[0] = np.concatenate([data[0], data[0] + 3])
    rows = [(i, s.astype("<u2").tobytes()) for i, s in enumerate(data)]
    got = _train(spark.createDataFrame(rows, "row long, classes binary"), Hmm.seeded(2, share, 1), share, 6)
    model = Hmm.seeded(2, share, 1)
    for _ in range(6):
        model = Hmm.estimated(expected_counts(model, data), 2, share)
    assert np.allclose(got.move, model.move) and np.allclose(got.emit, model.emit)


def test_language_model_scores(spark):
    rng = random.Random(8)
    speech = [["the", "of", "and", "Or"], ["der", "und", "die", "ein"]]
    texts = [" ".join(rng.choices(speech[i % 2], k=rng.randint(0, 60)) + [f"w{rng.randrange(200)}"]) for i in range(200)]
    rows = [*enumerate(texts), (200, None), (201, ""), (201, ""), (202, "the " * 50_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = score_documents(df, F.col("doc_id") % 5 != 1, states=3, own=5, shared=20, head=50, passes=27).collect()
    assert len(got) == len(rows)
    said = [(i, [*(t or "").lower().split(), None]) for i, t in rows]
    c = Counter(w for i, t in said if i % 5 != 1 for w in t)
    n, v = sum(c.values()), len(c)
    expected = {i: (len(t), sum(c[w] > 0 for w in t), sum(math.log10((c[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t)) for i, t in said}
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens) == (*expected[r.doc_id][:2], n)
        assert r.base_score == pytest.approx(expected[r.doc_id][2]) and r.score < 0
    held = [r for r in got if not r.training and r.doc_id < 200]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert score_documents(df, F.lit(False), passes=1).count() == len(rows)
    assert score_documents(df.limit(0), F.lit(True), passes=1).count() == 0


def test_archive_round_trip_and_audit(spark, tmp_path):
    pages = [(i, f"http://x/{i}", "<p>\r\n\r\n" + "ä" * (i * 37 % 900)) for i in range(400)] + [(None, None, None), (400, "u\nv", "WARC/1.1")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3, "page_id").sortWithinPartitions("page_id")
    df = df.cache()
    day = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    write_archive(df, str(tmp_path / "one"), day)
    # One letter of some made-up pages changes in the copy.
    write_archive(df.withColumn("html", F.when(F.col("page_id") % 50 == 7, F.concat(F.lit("#"), F.substring("html", 2, 9999))).otherwise(F.col("html"))), str(tmp_path / "two"), day)
    records = spark.read.text(str(tmp_path / "one"), lineSep="\r\n")
    assert records.where("value = 'WARC-Date: 2026-01-02T03:04:05Z'").count() == len(pages)
    one, two = read_archive(spark, str(tmp_path / "one")), read_archive(spark, str(tmp_path / "two"))
    assert one.count() == len(pages)
    found = audit(one, two, span=1 << 10).collect()
    assert {r.record_id for r in found} == {f"urn:page:{i}" for i in range(7, 400, 50)} and {r.state for r in found} == {"changed"}
    assert audit(one, one, span=1 << 10).count() == 0
    lost = audit(one, two.where("record_id <> 'urn:page:11'"), span=1 << 10).where("state = 'missing'").collect()
    assert [r.record_id for r in lost] == ["urn:page:11"]
    assert audit(one.limit(0), two.limit(0)).count() == 0
    assert audit(one, two.limit(0)).count() == len(pages)
