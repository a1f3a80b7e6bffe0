"""Language-model scores against a dictionary model, and on held-out documents."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import language_model as lm

TEXTS = ["the cat sat on the mat", "The cat ate", None, "", "a b a b a c", "on the mat on the mat", "dog", "the dog sat", "x" * 9000]


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


def test_base_scores_and_pair_model(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lm, "COUNTED_TOKENS", 7)
    docs = spark.createDataFrame([(k, t, 0.5) for k, t in enumerate(TEXTS)], "doc_id long, text string, score double")
    model = lm.train(docs, str(tmp_path / "model"))
    new = spark.createDataFrame([*docs.select("doc_id", "text").collect(), (99, "the zebra sat")], "doc_id long, text string")
    rows = {r.doc_id: r for r in lm.score_texts(new, model).collect()}
    counts = Counter(t for text in TEXTS for t in tokens_of(text))
    size = sum(counts.values())
    for doc_id, text in [*enumerate(TEXTS), (99, "the zebra sat")]:
        r, found = rows[doc_id], [counts[t] for t in tokens_of(text)]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(c > 0 for c in found), size)
        assert r.base_score == pytest.approx(sum(math.log10((c + 1) / (size + len(counts) + 1)) for c in found))
        assert -1000 < r.score < 0


def test_probabilities_sum_to_one(spark, tmp_path):
    """After any word, all known words, the end and one unknown word share the whole probability."""
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    model = lm.LanguageModel(*lm.train(docs, str(tmp_path / "model")))
    every = sorted({t.decode() for text in TEXTS for t in tokens_of(text) if t})
    for before in ["the", "dog", "zebra", "a"]:
        after = [model.probabilities(lm.token_stream(pa.array([f"{before} {w}"]))[0])[1] for w in [*every, "unseen"]]
        end = model.probabilities(lm.token_stream(pa.array([before]))[0])[1]
        assert sum(after) + end == pytest.approx(1, abs=1e-6)


def test_held_out_documents_score_above_single_words(spark, sf_small):
    rows = lm.scored_documents(spark, sf_small).where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_without_training_texts(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = lm.train(empty, str(tmp_path / "none"))
    assert lm.score_texts(empty, model).collect() == []
    row = lm.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and np.isfinite(row.score)


def test_pairs_of_one_word_spread_over_all_shares():
    keys = (np.uint64(7) << np.uint64(32)) | np.sort(np.random.default_rng(2).integers(0, 2**32, 8000, dtype=np.uint64))
    rows = list(lm.pair_shares(keys, np.ones(len(keys), np.int64), 3))
    shares = [np.frombuffer(row.column("keys")[0].as_py(), "<u8") for row in rows]
    assert len(shares) == 8 and max(map(len, shares)) < 1500
    assert np.array_equal(np.sort(np.concatenate(shares)), keys)
