"""The random field against enumeration, its accuracy on held-out texts, and code-switched and odd texts."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from lakeloom.llm import language_crf
from lakeloom.llm.language_crf import document_languages, marginals, predict_languages, train


@pytest.mark.parametrize("stretch", [2, 64])
def test_marginals_match_enumeration(monkeypatch, stretch):
    monkeypatch.setattr(language_crf, "STRETCH", stretch)
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(7, 3)) * 2, rng.normal(size=(3, 3))
    first = np.array([1, 0, 0, 1, 0, 0, 0], bool)
    total, expected, counts = 0.0, np.zeros((7, 3)), np.zeros((3, 3))
    for path in itertools.product(range(3), repeat=7):
        steps = [(path[t - 1], path[t]) for t in range(1, 7) if not first[t]]
        weight = np.exp(sum(scores[t, path[t]] for t in range(7)) + sum(moves[s] for s in steps))
        total += weight
        expected[range(7), path] += weight
        for s in steps:
            counts[s] += weight
    found, moved = marginals(scores, moves, first, want_moves=True)
    np.testing.assert_allclose(found, expected / total, atol=1e-9)
    np.testing.assert_allclose(moved, counts / total, atol=1e-9)


def test_held_out_accuracy(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    rows = document_languages(spark, sf001).collect()
    assert {r.doc_id for r in rows} == set(truth)
    known = [r for r in rows if r.held_out and truth[r.doc_id] and r.lang_pred != "und"]
    assert len(known) > 100
    assert sum(r.lang_pred == truth[r.doc_id] for r in known) / len(known) > 0.95


def test_code_switching_and_odd_texts(spark):
    english, german = "the house and the tree with this thing", "das haus und der baum mit dem ding"
    model = train([(english, "en"), (german, "de")] * 30)
    both = f"{english} {german}".split()
    (found,) = model.label([both])
    picked = [model.languages[k] for k in found.argmax(axis=1)]
    assert picked == ["en"] * 8 + ["de"] * 8
    texts = [english.upper(), None, "", "12 -- 3!", f"{german}. " * 20_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(docs, model).collect()}
    assert [got[i][0] for i in range(5)] == ["en", "und", "und", "und", "de"]
    assert all(0 <= score <= 1 for _, score in got.values())
    untrained = train([])
    assert {r.lang_pred for r in predict_languages(docs, untrained).collect()} == {"und"}
    assert predict_languages(docs.limit(0), model).count() == 0
