"""Quality scores: held-out accuracy, odd rows and missing labels."""

from __future__ import annotations

import random
from string import ascii_lowercase

from pyspark.sql import functions as F

from lakeloom.llm.quality import document_quality, score_quality, text_terms


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = document_quality(spark, sf001)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    assert scored.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert len(rows) > 50
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.95
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) / len(good) > 0.8 > 0.2 > sum(bad) / len(bad)


def test_terms_see_repeats_and_long_texts():
    assert list(text_terms(b"a a b  b\nb c")[:2]) == [3, 3]
    assert text_terms(b"") .sum() == 0
    assert text_terms(b"word " * 200_000)[:2].sum() in range(200_000, 200_010)


def test_odd_rows(spark):
    texts = ["plain words in a row.", "LOUD!! WORDS!! HERE!!", None, "", " ", "plain words in a row."]
    docs = spark.createDataFrame([(i if i < 5 else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(0, 1), (1, 0), (None, 0), (3, None), (9, 1)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in score_quality(docs, labels).collect()}
    assert len(got) == 6 and got[0] > 0.6 and got[1] < 0.4 and got[2] == got[3] == 0.5 and got[None] == got[0]
    nothing = score_quality(docs, labels.limit(0))
    assert {r.score for r in nothing.collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).where(F.col("score") >= 0).count() == 0


def test_texts_that_differ_in_words_only(spark):
    # Made up for the test: random words, of which a fifth come from a vocabulary of good or of bad texts.
    rng = random.Random(1)
    vocabulary = lambda size: ["".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9))) for _ in range(size)]
    own, shared = [vocabulary(40), vocabulary(40)], vocabulary(400)
    text = lambda label: " ".join(rng.choice(own[label] if rng.random() < 0.2 else shared) for _ in range(rng.randint(40, 120)))
    docs = spark.createDataFrame([(i, text(i % 2), i % 2) for i in range(600)], "doc_id long, text string, quality int")
    unseen = score_quality(docs, docs.where("doc_id < 400")).where("doc_id >= 400")
    assert unseen.where("(score >= 0.5) = (doc_id % 2 = 1)").count() >= 190
