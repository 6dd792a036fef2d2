"""Benchmark passages: planted exact, altered and partial copies, against a plain search."""

from __future__ import annotations

import itertools
import random

import numpy as np

from lakeloom.llm.decontamination import MASKS, contaminated_documents, longest_overlap


def test_masks_survive_two_replaced_words_in_thirteen():
    for gone in itertools.combinations(range(13), 2):
        assert any(not {o + m for m in mask} & set(gone) for mask in MASKS for o in range(13 - mask[-1]))


def test_masks_survive_a_fifth_of_the_words_replaced():
    for n in range(13, 26):
        seeds = [sum(1 << o + m for m in mask) for mask in MASKS for o in range(n - mask[-1])]
        for gone in itertools.combinations(range(n), n // 5):
            replaced = sum(1 << g for g in gone)
            assert not all(seed & replaced for seed in seeds), (n, gone)


def test_longest_overlap_matches_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        equal = np.array([rng.random() < 0.75 for _ in range(rng.randint(1, 40))])
        spans = [(b - a, a) for a in range(len(equal)) for b in range(a + 1, len(equal) + 1) if equal[a:b].sum() * 5 >= (b - a) * 4]
        start, length = longest_overlap(equal, 0.8)
        assert length == max(spans, default=(0, 0))[0]
        assert not length or equal[start : start + length].sum() * 5 >= length * 4


def test_planted_passages_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(2)
    words = [f"word{i}" for i in range(500)]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    items = [text(n) for n in (15, 30, 59, 40)]
    rows, expected = [], {}
    for i in range(60):
        doc, item = text(rng.randint(0, 300)), rng.randrange(4)
        if i % 3:
            passage = list(items[item])
            for at in rng.sample(range(1, len(passage) - 1), len(passage) // 10 + i % 2):
                passage[at] = "changed"
            if i % 6 == 4 and item:
                passage = passage[5:25]
            place = rng.randint(0, len(doc))
            doc[place:place] = passage
            expected[i] = item
        rows.append((i, ", ".join(doc).title(), "x"))
    rows += [rows[1], (100, None, "x"), (101, "", "x"), (102, " ".join(items[0][:12]), "x"), (None, " ".join(items[1]), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item string")
    bench = [(i, " ".join(t)) for i, t in enumerate(items)] + [(8, None), (9, "too short"), (None, " ".join(items[2]))]
    found = contaminated_documents(docs, spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert {r.doc_id: r.item_id for r in found if r.item_id is not None} == {**expected, None: 1}
    assert {r.doc_id for r in found if r.item_id is None} == {i for i, item in expected.items() if item == 2}
    assert all(r.n_words >= 13 and r.n_equal >= 0.8 * r.n_words for r in found)
    assert len(found) == len({(r.doc_id, r.item_id) for r in found})


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert contaminated_documents(docs, items).count() == 0
    assert contaminated_documents(docs.limit(0), items).columns == ["doc_id", "item_id", "first_word", "n_words", "n_equal"]
