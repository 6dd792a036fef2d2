"""Repeated strings against a search of every window in plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeloom.llm import anchors, suffix_dedup
from lakeloom.llm.suffix_dedup import remove_repeated_strings


def plain(texts, length):
    windows = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        covered = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if windows[t[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        runs = sum(1 for i, c in enumerate(covered) if c and (i == 0 or not covered[i - 1]))
        out.append((len(t), sum(covered), runs, bytes(b for b, c in zip(t, covered, strict=True) if not c)))
    return out


def corpus():
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdefghij é\n") for _ in range(n))
    passages = [text(n) for n in (300, 399, 500, 1500, 700)]
    rows = [None, "", "a" * 390, "ab" * 900, passages[3], passages[3], passages[3][:-1]]
    for i in range(60):
        parts = [text(rng.randint(0, 600))]
        for _ in range(rng.randint(0, 3)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.5:
                passage[rng.randrange(len(passage))] = "#"
            parts += ["".join(passage)[rng.randint(0, 60) :], text(rng.randint(0, 300))]
        rows.append("".join(parts))
    return [*rows, rows[-1], "x".join(rows[10:20])]


@pytest.mark.parametrize(("group_limit", "partitions"), [(16384, 8), (3, 61)])
def test_matches_plain_search(spark, group_limit, partitions, monkeypatch):
    if group_limit == 3:
        monkeypatch.setattr(suffix_dedup, "SPREAD", [(2, 3), (5, 20)])
    texts = corpus()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(docs, group_limit=group_limit).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == dict(enumerate(plain([(t or "").encode() for t in texts], 400)))


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    rng = random.Random(1)
    text = bytes(rng.randrange(256) for _ in range(5000))
    whole = [(int(f), int(l), int(a)) for _, first, last, anchor, *_ in anchors.anchored_runs([text], 400) for f, l, a in zip(first, last, anchor, strict=True)]
    monkeypatch.setattr(anchors, "PIECE", 700)
    cut = [(int(f), int(l), int(a)) for _, first, last, anchor, *_ in anchors.anchored_runs([text], 400) for f, l, a in zip(first, last, anchor, strict=True)]
    place = lambda runs: {p: a for f, l, a in runs for p in range(f, l + 1)}
    assert place(whole) == place(cut) and len(place(whole)) == len(text) - 399


def test_empty_table_and_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_strings(docs).count() == 0
    twice = spark.createDataFrame([(None, "z" * 200 + str(list(range(200))))] * 2, docs.schema)
    assert remove_repeated_strings(twice).agg(F.sum(F.octet_length("kept"))).first()[0] == 0
