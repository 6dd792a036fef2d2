"""Collocations against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakeloom.llm import phrases
from lakeloom.llm.filters import BITS, bitmap, key_hash
from lakeloom.llm.phrases import collocations


def plain(rows, longest, least, top):
    count, size, around, best = Counter(), Counter(), Counter(), {}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            size[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                count.update((lang or "und", tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    for (lang, phrase), a in count.items():
        if a >= least:
            for k in range(2, len(phrase)):
                for i in range(len(phrase) - k + 1):
                    key = lang, phrase[i : i + k]
                    around[key] = max(around[key], a)
    for (lang, p), a in count.items():
        if len(p) > 1 and a >= least and 100 * around[lang, p] < 50 * a:
            cuts = [(count[lang, p[:k]], count[lang, p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min((1000000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            best.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r))
    return sorted(
        (lang, i + 1, p.decode(), -a, l, r, size[lang], -s) for lang, found in best.items() for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])
    )


def corpus():
    # Made up: few words, so that phrases repeat, with odd white space, signs and languages.
    rng = random.Random(5)
    words = [*"abcdefgh", "New", "YORK", "é x", "Ä", "\x00"]
    rows = [(None, None), ("en", ""), (None, " .,;"), ("de", "x " * 3000)]
    for _ in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", " New York City "]) for _ in range(rng.randint(0, 60)))
        rows.append((rng.choice(["en", "en", "de", None]), text))
    return rows + rows[-3:]


@pytest.mark.parametrize(("longest", "shards", "flush", "collide"), [(3, 3, 8 << 20, False), (4, 2, 500, False), (3, 5, 2000, True)])
def test_matches_plain_counting(spark, monkeypatch, longest, shards, flush, collide):
    rows = corpus()
    monkeypatch.setattr(phrases, "TEXT_AT_ONCE", flush)
    if collide:
        # Every phrase seems to be at the threshold: more is counted, and the result stays the same.
        monkeypatch.setattr(phrases, "bitmap", lambda keys: b"\xff" * (1 << 22))
    docs = spark.createDataFrame([(a, b, 1) for a, b in rows], "lang string, text string, phrase int").repartition(7)
    got = sorted(tuple(r) for r in collocations(docs, longest=longest, least=6, top=40, shards=shards).collect())
    assert got == plain(rows, longest, 6, 40) and len(got) > 60


def test_late_phrases_are_found(spark):
    # A pair whose words stand in the last shard only, or once in each, is activated late and still counted whole.
    rows = [("en", "p q r" if i % 3 == 2 else "z") for i in range(30)] + [("en", "s t")] * 10
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    got = {r.phrase: r.a for r in collocations(docs).collect()}
    assert got == {"p q r": 10, "s t": 10}


def test_phrase_that_seems_older_than_its_words_is_counted_whole(spark, monkeypatch):
    # Each third of the rows holds "u v w" four times, so its words reach the threshold late; its pairs seem to have reached it at once.
    pairs = pa.record_batch([["en"] * 2, ["u v", "v w"], pa.array([2, 2], pa.int32())], names=phrases.PHRASE)
    hashes = next(phrases._phrase_hashes([pairs])).column(0).to_numpy()
    seeming = np.zeros(1 << BITS, bool)
    seeming[key_hash(hashes).astype(np.int64)] = True
    monkeypatch.setattr(phrases, "bitmap", lambda keys: phrases._united(bitmap(keys), np.packbits(seeming).tobytes()))
    docs = spark.createDataFrame([("en", "u v w")] * 12, "lang string, text string").coalesce(1)
    assert [(r.phrase, r.a) for r in collocations(docs).collect()] == [("u v w", 12)]


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_distinct_values():
    values = np.array([5, 3, 5, 5, 9, 3])
    first, counts, numbers = phrases._distinct(values)
    assert values[first].tolist() == [3, 5, 9] and counts.tolist() == [2, 3, 1] and numbers.tolist() == [1, 0, 1, 1, 2, 0]
    assert phrases._distinct(values[:0])[1].tolist() == []
