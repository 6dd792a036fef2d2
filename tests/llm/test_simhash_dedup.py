"""SimHash near-duplicates against an all-pairs comparison in plain Python."""

from __future__ import annotations

import itertools
import random
import re

import pytest
import xxhash
from brute_force import components
from pyspark.sql import functions as F

from lakeloom.llm.components import connected_components
from lakeloom.llm.simhash_dedup import close_fingerprints, near_duplicates


def plain_fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ünder", "ÉTÉ", "a b", " "]
    base = [[rng.choice(vocabulary) for _ in range(400)] for _ in range(12)]
    texts = [None, "", " \n\t", "One", "one", "two words", "A b  C", "a\x0bb\x1cc d"]
    for words in base:
        for _ in range(6):
            changed = list(words)
            for _ in range(rng.choice([0, 1, 2, 5])):
                changed[rng.randrange(len(changed))] = "new" + str(rng.random())
            texts.append(" ".join(changed))
    texts += [texts[-1]] * 5 + ["word " * 70000]
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-2:-1], "doc_id long, text string, fp string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    roots = components(prints, links)
    assert got == {i: (f"{prints[i]:016x}", roots[i]) for i in prints}
    assert near_duplicates(docs).count() == len(rows) + 1


@pytest.mark.parametrize("limit", [4, 100000])
def test_large_groups_are_divided_without_losing_links(spark, limit):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(400)}
    prints = list(prints | {rng.getrandbits(64) for _ in range(200)})
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    links = close_fingerprints(spark.createDataFrame(signed, "fp long, id long"), 3, group_limit=limit)
    found = {r.node: r.component for r in connected_components(links).collect()}
    pairs = [(a, b) for a, b in itertools.combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {n: found.get(n, n) for n in range(len(prints))} == components(range(len(prints)), pairs)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 300)] + [(1000, 1000 + i) for i in range(50)] + [(7, 7), (2001, 2000)]
    links = spark.createDataFrame([*chain, (None, 3)], "x long, y long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    nodes = {n for pair in chain for n in pair}
    assert found == components(nodes, chain)


def test_null_repeated_and_text_ids(spark):
    # Made-up texts: two unrelated groups, in each of which a text without an id is the link.
    rng = random.Random(11)
    rows = []
    for name in ("b", "a"):
        words = [f"{name}{rng.randrange(99)}" for _ in range(500)]
        near = " ".join([*words[:-1], "other"])
        assert (plain_fingerprint(" ".join(words)) ^ plain_fingerprint(near)).bit_count() <= 3
        rows += [(name + "1", " ".join(words)), (None, near), (name + "2", " ".join(words)), (name + "1", near)]
    rows += [(None, "all alone here")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id string, text string")).select("doc_id", "component_id").collect()
    expected = [(i, i and i[0] + "1") for i, _ in rows if i] + [(None, "a1"), (None, "b1"), (None, None)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
    assert near_duplicates(docs.withColumn("id", F.lit(1))).columns == ["doc_id", "fingerprint", "component_id"]
