"""The conversation trie against a dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from lakeloom.llm.conversation_trie import prefix_trie


def plain(convs):
    members, ends, children, leaves, saved = defaultdict(list), defaultdict(list), Counter(), Counter(), Counter()
    for conv, turns in convs.items():
        ends[turns].append(conv)
        for i in range(len(turns) + 1):
            members[turns[:i]].append(conv)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, own in members.items():
        for i in range(len(node) + 1):
            leaves[node[:i]] += not children[node]
            saved[node[:i]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return {
        (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node], digest(ends.get(node, [])))
        for node, own in members.items()
    }


def made_up_conversations():
    rng = random.Random(3)
    convs = {i: tuple((rng.choice("ua"), rng.choice(["hi", "ok", "", "né"])) for _ in range(rng.randint(1, 7))) for i in range(-3, 90)}
    long = tuple(("u", str(i % 5)) for i in range(40))
    convs |= {100 + i: long[: 40 - i % 3] for i in range(20)} | {200: long[:11] + (("a", "else"),), 300: ()}
    return convs


@pytest.mark.parametrize("height", [1, 4, 7, 64])
def test_matches_plain_prefixes(spark, height):
    convs = made_up_conversations()
    none = lambda x: x or None  # an empty role or text may also be null
    rows = [(c, None if t == 0 else t, r, none(x), 1) for c, turns in convs.items() for t, (r, x) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "u", "no conversation", 1)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in convs], "id long")
    got = [tuple(r) for r in prefix_trie(turns, ids, height=height).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(convs)


def test_repeated_rows_ties_and_no_rows(spark):
    rows = [(1, 0, "a", "x"), (1, 0, "a", "x"), (1, 0, "A", None), (2, None, None, "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {tuple(r) for r in prefix_trie(turns).collect()}
    assert got == plain({1: (("A", ""), ("a", "x"), ("a", "x")), 2: (("", ""),)})
    assert prefix_trie(turns.limit(0)).count() == 0
