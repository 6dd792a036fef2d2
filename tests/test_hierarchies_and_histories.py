"""Hierarchies with loops, hardware histories, late alert samples and CSV type inference, against plain Python."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime
from itertools import groupby

import pytest

from lakeloom.operators.hierarchy import reach


def reach_by_search(parent: dict) -> set:
    children = {i: [c for c, p in parent.items() if p == i and c != i] for i in parent}
    rows = set()
    for start in parent:
        steps, level, depth = {start: 0}, [start], 0
        while level:
            level = [c for node in level for c in children[node] if c not in steps]
            depth += bool(level)
            steps |= dict.fromkeys(level, depth)
        rows.add((start, len(children[start]), len(steps) - 1, depth))
    return rows


@pytest.mark.parametrize("case", ["forest", "any parents", "one long loop", "chain", "no links", "no rows"])
def test_reach_equals_a_search_from_every_node(spark, case):
    rng = random.Random(case)
    ids = rng.sample(range(1000), 60)
    parent = {
        "forest": {n: rng.choice([None, -5, n, *ids[:k]]) for k, n in enumerate(ids)},
        "any parents": {n: rng.choice(ids) for n in ids},
        "one long loop": {n: ids[k - 1] if k < 33 else rng.choice(ids[:k]) for k, n in enumerate(ids)} | {ids[0]: ids[32]},
        "chain": {n: ids[k - 1] if k else None for k, n in enumerate(ids)},
        "no links": dict.fromkeys(ids),
        "no rows": {},
    }[case]
    got = reach(spark.createDataFrame(list(parent.items()), "memid long, recommendedby long")).collect()
    assert len(got) == len(parent)
    assert {tuple(r) for r in got} == reach_by_search(parent)


def alerts_by_scan(samples: list, threshold: int) -> list:
    out = []
    for host in sorted({s[1] for s in samples if s[1] != 99}):
        used: dict = {}
        for at, own, idle in samples:
            if own == host:
                used[at] = max(used.get(at, -1), -1 if idle is None else 100 - idle)
        times = sorted(used)
        for above, run in groupby(range(len(times)), lambda i: used[times[i]] > threshold):
            run = list(run)
            if above:
                end = times[run[-1] + 1] if run[-1] + 1 < len(times) else None
                out.append((host, f"host-{host}", times[run[0]], end, max(used[times[i]] for i in run)))
    return sorted(out, key=lambda a: a[:3])
