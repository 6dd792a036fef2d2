"""Links inside one group reduced to stars, against plain Python."""

from __future__ import annotations

import numpy as np
from brute_force import components

from lakeloom.llm.components import stars


def star_roots(a, b, n):
    member, centre = stars(np.array(a, int), np.array(b, int), n)
    return {i: i for i in range(n)} | dict(zip(member.tolist(), centre.tolist(), strict=True))


def test_stars_keep_a_chain_together():
    assert star_roots([0, 1, 2, 3, 4, 5, 5, 6], [3, 2, 4, 6, 5, 6, 7, 7], 8) == dict.fromkeys(range(8), 0)


def test_stars_of_random_sparse_graphs():
    rng = np.random.default_rng(11)
    for _ in range(2000):
        n = int(rng.integers(1, 60))
        a, b = rng.integers(0, n, (2, int(rng.integers(0, 2 * n))))
        assert star_roots(a, b, n) == components(range(n), zip(a.tolist(), b.tolist(), strict=True))
