"""Embedding links against all pairs, with odd vectors and a group large enough to be divided."""

from __future__ import annotations

import numpy as np
import pytest
from brute_force import components

from lakeloom.llm import embedding_dedup
from lakeloom.llm.embedding_dedup import near_duplicate_vectors


def plain(rows):
    """{row number: (links, component)} by all pairs."""
    good = {}
    for n, (_, v, label) in enumerate(rows):
        if v is not None and label is not None and None not in v and np.isfinite(v).all() and np.any(v):
            v = np.array(v, np.float64) / np.abs(v).max()
            good.setdefault((label, len(v)), []).append((n, v / np.linalg.norm(v)))
    links = []
    for same in good.values():
        numbers, units = [n for n, _ in same], np.array([u for _, u in same])
        links += [(numbers[a], numbers[b]) for a, b in zip(*np.nonzero(np.triu(units @ units.T >= 0.98, 1)), strict=True)]
    degree = np.bincount(np.array(links, int).ravel(), minlength=len(rows))
    return {n: (int(degree[n]), part) for n, part in components(range(len(rows)), links).items()}


@pytest.mark.parametrize("tile_size", [2048, 50])
def test_links_match_all_pairs(spark, tile_size, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_SIZE", tile_size)
    monkeypatch.setattr(embedding_dedup, "GROUP_SIZE", 100)
    rng = np.random.default_rng(7)
    rows = []
    for label in (0, 1):
        centres = rng.standard_normal((150, 32))
        for k in range(700):
            noise = rng.choice([0.0, 0.02, 0.1, 0.16, 0.2])
            centre = centres[0 if k < 200 else rng.integers(150)]
            rows.append([0, (centre + noise * rng.standard_normal(32)).tolist(), label])
    first = rows[0][1]
    odd = [None, [0.0] * 32, [float("nan"), *first[1:]], [None, *first[1:]], [], [1e-200] * 32, [1e200] * 32, first[:5], [2 * x for x in first]]
    rows += [[0, v, 0] for v in odd] + [[0, first, None], [0, first, 2]]
    rows = [(n, v, label) for n, (_, v, label) in enumerate(rows)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, row int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(frame).collect()}
    assert got == plain(rows)


def test_repeated_rows_and_empty_table(spark):
    frame = spark.createDataFrame([(5, [1.0, 2.0], 1), (5, [1.0, 2.0], 1), (None, [1.0, 2.0], 1), (3, [2.0, 4.0], 1)], "vec_id long, embedding array<float>, label int")
    got = sorted(tuple(r) for r in near_duplicate_vectors(frame).fillna({"vec_id": -1}).collect())
    assert got == [(-1, 3, 3, False), (3, 3, 3, True), (5, 3, 3, False), (5, 3, 3, False)]
    assert near_duplicate_vectors(frame.limit(0)).count() == 0
