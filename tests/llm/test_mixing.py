"""The mixture: targets by hand, nearness to them, whole streams and odd rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeloom.llm.mixing import mixed_documents, mixing_plan, source_targets, sources_mixed_to_weights


def test_targets_share_by_weight_and_stop_at_two_passes(spark):
    sizes = spark.createDataFrame([("b", 100), ("a", 10), ("c", 1000), (None, 890), ("d", 0)], "source string, size long")
    got = {r.source: r.target for r in source_targets(sizes, [5, 2, 1], 1.5, 2).collect()}
    # 3000 words are wanted. a stops at 20 and b at 200; c (weight 1), d (5, empty) and null (2) share 2780,
    # where null stops at 1780 and c gets the remaining 1000.
    assert got == pytest.approx({"a": 20, "b": 200, "c": 1000, "d": 0, None: 1780})


def test_sources_come_near_their_targets(spark, sf001):
    rows = sources_mixed_to_weights(spark, sf001).collect()
    again = sources_mixed_to_weights(spark, sf001).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert len(rows) == len(docs) and {r.doc_id for r in rows} == set(docs)
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        source = docs[r.doc_id].source
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", docs[r.doc_id].text or ""))
        assert 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
        size[source] += r.size
        target[source] = (r.target, r.source_size)
    assert sum(t for t, _ in target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source, (wanted, source_size) in target.items():
        assert source_size == size[source]
        assert taken[source] == pytest.approx(wanted, rel=0.03)


def test_mixture_holds_the_words_of_the_plan_in_even_order(spark):
    rows = [(i, " ".join(f"w{i}-{j}" for j in range(i % 40)) + " \n" * (i % 3), f"s{i % 3}", "x") for i in range(600)]
    rows += [(7, None, None, None), (7, "  lead ing\tspace ", None, "y"), (7, "  lead ing\tspace ", None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot string")
    mixed = mixed_documents(docs).collect()
    assert mixed_documents(docs).columns == ["doc_id", "text", "source", "slot", "taken"]
    passes, by_source = defaultdict(list), Counter()
    for r in mixed:
        assert len(r.text.split()) == r.taken > 0
        by_source[r.source] += r.taken
        passes[r.doc_id, r.source].append(r)
    texts = {(i, s): t for i, t, s, _ in rows if t}
    assert all(texts[key].strip().startswith(r.text.strip()) for key, parts in passes.items() for r in parts)
    # The heaviest source fills five eighths of any stretch until its two passes are over.
    total = sum(by_source.values())
    ordered = sorted(mixed, key=lambda r: r.slot)[: len(mixed) // 4]
    share = sum(r.taken for r in ordered if r.source == "s0") / sum(r.taken for r in ordered)
    assert share == pytest.approx(by_source["s0"] / total, abs=0.05)


def test_empty_inputs(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing_plan(docs).count() == 0
    blank = spark.createDataFrame([(1, None, None), (1, " ", "a"), (None, "", "a")], docs.schema)
    assert [(r["size"], r.taken, r.target) for r in mixing_plan(blank).collect()] == [(0, 0, 0.0)] * 3
    assert mixed_documents(blank).count() == 0
    assert mixing_plan(docs.withColumn("target", F.lit(1))).count() == 0
