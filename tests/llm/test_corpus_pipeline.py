"""The corpus pipeline over the test corpus: every stage's decisions take effect on what came before."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from lakeloom.llm.staging import staged


def test_stages(spark, sf001):
    before = docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, sf001), "stage")
        kept[name] = docs
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.dtypes == before.dtypes
    good, lines, unique, clean, mixed = kept.values()
    counts = [before.count(), *(d.select("doc_id").distinct().count() for d in (good, lines, unique, clean))]
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0]
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    assert labels.where("quality = 0").join(good, "doc_id").count() < 0.05 * labels.where("quality = 0").count()
    assert labels.where("quality = 1").join(good, "doc_id").count() > 0.98 * labels.where("quality = 1").count()
    texts = Counter(line.strip().lower() for (t,) in lines.select("text").collect() for line in set((t or "").split("\n")))
    del texts[""]
    assert max(texts.values()) < 10
    assert clean.count() < unique.count()
    words = lambda d: d.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0]
    assert abs(words(mixed) / words(clean) - 1.5) < 0.03
    assert words(mixed) == mixed.agg(F.sum("taken")).first()[0]


def test_one_of_many_copies_keeps_its_text(spark, sf0001):
    # Texts made up for this test.
    copied, other = "Tides follow the moon.\nTwice a day.", "Menu\nTides follow the moon."
    rows = [(i, copied) for i in range(30, 10, -1)] + [(None, copied), (None, "Menu"), (40, other), (41, other)]
    rows += [(i, f"Menu\nPage {i}") for i in range(50, 60)] + [(60, ""), (61, None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, n_chars long")
    got = corpus_pipeline.remove_common_lines(spark, docs, sf0001).collect()
    kept = [(11, copied), (None, "Menu"), (40, other), *((i, f"Page {i}") for i in range(50, 60)), (60, ""), (61, None)]
    assert Counter((r.doc_id, r.text) for r in got) == Counter(kept)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in got)


def test_rows_without_or_with_the_same_id_are_judged_one_by_one(spark, sf0001):
    # Made-up documents; the passage comes from the benchmark table.
    passage = spark.read.parquet(f"{sf0001}/benchmark.parquet").where("length(text) > 200").first().text
    clean = "A quiet page about " + " ".join(f"thing{i}" for i in range(60))
    rows = [(None, clean), (None, clean), (7, clean), (5, passage), (5, "Not the passage at all."), (None, passage), (None, "Something else.")]
    docs = staged(spark.createDataFrame([(*r, len(r[1]), "x") for r in rows], "doc_id long, text string, n_chars long, line_dedup string"), "documents")
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, sf0001)
    assert Counter((r.doc_id, r.text) for r in single.collect()) == Counter([(7, clean), (5, passage), *rows[4:5], rows[6]])
    free = corpus_pipeline.remove_contaminated_documents(spark, docs, sf0001)
    assert Counter((r.doc_id, r.text) for r in free.collect()) == Counter([*rows[:3], rows[4], rows[6]])
    for stage in (corpus_pipeline.keep_good_documents, corpus_pipeline.remove_common_lines):
        kept = stage(spark, docs, sf0001)
        assert kept.dtypes == docs.dtypes and kept.where("line_dedup = 'x'").count() == kept.count() > 0


def test_run(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).columns == ["doc_id", "text", "lang", "source", "n_chars", "slot", "taken"]
