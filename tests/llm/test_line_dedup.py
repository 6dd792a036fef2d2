"""Shared lines: hand-made rows and the whole test corpus against DuckDB."""

from __future__ import annotations

import string

import pytest
from conftest import assert_same_rows, duck
from pyspark.sql import functions as F

from lakeloom.llm.line_dedup import COMMON_LINES_REMOVED_SQL, SPACE, _line_key, common_lines_removed, drop_common_lines


@pytest.mark.parametrize("lookup_limit", [0, 1000])
def test_shared_lines_go_and_the_rest_keeps_its_order(spark, lookup_limit):
    rows = [(i, f"first {i}\n  Shared LINE\t\nlast\n", "x") for i in range(3)]
    rows += [(3, "shared line\nshared line", None), (4, None, "y"), (5, "", "y"), (None, "only\n\n", "z"), (0, "first 0", "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, at string")
    out = drop_common_lines(docs, min_docs=4, lookup_limit=lookup_limit)
    assert out.columns == ["doc_id", "text", "at", "line_dedup"]
    got = {(r.doc_id, r.at): tuple(r.line_dedup) for r in out.collect()}
    assert got == {
        **{(i, "x"): (4, 1, f"first {i}\nlast\n") for i in range(3)},
        (3, None): (2, 2, ""),
        (4, "y"): (1, 0, ""),
        (5, "y"): (1, 0, ""),
        (None, "z"): (3, 0, "only\n\n"),
        (0, "again"): (1, 0, "first 0"),
    }


def test_a_line_repeated_in_one_document_counts_once(spark):
    docs = spark.createDataFrame([(1, "a\na\na"), (2, "a"), (3, "b")], "doc_id long, text string")
    kept = {r.doc_id: r.line_dedup.text for r in drop_common_lines(docs, min_docs=3).collect()}
    assert kept == {1: "a\na\na", 2: "a", 3: "b"}
    assert drop_common_lines(docs.limit(0)).count() == 0


def test_the_compared_form_of_a_line_is_made_once_per_test(spark):
    docs = spark.createDataFrame([(i, "Shared\nlast") for i in range(3)], "doc_id long, text string")
    plan = drop_common_lines(docs, min_docs=3)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("trim(") == 1


def test_only_a_to_z_are_lower_cased_in_the_compared_form(spark):
    texts = ["ABC z", " Ünder ÄRGER\t", "ΣΟΦΟΣ Q", "İI", "ǅ X", "Ⅷ V", "漢字 Kanji", "", "\x00A", "\u212a Kelvin sign"]
    # Made-up bytes that are no valid UTF-8: single ones count as one character each, like ASCII.
    broken = [b"A\xffB", b"\x80\x81 Q", b"\xc3(X", b"\xe2\x82", b"\xf0\x9f\x98Z", b"\xc1\x81K"]
    lines = spark.createDataFrame([(bytearray(t.encode()),) for t in texts] + [(bytearray(b),) for b in broken], "raw binary").select(F.col("raw").cast("string").alias("line"))
    plain = F.btrim(F.translate("line", string.ascii_uppercase, string.ascii_lowercase), F.lit(SPACE))
    assert lines.where(_line_key(F.col("line")) != plain).count() == 0
    got = [r[0] for r in lines.select(_line_key(F.col("line"))).limit(4).collect()]
    assert got == ["abc z", "Ünder Ärger", "ΣΟΦΟΣ q", "İi"]


def test_matches_sql(spark, sf001):
    cols, rows = duck(sf001, COMMON_LINES_REMOVED_SQL, ["documents"])
    got = common_lines_removed(spark, sf001)
    assert got.columns == cols
    assert got.agg(F.sum("n_dropped")).first()[0] > 0
    assert_same_rows([tuple(r) for r in got.collect()], rows)
