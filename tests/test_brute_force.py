"""Queries whose result SQL cannot state exactly, checked against brute-force Python over the same tables."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pyarrow.parquet as pq

from lakeloom.jobs import grades, retail


def _table(d, name):
    return pq.read_table(os.path.join(d, f"{name}.parquet")).to_pylist()


def test_approximate_invoice_quantiles_respect_rank_bound(spark, sf001):
    values = sorted(float(r.invoice_amount) for r in retail.invoice_amounts(spark, sf001).collect())
    n = len(values)
    for row in retail.invoice_quantiles_approx(spark, sf001).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == row.value]
        assert ranks, row
        target = row.q * n
        assert any(abs(r - target) <= 0.01 * n + 1 for r in ranks), (row, ranks[:3], target)


def test_grade_line_matches_numpy(spark, sf001):
    rows = [r for r in _table(sf001, "study_grades") if r["study_hours"] is not None and r["grade"] is not None]
    rows = [r for r in rows if r["study_hours"] > 1]
    x = np.array([r["study_hours"] for r in rows])
    y = np.array([r["grade"] for r in rows])
    fit = grades.grade_linear_fit(spark, sf001).first()
    slope, intercept = np.polyfit(x, y, 1)
    r = np.corrcoef(x, y)[0, 1]
    assert fit.n == len(rows)
    assert math.isclose(fit.slope, slope, rel_tol=1e-9) and math.isclose(fit.intercept, intercept, rel_tol=1e-9)
    assert math.isclose(fit.r, r, rel_tol=1e-9)
    sxx, syy = np.sum((x - x.mean()) ** 2), np.sum((y - y.mean()) ** 2)
    assert math.isclose(fit.std_err, math.sqrt((1 - r * r) * syy / sxx / (len(rows) - 2)), rel_tol=1e-9)
    assert 0.0 <= fit.p_value <= 1.0


def _kv(text, key):
    for line in text.splitlines():
        m = re.match(r"^[ \t]*" + re.escape(key) + r"[ \t]*:[ \t]*(.*?)[ \t]*$", line)
        if m:
            return m.group(1)
    return None


def _to_int(text, lo, hi):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text.strip()):
        return None
    v = int(text.strip())
    return v if lo <= v <= hi else None


def _l2(text):
    if text is None:
        return None
    m = re.match(r"^([0-9]+(?:\.[0-9]+)?)[ \t]*(KiB|K|MiB|M)(?![A-Za-z])", text)
    if not m:
        return None
    v = float(m.group(1)) * (1024 if m.group(2) in ("M", "MiB") else 1)
    return int(v)


def _mhz(text):
    for line in text.splitlines():
        m = re.match(r"^[ \t]*cpu MHz[ \t]*:[ \t]*(.*?)[ \t]*$", line)
        if m:
            try:
                return float(m.group(1))
            except ValueError:
                return None
    return None


def _mem(text):
    for line in text.splitlines():
        m = re.match(r"^[ \t]*Mem:[ \t]+([^ \t]+)", line)
        if m:
            return _to_int(m.group(1), -(2**31), 2**31 - 1)
    return None


def test_document_prefilter_keeps_every_matching_line(spark, sf001):
    from lakeloom.plans import text_search as G

    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    for regex in ["[Ll]icen[cs]e", "^[0-9]", "[a-z]$", "@", r"\bthe\b"]:
        fast = [tuple(r) for r in G.search_documents(docs, regex).collect()]
        slow = [tuple(r) for r in G.search_lines(G.document_lines(docs), regex).collect()]
        assert sorted(fast) == sorted(slow), regex


def test_grep_matches_python_line_split(spark, sf001):
    from lakeloom.jobs import text_search

    expected = []
    for r in _table(sf001, "documents"):
        text = r["text"] or ""
        lines = re.split(r"\r\n|\r|\n", re.sub(r"(\r\n|\r|\n)\Z", "", text)) if text else []
        expected += [(r["doc_id"], i + 1, line) for i, line in enumerate(lines) if re.search("[Ll]icen[cs]e", line)]
    got = [tuple(r) for r in text_search.grep_documents(spark, sf001).collect()]
    assert sorted(got) == sorted(expected)


def test_grep_publishes_the_matched_lines_as_text(spark, sf001):
    from lakeloom.jobs import text_search

    matches = sorted(r.line for r in text_search.grep_documents(spark, sf001).collect())
    published = sorted(r.value for r in spark.table("search.grep_matches").collect())
    assert published == matches
