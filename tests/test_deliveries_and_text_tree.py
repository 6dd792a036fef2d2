"""Database deliveries, quote requests, text-tree search, monthly grids and customer sketches."""

from __future__ import annotations

import os
import random
import re
import tempfile
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeloom.operators.relational import pivot_counts
from lakeloom.plans.retail import customer_sketches, customers_per_period
from lakeloom.sources.http import fetch_until_answered
from lakeloom.sources.text_tree import search_tree

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture
def url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"


def test_fetching_resumes_and_asks_only_what_failed(spark):
    folder = tempfile.mkdtemp(prefix="requests-")

    def fetch(symbol):
        number = len([f for f in os.listdir(folder) if f.startswith(f"{symbol}-")])
        open(f"{folder}/{symbol}-{number}", "w").close()
        if number < int(symbol[1:]):
            raise ConnectionError("refused")
        return f"body {symbol}" if symbol != "b0" else "unusable"

    symbols = spark.createDataFrame([("a0",), ("a2",), ("a9",), ("b0",), ("a0",), (None,)], "symbol string")
    ledger = f"requests_{uuid.uuid4().hex}"
    go = lambda most: {tuple(r) for r in fetch_until_answered(symbols, fetch, lambda b: b.startswith("body"), ledger, most, 0.01).collect()}
    assert go(1) == {("a0", 1, True, "body a0"), ("a2", 1, False, None), ("a9", 1, False, None), ("b0", 1, False, "unusable")}
    assert go(4) == {("a0", 1, True, "body a0"), ("a2", 3, True, "body a2"), ("a9", 4, False, None), ("b0", 4, False, "unusable")}
    go(4)
    assert Counter(f.split("-")[0] for f in os.listdir(folder)) == {"a0": 1, "a2": 3, "a9": 4, "b0": 4}


@pytest.mark.parametrize("part", [1, 2, 7, 64, 1 << 20])
def test_line_numbers_do_not_depend_on_parts(spark, part):
    rng = random.Random(2)
    root = tempfile.mkdtemp(prefix="tree-")
    os.makedirs(f"{root}/.hidden/_deep")
    texts = {name: "".join(rng.choice(["ab", "x", "é", "\n", "\r", "\r\n", "\n\r", "long line "]) for _ in range(70)) for name in ("a.txt", "_b", ".hidden/_deep/c")}
    texts |= {"empty": "", "end": "ab", "ends": "ab\r"}
    for name, text in texts.items():
        with open(f"{root}/{name}", "wb") as f:
            f.write(text.encode())
    expected = set()
    for name, text in texts.items():
        lines = re.split("\r\n|\r|\n", text)
        lines = lines[:-1] if lines[-1] == "" else lines
        expected |= {(name, i, line) for i, line in enumerate(lines, 1) if re.search("a|^$", line)}
    matches, unreadable = search_tree(spark, root, "a|^$", part)
    rows = [tuple(r) for r in matches.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected and unreadable.count() == 0


def test_unreadable_files_are_reported(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    with open(f"{root}/good", "wb") as f:
        f.write(b"a \xff line\n")
    os.symlink(f"{root}/good", f"{root}/gone")
    from lakeloom.sources import text_tree

    listed = text_tree.list_files(root)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(text_tree, "list_files", lambda _: [*listed, ("missing", 5)])
        matches, unreadable = search_tree(spark, root, "line")
    assert {(r.file, r.line) for r in matches.collect()} == {("good", "a � line"), ("gone", "a � line")}
    assert [r.file for r in unreadable.collect()] == ["missing"]


def test_pivot_has_a_column_for_every_value(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (1, 7), (2, 99), (2, None)], "g int, v int")
    out = pivot_counts(df, [F.col("g")], "v", [5, 6, 7], "v_", "total")
    assert out.columns == ["g", "total", "v_5", "v_6", "v_7"]
    assert sorted(map(tuple, out.collect())) == [(1, 3, 2, 0, 1), (2, 2, 0, 0, 0)]


def test_sketches_are_close_to_exact_counts(spark):
    lines = spark.range(200_000).selectExpr(
        "IF(id % 50 = 0, NULL, hash(id) % 30000) AS customer_id", "TIMESTAMP_NTZ'2020-11-15 00:00:00' + make_dt_interval(id % 120) AS invoice_date"
    )
    lines = lines.unionByName(spark.sql("SELECT CAST(NULL AS INT) AS customer_id, TIMESTAMP_NTZ'2022-01-01 00:00:00' AS invoice_date"))
    got = {(r.period, r.period_start): r.customers for r in customers_per_period(customer_sketches(lines)).collect()}
    exact = {}
    for period in ("month", "quarter", "year"):
        rows = lines.groupBy(F.to_date(F.date_trunc(period, "invoice_date")).alias("start")).agg(F.count_distinct("customer_id").alias("n"))
        exact |= {(period, r.start): r.n for r in rows.collect()}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
