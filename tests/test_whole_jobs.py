"""Whole jobs on small made-up rows, the CSV form of raw files, and where checkpoints may lie."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import tempfile
from collections import Counter
from decimal import Decimal
from types import SimpleNamespace

import pytest
from lakeloom.plans import equity as E
from lakeloom.plans import indicators as I
from lakeloom.plans import retail as R
from lakeloom.session import checkpoint_root
from lakeloom.streaming import retail as SR


def _lines(spark, rows):
    """(invoice, product, time, customer) rows, one piece at 2.00 each."""
    full = [(i, p, "thing", 1, t, Decimal("2.00"), c, "Here") for i, p, t, c in rows]
    return spark.createDataFrame(full, SR.RETAIL_LINES_SCHEMA)


def test_recommendations_count_shared_invoices_once(spark):
    t = "2011-01-01 10:00:00"
    rows = [("1", "1A", t, 1), ("1", "1B", t, 1)]
    rows += [("2", p, t, 2) for p in ["1A", "1A", "1C", "1C", "POST"]]
    rows += [("3", p, t, 2) for p in ["1A", "1B", "1C", "1D"]] + [("4", "1E", t, 3), ("4", "1F", t, 3)]
    tx = R.prepare_transactions(_lines(spark, rows))
    customers = spark.createDataFrame([(1,)], "customer_id bigint")
    got = sorted(map(tuple, R.recommend_products(tx, customers).collect()))
    # 1C shares two invoices with 1A and one with 1B; 1D shares one with each.
    assert got == [(1, 1, "1C", 3), (1, 2, "1D", 2)]
    assert [tuple(r) for r in R.recommend_products(tx, customers, k=1).collect()] == [(1, 1, "1C", 3)]


@pytest.mark.parametrize("scores_per_task", [1, 1000])
def test_recommendations_equal_plain_counting(spark, monkeypatch, scores_per_task):
    monkeypatch.setattr(R, "SCORES_PER_TASK", scores_per_task)
    draw = random.Random(5)
    # Made-up baskets over more products than there are blocks; every customer has several.
    baskets = {i: (i % 9, draw.sample(range(100, 145), draw.randint(1, 8))) for i in range(70)}
    rows = [(str(i), f"{p}A", "2011-01-01 10:00:00", c) for i, (c, products) in baskets.items() for p in products]
    wanted = []
    for customer in range(4):
        held = {p for c, products in baskets.values() if c == customer for p in products}
        scores = Counter()
        for _, products in baskets.values():
            for p in set(products) - held:
                scores[p] += len(held & set(products))
        best = sorted((-n, p) for p, n in scores.items() if n)[:5]
        wanted += [(customer, rank, f"{p}A", -n) for rank, (n, p) in enumerate(best, 1)]
    customers = spark.createDataFrame([(c,) for c in range(4)], "customer_id bigint")
    got = R.recommend_products(R.prepare_transactions(_lines(spark, rows)), customers)
    assert sorted(map(tuple, got.collect())) == wanted


def test_recommendations_shuffle_baskets_but_no_pairs(spark):
    rows = [(str(i), f"{p}A", "2011-01-01 10:00:00", 1) for i in range(3) for p in range(60)]
    customers = spark.createDataFrame([(1,)], "customer_id bigint")
    got = R.recommend_products(R.prepare_transactions(_lines(spark, rows)), customers)
    plan = got._jdf.queryExecution().executedPlan().toString()
    # A shuffle by two products would carry pairs.
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*), \d+\)", plan)
    assert keys and not [k for k in keys if len(re.findall(r"(?:product|other|owned|stock_code)#", k)) > 1]


def test_checked_panel_and_quarantine_hold_every_row(spark):
    rows = [
        (2000, "A", "X", 1.5), (2000, "A", "X", 1.5), (2001, "A", "X", 0.0), (2002, "A", "X", 1.0), (2002, "A", "X", 2.0),
        (None, "A", "X", 3.0), (2003, "A", "X", None), (2003, "A", "X", float("nan")), (2000, None, "X", 4.0),
        (2001, None, "X", 4.0), (2001, None, "X", 5.0),
    ]
    panel = spark.createDataFrame(rows, "year int, country_code string, indicator_code string, indicator_value float")
    checked, quarantined = I.check_panel(panel)
    assert {tuple(r) for r in checked.collect()} == {("A", "X", 2000, 1.5), ("A", "X", 2001, 0.0), (None, "X", 2000, 4.0)}
    reasons = [r.reason for r in quarantined.collect()]
    assert sorted(reasons) == ["contradictory"] * 4 + ["unusable"] * 3


def test_price_files_reach_gold(spark):
    root = tempfile.mkdtemp(prefix="price-files-")
    os.makedirs(f"{root}/prices")
    header = "Date,Open,High,Low,Close,Adj Close,Volume\n"
    for name, last in [("%5EX.csv", 11.0), ("007.csv", 12.0), ("QZ+U.csv", 13.0)]:
        with open(f"{root}/prices/{name}", "w") as f:
            f.write(header + f"2024-01-02,1,2,1,1,10.0,5\n2024-01-03,1,2,1,1,{last},5\n2024-01-04,1,2,1,1,\\N,5\n")
    with open(f"{root}/companies.csv", "w") as f:
        f.write("ticker,company name,short name,sector,industry,exchange,market cap,website\n")
        f.writelines(f'{t},"Made up, Inc.",M,Tech,Soft,X,"1,000",\\N\n' for t in ["^X", "007", "QZ+U"])
    gold = E.run_daily_job_from_files(spark, f"{root}/prices", f"{root}/companies.csv", root=f"{root}/out", database="from_files")
    got = {(r.ticker, r.date, r.company_name, r.market_cap, r.daily_return and round(r.daily_return, 6)) for r in gold.collect()}
    expected = {(t, dt.date(2024, 1, 2), "Made up, Inc.", 1000.0, None) for t in ["^X", "007", "QZ+U"]}
    expected |= {(t, dt.date(2024, 1, 3), "Made up, Inc.", 1000.0, r) for t, r in [("^X", 0.1), ("007", 0.2), ("QZ+U", 0.3)]}
    assert got == expected


@pytest.mark.parametrize(
    "master,warehouse,refused",
    [("yarn", "/var/warehouse", True), ("yarn", "file:/var/warehouse", True), ("yarn", "hdfs://n/w", False), ("local[2]", "/tmp/w", False)],
)
def test_checkpoints_need_a_shared_folder_on_a_cluster(master, warehouse, refused):
    # Stands in for a session without spark.checkpoint.dir.
    settings = {"spark.sql.warehouse.dir": warehouse}
    conf = SimpleNamespace(get=lambda name, default=None: settings.get(name, default))
    session = SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master, getConf=lambda: conf))
    if refused:
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            checkpoint_root(session)
    else:
        assert checkpoint_root(session) == f"{warehouse}/_checkpoints"
