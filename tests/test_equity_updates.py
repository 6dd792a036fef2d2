"""Layers that follow new files and batches: only the tickers concerned change, and the result is that of a full run."""

from __future__ import annotations

import csv
import os
import tempfile
import uuid

import pytest
from lakeloom.sources.catalog import replace_partitions, write_partition_files

PRICE_HEADER = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]


def _write(path, header, rows):
    with open(path, "w", newline="") as f:
        out = csv.writer(f, quoting=csv.QUOTE_ALL, lineterminator="\n")
        out.writerows([header, *rows])


@pytest.fixture
def feed():
    """A folder of made-up price files and a company listing."""
    root = tempfile.mkdtemp(prefix="feed-")
    os.mkdir(f"{root}/prices")
    header = ["ticker", "company name", "short name", "sector", "industry", "exchange", "market cap", "website"]
    _write(f"{root}/companies.csv", header, [[t, t, t, "Tech", "Soft", "X", "1", "w"] for t in ("A", "^B", "C")])
    add = lambda name, *days: _write(f"{root}/prices/{name}", PRICE_HEADER, [[f"2024-01-{d:02}", 1, 2, 1, 1, p, v] for d, p, v in days])
    add("A.csv", (2, 10, 5), (4, 12, 5))
    add("%5EB.csv", (2, 20, 5))
    return root, add


def _folders(spark, table):
    return {r.ticker: r.at for r in spark.table(table).selectExpr("ticker", "_metadata.file_path AS at").collect()}


def test_partitions_are_replaced_added_and_dropped(spark):
    table = f"p{uuid.uuid4().hex}.t"
    keys = ["a'b\\c", "^X %", "007", "x=1/2", "é"]
    put = lambda rows, gone=(): replace_partitions(
        spark, table, "k", *write_partition_files(spark.createDataFrame(rows, "k string, v int"), table, "k"), gone
    )
    put([(k, i) for i, k in enumerate(keys)])
    put([("007", 70), ("007", 71), ("new", 9)], ["007", "é", "unknown"])
    got = sorted((r.k, r.v) for r in spark.table(table).collect())
    assert got == sorted([(keys[0], 0), (keys[1], 1), ("007", 70), ("007", 71), (keys[3], 3), ("new", 9)])
    put([], ["new"])
    assert spark.table(table).where("k = 'new'").count() == 0


def test_many_partitions_are_replaced_without_a_task_for_each(spark):
    table, group = f"p{uuid.uuid4().hex}.t", uuid.uuid4().hex
    context = spark.sparkContext
    context.setJobGroup(group, "replace partitions")
    path, rows = write_partition_files(spark.range(150).selectExpr("CAST(id AS string) AS k", "id AS v"), table, "k")
    replace_partitions(spark, table, "k", path, rows)
    context.setLocalProperty("spark.jobGroup.id", None)
    jobs = context.statusTracker()
    stages = [jobs.getStageInfo(s) for j in jobs.getJobIdsForGroup(group) for s in jobs.getJobInfo(j).stageIds]
    assert 0 < sum(s.numTasks for s in stages if s) < 150
    assert {(r.k, r.v) for r in spark.table(table).collect()} == {(str(i), i) for i in range(150)}
