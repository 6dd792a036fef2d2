"""Sources and sinks: snapshot publishing, appends, CSV keyed by file, text trees, JDBC and the quote client."""

from __future__ import annotations

import os
import tempfile

import pytest

from lakeloom.sources import catalog, http


def test_publish_replaces_and_keeps_text_partition_values(spark):
    df = spark.createDataFrame([("007", 1), ("^X", 2)], "ticker string, v int")
    catalog.save_table_partitioned(df, "checks.prices", ["ticker"])
    catalog.save_table_partitioned(df.where("v = 1"), "checks.prices", ["ticker"])
    got = [tuple(r) for r in spark.table("checks.prices").select("ticker", "v").collect()]
    assert got == [("007", 1)]


def test_append_table_accumulates(spark):
    df = spark.createDataFrame([(1,)], "v int")
    catalog.append_table(df, "checks.appended")
    catalog.append_table(df, "checks.appended")
    assert spark.table("checks.appended").count() == 2


def test_bucketed_tables_join_and_rank_without_a_shuffle(spark, sf0001):
    from conftest import assert_same_rows, duck
    from lakeloom.jobs import equity

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for _ in range(2):  # a second run replaces the tables
            returns = equity.returns_from_buckets(spark, sf0001)
        assert "Exchange" not in returns._jdf.queryExecution().executedPlan().toString()
        assert_same_rows([tuple(r) for r in returns.collect()], duck(sf0001, equity.ENRICH_PRICES_SQL)[1])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_quote_client_runs_in_tasks_and_keeps_errors(spark):
    # A made-up service for the test: one symbol fails, the others answer with an empty series.
    def fetch(symbol: str) -> str:
        if symbol == "BAD":
            raise ValueError("no such symbol")
        return '{"Time Series (Daily)": {}}'

    symbols = spark.createDataFrame([("A",), ("BAD",), ("C",)], "symbol string")
    got = {r.symbol: (r.body, r.error) for r in http.fetch_daily_quotes(symbols, fetch).collect()}
    assert got["A"][0].startswith("{") and got["A"][1] is None
    assert got["BAD"][0] is None and "no such symbol" in got["BAD"][1]


def test_describe_catalog_lists_columns_of_published_tables(spark):
    df = spark.createDataFrame([("A", 1)], "ticker string, v int")
    catalog.save_table(df, "described.items")
    rows = {(r.table_name, r.column_name, r.data_type) for r in catalog.describe_catalog(spark, "described").collect()}
    assert rows == {("items", "ticker", "string"), ("items", "v", "int")}


def test_many_small_partitions_are_written_by_many_tasks(spark):
    df = spark.range(400).selectExpr("if(id % 40 = 0, null, concat('k ', id % 40)) AS name", "id")
    root = tempfile.mkdtemp(prefix="small-partitions-")
    back = catalog.save_table_partitioned(df, "checks.small_partitions", ["name"], root=root, small_partitions=True)
    assert sorted(map(repr, back.select("name", "id").collect())) == sorted(map(repr, df.collect()))
    files = [f for _, _, names in os.walk(root) for f in names if f.startswith("part-")]
    # One file per value, and the number after "part-" is the task's.
    assert len(files) == 40 and len({f.split("-")[1] for f in files}) > 4
