"""Rows that are easy to lose: NULL groups, unusual patterns, broken responses, empty tables, missing columns."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from lakeloom.jobs import equity, raw_catalog
from lakeloom.operators import stats
from lakeloom.operators.ranking import exact_quantiles, number_rows
from lakeloom.operators.relational import dedup_by_key
from lakeloom.plans import club
from lakeloom.plans import equity as E
from lakeloom.plans.text_search import search_documents


def test_numbering_and_quantiles_keep_null_groups(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "g string, v int")
    got = sorted((r.g or "", r.v, r.n) for r in number_rows(df, ["v"], out="n", by=["g"]).collect())
    assert got == [("", 1, 1), ("", 2, 2), ("a", 3, 1)]
    assert {r.g: r.q0_5 for r in exact_quantiles(df, "v", [0.5], by=["g"]).collect()} == {None: 1.5, "a": 3.0}


@pytest.mark.parametrize(
    ("regex", "lines"),
    [(r"x[^a]*+$", [1]), (r"(?>x[^a]*)$", [1]), ("xb", [1]), ("[xy]", [1, 2]), (r"^ya$", [2]), (r"b$|a\z", [1, 2])],
)
def test_search_finds_every_line(spark, regex, lines):
    docs = spark.createDataFrame([(1, "xb\nya"), (2, None)], "doc_id long, text string")
    assert [r.line_no for r in search_documents(docs, regex).orderBy("line_no").collect()] == lines


def test_broken_quote_bodies_give_no_rows_and_bad_numbers_null(spark):
    # Made-up responses, some of them damaged on purpose.
    day = '{"Time Series (Daily)": {"2024-01-02": {"4. close": "%s"}}}'
    bodies = [day % "1.5", day % "1.5d", day % "NaN", day % "", day % "2e1", day % "9" + " trailing", "{", "[]"]
    rows = [(f"s{i}", dt.datetime(2024, 1, 3), b) for i, b in enumerate(bodies)]
    frame = spark.createDataFrame(rows, "symbol string, fetched_at timestamp, body string")
    flat = E.flatten_quote_bodies(frame)
    close = flat.columns[-1]
    assert sorted((r[0], r[close]) for r in flat.collect()) == [("s0", 1.5), ("s1", None), ("s2", None), ("s3", None), ("s4", 20.0)]


def test_statistics_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a double, b double")
    described = {r.column_name: (r["count"], r["mean"], r["p50"]) for r in stats.describe_numeric(empty, ["a", "b"]).collect()}
    assert described == {"a": (0, None, None), "b": (0, None, None)}
    assert sorted(r.column_name for r in stats.dispersion(empty, ["a", "b"]).collect()) == ["a", "b"]


def test_bronze_gate_reports_a_missing_price_column(spark):
    bars = spark.createDataFrame([("A.csv", "2024-01-02", 1.0)], "file_name string, date string, open double")
    companies = spark.createDataFrame([("A", "s", "i")], "ticker string, sector string, industry string")
    report = {r.rule: r for r in E.bronze_gate(E.ingest_price_files(bars), companies).collect()}
    assert report["prices_columns"].violations == 5


def test_gold_aggregates_are_published(spark, sf0001):
    for _ in range(2):
        returned = equity.industry_volatility(spark, sf0001).collect()
        assert sorted(map(tuple, returned)) == sorted(map(tuple, spark.table("equity.gold_industry_volatility").collect()))
    assert equity.sector_daily_return(spark, sf0001).count() == spark.table("equity.gold_sector_returns").count() > 0


def test_industry_volatility_by_hand(spark):
    returns = [0.01, -0.02, 0.03]
    rows = [("A", dt.date(2024, 1, d + 1), "tech", r) for d, r in enumerate([None, *returns])]
    frame = spark.createDataFrame(rows, "ticker string, date date, industry string, daily_return double")
    (row,) = E.industry_volatility(frame).collect()
    windows = [statistics.stdev(returns[:2]), statistics.stdev(returns)]
    assert row.avg_20d_volatility == pytest.approx(sum(windows) / 2)


def test_dedup_keeps_the_first_row_in_mixed_order_with_nulls(spark):
    rows = [(1, None, 5, "a"), (1, 2, 1, "b"), (1, 2, 3, "c"), (2, None, None, "d"), (2, None, 1, "e"), (None, 1, 1, "f")]
    df = spark.createDataFrame(rows, "k int, x int, y int, z string")
    pick = lambda order, **kw: {r.k: r.z for r in dedup_by_key(df, ["k"], order, **kw).collect()}
    assert pick([("x", "asc"), ("y", "desc")]) == {1: "c", 2: "e", None: "f"}
    assert pick([("x", "desc"), ("y", "desc")]) == {1: "c", 2: "e", None: "f"}
    assert pick([("x", "desc")], nulls_last=False) == {1: "a", 2: "e", None: "f"}
    assert dedup_by_key(df, ["k"], [("x", "desc")]).columns == df.columns


def test_directory_leaves_out_missing_parts(spark):
    # Made-up members.
    rows = [(1, "Ray", "Ann", None), (2, None, "Bo", 1), (3, None, None, 2), (4, "", "Cy", 99)]
    members = spark.createDataFrame(rows, "memid long, surname string, firstname string, recommendedby long")
    got = {r.memid: (r.name, r.recommended_by) for r in club.member_directory(members).collect()}
    assert got == {1: ("Ray, Ann", ""), 2: ("Bo", "Ann Ray"), 3: ("", "Bo"), 4: (", Cy", "")}


def test_raw_tables_are_listed(spark, sf0001):
    raw_catalog.raw_catalog_listing(spark, sf0001)
    rows = raw_catalog.raw_catalog_listing(spark, sf0001).collect()
    assert {r.table_name for r in rows} == set(raw_catalog.RAW_TABLES)
    hosts = {r.column_name: (r.position, r.data_type) for r in rows if r.table_name == "host_info"}
    assert hosts["id"] == (1, "bigint") and hosts["timestamp"] == (8, "timestamp_ntz")


def test_tail_of_student_t():
    # With one and two degrees of freedom the tail has a closed form.
    import math

    for t in (0.0, 0.5, 3.0, 40.0):
        assert stats.t_two_sided_p(t, 1) == pytest.approx(1 - 2 / math.pi * math.atan(t))
        assert stats.t_two_sided_p(t, 2) == pytest.approx(1 - t / math.sqrt(2 + t * t))
    assert stats.t_two_sided_p(3.0, 5e6) == pytest.approx(math.erfc(3 / math.sqrt(2)), rel=1e-5)


def test_created_table_and_slices(spark):
    from lakeloom.operators.relational import from_rows, head_rows, slice_rows
    from lakeloom.operators.tables import create_table

    create_table(spark, "edge.created", "id bigint, name string")
    assert spark.table("edge.created").dtypes == [("id", "bigint"), ("name", "string")]
    rows = from_rows(spark, [(i,) for i in range(10)], "v int")
    assert [r.v for r in slice_rows(rows, [rows.v.desc()], 2, 4).collect()] == [7, 6]
    assert head_rows(rows, 3).count() == 3
