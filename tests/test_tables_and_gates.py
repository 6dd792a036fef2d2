"""Table changes, constraint checks and quality gates on small hand-made tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from lakeloom.operators import tables as T
from lakeloom.plans import club as C
from lakeloom.plans import equity as E

FAC = "facid bigint, name string, membercost decimal(18,4), guestcost decimal(18,4), initialoutlay decimal(18,4), monthlymaintenance decimal(18,4)"


def _fac(spark, rows):
    return spark.createDataFrame([(i, n, Decimal(a), Decimal(b), Decimal(c), Decimal(d)) for i, n, a, b, c, d in rows], FAC)


def test_insert_with_next_key_on_empty_and_filled_tables(spark):
    empty = spark.createDataFrame([], FAC)
    out = T.insert_with_next_key(empty, [{"name": "A"}, {"name": "B"}], "facid").orderBy("facid").collect()
    assert [(r.facid, r.name) for r in out] == [(1, "A"), (2, "B")]
    filled = _fac(spark, [(0, "x", 1, 1, 1, 1), (7, "y", 1, 1, 1, 1)])
    out = T.insert_with_next_key(filled, [{"name": "Spa", "membercost": 20}], "facid").where("name = 'Spa'").first()
    assert out.facid == 8 and out.membercost == Decimal("20.0000")


def test_insert_rows_detects_duplicate_key(spark):
    fac = _fac(spark, [(9, "Old", 1, 1, 1, 1)])
    new = T.insert_rows(fac, [{"facid": 9, "name": "Spa Suite"}])
    rep = T.check_table_constraints(new, "club_facilities", ["facid"], ["facid", "name"])
    with pytest.raises(T.ConstraintViolation):
        T.enforce_constraints(rep)


def test_update_where_unknown_condition_leaves_row(spark):
    fac = _fac(spark, [(1, "a", 1, 1, 5, 1), (2, "b", 1, 1, 5, 1)]).union(
        spark.createDataFrame([(None, "c", Decimal(1), Decimal(1), Decimal(5), Decimal(1))], FAC)
    )
    out = T.update_where(fac, F.col("facid") == 1, {"initialoutlay": F.lit(10000)}).collect()
    assert sorted((r.name, r.initialoutlay) for r in out) == [
        ("a", Decimal("10000.0000")), ("b", Decimal("5.0000")), ("c", Decimal("5.0000"))
    ]


def test_update_from_row_uses_old_values_and_handles_missing_source(spark):
    fac = _fac(spark, [(0, "src", "5", "25.5555", 1, 1), (1, "dst", 1, 1, 1, 1)])
    price = {c: (F.col(c) * F.lit(1.1).cast("decimal(2,1)")).cast("decimal(18,4)") for c in ["membercost", "guestcost"]}
    out = {r.facid: r for r in T.update_from_row(fac, F.col("facid") == 1, F.col("facid") == 0, price).collect()}
    assert out[1].membercost == Decimal("5.5000") and out[1].guestcost == Decimal("28.1111")
    assert out[0].membercost == Decimal("5.0000")
    nosrc = _fac(spark, [(1, "dst", 1, 1, 1, 1)])
    out = T.update_from_row(nosrc, F.col("facid") == 1, F.col("facid") == 0, price).first()
    assert out.membercost is None and out.guestcost is None
    two = _fac(spark, [(0, "a", 1, 1, 1, 1), (0, "b", 2, 2, 1, 1), (1, "dst", 1, 1, 1, 1)])
    with pytest.raises(Exception):
        T.update_from_row(two, F.col("facid") == 1, F.col("facid") == 0, price).collect()


MEM = "memid bigint, surname string, firstname string, address string, zipcode int, telephone string, recommendedby bigint, joindate timestamp_ntz"


def _members(spark, rows):
    when = dt.datetime(2012, 7, 1)
    return spark.createDataFrame([(m, s, f, "addr", 1, "555-123-4567", r, when) for m, s, f, r in rows], MEM)


def test_delete_members_without_bookings_clears_pointers(spark):
    members = _members(spark, [(0, "GUEST", "GUEST", None), (1, "A", "a", None), (2, "B", "b", 1), (3, "C", "c", 2)])
    bookings = spark.createDataFrame([(1, 0, 0), (2, 0, 3)], "bookid bigint, facid bigint, memid bigint")
    out = {r.memid: r.recommendedby for r in C.delete_members_without_bookings(members, bookings).collect()}
    assert out == {0: None, 3: None}


def test_delete_referenced_refuses_members_with_bookings(spark):
    members = _members(spark, [(1, "A", "a", None)])
    bookings = spark.createDataFrame([(1, 0, 1)], "bookid bigint, facid bigint, memid bigint")
    with pytest.raises(T.ConstraintViolation):
        T.delete_referenced(members, members.select("memid"), "memid", blockers=[(bookings, "memid")])


def test_delete_where_keeps_unknown(spark):
    df = spark.createDataFrame([(1, dt.datetime(2013, 7, 1)), (2, None), (3, dt.datetime(2012, 1, 1))], "id int, j timestamp_ntz")
    kept = T.delete_where(df, F.col("j") >= F.lit("2013-06-01 00:00:00").cast("timestamp_ntz"))
    assert sorted(r.id for r in kept.collect()) == [2, 3]


def test_member_constraints_count_characters(spark):
    long_name = "é" * 201
    members = _members(spark, [(1, long_name, "x", None), (1, "B", None, None)])
    facilities = spark.createDataFrame([], FAC)
    bookings = spark.createDataFrame([], "bookid bigint, facid bigint, memid bigint, starttime timestamp_ntz, slots int")
    report = C.constraint_report(members, facilities, bookings).collect()
    rep = {r.rule: r.violations for r in report if r.table_name == "club_members"}
    assert rep["primary_key_duplicate"] == 1 and rep["not_null"] == 1 and rep["surname_too_long"] == 1
    assert rep["firstname_too_long"] == 0


def test_foreign_keys_count_rows_per_missing_value(spark):
    members = _members(spark, [(1, "A", "a", 99), (2, "B", "b", 99), (3, "C", "c", None)])
    got = T.check_foreign_key(members, members, "recommendedby", "memid", "members_recommender").collect()
    assert [(r.missing_key, r.rows) for r in got] == [(99, 2)]


PRICES = "ticker string, date date, open double, high double, low double, close double, adj_close double, volume bigint"


def test_bronze_gate_reports_missing_columns_and_empty_tables(spark):
    prices = spark.createDataFrame([], "Date string, Open double, `Adj Close` double, ticker string")
    companies = spark.createDataFrame([("A", "s", "i")], "ticker string, sector string, industry string")
    rep = {r.rule: r.violations for r in E.bronze_gate(prices, companies).collect()}
    assert rep == {"prices_columns": 4, "prices_not_empty": 1, "companies_columns": 0, "companies_not_empty": 0}


def test_gold_gate_bounds_are_inclusive(spark):
    rows = [("A", 0.9, "s", "i"), ("A", -0.9, "s", "i"), ("A", 0.9000001, "s", "i"), ("A", None, "s", None)]
    df = spark.createDataFrame(rows, "ticker string, daily_return double, sector string, industry string").withColumns(
        {"date": F.current_date(), "adj_close": F.lit(1.0)}
    )
    rep = {r.rule: r.violations for r in E.gold_gate(df).collect()}
    assert rep == {"columns": 0, "sector_null": 0, "industry_null": 1, "return_out_of_range": 1}


def test_insert_facility_refuses_an_existing_key(spark):
    import os
    import tempfile

    from lakeloom.jobs import club

    folder = tempfile.mkdtemp(prefix="fac-")
    # A made-up facilities table that already holds id 9.
    _fac(spark, [(8, "Pool", 0, 5, 1, 1), (9, "Old Spa", 1, 1, 1, 1)]).write.parquet(os.path.join(folder, "club_facilities.parquet"))
    with pytest.raises(T.ConstraintViolation):
        club.insert_facility(spark, folder)
    ok_folder = tempfile.mkdtemp(prefix="fac-")
    _fac(spark, [(8, "Pool", 0, 5, 1, 1)]).write.parquet(os.path.join(ok_folder, "club_facilities.parquet"))
    out = club.insert_facility(spark, ok_folder).orderBy("facid").collect()
    assert [(r.facid, r.name) for r in out] == [(8, "Pool"), (9, "Spa Suite")]


def test_emptied_bookings_table_keeps_its_schema(spark, sf0001):
    from lakeloom.jobs import club

    assert club.delete_all_bookings(spark, sf0001).count() == 0
    table = spark.table("club.bookings")
    assert table.count() == 0
    assert table.dtypes == [("bookid", "bigint"), ("facid", "bigint"), ("memid", "bigint"),
                            ("starttime", "timestamp_ntz"), ("slots", "int")]


RAW_BARS = "file_name string, date string, open double, high double, low double, close double, adj_close double, volume string"
RAW_COMPANIES = "ticker string, company_name string, short_name string, sector string, industry string, exchange string, market_cap string, website string"


def _raw_bars(spark, closes):
    return spark.createDataFrame([(f, f"2024-01-0{d}", 1.0, 2.0, 1.0, 1.0, c, "5") for f, d, c in closes], RAW_BARS)


def test_daily_job_without_matching_companies_publishes_an_empty_gold_table(spark):
    companies = spark.createDataFrame([("Z", "z", "z", "Tech", "Soft", "X", "1", None)], RAW_COMPANIES)
    gold = E.run_daily_job(_raw_bars(spark, [("A.csv", 2, 1.0)]), companies, database="no_matches")
    assert gold.count() == 0 and gold.columns == E.ENRICHED_COLUMNS
