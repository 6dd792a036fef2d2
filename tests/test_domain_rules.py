"""Equity, retail, club and telemetry rules on small hand-made tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lakeloom.plans import club as C
from lakeloom.plans import equity as E
from lakeloom.plans import retail as R

BARS = "file_name string, date string, open double, high double, low double, close double, adj_close double, volume string"


def _bars(spark, rows):
    return spark.createDataFrame(rows, BARS)


def test_ingest_keeps_every_row_and_decodes_tickers(spark):
    rows = [
        ("%5EX.csv", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 1.0, "5"),
        ("007.csv", "null", float("nan"), 1.0, 1.0, 1.0, 1.0, "12.0"),
        ("qz+u.csv", None, None, None, None, None, None, None),
        (" ab .csv", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 1.0, "1"),
    ]
    out = E.ingest_price_files(_bars(spark, rows)).collect()
    assert [r.ticker for r in out] == ["^X", "007", "QZ+U", "AB"]
    assert out[1].volume == "12.0" and out[1].date == "null"


def test_clean_prices_rules_and_choice_among_repeats(spark):
    rows = [
        ("A.csv", "2024-01-02", 1.0, 2.0, 1.0, 1.5, 1.5, "100"),
        ("A.csv", "2024-01-02", 1.0, 2.0, 1.0, 1.5, 1.6, "100.0"),
        ("A.csv", "2024-01-02", 1.0, 2.0, 1.0, 1.5, 1.4, "90"),
        ("A.csv", "2021-02-30", 1.0, 2.0, 1.0, 1.5, 1.5, "100"),
        ("A.csv", "03/15/2021", 1.0, 2.0, 1.0, 1.5, 1.5, "100"),
        ("A.csv", "2024-01-03", float("nan"), 2.0, 1.0, 1.5, 1.5, "100"),
        ("A.csv", "2024-01-04", 1.0, 2.0, 1.0, 1.5, 1.5, "0"),
        ("A.csv", "2024-01-05", 1.0, 1.0, 2.0, 1.5, 1.5, "10"),
        ("A.csv", "2024-01-08", -1.0, 2.0, 1.0, 1.5, 1.5, "10"),
        ("A.csv", "2024-01-09", 0.0, 2.0, 0.0, 1.5, 1.5, "null"),
        ("B.csv", "2024-01-09", 0.0, 2.0, 0.0, 0.0, 1.5, "7"),
    ]
    out = E.clean_prices(E.ingest_price_files(_bars(spark, rows))).collect()
    got = sorted((r.ticker, r.date, r.adj_close, r.volume) for r in out)
    assert got == [("A", dt.date(2024, 1, 2), 1.6, 100), ("B", dt.date(2024, 1, 9), 1.5, 7)]


def test_enrich_returns_skip_gaps_and_start_null(spark):
    prices = spark.createDataFrame(
        [("A", dt.date(2024, 1, d), 1.0, 1.0, 1.0, 1.0, float(v), 1) for d, v in [(2, 10), (3, 11), (9, 22)]],
        "ticker string, date date, open double, high double, low double, close double, adj_close double, volume bigint",
    )
    companies = spark.createDataFrame(
        [("A", "n", "s", "Tech", "Soft", "X", 1.0, None), ("B", "n", "s", "Tech", "Soft", "X", None, None)],
        "ticker string, company_name string, short_name string, sector string, industry string, exchange string, market_cap double, website string",
    )
    out = E.enrich_prices(prices, companies).orderBy("date").collect()
    assert [r.daily_return for r in out][0] is None
    assert abs(out[1].daily_return - 0.1) < 1e-12 and abs(out[2].daily_return - 1.0) < 1e-12


def test_clean_companies_normalises_and_picks_smallest(spark):
    rows = [(" aa ", "Zed", "z", " Tech ", "Soft", "X", "1,250.5", "w"), ("AA", "Acme", "a", "Tech", "Soft", "X", "2.1B", None),
            ("BB", "B", "b", None, "Soft", "X", "3", None), ("CC", "C", "c", "Tech", None, "X", "3", None)]
    df = spark.createDataFrame(rows, "ticker string, company_name string, short_name string, sector string, industry string, exchange string, market_cap string, website string")
    out = E.clean_companies(df).collect()
    assert [(r.ticker, r.company_name, r.market_cap) for r in out] == [("AA", "Acme", None)]


TX = "invoice_no string, stock_code string, description string, quantity int, invoice_date string, price decimal(10,2), customer_id bigint, country string"


def _tx(spark, rows):
    return R.prepare_transactions(spark.createDataFrame(rows, TX))


def test_rfm_recency_counts_whole_days_and_reference_is_latest_plus_one_day(spark):
    rows = [
        ("1", "S", "d", 1, "2011-01-01 00:00:00", Decimal("2.00"), 7, "X"),
        ("2", "S", "d", 1, "2011-01-02 12:00:00", Decimal("2.00"), None, "X"),
        ("C3", "S", "d", -1, "2011-01-01 00:00:00", Decimal("2.00"), 7, "X"),
    ]
    out = R.rfm_all(_tx(spark, rows)).collect()
    assert [(r.customer_id, r.recency, r.frequency, r.monetary) for r in out] == [(7, 2, 2, Decimal("0.00"))]


def test_every_score_pair_has_one_segment(spark):
    pairs = [(r, f) for r in range(1, 6) for f in range(1, 6)]
    df = spark.createDataFrame(pairs, "r int, f int")
    got = {(x.r, x.f): x.s for x in df.select("r", "f", R.segment_of(F.col("r"), F.col("f")).alias("s")).collect()}
    assert None not in got.values()
    assert got[(5, 1)] == "New Customers" and got[(5, 5)] == "Champions" and got[(1, 5)] == "Can't Lose"
    assert got[(3, 3)] == "Need Attention" and got[(2, 4)] == "At Risk" and got[(4, 1)] == "Promising"


def test_monthly_growth_skips_missing_months_and_zero(spark):
    sales = spark.createDataFrame([(201101, Decimal("10")), (201103, Decimal("0")), (201104, Decimal("5"))], "year_month int, sales decimal(38,2)")
    got = [r.growth_pct for r in R.monthly_growth(sales).orderBy("year_month").collect()]
    assert got == [None, -100.0, None]


def test_new_vs_existing_zero_fills_months_without_customers(spark):
    rows = [
        ("1", "S", "d", 1, "2011-01-05 10:00:00", Decimal("1.00"), 5, "X"),
        ("2", "S", "d", 1, "2011-02-05 10:00:00", Decimal("1.00"), None, "X"),
        ("3", "S", "d", 1, "2011-03-05 10:00:00", Decimal("1.00"), 5, "X"),
        ("4", "S", "d", 1, "2011-03-06 10:00:00", Decimal("1.00"), 6, "X"),
    ]
    got = sorted(tuple(r) for r in R.new_vs_existing(_tx(spark, rows)).collect())
    assert got == [(201101, 1, 0), (201102, 0, 0), (201103, 1, 1)]


def test_monthly_orders_counts_invoice_time_pairs(spark):
    rows = [
        ("1", "S", "d", 1, "2011-01-05 10:00:00", Decimal("1.00"), 5, "X"),
        ("1", "T", "d", 1, "2011-01-05 10:01:00", Decimal("1.00"), 5, "X"),
        ("C2", "S", "d", -1, "2011-01-05 10:00:00", Decimal("1.00"), 5, "X"),
    ]
    assert [tuple(r) for r in R.monthly_orders(_tx(spark, rows)).collect()] == [(201101, 3, 1, 1)]


def test_numbered_members_null_join_date_last(spark):
    rows = [(1, dt.datetime(2012, 5, 1)), (2, None), (3, dt.datetime(2012, 1, 1)), (4, dt.datetime(2012, 1, 1))]
    members = spark.createDataFrame([(m, "s", "f", j) for m, j in rows], "memid bigint, surname string, firstname string, joindate timestamp_ntz")
    got = sorted((r.row_number, r.memid) for r in C.numbered_members(members).collect())
    assert got == [(1, 3), (2, 4), (3, 1), (4, 2)]


def test_daily_calendar_includes_both_ends_and_empty_days(spark):
    b = spark.createDataFrame(
        [(1, dt.datetime(2012, 10, 1, 8, 0)), (2, dt.datetime(2012, 10, 3, 23, 30)), (3, dt.datetime(2012, 10, 4, 0, 0))],
        "bookid bigint, starttime timestamp_ntz",
    )
    got = [(r.day.day, r.bookings) for r in C.daily_booking_calendar(b, "2012-10-01", "2012-10-03").orderBy("day").collect()]
    assert got == [(1, 1), (2, 0), (3, 1)]


def test_daily_job_publishes_every_layer_and_reruns_replace(spark, sf0001):
    import os

    raw_prices = spark.read.parquet(os.path.join(sf0001, "price_bars.parquet"))
    raw_companies = spark.read.parquet(os.path.join(sf0001, "company_profiles.parquet"))
    first = E.run_daily_job(raw_prices, raw_companies, database="job_check").count()
    counts = {t: spark.table(f"job_check.{t}").count() for t in
              ["bronze_prices", "bronze_companies", "silver_prices", "silver_companies", "gold_enriched",
               "gold_sector_returns", "gold_industry_volatility"]}
    second = E.run_daily_job(raw_prices, raw_companies, database="job_check").count()
    again = {t: spark.table(f"job_check.{t}").count() for t in counts}
    assert first == second == counts["gold_enriched"] and counts == again
    assert counts["bronze_prices"] == raw_prices.count()
    tickers = {r.ticker for r in spark.table("job_check.bronze_prices").select("ticker").distinct().collect()}
    assert all(isinstance(t, str) for t in tickers)
