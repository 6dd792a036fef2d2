"""Column expressions on hand-made values, including the awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeloom.functions import dates, documents, numbers, text


def _one(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_percent_decode_keeps_plus(spark):
    out = _one(spark, ["%5EX", "QZ+U", "007", "a%2Fb", "%ZZ"], "s string", text.percent_decode)
    assert out[:4] == ["^X", "QZ+U", "007", "a/b"]
    assert out[4] is None


def test_parse_grouped_number(spark):
    values = ["1,250,500", "1250.5", "-3", "2.1B", "1.2E9", "1,250.5", None, "", "12."]
    out = _one(spark, values, "s string", numbers.parse_grouped_number)
    assert out == [1250500.0, 1250.5, None, None, None, 1250.5, None, None, None]


def test_parse_whole_number_drops_fraction(spark):
    values = ["12345.0", "12345", "null", "0", "", None, "12.9", "-4", "1e3"]
    out = _one(spark, values, "s string", lambda c: numbers.parse_whole_number(c, "bigint"))
    assert out == [12345, 12345, None, 0, None, None, 12, -4, None]


def test_parse_int_rejects_fractions_and_words(spark):
    out = _one(spark, ["12", "+7", "1.5", "x", "99999999999", None], "s string", lambda c: numbers.parse_int(c, "int"))
    assert out == [12, 7, None, None, None, None]


def test_strict_dates(spark):
    values = ["2021-03-15", "2021-02-30", "03/15/2021", "null", "", None, "2021-3-5"]
    out = _one(spark, values, "s string", dates.parse_date_strict)
    assert out == [dt.date(2021, 3, 15), None, None, None, None, None, None]


def test_nan_becomes_null(spark):
    out = _one(spark, [1.0, float("nan"), None], "x double", numbers.nan_to_null)
    assert out == [1.0, None, None]


def test_split_lines_terminators(spark):
    values = ["a\r\nb\rc\n", "", "\n", "a\n\n", "one", None, "x\r\n"]
    out = _one(spark, values, "s string", text.split_lines)
    assert out == [["a", "b", "c"], [], [""], ["a", ""], ["one"], None, ["x"]]


def test_last_line_and_fields(spark):
    values = [" r b\n 1  0   5\n", "a\nb", "only", "x\r\n  7 8 9  \r\n", None]
    out = _one(spark, values, "s string", lambda c: text.fields(text.last_line(c)))
    assert out == [["1", "0", "5"], ["b"], ["only"], ["7", "8", "9"], None]


def test_elapsed_days_counts_whole_24_hour_periods(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2011, 1, 1, 0, 0), dt.datetime(2011, 1, 2, 12, 0)), (dt.datetime(2011, 1, 1, 23, 0), dt.datetime(2011, 1, 2, 1, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(dates.elapsed_days("a", "b")).collect()] == [1, 0]


def test_quote_body_flattening(spark):
    from lakeloom.plans.equity import flatten_quote_bodies

    # Made-up quote responses for the test, one of them not JSON at all.
    good = '{"Meta Data": {}, "Time Series (Daily)": {"2024-01-02": {"4. close": "10.5"}, "2024-12-30": {"4. close": ""}}}'
    rows = [("A", good), ("B", '{"Note": "limit reached"}'), ("C", "not json"), ("A", good)]
    out = flatten_quote_bodies(spark.createDataFrame(rows, "symbol string, body string")).collect()
    got = sorted((r.company, r.date, r.close) for r in out)
    assert got == [
        ("A", dt.date(2024, 1, 2), 10.5), ("A", dt.date(2024, 1, 2), 10.5),
        ("A", dt.date(2024, 12, 30), None), ("A", dt.date(2024, 12, 30), None),
    ]


def test_iso_week_year_versus_calendar_year(spark):
    from lakeloom.plans.equity import weekly_max_close

    daily = spark.createDataFrame(
        [("A", dt.date(2024, 1, 2), 1.0), ("A", dt.date(2024, 12, 30), 2.0)], "company string, date date, close double"
    )
    iso = sorted(tuple(r) for r in weekly_max_close(daily).collect())
    cal = sorted(tuple(r) for r in weekly_max_close(daily, calendar_year=True).collect())
    assert iso == [("A", 2024, 1, 1.0), ("A", 2025, 1, 2.0)]
    assert cal == [("A", 2024, 1, 2.0)]


def test_vector_features(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, []), (3, None), (4, [1.0, None])], "id int, v array<float>")
    feats = documents.vector_features(F.col("v"), 2.0)
    rows = df.select("id", *[feats[k].alias(k) for k in ["dims", "mean", "first", "scaled", "repeated"]]).orderBy("id").collect()
    assert tuple(rows[0])[1:] == (2, 1.5, 1.0, [2.0, 4.0], [1.0, 2.0, 1.0, 2.0])
    assert tuple(rows[1])[1:] == (0, None, None, [], [])
    assert tuple(rows[2])[1:] == (None, None, None, None, None)
    assert rows[3]["mean"] is None and rows[3]["dims"] == 2


def test_parsing_and_ordering_do_not_depend_on_the_session_time_zone(spark):
    from lakeloom.operators.relational import dedup_by_key

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2011-03-13 does not exist in New York (daylight-saving gap); as a wall-clock time it is kept.
        out = _one(spark, ["2011-03-13 02:30:00", "2011-11-06 01:30:00"], "s string", dates.parse_timestamp_ntz)
        assert out == [dt.datetime(2011, 3, 13, 2, 30), dt.datetime(2011, 11, 6, 1, 30)]
        rows = [("h", "2011-03-13 02:30:00", "x"), ("h", "2011-03-13 03:30:00", "y")]
        df = spark.createDataFrame(rows, "h string, t string, s string").withColumn("t", F.col("t").cast("timestamp_ntz"))
        assert dedup_by_key(df, ["h"], [("t", "desc"), ("s", "asc")]).first().s == "y"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_elapsed_days_across_a_daylight_saving_gap(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [("2011-03-12 02:45:00", "2011-03-13 02:30:00"), ("2011-03-12 02:30:00", "2011-03-13 02:30:00"),
                ("2011-03-12 00:00:00", "2011-03-14 12:00:00.5")]
        df = spark.createDataFrame(rows, "a string, b string").select(
            F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
        )
        assert [r[0] for r in df.select(dates.elapsed_days("a", "b")).collect()] == [0, 1, 2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
