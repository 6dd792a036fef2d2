"""Global numbering, exact quantiles, quantile bins and statistics against NumPy and pandas."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeloom.operators import ranking, stats


def test_number_rows_is_a_gap_free_total_order(spark):
    rows = [(i, random.Random(i).choice([None, 1, 2, 3, 3, 5])) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, k int")
    out = ranking.number_rows(df, [F.col("k").asc_nulls_last(), F.col("id")], num_partitions=7).collect()
    got = sorted((r.row_number, r.id) for r in out)
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    assert [g[1] for g in got] == [e[0] for e in expected]
    assert [g[0] for g in got] == list(range(1, 201))


def test_number_rows_within_groups(spark):
    rows = [(g, i) for g in ["a", "b", "c"] for i in range(30 if g == "a" else 5)]
    df = spark.createDataFrame(rows, "g string, i int")
    out = ranking.number_rows(df, [F.col("i")], by=["g"], num_partitions=4).collect()
    for r in out:
        assert r.row_number == r.i + 1


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=40), min_size=1, max_size=60))
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    qs = [0.0, 0.01, 0.25, 0.5, 0.85, 1.0]
    row = ranking.exact_quantiles(df, "x", qs, names=[f"q{i}" for i in range(len(qs))], num_partitions=3).first()
    expected = np.percentile(np.array(values, dtype=float), [q * 100 for q in qs])
    assert row.n == len(values)
    for i, e in enumerate(expected):
        assert math.isclose(row[f"q{i}"], e, rel_tol=1e-9, abs_tol=1e-9)


def test_exact_quantiles_by_group(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.randint(0, 20))) for g in ["x", "y"] for _ in range(57 if g == "x" else 8)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in ranking.exact_quantiles(df, "v", [0.25, 0.75], by=["g"], names=["a", "b"]).collect()}
    for g in ["x", "y"]:
        vals = np.array([v for k, v in rows if k == g])
        assert math.isclose(got[g].a, np.percentile(vals, 25)) and math.isclose(got[g].b, np.percentile(vals, 75))


def test_quantile_bins_match_qcut(spark):
    rng = random.Random(7)
    values = [rng.uniform(0, 100) for _ in range(101)]
    df = spark.createDataFrame(list(enumerate(values)), "id int, v double")
    got = {r.id: r.bin for r in ranking.quantile_bins(df, "v", 5).collect()}
    expected = pd.qcut(pd.Series(values), 5, labels=False) + 1
    assert all(got[i] == int(expected[i]) for i in range(len(values)))


def test_quantile_bins_repeated_edges_take_lowest_bin(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0] * 8 + [2.0, 3.0])], "id int, v double")
    got = sorted(r.bin for r in ranking.quantile_bins(df, "v", 5).collect())
    assert got == [1] * 8 + [5, 5]


@pytest.mark.parametrize("n", [1, 2, 3, 7, 10, 61])
def test_rank_bins_match_qcut_of_ranks(spark, n):
    df = spark.range(1, n + 1).select(F.col("id").alias("r"))
    got = [r[0] for r in df.select(ranking.rank_bins("r", F.lit(n), 5)).orderBy("r").collect()]
    if n == 1:
        assert got == [1]
    else:
        expected = list(pd.qcut(pd.Series(range(1, n + 1)), 5, labels=False) + 1)
        assert got == expected


def test_kernel_density_matches_brute_force(spark):
    rng = random.Random(11)
    values = [round(rng.gauss(50, 15), 1) for _ in range(300)] + [50.0] * 5
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "g double")
    points = [0.0, 25.0, 50.0, 100.0]
    got = {r.point: r.density for r in stats.kernel_density(df, "g", points).collect()}
    x = np.array(values)
    h = x.std(ddof=1) * len(x) ** -0.2
    for p in points:
        expected = np.mean(np.exp(-(((p - x) / h) ** 2) / 2) / (h * math.sqrt(2 * math.pi)))
        assert math.isclose(got[p], expected, rel_tol=1e-9)


def test_kernel_density_of_constant_or_single_value_is_null(spark):
    for values in ([3.0, 3.0, 3.0], [4.0]):
        df = spark.createDataFrame([(v,) for v in values], "g double")
        assert all(r.density is None for r in stats.kernel_density(df, "g", [0.0, 3.0]).collect())


def test_linear_fit_matches_closed_form(spark):
    rng = random.Random(5)
    xs = [rng.uniform(1, 10) for _ in range(40)]
    ys = [3 * x - 2 + rng.gauss(0, 2) for x in xs]
    df = spark.createDataFrame(list(zip(xs, ys)), "x double, y double")
    fit = stats.linear_fit(df, "x", "y").first()
    slope, intercept = np.polyfit(xs, ys, 1)
    r = np.corrcoef(xs, ys)[0, 1]
    assert math.isclose(fit.slope, slope, rel_tol=1e-9) and math.isclose(fit.intercept, intercept, rel_tol=1e-9)
    assert math.isclose(fit.r, r, rel_tol=1e-9)
    sxx = np.sum((np.array(xs) - np.mean(xs)) ** 2)
    syy = np.sum((np.array(ys) - np.mean(ys)) ** 2)
    std_err = math.sqrt((1 - r * r) * syy / sxx / (len(xs) - 2))
    assert math.isclose(fit.std_err, std_err, rel_tol=1e-9)
    assert 0.0 <= fit.p_value < 1e-6


def test_student_t_tail_known_values():
    # Two-sided tails of Student's t from standard tables.
    assert math.isclose(stats.t_two_sided_p(2.0, 10), 0.07338803477, rel_tol=1e-8)
    assert math.isclose(stats.t_two_sided_p(1.0, 1), 0.5, rel_tol=1e-9)
    assert math.isclose(stats.t_two_sided_p(2.228138852, 10), 0.05, rel_tol=1e-6)
    assert math.isclose(stats.t_two_sided_p(0.0, 5), 1.0, rel_tol=1e-12)


def test_linear_fit_needs_varying_hours(spark):
    df = spark.createDataFrame([(2.0, 5.0), (2.0, 7.0), (2.0, 9.0)], "x double, y double")
    fit = stats.linear_fit(df, "x", "y").first()
    assert fit.n == 3 and fit.slope is None and fit.r is None and fit.std_err is None and fit.p_value is None


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 10.0, 5.0, 9.999, 1.0, None]], "g double")
    rows = stats.histogram(df, "g", 10).orderBy("bin").collect()
    assert [r.rows for r in rows] == [1, 1, 0, 0, 0, 1, 0, 0, 0, 2]
    const = spark.createDataFrame([(4.0,), (4.0,)], "g double")
    rows = stats.histogram(const, "g", 10).orderBy("bin").collect()
    assert rows[0].lower == 3.5 and rows[-1].upper == 4.5 and sum(r.rows for r in rows) == 2
    empty = spark.createDataFrame([(None,)], "g double")
    assert stats.histogram(empty, "g", 10).count() == 0


def test_box_stats_match_numpy(spark):
    rng = random.Random(2)
    values = [rng.uniform(0, 10) for _ in range(50)] + [40.0, -25.0]
    df = spark.createDataFrame([(True, v) for v in values], "g boolean, x double")
    r = stats.box_stats(df, "x", ["g"]).first()
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    iqr = q3 - q1
    inside = [v for v in values if q1 - 1.5 * iqr <= v <= q3 + 1.5 * iqr]
    assert math.isclose(r.q1, q1) and math.isclose(r.median, med) and math.isclose(r.q3, q3)
    assert r.lower_whisker == min(inside) and r.upper_whisker == max(inside) and r.outliers == 2


def test_central_summary_mode_prefers_smallest_tie(spark):
    df = spark.createDataFrame([(v,) for v in [3.0, 1.0, 3.0, 1.0, 2.0, None]], "g double")
    r = stats.central_summary(df, "g").first()
    assert (r.min, r.max, r.median, r.mode) == (1.0, 3.0, 2.0, 1.0)
    assert math.isclose(r.mean, 2.0)


def test_minmax_scale_constant_column_gives_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    scaled = stats.minmax_scale(df, ["a", "b"], ["sa", "sb"])
    rows = df.select(scaled["sa"].alias("sa"), scaled["sb"].alias("sb")).orderBy("sa").collect()
    assert [tuple(r) for r in rows] == [(0.0, 0.0), (1.0, 0.0)]


def test_correlation_of_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    assert stats.correlation(df, "x", "y").first().r is None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(min_value=0, max_value=9)), min_size=1, max_size=50),
       st.integers(min_value=1, max_value=6))
def test_grouped_numbering_matches_python(spark, rows, parts):
    data = [(g, v, i) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, v int, i int")
    got = {r.i: r.row_number for r in ranking.number_rows(df, [F.col("v"), F.col("i")], by=["g"], num_partitions=parts).collect()}
    for g in {d[0] for d in data}:
        ordered = sorted((d for d in data if d[0] == g), key=lambda d: (d[1], d[2]))
        assert [got[d[2]] for d in ordered] == list(range(1, len(ordered) + 1))
