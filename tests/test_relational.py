"""Relational operators against plain-Python versions of the same rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeloom.operators import relational as Rel

ROW = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.integers(min_value=0, max_value=2),
    st.one_of(st.none(), st.integers(min_value=-3, max_value=3)),
    st.one_of(st.none(), st.floats(min_value=-2, max_value=2, allow_nan=False).map(lambda x: round(x, 1))),
)


def _python_pick(rows, descending):
    """First row per (k1, k2) ordered by (x, y) in the given direction with NULLs last, then the whole row."""
    best = {}
    for r in rows:
        def key(row):
            out = []
            for v in row[2:]:
                out += [v is None, 0 if v is None else (-v if descending else v)]
            return out

        k = (r[0], r[1])
        if k not in best or key(r) < key(best[k]) or (key(r) == key(best[k]) and r < best[k]):
            best[k] = r
    return best


@settings(max_examples=6, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40))
def test_dedup_by_key_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k1 string, k2 int, x int, y double")
    for direction in ("asc", "desc"):
        got = {(r.k1, r.k2): (r.x, r.y) for r in Rel.dedup_by_key(df, ["k1", "k2"], [("x", direction), ("y", direction)]).collect()}
        expected = {k: (v[2], v[3]) for k, v in _python_pick(rows, direction == "desc").items()}
        assert got == expected


def test_dedup_mixed_directions_on_time(spark):
    import datetime as dt

    rows = [("h", dt.datetime(2024, 1, 1), "b"), ("h", dt.datetime(2024, 1, 2), "z"), ("h", dt.datetime(2024, 1, 2), "a")]
    df = spark.createDataFrame(rows, "h string, t timestamp_ntz, s string")
    out = Rel.dedup_by_key(df, ["h"], [("t", "desc"), ("s", "asc")]).first()
    assert (out.t, out.s) == (dt.datetime(2024, 1, 2), "a")


def test_top_groups_with_ties_keeps_all_leaders(spark):
    df = spark.createDataFrame([(1, 5), (2, 3), (2, 2), (3, 1)], "k int, v int")
    assert sorted(tuple(r) for r in Rel.top_groups_with_ties(df, "k", "v", "total").collect()) == [(1, 5), (2, 5)]


def test_missing_keys_ignores_nulls_and_repeats(spark):
    left = spark.createDataFrame([("A",), ("A",), ("B",), (None,)], "t string")
    right = spark.createDataFrame([("B",), (None,)], "t string")
    assert [r.t for r in Rel.missing_keys(left, right, "t").collect()] == ["A"]


def test_union_distinct_takes_first_names(spark):
    a = spark.createDataFrame([("x",), ("y",)], "surname string")
    b = spark.createDataFrame([("y",), ("z",)], "name string")
    out = Rel.union_distinct(a, b)
    assert out.columns == ["surname"] and sorted(r.surname for r in out.collect()) == ["x", "y", "z"]


def test_period_change_skips_gaps_and_zero(spark):
    df = spark.createDataFrame([("a", 1, 10.0), ("a", 5, 0.0), ("a", 9, 3.0), ("b", 1, 4.0)], "k string, t int, v double")
    out = df.select("k", "t", Rel.period_change("v", ["k"], ["t"]).alias("c")).orderBy("k", "t").collect()
    assert [r.c for r in out] == [None, -1.0, None, None]


def test_slice_rows_is_end_exclusive(spark):
    df = spark.range(10)
    assert [r.id for r in Rel.slice_rows(df, [F.col("id")], 2, 5).collect()] == [2, 3, 4]


def test_cluster_and_sort_keeps_keys_together(spark):
    df = spark.createDataFrame([(k, t) for k in "abcde" for t in range(5, 0, -1)], "k string, t int")
    parts = Rel.cluster_and_sort(df, ["k"], ["t"]).rdd.glom().collect()
    seen = {}
    for i, part in enumerate(parts):
        for r in part:
            assert seen.setdefault(r.k, i) == i
        for k in {r.k for r in part}:
            ts = [r.t for r in part if r.k == k]
            assert ts == sorted(ts)
