"""Global numbering, running counts and exact quantiles without a single-task window.

A window with no partition key (``row_number().over(Window.orderBy(...))``)
moves every row into one task. These operators instead range-partition the
rows, number them inside each range and add the sizes of the earlier ranges,
which come from a table with one row per (range, group) and so stay small.
The range-partitioned rows are checkpointed first, so that the sizes and the
numbering are computed from one and the same split of the rows.

Exact quantiles first reduce the input to (value, count) pairs with a
partial aggregation, so repeated and hot values shrink before any shuffle,
and then locate the two ranks around each quantile position.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.session import materialize

_PART = "_range_part"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sort_exprs(order: Sequence[Column | str]) -> list[Column]:
    out = []
    for o in order:
        c = F.col(o) if isinstance(o, str) else o
        out.append(c)
    return out


def running_count(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    weight: str | None = None,
    before: str = "rows_before",
    total: str = "group_rows",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add, per row, the weight of all rows ordered before it within its group, and the group's total.

    Rows are ordered by ``order`` (Column sort expressions are honoured) and
    must be unique on (by, order) when ties matter. ``weight`` defaults to 1
    per row. The work is spread over ``num_partitions`` range partitions.
    """
    n = _partitions(df, num_partitions)
    keys = [F.col(b) for b in by] + _sort_exprs(order)
    w = F.col(weight) if weight else F.lit(1).cast("bigint")
    # The range-partitioned rows are written once to the checkpoint folder: both uses below (range sizes
    # and numbering inside a range) then see the same split, which a second sampling pass could change.
    ranged = materialize(df.repartitionByRange(n, *keys))
    parted = ranged.withColumn(_PART, F.spark_partition_id()).withColumn("_w", w)

    # One row per (range, group): the weight it holds, then the weight of earlier ranges of the group.
    sizes = parted.groupBy(_PART, *by).agg(F.sum("_w").alias("_size"))
    group_w = Window.partitionBy(*by).orderBy(_PART) if by else Window.orderBy(_PART)
    offsets = sizes.select(
        _PART,
        *by,
        (F.sum("_size").over(group_w.rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
        F.sum("_size").over(group_w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(total),
    ).fillna(0, subset=["_offset"])

    inside = Window.partitionBy(_PART, *by).orderBy(*_sort_exprs(order)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = parted.withColumn("_local", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
    # The offsets table has at most (partitions x groups straddling a boundary) + groups rows.
    # Groups may be NULL, so their keys are compared null-safely.
    offsets = offsets.withColumnsRenamed({c: f"_of_{c}" for c in [_PART, *by]})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [_PART, *by]])
    joined = local.join(offsets, same, "inner").drop(*[f"_of_{c}" for c in [_PART, *by]])
    return joined.withColumn(before, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        _PART, "_w", "_local", "_offset"
    )


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    out: str = "row_number",
    by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """1-based row numbers in ``order`` (within ``by`` groups), without an unpartitioned window.

    End ``order`` with a unique key: rows that tie on every order column get
    an arbitrary but gap-free numbering.
    """
    counted = running_count(df, order, by=by, before="_before", total="_total", num_partitions=num_partitions)
    return counted.withColumn(out, F.col("_before") + 1).drop("_before", "_total")


def exact_quantiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation at position q x (n - 1) of the sorted values.

    This is NumPy's default ('linear') rule and Spark's ``percentile``. NULLs
    are ignored. One row per group with n and one column per quantile.
    """
    names = list(names) if names else [f"q{str(q).replace('.', '_')}" for q in qs]
    v = F.col(value)
    counted = df.where(v.isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_count(
        counted, [value], by=by, weight="_n", before="_before", total="_total", num_partitions=num_partitions
    )
    aggs = [F.first("_total").alias("n")]
    for q, name in zip(qs, names):
        pos = F.lit(q) * (F.col("_total") - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        holds_lo = (F.col("_before") <= lo) & (lo < F.col("_before") + F.col("_n"))
        holds_hi = (F.col("_before") <= hi) & (hi < F.col("_before") + F.col("_n"))
        aggs.append(F.max(F.when(holds_lo, v)).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(holds_hi, v)).alias(f"_{name}_hi"))
        aggs.append(F.first(pos - lo).alias(f"_{name}_frac"))
    found = ranked.groupBy(*by).agg(*aggs)
    cols = [F.col(b) for b in by] + [F.col("n").cast("bigint").alias("n")]
    for name in names:
        lo_v = F.col(f"_{name}_lo").cast("double")
        hi_v = F.col(f"_{name}_hi").cast("double")
        frac = F.col(f"_{name}_frac")
        cols.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    return found.select(*cols)


def quantile_edges(df: DataFrame, cols: Sequence[str], q: int = 5) -> dict[str, list]:
    """Inner edges (the 1/q ... (q-1)/q interpolated quantiles) of several columns in one distributed pass.

    The columns are stacked into (column, value) pairs so one exact-quantile
    computation serves all of them; the result is one small row per column.
    """
    inner = [i / q for i in range(1, q)]
    names = [f"e{i}" for i in range(1, q)]
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    stacked = df.selectExpr(f"stack({len(cols)}, {pairs}) as (_column, _value)")
    rows = {r["_column"]: r for r in exact_quantiles(stacked, "_value", inner, by=["_column"], names=names).collect()}
    return {c: [rows[c][n] if c in rows else None for n in names] for c in cols}


def bins_from_edges(value: Column | str, edges: Sequence, reverse: bool = False) -> Column:
    """1 + number of edges strictly below the value (``reverse``: len(edges) + 2 minus that); NULL stays NULL."""
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    b = F.lit(1)
    for e in edges:
        b = b + F.when(F.lit(e).cast("double") < v, 1).otherwise(0)
    if reverse:
        b = F.lit(len(edges) + 2) - b
    return F.when(v.isNotNull(), b.cast("int"))


def quantile_bins(
    df: DataFrame,
    value: str,
    q: int = 5,
    out: str = "bin",
    reverse: bool = False,
) -> DataFrame:
    """``qcut``-style bins 1..q: edges are the interpolated 1/q, 2/q ... quantiles.

    bin = 1 + number of inner edges strictly below the value, so the minimum
    is in bin 1, bins are right-closed, and repeated edges collapse to the
    lowest bin. ``reverse`` gives q + 1 - bin. The edges are computed by one
    distributed job that returns a single row.
    """
    edges = quantile_edges(df, [value], q)[value]
    return df.withColumn(out, bins_from_edges(value, edges, reverse))


def rank_bins(rank: Column | str, n: Column | str, q: int = 5) -> Column:
    """Bin of a 1-based rank r among n into 1..q: 1 if n = 1, else max(1, ceil(q(r - 1)/(n - 1)))."""
    r = F.col(rank) if isinstance(rank, str) else rank
    total = F.col(n) if isinstance(n, str) else n
    # Both operands are exact integers far below 2**53, so the double quotient rounds correctly.
    ceil_div = F.ceil(((r - 1) * q) / (total - 1))
    return F.when(total <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil_div)).cast("int")
