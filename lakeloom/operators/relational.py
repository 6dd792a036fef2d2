"""General relational operators: filters, deduplication, joins, aggregates, sorts and sets.

Where an operation is a single built-in call the jobs use that call directly;
the functions here add the semantics that need care (NULL handling, ties,
skew-safe deduplication, half-open periods).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.dates import wall_clock_micros

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ------------------------------------------------------------------- filters


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where the predicate is true; a NULL predicate keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def label_when(cases: Sequence[tuple[Column, object]], default=None) -> Column:
    """CASE WHEN chain; an unknown condition falls through to the default."""
    expr = None
    for cond, value in cases:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(d) if expr is not None else d


# ------------------------------------------------------------- deduplication


def _orderable(c: Column, dtype: T.DataType, descending: bool) -> Column:
    """Map a column to a value whose ascending order is the requested order."""
    if not descending:
        return c
    if isinstance(dtype, T.TimestampNTZType):
        return -wall_clock_micros(c)
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, T.NumericType):
        return -c
    raise TypeError(f"descending order on {dtype.simpleString()} needs an all-descending key")


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    nulls_last: bool = True,
) -> DataFrame:
    """One whole row per business key: the first row in ``order`` [(column, 'asc'|'desc'), ...].

    Implemented as ``min`` (or ``max``) of a struct holding the sort key and
    then every column. It is an ordinary aggregation with a map-side partial
    step, so a hot key is reduced on every executor before the shuffle,
    unlike ``row_number`` over a window, which sends all rows of a key to one
    task. Remaining ties are broken by the other columns, so the result is
    deterministic. NULL sort values go last unless ``nulls_last`` is off.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    use_max = all(direction == "desc" for _, direction in order)
    fields: list[Column] = []
    place: dict[str, str] = {}
    for i, (name, direction) in enumerate(order):
        # NULL is the smallest value inside a struct: last under max, first under min. A flag turns that round.
        if nulls_last != use_max:
            fields.append(F.col(name).isNull().cast("int").alias(f"_f{i}"))
        as_is = use_max or direction == "asc"
        value = F.col(name) if as_is else _orderable(F.col(name), types[name], descending=True)
        fields.append(value.alias(f"_k{i}"))
        if as_is:
            place.setdefault(name, f"_k{i}")
    # Ordering columns are read back from the sort key, so no column travels twice.
    rest = [c for c in df.columns if c not in keys and c not in place]
    fields += [F.col(c).alias(f"_v_{c}") for c in rest]
    place |= {c: f"_v_{c}" for c in rest}
    best = F.struct(*fields)
    out = df.groupBy(*keys).agg((F.max(best) if use_max else F.min(best)).alias("_best"))
    return out.select(*[F.col(c) if c in keys else F.col("_best").getField(place[c]).alias(c) for c in df.columns])


# --------------------------------------------------------------------- joins


def missing_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Distinct non-NULL left keys with no match on the right."""
    right_key = right_key or left_key
    keys = left.select(F.col(left_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    other = right.select(F.col(right_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return keys.join(other, "_k", "left_anti").withColumnRenamed("_k", left_key)


def rows_at_group_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Every row whose value equals its group's maximum; ties are all kept.

    ``rank() == 1`` lets Spark apply a per-partition group limit before the
    shuffle, so a large group does not travel whole.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return df.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1).drop("_rk")


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows of each group in ``order`` (order should end with a unique key)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


# ---------------------------------------------------------------- aggregates


def top_groups_with_ties(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """All groups whose sum equals the largest sum. The maximum is a scalar subquery."""
    totals = df.groupBy(key).agg(F.sum(value).cast("bigint").alias(out))
    best = totals.agg(F.max(out)).scalar()
    return totals.where(F.col(out) == best)


def top_groups(df: DataFrame, key: str, value: Column, k: int, out: str, rank: str = "rank") -> DataFrame:
    """The k groups with the largest aggregate ``value``, ties by key ascending, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k (TakeOrderedAndProject).
    """
    totals = df.groupBy(key).agg(value.alias(out))
    top = totals.orderBy(F.col(out).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col(out).desc_nulls_last(), F.col(key).asc_nulls_last())
    # The window runs over at most k rows.
    return top.select(F.row_number().over(w).cast("int").alias(rank), key, out)


# ------------------------------------------------------------- sorts and sets


def cluster_and_sort(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """DISTRIBUTE BY ... SORT BY: each key's rows in one partition, sorted inside it; no global order."""
    return df.repartition(*by).sortWithinPartitions(*by, *order)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Positional union without duplicates; names come from the first input."""
    return a.union(b).distinct()


def slice_rows(df: DataFrame, order: Sequence[Column], start: int, stop: int) -> DataFrame:
    """Rows at positions [start, stop) of a total order (0-based, end excluded)."""
    return df.orderBy(*order).offset(start).limit(stop - start)


# ------------------------------------------------------- series and helpers


def period_change(value: ColumnOrName, keys: Sequence[str], order: Sequence[ColumnOrName]) -> Column:
    """Value over the previous row's value (in ``order`` within ``keys``), minus 1.

    NULL on a series' first row and when the previous value is 0 or NULL;
    calendar gaps are ignored (the previous row is the previous one present).
    The window's partitions must be bounded (one ticker's days, the months).
    """
    w = (Window.partitionBy(*keys) if keys else Window).orderBy(*[_col(o) for o in order])
    v = _col(value).cast("double")
    prev = F.lag(v).over(w)
    return F.try_divide(v, F.when(prev != 0, prev)) - F.lit(1.0)


def rolling_stddev(value: ColumnOrName, keys: Sequence[str], order: Sequence[ColumnOrName], n: int = 20) -> Column:
    """Sample standard deviation over this row and the n - 1 before it; a one-row frame gives NULL."""
    w = Window.partitionBy(*keys).orderBy(*[_col(o) for o in order]).rowsBetween(1 - n, 0)
    return F.stddev_samp(_col(value)).over(w)


def attach_scalar(df: DataFrame, agg: Column, name: str, source: DataFrame | None = None) -> DataFrame:
    """Repeat a table-wide aggregate on every row, as a scalar subquery evaluated once."""
    return df.withColumn(name, (source or df).agg(agg).scalar())


def from_rows(spark, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small literal table (lookups, inserted rows)."""
    return spark.createDataFrame(list(rows), schema)


def head_rows(df: DataFrame, n: int) -> DataFrame:
    """Any n rows, as a preview (no order is implied)."""
    return df.limit(n)


def pivot_counts(df: DataFrame, groups: Sequence[Column], by: str, values: Sequence, prefix: str, total: str) -> DataFrame:
    """Rows per group, and a further column per value of ``by`` with its rows in the group, 0 where none.

    ``values`` come from the data, for example from the table that ``by``
    refers to; columns follow their order. One pass, whatever their number.
    """
    counts = [F.count_if(F.col(by) == F.lit(v)).alias(f"{prefix}{v}") for v in values]
    return df.groupBy(*groups).agg(F.count("*").alias(total), *counts)
