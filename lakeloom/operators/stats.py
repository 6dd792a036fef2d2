"""Descriptive statistics, density estimates and least-squares regression as Spark aggregations.

Everything is exact except ``approx_quantiles``. Table-wide values (means,
extremes, fitted coefficients) come from one two-stage aggregation that
returns a single row; they enter later plans as literals or as a scalar
subquery, so no input row ever travels to the driver. Density estimates
first reduce the data to (value, count) pairs, so their cost grows with the
number of distinct values, not rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.ranking import exact_quantiles

SQRT_2PI = math.sqrt(2.0 * math.pi)


def long_format(df: DataFrame, cols: Sequence[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """One row per (input row, column): the column's name and its value as a double."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    return df.selectExpr(f"stack({len(cols)}, {pairs}) as ({name}, {value})")


def _column_names(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column, so that columns of an empty table are reported too."""
    return df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))


def describe_numeric(df: DataFrame, cols: Sequence[str], percentiles=(0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, sample deviation, min, chosen exact percentiles and max; one row per column."""
    names = [f"p{int(round(p * 100))}" for p in percentiles]
    longf = long_format(df, cols)
    found = longf.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    base = _column_names(df, cols).join(found, "column_name", "left").fillna(0, subset=["count"])
    qs = exact_quantiles(longf, "value", list(percentiles), by=["column_name"], names=names).drop("n")
    out = base.join(qs, "column_name", "left")
    return out.select("column_name", "count", "mean", "std", "min", *names, "max")


def incomplete_rows(df: DataFrame, cols: Sequence[str], flags: Sequence[str]) -> DataFrame:
    """Rows with any NULL among ``cols``, with a missing flag per column."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return df.where(any_null).select(*cols, *[F.col(c).isNull().alias(f) for c, f in zip(cols, flags)])


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace NULLs with the column mean (a scalar subquery per column)."""
    means = {c: df.agg(F.avg(c)).scalar() for c in cols}
    return df.withColumns({c: F.coalesce(F.col(c), means[c]) for c in cols})


def above_mean(df: DataFrame, col: str, measure: str) -> DataFrame:
    """Means of both columns, how many rows lie strictly above the mean of ``col`` and their mean ``measure``."""
    mean_col = df.agg(F.avg(col)).scalar()
    above = F.col(col) > mean_col
    return df.agg(
        F.avg(col).alias("mean_hours"),
        F.avg(measure).alias("mean_grade"),
        F.count_if(above).cast("bigint").alias("students_above"),
        F.avg(F.when(above, F.col(measure))).alias("mean_grade_above"),
    )


def central_summary(df: DataFrame, col: str) -> DataFrame:
    """min, max, mean, interpolated median and mode (smallest of tied values), one row."""
    v = F.col(col)
    base = df.agg(F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("mean"))
    median = exact_quantiles(df, col, [0.5], names=["median"]).select("median").scalar()
    counts = df.where(v.isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    mode = counts.agg(F.min(F.struct((-F.col("_n")).alias("k"), v.alias("v"))).getField("v")).scalar()
    return base.select(
        F.col("min").cast("double"), F.col("max").cast("double"), F.col("mean").cast("double"),
        median.alias("median"), mode.cast("double").alias("mode"),
    )


def dispersion(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Range, sample variance and sample deviation per column."""
    found = long_format(df, cols).groupBy("column_name").agg(
        (F.max("value") - F.min("value")).alias("value_range"),
        F.var_samp("value").alias("variance"),
        F.stddev_samp("value").alias("std"),
    )
    return _column_names(df, cols).join(found, "column_name", "left")


def trim_by_quantile(df: DataFrame, col: str, lower: float) -> DataFrame:
    """Rows strictly above the exact ``lower`` quantile of ``col``."""
    cut = exact_quantiles(df, col, [lower], names=["cut"]).select("cut").scalar()
    return df.where(F.col(col) > cut)


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max; lower bound included, the last bin also holds the maximum.

    A constant column is widened by 0.5 on each side. Empty bins are kept.
    The bin of a value is found by comparing it with the stated bounds, so
    values on a bound land exactly where the bounds say.
    """
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("x"))
    stats = vals.agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
    lo = F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0"))
    hi = F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0"))
    bounds = stats.where(F.col("lo0").isNotNull()).select(lo.alias("lo"), hi.alias("hi"))
    row = bounds.first()
    if row is None:
        return df.sparkSession.createDataFrame([], "bin int, lower double, upper double, rows bigint")
    lo_v, hi_v = row["lo"], row["hi"]
    b = F.lit(1)
    for i in range(1, bins):
        b = b + F.when(F.col("x") >= F.lit(lo_v + i * (hi_v - lo_v) / bins), 1).otherwise(0)
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = df.sparkSession.range(1, bins + 1).select(
        F.col("id").alias("bin"), F.lit(lo_v).alias("lo"), F.lit(hi_v).alias("hi")
    )
    grid = grid.select(
        F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("lower"),
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("upper"),
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def box_stats(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, IQR, whiskers at the furthest values within 1.5 IQR of the box, and outlier counts."""
    qs = exact_quantiles(df, col, [0.25, 0.5, 0.75], by=by, names=["q1", "median", "q3"]).drop("n")
    qs = qs.withColumn("iqr", F.col("q3") - F.col("q1"))
    # Rows are reduced to one per group and distinct value before they meet the fences of their group.
    counted = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("_n"))
    x = F.col(col)
    low_fence = F.col("q1") - 1.5 * F.col("iqr")
    high_fence = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = (
        counted.join(qs, list(by))
        .groupBy(*by)
        .agg(
            F.min(F.when(x >= low_fence, x)).alias("lower_whisker"),
            F.max(F.when(x <= high_fence, x)).alias("upper_whisker"),
            F.sum(F.when((x < low_fence) | (x > high_fence), F.col("_n")).otherwise(0)).alias("_outside"),
        )
    )
    out = qs.join(whiskers, list(by))
    return out.select(
        *by, "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", F.col("_outside").cast("bigint").alias("outliers")
    )


def compare_by_threshold(
    df: DataFrame, col: str, cut: float, means: dict[str, str], flag: str = "passed", count: str = "students"
) -> DataFrame:
    """Rows on each side of a cut (``col >= cut``): their count and the mean of each column in ``means``
    (output name -> column)."""
    return df.groupBy((F.col(col) >= cut).alias(flag)).agg(
        F.count(F.lit(1)).cast("bigint").alias(count),
        *[F.avg(c).alias(name) for name, c in means.items()],
    )


def _kde_sums(values: DataFrame, col: str, points: Sequence[Column], h: Column) -> DataFrame:
    """Gaussian kernel sums at each point over (value, count) pairs, in one aggregation."""
    counted = values.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    counted = counted.withColumn("_h", h)
    x = F.col(col).cast("double")
    sums = []
    for i, p in enumerate(points):
        z = (p - x) / F.col("_h")
        sums.append(F.sum(F.col("_c") * F.exp(-z * z / 2)).alias(f"_s{i}"))
    return counted.agg(*sums)


def _spread(df: DataFrame, col: str):
    """Count, mean and sample deviation of a column: one aggregate row."""
    return df.agg(F.count(col).alias("n"), F.avg(col).alias("m"), F.stddev_samp(col).alias("s")).first()


def kernel_density(df: DataFrame, col: str, points: Sequence[float]) -> DataFrame:
    """Gaussian density with Scott's bandwidth h = s * n^(-1/5), at fixed points.

    NULL when there are fewer than two values or no spread.
    """
    st = _spread(df, col)
    n, s = st["n"], st["s"]
    ok = n is not None and n >= 2 and s is not None and s > 0
    h = s * n ** -0.2 if ok else 1.0
    sums = _kde_sums(df, col, [F.lit(float(p)) for p in points], F.lit(h))
    norm = n * h * SQRT_2PI if ok else 1.0
    dens = [F.col(f"_s{i}") / F.lit(norm) if ok else F.lit(None).cast("double") for i in range(len(points))]
    arr = sums.select(
        F.array(*[F.struct(F.lit(float(p)).alias("point"), d.alias("density")) for p, d in zip(points, dens)]).alias("a")
    )
    return arr.select(F.inline("a"))


def sigma_bands(df: DataFrame, col: str, ks: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Mean plus and minus k deviations, with the kernel density at each bound."""
    st = _spread(df, col)
    n, m, s = st["n"], st["m"], st["s"]
    ok = n is not None and n >= 2 and s is not None and s > 0
    h = s * n ** -0.2 if ok else 1.0
    bounds = []
    for k in ks:
        lo = m - k * s if m is not None and s is not None else None
        hi = m + k * s if m is not None and s is not None else None
        bounds.append((k, lo, hi))
    points = []
    for _, lo, hi in bounds:
        points += [F.lit(lo if lo is not None else 0.0), F.lit(hi if hi is not None else 0.0)]
    sums = _kde_sums(df, col, points, F.lit(h))
    norm = n * h * SQRT_2PI if ok else 1.0
    rows = []
    for i, (k, lo, hi) in enumerate(bounds):
        dens_lo = F.col(f"_s{2 * i}") / F.lit(norm) if ok else F.lit(None).cast("double")
        dens_hi = F.col(f"_s{2 * i + 1}") / F.lit(norm) if ok else F.lit(None).cast("double")
        rows.append(
            F.struct(
                F.lit(k).cast("int").alias("k"),
                F.lit(lo).cast("double").alias("lower"),
                F.lit(hi).cast("double").alias("upper"),
                dens_lo.alias("lower_density"),
                dens_hi.alias("upper_density"),
            )
        )
    return sums.select(F.array(*rows).alias("a")).select(F.inline("a"))


def minmax_scale(df: DataFrame, cols: Sequence[str], names: Sequence[str]) -> dict[str, Column]:
    """Columns rescaled to 0..1 by their min and max (0 for a constant column); one aggregate row."""
    ext = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, (c, name) in enumerate(zip(cols, names)):
        lo, hi = ext[f"lo{i}"], ext[f"hi{i}"]
        if lo is None or hi is None:
            out[name] = F.lit(None).cast("double")
        elif hi == lo:
            out[name] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[name] = (F.col(c) - F.lit(lo)) / F.lit(hi - lo)
    return out


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson r over complete pairs with its n; NULL for n < 2 or a constant column."""
    return df.agg(
        F.regr_count(F.col(y), F.col(x)).cast("bigint").alias("n"),
        F.regr_sxy(F.col(y), F.col(x)).alias("sxy"),
        F.regr_sxx(F.col(y), F.col(x)).alias("sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias("syy"),
    ).select(
        "n",
        F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("r"),
    )


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line y = intercept + slope * x with r, slope standard error and two-sided p-value."""
    base = df.agg(
        F.regr_count(F.col(y), F.col(x)).cast("bigint").alias("n"),
        F.regr_sxy(F.col(y), F.col(x)).alias("sxy"),
        F.regr_sxx(F.col(y), F.col(x)).alias("sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias("syy"),
        F.regr_avgx(F.col(y), F.col(x)).alias("mx"),
        F.regr_avgy(F.col(y), F.col(x)).alias("my"),
    )
    varying = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(varying, F.col("sxy") / F.col("sxx"))
    fit = base.select(
        "n",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(varying & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("r"),
        "sxx", "syy",
    )
    stderr = F.when(
        (F.col("n") > 2) & (F.col("sxx") > 0) & F.col("r").isNotNull(),
        F.sqrt(F.greatest(F.lit(0.0), 1 - F.col("r") * F.col("r")) * F.col("syy") / F.col("sxx") / (F.col("n") - 2)),
    )
    fit = fit.withColumn("std_err", stderr).select("n", "slope", "intercept", "r", "std_err").first()
    # The fit is one aggregate row; the t tail (which Spark SQL lacks) is evaluated on it directly.
    p = None
    if fit["std_err"] is not None and fit["n"] is not None and fit["n"] > 2:
        if fit["std_err"] == 0:
            p = 0.0
        else:
            p = t_two_sided_p(fit["slope"] / fit["std_err"], float(fit["n"] - 2))
    values = {"n": (fit["n"], "bigint"), "slope": (fit["slope"], "double"), "intercept": (fit["intercept"], "double"),
              "r": (fit["r"], "double"), "std_err": (fit["std_err"], "double"), "p_value": (p, "double")}
    return df.sparkSession.range(1).select(*[F.lit(v).cast(t).alias(k) for k, (v, t) in values.items()])


def t_two_sided_p(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom.

    With t = sqrt(dof) * tan(angle) the density becomes a power of the cosine,
    which is integrated from the angle of ``t`` up to where nothing is left of it.
    """
    if t is None or dof is None or math.isnan(t) or dof <= 0:
        return float("nan")
    start = math.atan(abs(t) / math.sqrt(dof))
    power = dof - 1
    if dof > 1e5:
        # Expansion of the quotient of gamma functions, whose logarithms are too large to subtract.
        log_scale = 0.5 * math.log(dof / 2) - 1 / (4 * dof)
    else:
        log_scale = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    at_start = math.log(max(math.cos(start), 1e-300))
    # Beyond this angle the integrand is below exp(-45) of its first value.
    end = math.acos(math.exp(at_start - 45 / power)) if power > 0 else math.pi / 2
    nodes, weights = np.polynomial.legendre.leggauss(40)
    edges = np.linspace(start, end, 33)
    half = np.diff(edges)[:, None] / 2
    angles = edges[:-1, None] + half * (1 + nodes)
    area = (half * weights * np.exp(power * (np.log(np.cos(angles)) - at_start))).sum()
    return min(1.0, 2 / math.sqrt(math.pi) * math.exp(log_scale + power * at_start) * float(area))


def approx_quantiles(df: DataFrame, col: str, qs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    return df.agg(F.percentile_approx(col, list(qs), accuracy).alias("values"))
