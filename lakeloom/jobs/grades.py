"""Runnable study-grade statistics over a folder of input tables, with DuckDB SQL for the exact ones.

Grades are the label of a simple model of grade on study hours. "Complete"
rows have both values; the model is trained on complete rows with more than
one hour of study.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import stats as S
from lakeloom.tables import load

PASS_MARK = 60.0
DENSITY_POINTS = [float(p) for p in range(0, 101, 10)]


def _grades(spark, d):
    return load(spark, d, "study_grades")


def _complete(spark, d):
    return _grades(spark, d).where(F.col("study_hours").isNotNull() & F.col("grade").isNotNull())


def _training(spark, d):
    return _complete(spark, d).where(F.col("study_hours") > 1)


def describe_grades(spark: SparkSession, d: str) -> DataFrame:
    return S.describe_numeric(_grades(spark, d), ["study_hours", "grade"])


def incomplete_grade_rows(spark: SparkSession, d: str) -> DataFrame:
    return S.incomplete_rows(
        _grades(spark, d), ["name", "study_hours", "grade"], ["name_missing", "hours_missing", "grade_missing"]
    )


def impute_mean_hours(spark: SparkSession, d: str) -> DataFrame:
    return S.impute_mean(_grades(spark, d), ["study_hours"]).select("name", "study_hours", "grade")


def above_mean_hours(spark: SparkSession, d: str) -> DataFrame:
    return S.above_mean(_complete(spark, d), "study_hours", "grade")


def grade_central_summary(spark: SparkSession, d: str) -> DataFrame:
    return S.central_summary(_grades(spark, d), "grade")


def grade_dispersion(spark: SparkSession, d: str) -> DataFrame:
    return S.dispersion(_complete(spark, d), ["study_hours", "grade"])


def trim_low_hours(spark: SparkSession, d: str) -> DataFrame:
    return S.trim_by_quantile(_complete(spark, d), "study_hours", 0.01).select("name", "study_hours", "grade")


def grade_histogram(spark: SparkSession, d: str) -> DataFrame:
    return S.histogram(_grades(spark, d), "grade", 10)


def hours_box_stats_by_pass(spark: SparkSession, d: str) -> DataFrame:
    rows = _training(spark, d).withColumn("passed", F.col("grade") >= PASS_MARK)
    return S.box_stats(rows, "study_hours", ["passed"])


def compare_by_pass(spark: SparkSession, d: str) -> DataFrame:
    return S.compare_by_threshold(
        _complete(spark, d), "grade", PASS_MARK, {"mean_hours": "study_hours", "mean_grade": "grade"}
    )


def grade_kernel_density(spark: SparkSession, d: str) -> DataFrame:
    return S.kernel_density(_grades(spark, d), "grade", DENSITY_POINTS)


def grade_sigma_bands(spark: SparkSession, d: str) -> DataFrame:
    return S.sigma_bands(_grades(spark, d), "grade")


def minmax_scale_grades(spark: SparkSession, d: str) -> DataFrame:
    rows = _complete(spark, d)
    scaled = S.minmax_scale(rows, ["study_hours", "grade"], ["hours_scaled", "grade_scaled"])
    return rows.select("name", scaled["hours_scaled"].alias("hours_scaled"), scaled["grade_scaled"].alias("grade_scaled"))


def hours_grade_correlation(spark: SparkSession, d: str) -> DataFrame:
    return S.correlation(_training(spark, d), "study_hours", "grade")


def grade_linear_fit(spark: SparkSession, d: str) -> DataFrame:
    return S.linear_fit(_training(spark, d), "study_hours", "grade")


def _line(spark, d):
    """Slope and intercept of the grade line (one aggregate row), as literals."""
    fit = S.linear_fit(_training(spark, d), "study_hours", "grade").select("slope", "intercept").first()
    return F.lit(fit["slope"]).cast("double"), F.lit(fit["intercept"]).cast("double")


def grade_fit_residuals(spark: SparkSession, d: str) -> DataFrame:
    slope, intercept = _line(spark, d)
    fitted = intercept + slope * F.col("study_hours")
    return _training(spark, d).select(
        "name", "study_hours", "grade", fitted.alias("fitted"), (fitted - F.col("grade")).alias("error")
    )


def predict_grades_clamped(spark: SparkSession, d: str) -> DataFrame:
    from lakeloom.functions.numbers import affine_clamp

    slope, intercept = _line(spark, d)
    rows = _grades(spark, d).where(F.col("study_hours").isNotNull())
    return rows.select("name", "study_hours", affine_clamp("study_hours", slope, intercept, 0.0, 100.0).alias("predicted_grade"))


# ------------------------------------------- the same results stated in DuckDB SQL

_COMPLETE = "(SELECT * FROM study_grades WHERE study_hours IS NOT NULL AND grade IS NOT NULL) c"
_TRAIN = "(SELECT * FROM study_grades WHERE study_hours IS NOT NULL AND grade IS NOT NULL AND study_hours > 1) t"

DESCRIBE_GRADES_SQL = """
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT 'study_hours' AS column_name, study_hours AS v FROM study_grades
      UNION ALL SELECT 'grade', grade FROM study_grades) l
GROUP BY column_name
"""

INCOMPLETE_GRADE_ROWS_SQL = """
SELECT name, study_hours, grade, name IS NULL AS name_missing, study_hours IS NULL AS hours_missing,
       grade IS NULL AS grade_missing
FROM study_grades WHERE name IS NULL OR study_hours IS NULL OR grade IS NULL
"""

IMPUTE_MEAN_HOURS_SQL = """
SELECT name, coalesce(study_hours, (SELECT avg(study_hours) FROM study_grades)) AS study_hours, grade
FROM study_grades
"""

ABOVE_MEAN_HOURS_SQL = f"""
SELECT avg(study_hours) AS mean_hours, avg(grade) AS mean_grade,
       count(*) FILTER (WHERE study_hours > (SELECT avg(study_hours) FROM {_COMPLETE})) AS students_above,
       avg(grade) FILTER (WHERE study_hours > (SELECT avg(study_hours) FROM {_COMPLETE})) AS mean_grade_above
FROM {_COMPLETE}
"""

GRADE_CENTRAL_SUMMARY_SQL = """
SELECT min(grade) AS min, max(grade) AS max, avg(grade) AS mean, quantile_cont(grade, 0.5) AS median,
       (SELECT grade FROM study_grades WHERE grade IS NOT NULL GROUP BY grade ORDER BY count(*) DESC, grade LIMIT 1)
         AS mode
FROM study_grades
"""

GRADE_DISPERSION_SQL = f"""
SELECT 'study_hours' AS column_name, max(study_hours) - min(study_hours) AS value_range,
       var_samp(study_hours) AS variance, stddev_samp(study_hours) AS std FROM {_COMPLETE}
UNION ALL
SELECT 'grade', max(grade) - min(grade), var_samp(grade), stddev_samp(grade) FROM {_COMPLETE}
"""

TRIM_LOW_HOURS_SQL = f"""
SELECT name, study_hours, grade FROM {_COMPLETE}
WHERE study_hours > (SELECT quantile_cont(study_hours, 0.01) FROM {_COMPLETE})
"""

GRADE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(grade AS DOUBLE) AS x FROM study_grades WHERE grade IS NOT NULL),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 10 AS lower, lo + i * (hi - lo) / 10 AS upper,
                lo, hi FROM b, range(1, 11) r(i))
SELECT bin, lower, upper,
       (SELECT count(*) FROM v WHERE v.x >= bins.lower AND (v.x < bins.upper OR (bins.bin = 10)))
         AS rows
FROM bins
"""

HOURS_BOX_STATS_BY_PASS_SQL = f"""
WITH r AS (SELECT study_hours AS x, grade >= 60 AS passed FROM {_TRAIN}),
q AS (SELECT passed, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM r GROUP BY passed),
w AS (SELECT q.passed, q1, median, q3, q3 - q1 AS iqr,
             min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
             count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
      FROM r JOIN q ON r.passed = q.passed GROUP BY q.passed, q1, median, q3)
SELECT * FROM w
"""

COMPARE_BY_PASS_SQL = f"""
SELECT grade >= 60 AS passed, count(*) AS students, avg(study_hours) AS mean_hours, avg(grade) AS mean_grade
FROM {_COMPLETE} GROUP BY 1
"""

GRADE_KERNEL_DENSITY_SQL = """
WITH v AS (SELECT grade AS x FROM study_grades WHERE grade IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v)
SELECT CAST(p AS DOUBLE) AS point,
       CASE WHEN s.n >= 2 AND s.sd > 0 THEN
         (SELECT sum(exp(-((p - v.x) / s.h) * ((p - v.x) / s.h) / 2)) FROM v) / (s.n * s.h * sqrt(2 * pi())) END
         AS density
FROM range(0, 101, 10) g(p), s
"""

MINMAX_SCALE_GRADES_SQL = f"""
SELECT name,
       CASE WHEN max(study_hours) OVER () = min(study_hours) OVER () THEN 0.0 ELSE
         (study_hours - min(study_hours) OVER ()) / (max(study_hours) OVER () - min(study_hours) OVER ()) END
         AS hours_scaled,
       CASE WHEN max(grade) OVER () = min(grade) OVER () THEN 0.0 ELSE
         (grade - min(grade) OVER ()) / (max(grade) OVER () - min(grade) OVER ()) END AS grade_scaled
FROM {_COMPLETE}
"""

HOURS_GRADE_CORRELATION_SQL = f"SELECT count(*) AS n, corr(grade, study_hours) AS r FROM {_TRAIN}"

GRADE_FIT_RESIDUALS_SQL = f"""
WITH f AS (SELECT regr_slope(grade, study_hours) AS slope, regr_intercept(grade, study_hours) AS intercept
           FROM {_TRAIN})
SELECT name, study_hours, grade, intercept + slope * study_hours AS fitted,
       intercept + slope * study_hours - grade AS error
FROM {_TRAIN}, f
"""

PREDICT_GRADES_CLAMPED_SQL = f"""
WITH f AS (SELECT regr_slope(grade, study_hours) AS slope, regr_intercept(grade, study_hours) AS intercept
           FROM {_TRAIN})
SELECT name, study_hours, least(100.0, greatest(0.0, intercept + slope * study_hours)) AS predicted_grade
FROM study_grades, f WHERE study_hours IS NOT NULL
"""

GRADE_SIGMA_BANDS_SQL = """
WITH v AS (SELECT grade AS x FROM study_grades WHERE grade IS NOT NULL),
s AS (SELECT count(*) AS n, avg(x) AS m, stddev_samp(x) AS sd, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
b AS (SELECT CAST(k AS INTEGER) AS k, s.m - k * s.sd AS lower, s.m + k * s.sd AS upper, s.n, s.sd, s.h
      FROM range(1, 4) r(k), s)
SELECT k, lower, upper,
       CASE WHEN n >= 2 AND sd > 0 THEN
         (SELECT sum(exp(-((b.lower - v.x) / b.h) * ((b.lower - v.x) / b.h) / 2)) FROM v) / (n * h * sqrt(2 * pi()))
       END AS lower_density,
       CASE WHEN n >= 2 AND sd > 0 THEN
         (SELECT sum(exp(-((b.upper - v.x) / b.h) * ((b.upper - v.x) / b.h) / 2)) FROM v) / (n * h * sqrt(2 * pi()))
       END AS upper_density
FROM b
"""
