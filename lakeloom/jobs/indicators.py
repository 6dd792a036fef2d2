"""Runnable country-indicator queries over a folder of input tables, with DuckDB SQL for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.plans import indicators as I
from lakeloom.sources.catalog import cache_table, register_external_table, save_table
from lakeloom.tables import load, table_path

GROWTH_CODE = "EC.GDP.RGRW.ZS"
SERIES_COUNTRY = "GKF"
PANEL_TABLE = "indicators.panel"


def register_indicator_panel(spark: SparkSession, d: str) -> DataFrame:
    """Name the indicator files as an external table (no copy), cache it and count its rows."""
    spark.sql("CREATE DATABASE IF NOT EXISTS indicators")
    register_external_table(spark, PANEL_TABLE, table_path(d, "indicator_values"))
    panel = cache_table(spark, PANEL_TABLE)
    return panel.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def indicator_series(spark: SparkSession, d: str) -> DataFrame:
    return I.indicator_series(load(spark, d, "indicator_values"), GROWTH_CODE, SERIES_COUNTRY)


def indicator_by_country(spark: SparkSession, d: str) -> DataFrame:
    return I.indicator_by_country(load(spark, d, "indicator_values"), GROWTH_CODE)


def indicator_peak(spark: SparkSession, d: str) -> DataFrame:
    return I.indicator_peak(load(spark, d, "indicator_values"), GROWTH_CODE)


def indicator_panel_job(spark: SparkSession, d: str) -> DataFrame:
    """The checked panel, published beside the rows that it left out."""
    checked, quarantined = I.check_panel(load(spark, d, "indicator_values"))
    save_table(quarantined, "indicators.quarantine")
    return save_table(checked, "indicators.checked_panel")


# ------------------------------------------- the same results stated in DuckDB SQL

REGISTER_INDICATOR_PANEL_SQL = "SELECT count(*) AS row_count FROM indicator_values"

INDICATOR_SERIES_SQL = """
SELECT year, indicator_value FROM indicator_values
WHERE indicator_code = 'EC.GDP.RGRW.ZS' AND country_code = 'GKF' ORDER BY year NULLS LAST
"""

INDICATOR_BY_COUNTRY_SQL = """
SELECT country_name, country_code, year, indicator_value FROM indicator_values
WHERE indicator_code = 'EC.GDP.RGRW.ZS' AND year IS NOT NULL
"""

INDICATOR_PEAK_SQL = """
WITH r AS (SELECT country_name, country_code, year, indicator_value FROM indicator_values
           WHERE indicator_code = 'EC.GDP.RGRW.ZS' AND year IS NOT NULL AND indicator_value IS NOT NULL
             AND indicator_value <> 0)
SELECT r.* FROM r JOIN (SELECT country_code, max(indicator_value) AS peak FROM r GROUP BY country_code) p
  ON r.country_code = p.country_code AND r.indicator_value = p.peak
"""

INDICATOR_PANEL_JOB_SQL = """
SELECT country_code, indicator_code, year, min(indicator_value) AS indicator_value FROM indicator_values
WHERE year IS NOT NULL AND indicator_value IS NOT NULL AND NOT isnan(indicator_value)
GROUP BY country_code, indicator_code, year HAVING count(DISTINCT indicator_value) = 1
"""
