"""Country-indicator panel: one value per (economy, indicator, year) in long format."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.relational import cluster_and_sort, rows_at_group_max
from lakeloom.session import materialize

PANEL_COLUMNS = ["country_name", "country_code", "year", "indicator_value"]


SERIES_KEY = ["country_code", "indicator_code", "year"]


def check_panel(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one value per country, indicator and year; quarantined rows with a reason).

    Rows without a year or a number are unusable. Where the rows of one key
    hold different values, none of them is taken, since nothing says which is
    right. Keys with NULL codes are keys like any other.
    """
    value = F.col("indicator_value")
    unusable = F.col("year").isNull() | value.isNull() | F.isnan(value)
    usable = panel.where(~unusable)
    groups = materialize(usable.groupBy(*SERIES_KEY).agg(F.min(value).alias("indicator_value"), F.max(value).alias("_most")))
    agreed = F.col("indicator_value") == F.col("_most")
    contradictory = groups.where(~agreed).select(*[F.col(c).alias(f"_{c}") for c in SERIES_KEY])
    same_key = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SERIES_KEY])
    quarantined = panel.where(unusable).withColumn("reason", F.lit("unusable")).unionByName(
        usable.join(contradictory, same_key, "left_semi").withColumn("reason", F.lit("contradictory"))
    )
    return groups.where(agreed).select("country_code", "indicator_code", "year", "indicator_value"), quarantined


def indicator_series(panel: DataFrame, code: str, country: str) -> DataFrame:
    """One economy's (year, value) rows in year order; zeros, NULLs and repeats kept."""
    rows = panel.where((F.col("indicator_code") == code) & (F.col("country_code") == country))
    return rows.select("year", "indicator_value").orderBy(F.col("year").asc_nulls_last())


def indicator_by_country(panel: DataFrame, code: str) -> DataFrame:
    """Every economy's series, each economy's rows in one partition sorted by year (no global order)."""
    rows = panel.where((F.col("indicator_code") == code) & F.col("year").isNotNull()).select(*PANEL_COLUMNS)
    return cluster_and_sort(rows, ["country_code"], ["year"])


def indicator_peak(panel: DataFrame, code: str) -> DataFrame:
    """Each economy's highest non-zero value of one indicator, with every year that reached it."""
    rows = panel.where(
        (F.col("indicator_code") == code)
        & F.col("year").isNotNull()
        & F.col("indicator_value").isNotNull()
        & (F.col("indicator_value") != 0)
    ).select(*PANEL_COLUMNS)
    return rows_at_group_max(rows, ["country_code"], "indicator_value")
