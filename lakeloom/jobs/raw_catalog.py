"""Names for the raw tables in the catalog, and what they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.sources.catalog import describe_catalog, register_external_table
from lakeloom.tables import table_path

DATABASE = "raw_tables"
RAW_TABLES = [
    "price_bars", "company_profiles", "quote_bodies", "retail_lines", "club_members", "club_facilities",
    "club_bookings", "indicator_values", "study_grades", "host_info", "host_usage", "host_captures",
]


def raw_catalog_listing(spark: SparkSession, d: str) -> DataFrame:
    """Register every raw table over its existing files and list all columns with their types."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    for name in RAW_TABLES:
        register_external_table(spark, f"{DATABASE}.{name}", table_path(d, name))
    return describe_catalog(spark, DATABASE).select("table_name", "position", "column_name", "data_type")
