"""Access to the input tables: one Parquet file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """Where a file stream finds one input table.

    A stream takes a folder or a pattern, but no single file. This pattern
    matches the table only, whether it is a file or a folder of parts.
    """
    return f"{table_path(tables_dir, name)[:-1]}[t]"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table. Projection and filters are pushed to the scan by Catalyst."""
    return spark.read.parquet(table_path(tables_dir, name))
