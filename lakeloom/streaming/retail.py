"""Continuous retail load: invoice lines arrive as files and the monthly report follows them.

Two streams share the work. The first appends each batch's typed lines through
Spark's file sink, which commits every batch exactly once. The second follows
the committed lines and publishes the report anew whenever some have arrived.
A late line may change its own month and, through its customer's first month,
later ones, so the report is taken from all committed lines. Publishing
replaces the whole report, so repeating it after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakeloom.plans.retail import monthly_report, prepare_transactions
from lakeloom.sources.catalog import save_table

# Declared schema of the raw feed: a file stream needs one up front.
RETAIL_LINES_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, invoice_date string, "
    "price decimal(10,2), customer_id bigint, country string"
)
# What the report needs of each line.
_LINE_SCHEMA = (
    "year_month int, invoice_no string, invoice_date timestamp_ntz, customer_id bigint, line_amount decimal(21,2)"
)
_LINE_COLUMNS = ["year_month", "invoice_no", "invoice_date", "customer_id", "line_amount"]


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_line_stream(
    spark: SparkSession,
    source: str,
    lines: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the typed lines of every arriving file to the folder ``lines``."""
    reader = spark.readStream.schema(RETAIL_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    typed = prepare_transactions(reader.parquet(source)).select(*_LINE_COLUMNS)
    return _start(typed.writeStream.format("parquet").outputMode("append").option("path", lines), checkpoint, available_now)


def publish_report(spark: SparkSession, lines: str, table: str) -> DataFrame:
    """The monthly report over all committed lines, in place of the one before."""
    return save_table(monthly_report(spark.read.schema(_LINE_SCHEMA).parquet(lines)), table)


def start_report_stream(
    spark: SparkSession, lines: str, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Publish the report whenever new lines have been committed to ``lines``."""

    def publish(batch: DataFrame, number: int) -> None:
        publish_report(spark, lines, table)

    arrived = spark.readStream.schema(_LINE_SCHEMA).parquet(lines)
    return _start(arrived.writeStream.foreachBatch(publish), checkpoint, available_now)
