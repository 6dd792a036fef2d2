"""Continuous alerts: periods in which a host's CPU use stays above a threshold.

Two streams share the work. The first appends each batch's samples, stored by
day, through Spark's file sink, which commits every batch exactly once. The
second follows them and corrects the published alerts. A late sample may begin,
extend, split or join alerts, but none that ended before it; so per host only the
samples since then are read again. Repeating a batch after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeloom.session import materialize
from lakeloom.sources.catalog import save_table

# Declared schema of the usage feed: a file stream needs one up front.
HOST_USAGE_SCHEMA = (
    "timestamp timestamp_ntz, host_id bigint, memory_free int, cpu_idle smallint, cpu_kernel smallint, disk_io int, disk_available int"
)
_SAMPLE_SCHEMA = "host_id bigint, timestamp timestamp_ntz, cpu_used int, day date"
ALERT_COLUMNS = ["host_id", "hostname", "started_at", "ended_at", "peak_cpu_used"]


def alerts(samples: DataFrame, threshold: int) -> DataFrame:
    """(host_id, started_at, ended_at, peak_cpu_used) of each longest run of samples above ``threshold``.

    Of several samples of one host and moment the highest counts; one without
    a reading is not above. ``ended_at`` is the host's next sample after the run, null if there is none.
    """
    by_time = Window.partitionBy("host_id").orderBy("timestamp")
    moments = samples.groupBy("host_id", "timestamp").agg(F.max("cpu_used").alias("cpu_used"))
    above = F.coalesce(F.col("cpu_used") > threshold, F.lit(False))
    runs = moments.select("*", F.lead("timestamp").over(by_time).alias("next"), F.count_if(~above).over(by_time).alias("run"))
    return runs.where(above).groupBy("host_id", "run").agg(
        F.min("timestamp").alias("started_at"),
        F.max(F.struct("timestamp", "next"))["next"].alias("ended_at"),
        F.max("cpu_used").alias("peak_cpu_used"),
    ).drop("run")


def renewed_alerts(published: DataFrame, arrived: DataFrame, samples: DataFrame, threshold: int) -> DataFrame:
    """The alerts over all ``samples``, given those published before the samples ``arrived``.

    Per host, everything changes at the earliest new sample or at the start of the alert that reaches it, not before.
    """
    first = arrived.groupBy("host_id").agg(F.min("timestamp").alias("first"))
    reached = published.join(first, "host_id").where("started_at < first AND (ended_at IS NULL OR ended_at >= first)")
    since = first.unionByName(reached.select("host_id", F.col("started_at").alias("first")))
    since = materialize(since.groupBy("host_id").agg(F.min("first").alias("since")))
    # A literal day lets the scan skip the folders of earlier days.
    day = since.agg(F.min(F.to_date("since"))).first()[0]
    again = samples.where(F.col("day") >= F.lit(day)).join(since, "host_id").where("timestamp >= since")
    kept = published.join(since, "host_id", "left").where("since IS NULL OR started_at < since").drop("since")
    return kept.unionByName(alerts(again, threshold))


def start_sample_stream(
    spark: SparkSession, source: str, samples: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append the CPU use of every arriving sample to the folder ``samples``."""
    reader = spark.readStream.schema(HOST_USAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    used = (100 - F.col("cpu_idle")).cast("int").alias("cpu_used")
    rows = reader.parquet(source).where("timestamp IS NOT NULL").select("host_id", "timestamp", used, F.to_date("timestamp").alias("day"))
    writer = rows.writeStream.format("parquet").outputMode("append").partitionBy("day")
    return _start(writer.option("path", samples), checkpoint, available_now)


def publish_alerts(spark: SparkSession, samples: str, hosts: DataFrame, table: str, threshold: int, arrived: DataFrame | None = None) -> DataFrame:
    """Alerts of registered hosts in catalog table ``table``, brought up to date with the samples ``arrived``.

    Without them, or without the table, all committed samples are read.
    """
    known = hosts.select(F.col("id").alias("host_id"), "hostname")
    stored = spark.read.schema(_SAMPLE_SCHEMA).parquet(samples).join(known, "host_id", "left_semi")
    if arrived is not None and spark.catalog.tableExists(table):
        new = materialize(arrived.join(known, "host_id", "left_semi").groupBy("host_id").agg(F.min("timestamp").alias("timestamp")))
        if new.isEmpty():
            return spark.table(table)
        current = renewed_alerts(spark.table(table).drop("hostname"), new, stored, threshold)
    else:
        current = alerts(stored, threshold)
    return save_table(current.join(known, "host_id").select(*ALERT_COLUMNS), table)


def start_alert_stream(
    spark: SparkSession, samples: str, hosts: DataFrame, table: str, checkpoint: str, threshold: int, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Correct the published alerts whenever new samples have been committed to ``samples``."""

    def publish(batch: DataFrame, number: int) -> None:
        publish_alerts(spark, samples, hosts, table, threshold, batch)

    reader = spark.readStream.schema(_SAMPLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _start(reader.parquet(samples).writeStream.foreachBatch(publish), checkpoint, available_now)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
