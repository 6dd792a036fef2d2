"""Session settings and shared locations.

The caller owns the SparkSession. These helpers only read settings from it,
or build a local session for tests and command-line runs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session should carry: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and skewed joins are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    scratch: str | None = None,
    app_name: str = "lakeloom",
) -> SparkSession:
    """A local session for tests and single-machine runs.

    ``scratch`` is a directory owned by the caller; the warehouse and the
    checkpoint directory are placed below it when given.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    if scratch:
        builder = builder.config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        builder = builder.config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    opt = spark.sparkContext._jsc.sc().getCheckpointDir()
    return opt.get() if opt.isDefined() else None


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Point the SparkContext at the cluster's shared checkpoint folder, once.

    A folder the context already uses is kept; otherwise it is read from
    ``spark.checkpoint.dir``. Nothing is invented when neither is set.
    """
    existing = _context_checkpoint_dir(spark)
    if existing:
        return existing
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path is None:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if path:
        spark.sparkContext.setCheckpointDir(path)
    return path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared, stable checkpoint folder; streaming queries keep their progress below it.

    This is ``spark.checkpoint.dir`` as configured (not the per-context
    subfolder Spark creates inside it), so a restarted stream finds its
    checkpoint again. Where a session has no such setting, a folder inside the
    session's warehouse is used, unless that may be a machine's own folder on
    a cluster, which is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path is None:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        warehouse = table_root(spark)
        if machine_local(warehouse) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = warehouse.rstrip("/") + "/_checkpoints"
    return path


def machine_local(path: str) -> bool:
    """Whether ``path`` names the file system of a machine, not shared storage such as hdfs:// or s3a://."""
    return "://" not in path or path.startswith("file:")


def table_root(spark: SparkSession) -> str:
    """Root under which published table snapshots are written (the session's warehouse)."""
    return spark.conf.get("spark.sql.warehouse.dir")


def new_run_id() -> str:
    """Identifier of one run; snapshots written by a run live under it."""
    return uuid.uuid4().hex


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate result feeds several aggregations (scalar
    subqueries, quantile edges): the upstream plan runs once, and a lost
    executor costs a re-read of the written copy instead of a recomputation
    of the whole lineage.
    """
    spark = df.sparkSession
    if not ensure_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
