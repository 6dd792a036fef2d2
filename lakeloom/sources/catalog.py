"""Catalog tables: publish, register, read, describe and cache.

Publishing never rewrites files in place. Each publish writes a new
snapshot directory and then repoints the catalog name at it, so

* readers see either the old or the new table, never a half-written one;
* a job that dies mid-write (lost executors, a failed gate) leaves the
  published table untouched, and a rerun simply writes another snapshot;
* nothing is deleted: older snapshots stay for rollback, and their
  retention is left to the operator of the warehouse.

This also avoids Spark's refusal to create a managed table over a
directory left behind by an earlier session.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.session import new_run_id, table_root


# Folders of partitions that are replaced one by one, and how many are named in one statement.
_FOLDER = "partition_folder"
_PARTITIONS_AT_ONCE = 500


def _literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def snapshot_path(spark: SparkSession, name: str, root: str | None = None, run_id: str | None = None) -> str:
    base = (root or table_root(spark)).rstrip("/")
    return f"{base}/{name.replace('.', '/')}/snapshot={run_id or new_run_id()}"


def publish_snapshot(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    root: str | None = None,
    fmt: str = "parquet",
    run_id: str | None = None,
    small_partitions: bool = False,
) -> str:
    """Write ``df`` to a fresh snapshot directory and point catalog table ``name`` at it.

    Partitioned tables are rebalanced by their partition columns first, so
    each task writes few files per partition instead of one per key it saw;
    adaptive execution splits a partition value holding a large share of the
    rows over several tasks instead of one. It also merges parts up to a size
    in bytes, which leaves thousands of values of a few rows, a file each, to
    one task. For values whose rows are bounded, ``small_partitions`` deals them
    over the session's shuffle partitions instead. Returns the snapshot path.
    """
    spark = df.sparkSession
    path = snapshot_path(spark, name, root, run_id)
    if partition_by and small_partitions:
        writer_df = df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *partition_by)
    else:
        writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    repoint_table(spark, name, path, df.schema, fmt, partition_by)
    return path


def repoint_table(spark: SparkSession, name: str, path: str, schema, fmt: str = "parquet", partition_by=()) -> None:
    """Make catalog table ``name`` an external table over ``path`` with the given schema.

    Dropping an external table removes only the catalog entry, never files.
    Partition columns keep their declared type, so text values such as
    '007' read back unchanged.
    """
    fresh = _fresh_name(spark, name)
    if partition_by:
        ordered = [f for f in schema.fields if f.name not in partition_by]
        ordered += [schema[c] for c in partition_by]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered)
        parts = ", ".join(f"`{c}`" for c in partition_by)
        spark.sql(f"CREATE TABLE {_quote(fresh)} ({ddl}) USING {fmt} PARTITIONED BY ({parts}) LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {_quote(fresh)} RECOVER PARTITIONS")
    else:
        spark.catalog.createTable(fresh, path=path, source=fmt, schema=schema)
    _rename_over(spark, fresh, name)


def _fresh_name(spark: SparkSession, name: str) -> str:
    """A name in the same database (made if absent) under which a new entry is completed; until then the old table stays readable."""
    database = name.rpartition(".")[0]
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    return f"{name}_{new_run_id()}"


def _rename_over(spark: SparkSession, fresh: str, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(f"ALTER TABLE {_quote(fresh)} RENAME TO {_quote(name)}")
    spark.catalog.refreshTable(name)


def save_table_bucketed(df: DataFrame, name: str, by: Sequence[str], buckets: int = 200, root: str | None = None) -> DataFrame:
    """Replace table ``name`` with the rows of ``df`` in ``buckets`` files, dealt by a hash of ``by``.

    Tables with equal keys and bucket counts join on them, and each can be
    grouped or windowed by them, without a shuffle. One task reads a bucket, so
    use it for keys whose rows are bounded, such as one price a day; a key with a
    large share of all rows belongs in an ordinary table, whose joins can be split.
    """
    spark = df.sparkSession
    fresh = _fresh_name(spark, name)
    # The shuffle deals rows as the buckets do, so that each task writes one file.
    writer = df.repartition(buckets, *by).write.bucketBy(buckets, *by).sortBy(*by)
    writer.option("path", snapshot_path(spark, name, root)).format("parquet").saveAsTable(fresh)
    _rename_over(spark, fresh, name)
    return spark.table(name)


def write_partition_files(df: DataFrame, name: str, by: str, root: str | None = None) -> tuple[str, DataFrame]:
    """Write rows that are to replace whole partitions of table ``name``; returns their folder and the rows as written.

    Nothing of the table changes before ``replace_partitions``, so the rows
    can be checked in between. ``by`` is a text column without nulls. The rows
    are also kept in one plain folder and returned from there: listing and
    opening a folder per partition takes far longer than reading its few rows.
    """
    spark = df.sparkSession
    path, plain = snapshot_path(spark, name, root), snapshot_path(spark, f"{name}_rows", root)
    df.write.mode("errorifexists").parquet(plain)
    rows = spark.read.schema(df.schema).parquet(plain)
    rows.withColumn(_FOLDER, _folder_of(by)).hint("rebalance", _FOLDER).write.mode("errorifexists").partitionBy(_FOLDER).parquet(path)
    return path, rows


def _folder_of(by: str) -> Column:
    """Hexadecimal folder names are safe for any text."""
    return F.concat(F.lit("k"), F.hex(by))


def replace_partitions(spark: SparkSession, name: str, by: str, path: str, rows: DataFrame, keys: Sequence[str] = ()) -> None:
    """Point the partitions of table ``name`` that ``path`` holds at their new files; all others stay as they are.

    ``path`` and ``rows`` are those of ``write_partition_files``. The table is made if absent. Partitions of ``keys`` without new rows leave
    the table. Old files stay for rollback. Repeating the call changes nothing.
    """
    database = name.rpartition(".")[0]
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    if not spark.catalog.tableExists(name):
        columns = [f for f in rows.schema.fields if f.name != by] + [rows.schema[by]]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
        spark.sql(f"CREATE TABLE {_quote(name)} ({ddl}) USING parquet PARTITIONED BY (`{by}`) LOCATION '{path}/none'")
    new = {r[0]: f"{path}/{_FOLDER}={r[1]}" for r in rows.select(by, _folder_of(by)).distinct().collect()}
    known = {unquote(r[0].partition("=")[2]) for r in spark.sql(f"SHOW PARTITIONS {_quote(name)}").collect()}
    part = lambda key: f"PARTITION (`{by}` = {_literal(key)})"
    added = [f"{part(key)} LOCATION '{folder}'" for key, folder in new.items() if key not in known]
    for i in range(0, len(added), _PARTITIONS_AT_ONCE):
        spark.sql(f"ALTER TABLE {_quote(name)} ADD IF NOT EXISTS {' '.join(added[i : i + _PARTITIONS_AT_ONCE])}")
    for key in new.keys() & known:
        spark.sql(f"ALTER TABLE {_quote(name)} {part(key)} SET LOCATION '{new[key]}'")
    for key in known.intersection(keys) - new.keys():
        spark.sql(f"ALTER TABLE {_quote(name)} DROP IF EXISTS {part(key)}")
    spark.catalog.refreshTable(name)


def save_table(df: DataFrame, name: str, partition_by: Sequence[str] = (), root: str | None = None) -> DataFrame:
    """Replace table ``name`` with ``df`` and return the table as read back."""
    publish_snapshot(df, name, partition_by, root)
    return df.sparkSession.table(name)


def save_table_partitioned(
    df: DataFrame, name: str, by: Sequence[str], fmt: str = "parquet", root: str | None = None, small_partitions: bool = False
) -> DataFrame:
    """Partitioned table, one directory per key (see ``publish_snapshot``). Delta needs its package in the session."""
    if fmt == "delta" and not _delta_available(df.sparkSession):
        raise ValueError("the session has no Delta package; use another format")
    publish_snapshot(df, name, by, root, fmt=fmt, small_partitions=small_partitions)
    return df.sparkSession.table(name)


def _delta_available(spark: SparkSession) -> bool:
    try:
        spark._jvm.java.lang.Class.forName("io.delta.sql.DeltaSparkSessionExtension")
        return True
    except Exception:
        return False


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def register_external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Name existing files as a table without copying them."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.catalog.createTable(name, path=path, source=fmt)
    return spark.table(name)


def cache_table(spark: SparkSession, name: str) -> DataFrame:
    """Materialise a catalog table in executor memory (spilling to disk) for repeated queries."""
    spark.catalog.cacheTable(name)
    return spark.table(name)


def describe_catalog(spark: SparkSession, database: str | None = None) -> DataFrame:
    """One row per (table, column) with the column's place from 1 and its type."""
    tables = spark.catalog.listTables(database)
    rows = []
    for t in tables:
        full = f"{t.database}.{t.name}" if t.database else t.name
        for position, c in enumerate(spark.catalog.listColumns(full), 1):
            rows.append((t.name, position, c.name, c.dataType, bool(c.isPartition)))
    schema = "table_name string, position int, column_name string, data_type string, is_partition boolean"
    return spark.createDataFrame(rows, schema)


def count_back(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Row count of each named table, read back from the catalog."""
    frames = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def append_table(df: DataFrame, name: str, root: str | None = None) -> None:
    """Append rows to catalog table ``name`` (created on first use); existing files are never touched.

    Each append writes new files next to the earlier ones through
    ``insertInto``, so readers of the table see all appended batches.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        base = (root or table_root(spark)).rstrip("/")
        path = f"{base}/{name.replace('.', '/')}/data"
        if "." in name:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name.rsplit('.', 1)[0])}")
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(f"CREATE TABLE {_quote(name)} ({ddl}) USING parquet LOCATION '{path}'")
    df.write.insertInto(name)
