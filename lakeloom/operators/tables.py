"""Bulk table changes and constraint checks.

Parquet tables have no row-level UPDATE or DELETE, and Spark refuses to
overwrite a table it is reading. Each change is therefore a transform from
one snapshot to the next: the new snapshot is computed, checked, written to
a new location, and the table name is repointed (``sources.catalog``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.operators.ranking import number_rows


class ConstraintViolation(RuntimeError):
    """A change would break a primary-key, not-null, length or reference rule."""


def create_table(spark, name: str, schema: StructType | str, if_not_exists: bool = True) -> None:
    """Create a namespace and an empty typed Parquet table."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.rsplit('.', 1)[0]}`")
    if isinstance(schema, StructType):
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    else:
        ddl = schema
    clause = "IF NOT EXISTS " if if_not_exists else ""
    spark.sql(f"CREATE TABLE {clause}{name} ({ddl}) USING parquet")


def insert_rows(df: DataFrame, rows: Sequence[Mapping[str, object]]) -> DataFrame:
    """Append literal rows, placing values by column name and casting to the table's types."""
    spark = df.sparkSession
    new = spark.createDataFrame([tuple(r.get(f.name) for f in df.schema.fields) for r in rows], _as_strings(df.schema))
    typed = new.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    return df.unionByName(typed)


def _as_strings(schema: StructType) -> str:
    # Literal values arrive as Python objects; they are passed as text and cast to the table type.
    return ", ".join(f"`{f.name}` string" for f in schema.fields)


def insert_with_next_key(df: DataFrame, rows: Sequence[Mapping[str, object]], key: str) -> DataFrame:
    """Append rows whose ``key`` continues from the current maximum (1 on an empty table).

    New rows take consecutive keys in the order given. The maximum is a scalar
    subquery, evaluated once.
    """
    spark = df.sparkSession
    others = [f for f in df.schema.fields if f.name != key]
    new = spark.createDataFrame(
        [(i, *[None if r.get(f.name) is None else str(r.get(f.name)) for f in others]) for i, r in enumerate(rows, 1)],
        "_pos bigint, " + _as_strings(StructType(others)),
    )
    start = df.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    key_type = df.schema[key].dataType
    typed = new.select(
        *[
            (start + F.col("_pos")).cast(key_type).alias(key) if f.name == key else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in df.schema.fields
        ]
    )
    return df.unionByName(typed)


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows where ``cond`` is true; right-hand sides see the old values."""
    hit = F.coalesce(cond, F.lit(False))
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: F.when(hit, v.cast(types[c])).otherwise(F.col(c)) for c, v in assignments.items()})


def update_from_row(
    df: DataFrame, cond: Column, source_cond: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Set columns from one other row: ``assignments`` are expressions over the source row.

    No source row gives NULL; several source rows fail the query (a scalar
    subquery may return only one row).
    """
    source = df.where(source_cond)
    values = {c: source.select(expr).scalar() for c, expr in assignments.items()}
    return update_where(df, cond, values)


def delete_all(df: DataFrame) -> DataFrame:
    """No rows, same schema."""
    return df.limit(0)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a NULL condition keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def delete_referenced(
    parent: DataFrame,
    doomed: DataFrame,
    key: str,
    blockers: Sequence[tuple[DataFrame, str]] = (),
    set_null: Sequence[str] = (),
) -> DataFrame:
    """Delete ``doomed`` keys from ``parent`` honouring reference rules.

    ``blockers`` are (child table, foreign-key column) pairs that forbid the
    deletion (ON DELETE RESTRICT); the check is one semi-join and an
    ``isEmpty`` probe that reads at most one row. ``set_null`` are columns of
    the parent pointing to its own key (ON DELETE SET NULL).
    """
    ids = doomed.select(F.col(key).alias("_gone")).distinct()
    for child, fk in blockers:
        refused = ids.join(child.select(F.col(fk).alias("_gone")), "_gone", "left_semi")
        if not refused.isEmpty():
            raise ConstraintViolation(f"rows of the child table still refer to deleted {key} values via {fk}")
    kept = parent.join(ids, F.col(key) == F.col("_gone"), "left_anti")
    for col in set_null:
        pointed = ids.withColumnRenamed("_gone", "_gone_ptr")
        kept = kept.join(pointed, F.col(col) == F.col("_gone_ptr"), "left")
        kept = kept.withColumn(col, F.when(F.col("_gone_ptr").isNull(), F.col(col))).drop("_gone_ptr")
    return kept.select(*parent.columns)


def check_table_constraints(
    df: DataFrame,
    table_name: str,
    key: Sequence[str],
    not_null: Sequence[str],
    max_lengths: Mapping[str, int] | None = None,
    length_rule: str = "{col}_too_long",
) -> DataFrame:
    """Primary-key duplicates, NULLs in not-null columns and over-long text, one row per rule.

    Lengths count characters. All row rules share one aggregation pass; the
    key rule is one more aggregation on the key.
    """
    max_lengths = dict(max_lengths or {})
    any_null = F.lit(False)
    for c in not_null:
        any_null = any_null | F.col(c).isNull()
    aggs = [F.count_if(any_null).alias("not_null")]
    for c, n in max_lengths.items():
        aggs.append(F.count_if(F.coalesce(F.char_length(c) > n, F.lit(False))).alias(length_rule.format(col=c)))
    rules = ["not_null", *[length_rule.format(col=c) for c in max_lengths]]
    one = df.agg(*aggs)
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    row_rules = one.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, violations)")
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    dup = groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations")).select(
        F.lit("primary_key_duplicate").alias("rule"), "violations"
    )
    out = dup.unionByName(row_rules)
    return out.select(F.lit(table_name).alias("table_name"), "rule", F.col("violations").cast("bigint"))


def check_foreign_key(
    child: DataFrame, parent: DataFrame, fk: str, pk: str, constraint: str
) -> DataFrame:
    """Non-NULL child values without a parent row, with how many child rows carry each.

    The child side is counted per value first (partial aggregation), so the
    anti-join sees one row per distinct value.
    """
    counted = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("missing_key")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    parents = parent.select(F.col(pk).alias("missing_key")).where(F.col("missing_key").isNotNull()).distinct()
    missing = counted.join(parents, "missing_key", "left_anti")
    return missing.select(
        F.lit(constraint).alias("constraint_name"),
        F.col("missing_key").cast("bigint"),
        F.col("rows").cast("bigint"),
    )


def enforce_constraints(report: DataFrame) -> DataFrame:
    """Raise ``ConstraintViolation`` if any rule has violations; the report is one row per rule."""
    bad = [r for r in report.collect() if r["violations"]]
    if bad:
        r = bad[0]
        raise ConstraintViolation(f"{r['table_name']}: {r['rule']} has {r['violations']} violating rows")
    return report


def number_in_order(df: DataFrame, order: Sequence[Column], out: str = "row_number") -> DataFrame:
    """Gap-free 1-based numbering in a total order, distributed (see ``ranking.number_rows``)."""
    return number_rows(df, order, out=out)


__all__ = [
    "ConstraintViolation",
    "check_foreign_key",
    "check_table_constraints",
    "create_table",
    "delete_all",
    "delete_referenced",
    "delete_where",
    "enforce_constraints",
    "insert_rows",
    "insert_with_next_key",
    "number_in_order",
    "update_from_row",
    "update_where",
]
