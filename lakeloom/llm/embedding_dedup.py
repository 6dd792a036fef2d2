"""Near-duplicate embeddings: vectors of one label whose cosine reaches a threshold.

A random rotation turns each unit vector into a code of signs, stored with a
correction factor (how well the code points along its vector). Several short
pieces of further sign bits choose which vectors meet. For those that do,
``code . rotated vector / factor`` is an unbiased estimate of their cosine with
a known spread, and only pairs whose confidence interval reaches the
threshold are computed again in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.components import connected_components, stars
from lakeloom.llm.staging import group_ends, staged, whole_groups
from lakeloom.tables import load

# Vectors that one group should hold, and from which on it is divided into tiles.
GROUP_SIZE, TILE_SIZE = 256, 2048
# Largest chance to overlook a pair exactly at the threshold; closer pairs have a smaller one.
MISS = 1e-4
# Width of the confidence interval, in standard deviations.
DEVIATIONS = 6.0
VECTOR = "row long, label string, vector array<double>"


@lru_cache(maxsize=16)
def rotation(size: int, columns: int | None = None) -> np.ndarray:
    """Random directions, the same in every task: orthogonal ones, or ``columns`` independent ones."""
    noise = np.random.default_rng(size).standard_normal((size, columns or size))
    return noise if columns else np.linalg.qr(noise)[0]


def bucket_shape(largest: int, threshold: float) -> tuple[int, int]:
    """(bits, tables): enough bits that groups stay small, and enough tables that close pairs meet in one."""
    bits = max(0, math.ceil(math.log2(max(largest, 1) / GROUP_SIZE)))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, 1 if not bits else math.ceil(math.log(MISS) / math.log(1 - agree))


def bucket_codes(units: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The group of each vector in each table."""
    if not bits:
        return np.zeros((len(units), 1), np.int64)
    signs = (units @ rotation(units.shape[1], bits * tables)).reshape(-1, tables, bits) > 0
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _unit_vectors(rows: DataFrame) -> DataFrame:
    """Vectors scaled to length one, without those that have no direction."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column(2)])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                # Null components arrive as NaN.
                values = part.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                largest = np.abs(values).max(axis=1)
                good = np.isfinite(largest) & (largest > 0)
                # Scaling by the largest component first keeps very large and very small vectors exact.
                values = values[good] / largest[good, None]
                values /= np.linalg.norm(values, axis=1, keepdims=True)
                part = part.filter(pa.array(good))
                yield pa.record_batch([part.column(0), part.column(1), pa.array(list(values), pa.list_(pa.float64()))], names=["row", "label", "vector"])

    return rows.select("row", "label", "vector").mapInArrow(run, VECTOR)


def _deal(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """Each unit vector once per table, with the hash of its group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column(2)])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                codes = bucket_codes(_matrix(pa.chunked_array([part.column(2)])), bits, tables)
                for table in range(tables):
                    columns = [*part.columns, pa.array(np.full(len(codes), table)), pa.array(codes[:, table])]
                    yield pa.record_batch(columns, names=["row", "label", "vector", "table", "code"])

    dealt = vectors.mapInArrow(run, f"{VECTOR}, table long, code long")
    group = F.struct("label", F.size("vector").alias("size"), "table", "code")
    return dealt.select("row", "vector", "table", group.alias("group"))


def close_pairs(units: np.ndarray, tile: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions a < b with a cosine of at least ``threshold``; of two tiles only pairs between them."""
    size = units.shape[1]
    turned = (units @ rotation(size)).astype(np.float32)
    codes = np.where(turned > 0, np.float32(1), np.float32(-1)) / np.float32(math.sqrt(size))
    factor = np.einsum("ij,ij->i", turned, codes)
    # A pair at the threshold leaves only this much of one vector outside the other's direction.
    spread = math.sqrt(1 - threshold**2) * np.sqrt(np.maximum(1 - factor**2, 0) / max(size - 1, 1)) / factor
    found = []
    for start in range(0, len(units), 512):
        estimate = turned[start : start + 512] @ codes.T / factor
        a, b = np.nonzero(estimate >= threshold - DEVIATIONS * spread - 1e-5)
        a += start
        keep = (a < b) if tile.min() == tile.max() else (a < b) & (tile[a] != tile[b])
        a, b = a[keep], b[keep]
        for at in range(0, len(a), 1 << 16):
            i, j = a[at : at + (1 << 16)], b[at : at + (1 << 16)]
            exact = np.einsum("ij,ij->i", units[i], units[j]) >= threshold
            found.append((i[exact], j[exact]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 2


def _links(dealt: DataFrame, bits: int, tables: int, threshold: float) -> DataFrame:
    """(a, b, n): star links between rows (b set), and how many links each row has (b null)."""
    counts = dealt.groupBy("group").count().where(F.col("count") > TILE_SIZE)
    large = staged(counts.select("group", F.ceil(F.col("count") / TILE_SIZE).alias("tiles")), "large-groups")
    rows = dealt.join(large, "group", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    tile, other = F.pmod(F.xxhash64("row"), F.col("tiles")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    rows = rows.withColumn("tile", tile).select("*", other.alias("other"))
    meeting = F.xxhash64("group", F.least("tile", "other"), F.greatest("tile", "other"))
    rows = rows.select(meeting.alias("key"), "table", "tile", "row", "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b", "n"]
        # Tiles are bounded by their number, so groups always come whole.
        for table, _ in whole_groups(batches, ["key"], 1 << 60):
            ends = np.unique(group_ends(table, ["key"]))
            for start, end in zip([0, *ends[:-1]], ends, strict=True):
                part = table.slice(start, end - start)
                if len(part) < 2:
                    continue
                row, tile = (np.asarray(part.column(c).combine_chunks()) for c in ("row", "tile"))
                units = _matrix(part.column("vector"))
                a, b = close_pairs(units, tile, threshold)
                # A pair counts in the first table in which it meets.
                number = part.column("table")[0].as_py()
                codes = bucket_codes(units, bits, tables)
                fresh = ~(codes[a, :number] == codes[b, :number]).any(axis=1)
                a, b = a[fresh], b[fresh]
                if not len(a):
                    continue
                n = np.bincount(np.r_[a, b], minlength=len(row))
                member, centre = stars(a, b, len(row))
                own = np.flatnonzero(n)
                yield pa.record_batch([pa.array(row[member]), pa.array(row[centre]), pa.nulls(len(member), pa.int64())], names=names)
                yield pa.record_batch([pa.array(row[own]), pa.nulls(len(own), pa.int64()), pa.array(n[own])], names=names)

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long, n long")


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.98
) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of ``vectors``.

    Two vectors are linked if their labels are equal and not null, they have
    the same number of components and their cosine, in double precision, is at
    least ``threshold``. Null or zero vectors and those with null or
    non-finite components have no links. ``n_links`` counts the other rows
    linked directly, repeated rows included; ``component_id`` is the smallest id
    reachable over links and ``kept`` tells whether it is the row's own. A null
    id is never the smallest. Other columns are ignored.
    """
    values = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("vec_id"), F.col(label_col).cast("string").alias("label"), values.alias("vector"))
    rows = staged(rows, "vectors")
    units = staged(_unit_vectors(rows.where("label IS NOT NULL AND size(vector) > 0")), "unit-vectors")
    most = units.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = bucket_shape(most, threshold)
    found = staged(_links(_deal(units, bits, tables), bits, tables, threshold), "vector-links")
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("row")).agg(F.sum("n").alias("n_links"))
    parts = connected_components(found.where("b IS NOT NULL").select("a", "b")).toDF("row", "part")
    named = staged(rows.select("row", "vec_id").join(parts, "row", "left").join(counts, "row", "left"), "linked-vectors")
    smallest = staged(named.where("part IS NOT NULL").groupBy("part").agg(F.min("vec_id").alias("smallest")), "vector-components")
    component = F.coalesce("smallest", "vec_id")
    out = named.join(smallest, "part", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels and a cosine of at least 0.98."""
    return near_duplicate_vectors(load(spark, tables_dir, "embeddings"))
