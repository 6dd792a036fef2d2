"""Near-duplicate documents by SimHash: fingerprints that differ in few bits are linked.

Two 64-bit values within ``max_bits`` of each other must be close on at least
one part of their bits, whatever the parts (the general pigeonhole
principle). Bits that tend to agree are put into one part, and each part gets
its own threshold: unused, equal, or within two bits. Dynamic programming
picks the thresholds whose estimated number of candidates is smallest.
Fingerprints are then grouped by the bits of a part and verified inside each
group. A group too large to compare is divided by further bits, by the same
principle, so no link is lost and no group is compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.components import connected_components, stars
from lakeloom.llm.fingerprints import simhash
from lakeloom.llm.staging import group_ends, staged, whole_groups
from lakeloom.tables import load

BITS = 64
# Fingerprints compared with each other at most in one group; larger groups are divided.
GROUP_LIMIT = 2048
# Cost of writing one search row, in comparisons of two fingerprints.
ROW_COST = 200
KEY_SCHEMA = "mask long, value long, fp long, id long"


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """(rows, matrix): how many fingerprints have bits i and j both set, over all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False), np.int64)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both, rows = both + bits.T @ bits, rows + len(values)
        cells = np.r_[both.ravel(), rows].astype(np.int64)
        yield pa.record_batch([pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "n"])

    sums = dict(prints.select("fp").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect())
    cells = np.array([sums.get(i, 0) for i in range(BITS * BITS + 1)], float)
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def correlated_parts(rows: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Bits divided into ``parts`` groups of nearly equal width; each group gathers the bits most correlated with it."""
    p = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(np.outer(p * (1 - p), p * (1 - p)), 1e-12))
    tie = np.abs(both / max(rows, 1) - np.outer(p, p)) / spread
    left, groups = list(range(BITS)), []
    for k in range(parts):
        group = [left.pop(0)]
        while len(group) < BITS * (k + 1) // parts - BITS * k // parts:
            group.append(left.pop(int(np.argmax(tie[np.ix_(left, group)].sum(axis=1)))))
        groups.append(sorted(group))
    return groups


def choose_thresholds(rows: int, ones: np.ndarray, parts: list[list[int]], max_bits: int) -> tuple[float, list[int]]:
    """(cost, radii): for each part -1 (unused), 0 (equal keys) or 1 (keys with one bit flipped too).

    Rows that emit their key and all keys one bit away meet if the part
    differs in up to two bits. If two values differ in ``max_bits`` bits, a
    part within its threshold exists once the thresholds plus one add up to
    ``max_bits`` + 1; among all such choices the cheapest is taken.
    """
    differ = 2 * ones * (1 - ones)
    best = {0: (0.0, [])}
    for part in parts:
        chance = np.array([1.0])
        for bit in part:
            chance = np.convolve(chance, [1 - differ[bit], differ[bit]])
        options = {-1: (0, 0.0)}
        options[0] = (1, rows * ROW_COST + rows**2 / 2 * chance[0])
        options[1] = (3, rows * ROW_COST * (1 + len(part)) + rows**2 * chance[:3].sum())
        step: dict[int, tuple[float, list[int]]] = {}
        for have, (cost, radii) in best.items():
            for radius, (gain, more) in options.items():
                reach = min(have + gain, max_bits + 1)
                step[reach] = min(step.get(reach, (np.inf, [])), (cost + more, [*radii, radius]))
        best = step
    return best.get(max_bits + 1, (np.inf, []))


def search_plan(prints: DataFrame, max_bits: int) -> list[tuple[int, list[int]]]:
    """(mask, flips) for each part in use: its bits and the bits to flip for further keys."""
    rows, both = bit_statistics(prints)
    ones = np.diag(both) / max(rows, 1)
    plans = []
    for count in range(1, max_bits + 2):
        parts = correlated_parts(rows, both, count)
        cost, radii = choose_thresholds(rows, ones, parts, max_bits)
        plans.append((cost, [(p, r) for p, r in zip(parts, radii, strict=False) if r >= 0]))
    signed = lambda bits: int(np.array([sum(1 << b for b in bits)], np.uint64).view(np.int64)[0])
    return [(signed(part), [signed([b]) for b in part] if radius else []) for part, radius in min(plans, key=lambda x: x[0])[1]]


def finer_masks(mask: int, parts: int) -> list[int]:
    """``mask`` with a further share of its open bits, once for each of ``parts`` shares."""
    open_bits = [b for b in range(BITS) if not mask >> b & 1]
    shares = [open_bits[k::parts] for k in range(parts)]
    return [sum(1 << b for b in share) for share in shares if share]


def compare_groups(keys: DataFrame, max_bits: int, group_limit: int) -> DataFrame:
    """Links (a, b) inside each (mask, value) group; rows of groups over the limit come back under finer keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b", "mask", "value", "fp", "id"]
        for table, hot in whole_groups(batches, ["mask", "value"], group_limit):
            mask, value, fp, ids = (np.asarray(c.combine_chunks()).astype(np.int64) for c in table.columns)
            none = lambda n: pa.nulls(n, pa.int64())
            own = int(mask[:1].view(np.uint64)[0])
            if hot and BITS - own.bit_count() > max_bits + 1:
                for more in finer_masks(own, max_bits + 1):
                    bits = np.array([more], np.uint64).view(np.int64)[0]
                    columns = [mask | bits, value | (fp & bits), fp, ids]
                    yield pa.record_batch([none(len(fp)), none(len(fp)), *map(pa.array, columns)], names=names)
                continue
            end, i, step, found = group_ends(table, ["mask", "value"]), np.arange(len(fp)), 0, []
            while len(i):
                step += 1
                i = i[i + step < end[i]]
                near = i[np.bitwise_count((fp[i] ^ fp[i + step]).view(np.uint64)) <= max_bits]
                found.append((near, near + step))
            member, centre = stars(*(np.concatenate(x) for x in zip(*found, strict=True)), len(fp))
            yield pa.record_batch([pa.array(ids[member]), pa.array(ids[centre]), *[none(len(member))] * 4], names=names)

    dealt = keys.repartition("mask", "value").sortWithinPartitions("mask", "value", "fp")
    return dealt.mapInArrow(run, f"a long, b long, {KEY_SCHEMA}")


def close_fingerprints(prints: DataFrame, max_bits: int, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """(a, b): links between ids that connect all distinct fingerprints within ``max_bits`` bits.

    ``prints`` holds (fp, id) with each fp once. Of the links inside a group
    only a star per component is kept, which leaves what can be reached from
    each fingerprint unchanged.
    """
    masks = [
        F.struct(F.lit(mask).alias("mask"), F.col("fp").bitwiseXOR(F.lit(flip)).bitwiseAND(F.lit(mask)).alias("value"))
        for mask, flips in search_plan(prints, max_bits)
        for flip in [0, *flips]
    ]
    keys = prints.select(F.explode(F.array(*masks)).alias("key"), "fp", "id").select("key.*", "fp", "id")
    links = None
    while True:
        found = staged(compare_groups(keys, max_bits, group_limit), "fingerprint-groups")
        linked = found.where("a is not null").select("a", "b")
        links = linked if links is None else links.unionByName(linked)
        keys = found.where("a is null").select("mask", "value", "fp", "id")
        if keys.isEmpty():
            return links


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, max_bits: int = 3
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Fingerprints are SimHashes of all ``width``-word shingles of the whole
    text, as 16 hexadecimal digits; component_id is the smallest id reachable
    over links of at most ``max_bits`` differing bits, the document's own
    included. Null, empty and blank texts have fingerprint zero and link like any other.
    Ids may have any type with an order. Rows without an id link like any
    other; a group of such rows alone has a null component_id. Repeated rows
    are kept. An empty table gives no rows; other columns are ignored. Copies
    share a fingerprint and are searched once.
    """
    own = staged(simhash(docs, id_col, text_col, width), "fingerprints")
    first = staged(own.groupBy("fp").agg(F.min("id").alias("id")), "distinct-fingerprints")
    # Fingerprints are linked, not ids: these may be null, and one id may have several texts.
    links = close_fingerprints(first.select("fp", F.col("fp").alias("id")), max_bits)
    linked = staged(connected_components(links).toDF("fp", "component").join(first, "fp"), "linked-fingerprints")
    smallest = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    named = linked.join(smallest, "component").select("fp", "component_id")
    groups = first.join(named, "fp", "left").select("fp", F.coalesce("component_id", "id").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    joined = own.join(staged(groups, "fingerprint-components"), "fp")
    return joined.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    return near_duplicates(load(spark, tables_dir, "documents"))
