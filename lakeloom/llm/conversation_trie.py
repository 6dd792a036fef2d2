"""Prefix trie of conversations: which openings are shared, how often, and what reading them once saves.

A node stands for one sequence of first turns. Totals over the subtree of every
node are rolled up in bands of fixed height: a node adds its own values only to
its ancestors within its band; then, from the deepest band up, the finished
totals of the nodes at the top of a band are added to the ancestors in the band
above. Rounds grow with the depth divided by the height, and rows with the height.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakeloom.llm.staging import staged

KEY = ["depth", "k1", "k2"]


def conversation_prefixes(turns: DataFrame, conv_ids: DataFrame | None, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(conv_id, depth, k1, k2, p1, p2, chars, ends): one row per conversation and number of first turns.

    k1 and k2 are 128 bits that stand for the roles and texts so far, p1 and
    p2 those without the last turn; ``ends`` marks the whole conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.where("conv_id IS NOT NULL")
    by_turn = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.withColumn("depth", F.row_number().over(by_turn))
    # Each turn is hashed with its place, so the exclusive or of all of them stands for their sequence.
    own = [F.xxhash64(F.lit(seed), "depth", "role", "text").alias(f"own{seed}") for seed in (1, 2)]
    hashed = placed.select("conv_id", "depth", F.char_length("text").alias("chars"), *own)
    so_far = W.partitionBy("conv_id").orderBy("depth")
    before = so_far.rowsBetween(W.unboundedPreceding, W.currentRow)
    keyed = hashed.select(
        "conv_id",
        "depth",
        "chars",
        F.bit_xor("own1").over(before).alias("k1"),
        F.bit_xor("own2").over(before).alias("k2"),
        F.lead("depth").over(so_far).isNull().alias("ends"),
        "own1",
        "own2",
    )
    keyed = keyed.select("conv_id", *KEY, F.col("k1").bitwiseXOR(F.col("own1")).alias("p1"), F.col("k2").bitwiseXOR(F.col("own2")).alias("p2"), "chars", "ends")
    keyed = staged(keyed, "conversation-turns")
    spoken = keyed.where("depth = 1").select("conv_id", F.lit(False).alias("silent"))
    if conv_ids is not None:
        every = conv_ids.select(F.col(conv_ids.columns[0]).cast("long").alias("conv_id"), F.lit(True).alias("silent")).where("conv_id IS NOT NULL")
        spoken = spoken.unionByName(every).groupBy("conv_id").agg(F.min("silent").alias("silent"))
    zero = F.lit(0).cast("long")
    none = [zero.alias("k1"), zero.alias("k2"), F.lit(None).cast("long").alias("p1"), F.lit(None).cast("long").alias("p2")]
    root = spoken.select("conv_id", F.lit(0).alias("depth"), *none, F.lit(0).alias("chars"), F.col("silent").alias("ends"))
    return keyed.unionByName(root)


def id_digests(ends: DataFrame) -> DataFrame:
    """(depth, k1, k2, ends_sha256): digest of the sorted, comma-joined ids of each node that is given with an id.

    Ids are sorted over the whole cluster and joined in pieces, so the digest of
    a node with very many of them takes few rows and little memory.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for *key, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not rows or rows[-1][:3] != tuple(key):
                    rows.append((*key, ids, [str(ids)]))
                else:
                    rows[-1][4].append(str(ids))
            joined = [*zip(*rows, strict=True)][:4] + [[",".join(ids) for *_, ids in rows]]
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(joined, pieces_of.types, strict=True)], schema=pieces_of)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for depth, k1, k2, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (depth, k1, k2) != key:
                    if key is not None:
                        done.append((*key, state.hexdigest()))
                    key, state = (depth, k1, k2), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            if done:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done, strict=True), out.types, strict=True)], schema=out)
        if key is not None:
            yield pa.record_batch([pa.array([c], t) for c, t in zip((*key, state.hexdigest()), out.types, strict=True)], schema=out)

    pieces_of = pa.schema([("depth", pa.int32()), ("k1", pa.int64()), ("k2", pa.int64()), ("first", pa.int64()), ("ids", pa.string())])
    out = pa.schema([("depth", pa.int32()), ("k1", pa.int64()), ("k2", pa.int64()), ("ends_sha256", pa.string())])
    by_id = ends.repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id")
    pieces = staged(by_id.mapInArrow(join, "depth int, k1 long, k2 long, first long, ids string"), "conversation-ids")
    whole = pieces.repartition(*KEY).sortWithinPartitions(*KEY, "first")
    return whole.mapInArrow(digest, "depth int, k1 long, k2 long, ends_sha256 string")


def subtree_totals(nodes: DataFrame, paths: DataFrame, height: int) -> DataFrame:
    """(depth, k1, k2, n_leaves, saved_tokens): sums over each node and everything below it.

    ``nodes`` have own values n_leaves and saved_tokens; ``paths`` pairs each
    node with every node on its way up to the top of its band, itself
    included, as (depth, k1, k2, a_depth, a_k1, a_k2).
    """
    values = ["n_leaves", "saved_tokens"]
    above = ["a_depth", "a_k1", "a_k2"]
    sums = [F.sum(v).alias(v) for v in values]
    rolled = paths.join(nodes.select(*KEY, *values), KEY).groupBy(*above).agg(*sums).toDF(*KEY, *values)
    rolled = staged(rolled, "band-totals")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    added = None
    for top in range(deepest // height * height, 0, -height):
        # Finished totals of the nodes at this band's top go to their parents' ways up through the band above.
        tops = rolled.where(F.col("depth") == top)
        if added is not None:
            tops = tops.unionByName(added.where(F.col("depth") == top)).groupBy(*KEY).agg(*sums)
        parents = nodes.where(F.col("depth") == top).select(*KEY, F.lit(top - 1).alias("p_depth"), "p1", "p2")
        given = tops.join(parents, KEY).groupBy("p_depth", "p1", "p2").agg(*sums).toDF(*KEY, *values)
        way = paths.where(F.col("depth") == top - 1)
        more = staged(way.join(given, KEY).groupBy(*above).agg(*sums).toDF(*KEY, *values), "band-totals")
        added = more if added is None else added.unionByName(more)
    return rolled if added is None else rolled.unionByName(added).groupBy(*KEY).agg(*sums)


def prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    height: int = 64,
) -> DataFrame:
    """One row per distinct sequence of first turns of any conversation, from the empty one (the root) on.

    Turns follow ``turn_col`` (null first; ties by role, then text); repeated
    rows are turns of their own, and null roles and texts are empty. Rows
    without a conversation id are ignored. ``conv_ids`` has in its first column
    the ids of all conversations, for those without any turn; they are members
    of the root only. Other columns are ignored; without any conversation there are no rows.

    conv_id is the smallest member of the node, parent_conv_id that of its
    parent; n_convs counts members, n_children and n_leaves the nodes right
    below and the childless ones in the subtree. saved_tokens adds up, over the
    subtree, what storing the last text once instead of per member saves, in
    code points. ends_sha256 digests the sorted, comma-joined ids of the conversations that end here.
    """
    rows = staged(conversation_prefixes(turns, conv_ids, conv_col, turn_col, role_col, text_col), "conversation-prefixes")
    first = lambda c: F.min(c).alias(c)
    nodes = rows.groupBy(*KEY).agg(first("conv_id"), F.count("*").alias("n_convs"), first("p1"), first("p2"), first("chars"))
    nodes = staged(nodes, "trie-nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2"))
    nodes = nodes.join(children.agg(F.count("*").alias("n_children")), KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    saved = (F.col("n_convs") - 1) * F.col("chars")
    nodes = nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved_tokens", saved)
    nodes = staged(nodes, "trie-nodes")

    # The way up from a node is read off its smallest member; conversations that are smallest nowhere are not needed.
    mine = nodes.select("conv_id", "depth", F.lit(True).alias("named"))
    read = nodes.select("conv_id").distinct()
    band = W.partitionBy("conv_id").orderBy("depth").rowsBetween(-(height - 1), 0)
    ways = rows.join(read, "conv_id", "left_semi").select("conv_id", *KEY, F.collect_list(F.struct(*KEY)).over(band).alias("way"))
    ways = ways.join(mine, ["conv_id", "depth"], "left_semi")
    up = ways.select(*KEY, F.explode("way").alias("a")).where(F.col("a.depth") >= F.floor(F.col("depth") / height) * height)
    paths = staged(up.select(*KEY, F.col("a.depth").alias("a_depth"), F.col("a.k1").alias("a_k1"), F.col("a.k2").alias("a_k2")), "trie-paths")

    totals = staged(subtree_totals(nodes, paths, height), "trie-totals")
    digests = staged(id_digests(rows.where("ends").select(*KEY, "conv_id")), "trie-ends")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.drop("n_leaves", "saved_tokens").join(totals, KEY).join(digests, KEY, "left").join(parents, ["depth", "p1", "p2"], "left")
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return out.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", digest
    )
