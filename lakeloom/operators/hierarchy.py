"""Totals over everything below each node of a hierarchy, for any depth and with loops allowed.

Every node has at most one parent. Each round doubles the height that is summed
up: a node adds what its descendants exactly 1, 2, 4 ... steps below have gathered
so far. A chain of a million nodes thus takes 20 rounds, each with one row per
node, instead of one row per node and ancestor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.session import materialize


def loop_members(parents: DataFrame) -> DataFrame | None:
    """(id, first): the nodes that are their own ancestors, with the smallest id of their loop; None without loops.

    ``parents`` holds (id, parent). After as many steps upwards as there are
    nodes, only loops are left to stand on.
    """
    jumps = materialize(parents.select("id", F.col("parent").alias("to"), F.col("id").alias("first")))
    nodes, steps = jumps.count(), 1
    while steps <= nodes:
        ahead = jumps.toDF("to", "next", "first_ahead")
        longer = jumps.join(ahead, "to").select("id", F.col("next").alias("to"), F.least("first", "first_ahead").alias("first"))
        jumps, steps = materialize(longer), 2 * steps
        if jumps.isEmpty():
            return None
    if not nodes:
        return None
    return materialize(jumps.join(jumps.select(F.col("to").alias("id")).distinct(), "id", "left_semi").select("id", "first"))


def _gathered(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """(id, size, height) of the tree below each node, itself included in its size. ``parents`` has no loops."""
    state = nodes.join(parents, "id", "left").select("id", F.col("parent").alias("to"), F.lit(1).cast("bigint").alias("size"), F.lit(0).alias("height"))
    state, step = materialize(state), 1
    while not state.where("to IS NOT NULL").isEmpty():
        open_ = state.where("to IS NOT NULL")
        below = open_.groupBy(F.col("to").alias("id")).agg(F.sum("size").alias("more"), (F.max("height") + step).alias("deeper"))
        ahead = open_.select(F.col("id").alias("to"), F.col("to").alias("next"))
        joined = state.join(below, "id", "left").join(ahead, "to", "left")
        size = F.col("size") + F.coalesce("more", F.lit(0))
        state = materialize(joined.select("id", F.col("next").alias("to"), size.alias("size"), F.greatest("height", "deeper").alias("height")))
        step *= 2
    return state.select("id", "size", "height")


def _around_loops(trees: DataFrame, loops: DataFrame, parents: DataFrame) -> DataFrame:
    """(id, size, height) of loop members: all that hangs on the loop is below each of them.

    ``trees`` holds what hangs on each member alone. Members are placed by their
    steps up to the loop's first; the way down leads through rising places, then
    from the last to the first. One loop's members share a window.
    """
    up = loops.join(parents, "id").select("id", "first", F.when(F.col("id") != F.col("first"), F.col("parent")).alias("to"))
    placed = materialize(up.withColumn("place", F.col("to").isNotNull().cast("int")))
    while not placed.where("to IS NOT NULL").isEmpty():
        ahead = placed.select(F.col("id").alias("to"), F.col("to").alias("next"), F.col("place").alias("more"))
        placed = materialize(placed.join(ahead, "to", "left").select(
            "id", "first", F.col("next").alias("to"), (F.col("place") + F.coalesce("more", F.lit(0))).alias("place")
        ))
    loop = Window.partitionBy("first")
    by_place = loop.orderBy("place")
    depth = F.col("place") + F.col("height")
    onwards = F.max(depth).over(by_place.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    past_the_last = F.max(depth).over(by_place.rowsBetween(Window.unboundedPreceding, -1)) + F.count(F.lit(1)).over(loop)
    return placed.join(trees, "id").select(
        "id", F.sum("size").over(loop).alias("size"), (F.greatest(onwards, past_the_last) - F.col("place")).cast("int").alias("height")
    )


def reach(nodes: DataFrame) -> DataFrame:
    """(id, direct, total, levels) per row of ``nodes``, whose two columns are a unique id and the id of its parent.

    ``direct`` counts the children, ``total`` all different nodes below, and
    ``levels`` the steps to the farthest, each by its shortest way. A null,
    unknown or own id is no parent. In a loop each node is below every other, never below itself.
    """
    nodes = materialize(nodes.toDF("id", "parent"))
    ids = nodes.select("id")
    parents = nodes.where("id != parent").join(ids.withColumnRenamed("id", "parent"), "parent", "left_semi").select("id", "parent")
    parents = materialize(parents)
    loops = loop_members(parents)
    if loops is None:
        found = _gathered(ids, parents)
    else:
        trees = _gathered(ids, parents.join(loops, "id", "left_anti"))
        found = trees.join(loops, "id", "left_anti").unionByName(_around_loops(trees, loops, parents))
    direct = parents.groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("direct"))
    return found.join(direct, "id", "left").select(
        "id", F.coalesce("direct", F.lit(0)).cast("bigint").alias("direct"), (F.col("size") - 1).cast("bigint").alias("total"),
        F.col("height").cast("int").alias("levels"),
    )
