"""Connected components of a distributed list of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    ``links`` has two long columns, a and b, in any order and with repeats;
    rows with a null are ignored and nodes without links do not appear.

    Randomised contraction: each round every node joins whichever of itself and
    its neighbours has the smallest hash under that round's salt, and links
    are rewritten between the survivors. The number of nodes shrinks by a
    constant factor a round on any graph, so long chains cost a logarithmic
    number of rounds. Links never leave the executors.
    """
    pairs = links.toDF("a", "b").where("a != b")
    edges = staged(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        salt = F.lit(len(moves))
        best = F.min(F.struct(F.xxhash64(salt, "b"), "b"))
        mine = F.struct(F.xxhash64(salt, "a"), F.col("a").alias("b"))
        move = ends.groupBy("a").agg(best.alias("best")).select(F.col("a").alias("node"), F.least("best", mine)["b"].alias("to"))
        moves.append(staged(move, "moves"))
        first = moves[-1].toDF("a", "a_to")
        second = moves[-1].toDF("b", "b_to")
        moved = edges.join(first, "a").join(second, "b").where("a_to != b_to")
        edges = staged(moved.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "links")
    if not moves:
        return edges.toDF("node", "component")
    found = moves[-1]
    for move in reversed(moves[:-1]):
        later = found.toDF("to", "last")
        found = staged(move.join(later, "to", "left").select("node", F.coalesce("last", "to").alias("to")), "roots")
    smallest = found.groupBy("to").agg(F.min("node").alias("component"))
    return staged(found.join(staged(smallest, "smallest"), "to").select("node", "component"), "components")


def stars(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between positions 0..n-1 reduced to one link per member to the first position of its component."""
    label = np.arange(n)
    while len(a):
        a, b = label[a], label[b]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        # Links may go only once every label is a root: roots alone are moved later, and take their members along.
        while (label[label] != label).any():
            label = label[label]
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    member = np.flatnonzero(label != np.arange(n))
    return member, label[member]
