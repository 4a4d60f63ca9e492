"""Connected components of a graph given as edges, by repeated contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnlake.llm.shared import stored


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the ``a``-``b`` edges; a component shares one root.

    Every round hooks each node to its smallest neighbour and keeps only the
    edges between different hooks. Where node numbers are in no order along
    the graph, as hashes are, the graph shrinks by a constant factor a round.
    Each round is checkpointed in the shared folder, so a lost executor costs
    a round at most.
    """
    edges = stored(edges.select("a", "b").where("a != b").distinct())
    roots = None
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hook = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to")))
        left, right = (hook.select(F.col("a").alias(c), F.col("to").alias(f"{c}_to")) for c in ("a", "b"))
        edges = stored(edges.join(left, "a").join(right, "b").where("a_to != b_to")
                       .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct())
        if roots is None:
            roots = hook.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            step = hook.select(F.col("a").alias("root"), "to")
            roots = stored(roots.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root")))
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node number in the component of each of ``size`` nodes, within one task."""
    root = np.arange(size)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        a, b, low, high = a[open_], b[open_], low[open_], high[open_]
        np.minimum.at(root, high, low)
        while True:
            further = root[root]
            if (further == root).all():
                break
            root = further
    return root
