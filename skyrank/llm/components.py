"""Connected components: inside a task on arrays, and across the cluster on an edge table."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.llm.staging import cut


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]``; afterwards ``root[x]`` is the smallest index of x's set.

    ``root`` starts as ``np.arange(n)`` and is changed in place.
    """
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root[:] = up


def components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns ``a``, ``b``: long).

    Returns ``node``, ``component`` for every node that has an edge to another one; nodes
    without edges are their own component and are left to the caller. Null ends are ignored.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to
    its smallest neighbour, then its smaller neighbours are. Both keep the components, never
    add edges, and need a number of rounds that grows with the logarithm of the largest
    component. A node with many edges costs a partial minimum and a join that adaptive
    execution can split. Only a row count and a checksum reach the driver.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = cut(edges.where("a != b").select(high.alias("a"), low.alias("b")).distinct())
    before = None
    for _ in range(max_rounds):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = cut(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).distinct())
        edges = cut(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
