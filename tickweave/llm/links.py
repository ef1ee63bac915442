"""Links between rows: star-shaped summaries inside a task, and connected components over all tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.rows import stored


def stars(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Edges (node, hub) that connect what the matrix ``linked`` connects: at most one per node.

    A hub is the smallest id that a node reaches. The full list of links never leaves the task.
    """
    rows, cols = linked.any(1), linked.any(0)
    left, right, linked = left[rows], right[cols], linked[rows][:, cols]
    if not len(left):
        return np.empty((0, 2), np.int64)
    a, b, most = left.copy(), right.copy(), np.iinfo(np.int64).max
    while True:
        c = np.minimum(a, np.where(linked, b[None, :], most).min(1))
        d = np.minimum(b, np.where(linked, c[:, None], most).min(0))
        if (c == a).all() and (d == b).all():
            break
        a, b = c, d
    edges = np.concatenate([np.stack([left, a], 1), np.stack([right, b], 1)])
    return np.unique(edges[edges[:, 0] != edges[:, 1]], axis=0)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``edges`` (a, b): component is the smallest node that can be reached.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest of them,
    until only stars are left. Rounds grow with the logarithm of the longest path. Neighbours are
    never gathered: a hub that a third of all rows link to is a minimum and a join.
    """
    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := summary(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("hub")), "hubs")
        larger = stored(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("hub").alias("b")).distinct(), "links")
        least = stored(larger.groupBy("a").agg(F.min("b").alias("hub")), "hubs")
        smaller = larger.join(least, "a").filter("b <> hub").select(F.col("b").alias("a"), F.col("hub").alias("b"))
        links = stored(smaller.unionByName(least.select("a", F.col("hub").alias("b"))).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
