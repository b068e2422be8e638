"""Connected groups of a graph whose links are rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.sources.workspace import checkpoint_root


#: Links that are joined in memory, without a shuffle for every step.
FEW_LINKS = 100_000


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (least node of its group) for every node in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node passes its larger neighbours, then its smaller
    ones, to the least node it knows. The number of steps grows with the logarithm of the group size, and
    a node with very many links is only ever joined to one row. A graph of at most ``FEW_LINKS`` links is
    solved in memory. Nodes are numbers; loops and nulls are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.where("a > b").distinct().checkpoint()
    before, now = None, _fingerprint(links)
    if now[0] <= FEW_LINKS:
        nodes, roots = _roots(*(c.to_numpy() for c in links.toArrow().columns))
        return links.sparkSession.createDataFrame(pa.table({"node": nodes, "root": roots}))
    while now != before:
        before = now
        links = _to_least_below(_to_least_above(links)).checkpoint()
        now = _fingerprint(links)
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select("b", "b").distinct())


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of some links, and the least node of the group of each."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root, before = at[: len(a)], at[len(a) :], np.arange(len(nodes)), None
    while not np.array_equal(root, before):
        before, least = root.copy(), np.minimum(root[a], root[b])
        np.minimum.at(root, before[a], least)
        np.minimum.at(root, before[b], least)
        while not np.array_equal(root, root[root]):
            root = root[root]
    return nodes, nodes[root]


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and an order-free sum over them."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_least_above(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_least_below(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()
