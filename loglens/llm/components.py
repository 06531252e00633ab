"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import materialize


def _neighbours(edges: DataFrame) -> DataFrame:
    """Smallest (``m``) and largest neighbour of each node."""
    return edges.groupBy("u").agg(F.min("v").alias("m"), F.max("v").alias("largest"))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (a, b): id, component (its smallest id).

    Alternates two steps until each component is a star around its smallest node, which takes a
    number of rounds logarithmic in practice: each node links its larger neighbours to its
    smallest one, then its smaller neighbours to the smallest of them. The edges left by each round are
    kept as a table in the shared folder, so no plan grows and a lost executor costs one round. No
    round adds edges. Self-links and repeated links are allowed; links with a NULL end are ignored;
    no links give no rows."""
    a, b = F.col("a"), F.col("b")
    nodes = links.where(a.isNotNull() & b.isNotNull())
    edges = materialize(nodes.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v"), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Neighbours are kept on their own, so that a node with very many edges meets them in a join
        # that Spark can split.
        nearest = _neighbours(both).persist(StorageLevel.DISK_ONLY)
        # In a star, every node but the smallest has one neighbour.
        if nearest.where("m < u AND m < largest").isEmpty():
            nearest.unpersist()
            return _neighbours(both).select(F.col("u").alias("id"), F.least("u", "m").alias("component"))
        large = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        large = large.persist(StorageLevel.DISK_ONLY)
        smallest = _neighbours(large).persist(StorageLevel.DISK_ONLY)
        small = large.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.unionByName(smallest.select("u", F.col("m").alias("v"))), "links")
        for kept in (smallest, large, nearest):
            kept.unpersist()


def smallest_connected(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links among a few hundred rows, the first row that each row
    is connected to."""
    n = len(linked)
    first = np.arange(n)
    while True:
        reached = np.minimum(first, np.where(linked, first[None, :], n).min(axis=1, initial=n))
        reached = reached[reached]
        if np.array_equal(reached, first):
            return first
        first = reached
