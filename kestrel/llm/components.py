"""Connected components of an undirected graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import written


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node in ``links`` (a, b).

    Alternates large-star and small-star steps, which turn each component into
    a star around its smallest node in a number of rounds that grows with the
    logarithm of its size.  Each round is written out, so no lineage builds up.
    """
    edges = written(_apart(links.select("a", "b")).distinct(), "links")
    before = None
    while True:
        edges = written(_small_star(_large_star(edges)), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())


def _apart(edges: DataFrame) -> DataFrame:
    """Each edge from its larger node ``a`` to its smaller ``b``."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return _apart(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _apart(moved.union(least)).distinct()
