"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import saved


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every node ``a`` at the smallest of them and ``a``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = edges.join(least, "a")
    if larger_only:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of ``links`` (``a``, ``b``).

    Alternating star contraction: each round points the larger neighbours of every
    node, then the smaller ones, at the smallest node around, which leaves one star
    per component after a few rounds. Rounds are stored, so lineage stays short, and
    no node's links are gathered anywhere. Links may repeat and run either way; links
    with a null end and self-links are ignored. The smallest node points at itself.
    """
    state, edges = None, saved(links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = saved(_to_smallest(_to_smallest(both, True), False), "stars")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
