"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandlens.llm.common import stored


def _towards_least(edges: DataFrame, up: bool) -> DataFrame:
    """Tie the neighbours of each node to the least of them all (or the node itself).

    With ``up``, only neighbours above the node are tied, else only those below
    and the node itself.
    """
    if up:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = near.join(least, "a")
    if up:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return tied.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that ``edges`` (``a``, ``b``) name.

    Returns ``node`` and ``component``, the least node that it is tied to.
    Alternating steps turn any graph into stars in a number of rounds that
    grows with the logarithm of its size.
    """
    edges, before = stored(edges.where("a != b").select("a", "b").distinct(), "edges"), None
    while True:
        edges = stored(_towards_least(_towards_least(edges, up=True), up=False), "edges")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(20,0)"))).collect()[0]
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
