"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans import store


def _stars(edges: DataFrame, small: bool) -> DataFrame:
    """Hang each node's neighbours on its smallest neighbour.

    The large-star step moves the neighbours greater than the node, the
    small-star step the smaller ones and the node itself.  The minimum is an
    aggregation joined back, so a node with very many edges is combined before
    the shuffle and split by adaptive execution in the join.
    """
    if not small:
        edges = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = edges.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
    moved = edges.join(least, "u")
    if small:
        moved = moved.select(F.col("v").alias("u"), F.col("least").alias("v")).union(least.select("u", F.col("least").alias("v")))
    else:
        moved = moved.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns u, v).

    Returns (node, component) for every node that has an edge to another one.
    Alternating star steps halve the height of every tree, so the number of
    passes grows with the logarithm of the longest chain; each pass is written
    to the shared folder and replaces the one before.
    """
    scratch = store.Scratch("components")
    edges = scratch.staged(edges.select("u", "v").where("u <> v").distinct())
    before = None
    while True:
        sums = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first()
        if sums == before or not sums[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = sums
        moved = scratch.staged(_stars(_stars(edges, small=False), small=True))
        scratch.drop(edges)
        edges = moved
