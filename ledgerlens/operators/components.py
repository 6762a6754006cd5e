"""Connected components of a graph of any shape.

Alternates two steps that hook nodes onto smaller ones: every node's larger
neighbours move to the smallest node it knows, then its smaller neighbours do.
Chains halve in each round, so long ones need few rounds. It ends when a round
changes nothing, when each component is a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.workspace import ensure_checkpoint_dir


def _stars(edges: DataFrame) -> DataFrame:
    """Edges (a > b) with every node's neighbours hooked onto its smallest one."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = larger.groupBy("a").agg(F.min("b").alias("least"))
    return larger.join(own, "a").select(
        F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")
    ).select("e.*").where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges ``a``, ``b``.

    ``component`` is the smallest node of the component. Edges with a null are
    ignored; a node whose only edge is to itself is a component of its own.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("a", "b").dropna().checkpoint()
    alone = edges.where("a = b").select(F.col("a").alias("node"))
    stars = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        stars = stars.checkpoint()
        # Exact sums of hashes of the edges: equal only when the edges are.
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state, stars = now, _stars(stars)
    hooked = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("node")).union(alone).distinct().join(hooked, "node", "left_anti")
    return hooked.unionByName(roots.withColumn("component", F.col("node")))
