"""Connected components of a graph given as an edge table.

Alternating star contraction: every node hands its least neighbour to its
larger neighbours, then to its smaller ones. Each step replaces edges by
edges to smaller nodes of the same component, until every component is a
star around its least node. A chain of n nodes shrinks by a constant factor
per round, so the number of rounds grows with log(n), and the loop ends as
soon as only stars are left.

Least neighbours are grouped minima (combined map-side) joined back by
equality, so a node with very many neighbours is never collected into one
group. Each round is written to the shared folder and the one before it is
deleted; only whether stars are all that is left reaches Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.sources.scratch import Scratch


def _to_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its least neighbour."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("v"))
    rest = (
        edges.join(least.withColumnRenamed("v", "m"), "u")
        .where("v > m")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
    )
    return least.select("u", "v").union(rest).distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour or only larger ones."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("v", F.lit(0), F.lit(1))
    )
    roles = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.where("up + down > 1 AND up > 0").isEmpty()


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``(node, component)`` for every node that an edge connects to another
    one; ``component`` is the least node id in reach. Edges with a null end
    and self-loops are ignored."""
    scratch = Scratch(edges.sparkSession, "components")
    current = scratch.save(
        edges.where(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
        .distinct()
    )
    while not _only_stars(current):
        current = scratch.save(_to_smaller(_to_larger(current)))
        scratch.drop_before_last()
    centres = current.select(F.col("v").alias("node")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        centres.select("node", F.col("node").alias("component"))
    )


def bipartite_components(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """One row per left node: ``component`` = least left id connected to it
    through shared right nodes, ``component_size`` = left nodes in it."""
    nodes = pairs.where(F.col(left).isNotNull()).select(F.col(left).alias("node")).distinct()
    links = pairs.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(
        F.col(left).alias("l"), F.col(right).alias("r")
    )
    hubs = links.groupBy("r").agg(F.min("l").alias("hub"))
    found = connected_components(links.join(hubs, "r"), "l", "hub")
    labels = nodes.join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias(left), "component", "component_size"
    )
