"""Connected components of a graph held as a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import materialize


def _link_larger_neighbours(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to its smallest neighbour, or to itself if none is smaller."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "neighbour")
    least = both.groupBy("node").agg(F.min("neighbour").alias("least"))
    return (
        both.where("neighbour > node").join(least, "node")
        .select(F.col("neighbour").alias("high"), F.least("node", "least").alias("low"))
    )


def _link_smaller_neighbours(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    others = edges.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return others.union(least.toDF("high", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``edges``; component is its smallest reachable node.

    ``edges`` has two comparable columns; direction, repeats and self-links do
    not matter, and edges with a null end are ignored. Large-star and small-star
    steps alternate until every node hangs directly on its component's smallest
    node, which takes a number of steps logarithmic in the longest chain. Each
    step's edges are written to the shared checkpoint folder, so lost executors
    cost one step at most; the driver only compares a count and a checksum.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges, before = materialize(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        edges = materialize(_link_smaller_neighbours(_link_larger_neighbours(edges).distinct()).distinct(), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct()
    )
