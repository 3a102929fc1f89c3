"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.storage import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    ``edges`` has two columns of one ordered type, the ends of each edge; direction,
    repeats, loops and NULL ends don't matter. Returns ``node`` and ``component``.

    Each round points the larger neighbours of every node to its smallest neighbour,
    then the node itself and its smaller neighbours to that one. Long chains fold in
    logarithmically many rounds, and a node with many neighbours is reduced by a
    map-side minimum, never gathered. The loop ends when the edges stop changing.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    current = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull())
    loops = current.where(F.col("u") == F.col("v")).select("u", "v")
    current = cut_lineage(current.where(F.col("u") != F.col("v")).distinct())
    before = None
    while (now := _signature(current)) != before:
        before = now
        current = cut_lineage(_point_smaller(_point_larger(current)))
    ends = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component"))
    alone = loops.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return ends.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))


def _point_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _point_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Row count and order-free checksum: equal for equal edge sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
