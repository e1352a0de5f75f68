"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroseries.session import materialise


def _lowest(edges: DataFrame) -> DataFrame:
    """Each ``u`` with its smallest ``v``, written so that a join with it can
    split the rows of a node that has very many neighbours."""
    return materialise(edges.groupBy("u").agg(F.min("v").alias("low")), "lowest")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node that it can reach.

    ``edges`` has columns ``u`` and ``v`` of one orderable type, in either
    direction; repeated edges and loops do no harm. Returns (node, component)
    for every node but the components' own smallest ones. Large-star and
    small-star steps alternate: each hangs a node's neighbours on its smallest
    neighbour, until every component is a star. The rounds grow with the
    logarithm of the longest path, and no step needs a component in one place.
    """
    edges = materialise(edges.where("u != v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_lowest(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct())
        large = materialise(large, "large-star")
        small = large.join(_lowest(large), "u")
        edges = materialise(
            small.select("u", F.col("low").alias("v"))
            .unionByName(small.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v")))
            .distinct(), "small-star")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
