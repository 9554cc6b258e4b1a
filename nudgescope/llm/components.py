"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _join_least(edges: DataFrame) -> DataFrame:
    """Adds to each edge ``(u, v)`` the least of ``u`` and all its neighbours as ``least``."""
    least = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected with, for all nodes with an edge.

    ``edges`` has two columns of numbers; direction, repeats and loops do not
    matter.  Rounds of two kinds alternate until nothing changes: every node
    hands its larger neighbours to the least one it knows, then its smaller
    ones.  The graph stays as small as it was and becomes one star per
    component in about as many rounds as the logarithm of its size.
    """
    a, b = edges.columns
    graph = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct().checkpoint()
    state = None
    while True:
        both_ways = graph.union(graph.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _join_least(both_ways).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).where("u != v").distinct()
        stars = _join_least(large)
        graph = (stars.select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .union(stars.select("u", F.col("least").alias("v"))).where("u != v").distinct().checkpoint())
        reached = graph.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if reached == state:
            return graph.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                graph.select("v", "v").distinct())
        state = reached
