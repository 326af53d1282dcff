"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it is connected to.

    ``links`` has two columns of ids, one row per link.  Returns ``node`` and
    ``component``.  Rounds of the large-star and small-star steps hang each
    node on ever smaller neighbours until every component is a star around its
    smallest node; their number grows with the logarithm of the size of the
    largest component.  Each step is an aggregate and a join, and each round
    is written to the checkpoint folder.
    """
    a, b = links.columns
    edges = (links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
             .where("low < high").distinct().checkpoint())
    state = _state(edges)
    while state[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        previous, state = state, _state(edges)
        if state == previous:
            break
    hung = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return hung.union(edges.select("low", "low").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(20,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).union(
        edges.select(F.col("high").alias("node"), F.col("low").alias("other")))
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("least").alias("low"), F.col("other").alias("high")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low != least").select(F.col("least").alias("low"), F.col("low").alias("high"))
    return moved.union(least.select(F.col("least").alias("low"), "high")).distinct()
