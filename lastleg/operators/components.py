"""Find connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
the number of iterations is polylogarithmic, and no node's full adjacency list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.operators.joins import lookup_join
from lastleg.sources.scratch import materialize, temporary_workspace


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges ``(a, b)``, map each ``node`` to ``root``, the smallest node in its component.

    Root nodes are omitted from the result.
    """
    oriented_edges = edges.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    with temporary_workspace(edges.sparkSession, "components") as workspace:
        current_edges = materialize(oriented_edges.distinct(), workspace)
        while not _is_star_forest(current_edges):
            current_edges = materialize(_large_star(current_edges), workspace)
            current_edges = materialize(_small_star(current_edges), workspace)
        return materialize(current_edges.toDF("node", "root"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, "low", "left", spread_by="high")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Replace each node's edges to smaller neighbours by connecting it and them to its minimum neighbour."""
    joined = lookup_join(edges, _find_min_neighbours(edges), "high", spread_by="low")
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("links_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("links_down").alias("links_down"), F.count("*").alias("degree")
    )
    return degrees.where("links_down = 1 AND degree > 1").isEmpty()
