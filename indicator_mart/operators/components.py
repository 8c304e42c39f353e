"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and in practice a chain of any length converges in a logarithmic number of steps. Most edges of a
large component quickly concentrate on its hub, so both steps use salted joins to handle the skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.operators.skew import salted_join
from indicator_mart.workspace import materialize


def lowest_connected(edges: DataFrame) -> DataFrame:
    """Reduce edges (node, low) with ``node > low`` to one row per node, with its component's minimum as ``low``.

    The minimum node of each component has no row of its own.
    """
    edges = materialize(edges.select("node", "low").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if it has one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "low")
    joined = salted_join(edges, min_neighbours, ["low"], spread_by=["node"], how="left")
    return joined.select("node", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("node")).otherwise(
        F.col("low")
    )
    joined = salted_join(edges, _min_neighbours(edges), ["node"], spread_by=["low"])
    return joined.select(source_node, "lowest").toDF("node", "low").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("low").alias("lowest")))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "node")).alias("points_down", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points_down") == 1) & (F.col("edges") > 1)).isEmpty()
