"""Find connected components of rows that share keys.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Every step is an
aggregation or a join, and the edge count never grows, so no task has to hold a whole component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townwire.operators.joins import skew_join
from townwire.session import checkpoint, stage


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Map each ``node`` in ``(node, key)`` rows to the minimum node in its component (``lowest``).

    Nodes that are their component's minimum, including isolated nodes, are omitted.
    """
    shared_keys = (
        memberships.groupBy("key")
        .agg(F.expr("min(node) AS low"), F.expr("max(node) AS high"))
        .filter("low < high")
        .drop("high")
    )
    # Linking each node to its key's minimum node gives the same components as linking all pairs.
    edges = skew_join(memberships, shared_keys, "key").filter("node > low")
    edges = checkpoint(edges.selectExpr("node AS high", "low").distinct())
    while not _is_star_shaped(edges):
        edges = stage(_large_star(checkpoint(_small_star(edges))))
    return edges.selectExpr("high AS node", "low AS lowest")


def _lowest_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.expr("min(low) AS lowest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the lowest of them."""
    joined = skew_join(edges, _lowest_neighbours(edges, "high"), "high")
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to its lowest neighbour."""
    joined = skew_join(edges, _lowest_neighbours(edges, "low"), "low", "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _is_star_shaped(edges: DataFrame) -> bool:
    """Check for convergence: every node with a lower neighbour has no other neighbours."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(points_down) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()
