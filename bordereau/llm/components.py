"""Distributed connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and
the number of iterations is roughly logarithmic in the size of the largest component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bordereau.llm.corpus import add_group_aggregates
from bordereau.sources.scratch import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with its ``root``, the smallest node in its component.

    Root nodes do not get a row of their own.
    """
    edges = (
        edge_list.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to the node itself if none is smaller."""
    symmetric_edges = edges.selectExpr(
        "inline(array((low AS node, high AS other), (high AS node, low AS other)))"
    )
    edges_with_min = add_group_aggregates(
        symmetric_edges, ["node"], smallest=F.min("other")
    )
    return edges_with_min.where("other > node").selectExpr(
        "other AS high", "least(node, smallest) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    edges_with_min = add_group_aggregates(edges, ["high"], smallest=F.min("low"))
    return edges_with_min.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a smaller neighbour must have degree one."""
    endpoints = edges.selectExpr("posexplode(array(low, high)) AS (is_high, node)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(is_high) = 1 AND count(*) > 1 AS inner"))
        .where("inner")
        .isEmpty()
    )
