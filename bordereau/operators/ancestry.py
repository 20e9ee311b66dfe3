"""Root resolution for parent-child hierarchies."""

from pyspark.sql import DataFrame

from bordereau.operators.joins import union_by_name
from bordereau.operators.skew import find_hot_keys, salted_join
from bordereau.sources.scratch import materialize_sized


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its root's row as ``root``, and its ``depth``.

    ``edges`` has one row per ``node``, with its ``parent``. A node whose parent is not in ``edges`` is a root. Nodes
    that lead into a cycle get nulls.

    Uses pointer jumping: each node tracks its highest known ancestor (``top``), and each iteration advances it to the
    ``top`` of that ancestor's parent, so a chain of length n takes about log2(n) iterations. If an iteration resolves
    no nodes, only cycles remain.
    """
    # A checkpoint would propagate Spark's size estimate, which squares with every iteration until planning stalls.
    nodes = materialize_sized(
        edges.selectExpr(
            "node", "struct(*) AS top", "0L AS depth", "parent IS NULL AS resolved"
        )
    )
    resolved_dfs, previous_count = [], None
    while (pending_count := nodes.where("NOT resolved").count()) not in (
        0,
        previous_count,
    ):
        parents = union_by_name(nodes, *resolved_dfs).selectExpr(
            "node AS parent", "struct(top, depth, resolved) AS above"
        )
        pending = nodes.where("NOT resolved").selectExpr("*", "top.parent")
        joined = salted_join(
            pending,
            parents,
            ["parent"],
            "left",
            hot=find_hot_keys(pending, ["parent"], pending_count),
        )
        resolved_dfs.append(nodes.where("resolved"))
        previous_count = pending_count
        nodes = materialize_sized(
            joined.selectExpr(
                "node",
                "coalesce(above.top, top) AS top",
                "depth + coalesce(above.depth + 1, 0) AS depth",
                "coalesce(above.resolved, true) AS resolved",
            )
        )
    return union_by_name(nodes, *resolved_dfs).selectExpr(
        "node",
        "if(resolved, top, NULL) AS root",
        "int(if(resolved, depth, NULL)) AS depth",
    )
