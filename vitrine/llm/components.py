"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, greatest, least

from vitrine.llm.frames import lookup, checkpoint, checkpoint_with_metrics


def _orient_edges(edge_list: DataFrame) -> DataFrame:
    return (
        edge_list.filter("a != b")
        .withColumns({"node": greatest("a", "b"), "parent": least("a", "b")})
        .drop("a", "b")
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its ``component``, the smallest reachable node.

    The smallest node of each component is omitted from the output. In each iteration, a node redirects the edge to its
    minimum neighbor to that neighbor's own minimum, and reattaches its other edges to its minimum neighbor (Liu and
    Tarjan, 2019). Each component converges to a star in a roughly logarithmic number of iterations, even for a chain.
    The edge count never grows and neighbors are only aggregated with ``min``, so high-degree nodes are not a bottleneck.
    """
    edges = checkpoint(_orient_edges(edge_list.select("a", "b")))
    while True:
        min_neighbors = lookup(
            edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        updated_edges = (
            edges.join(min_neighbors, "node")
            .join(
                min_neighbors.selectExpr("node AS parent", "lowest AS beyond"),
                "parent",
                "left",
            )
            .selectExpr(
                "if(parent = lowest, node, lowest) AS a",
                "coalesce(beyond, parent) AS b",
                "parent != lowest OR beyond IS NOT NULL AS moved",
            )
        )
        edges, metrics = checkpoint_with_metrics(
            _orient_edges(updated_edges), moves=count_if("moved")
        )
        if not metrics["moves"]:
            return min_neighbors.withColumnRenamed("lowest", "component")
