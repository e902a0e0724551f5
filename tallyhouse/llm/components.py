"""Compute connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is an
aggregation and a join, so a node's neighbours never need to be collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import with_join_hint, coalesce_for_row_count
from tallyhouse.operators.snapshots import Snapshot, next_snapshot, snapshot


def connected_components(input_edges: DataFrame) -> Snapshot:
    """Map each ``node`` to its ``root``, the smallest node id in its connected component.

    ``input_edges`` has two columns of node ids. Roots have no output row of their own. Edge
    direction, duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = input_edges.toDF("a", "b").filter("a != b")
    edges = snapshot(
        valid_edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    while True:
        inner_nodes = _find_inner_nodes(edges)
        if not inner_nodes.row_count:
            return edges
        next_edges = _small_star(_large_star(edges, inner_nodes), edges.row_count)
        edges = next_snapshot(
            edges, coalesce_for_row_count(next_edges, edges.row_count)
        )


def _find_inner_nodes(edges: Snapshot) -> Snapshot:
    """Find nodes that are neither a star's centre nor a leaf, with their minimum neighbour."""
    symmetric_edges = coalesce_for_row_count(edges.rows, edges.row_count).selectExpr(
        "stack(2, node, root, root, node) AS (root, neighbour)"
    )
    nodes = symmetric_edges.groupBy("root").agg(
        F.min("neighbour").alias("lowest"), F.count("*").alias("degree")
    )
    inner_nodes = nodes.filter("lowest < root AND degree > 1").drop("degree")
    return snapshot(coalesce_for_row_count(inner_nodes, edges.row_count))


def _large_star(edges: Snapshot, inner_nodes: Snapshot) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = coalesce_for_row_count(edges.rows, edges.row_count).join(
        with_join_hint(inner_nodes), "root", "left"
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    nodes = edges.groupBy("node").agg(
        F.min("root").alias("lowest"), F.max("root").alias("highest")
    )
    multi_root_nodes = snapshot(
        coalesce_for_row_count(
            nodes.filter("lowest < highest").drop("highest"), edge_count
        )
    )
    return (
        edges.join(with_join_hint(multi_root_nodes), "node", "left")
        .selectExpr(
            "if(root > lowest, root, node) AS node", "coalesce(lowest, root) AS root"
        )
        .distinct()
    )
