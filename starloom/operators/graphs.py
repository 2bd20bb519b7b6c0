"""Hierarchy traversal and connected components at any depth, in a logarithmic number of iterations.

Each iteration is materialized in the shared checkpoint folder, so query plans stay small and losing
an executor requires recomputing at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize, materialize_with_metrics


def find_ancestors(nodes: DataFrame, id_column: str, parent_column: str) -> DataFrame:
    """Return the transitive closure: each `node`, every `ancestor` (itself included) and the shortest `distance`.

    `nodes` must have one row per id. A null or unknown parent ends the path, and cycles are allowed.
    """
    edges = nodes.select(
        F.col(id_column).alias("node"), F.col(parent_column).alias("ancestor")
    )
    self_paths = edges.selectExpr("node", "node AS ancestor", "0 AS distance")
    valid_edges = lookup(edges, edges, "ancestor", "node", known="node").filter(
        "known IS NOT NULL"
    )
    paths = self_paths.union(
        valid_edges.selectExpr("node", "ancestor", "1 AS distance")
    )
    max_distance = 1
    while True:
        # Joining the longest paths to all paths doubles the distance covered.
        longest_paths = paths.filter(f"distance = {max_distance}").selectExpr(
            "node AS start", "ancestor AS node"
        )
        extended_paths = longest_paths.join(paths, "node").selectExpr(
            "start", "ancestor", f"distance + {max_distance}"
        )
        shortest_paths = (
            paths.union(extended_paths)
            .groupBy("node", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        paths, metrics = materialize_with_metrics(
            shortest_paths, depth=F.max("distance")
        )
        max_distance *= 2
        if (metrics["depth"] or 0) < max_distance:
            return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` has two id columns, in either order. This alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase
    the edge count. A node's neighbours are only aggregated to their minimum, never collected.
    """
    oriented_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    current_edges = materialize(oriented_edges.distinct())
    while not _is_forest_of_stars(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    return lookup(edges, _min_root_per_node(edges), "root", "node").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    with_min_root = lookup(edges, _min_root_per_node(edges), "node")
    return with_min_root.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("any(points) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
