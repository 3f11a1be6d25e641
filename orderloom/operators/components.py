"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with the
logarithm of a component's size rather than with its diameter, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup_join
from orderloom.runtime import materialize, create_step_folder


def _canonical_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicates, directing each edge from the larger ``node`` to its smaller ``neighbor``."""
    endpoints = edges.toDF("one", "other").filter("one != other")
    return endpoints.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS neighbor"
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbor", "node"))


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    min_neighbors = edges.groupBy("node").agg(
        F.least(F.min("neighbor"), "node").alias("smallest")
    )
    return lookup_join(edges, min_neighbors, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    return (
        _with_min_neighbor(_symmetrize_edges(edges))
        .filter("neighbor > node")
        .select("neighbor", "smallest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    return _with_min_neighbor(edges).selectExpr(
        "if(neighbor = smallest, node, neighbor)", "smallest"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbor has no other neighbor."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("bool_or(neighbor < node) AND count(*) > 1 AS is_inner"))
    )
    return nodes.filter("is_inner").isEmpty()


def with_components(
    nodes: DataFrame, node_col: str, input_edges: DataFrame, output_col: str
) -> DataFrame:
    """Label each node with the smallest node in its connected component. ``input_edges`` must have two columns."""
    folder = create_step_folder(nodes.sparkSession)
    edges = materialize(_canonical_edges(input_edges), folder)
    while not _is_star_forest(edges):
        previous_folder = folder
        folder = create_step_folder(nodes.sparkSession)
        large_star_edges = materialize(
            _canonical_edges(_large_star(edges)), previous_folder
        )
        edges = materialize(_canonical_edges(_small_star(large_star_edges)), folder)
        previous_folder.remove()
    return nodes.join(edges.toDF(node_col, output_col), node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )
