"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgemill.sources.scratch import stage


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `id` to its `component` root (the component's smallest ID), omitting the roots.

    `pairs` is an edge list with two ID columns. In each iteration, a node takes its smallest
    lower-ID neighbour as its parent. The edge to the parent is redirected to the grandparent, and
    every other edge to the parents of its endpoints (Liu and Tarjan, 2019). The edge count never
    grows, chains halve in length per iteration, and the edges of high-degree nodes are only ever
    reduced by partial aggregation or joined with skew splitting.
    """
    edges = _distinct_edges(pairs.toDF("a", "b"))
    while not _is_forest_of_stars(edges):
        parents = stage(edges.groupBy("id").agg(F.min("component")), "parents")
        edges_with_parents = edges.join(parents.toDF("id", "parent"), "id").join(
            parents.toDF("component", "other_parent"), "component", "left"
        )
        is_parent_edge = F.col("component") == F.col("parent")
        src = F.when(is_parent_edge, F.col("id")).otherwise(F.col("parent"))
        dst = F.coalesce("other_parent", "component")
        edges = _distinct_edges(
            edges_with_parents.select(src.alias("a"), dst.alias("b"))
        )
    return edges


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component")
    return stage(edges.filter("a <> b").select(*endpoints).distinct(), "edges")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a lower-ID neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("id", "component")).alias("side", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.min("side").alias("side")
    )
    return nodes.filter("side = 0 AND degree > 1").count() == 0
