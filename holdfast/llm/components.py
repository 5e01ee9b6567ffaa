"""Connected components by alternating star contractions (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import materialize, with_group_aggregates


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list ``(a, b)`` to ``root``, its component's smallest node.

    Root nodes are omitted. Each pass is materialized in the shared staging folder, and high-degree
    nodes are salted across all tasks to avoid skew.
    """
    edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node")).toDF("node", "other")
    neighbours = with_group_aggregates(
        symmetric_edges, ["node"], "other", lowest=(F.min, "other")
    )
    new_edges = neighbours.filter("other > node").select(
        "other", F.least("node", "lowest")
    )
    return materialize(new_edges.toDF("node", "root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    neighbours = with_group_aggregates(edges, ["node"], "root", lowest=(F.min, "root"))
    source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return materialize(
        neighbours.select(source, "lowest").toDF("node", "root").distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every source node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.selectExpr("node", "true AS points").union(
        edges.selectExpr("root", "false")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.filter("points AND links > 1").count() == 0
