"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from faretide.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return `doc_id` and `component_id`, the smallest id in its component, for non-root nodes.

    `pairs` is an edge list with two id columns. Each step is a per-node min aggregation and a join,
    so no task collects a node's neighbours. The number of steps is logarithmic in the graph size.
    """
    endpoints = [
        greatest(*pairs.columns).alias("node"),
        least(*pairs.columns).alias("neighbour"),
    ]
    edges = materialize(
        pairs.select(*endpoints).filter(col("node") != col("neighbour")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("doc_id", "component_id")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add `lowest`, the minimum id among each edge's node and that node's neighbours."""
    min_ids = edges.groupBy("node").agg(
        least(F.min("neighbour"), "node").alias("lowest")
    )
    # Spark's skew join optimization applies only if neither side comes directly from an aggregate.
    return edges.join(materialize(min_ids), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("neighbour") > col("node")
    )
    return larger_neighbours.select("neighbour", "lowest").toDF("node", "neighbour")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id in its neighbourhood."""
    neighbour = col("neighbour")
    source_node = when(neighbour == col("lowest"), col("node")).otherwise(neighbour)
    return (
        _with_min_neighbour(edges)
        .select(source_node, "lowest")
        .toDF("node", "neighbour")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    is_inner = (F.min("neighbour") < col("node")) & (count("*") > 1)
    return (
        not _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_inner.alias("inner"))
        .filter("inner")
        .count()
    )
