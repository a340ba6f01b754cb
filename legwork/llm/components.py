"""Connected components of a document graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm.staging import Stage

EDGE_SCHEMA = "doc_id long, other long"


def find_connected_components(edges_df: DataFrame, stage: Stage) -> DataFrame:
    """Map each non-root `doc_id` to its `root`, the smallest ID in its connected component.

    In each iteration a document's parent is its smallest neighbour. Its edge to that parent is
    redirected to the grandparent, and any other edge to the parents of its two endpoints. The edge
    count never grows, and paths halve until they converge to stars. Only aggregations with map-side
    combine and joins that Spark can split are used, so a huge component never lands in one task.
    """
    endpoints = F.greatest("doc_id", "other").alias("doc_id"), F.least(
        "doc_id", "other"
    ).alias("other")
    edges_df = stage(edges_df.where("doc_id != other").select(*endpoints).distinct())
    has_changes = not edges_df.isEmpty()
    while has_changes:
        parents_df = stage(
            edges_df.groupBy("doc_id").agg(F.min("other").alias("parent"))
        )
        is_parent_edge = F.col("other") == F.col("parent")
        rewired_df = (
            edges_df.join(parents_df, "doc_id")
            .join(parents_df.toDF("other", "other_parent"), "other", "left")
            .select(
                F.when(is_parent_edge, F.col("doc_id"))
                .otherwise(F.col("parent"))
                .alias("doc_id"),
                F.coalesce("other_parent", "other").alias("other"),
                (~is_parent_edge | F.isnotnull("other_parent")).alias("moved"),
            )
        )
        grouped_by_edge = rewired_df.where("doc_id != other").groupBy(*endpoints)
        edges_df = stage(grouped_by_edge.agg(F.max("moved").alias("moved")))
        has_changes = not edges_df.where("moved").isEmpty()
    return edges_df.select("doc_id", F.col("other").alias("root"))
