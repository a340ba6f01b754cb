"""Detect regional markets: airport communities with dense internal and sparse external traffic.

Modularity is maximized greedily: communities are merged in batches, then individual airports are
reassigned to their best community. Edges stay distributed throughout, and broadcast tables have at
most one row per valid airport code. All decisions are based on integer counts and hashes, so the
result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.operators.network import symmetrize_edges, build_flight_edges
from legwork.sources.files import checkpoint_to_parquet
from legwork.sources.storage import checkpoint_table


def detect_airport_communities(
    flown_legs: DataFrame, min_improvement: float = 0.01
) -> DataFrame:
    """Return each airport's weighted degree (`leg_ends`) and `community` (smallest member code).

    Reassignment repeats while an iteration improves modularity by at least `min_improvement`.
    """
    symmetric = symmetrize_edges(build_flight_edges(flown_legs), "legs")
    edges = checkpoint_table(
        symmetric.groupBy("origin", "dest").agg(F.sum("legs").alias("legs"))
    )
    members = edges.groupBy(F.col("origin").alias("airport_code")).agg(
        F.sum("legs").alias("leg_ends")
    )
    members = members.withColumn("group", F.col("airport_code"))
    total_degree = edges.agg(F.sum("legs")).first()[0]
    if total_degree:
        members = _merge_communities(members, edges, total_degree)
        members = _reassign_airports(members, edges, total_degree, min_improvement)
    community = F.min("airport_code").over(Window.partitionBy("group"))
    return members.select("airport_code", "leg_ends", community.alias("community"))


def _merge_communities(
    members: DataFrame, edges: DataFrame, total_degree: int
) -> DataFrame:
    """Merge communities until no merge improves modularity."""
    while not (
        proposals := checkpoint_to_parquet(_propose_merges(edges, total_degree))
    ).isEmpty():
        merges = checkpoint_table(_select_merges(proposals, total_degree))
        members = _relabel_communities(members, "group", merges)
        community_edges = _relabel_communities(
            _relabel_communities(edges, "origin", merges), "dest", merges
        )
        edges = checkpoint_table(
            community_edges.groupBy("origin", "dest").agg(F.sum("legs").alias("legs"))
        )
    return checkpoint_table(members)


def _propose_merges(edges: DataFrame, total_degree: int) -> DataFrame:
    """Propose merging each community into its highest-gain neighbor, if that neighbor is larger."""
    degrees = edges.groupBy("origin").agg(F.sum("legs"))
    pairs = (
        edges.where("origin != dest")
        .join(F.broadcast(degrees.toDF("origin", "size")), "origin")
        .join(F.broadcast(degrees.toDF("dest", "host_size")), "dest")
        .withColumn("gain", _modularity_gain("legs", "size", "host_size", total_degree))
        .where("gain > 0")
    )
    # The tiebreaker is symmetric, so the best pair overall always yields a proposal.
    tiebreaker = F.xxhash64(F.least("origin", "dest"), F.greatest("origin", "dest"))
    target = F.max_by(
        F.struct("dest", "legs", "size", "host_size"), F.struct("gain", tiebreaker)
    )
    return (
        pairs.groupBy("origin")
        .agg(target.alias("choice"))
        .select("origin", "choice.*")
        .where(
            F.array("size", F.xxhash64("origin"))
            < F.array("host_size", F.xxhash64("dest"))
        )
    )


def _select_merges(proposals: DataFrame, total_degree: int) -> DataFrame:
    """Select merges (`old` into `new`) that each improve modularity, even when applied together."""
    # A community that is both a merge source and a target is assigned one role by hash, so long
    # proposal chains shrink by a constant fraction per iteration.
    staying = proposals.where(F.xxhash64("dest", "host_size") < 0).selectExpr(
        "dest AS origin"
    )
    moving = proposals.where(F.xxhash64("origin", "size") >= 0).selectExpr(
        "origin AS dest"
    )

    # Evaluate each source as if all more tightly connected ones had already merged into the target.
    window = Window.partitionBy("dest").orderBy(
        F.desc(F.col("legs") / F.col("size")), "origin"
    )
    cumulative_degree = F.col("host_size") + F.sum("size").over(window) - F.col("size")
    return (
        proposals.join(F.broadcast(staying), "origin", "left_anti")
        .join(F.broadcast(moving), "dest", "left_anti")
        .withColumn("host_size", cumulative_degree)
        .where(_modularity_gain("legs", "size", "host_size", total_degree) > 0)
        .selectExpr("origin AS old", "dest AS new")
    )


def _reassign_airports(
    members: DataFrame, edges: DataFrame, total_degree: int, min_improvement: float
) -> DataFrame:
    """Reassign all airports simultaneously, keeping each iteration that improves modularity."""
    best_members = members
    best_modularity = float("-inf")
    while True:
        candidates = checkpoint_to_parquet(
            _find_best_communities(members, edges, total_degree)
        )
        modularity = round(candidates.agg(F.sum("modularity")).first()[0], 9)
        if modularity < best_modularity + min_improvement:
            return members if modularity > best_modularity else best_members
        best_members = members
        best_modularity = modularity
        members = candidates.select(
            "airport_code", "leg_ends", F.col("best_group").alias("group")
        )


def _find_best_communities(
    members: DataFrame, edges: DataFrame, total_degree: int
) -> DataFrame:
    """Return each airport's best community and its contribution to the current `modularity`."""
    degrees = members.select(
        "airport_code",
        "leg_ends",
        "group",
        F.sum("leg_ends").over(Window.partitionBy("group")),
    )
    candidates = (
        edges.join(
            F.broadcast(degrees.toDF("dest", "_", "option", "option_size")), "dest"
        )
        .groupBy("origin", "option", "option_size")
        .agg(F.sum("legs").alias("legs"))
        .join(
            F.broadcast(degrees.toDF("origin", "leg_ends", "group", "group_size")),
            "origin",
        )
    )
    is_current = F.col("option") == F.col("group")
    other_degree = F.col("option_size") - F.when(
        is_current, F.col("leg_ends")
    ).otherwise(0)
    gain = _modularity_gain("legs", "leg_ends", "others_size", total_degree)
    return (
        candidates.withColumn("others_size", other_degree)
        .groupBy(F.col("origin").alias("airport_code"), "leg_ends", "group_size")
        .agg(
            F.max(F.struct(gain, is_current, "option"))["option"].alias("best_group"),
            F.sum(F.when(is_current, F.col("legs")).otherwise(0)).alias("inside"),
        )
        .withColumn(
            "modularity",
            _modularity_gain("inside", "leg_ends", "group_size", total_degree)
            / total_degree,
        )
    )


def _modularity_gain(
    weight: str, degree: str, other_degree: str, total_degree: int
) -> Column:
    """Return the edge weight between two airport sets minus that expected from their degrees."""
    return F.expr(f"{weight} - double({degree}) * {other_degree} / {total_degree}")


def _relabel_communities(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each merged community label in `column` with its merge target."""
    joined = df.join(
        F.broadcast(merges.withColumnRenamed("old", column)), column, "left"
    )
    return joined.withColumn(column, F.coalesce("new", column)).drop("new")
