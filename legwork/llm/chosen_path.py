"""Candidate edges from a forest of Chosen Path trees (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples a few MinHash signature positions and routes its documents to the child
keyed by their tokens at those positions. Similar sets tend to share a child, while dissimilar
ones are separated. A node stops splitting when it is small, in which case its documents are
compared pairwise, or when its documents are so similar that splitting would only replicate them.
"""

from __future__ import annotations

import functools
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm.arrays import from_binary, lengths_to_offsets
from legwork.llm.components import EDGE_SCHEMA
from legwork.llm.shingles import TOKEN_TYPE, SIGNATURE_LENGTH, find_component_roots
from legwork.llm.staging import Stage
from legwork.llm.workers import Batches, map_batches

# A pair at the threshold collides in each of a node's branches with probability at least 0.5. With
# three branches, the probability that it shares a node does not vanish as the depth grows.
_BRANCHES = 3
_ASSUMED_DEPTH = 32
_MAX_TREES = 200

# The number of documents sampled from a large node to estimate its overall similarity.
_PROBE_PAIRS = 8


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized to find a pair at the similarity `threshold` with probability `recall`.

    That bound applies to pairs deep in a tree. The false negative rate is much lower for more
    similar pairs, and in the common case where a pair's first node is already small.
    """

    threshold: float = 0.8
    recall: float = 0.99
    leaf_size: int = 256
    seed: int = 0

    def __post_init__(self):
        if not 0.5 <= self.threshold <= 1:
            raise ValueError("The threshold must lie between 0.5 and 1")

    @property
    def tokens_per_branch(self) -> int:
        """The most tokens, up to 16, on which a pair at the threshold collides with probability >= 0.5."""
        return max(count for count in range(1, 17) if self.threshold**count >= 0.5)

    @property
    def least_agreement(self) -> int:
        """The minimum matching token count: 4.5 standard deviations below the mean at the threshold."""
        expected_matches = SIGNATURE_LENGTH * self.threshold
        return math.floor(
            expected_matches - 4.5 * math.sqrt(expected_matches * (1 - self.threshold))
        )

    @property
    def trees(self) -> int:
        """The number of independent trees needed to reach the target recall."""
        match_counts = np.arange(self.least_agreement, SIGNATURE_LENGTH + 1)
        similarity = self.threshold
        binomial_coeffs = np.array(
            [math.comb(SIGNATURE_LENGTH, count) for count in match_counts], float
        )
        match_pmf = (
            binomial_coeffs
            * similarity**match_counts
            * (1 - similarity) ** (SIGNATURE_LENGTH - match_counts)
        )
        collision_prob = (match_counts / SIGNATURE_LENGTH) ** self.tokens_per_branch
        survival_prob = 1.0
        for _ in range(_ASSUMED_DEPTH):
            survival_prob = 1 - (1 - collision_prob * survival_prob) ** _BRANCHES
        for num_trees in range(1, _MAX_TREES + 1):
            if match_pmf @ (1 - (1 - survival_prob) ** num_trees) >= self.recall:
                return num_trees
        raise ValueError(f"{_MAX_TREES} trees do not reach a recall of {self.recall}")


def find_candidate_edges(
    signatures_df: DataFrame, forest: ChosenPathForest, stage: Stage
) -> DataFrame:
    """Return edges that connect the candidate pairs among rows of `doc_id` and `signature`.

    A node emits at most one edge per document, never all its pairs. All trees are built together,
    one level per iteration.
    """
    roots = F.array(
        *(F.xxhash64(F.lit(forest.seed), F.lit(tree)) for tree in range(forest.trees))
    )
    members_df = signatures_df.select(
        "doc_id", "signature", F.explode(roots).alias("node")
    )
    leaf_dfs, edge_dfs = [], []
    while True:
        children_df = _split_nodes(members_df, forest)
        node_sizes_df = (
            children_df.groupBy("node")
            .agg(F.count("*").alias("size"))
            .where("size > 1")
        )
        assigned_df = stage(
            children_df.join(stage(node_sizes_df), "node").join(signatures_df, "doc_id")
        )
        leaf_dfs.append(assigned_df.where(F.col("size") <= forest.leaf_size))

        large_nodes_df = assigned_df.where(F.col("size") > forest.leaf_size)
        if large_nodes_df.isEmpty():
            break
        probed_nodes_df = stage(_probe_large_nodes(large_nodes_df, forest))
        edge_dfs.append(
            large_nodes_df.join(probed_nodes_df.where("alike"), "node").select(
                "doc_id", "other"
            )
        )
        if probed_nodes_df.where("NOT alike").isEmpty():
            break
        members_df = large_nodes_df.join(
            probed_nodes_df.where("NOT alike"), "node", "left_semi"
        )
    leaf_edges_df = _compare_within_leaves(
        functools.reduce(DataFrame.unionByName, leaf_dfs), forest
    )
    return functools.reduce(DataFrame.unionByName, edge_dfs, leaf_edges_df)


def _signature_token(signature: Column, position: Column) -> Column:
    width = TOKEN_TYPE.itemsize
    return F.substring(signature, position.cast("int") * width + 1, F.lit(width))


def _split_nodes(members_df: DataFrame, forest: ChosenPathForest) -> DataFrame:
    branches = F.array(
        *(F.xxhash64("node", F.lit(branch)) for branch in range(_BRANCHES))
    )
    sampled_tokens = (
        _signature_token(
            F.col("signature"),
            F.pmod(F.xxhash64("branch", F.lit(i)), F.lit(SIGNATURE_LENGTH)),
        )
        for i in range(forest.tokens_per_branch)
    )
    branches_df = members_df.select(
        "doc_id", "signature", F.explode(branches).alias("branch")
    )
    return branches_df.select(
        "doc_id", F.xxhash64("branch", *sampled_tokens).alias("node")
    )


def _probe_large_nodes(
    large_nodes_df: DataFrame, forest: ChosenPathForest
) -> DataFrame:
    """Return each large node's minimum `doc_id`, and whether its sampled pairs are similar (`alike`)."""

    def count_matches(left: Column, right: Column) -> Column:
        positions = F.sequence(F.lit(0), F.lit(SIGNATURE_LENGTH - 1))
        return F.size(
            F.filter(
                positions,
                lambda pos: _signature_token(left, pos) == _signature_token(right, pos),
            )
        )

    samples = (
        F.min_by("signature", F.xxhash64("node", "doc_id", F.lit(i)))
        for i in range(_PROBE_PAIRS)
    )
    match_counts = F.zip_with(
        F.slice("probes", 1, _PROBE_PAIRS - 1),
        F.slice("probes", 2, _PROBE_PAIRS),
        count_matches,
    )
    mean_matches = F.aggregate(match_counts, F.lit(0), lambda acc, x: acc + x) / (
        _PROBE_PAIRS - 1
    )
    return (
        large_nodes_df.groupBy("node")
        .agg(F.min("doc_id").alias("other"), F.array(*samples).alias("probes"))
        .select(
            "node", "other", (mean_matches >= forest.least_agreement).alias("alike")
        )
    )


def _compare_within_leaves(leaves_df: DataFrame, forest: ChosenPathForest) -> DataFrame:
    def compare_signatures(batches: Batches) -> Batches:
        for batch in batches:
            doc_ids, signatures = batch["members"].flatten().flatten()
            tokens = from_binary(signatures, TOKEN_TYPE)[0].reshape(
                -1, SIGNATURE_LENGTH
            )
            root_indices = np.empty(len(tokens), np.int64)
            for start, stop in itertools.pairwise(
                lengths_to_offsets(batch["members"].value_lengths())
            ):
                match_counts = (tokens[start:stop, None] == tokens[start:stop]).sum(
                    axis=2, dtype=np.uint8
                )
                root_indices[start:stop] = start + find_component_roots(
                    match_counts >= min_matches
                )
            edges = pa.record_batch(
                {"doc_id": doc_ids, "other": doc_ids.take(root_indices)}
            )
            yield edges.filter(root_indices != np.arange(len(root_indices)))

    min_matches = forest.least_agreement
    members = F.sort_array(F.collect_list(F.struct("doc_id", "signature"))).alias(
        "members"
    )
    # A leaf's documents are spread across partitions, so map-side aggregation gains nothing.
    grouped_by_node = (
        leaves_df.select("node", "doc_id", "signature")
        .repartition("node")
        .groupBy("node")
    )
    return map_batches(grouped_by_node.agg(members), compare_signatures, EDGE_SCHEMA)
