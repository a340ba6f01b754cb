"""Near-duplicate document detection using the Jaccard similarity of word shingles.

1. Deduplicate documents with identical shingle sets, regardless of the number of copies.
2. Group likely pairs into candidate components with a Chosen Path forest over MinHash signatures.
3. Verify the edges within each candidate component against the full sets (`confirmation`).
4. Compute the connected components of the verified edges.

Full shingle sets are only stored for candidate documents, and the pairwise comparisons are never
materialized as rows. Per-node and per-group aggregates are staged before being joined back: Spark
needs plain scans on both sides to choose a broadcast from actual sizes or split a skewed partition.
"""

from __future__ import annotations

import itertools
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm import shingles
from legwork.llm.chosen_path import ChosenPathForest, find_candidate_edges
from legwork.llm.components import find_connected_components
from legwork.llm.confirmation import find_verified_edges
from legwork.llm.corpus import deduplicate_by_id, sanitize_text
from legwork.llm.staging import staging, materialize
from legwork.llm.workers import Batches, map_batches, slice_batches

_SKETCH_BATCH_BYTES = 2**20
_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, signature binary"


def find_near_duplicate_groups(
    documents: DataFrame,
    forest: ChosenPathForest = ChosenPathForest(),
    shingle_words: int = 5,
) -> DataFrame:
    """Return each `doc_id` with its `n_shingles`, `component_id` and `kept` flag.

    Documents are linked if the Jaccard similarity of their shingle sets, after ASCII lowercasing,
    is at least the forest's threshold. A component's id is its smallest `doc_id`, and that document
    is the one kept.

    Null texts and texts without words have no shingles and never match. Null and duplicate ids are
    handled as in `deduplicate_by_id`. Other columns are ignored, and empty input returns no rows.
    """
    return _build_groups(
        deduplicate_by_id(documents.select("doc_id", "text")), forest, shingle_words
    )


def remove_near_duplicates(
    documents: DataFrame,
    forest: ChosenPathForest = ChosenPathForest(),
    shingle_words: int = 5,
) -> DataFrame:
    """Return the documents that `find_near_duplicate_groups` keeps, with all their columns."""
    documents = deduplicate_by_id(documents)
    duplicates = _build_groups(documents, forest, shingle_words).where("NOT kept")
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _build_groups(
    documents: DataFrame, forest: ChosenPathForest, shingle_words: int
) -> DataFrame:
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    threshold = Fraction(forest.threshold).limit_denominator(10**6)
    with staging(documents.sparkSession, "near-duplicates") as stage:
        sketches = stage(_compute_sketches(texts, shingle_words))
        non_empty = sketches.where("n_shingles > 0")
        distinct = stage(
            non_empty.groupBy("digest", "signature").agg(
                F.min("doc_id").alias("doc_id")
            )
        )

        candidates = find_connected_components(
            find_candidate_edges(distinct.drop("digest"), forest, stage), stage
        )
        members = candidates.union(candidates.select("root", "root").distinct())
        shingle_sets = stage(
            _build_shingle_sets(texts.join(members, "doc_id"), shingle_words)
        )
        components = find_connected_components(
            find_verified_edges(shingle_sets, threshold, stage), stage
        )

        roots_by_digest = distinct.join(components, "doc_id", "left").select(
            "digest", F.coalesce("root", "doc_id").alias("root")
        )
        groups = sketches.join(roots_by_digest, "digest", "left").select(
            "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
        )
        return materialize(
            groups.withColumn("kept", F.expr("doc_id = component_id")), "groups"
        )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SKETCH_BATCH_BYTES):
            values, offsets = shingles.compute_shingle_sets(
                batch["text"], shingle_words
            )
            shingle_sets = (
                values[start:stop] for start, stop in itertools.pairwise(offsets)
            )
            signatures = shingles.compute_minhash_signatures(values, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                    "signature": [row.tobytes() for row in signatures],
                }
            )

    return map_batches(texts, sketch_batches, _SKETCH_SCHEMA)


def _build_shingle_sets(members: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            values, offsets = shingles.compute_shingle_sets(
                batch["text"], shingle_words
            )
            shingle_sets = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), values.view(np.int64)
            )
            yield batch.select(["doc_id", "root"]).append_column(
                "shingles", shingle_sets
            )

    return map_batches(
        members, shingle_batches, "doc_id long, root long, shingles array<long>"
    )
