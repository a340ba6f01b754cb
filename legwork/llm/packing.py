"""Pack documents into training sequences using best-fit decreasing bin packing.

Documents are hash-partitioned into shards, and each shard is tokenized and packed in one task.
Text is shuffled once and token IDs are never shuffled. Trailing unused capacity is less than one
sequence per shard.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_binary,
)
from legwork.llm.corpus import sanitize_text
from legwork.llm.tokens import Vocabulary
from legwork.llm.workers import Batches, map_batches, slice_batches

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)

# Shards with unusually long documents are packed in chunks of roughly this many tokens.
_CHUNK_TOKENS = 4 * 2**20
_SEQUENCES_PER_SHARD = 2**32


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    shard_documents: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document piece, with its token `ids` and position in a packed sequence.

    Only documents longer than `capacity` are split, into full-length pieces plus a remainder.
    `start` is the piece's token offset in the document, and `offset` is its offset in the sequence.
    Each sequence's rows are contiguous and ordered. Sequence IDs are unique but not consecutive.

    Null or empty text encodes to just the end-of-document token. Every row is packed, including
    duplicates and rows with a null `doc_id`. Pieces of equal length are placed in ID order. Other
    columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    id_counts = documents.groupBy("doc_id").count()
    row_count, max_rows_per_id = id_counts.agg(F.sum("count"), F.max("count")).first()
    hash_cols = [F.lit(seed), F.col("doc_id")]
    if (max_rows_per_id or 0) > shard_documents:
        hash_cols.append(F.spark_partition_id())
    shard = F.pmod(
        F.xxhash64(*hash_cols), F.lit(math.ceil((row_count or 1) / shard_documents))
    )
    sharded = (
        documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        .withColumn("shard", shard)
        .repartition("shard")
        .sortWithinPartitions("shard", "doc_id", "text")
    )
    pack = functools.partial(_pack_shards, vocabulary=vocabulary, capacity=capacity)
    return map_batches(sharded, pack, PIECE_SCHEMA)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's assigned window index and its offset within that window."""
    windows = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    open_windows = OpenWindows(capacity)
    window_ids = itertools.count()
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        window, remaining = open_windows.take_tightest(length) or (
            next(window_ids),
            capacity,
        )
        windows[piece], offsets[piece] = window, capacity - remaining
        if remaining > length:
            open_windows.put(window, remaining - length)
    return windows, offsets


class OpenWindows:
    """Partially filled windows, indexed by remaining capacity in a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = {}

    def put(self, window: int, remaining: int) -> None:
        """Add a window with the given remaining capacity."""
        self._by_room.setdefault(remaining, []).append(window)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window and return (window, remaining capacity), or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._leaves
        window = self._by_room[remaining].pop()
        if not self._by_room[remaining]:
            self._set_leaf(remaining, 0)
        return window, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        tree = self._most_room
        node = self._leaves + remaining
        tree[node] = value
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def _pack_shards(batches: Batches, vocabulary: Vocabulary, capacity: int) -> Batches:
    shards = itertools.groupby(
        _split_by_shard(batches), lambda batch: batch["shard"][0].as_py()
    )
    for shard, shard_batches in shards:
        next_sequence_id = shard * _SEQUENCES_PER_SHARD
        for chunk in _iter_token_chunks(shard_batches, vocabulary):
            pieces = _pack_chunk(
                *map(np.concatenate, zip(*chunk)), capacity, next_sequence_id
            )
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces


def _split_by_shard(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        shard_starts = np.flatnonzero(run_start_mask(batch["shard"].to_numpy()))
        for start, stop in itertools.pairwise([*shard_starts, len(batch)]):
            yield batch[start:stop]


def _iter_token_chunks(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[list[tuple]]:
    """Tokenize batches and yield lists of (doc IDs, token IDs, token counts) to pack together."""
    chunk, token_count = [], 0
    for batch in batches:
        token_ids, offsets = vocabulary.encode(batch["text"])
        chunk.append(
            (np.array(batch["doc_id"].to_pylist(), object), token_ids, np.diff(offsets))
        )
        token_count += len(token_ids)
        if token_count >= _CHUNK_TOKENS:
            yield chunk
            chunk, token_count = [], 0
    if chunk:
        yield chunk


def _pack_chunk(
    doc_ids: np.ndarray,
    token_ids: np.ndarray,
    doc_tokens: np.ndarray,
    capacity: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(doc_tokens)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    windows, offsets = best_fit_decreasing(lengths, capacity)
    pieces = {
        "doc_id": pa.array(doc_ids[doc_indices], pa.int64()),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "sequence_id": first_sequence_id + windows,
        "offset": offsets,
        "ids": to_binary(token_ids, lengths_to_offsets(lengths)),
    }
    return pa.record_batch(pieces).take(np.lexsort((offsets, windows)))
