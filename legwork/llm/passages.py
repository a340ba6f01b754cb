"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWT).

A corpus-wide index is too large for one task, so the work is partitioned without losing matches:

1. Split texts into segments by anchor (`segments`). Identical windows share an anchor, so a
   segment with a unique anchor cannot match another segment and its bytes are not shuffled.
2. Shuffle and deduplicate the remaining segments, keeping the earliest position of each. Segments
   with skewed anchors are split again using longer anchors.
3. For each block of complete anchor groups, build a BWT per shard and merge them (`bwt`). The
   repeated intervals identify which windows are first occurrences.
4. Join each document with the bounds of its first-occurrence windows. All others are duplicates.

Hashes are used only for partitioning. Matching compares bytes, so the result is exact.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm import bwt, segments
from legwork.llm.arrays import (
    byte_offsets,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_binary,
)
from legwork.llm.corpus import deduplicate_by_id, sanitize_text, with_text
from legwork.llm.staging import Stage, staging, materialize
from legwork.llm.workers import Batches, map_batches, slice_batches, make_text_udf

# Maximum bytes of distinct segments that a single anchor may contribute to a block.
MAX_ANCHOR_BYTES = 2**15

# Sized so that each step's arrays fit in the CPU cache.
_SCAN_BYTES = 2**16
_BLOCK_BYTES = 2**16
_SHARD_BYTES = 2**15

# Longer texts are scanned in pieces that overlap so every window is fully contained in one piece.
_PIECE_BYTES = 2**17

# With these strides, a 100-byte window takes 12 merge passes.
_STRIDES = (1, 4, 20)

_SEGMENT_SCHEMA = "anchor long, content binary, doc_id long, start long"


def remove_repeated_bytes(documents: DataFrame, window: int = 100) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that has an earlier occurrence.

    Occurrences are ordered by document ID, then start offset. Matches are evaluated against the
    original input and may overlap, but never cross documents. Returns each `doc_id` with its UTF-8
    size `n_bytes`, the maximal removed `spans`, and the `kept` bytes.

    Null text is treated as empty, and text shorter than a window is unchanged. Among identical
    texts, the copy with the smallest ID is retained. Null and duplicate IDs are handled as in
    `deduplicate_by_id`. Other columns are ignored, and empty input returns no rows.
    """
    deduped = _with_repeats_removed(
        documents.select("doc_id", "text"), window, whole_characters=False
    )
    return deduped.select(
        "doc_id", F.length("content").cast("long").alias("n_bytes"), "cut.*"
    )


def deduplicate_passages(documents: DataFrame, window: int = 100) -> DataFrame:
    """Remove duplicate passages as in `remove_repeated_bytes`, preserving all input columns.

    Partially removed multi-byte characters are dropped entirely. Modified documents that end up
    empty or whitespace-only are also dropped.
    """
    is_unchanged = F.size("cut.spans") == 0
    kept_text = F.col("cut.kept").cast("string")
    deduped = _with_repeats_removed(documents, window, whole_characters=True)
    text = F.when(is_unchanged, F.array("row.text")).when(
        kept_text.rlike(r"\S"), F.array(kept_text)
    )
    # Use explode because predicate pushdown on a filter would evaluate the removal UDF twice.
    return with_text(
        deduped.select("row", F.explode(text).alias("text")), F.col("text")
    )


def _with_repeats_removed(
    documents: DataFrame, window: int, whole_characters: bool
) -> DataFrame:
    if not 1 <= window <= _SHARD_BYTES:
        raise ValueError(f"The window must have from 1 to {_SHARD_BYTES} bytes")
    unique_docs = deduplicate_by_id(documents).select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    )
    content = sanitize_text("row.text").cast("binary").alias("content")
    first_occurrences = _find_first_occurrence_windows(
        unique_docs.select("doc_id", content), window
    )
    remove_spans_udf = make_text_udf(
        documents.sparkSession,
        functools.partial(
            _remove_repeated_spans, window=window, whole_characters=whole_characters
        ),
        "struct<spans: array<struct<start: long, stop: long>>, kept: binary>",
    )
    joined = unique_docs.join(first_occurrences, "doc_id", "left").select("*", content)
    return joined.withColumn("cut", remove_spans_udf("content", "bounds"))


def _find_first_occurrence_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return the `bounds` of first-occurrence window runs for each document that has any."""
    # The widest anchors span the full window, so each has a single distinct segment.
    first_width, *larger_widths = sorted(
        {max(window * pct // 100, 1) for pct in (32, 64, 88, 100)}
    )
    with staging(texts.sparkSession, "passages") as stage:
        emit_anchors = functools.partial(
            _emit_anchors, window=window, width=first_width
        )
        anchors = map_batches(texts, emit_anchors, "anchor long, doc_id long, run long")
        anchor_counts = anchors.groupBy("anchor").agg(
            F.count("*"), F.min("doc_id"), F.min("run")
        )
        unique_anchors = anchor_counts.toDF("anchor", "uses", "doc_id", "run").where(
            "uses = 1"
        )
        unique_bounds = stage(
            _merge_run_bounds(unique_anchors.where("run IS NOT NULL"))
        )
        emit_shared = functools.partial(
            _emit_shared_segments, window=window, width=first_width
        )
        shared = map_batches(
            texts.join(unique_bounds, "doc_id", "left"), emit_shared, _SEGMENT_SCHEMA
        )
        blocks = (
            _split_skewed_anchors(
                stage(_deduplicate_segments(shared)), window, larger_widths, stage
            )
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        find_first = functools.partial(_find_first_occurrences, window=window)
        shared_bounds = _merge_run_bounds(
            map_batches(blocks, find_first, "doc_id long, run long")
        )
        bounds = F.sort_array(F.flatten(F.collect_list("bounds"))).alias("bounds")
        return materialize(
            unique_bounds.unionByName(shared_bounds).groupBy("doc_id").agg(bounds),
            "passages",
        )


def _pack_runs(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Bit-pack each run's start and length into one integer to halve its shuffle size."""
    return starts << 32 | (stops - starts)


def _merge_run_bounds(runs: DataFrame) -> DataFrame:
    """Merge each document's adjacent runs into a sorted array of alternating starts and stops."""
    starts = F.transform("runs", lambda run: F.shiftright(run, 32))
    stops = F.transform("runs", lambda run: F.shiftright(run, 32) + run % 2**32)
    merged_bounds = F.concat(
        F.array_except("starts", "stops"), F.array_except("stops", "starts")
    )
    return (
        # Each task has few runs per document, so map-side aggregation would not help.
        runs.select("doc_id", "run")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("run").alias("runs"))
        .select("doc_id", starts.alias("starts"), stops.alias("stops"))
        .select("doc_id", F.sort_array(merged_bounds).alias("bounds"))
    )


def _deduplicate_segments(df: DataFrame) -> DataFrame:
    """Keep the earliest copy of each segment, as later copies cannot contain a first occurrence."""
    earliest = F.min(F.struct("doc_id", "start")).alias("place")
    return (
        df.groupBy("anchor", "content")
        .agg(earliest)
        .select("anchor", "content", "place.*")
    )


def _split_skewed_anchors(
    df: DataFrame, window: int, widths: list[int], stage: Stage
) -> DataFrame:
    """Recursively resegment skewed anchor groups with longer anchors, preserving all windows."""
    if not widths:
        return df
    anchor_sizes = df.groupBy("anchor").agg(F.sum(F.length("content")).alias("bytes"))
    skewed = stage(
        anchor_sizes.where(F.col("bytes") > MAX_ANCHOR_BYTES).select("anchor")
    )
    if skewed.isEmpty():
        return df
    resegment = functools.partial(_resegment, window=window, width=widths[0])
    resegmented = map_batches(
        df.join(skewed, "anchor", "left_semi"), resegment, _SEGMENT_SCHEMA
    )
    rebalanced = _split_skewed_anchors(
        stage(_deduplicate_segments(resegmented)), window, widths[1:], stage
    )
    return df.join(skewed, "anchor", "left_anti").unionByName(rebalanced)


def _pieces(batches: Batches, window: int) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Yield small batches of whole texts, or pieces of a long text, with their byte offset."""
    for batch in slice_batches(batches, "content", _SCAN_BYTES):
        content, _ = from_binary(batch["content"])
        if len(content) <= _PIECE_BYTES:
            yield batch, 0
            continue
        for base_offset in range(0, len(content), _PIECE_BYTES):
            piece = content[base_offset : base_offset + _PIECE_BYTES + window - 1]
            column = to_binary(piece, lengths_to_offsets([len(piece)]))
            yield batch.drop_columns("content").append_column(
                "content", column
            ), base_offset


def _emit_anchors(batches: Batches, window: int, width: int) -> Batches:
    for batch, base_offset in _pieces(batches, window):
        segs = segments.split_segments(batch["content"], window, width)
        starts = base_offset + segs.starts
        # Periodic segments may contain duplicates even with a unique anchor, so their run is null.
        runs = pa.array(_pack_runs(starts, starts + segs.windows), mask=segs.periodic)
        yield pa.record_batch(
            {
                "anchor": segs.anchors,
                "doc_id": batch["doc_id"].take(segs.rows),
                "run": runs,
            }
        )


def _emit_shared_segments(batches: Batches, window: int, width: int) -> Batches:
    for batch, base_offset in _pieces(batches, window):
        segs = segments.split_segments(batch["content"], window, width)
        unique_bounds = batch["bounds"]
        bounds = (
            unique_bounds.value_parent_indices().to_numpy() << 32
            | unique_bounds.flatten().to_numpy()
        )
        bound_indices = bounds.searchsorted(
            segs.rows << 32 | base_offset + segs.starts, side="right"
        )
        yield _build_segment_batch(
            batch, segs.where(bound_indices % 2 == 0), window, base_offset
        )


def _resegment(batches: Batches, window: int, width: int) -> Batches:
    for batch in slice_batches(batches, "content", _SCAN_BYTES):
        segs = segments.split_segments(batch["content"], window, width)
        yield _build_segment_batch(
            batch, segs, window, origins=batch["start"].to_numpy()[segs.rows]
        )


def _build_segment_batch(
    batch: pa.RecordBatch,
    segs: segments.Segments,
    window: int,
    origins: np.ndarray | int,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "anchor": segs.anchors,
            "content": segs.contents(batch["content"], window),
            "doc_id": batch["doc_id"].take(segs.rows),
            "start": origins + segs.starts,
        }
    )


def _iter_anchor_blocks(batches: Batches) -> Batches:
    """Rebatch anchor-sorted rows into similarly sized blocks without splitting an anchor group."""
    pending = None
    for batch in slice_batches(batches, "content"):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        group_starts = np.flatnonzero(run_start_mask(rows["anchor"].to_numpy()))
        block_starts = group_starts[
            run_start_mask(byte_offsets(rows["content"])[group_starts] // _BLOCK_BYTES)
        ]
        for start, stop in itertools.pairwise(block_starts):
            yield rows[start:stop]
        pending = rows[block_starts[-1] :]
    if pending is not None:
        yield pending


def _find_first_occurrences(batches: Batches, window: int) -> Batches:
    for block in _iter_anchor_blocks(batches):
        # Sort so that window order within the block matches corpus order.
        block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        content, offsets = from_binary(block["content"])
        symbols = bwt.to_symbols(content, offsets)
        row_starts = offsets[:-1] + np.arange(len(block))
        shards = np.split(
            symbols, row_starts[run_start_mask(row_starts // _SHARD_BYTES)][1:]
        )
        merged, lcp = bwt.merge(
            [bwt.transform(shard) for shard in shards], window, _STRIDES
        )

        is_first = np.zeros(len(symbols), bool)
        is_first[concat_ranges(row_starts, np.diff(offsets) - window + 1)] = True
        is_first[bwt.find_repeat_starts(merged, lcp, window)] = False
        starts, stops = (
            np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
        )
        rows = row_starts.searchsorted(starts, side="right") - 1
        shift = (block["start"].to_numpy() - row_starts)[rows]
        runs = _pack_runs(starts + shift, stops + shift)
        yield pa.record_batch({"doc_id": block["doc_id"].take(rows), "run": runs})


def _remove_repeated_spans(
    texts: pa.Array, bounds: pa.Array, window: int, whole_characters: bool
) -> pa.Array:
    removed_spans, kept_texts = [], []
    for text, doc_bounds in zip(texts.to_pylist(), bounds.to_pylist()):
        repeat_bounds = [0, *(doc_bounds or ()), max(len(text) - window + 1, 0)]
        spans = []
        for start, stop in zip(repeat_bounds[::2], repeat_bounds[1::2]):
            if start < stop:
                span_start = (
                    spans.pop()[0] if spans and start <= spans[-1][1] else start
                )
                spans.append((span_start, stop + window - 1))
        kept_bounds = [0, *itertools.chain.from_iterable(spans), len(text)]
        pieces = [
            text[start:stop] for start, stop in zip(kept_bounds[::2], kept_bounds[1::2])
        ]
        if whole_characters and spans:
            pieces = [piece.decode(errors="ignore").encode() for piece in pieces]
        removed_spans.append(spans)
        kept_texts.append(b"".join(pieces))
    span_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
    columns = [
        pa.array(removed_spans, pa.list_(span_type)),
        pa.array(kept_texts, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])
