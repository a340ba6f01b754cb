"""Split texts into segments so identical byte windows can be co-located in one task.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings. It depends only
on the window's content, so identical windows have the same anchor. Consecutive windows usually
share an anchor, and each such run forms a segment. Every window belongs to exactly one segment.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from legwork.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_binary,
)

# Maximum windows per segment. Periodic text never changes anchor, so long runs must be split.
MAX_WINDOWS = 128

_HASH_BASE = 0x9E3779B97F4A7C13


@dataclass(frozen=True)
class Segments:
    """Parallel arrays of each segment's source row, start offset, window count, and anchor.

    Only segments flagged as `periodic` can contain duplicate windows.
    """

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray

    def where(self, mask: np.ndarray) -> Segments:
        """Return the segments selected by `mask`."""
        return Segments(*(values[mask] for values in vars(self).values()))

    def contents(self, texts: pa.Array, window: int) -> pa.Array:
        """Return each segment's bytes, from its first window's start to its last window's end."""
        content, offsets = from_binary(texts)
        lengths = self.windows + window - 1
        byte_indices = concat_ranges(offsets[self.rows] + self.starts, lengths)
        return to_binary(content.take(byte_indices), lengths_to_offsets(lengths))


def split_segments(texts: pa.Array, window: int, anchor_bytes: int) -> Segments:
    """Split texts into segments, in order. Texts shorter than `window` produce no segments."""
    content, offsets = from_binary(texts)
    hashes = _rolling_hashes(content, anchor_bytes)
    hashes_per_window = window - anchor_bytes + 1
    anchors = _sliding_minimum(hashes, hashes_per_window)
    is_start = run_start_mask(anchors)
    is_start[offsets[offsets < len(is_start)]] = True
    run_starts = np.flatnonzero(is_start)
    rows = offsets.searchsorted(run_starts, side="right") - 1
    run_ends = np.minimum(
        np.append(run_starts, len(is_start))[1:], offsets[rows + 1] - window + 1
    )

    n_segments = -(np.minimum(run_starts - run_ends, 0) // MAX_WINDOWS)
    run_indices = np.repeat(np.arange(len(run_starts)), n_segments)
    starts = (
        run_starts[run_indices]
        + concat_ranges(np.zeros_like(n_segments), n_segments) * MAX_WINDOWS
    )
    n_windows = np.minimum(run_ends[run_indices] - starts, MAX_WINDOWS)

    # Between two identical windows, another copy of the anchor must enter at the right edge.
    anchor_entries = np.flatnonzero(hashes[hashes_per_window - 1 :] == anchors)
    periodic = anchor_entries.searchsorted(
        starts + n_windows
    ) > anchor_entries.searchsorted(starts + 1)

    rows = rows[run_indices]
    keys = anchors[starts].view(np.int64)
    return Segments(rows, starts - offsets[rows], n_windows, keys, periodic)


def _rolling_hashes(content: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes by repeatedly doubling the hashed width."""
    hashes = (content.astype(np.uint64) + 1) * np.uint64(_HASH_BASE)
    width = 1
    while width < length:
        step = min(width, length - width)
        shifted = hashes[step:]
        hashes = hashes[:-step] * np.uint64(pow(_HASH_BASE, width, 2**64))
        hashes += shifted
        width += step
    return hashes


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values
