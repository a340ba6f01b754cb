"""Word shingle sets, MinHash signatures, and pairwise distances for small groups of sets."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

from legwork.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
    splitmix64_finalize,
)
from legwork.llm.splitting import split_words

# Number of two-byte MinHash values per signature.
SIGNATURE_LENGTH = 128
TOKEN_TYPE = np.dtype("<u2")

_MULTIPLIERS = (
    splitmix64_finalize(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(
        np.uint32
    )
    | 1
)
_COLUMN_BATCH_SIZE = 2048


def compute_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted 64-bit hashes of each text's distinct `size`-word shingles, and row offsets.

    A text with fewer than `size` words produces one shingle, or none if it has no words.
    """
    words = split_words(texts)
    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.insert(
        words.hashes().take(words.ids), np.repeat(words.offsets[1:], size - 1), 0
    )
    n_windows = max(len(padded) - size + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for i, multiplier in enumerate(
        splitmix64_finalize(np.arange(1, size + 1, dtype=np.uint64)) | 1
    ):
        hashes += padded[i : i + n_windows] * multiplier

    word_counts = np.diff(words.offsets)
    starts = words.offsets[:-1] + np.arange(len(texts)) * (size - 1)
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    sorted_hashes = [
        np.sort(hashes[start : start + n]) for start, n in zip(starts, shingle_counts)
    ]
    sets = [values[run_start_mask(values)] for values in sorted_hashes]
    return np.concatenate(sets), lengths_to_offsets([len(values) for values in sets])


def compute_minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one signature per set. The fraction of equal values estimates Jaccard similarity."""
    non_empty = np.diff(offsets) > 0
    values = (shingles >> 32).astype(np.uint32) | 1
    starts = offsets[:-1][non_empty]
    min_hashes = np.zeros((len(non_empty), SIGNATURE_LENGTH), np.uint32)
    permuted = np.empty_like(values)
    for i, multiplier in enumerate(_MULTIPLIERS):
        np.multiply(values, multiplier, out=permuted)
        min_hashes[non_empty, i] = np.minimum.reduceat(permuted, starts)
    return (min_hashes >> 1).astype(TOKEN_TYPE)


def compute_pairwise_distances(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the size of the symmetric difference for each pair of shingle sets."""
    order = np.argsort(shingles)
    is_start = run_start_mask(shingles[order])
    is_shared = ~(is_start & np.append(is_start[1:], True))
    rows = offsets_to_row_indices(offsets)[order[is_shared]]
    columns = np.cumsum(is_start[is_shared]) - 1

    sizes = np.diff(offsets)
    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int64)
    batch_starts = np.flatnonzero(run_start_mask(columns // _COLUMN_BATCH_SIZE))
    for start, stop in itertools.pairwise([*batch_starts, len(columns)]):
        batch_columns = columns[start:stop] % _COLUMN_BATCH_SIZE
        incidence = np.zeros((len(sizes), batch_columns[-1] + 1), np.float32)
        incidence[rows[start:stop], batch_columns] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, sizes)
    return sizes[:, None] + sizes - 2 * intersection_sizes


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component.

    The adjacency matrix must be symmetric with an all-true diagonal.
    """
    roots = adjacency.argmax(axis=1)
    while roots.any():
        next_roots = roots[np.where(adjacency, roots, len(roots)).min(axis=1)]
        if np.array_equal(next_roots, roots):
            break
        roots = next_roots
    return roots
