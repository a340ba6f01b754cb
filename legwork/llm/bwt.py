"""Burrows-Wheeler transforms (BWT) of string collections, merged by interleave refinement.

The merge follows Holt and McMillan (2014). It computes longest common prefix (LCP) lengths as a
by-product and skips resolved rows, as described by Egidi and Manzini (2017). Later passes may
process several symbols at once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from legwork.llm.arrays import lengths_to_offsets, run_start_mask

# The terminator appended to each string. A byte's symbol is its value plus one.
END = 0
_SYMBOL_BITS = 9
_POSITION_BITS = 18
MAX_SHARD_SYMBOLS = 2**_POSITION_BITS


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """One row per suffix, in sorted order, with its start position and preceding symbol."""

    suffixes: np.ndarray
    symbols: np.ndarray


@dataclass(frozen=True)
class _LfStep:
    """An LF mapping from each row to a longer suffix's row, with a sort key for the added symbols.

    The key is `END` if the step would move past the start of the string.
    """

    longer: np.ndarray
    keys: np.ndarray

    def repeated(self, times: int, prefix_ranks: np.ndarray) -> _LfStep:
        """Compose this step `times` times, given each row's prefix rank at the combined length."""
        lf_mapping = self.longer
        is_valid = self.keys != END
        for _ in range(times - 1):
            is_valid &= self.keys[lf_mapping] != END
            lf_mapping = self.longer[lf_mapping]
        return _LfStep(lf_mapping, prefix_ranks[lf_mapping] * is_valid)


def to_symbols(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode non-empty byte strings as one symbol array, terminating each with `END`."""
    return np.insert(content.astype(np.uint16) + 1, offsets[1:], END)


def transform(text: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard, sorting its suffixes by prefix doubling."""
    size, prefix_length = len(text), 5
    if size > MAX_SHARD_SYMBOLS:
        raise ValueError(f"A shard holds at most {MAX_SHARD_SYMBOLS} symbols")
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= _SYMBOL_BITS
        keys[: max(size - offset, 0)] |= text[offset:]

    suffixes = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    tied_suffixes = rows = np.arange(size)
    while len(tied_suffixes):
        sorted_keys = np.sort(keys << _POSITION_BITS | tied_suffixes)
        tied_suffixes = sorted_keys & (MAX_SHARD_SYMBOLS - 1)
        is_run_start = run_start_mask(sorted_keys >> _POSITION_BITS)
        suffixes[rows] = tied_suffixes
        rank[tied_suffixes] = np.maximum.accumulate(rows * is_run_start) + 1
        unresolved = np.flatnonzero(_in_non_singleton_run(is_run_start))
        tied_suffixes = tied_suffixes.take(unresolved)
        rows = rows.take(unresolved)
        keys = rank.take(tied_suffixes) << (_POSITION_BITS + 1) | rank.take(
            tied_suffixes + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return BurrowsWheelerTransform(suffixes, text.take(suffixes - 1))


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int, strides: Sequence[int] = (1,)
) -> tuple[BurrowsWheelerTransform, np.ndarray]:
    """Return the BWT of the concatenated shards, and each row's LCP with the previous row.

    Suffixes are ordered by their first `depth` symbols, without pairwise comparisons. The
    interleave maps each merged row to a shard row. If it is correct for prefixes of length h, a
    stable sort of its rows by preceding symbol makes it correct for length h + 1, and two adjacent
    rows first separated in that pass have an LCP of h. A row that has been separated from both
    neighbours is resolved and is skipped in subsequent passes.

    `strides` starts with 1, and each is a multiple of the previous one. A pass sorts by as many
    symbols as the longest stride whose prefixes are already ranked. LCP values are then rounded
    down to the prefix lengths at which passes ended, the last of which is `depth`.
    """
    offsets = lengths_to_offsets([len(shard.symbols) for shard in shards])
    symbols = np.concatenate([shard.symbols for shard in shards])
    suffixes = np.concatenate(
        [shard.suffixes + offset for shard, offset in zip(shards, offsets)]
    )
    lf_mapping = np.concatenate(
        [_last_to_first(shard) + offset for shard, offset in zip(shards, offsets)]
    )
    steps = {1: _LfStep(lf_mapping, symbols)}

    # Suffixes consisting only of END sort first, and each is treated as distinct.
    interleave = np.argsort(_is_reached(steps[1]), kind="stable")
    is_boundary = np.arange(len(symbols)) < np.count_nonzero(symbols == END)
    lcp = np.zeros(len(symbols), np.min_scalar_type(depth))

    for stride, passes in itertools.groupby(_stride_schedule(depth, strides)):
        if stride not in steps:
            ranks = np.cumsum(lcp < stride)
            base_stride = max(steps)
            prefix_ranks = np.empty(len(ranks), np.min_scalar_type(ranks[-1]))
            prefix_ranks[interleave] = ranks
            steps[stride] = steps[base_stride].repeated(
                stride // base_stride, prefix_ranks
            )
        step = steps[stride]
        active_rows = np.arange(len(symbols))
        targets = np.flatnonzero(_is_reached(step)[interleave])
        is_run_start = is_boundary.copy() if lcp.any() else active_rows == 0
        for _ in passes:
            shard_rows = interleave[active_rows]
            keys = step.keys[shard_rows]
            sort_order = np.argsort(keys, kind="stable")[
                len(active_rows) - len(targets) :
            ]
            interleave[targets] = step.longer[shard_rows[sort_order]]
            run_ids = np.cumsum(is_run_start, dtype=np.uint32)
            is_boundary[targets] = run_start_mask(keys[sort_order]) | run_start_mask(
                run_ids[sort_order]
            )
            lcp += ~is_boundary * lcp.dtype.type(stride)

            is_unresolved = _in_non_singleton_run(is_run_start)
            active_rows = active_rows.compress(is_unresolved)
            targets = targets.compress(is_unresolved[sort_order])
            is_run_start = is_boundary[active_rows]
        if is_boundary.all():
            break
    return BurrowsWheelerTransform(suffixes[interleave], symbols[interleave]), lcp


def find_repeat_starts(
    merged_bwt: BurrowsWheelerTransform, lcp: np.ndarray, length: int
) -> np.ndarray:
    """Return the start positions of substrings of `length` symbols that also occur earlier.

    A substring's occurrences form a contiguous range of rows; all but the earliest are returned.
    """
    is_run_start = lcp < length
    is_repeated = _in_non_singleton_run(is_run_start)
    starts = merged_bwt.suffixes[is_repeated]
    run_offsets = np.flatnonzero(is_run_start[is_repeated])
    earliest_starts = np.minimum.reduceat(starts, run_offsets)
    return starts[
        starts != np.repeat(earliest_starts, np.diff(run_offsets, append=len(starts)))
    ]


def _stride_schedule(depth: int, strides: Sequence[int]) -> Iterator[int]:
    """Yield the stride of each pass."""
    prefix_length = 0
    while prefix_length < depth:
        stride = max(
            step
            for step in strides
            if step <= min(max(prefix_length, 1), depth - prefix_length)
        )
        prefix_length += stride
        yield stride


def _is_reached(step: _LfStep) -> np.ndarray:
    """Return a mask of the rows the step maps to, which are those with a long enough suffix."""
    is_target = np.zeros(len(step.keys), bool)
    is_target[step.longer] = step.keys != END
    return is_target


def _last_to_first(shard: BurrowsWheelerTransform) -> np.ndarray:
    """Compute the LF mapping from each row to the row of the suffix that is one symbol longer."""
    lf_mapping = np.empty(len(shard.symbols), np.int64)
    lf_mapping[np.argsort(shard.symbols, kind="stable")] = np.arange(len(lf_mapping))
    return lf_mapping


def _in_non_singleton_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose run has more than one element."""
    is_singleton = is_run_start.copy()
    is_singleton[:-1] &= is_run_start[1:]
    return ~is_singleton
