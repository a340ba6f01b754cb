"""Re-Pair grammar compression: replace the most frequent adjacent symbol pairs with new symbols.

Each pass replaces a batch of the most frequent pairs, so it needs only a few array operations. When
occurrences overlap, the more frequent pair takes precedence, as in sequential Re-Pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from legwork.llm.arrays import lengths_to_offsets, run_start_mask

# Storing a rule takes two symbols and a length, so replacing a rarer pair would not save space.
MIN_OCCURRENCES = 5


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below `terminals` are token ids. Nonterminal `terminals + r`
    represents the pair `rules[r]`, which expands to `lengths[r]` token ids."""

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray

    def expansion_lengths(self, symbols: np.ndarray) -> np.ndarray:
        """Return the number of token ids each symbol expands to."""
        return np.append(1, self.lengths).take(
            self._rule_numbers(symbols) + 1, mode="clip"
        )

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Expand symbols to token ids, using the rule lengths to compute output positions."""
        offsets = lengths_to_offsets(self.expansion_lengths(symbols))
        left, right = np.ascontiguousarray(self.rules.T)
        left_lengths = self.expansion_lengths(left)
        ids = np.empty(offsets[-1], symbols.dtype)
        positions = offsets[:-1]
        while len(symbols):
            ids[positions] = symbols
            pending = np.flatnonzero(symbols >= self.terminals)
            rule_ids = self._rule_numbers(symbols.take(pending))
            positions = positions.take(pending)
            symbols = np.concatenate([left.take(rule_ids), right.take(rule_ids)])
            positions = np.concatenate(
                [positions, positions + left_lengths.take(rule_ids)]
            )
        return ids

    def extract(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, expanding only the symbols that cover them."""
        offsets = lengths_to_offsets(self.expansion_lengths(symbols))
        first = np.searchsorted(offsets, start, side="right") - 1
        covering = symbols[first : np.searchsorted(offsets, stop)]
        return self.expand(covering)[start - offsets[first] : stop - offsets[first]]

    def _rule_numbers(self, symbols: np.ndarray) -> np.ndarray:
        return symbols.astype(np.int64) - self.terminals


def compress(
    ids: np.ndarray, offsets: np.ndarray, max_rules: int, passes: int
) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """Compress non-empty documents and return the grammar, compressed symbols and offsets.

    Rules never cross document boundaries. Symbols are uint16 if they all fit, otherwise uint32.
    """
    terminals = int(ids.max()) + 1
    symbols = ids.astype("<u2" if terminals + max_rules < 2**16 else "<u4")
    grammar = Grammar(terminals, np.empty((0, 2), symbols.dtype), np.empty(0, np.int64))
    for passes_left in range(passes, 0, -1):
        pairs = _adjacent_pairs(symbols, offsets)
        top_k = -((len(grammar.rules) - max_rules) // passes_left)
        top_pairs = _most_frequent_pairs(pairs, top_k)
        if not len(top_pairs):
            break
        positions, ranks = _occurrences_to_replace(pairs, top_pairs)
        is_used = np.bincount(ranks, minlength=len(top_pairs)) > 0
        symbols[positions] = (
            terminals + len(grammar.rules) + np.cumsum(is_used) - 1
        ).take(ranks)
        symbols = np.delete(symbols, positions + 1)
        offsets = offsets - positions.searchsorted(offsets)

        rules = top_pairs[is_used].view(symbols.dtype).reshape(-1, 2)
        lengths = grammar.expansion_lengths(rules).sum(axis=1)
        grammar = Grammar(
            terminals,
            np.concatenate([grammar.rules, rules]),
            np.append(grammar.lengths, lengths),
        )
    return grammar, symbols, offsets


def _adjacent_pairs(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each adjacent pair into one integer, with the dtype's maximum marking document ends."""
    pairs = symbols.astype(f"<u{2 * symbols.itemsize}")
    pairs[:-1] |= pairs[1:] << 8 * symbols.itemsize
    pairs[offsets[1:] - 1] = np.iinfo(pairs.dtype).max
    return pairs


def _most_frequent_pairs(pairs: np.ndarray, top_k: int) -> np.ndarray:
    sorted_pairs = np.sort(pairs)
    lag = MIN_OCCURRENCES - 1
    candidates = sorted_pairs[lag:][sorted_pairs[lag:] == sorted_pairs[:-lag]]
    candidates = candidates[: candidates.searchsorted(np.iinfo(pairs.dtype).max)]
    run_starts = np.flatnonzero(run_start_mask(candidates))
    counts = np.diff(run_starts, append=len(candidates))
    return candidates[run_starts[np.argsort(-counts, kind="stable")[:top_k]]]


def _occurrences_to_replace(
    pairs: np.ndarray, top_pairs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the positions and frequency ranks of non-overlapping occurrences of `top_pairs`."""
    missing_rank = len(top_pairs)
    ranks = (
        pc.index_in(pairs, value_set=pa.array(top_pairs))
        .fill_null(missing_rank)
        .to_numpy()
    )
    padded = np.pad(ranks, 1, constant_values=missing_rank)
    positions = np.flatnonzero(
        (ranks < missing_rank) & (ranks <= padded[:-2]) & (ranks <= padded[2:])
    )
    # Overlaps remain only in runs of a repeated symbol, where every second pair is replaced.
    overlaps = np.flatnonzero(np.diff(positions) == 1) + 1
    indices = np.arange(len(overlaps))
    index_in_run = indices - np.maximum.accumulate(
        indices * run_start_mask(overlaps - indices)
    )
    positions = np.delete(positions, overlaps[index_in_run % 2 == 0])
    return positions, ranks.take(positions)
