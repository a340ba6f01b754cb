"""Vectorized word splitting, dictionary-encoded so each distinct word is processed only once."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from legwork.llm.arrays import from_binary, lengths_to_offsets, to_binary

_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    The words of text `t` are `vocabulary[ids[offsets[t]:offsets[t + 1]]]`. `starts` and `stops`
    are each word's byte offsets in the concatenated texts.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        word_bytes = self.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array, separators: str = string.whitespace) -> Words:
    """Split texts on ASCII separators, lowercasing ASCII letters only."""
    content, text_offsets = from_binary(texts)
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    normalized = content.tobytes().translate(translation_table)
    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
    encoded = to_binary(
        word_bytes, lengths_to_offsets(stops - starts)
    ).dictionary_encode()
    vocabulary = encoded.dictionary.view(pa.string())
    ids = encoded.indices.to_numpy()
    return Words(vocabulary, ids, starts.searchsorted(text_offsets), starts, stops)


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and punctuation into lowercase words for the classifiers."""
    words = split_words(texts, string.whitespace + string.punctuation)
    return replace(words, vocabulary=pc.utf8_lower(words.vocabulary))


def hash_character_ngrams(
    vocabulary: pa.Array, ngram_sizes: Sequence[int], hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's byte n-grams (n <= 8) and return the hashes with per-word offsets.

    Words are padded with a space on both sides, so prefixes and suffixes become distinct features.
    Every position yields one n-gram of each size, truncated at the end of the word.
    """
    content, offsets = from_binary(vocabulary)
    padded = np.append(
        np.insert(content, offsets[:-1], ord(" ")), np.full(8, ord(" "), np.uint8)
    )
    offsets = offsets + np.arange(len(offsets))
    byte_windows = np.ndarray(offsets[-1], "<u8", padded, strides=1).copy()
    remaining_bytes = np.repeat(offsets[1:] + 1, np.diff(offsets)) - np.arange(
        offsets[-1]
    )
    byte_windows &= _PREFIX_BYTE_MASKS.take(remaining_bytes, mode="clip")

    ngrams = np.empty((len(byte_windows), len(ngram_sizes)), np.int32)
    for column, size in enumerate(ngram_sizes):
        ngrams[:, column] = (
            byte_windows & _PREFIX_BYTE_MASKS[size]
        ) * _GOLDEN_RATIO >> np.uint64(64 - hash_bits)
    return ngrams.ravel(), offsets * len(ngram_sizes)
