"""Encode texts as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import functools
import itertools
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from legwork.llm.arrays import from_binary, concat_ranges, to_binary

# Binary columns store token ids as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Per-worker token cache limits: number of entries, and bytes per cached word.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 2048


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and end-of-document token id, serialized with Spark tasks."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, end_id: int, path: str | None = None) -> Vocabulary:
        """Load a tokenizer file, defaulting to the byte-level BPE file in `TOKENIZER_DIR`."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for non-null texts, appending `end_id` to each text."""
        ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word to avoid re-encoding repeated words.

    A byte-level tokenizer never merges across word boundaries, so splitting there yields the same
    ids. Any other kind of tokenizer receives whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_word = _splits_at_word_boundaries(tokenizer)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = from_binary(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._by_word:
            is_boundary[2:-1] = _word_boundary_mask(content)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = to_binary(content, boundaries).dictionary_encode()
        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, id_offsets = from_binary(
            pa.array(self._look_up(distinct_segments), pa.binary()), ID_TYPE
        )
        segment_indices = segments.indices.to_numpy()
        lengths = np.diff(id_offsets).take(segment_indices)
        token_offsets = np.concatenate([[0], np.cumsum(lengths)])
        flat_ids = ids.take(concat_ranges(id_offsets.take(segment_indices), lengths))
        return flat_ids, token_offsets[np.searchsorted(boundaries, text_offsets)]

    def _look_up(self, segments: list[bytes]) -> list[bytes]:
        results = list(map(self._known.get, segments))
        cache_misses = [index for index, ids in enumerate(results) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                indices, self._tokenize([segments[index] for index in indices])
            ):
                results[index] = ids
                if len(segments[index]) <= _MAX_CACHED_WORD_BYTES:
                    self._known[segments[index]] = ids
        # Evict the newest entries (LIFO), since frequent words tend to be cached first.
        while len(self._known) > _MAX_CACHED_WORDS:
            self._known.popitem()
        return results

    def _tokenize(self, segments: list[bytes]) -> list[bytes]:
        texts = [segment.decode() for segment in segments]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        packed = np.fromiter(itertools.chain.from_iterable(ids), ID_TYPE).tobytes()
        offsets = itertools.accumulate(
            (len(row) * ID_TYPE.itemsize for row in ids), initial=0
        )
        return [packed[start:stop] for start, stop in itertools.pairwise(offsets)]


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    # Disable tokenizer parallelism by default: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(Tokenizer.from_str(definition))


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip or re.search(r"[ \n.,]", token.content)
            for token in added_tokens
        )
    )


def _word_boundary_mask(content: np.ndarray) -> np.ndarray:
    """Return a mask over `content[2:]` of the bytes guaranteed to start a token.

    These are a space or newline after a visible character, and a period or comma after an ASCII
    letter.
    """
    lead_byte = content[:-2]
    previous = content[1:-1]
    current = content[2:]
    # Two-byte UTF-8 characters from U+00C0 onward are never whitespace.
    after_visible = ((previous > 0x20) & (previous < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_whitespace = (current == ord(" ")) | (current == ord("\n"))
    return (after_visible & is_whitespace) | (
        after_letter & ((current == ord(".")) | (current == ord(",")))
    )
