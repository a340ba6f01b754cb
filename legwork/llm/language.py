"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, inner character n-grams, and its entry in a lexicon of
frequent words. Learned transitions resolve ambiguous words from context while allowing language
switches where the evidence is strong. Labels are only available per document, so the CRF is trained
on synthetic sequences spliced from documents in different languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm import crf
from legwork.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
)
from legwork.llm.corpus import sanitize_text
from legwork.llm.splitting import Words, split_normalized_words, hash_character_ngrams
from legwork.llm.training import TrainingSampler
from legwork.llm.workers import make_text_udf

UNDETERMINED = "und"

_GRAM_SIZES, _GRAM_BITS = (2, 3, 5), 17

# Minimum frequency for a word to enter the lexicon. An entry encodes the word's most common
# language and a purity bucket, based on that language's share of the word's occurrences.
_MIN_LEXICON_OCCURRENCES = 5
_PURITY_THRESHOLDS = (0.6, 0.9)

_SEQUENCES = 128
_SEQUENCE_WORDS = 32
_SWITCH_CHANCE = 0.03
_RATE, _TRANSITION_RATE = 0.15, 0.5

_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, "
    "spans: array<struct<start: long, stop: long, lang: string>>>"
)


@dataclass
class LanguageModel:
    """Language identification CRF: per-language feature weights, transition weights and lexicon."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon_hashes: np.ndarray
    lexicon_entries: np.ndarray

    def identify(self, texts: pa.Array) -> pa.Array:
        """Predict each text's primary language, its expected share of words, and language spans."""
        words = _filter_words_with_letters(
            split_normalized_words(texts), wanted=bool(self.languages)
        )
        row_indices = offsets_to_row_indices(words.offsets)
        has_words = np.diff(words.offsets) > 0
        text_labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        word_labels = np.empty(0, np.int64)
        if has_words.any():
            potentials = self.potentials(*self.features(words)).take(words.ids, axis=1)
            marginals = crf.compute_marginals(
                potentials, np.exp(self.transitions), run_start_mask(row_indices)
            )
            expected_counts = np.add.reduceat(
                marginals, words.offsets[:-1][has_words], axis=1, dtype=float
            )
            word_labels, text_labels[has_words] = marginals.argmax(
                axis=0
            ), expected_counts.argmax(axis=0)
            scores[has_words] = expected_counts.max(axis=0) / expected_counts.sum(
                axis=0
            )

        names = pa.array([*self.languages, UNDETERMINED])
        columns = [
            names.take(text_labels),
            pa.array(scores),
            _build_spans(texts, words, word_labels, names),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])

    def features(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened feature ids of the vocabulary and each word's offset into them."""
        ngrams, offsets = hash_character_ngrams(
            words.vocabulary, _GRAM_SIZES, _GRAM_BITS
        )
        lexicon_indices = pc.index_in(
            words.hashes(), value_set=pa.array(self.lexicon_hashes)
        )
        entries = (
            pa.array(self.lexicon_entries).take(lexicon_indices).fill_null(0).to_numpy()
        )
        features = np.insert(ngrams, offsets[:-1], 2**_GRAM_BITS + entries)
        return features, offsets + np.arange(len(offsets))

    def potentials(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the emission potentials, with shape (languages, words)."""
        starts = offsets[:-1]
        scores = np.stack(
            [np.add.reduceat(row.take(features), starts) for row in self.weights]
        )
        return np.exp(np.maximum(scores - scores.max(axis=0), -30))


def fit_languages(
    documents: DataFrame, sampler: TrainingSampler = TrainingSampler(max_rows=2000)
) -> LanguageModel:
    """Train on a bounded sample of the documents whose `lang` is not null."""
    candidates = documents.select(
        sampler.ticket(), F.col("lang").cast("string").alias("label")
    )
    return train(*sampler.draw(documents, candidates), seed=sampler.seed)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, primary language `lang_pred`, `score` from 0 to 1, and `spans`.

    The score is the expected fraction of words in the primary language. Ties are broken by language
    sort order. A span is a run of words in one language, given as UTF-8 byte offsets.

    Null texts and texts without letters get `und` with a score of 0, as do all texts if the model
    has no languages. Rows are labelled independently, without truncation or a shuffle, so duplicate
    rows and null ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    identify_udf = make_text_udf(
        spark, lambda texts: broadcast_model.value.identify(texts), _PREDICTION_SCHEMA
    )
    predictions = documents.select(
        "doc_id", identify_udf(sanitize_text()).alias("found")
    )
    return predictions.select("doc_id", "found.*")


def train(
    texts: pa.Array, labels: list[str], steps: int = 100, seed: int = 0
) -> LanguageModel:
    """Fit a model with AdaGrad, maximizing the conditional likelihood of spliced sequences."""
    words = _filter_words_with_letters(split_normalized_words(texts))
    lengths = np.diff(words.offsets)
    languages, label_ids = np.unique(
        np.array(labels, object)[lengths > 0], return_inverse=True
    )
    word_labels = np.repeat(label_ids, lengths[lengths > 0])
    n_languages = len(languages)
    model = LanguageModel(
        languages.tolist(),
        np.zeros(
            (
                n_languages,
                2**_GRAM_BITS + 1 + n_languages * (len(_PURITY_THRESHOLDS) + 1),
            ),
            np.float32,
        ),
        # Initialize transitions from the odds of a language switch in the spliced sequences.
        np.log(
            np.eye(n_languages, dtype=np.float32) * n_languages / _SWITCH_CHANCE + 1
        ),
        *_build_lexicon(words, word_labels),
    )
    if not n_languages:
        return model

    rng, (all_features, offsets) = np.random.default_rng(seed), model.features(words)
    by_language = words.ids[np.argsort(word_labels, kind="stable")], lengths_to_offsets(
        np.bincount(word_labels)
    )
    start_mask = np.arange(_SEQUENCES * _SEQUENCE_WORDS) % _SEQUENCE_WORDS == 0
    weight_accum = np.ones_like(model.weights)
    transition_accum = np.ones_like(model.transitions)
    for _ in range(steps):
        word_ids, batch_labels = _sample_spliced_sequences(
            *by_language, start_mask, rng
        )
        sizes = offsets[word_ids + 1] - offsets[word_ids]
        features = all_features[concat_ranges(offsets[word_ids], sizes)]
        potentials = model.potentials(features, lengths_to_offsets(sizes))
        marginals, expected_counts = crf.compute_expectations(
            potentials, np.exp(model.transitions), start_mask
        )

        one_hot = (batch_labels == np.arange(n_languages)[:, None]).astype(np.float32)
        for row, accum, residual in zip(
            model.weights, weight_accum, one_hot - marginals
        ):
            _adagrad_step(
                row,
                accum,
                np.bincount(features, np.repeat(residual, sizes), len(row)),
                _RATE,
            )
        observed_counts = (one_hot[:, :-1] * ~start_mask[1:]) @ one_hot[:, 1:].T
        _adagrad_step(
            model.transitions,
            transition_accum,
            observed_counts - expected_counts,
            _TRANSITION_RATE,
        )
    return model


def _adagrad_step(
    weights: np.ndarray, accum: np.ndarray, gradient: np.ndarray, learning_rate: float
) -> None:
    gradient = gradient.astype(weights.dtype)
    accum += gradient**2
    weights += learning_rate * gradient / np.sqrt(accum)


def _sample_spliced_sequences(
    word_ids: np.ndarray,
    offsets: np.ndarray,
    start_mask: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample contiguous text segments in random languages and return their word ids and labels."""
    segment_starts = np.flatnonzero(
        start_mask | (rng.random(len(start_mask)) < _SWITCH_CHANCE)
    )
    lengths = np.diff(segment_starts, append=len(start_mask))
    sizes = np.diff(offsets)
    languages = rng.integers(len(sizes), size=len(segment_starts))
    positions = concat_ranges(rng.integers(sizes[languages]), lengths)
    labels = np.repeat(languages, lengths)
    return word_ids[offsets[labels] + positions % sizes[labels]], labels


def _build_lexicon(
    words: Words, word_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and lexicon entries of frequent words. Entry 0 is for all other words."""
    pairs, counts = np.unique(
        words.ids.astype(np.int64) << 32 | word_labels, return_counts=True
    )
    word_ids, languages = np.divmod(pairs, 2**32)
    totals = np.bincount(words.ids)[word_ids]
    dominant = np.lexsort((-counts, word_ids))[
        run_start_mask(word_ids) & (totals >= _MIN_LEXICON_OCCURRENCES)
    ]
    purity = np.digitize(counts[dominant] / totals[dominant], _PURITY_THRESHOLDS)
    return (
        words.hashes()[word_ids[dominant]],
        1 + languages[dominant] * (len(_PURITY_THRESHOLDS) + 1) + purity,
    )


def _build_spans(
    texts: pa.Array, words: Words, labels: np.ndarray, names: pa.Array
) -> pa.Array:
    """Group consecutive words with the same label into a list of spans per text."""
    row_indices = offsets_to_row_indices(words.offsets)
    text_offsets = from_binary(texts)[1]
    first_words = np.flatnonzero(run_start_mask(labels) | run_start_mask(row_indices))
    last_words = np.append(first_words, len(row_indices))[1:] - 1
    shift = text_offsets[row_indices[first_words]]
    columns = [
        words.starts[first_words] - shift,
        words.stops[last_words] - shift,
        names.take(labels[first_words]),
    ]
    spans = pa.StructArray.from_arrays(columns, ["start", "stop", "lang"])
    return pa.ListArray.from_arrays(
        first_words.searchsorted(words.offsets).astype(np.int32), spans
    )


def _filter_words_with_letters(words: Words, wanted: bool = True) -> Words:
    """Keep only words that contain a letter. If `wanted` is false, drop all words."""
    has_letter = pc.match_substring_regex(words.vocabulary, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    indices = np.flatnonzero(has_letter.take(words.ids) & wanted)
    offsets = indices.searchsorted(words.offsets)
    return Words(
        words.vocabulary,
        words.ids[indices],
        offsets,
        words.starts[indices],
        words.stops[indices],
    )
