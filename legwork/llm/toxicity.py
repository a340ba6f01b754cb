"""Score toxicity with a GRU over sliding windows that cover the full text.

Each word is represented by its own embedding and the mean of its character n-gram embeddings, which
handles out-of-vocabulary spellings. Texts are split into windows with 50% overlap, and the softplus
of the top-k window logits is summed. This keeps a single ambiguous word from flagging a text, and
keeps any amount of clean text from diluting a toxic passage.

Labels are only available per document, so training uses each document's currently highest-scoring
windows: the likely positives in a toxic document and the hard negatives in a clean one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.llm import gru
from legwork.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
)
from legwork.llm.corpus import sanitize_text
from legwork.llm.splitting import Words, split_normalized_words, hash_character_ngrams
from legwork.llm.training import TrainingSampler
from legwork.llm.workers import make_text_udf

# Each word falls in exactly two windows.
STRIDE = 12
WINDOW = 2 * STRIDE
THRESHOLD = 0.5

# Number of windows pooled per text, and the pooled value that maps to a score of 0.5.
_TOP_K_WINDOWS = 6
_EVEN_EVIDENCE = 5.0

_NGRAM_SIZES = (5, 7)
_WORD_BITS, _GRAM_BITS = 20, 19
# Minimum denominator when averaging n-grams, so no single n-gram dominates a short word.
_MIN_NGRAMS = 18
_EMBEDDING, _HIDDEN = 4, 8
_WINDOWS_AT_ONCE, _WORDS_AT_ONCE = 512, 16_384
_BATCH_DOCUMENTS = 48
_RATE, _EMBEDDING_RATE = 0.02, 0.05

# Embedding initialization: candidate toxic-to-clean likelihood ratios and their prior weights.
_RATIO_PRIORS = {1: 1, 2: 1e-2, 10: 1e-4, 100: 1e-4}
_WORD_MARK, _GRAM_MARK = 0.4, 2.0
_MARKED_WORDS = 6


class _Windows:
    """Sliding windows over a batch of texts, with hashed features for each distinct word."""

    def __init__(self, texts: pa.Array):
        self.words = words = split_normalized_words(texts)
        self.slots = (words.hashes() >> np.uint64(64 - _WORD_BITS)).astype(np.int64)
        self.grams, self.gram_offsets = hash_character_ngrams(
            words.vocabulary, _NGRAM_SIZES, _GRAM_BITS
        )

        lengths = np.diff(words.offsets)
        counts = (lengths > 0) - (-lengths // STRIDE)
        self.offsets = lengths_to_offsets(counts)
        self.texts = offsets_to_row_indices(self.offsets)
        self._starts = (
            words.offsets[self.texts]
            + concat_ranges(np.full_like(counts, -1), counts) * STRIDE
        )

    def word_ids(self, window_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' word ids in time-major order and a mask that is false for padding."""
        positions = self._starts[window_indices] + np.arange(WINDOW)[:, None]
        text_indices = self.texts[window_indices]
        offsets = self.words.offsets
        mask = (positions >= offsets[text_indices]) & (
            positions < offsets[text_indices + 1]
        )
        return self.words.ids.take(positions, mode="clip"), mask

    def worst(self, logits: np.ndarray) -> np.ndarray:
        """Return the indices of each text's top-k windows by logit, grouped by text."""
        ranks = np.arange(len(logits)) - self.offsets[self.texts]
        return np.lexsort((-logits, self.texts))[ranks < _TOP_K_WINDOWS]

    def grams_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the given words' concatenated n-gram hashes and the n-gram count per word."""
        counts = self.gram_offsets[word_ids + 1] - self.gram_offsets[word_ids]
        return self.grams[concat_ranges(self.gram_offsets[word_ids], counts)], counts


@dataclass
class ToxicityModel:
    """GRU weights and embeddings, with one column per word or n-gram hash bucket. About 25 MB."""

    word_vectors: np.ndarray
    gram_vectors: np.ndarray
    network: gru.Weights

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        windows = _Windows(texts)
        logits = self.window_logits(windows)
        top_windows = windows.worst(logits)
        scores = _pool_window_logits(
            logits[top_windows], windows.texts[top_windows], len(texts)
        )
        return pa.array(scores * (np.diff(windows.offsets) > 0))

    def window_logits(self, windows: _Windows) -> np.ndarray:
        """Compute the logit for every window."""
        embeddings = self.embed_all(windows)
        batches = _batch_indices(len(windows.texts), _WINDOWS_AT_ONCE)
        return np.concatenate(
            [self.read(embeddings, *windows.word_ids(batch))[0] for batch in batches]
        )

    def embed_all(self, windows: _Windows) -> np.ndarray:
        """Compute the input embedding for every distinct word."""
        batches = _batch_indices(len(windows.slots), _WORDS_AT_ONCE)
        return np.concatenate([self.embed(windows, batch) for batch in batches])

    def embed(self, windows: _Windows, word_ids: np.ndarray) -> np.ndarray:
        """Concatenate the word embedding and mean n-gram embedding for each given word."""
        ngrams, counts = windows.grams_of(word_ids)
        ngram_starts = lengths_to_offsets(counts)[:-1]
        buckets = windows.slots[word_ids]
        divisors = np.maximum(counts, _MIN_NGRAMS)
        ngram_features = [
            np.add.reduceat(row.take(ngrams), ngram_starts) / divisors
            for row in self.gram_vectors
        ]
        word_features = [row.take(buckets) for row in self.word_vectors]
        return np.stack(word_features + ngram_features, axis=1, dtype=np.float32)

    def read(
        self, embeddings: np.ndarray, row_indices: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, gru.Backward]:
        """Run the forward pass over windows given as row indices into `embeddings`."""
        inputs = np.ascontiguousarray(
            embeddings.take(row_indices, axis=0).swapaxes(1, 2)
        )
        inputs *= mask[:, None]
        return gru.forward(self.network, inputs, mask)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sampler: TrainingSampler = TrainingSampler(),
) -> ToxicityModel:
    """Train on a bounded sample of the documents whose `toxic` label is 0 or 1.

    Other labels, including nulls, are ignored. A text with both labels counts toward both classes.
    """
    doc_labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    fingerprints = documents.select("doc_id", sampler.ticket()).join(
        doc_labels.distinct(), "doc_id"
    )
    texts, is_toxic = sampler.draw(documents, fingerprints.where("label IN (0, 1)"))
    return train(texts, np.array(is_toxic, bool), seed=sampler.seed)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` in [0, 1] and `predicted` (1 if `score >= THRESHOLD`) per row.

    Null texts and texts with no words score 0. Rows are scored independently, without truncation or
    a shuffle, so duplicate rows and null ids are preserved. Other columns are ignored, and empty
    input returns no rows.
    """
    scored = documents.select(
        "doc_id", _score_column(documents.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def remove_toxic_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts to be toxic, preserving all columns."""
    return documents.where(_score_column(documents.sparkSession, model) < THRESHOLD)


def train(
    texts: pa.Array,
    is_toxic: np.ndarray,
    rounds: int = 3,
    steps: int = 80,
    seed: int = 0,
) -> ToxicityModel:
    """Train for `rounds` rounds of `steps` gradient steps, reselecting top-k windows each round.

    If either class has no text containing words, return a model that predicts every text as
    non-toxic.
    """
    rng = np.random.default_rng(seed)
    windows = _Windows(texts)
    model = ToxicityModel(
        np.zeros((_EMBEDDING, 2**_WORD_BITS), np.float32),
        np.zeros((_EMBEDDING, 2**_GRAM_BITS), np.float32),
        gru.init_weights(2 * _EMBEDDING, _HIDDEN, rng),
    )
    counts = np.minimum(np.diff(windows.offsets), _TOP_K_WINDOWS)
    indices_by_class = [
        np.flatnonzero((counts > 0) & (is_toxic == label)) for label in (False, True)
    ]
    if not all(map(len, indices_by_class)):
        model.network["output_bias"][:] = -np.inf
        return model

    window_scores = _init_embeddings_from_counts(model, windows, is_toxic)
    optimizer = gru.Adam(model.network)
    for step in range(rounds * steps):
        if step % steps == 0:
            window_scores = model.window_logits(windows) if step else window_scores
            top_windows = windows.worst(window_scores)
        batch = np.concatenate(
            [rng.choice(indices, _BATCH_DOCUMENTS // 2) for indices in indices_by_class]
        )
        window_indices = top_windows[
            concat_ranges(lengths_to_offsets(counts)[batch], counts[batch])
        ]
        text_indices = offsets_to_row_indices(lengths_to_offsets(counts[batch]))
        lr_scale = 1 - step / (rounds * steps)
        _train_step(
            model,
            optimizer,
            windows,
            window_indices,
            text_indices,
            is_toxic[batch],
            lr_scale,
        )
    return model


def _pool_window_logits(
    logits: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Pool the top-k window logits into one score per text."""
    return gru.sigmoid(
        np.bincount(text_indices, np.logaddexp(0, logits), n_texts) - _EVEN_EVIDENCE
    )


def _train_step(
    model: ToxicityModel,
    optimizer: gru.Adam,
    windows: _Windows,
    window_indices: np.ndarray,
    text_indices: np.ndarray,
    is_toxic: np.ndarray,
    lr_scale: float,
) -> None:
    """Take one gradient step on a mini-batch's cross-entropy loss, using the selected windows."""
    word_ids, mask = windows.word_ids(window_indices)
    distinct_ids, row_indices = np.unique(word_ids.ravel(), return_inverse=True)
    embeddings = model.embed(windows, distinct_ids)
    logits, backward = model.read(embeddings, row_indices.reshape(mask.shape), mask)
    errors = (
        _pool_window_logits(logits, text_indices, len(is_toxic)) - is_toxic
    ) / len(is_toxic)
    logit_grads = errors.astype(np.float32)[text_indices] * gru.sigmoid(logits)
    weight_grads, input_grads = backward(logit_grads)
    optimizer.step(weight_grads, _RATE * lr_scale)

    # Embeddings use plain SGD: updates scale with word frequency, so rare words stay neutral.
    embedding_grads = np.stack(
        [np.bincount(row_indices, grad.ravel()) for grad in input_grads.swapaxes(0, 1)]
    )
    updates = (-_EMBEDDING_RATE * lr_scale * embedding_grads).astype(np.float32)
    ngrams, counts = windows.grams_of(distinct_ids)
    divisors = np.maximum(counts, _MIN_NGRAMS).astype(np.float32)
    for row, word_update in zip(model.word_vectors, updates[:_EMBEDDING]):
        np.add.at(row, windows.slots[distinct_ids], word_update)
    for row, ngram_update in zip(model.gram_vectors, updates[_EMBEDDING:]):
        np.add.at(row, ngrams, np.repeat(ngram_update / divisors, counts))


def _init_embeddings_from_counts(
    model: ToxicityModel, windows: _Windows, is_toxic: np.ndarray
) -> np.ndarray:
    """Initialize the first embedding dimension from each feature's toxicity log-likelihood ratio.

    This substitutes for pretrained embeddings. Features are counted in two passes, and the second
    uses only the top-scoring words of each toxic text. Otherwise, every rare word in a text with
    many near-duplicates would look toxic. Returns the sum of the word scores in each window.
    """
    text_indices, word_ids = _distinct_words(windows.words)
    in_toxic_text = is_toxic[text_indices]
    clean_counts = _count_features(windows, word_ids[~in_toxic_text])
    text_indices = text_indices[in_toxic_text]
    word_ids = word_ids[in_toxic_text]

    def fit_word_scores(toxic_word_ids: np.ndarray) -> np.ndarray:
        count_pairs = zip(_count_features(windows, toxic_word_ids), clean_counts)
        word_llr, ngram_llr = (
            _expected_log_ratio(*counts, in_toxic_text.mean()) for counts in count_pairs
        )
        model.word_vectors[0], model.gram_vectors[0] = (
            _WORD_MARK * word_llr,
            _GRAM_MARK * ngram_llr,
        )
        return model.embed_all(windows).sum(axis=1)

    ranked_ids = word_ids[
        np.lexsort((-fit_word_scores(word_ids)[word_ids], text_indices))
    ]
    word_scores = fit_word_scores(
        ranked_ids[
            np.arange(len(text_indices)) - text_indices.searchsorted(text_indices)
            < _MARKED_WORDS
        ]
    )
    window_batches = map(
        windows.word_ids, _batch_indices(len(windows.texts), _WINDOWS_AT_ONCE)
    )
    return np.concatenate(
        [(word_scores[ids] * mask).sum(axis=0) for ids, mask in window_batches]
    )


def _distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, word id) pairs as two parallel arrays."""
    pairs = np.sort(offsets_to_row_indices(words.offsets) << 32 | words.ids)
    return np.divmod(pairs[run_start_mask(pairs)], 2**32)


def _count_features(
    windows: _Windows, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count occurrences of each word and n-gram hash bucket in the given words."""
    counts = np.bincount(word_ids, minlength=len(windows.slots)).astype(np.int32)
    word_counts = np.zeros(2**_WORD_BITS, np.int32)
    ngram_counts = np.zeros(2**_GRAM_BITS, np.int32)
    np.add.at(word_counts, windows.slots, counts)
    for batch in _batch_indices(len(counts), _WORDS_AT_ONCE):
        ngrams, ngrams_per_word = windows.grams_of(batch)
        np.add.at(ngram_counts, ngrams, np.repeat(counts[batch], ngrams_per_word))
    return word_counts, ngram_counts


def _expected_log_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the posterior mean of each feature's toxic-to-clean log-likelihood ratio.

    The prior assumes that most features are neutral.
    """
    ratios, priors = np.array(list(_RATIO_PRIORS.items())).T[..., None]
    p_toxic = ratios * base_rate / (ratios * base_rate + 1 - base_rate)
    observed = np.flatnonzero(toxic_counts)
    expected = np.zeros(len(toxic_counts))
    log_joint = (
        np.log(priors)
        + toxic_counts[observed] * np.log(p_toxic)
        + clean_counts[observed] * np.log(1 - p_toxic)
    )
    posterior = np.exp(log_joint - log_joint.max(axis=0))
    expected[observed] = (posterior * np.log(ratios)).sum(axis=0) / posterior.sum(
        axis=0
    )
    return expected


def _batch_indices(count: int, batch_size: int) -> list[np.ndarray]:
    """Split `range(count)` into batches of up to `batch_size`; one empty batch if `count` is 0."""
    return np.split(np.arange(count), range(batch_size, count, batch_size))


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return make_text_udf(
        spark, lambda texts: broadcast_model.value.score(texts), "double"
    )(sanitize_text())
