"""Test that CRF marginals are exact and the model detects languages and switches in unseen text."""

import itertools
import random

import numpy as np
import pytest

from legwork.llm import crf, language
from legwork.llm.training import TrainingSampler
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

# Three synthetic languages that share some syllables.
SYLLABLES = {
    "aa": "ta ri mo ken la",
    "bb": "sch ü berg la ei ri",
    "cc": "zy qo xa ñe mo",
}


def test_expectations_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    potentials = rng.random((3, 6)) + 0.1
    transitions = rng.random((3, 3)) + 0.1
    is_start = np.array([True, False, False, True, True, False])

    marginals = np.zeros((3, 6))
    transition_counts = np.zeros((3, 3))
    for labels in map(np.array, itertools.product(range(3), repeat=6)):
        label_pairs = labels[:-1][~is_start[1:]], labels[1:][~is_start[1:]]
        weight = potentials[labels, range(6)].prod() * transitions[label_pairs].prod()
        marginals[labels, range(6)] += weight
        np.add.at(transition_counts, label_pairs, weight)

    for actual, unnormalized in zip(
        crf.compute_expectations(potentials, transitions, is_start),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, unnormalized / marginals[:, 0].sum())


def test_evidence_propagates_through_long_sequences():
    potentials = np.ones((2, 1000))
    self_transition = 0.999
    potentials[1, 0] = 1e-12
    transitions = np.array(
        [[self_transition, 1 - self_transition], [1 - self_transition, self_transition]]
    )
    marginals = crf.compute_marginals(potentials, transitions, np.arange(1000) == 0)
    np.testing.assert_allclose(
        marginals[0], (1 + (2 * self_transition - 1) ** np.arange(1000)) / 2, 1e-4
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labelled = [
        (1, generate_text(rng, 80, SYLLABLES[lang]), lang) for lang in [*SYLLABLES] * 20
    ]
    invalid = [(2, None, "dd"), (3, "12 34", "dd"), (4, "ta ri", None)]
    return language.fit_languages(
        with_conflicting_columns(make_corpus(spark, labelled + invalid))
    )


def test_identifies_languages_and_spans_in_unseen_text(spark, model):
    rng = random.Random(1)
    langs = [*SYLLABLES] * 20
    lengths = {"cc": 100, "bb": 50_000, "aa": 30}
    segments = [
        generate_text(rng, length, SYLLABLES[lang]) for lang, length in lengths.items()
    ]
    texts = [
        *(generate_text(rng, 12, SYLLABLES[lang]) for lang in langs),
        " ".join(segments),
    ]

    *monolingual, mixed = language.identify_languages(
        make_corpus(spark, enumerate(texts)), model
    ).collect()

    assert [row.lang_pred for row in monolingual] == langs
    assert (mixed.lang_pred, [span.lang for span in mixed.spans]) == (
        "bb",
        ["cc", "bb", "aa"],
    )
    end_offsets = np.cumsum([len(segment.encode()) + 1 for segment in segments]) - 1
    assert [span.stop for span in mixed.spans] == pytest.approx(end_offsets, abs=15)
    assert model.languages == list(SYLLABLES) and (np.diag(model.transitions) > 0).all()


def test_text_without_letters_is_undetermined(spark, model):
    documents = with_conflicting_columns(
        make_corpus(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    predictions = language.identify_languages(documents, model).collect()
    for row, text in zip(predictions, EDGE_CASE_TEXTS * 2, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (row.lang_pred != "und", 0 < row.score <= 1, bool(row.spans)) == (
            has_letter,
        ) * 3


def test_sampler_respects_limits_and_retains_rare_labels(spark):
    records = [(n, f"text {n:03d}", "rare" if n < 5 else "usual") for n in range(500)]
    documents = make_corpus(
        spark, [*records, *records[:9], (500, "long " * 999, "rare")]
    )
    sampler = TrainingSampler(max_rows=40, max_bytes=300)
    sampling_keys = documents.select(sampler.ticket(), documents.lang.alias("label"))
    texts, labels = sampler.draw(documents, sampling_keys)
    assert (len(set(texts)), len(labels), labels.count("rare")) == (37, 37, 5)


def test_handles_empty_corpus_in_training_and_inference(spark):
    model = language.fit_languages(make_corpus(spark, []))
    predictions = language.identify_languages(make_corpus(spark, [(1, "ta")]), model)
    assert rows(predictions) == [(1, "und", 0, [])]
    assert language.identify_languages(make_corpus(spark, []), model).collect() == []
