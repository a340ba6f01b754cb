"""Tests for GRU gradients and detection of toxic passages at any position in unseen text."""

import random

import numpy as np
import pytest

from legwork.llm import gru, toxicity
from tests.llm.samples import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_toxic_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, make_dataframe


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape for name, values in gru.init_weights(3, 2, rng).items()
    }
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 3, 2))
    output_grad = rng.normal(size=2)
    mask = np.arange(5)[:, None] < [5, 3]

    weight_grads, input_grad = gru.forward(weights, inputs, mask)[1](output_grad)

    for values, gradient in [
        (inputs, input_grad),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -1e-6):
                values[index] += step
                losses.append(gru.forward(weights, inputs, mask)[0] @ output_grad)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 1e-6, abs=1e-4
            )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        generate_toxic_text(rng, 120) if n % 6 == 0 else generate_text(rng, 120)
        for n in range(300)
    ]
    labels = [
        *((n, int(n % 6 == 0)) for n in range(303)),
        (1, None),
        (2, 7),
        (None, 1),
        (0, 1),
    ]
    documents = with_conflicting_columns(
        make_corpus(spark, enumerate([*texts, None, ""]))
    )
    return toxicity.fit_toxicity(
        documents, make_dataframe(spark, labels, "doc_id long, toxic int")
    )


def test_classifies_unseen_texts_of_any_length(spark, model):
    rng = random.Random(1)
    long_text = generate_text(rng, 60_000)
    clean = [long_text, *(generate_text(rng, rng.randrange(1, 400)) for _ in range(50))]
    toxic = [generate_toxic_text(rng, rng.randrange(400)) for _ in range(50)]
    toxic += [
        f"{long_text} {generate_toxic_text(rng, 20)}",
        generate_toxic_text(rng, 50).upper().replace(" ", "!! "),
    ]

    scores = toxicity.score_toxicity(
        make_corpus(spark, enumerate(clean + toxic)), model
    )

    assert [row.predicted for row in scores.collect()] == [0] * len(clean) + [1] * len(
        toxic
    )


def test_character_features_increase_score_for_unseen_toxic_spelling(spark, model):
    texts = [
        generate_toxic_text(random.Random(2), 30, [word])
        for word in ("fairweather", "grumblokish")
    ]
    benign, toxic_variant = toxicity.score_toxicity(
        make_corpus(spark, enumerate(texts)), model
    ).collect()
    assert toxic_variant.score > benign.score


def test_edge_case_rows_are_scored_and_retained_with_all_columns(spark, model):
    clean = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    documents = with_conflicting_columns(
        make_corpus(spark, [*clean, (1, " ".join(TOXIC_WORDS))])
    )

    scores = [row.score for row in toxicity.score_toxicity(documents, model).collect()]

    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert (
        toxicity.remove_toxic_documents(documents, model).collect()
        == documents.collect()[:-1]
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = toxicity.fit_toxicity(
        make_corpus(spark, []), make_dataframe(spark, [], "doc_id long, toxic int")
    )
    scores = toxicity.score_toxicity(make_corpus(spark, [(1, TOXIC_WORDS[0])]), model)
    assert rows(scores, "predicted") == [(0,)]
    assert toxicity.score_toxicity(make_corpus(spark, []), model).collect() == []
