"""Tests for the end-to-end corpus pipeline and classifier accuracy on held-out documents."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from legwork.llm import queries
from legwork.llm.tokens import ID_TYPE, Vocabulary
from tests.llm.samples import (
    make_corpus,
    mutate_text,
    generate_toxic_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import append_raw_file, make_dataframe


def run_corpus_pipeline(spark, data_dir, records, labels):
    append_raw_file(
        data_dir,
        "documents",
        with_conflicting_columns(make_corpus(spark, records)).toArrow(),
    )
    append_raw_file(
        data_dir,
        "labels",
        make_dataframe(spark, labels, "doc_id long, toxic int").toArrow(),
    )
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    clean = {n: generate_text(rng, 100) for n in range(120)} | {
        120: generate_text(rng, 3000)
    }
    toxic = {n: generate_toxic_text(rng, 100) for n in range(200, 240)}
    unique_text = generate_text(rng, 90)
    rare_source_text = generate_text(rng, 64)
    duplicates = {
        300: clean[1],
        301: mutate_text(rng, clean[2], 1),
        302: f"{clean[3][:400]}#{unique_text}",
    }
    texts = [
        *(clean | toxic | duplicates).items(),
        (1, clean[1]),
        (400, None),
        (401, ""),
        (None, "x"),
    ]
    records = [
        *((*row, None, None) for row in texts),
        (500, rare_source_text, None, "scarce"),
    ]
    labels = [(n, int(n in toxic)) for n in [*range(100), *range(200, 235)]]

    chunks = run_corpus_pipeline(spark, tmp_path, records, labels)

    tokenizer = Tokenizer.from_str(Vocabulary.load(0).definition)
    decoded = defaultdict(list)
    for chunk in chunks:
        decoded[chunk.doc_id].append(
            tokenizer.decode(np.frombuffer(chunk.ids, ID_TYPE)[:-1])
        )
    assert set(decoded) <= {*clean, 302, 500}
    assert sum(decoded[n] == [clean[n]] for n in range(120)) >= 117
    assert decoded[302] == [f"#{unique_text}"]
    assert sorted(" ".join(decoded[500]).split()) == sorted(
        rare_source_text.split() * 3
    )
    assert all(chunk.offset + chunk.length <= 2048 for chunk in chunks)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert run_corpus_pipeline(spark, tmp_path, [], []) == []


@pytest.fixture
def beside(spark, data_root):
    """Return a function that runs a query on the sf0.01 corpus and joins it to a table on `doc_id`."""

    def run_and_join(query, table_name: str) -> pd.DataFrame:
        result = query(spark, str(data_root / "sf0.01")).toArrow().to_pandas()
        return result.merge(
            pd.read_parquet(data_root / "sf0.01" / f"{table_name}.parquet"), on="doc_id"
        )

    return run_and_join


def test_language_accuracy_on_held_out_documents(beside):
    predictions = beside(queries.document_languages, "documents")
    assert list(predictions.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in predictions.doc_id
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() >= 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(beside):
    predictions = beside(queries.toxicity_scores, "labels").query("held_out")
    positive_rates = predictions.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.03


def test_standard_policy_agrees_with_quality_labels(beside):
    kept_by_label = (
        beside(queries.quality_ledger, "labels")
        .query("n_words >= 20")
        .groupby("quality")
        .kept
    )
    assert kept_by_label.mean()[1] >= 0.99 and kept_by_label.mean()[0] <= 0.05
