"""Queries that run each operator with standard parameters on the full tables in a data directory.

For operators with corpus-sized output, the query returns sizes and checksums instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.llm import (
    language,
    main_text,
    mixing,
    near_duplicates,
    packing,
    passages,
    quality,
    token_store,
    toxicity,
)
from legwork.llm.chosen_path import ChosenPathForest
from legwork.llm.corpus import read_table
from legwork.llm.staging import materialize
from legwork.llm.tokens import Vocabulary
from legwork.llm.training import is_held_out
from legwork.sources.storage import new_workspace

SOURCE_MIX = mixing.MixConfig(mixing.cyclic_weights(5, 2, 1))

# End-of-document token IDs for packed sequences and the token store.
SEQUENCE_END_ID = 1
STORE_END_ID = 2


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask, and outcome under both policies."""
    ledger = materialize(
        quality.compute_quality_metrics(read_table(spark, data_dir, "documents")),
        "ledger",
    )
    evaluated = quality.apply_policy(ledger).withColumn(
        "base_failed", ~quality.LENIENT.keeps()
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failures", "policy"),
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words each policy would gain or lose by toggling each rule."""
    ledger = materialize(
        quality.compute_quality_metrics(read_table(spark, data_dir, "documents")),
        "ledger",
    )
    return quality.compute_ablations(ledger)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing duplicate passages of at least 100 bytes."""
    deduped = passages.remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a 0.85 similarity threshold on five-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicate_groups(
        documents, ChosenPathForest(threshold=0.85)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    documents = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(documents, Vocabulary.load(SEQUENCE_END_ID))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    documents = read_table(spark, data_dir, "documents")
    model = language.fit_languages(documents.where(~is_held_out()))
    return language.identify_languages(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").cast("long").alias("n_spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def fit_toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labels in `data_dir`, excluding held-out documents."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(documents, labels.where(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    documents = read_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(documents, fit_toxicity_model(documents, data_dir))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with cyclic source weights 5, 2 and 1."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), SOURCE_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard", "quota"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and return their stored positions and checksums."""
    store_dir = new_workspace(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    token_store.write_tokens(documents, Vocabulary.load(STORE_END_ID), store_dir)
    return token_store.read_tokens(spark, store_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
