"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes a session, the previous stage's output documents, and the data directory. Its
result is materialized to shared storage and read back, so losing an executor does not recompute
earlier stages. Every stage except the last returns documents.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from legwork.llm import mixing, near_duplicates, packing, passages, toxicity
from legwork.llm.corpus import read_table
from legwork.llm.queries import SEQUENCE_END_ID, SOURCE_MIX, fit_toxicity_model
from legwork.llm.staging import staging, materialize
from legwork.llm.tokens import Vocabulary
from legwork.session import start_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents classified as toxic by a model trained on the labels in `sf_dir`."""
    return toxicity.remove_toxic_documents(docs, fit_toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (similarity threshold 0.8)."""
    return near_duplicates.remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 100 bytes or more, keeping the first occurrence."""
    return passages.deduplicate_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of words."""
    return mixing.mix_documents(docs, SOURCE_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, Vocabulary.load(SEQUENCE_END_ID))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks with token IDs."""
    *upstream_stages, (final_stage_name, final_stage_fn) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with staging(spark, "corpus") as stage:
        for _, stage_fn in upstream_stages:
            docs = stage(stage_fn(spark, docs, sf_dir))
        return materialize(final_stage_fn(spark, docs, sf_dir), final_stage_name)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="where to write the sequences; it must not exist yet"
    )
    args = parser.parse_args()
    run(start_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
