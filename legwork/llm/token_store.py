"""Store a corpus as a single stream of token ids in grammar-compressed shards.

A store is a directory with two Parquet tables. `shards` has one row per group of consecutive
documents, holding its Re-Pair rules, their expansion lengths, the compressed symbols, and each
document's symbol offset. `parts` has one row per write partition, with its starting token offset.
`parts` is written last, so a store without it is incomplete.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.llm.arrays import lengths_to_offsets, to_binary
from legwork.llm.corpus import sanitize_text
from legwork.llm.grammar import Grammar, compress
from legwork.llm.staging import create_local_table, write_and_reload
from legwork.llm.tokens import ID_TYPE, Vocabulary
from legwork.llm.workers import Batches, map_batches, slice_batches
from legwork.sources.storage import join_path

_SHARD_SCHEMA = (
    "part_offset long, n_tokens long, terminals long, symbol_bytes long, rules binary, "
    "rule_lengths binary, symbols binary, symbol_offsets binary, doc_ids array<long>"
)
_PARTITION_SCHEMA = "part int, part_start long"

# Each shard is one large row. Small row groups limit how many a reader loads at once.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def write_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    store_path: str,
    shard_tokens: int = 2**19,
    max_rules: int = 12_000,
    max_passes: int = 4,
) -> None:
    """Tokenize all documents in `doc_id` order and write them to a new store.

    A shard is flushed once it reaches `shard_tokens` tokens, then compressed with at most
    `max_rules` grammar rules in at most `max_passes` passes.

    Null or empty text is encoded as just the end-of-document token. Every row is stored: null
    `doc_id` values sort first, and duplicates are ordered by text. Other columns are ignored, and
    empty input produces an empty store.
    """
    sorted_documents = (
        documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    def build_shards(batches: Batches) -> Batches:
        part_offset = 0
        for doc_ids, token_ids, lengths in _iter_shard_tokens(
            batches, vocabulary, shard_tokens
        ):
            yield _compress_shard(
                doc_ids,
                token_ids,
                lengths_to_offsets(lengths),
                part_offset,
                max_rules,
                max_passes,
            )
            part_offset += len(token_ids)

    shards = map_batches(sorted_documents, build_shards, _SHARD_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    shards = write_and_reload(
        shards, join_path(store_path, "shards"), _SMALL_ROW_GROUPS
    )

    token_counts = sorted(shards.groupBy("part").agg(F.sum("n_tokens")).collect())
    part_starts = itertools.accumulate(
        (n_tokens for _, n_tokens in token_counts), initial=0
    )
    parts = [(part, start) for (part, _), start in zip(token_counts, part_starts)]
    partition_index = create_local_table(
        documents.sparkSession, parts, _PARTITION_SCHEMA
    )
    write_and_reload(partition_index.coalesce(1), join_path(store_path, "parts"))


def read_tokens(spark: SparkSession, store_path: str) -> DataFrame:
    """Read one row per document with `doc_id`, stream offset `start`, `n_tokens` and `ids`."""
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        _read_shards_with_offsets(spark, store_path), _decode_documents, schema
    )


def read_range(
    spark: SparkSession, store_path: str, start: int, stop: int
) -> DataFrame:
    """Read the token range `[start, stop)` as one row of `start` and `ids` per overlapping shard.

    Only the symbols that cover the range are expanded.
    """
    shard_start = F.col("start")
    shard_end = F.col("start") + F.col("n_tokens")
    overlaps_range = F.greatest(shard_start, F.lit(start)) < F.least(
        shard_end, F.lit(stop)
    )
    decode = functools.partial(_decode_range, start=start, stop=stop)
    shards = _read_shards_with_offsets(spark, store_path).where(overlaps_range)
    return map_batches(shards, decode, "start long, ids binary")


def _read_shards_with_offsets(spark: SparkSession, store_path: str) -> DataFrame:
    shards = spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(
        join_path(store_path, "shards")
    )
    # Safe to broadcast: only 12 bytes per write partition.
    partition_index = F.broadcast(
        spark.read.schema(_PARTITION_SCHEMA).parquet(join_path(store_path, "parts"))
    )
    return shards.join(partition_index, "part").withColumn(
        "start", F.expr("part_start + part_offset")
    )


def _iter_shard_tokens(
    batches: Batches, vocabulary: Vocabulary, shard_tokens: int
) -> Iterator[tuple]:
    """Yield the document ids, token ids and document lengths for each shard in a partition."""
    doc_ids = []
    token_ids = np.empty(0, ID_TYPE)
    lengths = np.empty(0, np.int64)
    for batch in slice_batches(batches, "text"):
        batch_token_ids, offsets = vocabulary.encode(batch["text"])
        doc_ids += batch["doc_id"].to_pylist()
        token_ids = np.append(token_ids, batch_token_ids)
        lengths = np.append(lengths, np.diff(offsets))
        while len(token_ids) >= shard_tokens:
            doc_offsets = lengths_to_offsets(lengths)
            n_docs = doc_offsets.searchsorted(shard_tokens)
            yield doc_ids[:n_docs], token_ids[: doc_offsets[n_docs]], lengths[:n_docs]
            doc_ids = doc_ids[n_docs:]
            token_ids = token_ids[doc_offsets[n_docs] :]
            lengths = lengths[n_docs:]
    if doc_ids:
        yield doc_ids, token_ids, lengths


def _compress_shard(
    doc_ids: list,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    part_offset: int,
    max_rules: int,
    max_passes: int,
) -> pa.RecordBatch:
    grammar, symbols, symbol_offsets = compress(
        token_ids, doc_offsets, max_rules, max_passes
    )
    return pa.record_batch(
        {
            "part_offset": [part_offset],
            "n_tokens": [len(token_ids)],
            "terminals": [grammar.terminals],
            "symbol_bytes": [symbols.itemsize],
            "rules": [grammar.rules.tobytes()],
            "rule_lengths": [grammar.lengths.astype(ID_TYPE).tobytes()],
            "symbols": [symbols.tobytes()],
            "symbol_offsets": [symbol_offsets.astype(ID_TYPE).tobytes()],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        }
    )


def _parse_shards(batches: Batches) -> Iterator[tuple[dict, Grammar, np.ndarray]]:
    for batch in slice_batches(batches, "symbols"):
        for shard in batch.to_pylist():
            symbol_dtype = f"<u{shard['symbol_bytes']}"
            rules = np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2)
            lengths = np.frombuffer(shard["rule_lengths"], ID_TYPE).astype(np.int64)
            symbols = np.frombuffer(shard["symbols"], symbol_dtype)
            yield shard, Grammar(shard["terminals"], rules, lengths), symbols


def _decode_documents(batches: Batches) -> Batches:
    for shard, grammar, symbols in _parse_shards(batches):
        symbol_starts = np.frombuffer(shard["symbol_offsets"], ID_TYPE)[:-1]
        lengths = np.add.reduceat(grammar.expansion_lengths(symbols), symbol_starts)
        doc_offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + doc_offsets[:-1],
                "n_tokens": lengths,
                "ids": to_binary(grammar.expand(symbols).astype(ID_TYPE), doc_offsets),
            }
        )


def _decode_range(batches: Batches, start: int, stop: int) -> Batches:
    for shard, grammar, symbols in _parse_shards(batches):
        overlap_start = max(start, shard["start"])
        token_ids = grammar.extract(
            symbols, overlap_start - shard["start"], stop - shard["start"]
        )
        yield pa.record_batch(
            {"start": [overlap_start], "ids": [token_ids.astype(ID_TYPE).tobytes()]}
        )
