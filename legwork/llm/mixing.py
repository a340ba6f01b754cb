"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

The budget is measured in blocks, which are allocated to sources by weight and then to each source's
shards by size. Each shard is treated as a ring (circular sequence) of documents in seeded random
order, and its quota of consecutive blocks is read from a seeded start block. Reading wraps around
to repeat documents when a source is upsampled, and truncates at most two documents per shard.

Large sources are split into many shards, so no single task has to sort one in full. Only shard
totals are collected to the driver, and the config bounds their number.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from legwork.llm.corpus import WORD_PATTERN, sanitize_text, with_text, words
from legwork.llm.staging import create_local_table, staging

# Takes all sources, sorted by code point with null last, and returns one weight per source.
WeightFunction = Callable[[Sequence[str | None]], Sequence[float]]

_QUOTA_SCHEMA = "source string, shard long, shard_size long, quota long, source_size long, target double"


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up sources by name, falling back to `default`."""
    return lambda sources: [weights.get(source, default) for source in sources]


def cyclic_weights(*weights: float) -> WeightFunction:
    """Return a weight function that assigns `weights` to sources in round-robin order."""
    return lambda sources: list(
        itertools.islice(itertools.cycle(weights), len(sources))
    )


@dataclass(frozen=True)
class MixConfig:
    """Settings to sample `budget_share` of all words, using no document over `max_repeats` times.

    Each source gets one shard per `shard_words` words. If the corpus would need more than
    `max_shards` shards, the shard size grows instead. Exceeding `max_sources` raises an error.
    """

    weights: WeightFunction
    budget_share: float = 1.0
    max_repeats: int = 3
    block_words: int = 32
    seed: int = 0
    shard_words: int = 250_000
    max_shards: int = 16_384
    max_sources: int = 100_000


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document's `doc_id`, `source`, word count `size` and sampled word count `taken`.

    `source_size` and `target` are per-source totals, and `quota` is the number of blocks allocated
    to the document's `shard`. A source's sampled word count is within about one block of its target.

    Null or empty texts have size 0 and are never sampled. A null source is treated as a separate
    source. Every row is counted, including duplicates and rows with a null `doc_id`. Allocation
    ties go to the earlier source or shard. Other columns are ignored, and empty input returns no
    rows.
    """
    return _assign_ring_offsets(documents, F.col("doc_id"), config).select(
        F.col("row").alias("doc_id"),
        *("source", "size", "source_size", "target", "shard", "quota"),
        (
            _count_words_before(F.col("stop")) - _count_words_before(F.col("start"))
        ).alias("taken"),
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix described by `plan_mix`, with one row for each time a document is sampled.

    All columns are preserved. A partially sampled document's text is trimmed to the sampled words.
    """

    def get_sampled_range(epoch: Column) -> Column:
        position = F.col("before") + epoch * F.col("shard_size")
        first = F.greatest(F.col("start") - position, F.lit(0))
        stop = F.least(F.col("stop") - position, F.col("size"))
        return F.struct(first.alias("first"), (stop - first).alias("count"))

    sampled_ranges = F.transform(
        F.sequence(F.lit(0), F.lit(config.max_repeats)), get_sampled_range
    )
    with_offsets = _assign_ring_offsets(documents, F.struct("*"), config)
    sampled = with_offsets.select("row", "size", F.inline(sampled_ranges)).where(
        "count > 0"
    )
    words_with_spaces = F.regexp_extract_all(
        "row.text", F.lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0
    )
    excerpt = F.slice(
        words_with_spaces, (F.col("first") + 1).cast("int"), F.col("count").cast("int")
    )
    full_text = F.when(F.col("count") == F.col("size"), F.col("row.text"))
    return with_text(sampled, full_text.otherwise(F.concat_ws("", excerpt)))


def _assign_ring_offsets(
    documents: DataFrame, row: Column, config: MixConfig
) -> DataFrame:
    """Return each `row` with its ring offset `before` and the sampled range `[start, stop)`."""
    spark = documents.sparkSession
    with_sizes = documents.select(
        row.alias("row"),
        F.col("source").cast("string"),
        F.size(words(sanitize_text())).cast("long").alias("size"),
        F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("lot"),
    ).withColumn("slot", F.pmod("lot", F.lit(config.max_shards)))

    with staging(spark, "mix") as stage:
        slot_sizes = stage(
            with_sizes.groupBy("source", "slot").agg(F.sum("size").alias("size"))
        )
        shard_counts = create_local_table(
            spark, _count_shards(slot_sizes, config), "source string, shards long"
        )
        shard_sizes = (
            _with_shard(slot_sizes, shard_counts)
            .groupBy("source", "shard")
            .agg(F.sum("size"))
        )
        quotas = create_local_table(
            spark, _allocate_quotas(shard_sizes.collect(), config), _QUOTA_SCHEMA
        )

    window = Window.partitionBy("source", "shard").orderBy("lot", "size")
    running_total = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = _with_shard(with_sizes, shard_counts).withColumn(
        "before", running_total - F.col("size")
    )
    n_blocks = F.greatest(F.ceil(F.col("shard_size") / config.block_words), F.lit(1))
    start = (
        F.pmod(F.xxhash64(F.lit(config.seed), "source", "shard"), n_blocks)
        * config.block_words
    )
    length = F.least(
        F.col("quota") * config.block_words, F.col("shard_size") * config.max_repeats
    )
    return _look_up(with_offsets, quotas, "source", "shard").withColumns(
        {"start": start, "stop": start + length}
    )


def _count_words_before(position: Column) -> Column:
    """Count a document's words before `position`, across all passes over its shard."""
    shard_size = F.greatest("shard_size", F.lit(1))
    epochs = F.call_function("div", position, shard_size)
    remainder = position % shard_size
    return epochs * F.col("size") + F.least(
        F.greatest(remainder - F.col("before"), F.lit(0)), "size"
    )


def _look_up(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Perform a null-safe broadcast join with a lookup table of bounded size."""
    join_key = F.struct(*keys)
    keyed_lookup = lookup_df.withColumn("key", join_key).drop(*keys)
    return (
        df.withColumn("key", join_key)
        .join(F.broadcast(keyed_lookup), "key")
        .drop("key")
    )


def _with_shard(df: DataFrame, shard_counts: DataFrame) -> DataFrame:
    return _look_up(df, shard_counts, "source").withColumn(
        "shard", F.expr("slot % shards")
    )


def _count_shards(
    slot_sizes: DataFrame, config: MixConfig
) -> list[tuple[str | None, int]]:
    sizes = (
        slot_sizes.groupBy("source")
        .agg(F.sum("size"))
        .limit(config.max_sources + 1)
        .collect()
    )
    if len(sizes) > config.max_sources:
        raise ValueError(
            f"More than {config.max_sources} sources: group them, or raise max_sources"
        )
    shard_words = max(
        config.shard_words, sum(size for _, size in sizes) / config.max_shards
    )
    return [(source, max(math.ceil(size / shard_words), 1)) for source, size in sizes]


def _allocate_quotas(shards: Sequence[tuple], config: MixConfig) -> list[tuple]:
    """Allocate blocks to (source, shard, size) rows and return rows matching `_QUOTA_SCHEMA`."""
    by_source: dict[str | None, dict[int, int]] = {}
    for source, shard, size in sorted(shards, key=lambda row: (row[0] is None, *row)):
        by_source.setdefault(source, {})[shard] = size
    weights = config.weights(list(by_source))
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Weights must be finite and not negative")

    def get_max_blocks(size: int) -> int:
        return -(-size * config.max_repeats // config.block_words)

    sizes = [sum(shard_sizes.values()) for shard_sizes in by_source.values()]
    budget = sum(sizes) * config.budget_share
    targets = allocate_capped_shares(
        budget, weights, [size * config.max_repeats for size in sizes]
    )
    source_quotas = allocate_sainte_lague(
        round(budget / config.block_words), weights, list(map(get_max_blocks, sizes))
    )

    rows = []
    for (source, size_by_shard), source_size, target, n_blocks in zip(
        by_source.items(), sizes, targets, source_quotas
    ):
        quotas = allocate_sainte_lague(
            n_blocks,
            list(size_by_shard.values()),
            list(map(get_max_blocks, size_by_shard.values())),
        )
        for (shard, size), quota in zip(size_by_shard.items(), quotas):
            rows.append((source, shard, size, quota, source_size, float(target)))
    return rows
