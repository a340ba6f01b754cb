"""Skew-resistant operators that distribute the work for hot keys across many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.functions.fields import quoted
from legwork.operators.shaping import repartition_for_expansion
from legwork.sources.storage import checkpoint_table

# Maximum lookup table size for a broadcast join.
MAX_BROADCAST_BYTES = 32 * 2**20

# Keys with more rows than this are split across multiple tasks.
ROWS_PER_TASK = 100_000

# Maximum number of hot keys to broadcast. Any other key has less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

# Bloom filter size in 64-bit words. The false positive rate is about 1 in 30 at 8 million keys.
SIEVE_WORDS = 2**20

_MAX_LOCAL_COPIES = 16


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a lookup table without shuffling all rows of a hot key to one partition.

    `lookup_df` has one row per key, with the key's approximate row count in `count_col`. The join
    is null-safe. `how` must be inner or left.

    The lookup table's size is measured, and it is broadcast if small enough. Otherwise hot keys are
    salted by source partition ID, which also splits up exact duplicates, and lookup rows are
    replicated for each salt.
    """
    key = F.struct(*map(quoted, keys)).alias("_key")
    left = df.select("*", key)
    right = checkpoint_table(lookup_df.select("*", key).drop(*keys))
    if _size_in_bytes(right) <= MAX_BROADCAST_BYTES:
        return left.join(F.broadcast(right), "_key", how).drop("_key")

    num_salts = F.greatest(F.ceil(F.col(count_col) / ROWS_PER_TASK), F.lit(1))
    hot_keys = right.select("_key", num_salts.alias("_salts")).where("_salts > 1")
    top_hot_keys = hot_keys.orderBy(F.desc("_salts")).limit(MAX_HOT_KEYS)
    salt = F.coalesce(F.spark_partition_id() % F.col("_salts"), F.lit(0))
    salted_left = left.join(F.broadcast(top_hot_keys), "_key", "left").withColumn(
        "_salt", salt
    )
    salted_right = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_left.join(salted_right, ["_key", "_salt"], how).drop(
        "_key", "_salt", "_salts"
    )


def flag_matching_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's `key` exists in `lookup_df`.

    Matching is null-safe. Keys are counted first so that hot keys can be salted whether or not they
    have a match.
    """
    flags = df.select(key, F.lit(False).alias(flag_col)).union(
        lookup_df.select(key, F.lit(True))
    )
    key_stats = flags.groupBy(key).agg(
        F.max(flag_col).alias(flag_col), F.count("*").alias("_rows")
    )
    hot_or_matched = key_stats.where(F.col(flag_col) | (F.col("_rows") > ROWS_PER_TASK))
    return (
        skew_join(df, hot_or_matched, [key], "_rows", "left")
        .fillna(False, flag_col)
        .drop("_rows")
    )


def skew_anti_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Null-safe anti join on `key`. Only rows that pass a Bloom filter are shuffled."""
    common_type = df.select(key).union(lookup_df.select(key)).schema[0].dataType
    key_hash = F.xxhash64(F.col(key).cast(common_type))
    candidates, unmatched = split_by_hash_membership(
        df, key_hash, lookup_df.select(key_hash)
    )
    false_positives = (
        flag_matching_keys(candidates, lookup_df, key, "_listed")
        .where("NOT _listed")
        .drop("_listed")
    )
    return unmatched.unionByName(false_positives)


def split_by_hash_membership(
    df: DataFrame, key_hash: Column, lookup_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches without shuffling it.

    `key_hash` is a 64-bit hash, and `lookup_hashes` is a single column of hashes to match against,
    broadcast as a bounded-size Bloom filter. There are no false negatives, but false positives
    increase as the filter fills up, so the possible matches still need an exact check.
    """
    word_index = F.pmod("_digest", F.lit(SIEVE_WORDS)).alias("_word")
    bit_positions = (
        f"int(shiftright(_digest, {shift}) & 63)" for shift in (40, 46, 52, 58)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = checkpoint_table(
        lookup_hashes.toDF("_digest")
        .groupBy(word_index)
        .agg(F.bit_or(mask).alias("_bits"))
    )

    hashed = df.withColumn("_digest", key_hash).select("*", word_index)
    joined = hashed.join(F.broadcast(bloom_filter), "_word", "left")
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    columns = list(map(quoted, df.columns))
    return joined.where(might_match).select(*columns), joined.where(
        ~might_match
    ).select(*columns)


def repeat_rows(df: DataFrame, count_col: str, number: str | None = None) -> DataFrame:
    """Repeat each row `count_col` times. `number` optionally names a 1-based copy index column.

    Rows with small counts are exploded without a shuffle. Rows with large counts are split into
    batches and repartitioned across the cluster first.
    """
    count = F.col(count_col).cast("long")
    one = F.lit(1).cast("long")
    small = df.where(count.between(1, _MAX_LOCAL_COPIES)).withColumn("_start", one)
    batch_starts = F.explode(F.sequence(one, count, one * ROWS_PER_TASK))
    large = df.where(count > _MAX_LOCAL_COPIES).withColumn("_start", batch_starts)
    batches = small.unionByName(
        repartition_for_expansion(large, *map(quoted, large.columns))
    )
    copy_indices = F.sequence(
        "_start", F.least(F.col("_start") + (ROWS_PER_TASK - 1), count)
    )
    return batches.withColumn(number or "_copy", F.explode(copy_indices)).drop(
        "_start", "_copy"
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `position` column.

    For limits up to 1,000, Spark applies the limit on the map side, so each task shuffles at most
    `limit` rows per group regardless of group size.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= limit)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_cols, order_by, 1).drop("position")


def _size_in_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size from the size of its rows serialized as JSON."""
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return df.agg(F.sum(F.octet_length(row_json))).first()[0] or 0
