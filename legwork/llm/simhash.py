"""SimHash fingerprints (Charikar, 2002) and near-duplicate search (Manku et al., 2007).

Implemented entirely with built-in Spark functions.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm.corpus import let, sanitize_text, words
from legwork.llm.staging import staging, materialize

BITS = 64

# Buckets with more fingerprints than this are split further.
MAX_BUCKET = 256

_MAX_WEIGHT = 15
_HALF_BITS = BITS // 2


def compute_fingerprints(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's `keys` and 64-bit SimHash `fingerprint`.

    Each bit is a weighted majority vote over the hashes of the distinct lowercased words, with ties
    resolving to 0. Words are weighted by length, a corpus-independent proxy for rarity.

    Null text or text without words has fingerprint 0. Rows are deduplicated by keys and text, and
    keys may be null. Other columns are ignored, and empty input returns no rows. Votes are
    aggregated map-side, so only one small row per document is shuffled.
    """
    key_cols = [f"key{i}" for i in range(len(keys))]
    terms = F.array_distinct(words(F.lower(sanitize_text())))
    weight = F.least(F.coalesce(F.length("term"), F.lit(0)), F.lit(_MAX_WEIGHT))
    weighted_terms = (
        documents.select(*keys, F.xxhash64(sanitize_text()), terms)
        .toDF(*key_cols, "version", "terms")
        .select(*key_cols, "version", F.explode_outer("terms").alias("term"))
        .withColumns({"hash": F.xxhash64("term"), "weight": weight})
    )
    # Each sum packs the counters for two bits. No text is long enough to overflow the lower half.
    vote_sums = (
        F.expr(
            f"sum((shiftrightunsigned(hash, {bit}) & {2**_HALF_BITS + 1}) * weight) AS votes{bit}"
        )
        for bit in range(_HALF_BITS)
    )
    totals = weighted_terms.groupBy(*key_cols, "version").agg(
        F.sum("weight").alias("total"), *vote_sums
    )
    fingerprint_sql = " | ".join(
        f"shiftleft(bigint(2 * (votes{bit} & {2**_HALF_BITS - 1}) > total), {bit}) | "
        f"shiftleft(bigint(2 * shiftright(votes{bit}, {_HALF_BITS}) > total), {bit + _HALF_BITS})"
        for bit in range(_HALF_BITS)
    )
    return totals.select(*key_cols, F.expr(fingerprint_sql)).toDF(*keys, "fingerprint")


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


def find_near_fingerprints(
    df: DataFrame, radius: int = 3, key_blocks: int = 2
) -> DataFrame:
    """Return each distinct `fingerprint` that has others within `radius` bits, as `neighbours`.

    Bits are split into `radius + key_blocks` blocks, so neighbours match on at least `key_blocks`
    blocks. Each combination of that many blocks keys a hash table, using a bitmask in place of a
    bit permutation. Fingerprints are compared only within a bucket. Oversized buckets are split
    further on their remaining bits without losing matches.

    Fingerprints are deduplicated and nulls are dropped. The radius bounds the neighbour list size.
    """
    if (
        radius < 0
        or key_blocks < 1
        or radius + key_blocks > BITS
        or 2**radius > MAX_BUCKET
    ):
        raise ValueError("The radius and the key blocks do not fit a fingerprint")
    bit_positions = range(BITS)
    blocks = [
        bit_positions[start :: radius + key_blocks]
        for start in range(radius + key_blocks)
    ]
    block_combinations = itertools.combinations(blocks, key_blocks)
    masks = [_mask(itertools.chain(*combination)) for combination in block_combinations]

    with staging(df.sparkSession, "simhash") as stage:
        fingerprints = stage(df.select("fingerprint").dropna().distinct())
        entries = fingerprints.withColumn("mask", F.explode(F.array(*masks)))
        matches = []
        while True:
            keyed = entries.withColumn("key", F.expr("fingerprint & mask"))
            buckets = stage(keyed.groupBy("mask", "key").count().where("count > 1"))
            is_oversized = F.col("count") > MAX_BUCKET
            candidates = keyed.join(
                buckets.where(~is_oversized), ["mask", "key"], "left_semi"
            )
            matches.append(_find_bucket_neighbours(candidates, radius))
            if buckets.where(is_oversized).isEmpty():
                break
            refined = buckets.where(is_oversized).withColumn(
                "masks", _refine_masks(F.col("mask"), radius)
            )
            entries = stage(
                keyed.join(refined, ["mask", "key"])
                .select("fingerprint", F.explode("masks").alias("mask"))
                .distinct()
            )
        neighbours = F.sort_array(
            F.array_distinct(F.flatten(F.collect_list("neighbours")))
        )
        grouped = functools.reduce(DataFrame.union, matches).groupBy("fingerprint")
        return materialize(grouped.agg(neighbours.alias("neighbours")), "neighbours")


def _find_bucket_neighbours(entries: DataFrame, radius: int) -> DataFrame:
    """Find each fingerprint's neighbours within the same bucket."""

    def with_neighbours(fp: Column) -> Column:
        neighbours = F.filter(
            "bucket", lambda other: hamming_distance(fp, other).between(1, radius)
        )
        return F.struct(fp.alias("fingerprint"), neighbours.alias("neighbours"))

    buckets = entries.groupBy("mask", "key").agg(
        F.collect_list("fingerprint").alias("bucket")
    )
    members = F.transform("bucket", with_neighbours)
    return buckets.select(
        F.inline(F.filter(members, lambda m: F.size(m["neighbours"]) > 0))
    )


def _mask(bits: Iterable[int]) -> Column:
    unsigned = sum(1 << bit for bit in bits)
    return F.lit(unsigned - (unsigned >> (BITS - 1) << BITS)).cast("long")


def _refine_masks(mask: Column, radius: int) -> Column:
    """Return `radius + 1` masks, each extending `mask` with one block of its unused bits.

    Any two fingerprints within `radius` bits match on at least one of these blocks.
    """

    def build_masks(unused_bits: Column) -> Column:
        def extend_mask(block: Column) -> Column:
            block_bits = F.filter(unused_bits, lambda _, i: i % (radius + 1) == block)
            return F.aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

        return F.transform(F.sequence(F.lit(0), F.lit(radius)), extend_mask)

    single_bits = F.array(*(_mask([bit]) for bit in range(BITS)))
    return let(
        F.filter(single_bits, lambda bit: bit.bitwiseAND(mask) == 0), build_masks
    )
