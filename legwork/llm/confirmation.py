"""The exact links within neighbourhoods of likely near duplicates, from their full sets.

All documents of a neighbourhood are compared with its first. Those that match it are its core, and
are connected already. The others are strays, and meet all documents in tiles of bounded size. A
tile gets each set as its difference from the first, which is far smaller and leaves the distance
between any two sets as it is.

Many strays would make that quadratic, so such a crowd is first narrowed in linear time:

1. It is dealt into random blocks, and the largest group that their links connect becomes the core.
   That settles a family of copies whose first document is not typical of it.
2. A document with too many shingles that no other has can be linked with none, and is set aside.
   That settles pages which fill in one template.
"""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm import shingles
from legwork.llm.arrays import lengths_to_offsets
from legwork.llm.components import EDGE_SCHEMA, find_connected_components
from legwork.llm.staging import Stage

# A tile compares two blocks, each with about this many shingles or documents at most.
BLOCK_SHINGLES = 2**19
BLOCK_DOCUMENTS = 512

# With more blocks of strays than this, narrowing a neighbourhood costs less than its tiles.
FEW_BLOCKS = 4

# The second deal connects the groups that the first finds in different blocks.
_TILING_ROUNDS = 2


def find_verified_edges(
    sets: DataFrame, threshold: Fraction, stage: Stage
) -> DataFrame:
    """Links that connect exactly what all the links within each neighbourhood would.

    `sets` has each `doc_id` with its `shingles` and the first of its neighbourhood as `root`.
    """
    compared = stage(_compare_with_root(sets, threshold))
    links = compared.where("in_core").select("doc_id", F.col("root").alias("other"))
    blocks = stage(_count_blocks(compared))
    crowded = blocks.where(F.col("strays") > FEW_BLOCKS)
    if not crowded.isEmpty():
        crowds = compared.join(crowded, "root")
        groups = find_connected_components(
            links.union(_find_tile_edges(_assign_random_tiles(crowds), threshold)),
            stage,
        )
        links = groups.withColumnRenamed("root", "other")
        narrowed = _recenter_on_largest_component(
            _filter_linkable(crowds, threshold, stage), links, stage
        )
        others = compared.join(crowded, "root", "left_anti")
        compared = stage(others.unionByName(narrowed.select(*compared.columns)))
        blocks = stage(_count_blocks(compared))
    return links.union(
        _find_tile_edges(_tiled(compared.join(blocks, "root")), threshold)
    )


def _similarity_margin(sizes, distance, threshold: Fraction):
    """At least 0 if two sets reach the threshold, given their added sizes and their distance.

    This takes columns as well as arrays, and is exact.
    """
    return (sizes - distance) * threshold.denominator - (
        sizes + distance
    ) * threshold.numerator


def _compare_with_root(sets: DataFrame, threshold: Fraction) -> DataFrame:
    firsts = sets.where("doc_id = root").select(
        "root", F.col("shingles").alias("first")
    )
    difference = F.concat(
        F.array_except("shingles", "first"), F.array_except("first", "shingles")
    )
    size = F.size("shingles").cast("long")
    distance = F.size("difference")
    return (
        sets.where("doc_id != root")
        .join(firsts, "root")
        .withColumn("difference", difference)
        .select(
            *("doc_id", "root", "difference"),
            size.alias("size"),
            distance.alias("distance"),
            (
                _similarity_margin(size + F.size("first"), distance, threshold) >= 0
            ).alias("in_core"),
        )
    )


def _count_blocks(compared: DataFrame) -> DataFrame:
    """For each neighbourhood with strays, how many blocks these fill, and how many its `core`."""

    def blocks_for(wanted: Column) -> Column:
        load = F.greatest("distance", F.lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))
        return F.ceil(F.sum(F.when(wanted, load).otherwise(0)) / BLOCK_SHINGLES)

    in_core = F.col("in_core")
    counts = blocks_for(~in_core).alias("strays"), blocks_for(in_core).alias("core")
    return compared.groupBy("root").agg(*counts).where("strays > 0")


def _assign_random_tiles(placed: DataFrame) -> DataFrame:
    """Each document in one random `tile` for every deal."""

    def tile(deal: Column) -> Column:
        return F.array(
            deal, F.pmod(F.xxhash64("doc_id", deal), F.expr("strays + core"))
        )

    tiles = F.transform(F.sequence(F.lit(1), F.lit(_TILING_ROUNDS)), tile)
    return placed.withColumn("tile", F.explode(tiles))


def _tiled(placed: DataFrame) -> DataFrame:
    """Each document in the `tile` of every pair of blocks in which it is compared.

    The strays fill a neighbourhood's first blocks. Two blocks of its core never meet.
    """
    in_core = F.col("in_core")
    strays = F.col("strays")
    core = F.col("core")
    lot = F.xxhash64("doc_id")
    own = F.when(in_core, strays + F.pmod(lot, core)).otherwise(F.pmod(lot, strays))
    partners = F.sequence(
        F.lit(0), F.when(in_core, strays).otherwise(strays + core) - 1
    )
    tiles = F.transform(partners, lambda other: F.sort_array(F.array(own, other)))
    return placed.withColumn("tile", F.explode(tiles))


def _find_tile_edges(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """For each document of each tile, a link to the first that it reaches there."""

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        lists = tile["difference"].combine_chunks()
        sizes = tile["size"].to_numpy()
        apart = shingles.compute_pairwise_distances(
            lists.flatten().to_numpy(), lengths_to_offsets(lists.value_lengths())
        )
        linked = _similarity_margin(sizes[:, None] + sizes, apart, threshold) >= 0
        others = tile["doc_id"].take(shingles.find_component_roots(linked))
        return pa.table({"doc_id": tile["doc_id"], "other": others})

    members = tiles.select("root", "tile", "doc_id", "size", "difference")
    return members.groupBy("root", "tile").applyInArrow(link_tile, EDGE_SCHEMA)


def _filter_linkable(crowds: DataFrame, threshold: Fraction, stage: Stage) -> DataFrame:
    """The documents that the shingles of their own do not keep from every link.

    A shingle in just one difference adds to that document's distance from all others. A pair's
    margin is therefore at most the sum of two shares, of which each depends on one document only.
    """
    own = (
        crowds.select("root", "doc_id", F.explode("difference").alias("shingle"))
        .groupBy("root", "shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .where("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    share = _similarity_margin(F.col("size"), F.coalesce("own", F.lit(0)), threshold)
    shares = stage(crowds.join(own, "doc_id", "left").withColumn("share", share))
    best = stage(shares.groupBy("root").agg(F.max("share").alias("best")))
    return shares.join(best, "root").where("share + best >= 0")


def _recenter_on_largest_component(
    crowds: DataFrame, links: DataFrame, stage: Stage
) -> DataFrame:
    """The crowds with their largest groups as cores. `links` lead to the first of each group."""
    grouped = crowds.join(links, "doc_id", "left").withColumn(
        "head", F.coalesce("other", "doc_id")
    )
    sizes = grouped.groupBy("root", "head").count()
    largest = sizes.groupBy("root").agg(
        F.max(F.struct("count", "head"))["head"].alias("largest")
    )
    return grouped.join(stage(largest), "root").withColumn(
        "in_core", F.expr("head = largest")
    )
