"""Data quality checks for cleaned legs and tickets. Rejected rows are kept and given a `reason`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions.routes import is_valid_airport_code, round_trip_id
from legwork.operators.fares import with_outlier_side
from legwork.operators.revisions import TICKET_PRECEDENCE
from legwork.operators.routes import ROUTE_KEY
from legwork.operators.skew import skew_join, repeat_rows, split_by_hash_membership
from legwork.sources.storage import checkpoint_table

COPY = "copy"
BAD_ENDS = "bad_ends"
FARE_OUTLIER = "fare_outlier"


def screen_legs(legs: DataFrame) -> DataFrame:
    """Flag duplicate reports, then legs with invalid endpoints."""
    dedup_keys = [name for name in legs.columns if name != "received_at"]
    return _flag_rejected(
        _flag_duplicates(legs, dedup_keys, ["received_at"]),
        _has_invalid_endpoints(),
        BAD_ENDS,
    )


def screen_tickets(tickets: DataFrame) -> DataFrame:
    """Flag superseded itinerary reports, invalid endpoints and fare outliers, in that order."""
    screened = _flag_duplicates(tickets, ["itin_id"], TICKET_PRECEDENCE)
    screened = checkpoint_table(
        _flag_rejected(screened, _has_invalid_endpoints(), BAD_ENDS)
    )
    is_valid_round_trip = F.isnull("reason") & (F.col("roundtrip") == 1)
    fares = screened.select(
        F.struct("*").alias("ticket"),
        round_trip_id().alias(ROUTE_KEY),
        F.when(is_valid_round_trip, F.col("itin_fare")).alias("itin_fare"),
    )
    classified = with_outlier_side(fares).select("ticket.*", "side")
    return _flag_rejected(classified, F.isnotnull("side"), FARE_OUTLIER).drop("side")


def _flag_duplicates(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Set `reason` to `COPY` on all but one row per key, the highest by `precedence`.

    A key with a unique hash has no duplicates, so the only full-table shuffle is of the hashes.
    """
    key_hash = F.xxhash64(*keys)
    duplicate_hashes = df.groupBy(key_hash).count().where("count > 1").drop("count")
    candidates, unique_rows = split_by_hash_membership(df, key_hash, duplicate_hashes)
    return _flag_duplicates_by_rank(candidates, keys, precedence).unionByName(
        unique_rows, allowMissingColumns=True
    )


def _flag_duplicates_by_rank(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    tiebreakers = [name for name in df.columns if name not in (*keys, *precedence)]
    rank = F.struct(*precedence, *tiebreakers)
    distinct_rows = checkpoint_table(
        df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    )
    conflicting_keys = (
        distinct_rows.groupBy(*keys)
        .agg(F.max(rank).alias("winner"), F.count("*").alias("versions"))
        .where("versions > 1")
    )
    ranked = skew_join(distinct_rows, conflicting_keys, keys, "versions", "left")
    is_duplicate = (F.col("copy_no") > 1) | (rank < F.col("winner"))
    numbered = repeat_rows(ranked, "copies", number="copy_no")
    return numbered.select(*df.columns, F.when(is_duplicate, COPY).alias("reason"))


def _has_invalid_endpoints() -> Column:
    return ~(
        is_valid_airport_code("origin")
        & is_valid_airport_code("dest")
        & (F.col("origin") != F.col("dest"))
    )


def _flag_rejected(df: DataFrame, is_rejected: Column, reason: str) -> DataFrame:
    return df.withColumn("reason", F.coalesce("reason", F.when(is_rejected, reason)))
