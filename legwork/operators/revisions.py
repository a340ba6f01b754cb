"""Deduplicate and apply carriers' flight revisions, and measure their impact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.operators.cleaning import clean_flights
from legwork.operators.features import engineer_flights, flown_legs
from legwork.operators.kpis import compare_route_kpis
from legwork.operators.routes import ROUTE_KEY
from legwork.operators.skew import flag_matching_keys, skew_anti_join
from legwork.period import DEFAULT_QUARTER, Quarter
from legwork.sources.storage import checkpoint_table

UPSERT, DELETE = "upsert", "delete"

# Ordering columns for revisions of the same leg; the highest takes precedence.
PRECEDENCE = ("revised_at", "revision_id")

# The equivalent ordering for records of the same itinerary, with nulls sorting lowest.
TICKET_PRECEDENCE = (
    "received_at",
    "itin_fare",
    "passengers",
    "roundtrip",
    "origin",
    "dest",
)


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each leg's latest upsert or delete, regardless of arrival order. Supports streaming."""
    payload_cols = [name for name in revisions.columns if name != "leg_id"]
    latest_revision = F.max_by(F.struct(*payload_cols), F.struct(*PRECEDENCE))
    return (
        revisions.where(F.col("change_kind").isin(UPSERT, DELETE))
        .groupBy("leg_id")
        .agg(latest_revision.alias("winner"))
        .select("leg_id", "winner.*")
    )


def apply_revisions(raw_flights: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply each leg's latest revision, replacing (upsert) or removing (delete) all its raw rows."""
    latest_revisions = checkpoint_table(get_latest_revisions(revisions))
    upserts = latest_revisions.where(F.col("change_kind") == UPSERT).select(
        *raw_flights.columns
    )
    return skew_anti_join(raw_flights, latest_revisions, "leg_id").unionByName(upserts)


def compute_revision_impact(
    raw_flights: DataFrame, revisions: DataFrame, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Return the routes whose leg, round-trip or on-time counts change after applying revisions."""

    def prepare_flown_legs(raw_df: DataFrame) -> DataFrame:
        legs = flown_legs(engineer_flights(clean_flights(raw_df, quarter)))
        return legs.select("leg_id", ROUTE_KEY, "leg_dir", "on_time_arr")

    latest_revisions = checkpoint_table(get_latest_revisions(revisions))
    original_legs = (
        flag_matching_keys(
            prepare_flown_legs(raw_flights), latest_revisions, "leg_id", "revised"
        )
        .withColumns({"before": F.lit(True), "after": ~F.col("revised")})
        .drop("revised")
    )
    upserted_legs = prepare_flown_legs(
        latest_revisions.where(F.col("change_kind") == UPSERT)
    ).withColumns({"before": F.lit(False), "after": F.lit(True)})
    comparison = compare_route_kpis(original_legs.unionByName(upserted_legs))

    def build_metrics(version: str) -> Column:
        return F.array(*(f"{name}_{version}" for name in ("legs", "trips", "on_time")))

    change_kind = (
        F.when(F.col("legs_before") == 0, "added")
        .when(F.col("legs_after") == 0, "removed")
        .otherwise("changed")
    )
    changed_routes = comparison.where(build_metrics("before") != build_metrics("after"))
    return changed_routes.select(
        ROUTE_KEY, change_kind.alias("change_kind"), *comparison.columns[1:]
    )
