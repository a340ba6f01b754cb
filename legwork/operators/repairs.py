"""Optional data quality repairs and their impact on the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.functions.fields import ISO_DATE, SLASH_DATE, DateFormat, date_time, quoted
from legwork.functions.measures import valid_occupancy_or_null, positive_or_null, total
from legwork.operators.cleaning import clean_flights
from legwork.operators.features import engineer_flights, flown_legs
from legwork.operators.kpis import compare_route_kpis
from legwork.operators.ordered import compute_interpolated_quantiles
from legwork.operators.routes import ROUTE_KEY
from legwork.operators.skew import skew_join
from legwork.period import DEFAULT_QUARTER, Quarter


def compute_recovered_volume(
    raw_flights: DataFrame,
    quarter: Quarter = DEFAULT_QUARTER,
    extra_formats: Sequence[DateFormat] = (SLASH_DATE,),
) -> DataFrame:
    """Return before and after volumes for routes that gain flown legs from extra date formats."""
    version_flags = {"before": date_time("fl_date").isNotNull(), "after": F.lit(True)}
    legs = clean_flights(
        raw_flights.withColumns(version_flags), quarter, (ISO_DATE, *extra_formats)
    )
    return (
        compare_route_kpis(flown_legs(engineer_flights(legs)))
        .where("legs_after > legs_before")
        .drop("on_time_before", "on_time_after")
    )


def compute_duplicate_ticket_impact(tickets: DataFrame) -> DataFrame:
    """Compute each route's ticket count and revenue before and after deduplication.

    Tickets are duplicates if they match on all cleaned columns except `received_at`.
    """
    dedup_cols = [quoted(name) for name in tickets.columns if name != "received_at"]
    distinct_tickets = tickets.groupBy(*dedup_cols).agg(F.count("*").alias("copies"))
    return distinct_tickets.groupBy(ROUTE_KEY).agg(
        F.sum("copies").alias("ticket_count"),
        F.count("*").alias("distinct_tickets"),
        total(F.col("copies") * F.col("itinerary_revenue")).alias("total_revenue"),
        total("itinerary_revenue").alias("distinct_revenue"),
    )


def impute_leg_values(flown_legs: DataFrame) -> DataFrame:
    """Return legs with a missing or invalid distance or occupancy, imputed with the route median."""
    measures = ["distance", "occupancy_rate"]
    sanitized_legs = flown_legs.select(
        "leg_id",
        ROUTE_KEY,
        positive_or_null("distance").alias("distance"),
        valid_occupancy_or_null().alias("occupancy_rate"),
    )
    observations = sanitized_legs.unpivot(ROUTE_KEY, measures, "measure", "reading")
    medians = (
        compute_interpolated_quantiles(
            observations, [ROUTE_KEY, "measure"], "reading", {"median": 0.5}
        )
        .groupBy(ROUTE_KEY)
        .agg(
            F.max("row_count").alias("route_legs"),
            *(
                F.max(F.when(F.col("measure") == name, F.col("median"))).alias(
                    f"median_{name}"
                )
                for name in measures
            ),
        )
    )
    legs_to_impute = sanitized_legs.where("distance IS NULL OR occupancy_rate IS NULL")
    return skew_join(legs_to_impute, medians, [ROUTE_KEY], "route_legs").select(
        "leg_id",
        ROUTE_KEY,
        *(F.coalesce(name, f"median_{name}").alias(name) for name in measures),
        F.isnull("distance").alias("distance_was_bad"),
        F.isnull("occupancy_rate").alias("occupancy_was_bad"),
    )
