"""Route-level volume, revenue, on-time performance and profit.

Legs and tickets are partially aggregated before the shuffle, so even a route with a third of all
rows does not cause skew. The only join is between two DataFrames with one row per route. `by` lists
additional grouping columns, such as the carrier or the quarter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions.measures import pooled_rate, positive_or_null, total

ROUTE_KEY = "round_trip_id"

SUMMARY_SCHEMA = (
    "round_trip_id string, completed_round_trips bigint, total_revenue double, "
    "on_time_arr_rate double, operating_cost double, operating_profit double"
)


def aggregate_legs_by_direction(
    flown_legs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate flown `legs`, `on_time_legs` and `miles` by route and direction."""
    return flown_legs.groupBy(*by, ROUTE_KEY, "leg_dir").agg(
        F.count("*").alias("legs"),
        F.count_if("on_time_arr").alias("on_time_legs"),
        total(_miles(flown_legs)).alias("miles"),
    )


def aggregate_route_volume(
    direction_totals: DataFrame,
    by: Sequence[str] = (),
    require_both_directions: bool = False,
) -> DataFrame:
    """Aggregate completed round trips, on-time arrival rate, legs and miles by route.

    The round-trip count is the minimum leg count across the directions present in the data. A route
    flown in only one direction therefore gets its full leg count, or 0 if
    `require_both_directions` is set.
    """
    round_trips = F.min("legs")
    if require_both_directions:
        round_trips = F.when(F.count("*") > 1, round_trips).otherwise(0)
    return direction_totals.groupBy(*by, ROUTE_KEY).agg(
        round_trips.alias("completed_round_trips"),
        pooled_rate("on_time_legs", "legs").alias("on_time_arr_rate"),
        F.sum("legs").alias("legs"),
        F.sum("miles").alias("miles"),
    )


def route_revenue(tickets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum round-trip ticket revenue by route. `total_revenue` is 0 if no ticket has a fare."""
    return tickets.groupBy(*by, ROUTE_KEY).agg(
        total("itinerary_revenue").alias("total_revenue")
    )


def aggregate_route_sales(tickets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate round-trip tickets into `ticket_count` and `total_revenue` by route."""
    return tickets.groupBy(*by, ROUTE_KEY).agg(
        F.count("*").alias("ticket_count"),
        total("itinerary_revenue").alias("total_revenue"),
    )


def cost_per_mile(rate: float) -> Column:
    """Build an operating cost expression for `summarize_routes` from a flat rate per mile."""
    return F.col("miles") * rate


def summarize_routes(
    volume: DataFrame,
    revenue: DataFrame,
    by: Sequence[str] = (),
    operating_cost: Column | float = 0.0,
) -> DataFrame:
    """Join the route volume and revenue aggregates, returning one row per flown route.

    Routes without tickets have null revenue, which is treated as 0 when computing profit.
    `operating_cost` is a fixed amount per route or an expression over the columns of `volume`. It
    excludes the aircraft purchase price.
    """
    cost = F.lit(operating_cost).cast("double")
    return volume.join(revenue, [*by, ROUTE_KEY], "left").select(
        *by,
        ROUTE_KEY,
        "completed_round_trips",
        "total_revenue",
        "on_time_arr_rate",
        cost.alias("operating_cost"),
        (F.coalesce("total_revenue", F.lit(0.0)) - cost).alias("operating_profit"),
    )


def route_summary(
    flown_legs: DataFrame,
    tickets: DataFrame,
    by: Sequence[str] = (),
    operating_cost: Column | float = 0.0,
) -> DataFrame:
    """Build the route summary directly from flown legs and round-trip tickets."""
    volume = aggregate_route_volume(aggregate_legs_by_direction(flown_legs, by), by)
    return summarize_routes(volume, route_revenue(tickets, by), by, operating_cost)


def with_operating_margin(summary: DataFrame) -> DataFrame:
    """Add `operating_margin` (profit / revenue), which is null for routes without revenue."""
    return summary.withColumn(
        "operating_margin", F.try_divide("operating_profit", "total_revenue")
    )


def aggregate_route_totals(
    flown_legs: DataFrame, tickets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute additive totals for updating the route summary incrementally.

    Leg totals have one row per route and direction. Ticket totals have one row per route, with a
    null direction. Only one aggregation is used, so both inputs can be streaming DataFrames.
    """
    leg_metrics = flown_legs.select(
        *by,
        ROUTE_KEY,
        "leg_dir",
        F.lit(1).alias("legs"),
        F.col("on_time_arr").cast("int").alias("on_time_legs"),
        _miles(flown_legs).alias("miles"),
    )
    revenue = tickets.select(
        *by, ROUTE_KEY, F.col("itinerary_revenue").alias("total_revenue")
    )
    return merge_totals(leg_metrics, revenue, by)


def merge_totals(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum two sets of route totals (see `aggregate_route_totals`) by route and direction."""
    combined = left.unionByName(right, allowMissingColumns=True)
    sums = [
        total(name).alias(name)
        for name in ("legs", "on_time_legs", "miles", "total_revenue")
    ]
    return combined.groupBy(*by, ROUTE_KEY, "leg_dir").agg(*sums)


def summarize_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the route summary from the stored output of `aggregate_route_totals`."""
    volume = aggregate_route_volume(totals.where("leg_dir IS NOT NULL"), by)
    revenue = totals.where("leg_dir IS NULL").select(*by, ROUTE_KEY, "total_revenue")
    return summarize_routes(volume, revenue, by)


def _miles(flown_legs: DataFrame) -> Column:
    return (
        positive_or_null("distance") if "distance" in flown_legs.columns else F.lit(0.0)
    )
