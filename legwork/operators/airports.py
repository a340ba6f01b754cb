"""Airport-level metrics and lookups against the airport reference table.

The reference table contains duplicate codes, so it is always deduplicated before a join. Legs and
tickets are pre-aggregated to avoid data skew on hub airports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.functions.fields import MISSING_CODE
from legwork.functions.measures import total
from legwork.functions.routes import (
    is_valid_airport_code,
    is_valid_route,
    is_well_formed,
    split_route,
)
from legwork.operators.features import is_flown
from legwork.operators.shaping import union_tables
from legwork.operators.skew import first_per_group

UNKNOWN_STATE = "unknown"


def deduplicate_airports(airports: DataFrame) -> DataFrame:
    """Keep the first row per valid IATA code, ordered by name, city, state and country."""
    sort_order = [
        F.asc_nulls_last(name) for name in ("airport", "city", "state", "country")
    ]
    return first_per_group(
        airports.where(is_valid_airport_code("iata_code")), ["iata_code"], sort_order
    )


def with_airport_details(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Filter to valid routes and add each endpoint's name and city, plus a `domestic` flag."""
    unique_airports = deduplicate_airports(airports)
    enriched = routes.where(is_valid_route())
    for endpoint, code in zip("ab", split_route()):
        lookup_cols = ("iata_code", "airport", "city", "country")
        lookup = unique_airports.select(
            *(F.col(name).alias(f"{name}_{endpoint}") for name in lookup_cols)
        )
        enriched = enriched.join(lookup, code == F.col(f"iata_code_{endpoint}"), "left")
    is_domestic = F.col("country_a") == F.col("country_b")
    return enriched.select(
        *routes.columns,
        "airport_a",
        "city_a",
        "airport_b",
        "city_b",
        is_domestic.alias("domestic"),
    )


def find_unknown_codes(
    legs: DataFrame, tickets: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return codes in legs or tickets that are missing from `airports`, with usage counts."""
    endpoint_code = F.explode(F.array("origin", "dest")).alias("airport_code")
    endpoints = union_tables(
        {"leg": legs.select(endpoint_code), "ticket": tickets.select(endpoint_code)},
        "user",
    )
    usage_counts = endpoints.groupBy("airport_code").agg(
        *(
            F.count_if(F.col("user") == source).alias(f"{source}_uses")
            for source in ("leg", "ticket")
        )
    )
    known_codes = airports.select(F.col("iata_code").alias("airport_code")).distinct()
    return (
        usage_counts.where(F.col("airport_code") != MISSING_CODE)
        .join(known_codes, "airport_code", "left_anti")
        .withColumn("well_formed", is_well_formed("airport_code"))
    )


def state_pair_revenue(tickets: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate tickets, passengers and revenue by origin and destination state.

    An airport's state is unknown unless its code maps to exactly one distinct state.
    """
    states = (
        airports.where(F.col("iata_code") != MISSING_CODE)
        .groupBy("iata_code")
        .agg(F.when(F.min("state") == F.max("state"), F.min("state")))
    )
    markets = tickets.groupBy("origin", "dest").agg(
        F.count("*").alias("ticket_count"),
        total("passengers").alias("total_passengers"),
        total("itinerary_revenue").alias("total_revenue"),
    )
    for endpoint in ("origin", "dest"):
        markets = markets.join(
            states.toDF(endpoint, f"{endpoint}_state"), endpoint, "left"
        )
    state_cols = ["origin_state", "dest_state"]
    metric_cols = ("ticket_count", "total_passengers", "total_revenue")
    filled_df = markets.fillna(UNKNOWN_STATE, state_cols)
    return filled_df.groupBy(*state_cols).agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )


def airport_scorecard(legs: DataFrame) -> DataFrame:
    """Compute departures, arrivals, cancellations, destinations and on-time rates per valid code."""
    flown = is_flown(legs)
    pair_counts = legs.groupBy("origin", "dest").agg(
        F.count_if(flown).alias("flown"),
        F.count_if(~flown).alias("cancelled"),
        F.count_if(flown & F.col("on_time_dep")).alias("left_on_time"),
        F.count_if(flown & F.col("on_time_arr")).alias("arrived_on_time"),
    )
    endpoints = pair_counts.select(
        "*", F.posexplode(F.array("origin", "dest")).alias("end", "airport_code")
    )

    is_outbound = F.col("end") == 0
    is_inbound = F.col("end") == 1
    departures, cancellations, on_time_departures = (
        total(F.when(is_outbound, F.col(name)))
        for name in ("flown", "cancelled", "left_on_time")
    )
    arrivals, on_time_arrivals = (
        total(F.when(is_inbound, F.col(name))) for name in ("flown", "arrived_on_time")
    )
    is_served_dest = (
        (F.col("flown") > 0)
        & is_valid_airport_code("dest")
        & (F.col("dest") != F.col("origin"))
    )
    return (
        endpoints.where(is_valid_airport_code("airport_code"))
        .groupBy("airport_code")
        .agg(
            departures.alias("departures"),
            arrivals.alias("arrivals"),
            cancellations.alias("cancelled_departures"),
            F.count_if(is_outbound & is_served_dest).alias("destinations"),
            F.try_divide(on_time_departures, departures).alias("on_time_dep_rate"),
            F.try_divide(on_time_arrivals, arrivals).alias("on_time_arr_rate"),
        )
    )
