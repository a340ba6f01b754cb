"""Forecast the earnings of nonstop service in markets currently served only by connections.

Peer markets have a similar distance, similar airport sizes and the same domestic status. A
log-linear gravity model on these features is fitted to two populations. Markets with nonstop
service give the expected performance of a peer route. Markets without it give the baseline
connecting demand, which shows whether a market outperforms its peers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions.measures import (
    OCCUPANCY_BOUNDS,
    clip,
    finite_or_null,
    valid_occupancy_or_null,
    positive_or_null,
    total,
)
from legwork.functions.routes import is_valid_route, split_route
from legwork.operators.airports import with_airport_details
from legwork.operators.network import two_way_legs
from legwork.operators.routes import ROUTE_KEY
from legwork.sources.storage import checkpoint_table

_FEATURES = ["log_miles", "log_smaller_end", "log_larger_end", "is_domestic"]

# Ridge penalty, as an equivalent number of markets. Stabilizes fits on small samples.
_PRIOR_MARKETS = 20

# Ticket count at which a market's log-revenue residual against its peers is shrunk by half.
_PRIOR_TICKETS = 10


def aggregate_market_demand(
    tickets: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate round-trip `tickets`, `passengers`, `revenue` and one-way `miles` per market."""
    return tickets.groupBy(ROUTE_KEY, *group_cols).agg(
        F.count("*").alias("tickets"),
        total(positive_or_null("passengers")).alias("passengers"),
        total("itinerary_revenue").alias("revenue"),
        (F.avg(positive_or_null("distance")) / 2).alias("miles"),
    )


def build_market_profiles(
    flown_legs: DataFrame, demand: DataFrame, airports: DataFrame
) -> DataFrame:
    """Add nonstop service metrics and model features to the output of `aggregate_market_demand`.

    A missing log distance is imputed with the mean across markets.
    """
    code_a, code_b = split_route()
    demand = checkpoint_table(demand).where(is_valid_route() & (code_a != code_b))
    direction_stats = flown_legs.groupBy(ROUTE_KEY, "leg_dir").agg(
        F.count("*").alias("legs"),
        F.avg(valid_occupancy_or_null()).alias("load_factor"),
    )
    nonstop_stats = checkpoint_table(
        direction_stats.groupBy(ROUTE_KEY).agg(
            two_way_legs().alias("round_trips"),
            F.avg("load_factor").alias("load_factor"),
        )
    )
    # One row per valid airport code.
    airport_sizes = (
        demand.select(F.explode(F.array(code_a, code_b)).alias("code"), "tickets")
        .groupBy("code")
        .agg(F.sum("tickets"))
    )

    log_miles = F.log(finite_or_null("miles"))
    markets = with_airport_details(demand, airports)
    for endpoint, code in (("a", code_a), ("b", code_b)):
        size_lookup = F.broadcast(
            airport_sizes.toDF(f"code_{endpoint}", f"size_{endpoint}")
        )
        markets = markets.join(size_lookup, code == F.col(f"code_{endpoint}"))
    # Exclude the market's own tickets from the airport size to avoid target leakage.
    log_sizes = [
        F.log1p(F.col(f"size_{endpoint}") - F.col("tickets")) for endpoint in "ab"
    ]
    return markets.join(nonstop_stats, ROUTE_KEY, "left").select(
        *demand.columns,
        "city_a",
        "city_b",
        "round_trips",
        "load_factor",
        F.coalesce(log_miles, demand.agg(F.avg(log_miles)).scalar(), F.lit(0.0)).alias(
            "log_miles"
        ),
        F.log(finite_or_null("revenue")).alias("log_revenue"),
        F.least(*log_sizes).alias("log_smaller_end"),
        F.greatest(*log_sizes).alias("log_larger_end"),
        F.col("domestic").eqNullSafe(True).cast("double").alias("is_domestic"),
    )


def with_peer_estimates(markets: DataFrame, training_df: DataFrame) -> DataFrame:
    """Add peer-market estimates to `markets`, fitted on the market profiles in `training_df`."""
    is_established = F.col("round_trips") > 0
    is_unserved = F.isnull("round_trips")
    labels = {
        "peer_log_revenue": F.when(is_established, F.col("log_revenue")),
        "peer_log_round_trips": F.when(is_established, F.log("round_trips")),
        "peer_load_factor": F.when(is_established, F.col("load_factor")),
        "peer_log_connecting_revenue": F.when(is_unserved, F.col("log_revenue")),
    }
    features = list(map(F.col, _FEATURES))
    return markets.withColumns(
        {
            name: ridge_estimate(training_df, label, features, _PRIOR_MARKETS)
            for name, label in labels.items()
        }
    )


def ridge_estimate(
    training_df: DataFrame, label: Column, features: Sequence[Column], prior_rows: float
) -> Column:
    """Fit a ridge regression of `label` on `features` and return its prediction expression.

    The result is null if no training row is complete. The penalty is equivalent to `prior_rows` rows.
    """
    feature_cols = [f"input{i}" for i in range(len(features))]
    complete_df = (
        training_df.select(label, *features).toDF("label", *feature_cols).dropna()
    )
    if not (row_count := complete_df.count()):
        return F.lit(None).cast("double")
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(complete_df)
    model = LinearRegression(solver="normal", regParam=prior_rows / row_count).fit(
        assembled_df
    )
    terms = (
        feature * float(coefficient)
        for feature, coefficient in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def forecast_new_routes(
    profiles: DataFrame, cost_per_mile: float, aircraft_cost: float
) -> DataFrame:
    """Forecast revenue, load factor, profit and payback for each market without nonstop service.

    Flight frequency is taken from peer routes. Revenue is peer revenue scaled by the market's
    relative connecting demand, floored at its current revenue. Payback is null for unprofitable
    routes. `basis` records which inputs a forecast uses in addition to airport sizes.
    """
    profiles = checkpoint_table(profiles)
    residual_weight = F.col("tickets") / (F.col("tickets") + _PRIOR_TICKETS)
    residual = F.col("log_revenue") - F.col("peer_log_connecting_revenue")
    predicted_revenue = F.exp(
        F.col("peer_log_revenue") + F.coalesce(residual_weight * residual, F.lit(0.0))
    )
    revenue = F.greatest(predicted_revenue, finite_or_null("revenue"))
    has_demand = F.isnotnull("log_revenue")
    has_distance = finite_or_null("miles").isNotNull()
    basis = (
        F.when(F.isnull("peer_log_revenue"), "no_similar_route")
        .when(
            has_demand,
            F.when(has_distance, "demand_and_length").otherwise("demand_only"),
        )
        .otherwise(F.when(has_distance, "length_only").otherwise("airports_only"))
    )
    round_trips = F.exp("peer_log_round_trips")
    forecast = with_peer_estimates(
        profiles.where("round_trips IS NULL"), profiles
    ).select(
        ROUTE_KEY,
        "city_a",
        "city_b",
        "miles",
        basis.alias("basis"),
        F.col("passengers").alias("connecting_passengers"),
        F.col("revenue").alias("connecting_revenue"),
        round_trips.alias("forecast_round_trips"),
        clip(F.col("peer_load_factor"), *OCCUPANCY_BOUNDS).alias(
            "forecast_load_factor"
        ),
        revenue.alias("forecast_revenue"),
        (round_trips * F.exp("log_miles") * (2 * cost_per_mile)).alias("forecast_cost"),
    )
    return with_payback(forecast, aircraft_cost)


def with_payback(forecast: DataFrame, aircraft_cost: float) -> DataFrame:
    """Set the forecast profit and the aircraft payback period, in round trips and quarters."""
    profit = F.col("forecast_revenue") - F.col("forecast_cost")
    payback_quarters = F.when(profit > 0, aircraft_cost / profit)
    return forecast.withColumns(
        {
            "forecast_profit": profit,
            "round_trips_to_breakeven": payback_quarters
            * F.col("forecast_round_trips"),
            "quarters_to_breakeven": payback_quarters,
        }
    )
