"""Fare statistics and outliers per route, from round-trip tickets. All quantiles are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.functions.measures import ROUNDING_TOLERANCE, pooled_rate
from legwork.operators.ordered import (
    compute_interpolated_quantiles,
    compute_value_distribution,
    weighted_quantile,
)
from legwork.operators.routes import ROUTE_KEY
from legwork.operators.skew import skew_join


def compute_fare_percentiles(tickets: DataFrame) -> DataFrame:
    """Compute the passenger-weighted mean, median and quartiles of positive fares per route."""
    paid_tickets = tickets.where("passengers > 0 AND itin_fare > 0")
    fares = compute_value_distribution(
        paid_tickets, [ROUTE_KEY], "itin_fare", weight="passengers"
    )
    return fares.groupBy(ROUTE_KEY).agg(
        F.sum("weight").alias("total_passengers"),
        pooled_rate(F.col("weight") * F.col("value"), "weight").alias("mean_fare"),
        *(
            weighted_quantile(percent / 100).alias(f"fare_p{percent}")
            for percent in (25, 50, 75)
        ),
    )


def fare_outliers(
    tickets: DataFrame, iqr_multiplier: float = 3.0, min_tickets: int = 10
) -> DataFrame:
    """Return tickets priced more than `iqr_multiplier` interquartile ranges outside the quartiles.

    Routes with fewer than `min_tickets` fares are skipped because their quartiles are unreliable.
    A fare exactly on a bound is not an outlier.
    """
    fares = tickets.select("itin_id", ROUTE_KEY, "itin_fare")
    return with_outlier_side(fares, iqr_multiplier, min_tickets).where(
        "side IS NOT NULL"
    )


def with_outlier_side(
    tickets: DataFrame, iqr_multiplier: float = 3.0, min_tickets: int = 10
) -> DataFrame:
    """Add route quartiles and the outlier `side` (low, high or null). See `fare_outliers`."""
    priced_tickets = tickets.where("itin_fare IS NOT NULL")
    probabilities = {"lower_quartile": 0.25, "upper_quartile": 0.75}
    quartiles = compute_interpolated_quantiles(
        priced_tickets, [ROUTE_KEY], "itin_fare", probabilities
    )
    eligible_routes = quartiles.where(F.col("row_count") >= min_tickets)

    fare, q1, q3 = map(F.col, ("itin_fare", *probabilities))
    margin = (q3 - q1) * iqr_multiplier + F.greatest(
        F.abs(q1), F.abs(q3)
    ) * ROUNDING_TOLERANCE
    side = F.when(fare < q1 - margin, "low").when(fare > q3 + margin, "high")
    with_quartiles = skew_join(
        tickets, eligible_routes, [ROUTE_KEY], "row_count", "left"
    )
    return with_quartiles.select(*tickets.columns, *probabilities, side.alias("side"))
