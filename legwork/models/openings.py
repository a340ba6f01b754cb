"""Backtest and calibrate the new-route forecast against routes that opened during the quarter.

Existing routes and connecting demand cannot show how much demand nonstop service itself
stimulates. Past openings can, so they are used for both validation and calibration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions import fields
from legwork.functions.measures import (
    OCCUPANCY_BOUNDS,
    clip,
    finite_or_null,
    valid_occupancy_or_null,
    pooled_rate,
    total,
)
from legwork.functions.routes import is_valid_airport_code, round_trip_id
from legwork.functions.times import in_quarter
from legwork.models.new_routes import aggregate_market_demand, ridge_estimate
from legwork.operators.routes import ROUTE_KEY
from legwork.period import Quarter

_PRIOR_OPENINGS = 5


def get_opening_dates(announcements: DataFrame, quarter: Quarter) -> DataFrame:
    """Return the earliest `opening_day` of each route announced to open in the quarter."""
    origin = fields.code("origin")
    dest = fields.code("destination")
    day = fields.date_time("opening_date").cast("date")
    is_valid = (
        is_valid_airport_code(origin)
        & is_valid_airport_code(dest)
        & (origin != dest)
        & in_quarter(day, quarter)
    )
    by_route = announcements.where(is_valid).groupBy(
        round_trip_id(origin, dest).alias(ROUTE_KEY)
    )
    return by_route.agg(F.min(day).alias("opening_day"))


def aggregate_daily_demand(
    tickets: DataFrame, openings: DataFrame, quarter: Quarter
) -> DataFrame:
    """Aggregate market demand per opening and travel date, with an `is_open` flag.

    Passengers and revenue are scaled to a full quarter separately for the pre-opening and
    post-opening periods. The opening day counts as post-opening.
    """
    day = fields.date_time("travel_date").cast("date")
    daily_demand = aggregate_market_demand(
        tickets.where(in_quarter(day, quarter)).withColumn("day", day), ["day"]
    )
    is_open = F.col("day") >= F.col("opening_day")
    quarter_days = (quarter.end - quarter.start).days
    days_before = F.datediff("opening_day", F.lit(str(quarter.start)))
    scale = quarter_days / F.when(is_open, quarter_days - days_before).otherwise(
        days_before
    )
    scaled_cols = {name: F.col(name) * scale for name in ("passengers", "revenue")}
    return daily_demand.join(openings, ROUTE_KEY).withColumns(
        {"is_open": is_open, **scaled_cols}
    )


def aggregate_pre_opening_demand(daily_demand: DataFrame) -> DataFrame:
    """Roll up pre-opening demand per market, with the same columns as `aggregate_market_demand`."""
    tickets_with_distance = F.when(F.isnotnull("miles"), F.col("tickets"))
    return (
        daily_demand.where("NOT is_open")
        .groupBy(ROUTE_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("tickets", "passengers", "revenue")),
            pooled_rate(F.col("miles") * F.col("tickets"), tickets_with_distance).alias(
                "miles"
            ),
        )
    )


def compute_opening_actuals(
    daily_demand: DataFrame, flown_legs: DataFrame, openings: DataFrame
) -> DataFrame:
    """Return each route's post-opening quarterly revenue and load factor, null where unavailable."""
    revenue = (
        daily_demand.where("is_open")
        .groupBy(ROUTE_KEY)
        .agg(total("revenue").alias("actual_revenue"))
    )
    occupancy = flown_legs.groupBy(ROUTE_KEY).agg(
        F.avg(valid_occupancy_or_null()).alias("actual_load_factor")
    )
    return openings.join(revenue, ROUTE_KEY, "left").join(occupancy, ROUTE_KEY, "left")


def calibrate_estimates(backtest: DataFrame) -> tuple[Column, Column]:
    """Return calibrated revenue and load factor expressions.

    `backtest` holds past forecasts with their actuals from `compute_opening_actuals`. Each estimate
    falls back to the original forecast if the market has no revenue or there is no training data.
    """
    revenue_features = [
        F.log(finite_or_null(name))
        for name in ("forecast_revenue", "connecting_revenue")
    ]
    log_revenue = ridge_estimate(
        backtest,
        F.log(finite_or_null("actual_revenue")),
        revenue_features,
        _PRIOR_OPENINGS,
    )
    load_features = [*revenue_features, F.col("forecast_load_factor")]
    load_factor = ridge_estimate(
        backtest, F.col("actual_load_factor"), load_features, _PRIOR_OPENINGS
    )
    return (
        F.coalesce(F.exp(log_revenue), "forecast_revenue"),
        F.coalesce(clip(load_factor, *OCCUPANCY_BOUNDS), "forecast_load_factor"),
    )


def with_held_out_calibration(backtest: DataFrame) -> DataFrame:
    """Add out-of-fold calibrated estimates for each opening, using a two-fold split by route."""
    in_first_fold = F.xxhash64(ROUTE_KEY) % 2 == 0
    fold_estimates = (
        calibrate_estimates(backtest.where(is_train))
        for is_train in (~in_first_fold, in_first_fold)
    )
    estimates = (
        F.when(in_first_fold, first).otherwise(second)
        for first, second in zip(*fold_estimates)
    )
    return backtest.withColumns(
        dict(zip(("calibrated_revenue", "calibrated_load_factor"), estimates))
    )
