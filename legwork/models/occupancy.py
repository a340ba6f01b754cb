"""Forecast each route's daily load factor.

The model is a per-route baseline plus a weekday effect and a linear trend shared by all routes.
Pooling these terms lets routes with few legs use the network-wide pattern.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.functions.measures import (
    OCCUPANCY_BOUNDS,
    clip,
    valid_occupancy_or_null,
    pooled_rate,
)
from legwork.functions.times import flight_day
from legwork.operators.routes import ROUTE_KEY
from legwork.sources.storage import checkpoint_table

_DAYS_PER_WEEK = 7


def compute_daily_load_factors(flown_legs: DataFrame) -> DataFrame:
    """Return the mean (`load`) and count (`legs`) of valid occupancy rates per route and day."""
    occupancy = valid_occupancy_or_null()
    return (
        flown_legs.groupBy(ROUTE_KEY, flight_day().alias("flight_day"))
        .agg(F.avg(occupancy).alias("load"), F.count(occupancy).alias("legs"))
        .where("legs > 0")
    )


def forecast_load_factors(
    flown_legs: DataFrame, start_date: date, days: int = 14, prior_legs: float = 1.0
) -> DataFrame:
    """Return each route's `forecast_load` for `days` days from `start_date`, fitted on earlier days.

    `actual_load` is included for comparison where available. Each route's baseline is shrunk
    toward the network baseline, with a prior weight of `prior_legs` legs.
    """
    daily_loads = checkpoint_table(compute_daily_load_factors(flown_legs))
    start = F.lit(start_date.isoformat()).cast("date")
    history = daily_loads.where(F.col("flight_day") < start)
    calendar_effect = _calendar_effect(history, F.datediff("flight_day", start))

    legs = F.col("legs")
    route_totals = history.groupBy(ROUTE_KEY).agg(
        F.sum(legs * (F.col("load") - calendar_effect)).alias("seats"),
        F.sum(legs).alias("legs"),
    )
    network_baseline = route_totals.agg(pooled_rate("seats", "legs")).scalar()
    route_baseline = (F.col("seats") + network_baseline * prior_legs) / (
        legs + prior_legs
    )

    actuals = daily_loads.where(F.col("flight_day") >= start).drop("legs")
    return (
        route_totals.select(ROUTE_KEY, route_baseline.alias("level"))
        .withColumn(
            "flight_day", F.explode(F.sequence(start, F.date_add(start, days - 1)))
        )
        .join(
            actuals.withColumnRenamed("load", "actual_load"),
            [ROUTE_KEY, "flight_day"],
            "left",
        )
        .withColumn(
            "forecast_load", clip(F.col("level") + calendar_effect, *OCCUPANCY_BOUNDS)
        )
        .drop("level")
    )


def _calendar_effect(history: DataFrame, day_offset: Column) -> Column:
    """Estimate the weekday effect and linear trend to add to each route's baseline.

    Inputs are demeaned within each route so that the daily route mix does not bias the estimates.
    """
    route_window = Window.partitionBy(ROUTE_KEY)
    legs = F.col("legs")
    weekday = F.weekday("flight_day")

    def demean_by_route(value: Column) -> Column:
        return value - F.sum(legs * value).over(route_window) / F.sum(legs).over(
            route_window
        )

    demeaned = history.select(
        weekday.alias("weekday"),
        legs,
        demean_by_route(F.col("load")).alias("load"),
        demean_by_route(day_offset).alias("day"),
    )
    terms = ("1", "load", "day", "day * load", "day * day")
    sums = np.zeros((_DAYS_PER_WEEK, len(terms)))
    weekday_sums = demeaned.groupBy("weekday").agg(
        *(F.expr(f"sum(legs * {term})") for term in terms)
    )
    for index, *values in weekday_sums.collect():
        sums[index] = values

    # Weighted least squares of load (y) on day (x), with one intercept per weekday and a common slope.
    weight, sum_y, sum_x, sum_xy, sum_xx = sums.T
    weight = np.maximum(weight, 1)
    trend = (sum_xy - sum_x * sum_y / weight).sum() / max(
        (sum_xx - sum_x * sum_x / weight).sum(), 1
    )
    weekday_effects = (sum_y - trend * sum_x) / weight
    return F.get(F.lit(weekday_effects.tolist()), weekday) + day_offset * float(trend)
