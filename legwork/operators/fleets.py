"""Compute peak concurrent aircraft per route and the breakeven point for that fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwork.functions.measures import clip_to_finite
from legwork.functions.routes import round_trip_id
from legwork.functions.times import MINUTES_PER_DAY, epoch_minute_to_timestamp
from legwork.operators.routes import ROUTE_KEY

# Safe cap on duration: a leg this long already overlaps every later departure in its quarter.
_LONGEST_QUARTER_MINUTES = 92 * MINUTES_PER_DAY


def compute_peak_aircraft(timed_legs: DataFrame) -> DataFrame:
    """Return each route's `timed_legs` count, peak concurrent legs and earliest peak time.

    A leg is active from scheduled departure (inclusive) to scheduled arrival (exclusive). Events
    are pre-aggregated by minute, so the date range bounds each route's window partition.
    """
    # Departures fall on whole minutes, so rounding arrivals up does not affect overlaps.
    duration = F.ceil(F.least("crs_elapsed_time", F.lit(_LONGEST_QUARTER_MINUTES)))
    events = F.posexplode(F.array("minute", F.col("minute") + duration)).alias(
        "ends", "moment"
    )
    departures = F.count_if(F.col("ends") == 0)
    arrivals = F.count_if(F.col("ends") == 1)
    active_count = F.sum("change").over(Window.partitionBy(ROUTE_KEY).orderBy("moment"))
    first_peak_minute = F.min_by("moment", F.struct(-F.col("under_way"), "moment"))
    return (
        timed_legs.where("origin != dest AND crs_elapsed_time > 0")
        .select(round_trip_id().alias(ROUTE_KEY), events)
        .groupBy(ROUTE_KEY, "moment")
        .agg(departures.alias("departing"), (departures - arrivals).alias("change"))
        .withColumn("under_way", active_count)
        .groupBy(ROUTE_KEY)
        .agg(
            F.sum("departing").alias("timed_legs"),
            F.max("under_way").alias("peak_aircraft"),
            epoch_minute_to_timestamp(first_peak_minute).alias("peak_at"),
        )
    )


def with_fleet_breakeven(peaks: DataFrame, breakevens: DataFrame) -> DataFrame:
    """Add each route's fleet breakeven: peak aircraft times breakeven round trips per aircraft."""
    trips = clip_to_finite(F.col("peak_aircraft") * F.col("round_trips_to_breakeven"))
    return peaks.join(breakevens, ROUTE_KEY).select(
        *peaks.columns, trips.alias("fleet_round_trips_to_breakeven")
    )
