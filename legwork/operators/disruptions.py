"""Detect episodes of cancellations and long delays at each airport."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwork.functions.routes import is_valid_airport_code
from legwork.functions.times import departure_epoch_minute
from legwork.operators.features import is_flown
from legwork.operators.skew import skew_join

LONG_DELAY_MINUTES = 60
EPISODE_GAP_MINUTES = 120


def find_disruptions(
    legs: DataFrame, delay_threshold: float = LONG_DELAY_MINUTES
) -> DataFrame:
    """Return the origin, scheduled departure `minute` and ID of cancelled or long-delayed legs."""
    return (
        legs.where(~is_flown(legs) | (F.col("dep_delay") >= delay_threshold))
        .select("origin", departure_epoch_minute().alias("minute"), "leg_id")
        .where(is_valid_airport_code("origin") & F.isnotnull("minute"))
    )


def sessionize_disruptions(
    disruptions: DataFrame, max_gap: int = EPISODE_GAP_MINUTES
) -> DataFrame:
    """Group each origin's disruptions into sessions with gaps of at most `max_gap` minutes.

    The window runs over distinct minutes, so the date range bounds its partition size. Individual
    legs, which can be heavily skewed toward hubs, are assigned to sessions with a salted join.
    """
    window = Window.partitionBy("origin").orderBy("minute")
    is_same_session = (
        F.col("minute") - F.lag("minute").over(window) <= max_gap
    ).eqNullSafe(True)
    session_minutes = (
        disruptions.groupBy("origin", "minute")
        .agg(F.count("*").alias("legs"))
        .withColumn("opening", F.when(~is_same_session, F.col("minute")))
        .withColumn("first_minute", F.max("opening").over(window))
    )
    return (
        skew_join(disruptions, session_minutes, ["origin", "minute"], "legs")
        .groupBy("origin", "first_minute")
        .agg(
            F.max("minute").alias("last_minute"),
            F.count_distinct("leg_id").alias("disrupted_legs"),
        )
    )
