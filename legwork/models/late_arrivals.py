"""Predict the probability of a late arrival from a leg's schedule features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions.measures import clip
from legwork.functions.times import departure_minute_of_day, flight_day
from legwork.models.linear import ModelTerms, fit_additive
from legwork.operators.routes import ROUTE_KEY

_CODES = ("op_carrier", "origin", "dest", ROUTE_KEY)


def predict_late_arrival_risk(
    historical_legs: DataFrame, planned_legs: DataFrame
) -> DataFrame:
    """Train on the flown legs in `historical_legs` and add `late_probability` to `planned_legs`.

    The log-odds are additive in departure hour, weekday, distance, carrier, airports and route.
    Outcome columns of planned legs are not used. With no training data, the probability is 0.5.
    """
    features = _schedule_features()
    is_late = (~F.col("on_time_arr")).cast("double")
    training_df = (
        historical_legs.withColumns(features)
        .groupBy(*features, *_CODES)
        .agg(F.avg(is_late).alias("label"), F.count("*").alias("weight"))
    )
    model = fit_additive(
        training_df,
        ModelTerms([], list(features), _CODES, prior_rows=20, logistic=True),
    )
    if model is None:
        return planned_legs.withColumn("late_probability", F.lit(0.5))
    late_probability = F.col("prediction").alias("late_probability")
    return model.predict(planned_legs.withColumns(features)).select(
        *planned_legs.columns, late_probability
    )


def _schedule_features() -> dict[str, Column]:
    features = {
        "departure_hour": F.floor(departure_minute_of_day() / 60),
        "weekday": F.weekday(flight_day()),
        "distance_band": F.floor(clip(F.log2("distance"), 0, 14)),
    }
    return {name: feature.cast("string") for name, feature in features.items()}
