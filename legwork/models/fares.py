"""Estimate missing ticket fares from the itinerary and carrier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions.measures import clip
from legwork.functions.routes import round_trip_id
from legwork.models.linear import ModelTerms, fit_additive

_TERMS = ModelTerms(
    numbers=("length", "length_squared"),
    bands=("trip_kind",),
    codes=("op_carrier", "origin", "dest", "market"),
    prior_rows=10,
)

# Clip predicted log fares so that extreme inputs cannot produce a zero or infinite fare.
_LOG_LIMIT = 30


def estimate_fares(
    priced: DataFrame, unpriced: DataFrame, default_fare: float = 250.0
) -> DataFrame:
    """Fit a model on the positive fares in `priced` and add `predicted_fare` to `unpriced`.

    The model is log-linear, so it predicts the geometric rather than the arithmetic mean fare and
    is less sensitive to extremely high fares. If there is no training data, every ticket gets
    `default_fare`.
    """
    features = _trip_features()
    training_data = (
        priced.where("itin_fare > 0")
        .withColumns(features)
        .groupBy(*_TERMS.numbers, *_TERMS.bands, *_TERMS.codes)
        .agg(F.avg(F.log("itin_fare")).alias("label"), F.count("*").alias("weight"))
    )
    model = fit_additive(training_data, _TERMS)
    if model is None:
        return unpriced.withColumn("predicted_fare", F.lit(default_fare))
    predicted_fare = F.exp(clip(F.col("prediction"), -_LOG_LIMIT, _LOG_LIMIT)).alias(
        "predicted_fare"
    )
    return model.predict(unpriced.withColumns(features)).select(
        *unpriced.columns, predicted_fare
    )


def _trip_features() -> dict[str, Column]:
    log_distance = clip(F.log(F.col("distance") / 1000), -4, 4)
    binned_log_distance = F.round(F.coalesce(log_distance, F.lit(0.0)), 1)
    return {
        "length": binned_log_distance,
        "length_squared": binned_log_distance * binned_log_distance,
        "trip_kind": F.concat_ws("/", F.col("roundtrip") == 1, log_distance.isNull()),
        "market": round_trip_id(),
    }
