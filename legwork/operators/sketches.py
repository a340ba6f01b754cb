"""Approximate aggregations using bounded-size sketches, built per partition and then merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.functions.fields import MISSING_CODE, code
from legwork.functions.routes import is_valid_airport_code
from legwork.functions.times import flight_month
from legwork.operators.routes import ROUTE_KEY

# 2^14 HyperLogLog registers give a standard error below 1%, using at most 16 KB per sketch.
SKETCH_PRECISION = 14


def estimate_delay_quantiles(
    flown_legs: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 arrival delays by route, within `rank_error` of the true rank."""
    percentiles = (50, 90, 99)
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        flown_legs.groupBy(ROUTE_KEY)
        .agg(
            F.count("arr_delay").alias("measured_legs"),
            F.percentile_approx("arr_delay", quantiles, round(1 / rank_error)).alias(
                "delays"
            ),
        )
        .where("measured_legs > 0")
        .withColumns(
            {
                f"delay_p{p}": F.get("delays", index)
                for index, p in enumerate(percentiles)
            }
        )
        .drop("delays")
    )


def build_monthly_fleet_sketches(flown_legs: DataFrame) -> DataFrame:
    """Count departures and build a mergeable HyperLogLog aircraft sketch per airport and month."""
    return (
        flown_legs.withColumn("aircraft", code("tail_num"))
        .where(is_valid_airport_code("origin") & (F.col("aircraft") != MISSING_CODE))
        .groupBy("origin", flight_month().alias("month_start"))
        .agg(
            F.count("*").alias("flown_legs"),
            F.hll_sketch_agg("aircraft", SKETCH_PRECISION).alias("fleet"),
        )
    )


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per airport for each month and quarter from monthly sketches."""
    year = F.year("month_start")
    periods = F.array(
        F.format_string("%04d-%02d", year, F.month("month_start")),
        F.format_string("%04d-Q%d", year, F.quarter("month_start")),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("origin", "period")
        .agg(
            F.sum("flown_legs").alias("flown_legs"),
            F.hll_sketch_estimate(F.hll_union_agg("fleet")).alias("aircraft_estimate"),
        )
    )


def find_heavy_hitter_routes(
    flown_legs: DataFrame, min_share: float = 0.003
) -> DataFrame:
    """Return routes with at least `min_share` of all flown legs, with route and total leg counts.

    Per-route counts are already small and mergeable, so the results are exact. Both uses of the
    counts share one scan and one shuffle.
    """
    counts = flown_legs.groupBy(ROUTE_KEY).agg(F.count("*").alias("legs_estimate"))
    with_total = counts.withColumn(
        "total_legs", counts.agg(F.sum("legs_estimate")).scalar()
    )
    return with_total.where(F.col("legs_estimate") / F.col("total_legs") >= min_share)
