"""Intermediate pipeline stages, exposed individually to trace a metric back to its source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from legwork.functions import fields
from legwork.operators import checks, ranking, routes
from legwork.operators.cleaning import filter_quarter
from legwork.period import DEFAULT_QUARTER, Quarter
from legwork.plans.inputs import Inputs


def check_nulls(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Report the null count for each column of the cleaned legs that contains nulls."""
    return checks.check_nulls(Inputs(spark, data_dir, quarter).legs())


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one issue per airport whose cleaned code is duplicated."""
    return checks.check_duplicates(Inputs(spark, data_dir).airports(), ["iata_code"])


def check_code_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one issue per airport whose cleaned code is not three letters."""
    return checks.check_code_format(Inputs(spark, data_dir).airports(), "iata_code")


def check_binary(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Return one issue per leg whose cancellation flag is not 0 or 1 before clipping."""
    raw_df = filter_quarter(Inputs(spark, data_dir).raw("flights"), quarter=quarter)
    return checks.check_binary(
        raw_df.withColumn("cancelled", fields.number("cancelled"))
    )


def check_bounds(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Return one issue per leg whose occupancy rate is below 0 or above 1.2."""
    return checks.check_bounds(Inputs(spark, data_dir, quarter).legs())


def flown_legs(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Return the non-cancelled, feature-engineered legs used for volume and on-time metrics."""
    return Inputs(spark, data_dir, quarter).flown()


def round_trip_tickets(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Return the tickets that count toward revenue, each with its route and revenue."""
    return Inputs(spark, data_dir, quarter).sold()


def legs_by_direction(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Aggregate flown legs, on-time legs and miles by route and direction."""
    return routes.aggregate_legs_by_direction(flown_legs(spark, data_dir, quarter))


def route_volume(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Compute completed round trips and the on-time arrival rate per flown route."""
    return routes.aggregate_route_volume(legs_by_direction(spark, data_dir, quarter))


def metric_moments(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Compute the means and population standard deviations used to score routes."""
    summary_df = Inputs(spark, data_dir, quarter).summary()
    return ranking.compute_moments(summary_df, list(ranking.SCORE_WEIGHTS))
