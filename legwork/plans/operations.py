"""Reliability and load factor reports by route, carrier, airport and aircraft."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from legwork.operators import airports, connections, kpis, rotations, sketches
from legwork.operators.rotations import prepare_timed_legs
from legwork.period import DEFAULT_QUARTER, Quarter
from legwork.plans.inputs import Inputs, publish_table


def completion_factor(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Compute each route's share of scheduled legs that were not cancelled."""
    return kpis.completion_factor(Inputs(spark, data_dir, quarter).engineered())


def load_factor(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Compute mean occupancy per route, with and without implausible values."""
    return kpis.load_factor(Inputs(spark, data_dir, quarter).flown())


def route_direction_balance(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Count legs by route and direction to show where an imbalance overstates round trips."""
    return kpis.compute_direction_balance(Inputs(spark, data_dir, quarter).flown())


def on_time_threshold_sweep(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Compute on-time rates per route at delay thresholds of 0, 15, 30 and 60 minutes."""
    return kpis.sweep_on_time_thresholds(Inputs(spark, data_dir, quarter).flown())


def rolling_route_punctuality(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Compute the rolling 7-day on-time arrival rate per route and day."""
    return kpis.compute_rolling_punctuality(Inputs(spark, data_dir, quarter).flown())


def delay_cause_breakdown(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Aggregate delay minutes by route and reported cause."""
    return kpis.aggregate_delay_causes(Inputs(spark, data_dir, quarter).flown())


def monthly_route_ranks(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Rank all routes by monthly round trips, with the month-over-month rank change."""
    return kpis.compute_monthly_ranks(Inputs(spark, data_dir, quarter).flown())


def carrier_route_share(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Summarize each route's carriers, market leader and market concentration."""
    return kpis.compute_carrier_shares(Inputs(spark, data_dir, quarter).flown())


def carrier_kpi_rollup(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Roll up completion, on-time and load KPIs by carrier and month, with subtotals and total."""
    return kpis.build_carrier_rollup(Inputs(spark, data_dir, quarter).engineered())


def airport_scorecard(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Summarize traffic, cancellations, network reach and on-time performance per airport."""
    return airports.airport_scorecard(Inputs(spark, data_dir, quarter).engineered())


def aircraft_rotations(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Sequence each aircraft's legs, with scheduled ground times and rotation breaks."""
    return rotations.build_rotations(
        prepare_timed_legs(Inputs(spark, data_dir, quarter).flown())
    )


def aircraft_round_trips(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Count round trips per route where the same aircraft flew both legs."""
    return rotations.count_flown_round_trips(
        prepare_timed_legs(Inputs(spark, data_dir, quarter).flown())
    )


def knock_on_delay_chains(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Find delays that propagated across an aircraft's legs, grouped by originating leg."""
    return rotations.find_delay_chains(
        prepare_timed_legs(Inputs(spark, data_dir, quarter).flown())
    )


def hub_connections(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Count same-carrier connections per airport, and those put at risk by late arrivals."""
    flown_df = Inputs(spark, data_dir, quarter).flown()
    return connections.hub_connections(
        prepare_timed_legs(flown_df), leg_count=flown_df.count()
    )


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Estimate median and tail arrival delays per route, within a rank error of 0.1%."""
    return sketches.estimate_delay_quantiles(Inputs(spark, data_dir, quarter).flown())


def approx_distinct_aircraft(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Estimate distinct aircraft per origin airport by month and quarter from stored sketches."""
    sketches_df = sketches.build_monthly_fleet_sketches(
        Inputs(spark, data_dir, quarter).flown()
    )
    return sketches.estimate_distinct_aircraft(
        publish_table(sketches_df, "fleet_sketches.parquet")
    )


def approx_heavy_routes(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Find heavy-hitter routes that account for at least 0.3% of all flown legs."""
    return sketches.find_heavy_hitter_routes(Inputs(spark, data_dir, quarter).flown())
