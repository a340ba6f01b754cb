"""Predictions. Where the quarter holds the outcome, it is held out and given beside them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions.routes import round_trip_id
from legwork.models import openings
from legwork.models.anomalies import score_route_days
from legwork.models.fares import estimate_fares
from legwork.models.late_arrivals import predict_late_arrival_risk
from legwork.models.new_routes import (
    forecast_new_routes,
    aggregate_market_demand,
    build_market_profiles,
    with_payback,
)
from legwork.models.occupancy import forecast_load_factors
from legwork.models.segments import segment_routes
from legwork.operators.cleaning import clean_flights, clean_tickets
from legwork.operators.features import engineer_flights, flown_legs, round_trip_tickets
from legwork.operators.routes import ROUTE_KEY
from legwork.period import DEFAULT_QUARTER, Quarter
from legwork.plans.inputs import Inputs
from legwork.plans.routes import AIRCRAFT_COST, COST_PER_MILE
from legwork.sources.storage import checkpoint_table

FORECAST_DAYS = 14

# One priced ticket in this many is kept from the fare model, to show how well it does.
HOLDOUT_ONE_IN = 5


def late_arrival_model(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Each leg of the quarter's last month with its risk of being late, learnt from the others."""
    flown = Inputs(spark, data_dir, quarter).flown()
    in_last_month = F.month("fl_date") == 3 * quarter.number
    scored = predict_late_arrival_risk(
        flown.where(~in_last_month), flown.where(in_last_month)
    )
    return scored.select(
        "leg_id", ROUTE_KEY, (~F.col("on_time_arr")).alias("late"), "late_probability"
    )


def missing_fare_model(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """An estimated fare for each ticket without one, and for held-out tickets to compare."""
    tickets = Inputs(spark, data_dir, quarter).tickets()
    fare = F.col("itin_fare")
    held_out = F.col("itin_id") % HOLDOUT_ONE_IN == 0
    wanted = tickets.where(fare.isNull() | (held_out & (fare > 0)))
    return estimate_fares(tickets.where(~held_out), wanted).select(
        "itin_id",
        round_trip_id().alias(ROUTE_KEY),
        F.when(fare.isNull(), "missing").otherwise("holdout").alias("row_kind"),
        "itin_fare",
        "predicted_fare",
    )


def route_segments(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """The flown routes in five segments of similar volume, profit and punctuality."""
    return segment_routes(Inputs(spark, data_dir, quarter).summary())


def load_factor_forecast(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Each route's daily occupancy in the quarter's last two weeks, forecast from earlier weeks."""
    first_day = quarter.end - timedelta(days=FORECAST_DAYS)
    return forecast_load_factors(
        Inputs(spark, data_dir, quarter).flown(), first_day, FORECAST_DAYS
    )


def unusual_route_days(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Each route's days, scored and flagged by how far they depart from its normal."""
    return score_route_days(Inputs(spark, data_dir, quarter).engineered())


def new_route_forecast(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """The revenue, occupancy and payback of a nonstop in each market that lacks one."""
    data = Inputs(spark, data_dir, quarter)
    profiles = build_market_profiles(
        data.flown(), aggregate_market_demand(data.sold()), data.airports()
    )
    return forecast_new_routes(profiles, COST_PER_MILE, AIRCRAFT_COST)


def calibrated_route_forecast(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """The forecast for new routes, corrected by how the quarter's openings turned out."""
    revenue, load = openings.calibrate_estimates(
        _backtest_openings(spark, data_dir, quarter)
    )
    corrected = {"forecast_revenue": revenue, "forecast_load_factor": load}
    forecast = new_route_forecast(spark, data_dir, quarter).withColumns(corrected)
    return with_payback(forecast, AIRCRAFT_COST)


def new_route_backtest(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """What its earlier demand promised for each route that opened, and what the route reached."""
    return openings.with_held_out_calibration(
        _backtest_openings(spark, data_dir, quarter)
    )


def _backtest_openings(
    spark: SparkSession, data_dir: str, quarter: Quarter
) -> DataFrame:
    data = Inputs(spark, data_dir, quarter)
    opened = checkpoint_table(
        openings.get_opening_dates(data.raw("route_openings"), quarter)
    )
    sold = round_trip_tickets(clean_tickets(data.raw("opening_tickets"), quarter=None))
    flown = flown_legs(
        engineer_flights(clean_flights(data.raw("opening_flights"), quarter))
    )
    daily = checkpoint_table(openings.aggregate_daily_demand(sold, opened, quarter))

    other_markets = aggregate_market_demand(data.sold()).join(
        opened, ROUTE_KEY, "left_anti"
    )
    demand = other_markets.unionByName(openings.aggregate_pre_opening_demand(daily))
    other_legs = data.flown().join(opened, ROUTE_KEY, "left_anti")
    profiles = build_market_profiles(other_legs, demand, data.airports())
    forecast = forecast_new_routes(profiles, COST_PER_MILE, AIRCRAFT_COST).select(
        ROUTE_KEY,
        "connecting_revenue",
        "forecast_revenue",
        "forecast_load_factor",
        "basis",
    )
    return checkpoint_table(
        openings.compute_opening_actuals(daily, flown, opened).join(
            forecast, ROUTE_KEY, "left"
        )
    )
