"""Route volume, profitability and investment recommendation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from legwork.jobs.charts import build_charts
from legwork.jobs.layout import StorageLayout
from legwork.operators import airports, fleets, kpis, ranking, routes, sampling
from legwork.operators.pareto import compute_pareto_front
from legwork.operators.rotations import prepare_timed_legs
from legwork.operators.routes import ROUTE_KEY, cost_per_mile
from legwork.period import DEFAULT_QUARTER, Quarter
from legwork.plans.inputs import Inputs, publish_table
from legwork.sources.files import write_table
from legwork.sources.storage import new_workspace

# Cost assumptions, in dollars, for the reports that model costs. The others assume zero cost.
COST_PER_MILE = 0.375
AIRCRAFT_COST = 60_000_000


def busiest_routes(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Write the top ten routes by completed round trips to CSV, in descending order."""
    volume_df = routes.aggregate_route_volume(
        routes.aggregate_legs_by_direction(Inputs(spark, data_dir, quarter).flown())
    )
    return publish_table(ranking.busiest_routes(volume_df), "busiest_routes.csv")


def route_revenue(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Write round-trip ticket revenue per route to CSV."""
    tickets_df = Inputs(spark, data_dir, quarter).sold()
    return publish_table(routes.route_revenue(tickets_df), "route_revenue.csv")


def route_summary(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Write volume, revenue, on-time rate and profit per flown route to CSV."""
    return publish_table(
        Inputs(spark, data_dir, quarter).summary(), "route_summary.csv"
    )


def top_revenue_routes(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Return the top ten routes by round-trip ticket revenue, whether or not they were flown."""
    tickets_df = Inputs(spark, data_dir, quarter).sold()
    return ranking.get_top_routes(routes.route_revenue(tickets_df), "total_revenue")


def most_profitable_routes(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Return the top ten flown routes by operating profit."""
    return ranking.get_top_routes(
        Inputs(spark, data_dir, quarter).summary(), "operating_profit"
    )


def route_scores(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Compute profit, volume and on-time z-scores and a composite score for each flown route."""
    return ranking.score_routes(Inputs(spark, data_dir, quarter).summary())


def recommended_routes(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Write the top five routes by score to CSV, in descending order."""
    recommended_df = ranking.recommend(route_scores(spark, data_dir, quarter))
    return publish_table(recommended_df, "recommended_routes.csv")


def route_breakeven(
    spark: SparkSession,
    data_dir: str,
    quarter: Quarter = DEFAULT_QUARTER,
    aircraft_cost: float = 0.0,
) -> DataFrame:
    """Write the round trips needed to break even on an aircraft per recommended route to CSV."""
    recommended_df = ranking.recommend(route_scores(spark, data_dir, quarter))
    return publish_table(
        ranking.with_breakeven(recommended_df, aircraft_cost), "breakeven_top5.csv"
    )


def route_chart_data(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Write the route summary and build the data for the three charts from the stored table."""
    layout = StorageLayout(new_workspace(spark, "charts"))
    write_table(
        Inputs(spark, data_dir, quarter).summary(), layout.processed("route_summary")
    )
    return build_charts(spark, layout.root)


def operating_margin(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Compute profit and margin per flown route at the assumed cost per mile."""
    summary_df = Inputs(spark, data_dir, quarter).summary(cost_per_mile(COST_PER_MILE))
    return routes.with_operating_margin(summary_df).drop("on_time_arr_rate")


def costed_breakeven(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Compute score and breakeven per flown route at the assumed per-mile and aircraft costs."""
    summary_df = Inputs(spark, data_dir, quarter).summary(cost_per_mile(COST_PER_MILE))
    scored_df = ranking.mark_recommended(ranking.score_routes(summary_df))
    breakeven_columns = ("profit_per_round_trip", "round_trips_to_breakeven")
    breakeven_df = ranking.with_breakeven(scored_df, AIRCRAFT_COST)
    return breakeven_df.select(
        ROUTE_KEY, "operating_profit", "score", "recommended", *breakeven_columns
    )


def route_fleet_sizing(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Compute peak concurrent aircraft per route and the round trips to break even on them."""
    inputs = Inputs(spark, data_dir, quarter)
    breakeven_df = ranking.with_breakeven(
        inputs.summary(cost_per_mile(COST_PER_MILE)), AIRCRAFT_COST
    )
    return fleets.with_fleet_breakeven(
        fleets.compute_peak_aircraft(prepare_timed_legs(inputs.flown())), breakeven_df
    )


def carrier_recommended_routes(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Return each carrier's top five routes, scored on its own flights and tickets."""
    inputs = Inputs(spark, data_dir, quarter)
    return ranking.recommend_per_carrier(inputs.flown(), inputs.sold())


def score_weight_sensitivity(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Report which routes remain recommended under different score weights."""
    return ranking.compute_weight_sensitivity(
        Inputs(spark, data_dir, quarter).summary()
    )


def recommendation_stability(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Estimate each route's probability of being recommended by bootstrapping legs and tickets."""
    inputs = Inputs(spark, data_dir, quarter)
    return sampling.bootstrap_recommendation_stability(inputs.flown(), inputs.sold())


def route_pareto_front(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Return the routes that are Pareto-optimal on profit, volume and on-time rate."""
    return compute_pareto_front(Inputs(spark, data_dir, quarter).summary())


def route_coverage(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Compare flown and ticketed routes to show revenue without flights, and vice versa."""
    inputs = Inputs(spark, data_dir, quarter)
    return kpis.route_coverage(inputs.engineered(), inputs.sold())


def route_airport_details(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Return volume and profit per route, enriched with airport names and cities."""
    inputs = Inputs(spark, data_dir, quarter)
    metrics_df = inputs.summary().select(
        ROUTE_KEY, "completed_round_trips", "operating_profit"
    )
    return airports.with_airport_details(metrics_df, inputs.airports())
