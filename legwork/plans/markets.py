"""Reports on market demand and the flight network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from legwork.operators import airports, communities, fares, network, sampling, walks
from legwork.operators.routes import ROUTE_KEY, route_revenue
from legwork.period import DEFAULT_QUARTER, Quarter
from legwork.plans.inputs import Inputs


def route_fare_percentiles(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Compute the mean, median and quartile fares paid by passengers on each route."""
    return fares.compute_fare_percentiles(Inputs(spark, data_dir, quarter).sold())


def state_pair_revenue(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Aggregate round-trip demand and revenue by origin and destination state."""
    inputs = Inputs(spark, data_dir, quarter)
    return airports.state_pair_revenue(inputs.sold(), inputs.airports())


def stratified_ticket_sample(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Draw a deterministic 10% sample of round-trip tickets, stratified by route, with weights."""
    tickets = Inputs(spark, data_dir, quarter).sold()
    return sampling.stratified_sample(
        tickets.select(ROUTE_KEY, "itin_id", "passengers", "itin_fare")
    )


def unserved_market_connections(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Find markets with ticket sales but no nonstop flight, and the best connection for each."""
    inputs = Inputs(spark, data_dir, quarter)
    return network.find_unserved_markets(inputs.flown(), route_revenue(inputs.sold()))


def airport_importance(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Compute each airport's PageRank in the flight network."""
    return walks.compute_airport_pagerank(Inputs(spark, data_dir, quarter).flown())


def network_components(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Find the connected components of each carrier's flight network."""
    return network.find_carrier_components(Inputs(spark, data_dir, quarter).flown())


def hub_shortest_paths(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Compute shortest path lengths, in legs and miles, from the busiest hub to every airport."""
    return walks.compute_hub_distances(Inputs(spark, data_dir, quarter).flown())


def airport_communities(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Group airports into regional markets using community detection on the flight network."""
    return communities.detect_airport_communities(
        Inputs(spark, data_dir, quarter).flown()
    )
