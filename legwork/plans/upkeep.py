"""Reports backed by batch and streaming jobs that keep stored tables up to date.

Each report runs its job on the full input in a new directory and returns the stored output.
To maintain a table across runs, use the job directly with a persistent directory.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from legwork.jobs.backfill import QuarterlySummaries
from legwork.jobs.incremental import IncrementalSummary
from legwork.jobs.revised_flights import RevisedFlights
from legwork.operators.cleaning import clean_flights
from legwork.operators.revisions import compute_revision_impact
from legwork.period import DEFAULT_QUARTER, Quarter
from legwork.plans.inputs import Inputs
from legwork.sources.storage import new_workspace
from legwork.streaming.episodes import DisruptionEpisodes
from legwork.streaming.flights import (
    DailyRouteKpis,
    FlightIngest,
    LatestRevisions,
    QualityMonitor,
)
from legwork.streaming.routes import RouteLeaderboards, TicketRevenue


def quarterly_summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the route summary for every quarter in the data, partitioned by quarter."""
    inputs = Inputs(spark, data_dir)
    job = QuarterlySummaries(spark, new_workspace(spark, "quarters"))
    job.backfill(inputs.raw("flights"), inputs.raw("tickets"))
    return job.read()


def incremental_route_summary(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Return a snapshot of the route summary after each monthly load."""
    inputs = Inputs(spark, data_dir)
    job = IncrementalSummary(spark, new_workspace(spark, "loads"), quarter)
    # No more data will arrive in this directory, so treat the last month as complete too.
    max_timestamp = datetime.max.replace(tzinfo=timezone.utc)
    job.catch_up(inputs.raw("flights"), inputs.raw("tickets"), until=max_timestamp)
    return job.history()


def flight_revision_merge(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Merge carrier revisions into the stored flights and return the quarter's cleaned legs."""
    inputs = Inputs(spark, data_dir)
    flights = RevisedFlights(spark, new_workspace(spark, "revised"))
    flights.create(inputs.raw("flights"))
    flights.merge(inputs.raw("flight_revisions"))
    return clean_flights(flights.read(), quarter)


def revision_route_impact(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Return the routes whose volume or on-time rate is changed by carrier revisions."""
    inputs = Inputs(spark, data_dir)
    return compute_revision_impact(
        inputs.raw("flights"), inputs.raw("flight_revisions"), quarter
    )


def stream_flight_ingest(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Append feature-engineered legs from the flight stream with exactly-once semantics."""
    job = FlightIngest(spark, new_workspace(spark, "flight-ingest"), quarter)
    leg_columns = ("leg_id", "received_at", "fl_date", "op_carrier")
    status_columns = ("cancelled", "on_time_dep", "on_time_arr", "on_time_both")
    return job.drain(*job.streams(data_dir)).select(
        *leg_columns, "round_trip_id", "leg_dir", *status_columns
    )


def stream_daily_route_kpis(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Compute daily volume, cancellation and on-time KPIs per route, separating late data."""
    job = DailyRouteKpis(spark, new_workspace(spark, "daily-kpis"), quarter)
    return job.drain(*job.streams(data_dir))


def stream_ticket_revenue(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Aggregate route revenue from the ticket stream, using each itinerary's latest version."""
    job = TicketRevenue(spark, new_workspace(spark, "ticket-revenue"), quarter)
    return job.drain(*job.streams(data_dir))


def stream_route_leaderboards(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Rank the busiest, most profitable and recommended routes from flight and ticket streams."""
    job = RouteLeaderboards(spark, new_workspace(spark, "leaderboards"), quarter)
    return job.drain(*job.streams(data_dir))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly rule violations in the flight stream, with an alert when too many rows fail."""
    job = QualityMonitor(spark, new_workspace(spark, "quality-monitor"))
    return job.drain(*job.streams(data_dir))


def stream_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the revision stream and return the latest state of each revised leg."""
    job = LatestRevisions(spark, new_workspace(spark, "revisions"))
    return job.drain(*job.streams(data_dir))


def stream_disruption_episodes(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Detect episodes of cancellations and long delays per airport in the flight stream."""
    job = DisruptionEpisodes(spark, new_workspace(spark, "episodes"), quarter)
    return job.drain(*job.streams(data_dir))
