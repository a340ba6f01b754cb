"""Apply data quality rules, publish validated legs and tickets, and use them to rank routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.jobs.concurrency import run_concurrently
from legwork.jobs.quarantine import LoadResult
from legwork.operators.cleaning import clean_flights, clean_tickets
from legwork.operators.curation import screen_legs, screen_tickets
from legwork.operators.features import engineer_flights, flown_legs, round_trip_tickets
from legwork.operators.ranking import score_routes, with_rank
from legwork.operators.revisions import apply_revisions
from legwork.operators.routes import ROUTE_KEY, route_summary
from legwork.period import DEFAULT_QUARTER, Quarter
from legwork.sources.files import (
    concurrent_outcome_writers,
    write_and_reload,
    write_with_quarantine,
)
from legwork.sources.storage import checkpoint_table, discarding_checkpoints, join_path


def curate(
    raw_flights: DataFrame,
    revisions: DataFrame,
    raw_tickets: DataFrame,
    output_dir: str,
    quarter: Quarter = DEFAULT_QUARTER,
) -> DataFrame:
    """Return each route's curated metrics and rank alongside its profit and rank in the raw data.

    Overwrites `legs`, `tickets` and `route_summary.parquet` in `output_dir`. The first two contain
    every row, either accepted or quarantined with a reason; reconciliation fails if any is missing.
    """
    spark = raw_tickets.sparkSession
    tickets = clean_tickets(raw_tickets, quarter)

    def prepare_legs() -> DataFrame:
        # Validation scans all columns several times, so checkpoint to revise and clean only once.
        return checkpoint_table(
            clean_flights(apply_revisions(raw_flights, revisions), quarter)
        )

    sources = {
        "legs": (prepare_legs, screen_legs),
        "tickets": (lambda: tickets, screen_tickets),
    }

    def publish(name: str) -> DataFrame:
        prepare, validate = sources[name]
        with discarding_checkpoints(spark):
            source = prepare()
            outputs = write_with_quarantine(
                validate(source), F.isnull("reason"), join_path(output_dir, name)
            )
            return LoadResult(*outputs).reconciled_with(source).accepted

    with concurrent_outcome_writers(spark):
        accepted = run_concurrently(spark, publish, sources)
    curated_ranking = _build_route_ranking(
        accepted["legs"], accepted["tickets"]
    ).select(
        ROUTE_KEY,
        *("completed_round_trips", "operating_profit", "on_time_arr_rate", "score"),
        F.col("rank").alias("curated_rank"),
    )
    raw_ranking = _build_route_ranking(
        clean_flights(raw_flights, quarter), tickets
    ).select(
        ROUTE_KEY,
        F.col("operating_profit").alias("raw_profit"),
        F.col("rank").alias("raw_rank"),
    )
    return write_and_reload(
        curated_ranking.join(raw_ranking, ROUTE_KEY, "full"),
        join_path(output_dir, "route_summary.parquet"),
    )


def _build_route_ranking(legs: DataFrame, tickets: DataFrame) -> DataFrame:
    summary = route_summary(
        flown_legs(engineer_flights(legs)), round_trip_tickets(tickets)
    )
    return with_rank(score_routes(summary))
