"""Quarterly route analysis job: reads three raw CSV inputs and writes ten tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.jobs.concurrency import run_concurrently
from legwork.jobs.ingest import (
    INPUTS,
    LoadedInput,
    ReadOptions,
    limit_codegen_method_size,
    load_input,
)
from legwork.jobs.layout import StorageLayout
from legwork.operators.checks import issue_log, profile_columns
from legwork.operators.features import engineer_flights, flown_legs, round_trip_tickets
from legwork.operators.ranking import (
    busiest_routes,
    recommend,
    score_routes,
    with_breakeven,
)
from legwork.operators.routes import (
    aggregate_legs_by_direction,
    route_revenue,
    aggregate_route_volume,
    summarize_routes,
)
from legwork.operators.shaping import union_tables
from legwork.period import DEFAULT_QUARTER, Quarter
from legwork.sources.files import write_and_reload
from legwork.sources.storage import checkpoint_table, new_workspace


def run_analysis(
    spark: SparkSession,
    root: str,
    quarter: Quarter = DEFAULT_QUARTER,
    operating_cost: Column | float = 0.0,
    aircraft_cost: float = 0.0,
    output_format: str = "csv",
    read_options: ReadOptions = ReadOptions(),
    gzip: bool = False,
) -> DataFrame:
    """Analyze a quarter and return the `row_count` of each output table, by `table_name`.

    Reads `raw/airports.csv`, `raw/flights.csv` and `raw/tickets.csv` under `root`, unless
    `read_options` overrides the paths, and writes to `processed/`. Every run overwrites all ten
    tables, including empty ones, so no stale output remains from a previous or interrupted run.

    `gzip` compresses the CSV output.
    """
    layout = StorageLayout(root, output_format, gzip)
    outputs = _write_tables(
        spark, layout, read_options, quarter, operating_cost, aircraft_cost
    )
    row_count = F.count("*").alias("row_count")
    return union_tables({name: df.agg(row_count) for name, df in outputs.items()})


def analyze_files(
    spark: SparkSession,
    paths: Mapping[str, str],
    output_dir: str,
    catalog: str | None = None,
    keep_header_case: bool = False,
    quarter: Quarter = DEFAULT_QUARTER,
) -> DataFrame:
    """Analyze the inputs at `paths` with type inference enabled, and profile the output tables.

    Use this instead of `run_analysis` for unfamiliar files. Writes to `processed/` under
    `output_dir` and returns each column's type, row count, null count and numeric maximum.
    """
    read_options = ReadOptions(
        paths, catalog=catalog, infer_types=True, keep_header_case=keep_header_case
    )
    outputs = _write_tables(spark, StorageLayout(output_dir), read_options, quarter)
    return union_tables(
        {name: profile_columns(df, with_maximum=True) for name, df in outputs.items()}
    )


def build_route_tables(
    engineered_legs: DataFrame,
    tickets: DataFrame,
    operating_cost: Column | float = 0.0,
    aircraft_cost: float = 0.0,
) -> dict[str, DataFrame]:
    """Build the five route tables, keyed by name, scanning legs and tickets once each."""
    revenue = checkpoint_table(route_revenue(round_trip_tickets(tickets)))
    volume = aggregate_route_volume(
        aggregate_legs_by_direction(flown_legs(engineered_legs))
    )
    summary = checkpoint_table(
        summarize_routes(volume, revenue, operating_cost=operating_cost)
    )
    recommended = recommend(score_routes(summary))
    return {
        "busiest_routes": busiest_routes(summary),
        "route_revenue": revenue,
        "route_summary": summary,
        "recommended_routes": recommended,
        "breakeven_top5": with_breakeven(recommended, aircraft_cost),
    }


def _write_tables(
    spark: SparkSession,
    layout: StorageLayout,
    read_options: ReadOptions,
    quarter: Quarter,
    operating_cost: Column | float = 0.0,
    aircraft_cost: float = 0.0,
) -> dict[str, DataFrame]:
    # Parse the CSV once and stage it as Parquet so later steps benefit from column pruning. If the
    # output format is Parquet, the output doubles as the staging copy.
    is_parquet = layout.output_format == "parquet"
    staging_layout = (
        layout if is_parquet else StorageLayout(new_workspace(spark, "run"), "parquet")
    )

    def stage_input(name: str) -> LoadedInput:
        df, renames = load_input(spark, layout, name, quarter, read_options)
        staged = write_and_reload(
            df.withColumnsRenamed(renames), staging_layout.processed(name)
        )
        return LoadedInput(staged.toDF(*df.columns), renames)

    with limit_codegen_method_size(spark):
        loaded = run_concurrently(spark, stage_input, INPUTS)
    inputs = {
        name: df.withColumnsRenamed(renames) for name, (df, renames) in loaded.items()
    }
    airports, legs, tickets = (loaded[name].table for name in INPUTS)
    engineered_legs = engineer_flights(legs)
    renamed_legs = engineered_legs.withColumnsRenamed(loaded["flights"].spelling)

    # These steps are independent, so run them concurrently.
    steps = {
        "copy": lambda: {} if is_parquet else inputs,
        "check": lambda: {"issue_log": issue_log(legs, airports)},
        "engineer": lambda: {"flights_engineered": renamed_legs},
        "rank": lambda: build_route_tables(
            engineered_legs, tickets, operating_cost, aircraft_cost
        ),
    }

    def run_step(step: str) -> dict[str, DataFrame]:
        tables = steps[step]()
        return run_concurrently(
            spark,
            lambda name: write_and_reload(
                tables[name], layout.processed(name), layout.gzip
            ),
            tables,
        )

    outputs = dict(inputs)
    for tables in run_concurrently(spark, run_step, steps).values():
        outputs |= tables
    return outputs
