"""Ingestion reports that load, cast and write the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.jobs.analysis import run_analysis
from legwork.jobs.concurrency import run_concurrently
from legwork.jobs.ingest import INPUTS, export_input, ingest
from legwork.jobs.layout import StorageLayout
from legwork.jobs.publishing import store_typed_tables
from legwork.jobs.quarantine import load_flight_deliveries
from legwork.operators import cleaning, deliveries
from legwork.operators.features import round_trip_tickets
from legwork.operators.routes import aggregate_route_sales
from legwork.operators.shaping import preview
from legwork.period import DEFAULT_QUARTER, Quarter
from legwork.plans.inputs import Inputs, publish_table
from legwork.sources.storage import new_workspace
from legwork.sources.tables import raw_path, read_raw


def route_analysis_run(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Run the full analysis on CSV exports of the raw tables and return each output's row count."""
    layout = StorageLayout(new_workspace(spark, "analysis"), gzip=True)
    run_concurrently(
        spark, lambda name: export_input(spark, data_dir, layout, name), INPUTS
    )
    return run_analysis(spark, layout.root, quarter, gzip=layout.gzip)


def ingest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load airports from CSV, standardize their codes and write the result as CSV."""
    return _ingest_through_csv(spark, data_dir, "airports", DEFAULT_QUARTER)


def ingest_flights(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Load the quarter's legs from CSV, cast their columns and write the result as CSV."""
    return _ingest_through_csv(spark, data_dir, "flights", quarter)


def ingest_tickets(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Load the quarter's tickets from CSV, cast their columns and write the result as CSV."""
    return _ingest_through_csv(spark, data_dir, "tickets", quarter)


def filter_quarter(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Filter raw flights to one quarter, leaving their values unchanged."""
    return cleaning.filter_quarter(
        read_raw(spark, data_dir, "flights"), "fl_date", quarter
    )


def flights_engineered(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Add route, direction and on-time flags to the cleaned legs and write the result as CSV."""
    engineered = Inputs(spark, data_dir, quarter, whole_rows=True).engineered()
    return publish_table(engineered, "flights_engineered.csv")


def table_preview(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Return the first three engineered legs, ordered by `received_at`."""
    legs = Inputs(spark, data_dir, quarter).engineered()
    selected = legs.select(
        "received_at",
        "leg_id",
        "fl_date",
        "op_carrier",
        "round_trip_id",
        "leg_dir",
        "on_time_both",
    )
    return preview(selected, 3)


def schema_catalog_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw tables with catalog types and count missing and invalid values per column."""
    tables = {name: read_raw(spark, data_dir, name) for name in INPUTS}
    catalog_path = raw_path(data_dir, "schema_catalog")
    return store_typed_tables(
        spark, tables, catalog_path, new_workspace(spark, "typed")
    )


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered CSV file is loadable, has ragged rows or is a duplicate."""
    return deliveries.audit_deliveries(read_raw(spark, data_dir, "csv_files"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type per delivered file, and its common type across all files."""
    return deliveries.infer_schemas(read_raw(spark, data_dir, "csv_files"))


def csv_flight_ingest(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Ingest delivered flight files, quarantine rejected records and return the typed legs."""
    files = _read_deliveries(spark, data_dir, "flights")
    return load_flight_deliveries(
        files, new_workspace(spark, "deliveries"), quarter
    ).accepted


def csv_ticket_revenue(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Aggregate round-trip ticket counts and revenue by route from the delivered ticket files."""
    tickets = deliveries.parse_delivered_tickets(
        _read_deliveries(spark, data_dir, "tickets"), quarter
    )
    return aggregate_route_sales(round_trip_tickets(tickets))


def _ingest_through_csv(
    spark: SparkSession, data_dir: str, name: str, quarter: Quarter
) -> DataFrame:
    layout = StorageLayout(new_workspace(spark, "ingest"), gzip=True)
    export_input(spark, data_dir, layout, name)
    return ingest(spark, layout, name, quarter)


def _read_deliveries(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return read_raw(spark, data_dir, "csv_files").where(F.col("dataset") == dataset)
