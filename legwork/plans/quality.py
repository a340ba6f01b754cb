"""Data quality reports and impact analysis for data repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from legwork.functions.times import flight_day
from legwork.jobs.curation import curate
from legwork.jobs.quarantine import quarantine_flights
from legwork.operators import airports, audits, checks, fares, repairs
from legwork.operators.cleaning import (
    FLIGHT_NUMERIC_COLUMNS,
    TICKET_NUMERIC_COLUMNS,
    filter_quarter,
)
from legwork.operators.shaping import union_tables
from legwork.period import DEFAULT_QUARTER, Quarter
from legwork.plans.inputs import Inputs, publish_table
from legwork.sources.storage import new_workspace
from legwork.sources.tables import read_raw


def issue_log(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Run the five quality checks on cleaned flights and airports and write the issues to CSV."""
    inputs = Inputs(spark, data_dir, quarter)
    return publish_table(
        checks.issue_log(inputs.legs(), inputs.airports()), "issue_log.csv"
    )


def data_dictionary(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Write the type, row count and null count of every column in the cleaned tables to CSV."""
    inputs = Inputs(spark, data_dir, quarter)
    tables = {
        "airports": inputs.airports(),
        "flights": inputs.legs(),
        "tickets": inputs.tickets(),
    }
    profiles = {name: checks.profile_columns(df) for name, df in tables.items()}
    return publish_table(union_tables(profiles), "data_dictionary.csv")


def ingest_row_counts(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Reconcile raw and cleaned row counts per input, with the reasons rows were dropped."""
    raw_dfs = (
        read_raw(spark, data_dir, name) for name in ("airports", "flights", "tickets")
    )
    return audits.reconcile_row_counts(*raw_dfs, quarter)


def raw_cancelled_check(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Report raw cancellation flags that are not 0 or 1, and how each is parsed."""
    raw_df = filter_quarter(read_raw(spark, data_dir, "flights"), quarter=quarter)
    return audits.audit_cancellation_flags(raw_df)


def duplicate_leg_keys(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Find all legs with a duplicate (day, carrier, flight number, origin) key."""
    keys = ["flight_day", "op_carrier", "op_carrier_fl_num", "origin"]
    legs_df = (
        Inputs(spark, data_dir, quarter).legs().withColumn("flight_day", flight_day())
    )
    return checks.find_duplicate_rows(legs_df.select(*keys, "leg_id"), keys)


def endpoint_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed airport codes in raw flights and tickets and whether cleaning fixes them."""
    raw_dfs = {name: read_raw(spark, data_dir, name) for name in ("flights", "tickets")}
    return union_tables(
        {name: audits.audit_endpoint_codes(df) for name, df in raw_dfs.items()}
    )


def unreadable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unparseable numeric values that cleaning discards, by category."""
    columns = {
        "flights": ("cancelled", *FLIGHT_NUMERIC_COLUMNS),
        "tickets": ("year", "quarter", "roundtrip", *TICKET_NUMERIC_COLUMNS),
    }
    load_raw = Inputs(spark, data_dir).raw
    audit_dfs = {
        name: audits.unreadable_numbers(load_raw(name), columns[name])
        for name in columns
    }
    return union_tables(audit_dfs)


def join_cardinality(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Measure the row fan-out from joining legs and tickets to airports on airport code."""
    inputs = Inputs(spark, data_dir, quarter)
    airports_df = inputs.airports()
    results = {
        name: checks.join_cardinality(df, airports_df, ["origin", "dest"], "iata_code")
        for name, df in (("flights", inputs.legs()), ("tickets", inputs.tickets()))
    }
    return union_tables(results, "left_table")


def flight_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid raw flights separately; return invalid rows with failed rules."""
    raw_df = read_raw(spark, data_dir, "flights")
    checked_columns = (
        "fl_date",
        "origin",
        "destination",
        "cancelled",
        "occupancy_rate",
    )
    result = quarantine_flights(raw_df, new_workspace(spark, "quarantine"))
    return result.quarantined.select(
        "leg_id", *checked_columns, "received_at", "reasons"
    )


def curated_route_analysis(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Rank routes after applying revisions, deduplicating and quarantining invalid rows."""
    raw_dfs = (
        read_raw(spark, data_dir, name)
        for name in ("flights", "flight_revisions", "tickets")
    )
    return curate(*raw_dfs, new_workspace(spark, "curated"), quarter)


def unknown_airport_codes(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Find airport codes in legs or tickets that are missing from the airports table."""
    inputs = Inputs(spark, data_dir, quarter)
    return airports.find_unknown_codes(
        inputs.legs(), inputs.tickets(), inputs.airports()
    )


def slash_date_recovery(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Compute the volume recovered per route by also parsing dates such as 3/2/19."""
    return repairs.compute_recovered_volume(
        read_raw(spark, data_dir, "flights"), quarter
    )


def ticket_duplicate_impact(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Measure how much duplicate ticket rows overstate revenue per route."""
    return repairs.compute_duplicate_ticket_impact(
        Inputs(spark, data_dir, quarter).sold()
    )


def fare_outliers(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Find round-trip fares that are outliers for their route."""
    return fares.fare_outliers(Inputs(spark, data_dir, quarter).sold())


def leg_gap_filling(
    spark: SparkSession, data_dir: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Return flown legs with an unusable distance or occupancy, imputed with the route median."""
    return repairs.impute_leg_values(Inputs(spark, data_dir, quarter).flown())
