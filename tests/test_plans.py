"""Regression tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from legwork.jobs.quarantine import load_flight_deliveries, quarantine_flights
from legwork.operators import checks, deliveries
from legwork.operators.catalog import cast_to_target_types, resolve_target_types
from legwork.plans import discover_reports
from legwork.plans.inputs import Inputs

# HotSpot interprets larger methods instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000

# Expected (scan count, shuffle count) for each report that is a single lazy plan.
PLAN_BUDGETS = {
    "filter_quarter": (1, 0),
    "table_preview": (1, 0),
    "raw_cancelled_check": (1, 0),
    "csv_ticket_revenue": (1, 1),
    "top_revenue_routes": (1, 1),
    "completion_factor": (1, 1),
    "load_factor": (1, 1),
    "on_time_threshold_sweep": (1, 1),
    "delay_cause_breakdown": (1, 1),
    "approx_delay_quantiles": (1, 1),
    "route_direction_balance": (1, 2),
    "slash_date_recovery": (1, 2),
    "ticket_duplicate_impact": (1, 2),
    "rolling_route_punctuality": (1, 2),
    "carrier_route_share": (1, 2),
    "carrier_kpi_rollup": (1, 2),
    "airport_scorecard": (1, 2),
    "aircraft_rotations": (1, 2),
    "knock_on_delay_chains": (1, 2),
    "aircraft_round_trips": (1, 3),
    "hub_connections": (1, 4),
    "route_coverage": (2, 2),
    "most_profitable_routes": (2, 3),
    "operating_margin": (2, 3),
    "route_fleet_sizing": (3, 6),
    # This report starts from materialized daily aggregates.
    "unusual_route_days": (0, 2),
}


@pytest.fixture
def data(spark, data_root, settings):
    settings("spark.sql.adaptive.enabled", False)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.maxMetadataStringLength", 1000)
    return Inputs(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def get_max_method_size(generated_code: str) -> int:
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_report_plan_is_jvm_only_and_within_budget(data, plan_of, name):
    df = discover_reports()[name](data.spark, data.data_dir)
    plan = plan_of(df)
    assert (plan.count("FileScan"), plan.count("Exchange")) == PLAN_BUDGETS[name]
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition|rangepartition", plan
    )
    assert get_max_method_size(plan_of(df, "codegen")) < MAX_JIT_METHOD_BYTES


def test_summary_prunes_columns_and_pushes_down_year_filter(data, plan_of):
    scan = next(
        line
        for line in plan_of(data.summary()).splitlines()
        if "flights.parquet" in line
    )
    scanned_columns = re.findall(r"(\w+):string", scan.split("ReadSchema")[1])
    assert scanned_columns == [
        "fl_date",
        "origin",
        "destination",
        "arr_delay",
        "cancelled",
    ]
    assert "StringStartsWith(fl_date,2019-)" in scan


def test_cleaning_all_columns_stays_within_jit_method_limit(data, plan_of):
    flights = data.raw("flights")
    target_types = resolve_target_types(
        data.raw("schema_catalog"), {"flights": flights}
    )
    for df in (
        data.engineered(),
        data.sold(),
        checks.profile_columns(data.legs()),
        cast_to_target_types(flights, target_types["flights"]),
        deliveries.parse_delivered_flights(data.raw("csv_files")),
    ):
        assert get_max_method_size(plan_of(df, "codegen")) < MAX_JIT_METHOD_BYTES


def test_legs_are_partially_deduplicated_before_shuffle(data, plan_of):
    plan = plan_of(discover_reports()["aircraft_rotations"](data.spark, data.data_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan.rsplit("Exchange", 1)[1])


def test_issue_log_scans_flights_twice_and_airports_once(data, plan_of):
    plan = plan_of(checks.issue_log(data.legs(), data.airports()))
    assert (plan.count("flights.parquet"), plan.count("airports.parquet")) == (2, 1)


@pytest.mark.parametrize(
    "load, source",
    [(quarantine_flights, "flights"), (load_flight_deliveries, "csv_files")],
)
def test_accepted_and_quarantined_rows_come_from_one_pass(data, tmp_path, load, source):
    df = data.raw(source)
    rows_read = data.spark.sparkContext.accumulator(0)
    instrumented_df = df.rdd.map(lambda row: rows_read.add(1) or row).toDF(df.schema)

    load(instrumented_df, str(tmp_path))

    # quarantine_flights also counts its input, which reads no columns from a Parquet source.
    assert rows_read.value == df.count() * (2 if load is quarantine_flights else 1)
