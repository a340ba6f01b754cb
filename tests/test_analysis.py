"""End-to-end tests of the analysis on a small synthetic dataset with hand-computed results."""

import csv
import gzip
from datetime import date

import pytest

from legwork.cli import main
from legwork.jobs.analysis import analyze_files, run_analysis
from legwork.jobs.charts import build_charts
from legwork.jobs.publishing import export_legs
from legwork.plans import discover_reports
from tests.support import append_raw_file, engineered, leg, rows, ticket

AIRPORTS_CSV = """\
IATA_CODE, AIRPORT ,CITY,STATE,COUNTRY
AAA,Alder Field,Alder,OR,US
 bbb ,"Birch, ""Old""
Regional ",Birch,WA,US
BBB,Birch Heliport,Birch,WA,US
CCC,Cedar Intl,Cedar,CA,US
D1D,Dune Strip,Dune,NV,US
EEEE,Elm Strip,Elm,UT,US
,Fir Strip,Fir,ID,US
NA,Gum Strip,Gum,AZ,US
"""
FLIGHTS_CSV = """\
FL_DATE,OP_CARRIER,ORIGIN,DESTINATION,DEP_DELAY,ARR_DELAY,CANCELLED,DISTANCE,OCCUPANCY_RATE
2019-01-01,xa,AAA,BBB,-3,-5,0,500,0.8
2019-01-02,XA, aaa ,bbb,0,0,0.0,500,1.2
2019-01-03,XA,AAA,BBB,20,15,,500,0.5
2019-01-04,XA,BBB,AAA,5,-1,0.7,****,0.0
2019-01-05,XA,BBB,AAA,-1,,-1,500,1.5
2019-01-06,XA,BBB,AAA,,,1,500,
2019-02-01,XB,AAA,CCC,-2,-2,0,900,0.6
2019-02-02,XB,AAA,CCC,9,12,0,900,-0.1
2019-02-03,XB,AAA,CCC,1,3,0,900,0.7
2019-02-04,XB,CCC,AAA,,,2,900,NaN
2019-03-30,XB,BBB,CCC,-4,-6,0,300,0.9
2019-03-31,XB,CCC,BBB,-4,-7,0,300,0.7
2019-03-15,XB,CCC,CCC,3,4,0,0,0.1
2019-03-16,XB,AAA,DDD,,,1,700,
2019-04-01,XA,AAA,BBB,0,0,0,500,0.5
2018-12-31,XA,AAA,BBB,0,0,0,500,0.5
3/2/19,XA,BBB,AAA,0,0,0,500,0.5
unknown,XA,AAA,BBB,0,0,0,500,0.5
"""
TICKETS_CSV = """\
YEAR,QUARTER,ORIGIN,DESTINATION,ROUNDTRIP,PASSENGERS,ITIN_FARE
2019,1,AAA,BBB,1,2,300
2019,1,AAA,BBB,1,2,300
2019.0,1, bbb ,aaa,1.9,1,250.5
2019,1,AAA,BBB,0,5,100
2019,1,AAA,BBB,2,5,100
2019,1,AAA,BBB,,5,100
2019,1,CCC,AAA,1,3,200
2019,1,BBB,CCC,1,1,$ 90
2019,1,BBB,CCC,1,,120
2019,1,AAA,DDD,1,1,999
2019,2,AAA,BBB,1,1,500
2018,1,AAA,BBB,1,1,500
,1,AAA,BBB,1,1,500
"""
EXPECTED_ROW_COUNTS = {
    "airports": 8,
    "flights": 14,
    "tickets": 10,
    "issue_log": 12,
    "flights_engineered": 14,
    "busiest_routes": 4,
    "route_revenue": 4,
    "route_summary": 4,
    "recommended_routes": 4,
    "breakeven_top5": 4,
}


def write_raw_inputs(root, flights=FLIGHTS_CSV):
    (root / "raw").mkdir(exist_ok=True)
    for name, text in (
        ("airports", AIRPORTS_CSV),
        ("flights", flights),
        ("tickets", TICKETS_CSV),
    ):
        (root / "raw" / f"{name}.csv").write_text(text)


def read_output_table(root, name, *columns):
    """Read an output table without Spark, as an external consumer would, preserving row order."""
    records = []
    for part_file in sorted((root / "processed" / f"{name}.csv").glob("part-*")):
        with part_file.open(newline="") as lines:
            records += [
                tuple(record[name] for name in columns)
                for record in csv.DictReader(lines)
            ]
    return records


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("analysis")
    write_raw_inputs(root_dir)
    assert (
        dict(run_analysis(spark, str(root_dir), aircraft_cost=1000).collect())
        == EXPECTED_ROW_COUNTS
    )
    return root_dir


def test_output_preserves_commas_quotes_newlines_and_whitespace(root):
    assert ("BBB", 'Birch, "Old"\nRegional ') in read_output_table(
        root, "airports", "iata_code", "airport"
    )


def test_issue_log(root):
    log = read_output_table(
        root, "issue_log", "issue", "column_name", "null_count", "iata_code", "value"
    )
    assert sorted(" ".join(filter(None, entry)) for entry in log) == [
        "bad_iata D1D",
        "bad_iata EEEE",
        "duplicate_key BBB",
        "duplicate_key BBB",
        "duplicate_key NAN",
        "duplicate_key NAN",
        "nulls arr_delay 4",
        "nulls dep_delay 3",
        "nulls distance 1",
        "nulls occupancy_rate 3",
        "occupancy_out_of_bounds -0.1",
        "occupancy_out_of_bounds 1.5",
    ]


def test_busiest_routes_sorted_by_round_trips_desc_then_id(root):
    assert read_output_table(
        root, "busiest_routes", "round_trip_id", "completed_round_trips"
    ) == [
        ("AAA-CCC", "3"),
        ("AAA-BBB", "2"),
        ("BBB-CCC", "1"),
        ("CCC-CCC", "1"),
    ]


def test_revenue_is_zero_for_invalid_tickets_and_null_for_no_tickets(root):
    common_revenue = {"AAA-BBB": "1450.5", "AAA-CCC": "600.0", "BBB-CCC": "0.0"}
    columns = ("round_trip_id", "total_revenue")
    assert dict(
        read_output_table(root, "route_revenue", *columns)
    ) == common_revenue | {"AAA-DDD": "999.0"}
    assert dict(
        read_output_table(root, "route_summary", *columns)
    ) == common_revenue | {"CCC-CCC": ""}


def test_scores_and_break_even(root):
    metrics = (
        "on_time_arr_rate",
        "score",
        "profit_per_round_trip",
        "round_trips_to_breakeven",
    )
    ranked_routes = read_output_table(root, "breakeven_top5", "round_trip_id", *metrics)
    assert [
        (route, *(round(float(v), 6) for v in values))
        for route, *values in ranked_routes
    ] == [
        ("AAA-BBB", 0.6, 0.943202, 725.25, 1.378835),
        ("AAA-CCC", 0.333333, 0.443874, 200, 5),
        ("BBB-CCC", 1, -0.420529, 0, 0),
        ("CCC-CCC", 0, -0.966548, 0, 0),
    ]
    assert read_output_table(root, "recommended_routes", "score") == read_output_table(
        root, "breakeven_top5", "score"
    )


def test_charts_are_built_from_saved_summary(spark, root):
    charts = build_charts(spark, str(root))
    assert rows(charts.where("position = 1"), "chart", "round_trip_id") == [
        ("busiest_routes", "AAA-CCC"),
        ("most_profitable_routes", "AAA-BBB"),
    ]
    assert (charts.count(), len(list((root / "charts").iterdir()))) == (12, 3)


def test_rerun_overwrites_all_outputs(spark, tmp_path):
    # Simulate the partial output left by an interrupted run.
    for name in EXPECTED_ROW_COUNTS:
        table_dir = tmp_path / "processed" / f"{name}.csv"
        (table_dir / "_temporary").mkdir(parents=True)
        (table_dir / "part-99999.csv").write_text("left,over\n1,2\n")
    write_raw_inputs(tmp_path, flights=FLIGHTS_CSV.splitlines()[0])

    counts = dict(run_analysis(spark, str(tmp_path)).collect())

    nonzero_counts = {"airports": 8, "tickets": 10, "issue_log": 6, "route_revenue": 4}
    assert counts == dict.fromkeys(EXPECTED_ROW_COUNTS, 0) | nonzero_counts


def test_report_writes_inputs_and_outputs_as_gzipped_csv(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "legwork.plans.ingest.new_workspace", lambda *_: str(tmp_path / "run")
    )
    airport_name = ' Birch, "Old"\nRegional '
    append_raw_file(
        tmp_path, "airports", [{"iata_code": "BBB", "airport": airport_name}]
    )
    append_raw_file(tmp_path, "flights", [leg(), leg("BBB", "AAA")])
    append_raw_file(tmp_path, "tickets", [ticket()])

    counts = dict(
        discover_reports()["route_analysis_run"](spark, str(tmp_path)).collect()
    )

    def read_records(table):
        for part_file in (tmp_path / "run" / f"{table}.csv").glob("part-*"):
            with gzip.open(part_file, "rt", newline="") as lines:
                yield from csv.DictReader(lines)

    assert counts == {
        table: len(list(read_records(f"processed/{table}")))
        for table in EXPECTED_ROW_COUNTS
    }
    assert counts["flights_engineered"] == 2
    for layer in ("raw", "processed"):
        assert [record["airport"] for record in read_records(f"{layer}/airports")] == [
            airport_name
        ]


def test_export_overwrites_previous_export(spark, tmp_path):
    path = str(tmp_path / "legs.PARQUET")
    export_legs(engineered(spark, [leg(fl_date="2019-02-02")]), path)
    legs = [
        leg(),
        leg("BBB", "AAA"),
        leg("CCC", cancelled="1", arr_delay=None, distance="?"),
    ]
    totals = export_legs(engineered(spark, legs), path)
    assert rows(totals) == [(date(2019, 1, 15), 3, 2, 2, 1, 1000)]


def test_cli_accepts_quarter_cost_and_format_options(spark, tmp_path):
    write_raw_inputs(tmp_path, FLIGHTS_CSV.replace("2019-04-01", "4/1/19"))
    options = (
        "--quarter 2019-Q2 --cost-per-mile 0.2 --aircraft-cost 800 --format parquet"
    )
    assert (
        main(["analyze", str(tmp_path), *options.split(), "--slash-dates"], spark) == 0
    )
    breakeven = spark.read.parquet(
        str(tmp_path / "processed" / "breakeven_top5.parquet")
    )
    assert rows(breakeven, "operating_profit", "round_trips_to_breakeven") == [(400, 2)]


@pytest.fixture(scope="module")
def own_files(tmp_path_factory):
    """Write three custom-named inputs with unknown columns, plus a partial schema catalog."""
    input_dir = tmp_path_factory.mktemp("own")
    contents = {
        "airports": "Iata_Code,Elevation\nAAA,12\nBBB,\n",
        "flights": (
            "FL_DATE,Origin,DESTINATION,Gate,Seats,Wifi,Crew\r\n"
            "2019-01-01,aaa,BBB,007,180,TRUE,4\n"
            "2018-01-01,AAA,BBB,8,90,false,some\r\n"
        ),
        "tickets": "origin,destination,passengers,itin_fare\nAAA,BBB,2,50\n",
        "catalog": (
            "table,column,dtype\nflights,GATE,object\nflights,Seats,money\nflights,origin,bool"
        ),
    }
    for name, text in contents.items():
        (input_dir / f"my {name}.txt").write_text(text, newline="")
    return {name: str(input_dir / f"my {name}.txt") for name in contents}


def test_cli_accepts_path_catalog_and_header_case_options(spark, tmp_path, own_files):
    path_args = [arg for name, path in own_files.items() for arg in (f"--{name}", path)]
    options = ["--keep-header-case", "--single-line", "--format", "parquet"]
    assert main(["analyze", str(tmp_path), *path_args, *options], spark) == 0

    legs = spark.read.parquet(
        str(tmp_path / "processed" / "flights_engineered.parquet")
    )
    assert legs.dtypes[:8] == [
        ("FL_DATE", "timestamp_ntz"),
        ("Origin", "string"),
        ("DEST", "string"),
        ("Gate", "string"),
        ("Seats", "bigint"),
        ("Wifi", "boolean"),
        ("Crew", "string"),
        ("round_trip_id", "string"),
    ]
    assert rows(legs, "Origin", "Gate", "Seats", "Wifi") == [("AAA", "007", 180, True)]


def test_unknown_column_types_are_inferred_without_catalog(spark, tmp_path, own_files):
    paths = {name: path for name, path in own_files.items() if name != "catalog"}
    profile = {
        row[:2]: row[2:] for row in rows(analyze_files(spark, paths, str(tmp_path)))
    }
    assert {table for table, _ in profile} == set(EXPECTED_ROW_COUNTS)
    assert profile["flights", "gate"] == ("bigint", 1, 0, 7)
    assert profile["airports", "elevation"] == ("double", 2, 1, 12)
    assert profile["route_summary", "total_revenue"] == ("double", 1, 0, 100)
    assert profile["tickets", "dest"] == ("string", 1, 0, None)


def test_cli_reports_malformed_record(spark, tmp_path, capsys):
    write_raw_inputs(tmp_path, FLIGHTS_CSV.replace("****", "1,204"))
    assert main(["analyze", str(tmp_path)], spark) == 1
    assert "more fields than the header: 2019-01-04" in capsys.readouterr().err
    assert not (tmp_path / "processed").exists()


def test_cli_reports_missing_route_summary(spark, tmp_path, capsys):
    assert main(["charts", str(tmp_path)], spark) == 1
    assert "No route summary is saved" in capsys.readouterr().err


def test_cli_lists_and_writes_reports(spark, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_reports()
    )

    append_raw_file(tmp_path, "flights", [leg(), leg(cancelled="1")])
    output = str(tmp_path / "out.parquet")
    assert (
        main(["report", "completion_factor", str(tmp_path), "--output", output], spark)
        == 0
    )
    assert rows(spark.read.parquet(output)) == [("AAA-BBB", 2, 1, 0.5)]
