"""Command-line interface. Run with `python -m legwork <command>` or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from legwork.functions.fields import ISO_DATE, SLASH_DATE
from legwork.jobs.analysis import run_analysis
from legwork.jobs.backfill import QuarterlySummaries
from legwork.jobs.charts import build_charts
from legwork.jobs.curation import curate
from legwork.jobs.incremental import IncrementalSummary
from legwork.jobs.ingest import INPUTS, ReadOptions
from legwork.jobs.layout import OUTPUT_FORMATS
from legwork.jobs.publishing import export_legs
from legwork.jobs.revised_flights import RevisedFlights
from legwork.operators.routes import cost_per_mile
from legwork.period import DEFAULT_QUARTER, Quarter
from legwork.plans import discover_reports
from legwork.plans.inputs import Inputs
from legwork.session import start_session
from legwork.sources.files import write_and_reload
from legwork.streaming.episodes import DisruptionEpisodes
from legwork.streaming.flights import (
    DailyRouteKpis,
    FlightIngest,
    LatestRevisions,
    QualityMonitor,
)
from legwork.streaming.routes import RouteLeaderboards, TicketRevenue

STREAM_JOBS = {
    "flights": FlightIngest,
    "daily-kpis": DailyRouteKpis,
    "quality": QualityMonitor,
    "revisions": LatestRevisions,
    "revenue": TicketRevenue,
    "leaderboards": RouteLeaderboards,
    "episodes": DisruptionEpisodes,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, report_fn in discover_reports().items():
            print(f"{name:30}{inspect.getdoc(report_fn)}")
        return 0
    try:
        options.run(spark or start_session(), options).show(truncate=False)
    except (FileNotFoundError, FileExistsError, SparkRuntimeException) as error:
        print(f"legwork: {error}", file=sys.stderr)
        return 1
    return 0


def _run_analyze(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Analyze a quarter, reading ROOT/raw/*.csv or the given paths and writing ROOT/processed."""
    costs = (cost_per_mile(options.cost_per_mile), options.aircraft_cost)
    read_options = ReadOptions(
        paths={name: path for name in INPUTS if (path := getattr(options, name))},
        date_formats=(ISO_DATE, SLASH_DATE) if options.slash_dates else (ISO_DATE,),
        multiline=not options.single_line,
        catalog=options.catalog,
        infer_types=options.infer_types,
        keep_header_case=options.keep_header_case,
    )
    return run_analysis(
        spark,
        options.root,
        options.quarter,
        *costs,
        options.format,
        read_options,
        options.gzip,
    )


def _run_charts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the chart data for a completed analysis to ROOT/charts."""
    return build_charts(spark, options.root, options.format)


def _run_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one report on the raw Parquet tables in DATA_DIR."""
    report_fn = discover_reports()[options.name]
    accepts_quarter = "quarter" in inspect.signature(report_fn).parameters
    result = report_fn(
        spark, options.data_dir, *([options.quarter] if accepts_quarter else [])
    )
    return write_and_reload(result, options.output) if options.output else result


def _run_export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export a quarter's feature-engineered legs to PATH and show daily control totals."""
    return export_legs(
        Inputs(spark, options.data_dir, options.quarter).engineered(), options.path
    )


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Backfill route summaries for quarters that are missing from FOLDER or have new rows."""
    raw_tables = map(Inputs(spark, options.data_dir).raw, ("flights", "tickets"))
    summaries = QuarterlySummaries(spark, options.folder)
    if options.rebuild:
        summaries.rebuild(options.rebuild, *raw_tables)
    else:
        summaries.backfill(*raw_tables)
    return summaries.read()


def _run_catch_up(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge completed, unprocessed ingestion months into the route summary in FOLDER."""
    summary = IncrementalSummary(spark, options.folder, options.quarter)
    inputs = Inputs(spark, options.data_dir)
    summary.catch_up(
        inputs.raw("flights"), inputs.raw("tickets"), until=datetime.now(timezone.utc)
    )
    return summary.summary()


def _revise(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge carrier revisions into the flights table in FOLDER, creating it if needed."""
    inputs = Inputs(spark, options.data_dir)
    flights = RevisedFlights(spark, options.folder)
    flights.create(inputs.raw("flights"))
    flights.merge(inputs.raw("flight_revisions"))
    return flights.read()


def _run_curate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish validated legs and tickets to FOLDER and use them to rank routes."""
    raw_tables = map(
        Inputs(spark, options.data_dir).raw, ("flights", "flight_revisions", "tickets")
    )
    return curate(*raw_tables, options.folder, options.quarter)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job that updates a table in FOLDER from new files in DATA_DIR."""
    job = STREAM_JOBS[options.job](spark, options.folder, options.quarter)
    streams = job.streams(options.data_dir)
    if not options.every:
        return job.drain(*streams)
    job.start(*streams, every=options.every).awaitTermination()
    return job.read()


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "root": {"help": "the folder of an analysis"},
        "data_dir": {"help": "the folder with the raw Parquet tables"},
        "folder": {"help": "the folder in which the job keeps its table"},
        "path": {"help": "a table: Parquet if it ends in .parquet, else CSV"},
        "name": {
            "choices": list(discover_reports()),
            "metavar": "name",
            "help": "see the list command",
        },
        "job": {"choices": list(STREAM_JOBS)},
        "--quarter": {
            "type": Quarter.parse,
            "default": DEFAULT_QUARTER,
            "help": "as in 2019-Q1",
        },
        "--format": {"choices": OUTPUT_FORMATS, "default": "csv"},
        "--gzip": {
            "action": "store_true",
            "help": "compress the CSV files that are written",
        },
        "--cost-per-mile": {"type": float, "default": 0.0},
        "--aircraft-cost": {"type": float, "default": 0.0},
        "--slash-dates": {
            "action": "store_true",
            "help": "also accept dates such as 3/2/19",
        },
        **{f"--{name}": {"help": f"read the {name} from this path"} for name in INPUTS},
        "--single-line": {
            "action": "store_true",
            "help": "no value holds a line break, so large files can be split among tasks",
        },
        "--catalog": {
            "help": "a schema catalog with types for columns that are not cleaned"
        },
        "--infer-types": {
            "action": "store_true",
            "help": "type such columns by their values",
        },
        "--keep-header-case": {
            "action": "store_true",
            "help": "spell columns as the inputs do",
        },
        "--output": {
            "help": "store the result: as Parquet if this ends in .parquet, else as CSV"
        },
        "--rebuild": {"type": Quarter.parse, "help": "replace this one quarter"},
        "--every": {
            "help": "keep running, with a batch every interval such as '5 minutes'"
        },
    }
    commands = {
        "analyze": (
            _run_analyze,
            "root --quarter --cost-per-mile --aircraft-cost --format --slash-dates --airports "
            "--flights --tickets --single-line --catalog --infer-types --keep-header-case --gzip",
        ),
        "charts": (_run_charts, "root --format"),
        "report": (_run_report, "name data_dir --quarter --output"),
        "export": (_run_export, "data_dir path --quarter"),
        "backfill": (_run_backfill, "data_dir folder --rebuild"),
        "catch-up": (_run_catch_up, "data_dir folder --quarter"),
        "revise": (_revise, "data_dir folder"),
        "curate": (_run_curate, "data_dir folder --quarter"),
        "stream": (_run_stream, "job data_dir folder --quarter --every"),
    }
    parser = argparse.ArgumentParser(
        prog="legwork", description="Airline route analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the reports.")
    for name, (handler, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser
