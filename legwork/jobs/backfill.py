"""The route summary of every quarter, stored so that one quarter can be rebuilt alone."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.operators.cleaning import clean_flights, clean_tickets
from legwork.operators.features import engineer_flights, flown_legs, round_trip_tickets
from legwork.operators.routes import (
    SUMMARY_SCHEMA,
    aggregate_legs_by_direction,
    aggregate_route_sales,
    aggregate_route_volume,
    summarize_routes,
)
from legwork.period import Quarter
from legwork.sources.storage import checkpoint_table, glob_paths, join_path, touch
from legwork.sources.versioned import COMPLETE_MARKER

_PARTITION_COLUMNS = ["year", "quarter"]
_QUARTER_FOLDERS = "year=*/quarter=*"

# A quarter's folder has an empty file of this name, followed by the number of rows behind it.
_ROW_COUNT_MARKER_PREFIX = "_rows-"


class QuarterlySummaries:
    """A Parquet table partitioned by year and quarter. Only quarters marked complete count.

    No quarter is ever closed, since reports come late. Each records how many legs and tickets it
    was built from, which shows when more have arrived.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def quarters(self) -> list[Quarter]:
        """The quarters that are stored completely."""
        markers = glob_paths(
            self.spark, self.folder, f"{_QUARTER_FOLDERS}/{COMPLETE_MARKER}"
        )
        periods = (
            re.findall(r"year=(\d+)/quarter=(\d)", marker)[-1] for marker in markers
        )
        return sorted(Quarter(int(year), int(number)) for year, number in periods)

    def backfill(self, raw_flights: DataFrame, raw_tickets: DataFrame) -> None:
        """In one pass, build each quarter that is not stored completely or has gained rows."""
        summary, rows = _build_quarterly_summaries(raw_flights, raw_tickets)
        covered = self._covered_rows()
        due = {
            quarter: count
            for quarter, count in rows.items()
            if count > covered.get(quarter, 0)
        }
        periods = [quarter.year * 10 + quarter.number for quarter in due]
        fresh = summary.where((F.col("year") * 10 + F.col("quarter")).isin(periods))

        writer = fresh.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*_PARTITION_COLUMNS).parquet(self.folder)
        for quarter, count in due.items():
            self._mark_complete(quarter, count)

    def rebuild(
        self, quarter: Quarter, raw_flights: DataFrame, raw_tickets: DataFrame
    ) -> None:
        """Replace one quarter, even by nothing, and leave the files of the others untouched."""
        summary, rows = _build_quarterly_summaries(raw_flights, raw_tickets, quarter)
        summary.drop(*_PARTITION_COLUMNS).write.mode("overwrite").parquet(
            self._path(quarter)
        )
        self._mark_complete(quarter, rows.get(quarter, 0))

    def read(self) -> DataFrame:
        """The summaries of all complete quarters."""
        schema = f"year int, quarter int, {SUMMARY_SCHEMA}"
        paths = [self._path(quarter) for quarter in self.quarters()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        stored = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )
        return stored.select(
            *_PARTITION_COLUMNS,
            *(name for name in stored.columns if name not in _PARTITION_COLUMNS),
        )

    def _path(self, quarter: Quarter) -> str:
        return join_path(
            self.folder, f"year={quarter.year}", f"quarter={quarter.number}"
        )

    def _covered_rows(self) -> dict[Quarter, int]:
        return {
            quarter: int(marker.rpartition(_ROW_COUNT_MARKER_PREFIX)[2])
            for quarter in self.quarters()
            for marker in glob_paths(
                self.spark, self._path(quarter), f"{_ROW_COUNT_MARKER_PREFIX}*"
            )
        }

    def _mark_complete(self, quarter: Quarter, rows: int) -> None:
        for marker in (f"{_ROW_COUNT_MARKER_PREFIX}{rows}", COMPLETE_MARKER):
            touch(self.spark, join_path(self._path(quarter), marker))


def _build_quarterly_summaries(
    raw_flights: DataFrame, raw_tickets: DataFrame, only: Quarter | None = None
) -> tuple[DataFrame, dict[Quarter, int]]:
    """The route summary by year and quarter, and the legs and tickets behind each flown quarter."""
    dated_legs = clean_flights(raw_flights, only).withColumns(
        {"year": F.year("fl_date"), "quarter": F.quarter("fl_date")}
    )
    flown = flown_legs(engineer_flights(dated_legs.where("fl_date IS NOT NULL")))
    volume = checkpoint_table(
        aggregate_route_volume(
            aggregate_legs_by_direction(flown, _PARTITION_COLUMNS), _PARTITION_COLUMNS
        )
    )
    sales = checkpoint_table(
        aggregate_route_sales(
            round_trip_tickets(clean_tickets(raw_tickets, only)), _PARTITION_COLUMNS
        )
    )

    counts = volume.groupBy(*_PARTITION_COLUMNS).sum("legs")
    counts = counts.join(
        sales.groupBy(*_PARTITION_COLUMNS).sum("ticket_count"),
        _PARTITION_COLUMNS,
        "left",
    ).collect()
    rows = {
        Quarter(year, number): legs + (tickets or 0)
        for year, number, legs, tickets in counts
    }
    return summarize_routes(volume, sales, _PARTITION_COLUMNS), rows
