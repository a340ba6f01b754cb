"""Helpers for loading report inputs and publishing report outputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from legwork.operators.cleaning import clean_airports, clean_flights, clean_tickets
from legwork.operators.features import engineer_flights, flown_legs, round_trip_tickets
from legwork.operators.routes import route_summary
from legwork.period import DEFAULT_QUARTER, Quarter
from legwork.sources.files import spread, write_and_reload
from legwork.sources.storage import new_workspace, join_path
from legwork.sources.tables import read_raw


@dataclass(frozen=True)
class Inputs:
    """Lazy DataFrames for one quarter of the tables in `data_dir`, at each processing stage.

    Set `whole_rows` when every column will be converted and written. In that case, repartitioning
    is worth the shuffle if the input has too few splits to use all cores.
    """

    spark: SparkSession
    data_dir: str
    quarter: Quarter = DEFAULT_QUARTER
    whole_rows: bool = False

    def raw(self, name: str) -> DataFrame:
        """Read a raw table without filtering by quarter."""
        df = read_raw(self.spark, self.data_dir, name)
        return spread(df) if self.whole_rows else df

    def airports(self) -> DataFrame:
        """Return the cleaned airports."""
        return clean_airports(self.raw("airports"))

    def legs(self) -> DataFrame:
        """Return the cleaned legs, including cancelled ones."""
        return clean_flights(self.raw("flights"), self.quarter)

    def engineered(self) -> DataFrame:
        """Return the cleaned legs with route, direction and on-time flags."""
        return engineer_flights(self.legs())

    def flown(self) -> DataFrame:
        """Return the engineered legs, excluding cancelled ones."""
        return flown_legs(self.engineered())

    def tickets(self) -> DataFrame:
        """Return the cleaned tickets, including one-way tickets."""
        return clean_tickets(self.raw("tickets"), self.quarter)

    def sold(self) -> DataFrame:
        """Return the round-trip tickets with route and revenue columns."""
        return round_trip_tickets(self.tickets())

    def summary(self, operating_cost: Column | float = 0.0) -> DataFrame:
        """Return one summary row per flown route."""
        return route_summary(self.flown(), self.sold(), operating_cost=operating_cost)


def publish_table(df: DataFrame, file_name: str) -> DataFrame:
    """Write a DataFrame to a new workspace under the shared directory and read it back."""
    return write_and_reload(
        df, join_path(new_workspace(df.sparkSession, "report"), file_name)
    )
