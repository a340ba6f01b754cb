"""Incrementally update a quarter's route summary from monthly loads, without rereading old ones."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions.times import utc_month
from legwork.operators.cleaning import clean_flights, clean_tickets
from legwork.operators.features import engineer_flights, flown_legs, round_trip_tickets
from legwork.operators.routes import (
    SUMMARY_SCHEMA,
    merge_totals,
    aggregate_route_totals,
    summarize_totals,
)
from legwork.operators.shaping import union_tables
from legwork.period import DEFAULT_QUARTER, Quarter
from legwork.sources.storage import checkpoint_table
from legwork.sources.versioned import VersionedTable


class IncrementalSummary:
    """Route totals stored as one version per load. A load is identified by its month's first day.

    Totals are stored per direction because completed round trips are not additive: their count
    can decrease when a route's second direction first appears.
    """

    def __init__(
        self, spark: SparkSession, folder: str, quarter: Quarter = DEFAULT_QUARTER
    ):
        self.spark = spark
        self.quarter = quarter
        self._totals = VersionedTable(spark, folder)

    def loads(self) -> list[date]:
        """Return the load months merged so far, oldest first."""
        return [date(*divmod(version, 100), 1) for version in self._totals.versions()]

    def merge(
        self, load_month: date, raw_flights: DataFrame, raw_tickets: DataFrame
    ) -> None:
        """Merge one load into the totals. This is a no-op if the load is already merged."""
        self._add(
            load_month,
            aggregate_route_totals(*self._prepared(raw_flights, raw_tickets)),
        )

    def catch_up(
        self, raw_flights: DataFrame, raw_tickets: DataFrame, until: datetime
    ) -> None:
        """Merge, in order, each UTC month of `received_at` after the last merged load.

        `until` is the watermark up to which all rows have arrived. Each month is merged once and
        in full, so a month that has not ended by the watermark is deferred.
        All pending months are cleaned and aggregated in a single pass.
        """
        raw_dfs = (raw_flights, raw_tickets)
        if merged_months := self.loads():
            # This filter is pushed down to the scan, which skips the files of earlier loads.
            raw_dfs = [
                df.where(
                    F.col("received_at") >= _month_end_exclusive(merged_months[-1])
                )
                for df in raw_dfs
            ]
        received_month = utc_month("received_at")
        pending_months = (
            raw_dfs[0]
            .select(received_month)
            .union(raw_dfs[1].select(received_month))
            .distinct()
            .collect()
        )

        flights_df, tickets_df = (
            df.withColumn("load", received_month) for df in self._prepared(*raw_dfs)
        )
        totals_df = checkpoint_table(
            aggregate_route_totals(flights_df, tickets_df, ["load"])
        )
        for (load_month,) in sorted(pending_months):
            if _month_end_exclusive(load_month) <= until:
                self._add(
                    load_month,
                    totals_df.where(F.col("load") == str(load_month)).drop("load"),
                )

    def summary(self) -> DataFrame:
        """Return the route summary over all loads merged so far."""
        return summarize_totals(self._totals.read())

    def history(self) -> DataFrame:
        """Return a snapshot of the route summary as of each load, keyed by `load_month`."""
        totals_by_month = {
            str(month): self._totals.read(_version_for_load(month))
            for month in self.loads()
        }
        if not totals_by_month:
            return self.spark.createDataFrame([], f"load_month date, {SUMMARY_SCHEMA}")
        snapshots_df = union_tables(totals_by_month, "load").withColumn(
            "load_month", F.to_date("load")
        )
        return summarize_totals(snapshots_df, ["load_month"])

    def _prepared(
        self, raw_flights: DataFrame, raw_tickets: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        flown_legs_df = flown_legs(
            engineer_flights(clean_flights(raw_flights, self.quarter))
        )
        return flown_legs_df, round_trip_tickets(
            clean_tickets(raw_tickets, self.quarter)
        )

    def _add(self, load_month: date, totals_df: DataFrame) -> None:
        merged_versions = self._totals.versions()
        if _version_for_load(load_month) in merged_versions:
            return
        if merged_versions and _version_for_load(load_month) < merged_versions[-1]:
            raise ValueError(
                f"The load of {load_month:%Y-%m} is older than the last one merged"
            )
        updated_df = (
            merge_totals(self._totals.read(), totals_df)
            if merged_versions
            else totals_df
        )
        self._totals.commit(updated_df, _version_for_load(load_month))


def _version_for_load(load_month: date) -> int:
    return load_month.year * 100 + load_month.month


def _month_end_exclusive(load_month: date) -> datetime:
    """Return the start of the month after `load_month`, in UTC."""
    return datetime(
        load_month.year + load_month.month // 12,
        load_month.month % 12 + 1,
        1,
        tzinfo=timezone.utc,
    )
