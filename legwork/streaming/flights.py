"""Tables updated incrementally from the flight report and flight revision streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from legwork.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, flight_day
from legwork.operators.audits import count_hourly_violations
from legwork.operators.cleaning import clean_flights
from legwork.operators.features import engineer_flights, is_flown
from legwork.operators.revisions import DELETE, get_latest_revisions
from legwork.operators.routes import ROUTE_KEY
from legwork.sources.versioned import id_bucket
from legwork.streaming.base import AggregateJob, StreamJob

_DAYS_PER_BUCKET = 7


class FlightIngest(StreamJob):
    """Cleans flight reports, adds features, and appends each to a Parquet table exactly once."""

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self._path("flights_engineered"))

    def _writer(self, raw_flights: DataFrame) -> DataStreamWriter:
        engineered = engineer_flights(clean_flights(raw_flights, self.quarter))
        return engineered.writeStream.format("parquet").option(
            "path", self._path("flights_engineered")
        )


class DailyRouteKpis(AggregateJob):
    """Aggregates flight volume, cancellations and on-time rate per day and route.

    A report received `deadline_hours` or more after the start of its flight day counts only as
    late. Lateness is based on the report's `received_at` timestamp, not on processing time.
    """

    keys = ("flight_day", ROUTE_KEY)
    deadline_hours = 72

    def _bucket(self) -> Column:
        return F.floor(F.unix_date("flight_day") / _DAYS_PER_BUCKET)

    def _aggregate(self, raw_flights: DataFrame) -> DataFrame:
        legs = engineer_flights(clean_flights(raw_flights, self.quarter))
        day_start = F.unix_date("flight_day").cast("long") * SECONDS_PER_DAY
        late = (
            F.unix_seconds("received_at")
            >= day_start + self.deadline_hours * SECONDS_PER_HOUR
        )
        flown = ~late & is_flown(legs)
        cancelled = ~late & ~is_flown(legs)
        on_time_rate = F.try_divide(
            F.count_if(flown & F.col("on_time_arr")), F.count_if(flown)
        )
        return (
            legs.withColumn("flight_day", flight_day())
            .groupBy(*self.keys)
            .agg(
                F.count_if(flown).alias("flown_legs"),
                F.count_if(cancelled).alias("cancelled_legs"),
                F.count_if(late).alias("late_reports"),
                on_time_rate.alias("on_time_arr_rate"),
            )
        )


class QualityMonitor(AggregateJob):
    """Tracks data quality violations and alerts by hour received, across all periods."""

    keys = ("hour_start",)

    def _bucket(self) -> Column:
        return F.floor(
            F.unix_seconds("hour_start") / (_DAYS_PER_BUCKET * SECONDS_PER_DAY)
        )

    def _aggregate(self, raw_flights: DataFrame) -> DataFrame:
        return count_hourly_violations(raw_flights)


class LatestRevisions(AggregateJob):
    """Tracks each revised leg's latest state across all periods, handling out-of-order revisions."""

    sources = ("flight_revisions",)
    keys = ("leg_id",)

    def _bucket(self) -> Column:
        return id_bucket("leg_id")

    def _aggregate(self, revisions: DataFrame) -> DataFrame:
        revision_columns = ("leg_id", "revision_id", "revised_at")
        leg_columns = ("fl_date", "origin", "dest", "arr_delay", "cancelled")
        cleaned = clean_flights(revisions, quarter=None).select(
            *revision_columns, "change_kind", *leg_columns
        )
        deleted = F.col("change_kind") == DELETE
        return get_latest_revisions(cleaned).select(
            *revision_columns,
            deleted.alias("deleted"),
            *(F.when(~deleted, F.col(name)).alias(name) for name in leg_columns),
        )
