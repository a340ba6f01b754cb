"""Route revenue and leaderboards, updated incrementally from the ticket and flight streams."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.operators.cleaning import clean_flights, clean_tickets
from legwork.operators.features import engineer_flights, flown_legs, round_trip_tickets
from legwork.operators.ranking import build_leaderboards
from legwork.operators.revisions import TICKET_PRECEDENCE
from legwork.operators.routes import (
    ROUTE_KEY,
    aggregate_route_sales,
    aggregate_route_totals,
    summarize_totals,
)
from legwork.sources.versioned import BucketedTable, VersionedTable, id_bucket
from legwork.streaming.base import AggregateJob


class TicketRevenue(AggregateJob):
    """Aggregates revenue per route, deduplicating each itinerary to its latest version.

    Route subtotals are stored per itinerary bucket, and each batch recomputes only the buckets it
    changes. Nothing is subtracted, so retracting a fare leaves no rounding error.
    """

    sources = ("tickets",)
    keys = ("itin_id",)

    @cached_property
    def _subtotals(self) -> BucketedTable:
        return BucketedTable(self.spark, self._path("subtotals"), F.col("part"))

    @cached_property
    def _revenue(self) -> VersionedTable:
        return VersionedTable(self.spark, self._path("revenue"), keep_history=False)

    def read(self) -> DataFrame:
        return self._revenue.read()

    def _bucket(self) -> Column:
        return id_bucket("itin_id")

    def _aggregate(self, raw_tickets: DataFrame) -> DataFrame:
        return (
            clean_tickets(raw_tickets, self.quarter)
            .groupBy("itin_id")
            .agg(F.max(F.struct(*TICKET_PRECEDENCE)).alias("latest"))
            .select("itin_id", "latest.*")
        )

    def _refresh(self, batch_id: int) -> None:
        changed_buckets = self._aggregates.changed_since(self._subtotals.latest())
        tickets = round_trip_tickets(self._aggregates.read(changed_buckets)).withColumn(
            "part", self._bucket()
        )
        self._subtotals.replace(
            changed_buckets, aggregate_route_sales(tickets, ["part"]), batch_id
        )

        route_totals = (
            self._subtotals.read()
            .groupBy(ROUTE_KEY)
            .sum("ticket_count", "total_revenue")
        )
        self._revenue.commit(
            route_totals.toDF(ROUTE_KEY, "itineraries", "total_revenue"), batch_id
        )


class RouteLeaderboards(AggregateJob):
    """Ranks the busiest, most profitable and recommended routes.

    Both streams feed one query, so they share a checkpoint and resume together.
    """

    sources = ("flights", "tickets")
    keys = (ROUTE_KEY, "leg_dir")

    @cached_property
    def _boards(self) -> VersionedTable:
        return VersionedTable(self.spark, self._path("boards"), keep_history=False)

    def read(self) -> DataFrame:
        return self._boards.read()

    def _bucket(self) -> Column:
        # Use a single bucket, since scoring reads all route totals in every batch anyway.
        return F.lit(0)

    def _aggregate(self, raw_flights: DataFrame, raw_tickets: DataFrame) -> DataFrame:
        return aggregate_route_totals(
            flown_legs(engineer_flights(clean_flights(raw_flights, self.quarter))),
            round_trip_tickets(clean_tickets(raw_tickets, self.quarter)),
        )

    def _refresh(self, batch_id: int) -> None:
        self._boards.commit(
            build_leaderboards(summarize_totals(self._aggregates.read())), batch_id
        )
