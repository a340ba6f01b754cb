"""Disruption episodes per airport, updated incrementally from the flight stream."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions.times import MINUTES_PER_DAY, epoch_minute_to_timestamp
from legwork.operators.cleaning import clean_flights
from legwork.operators.disruptions import (
    EPISODE_GAP_MINUTES,
    find_disruptions,
    sessionize_disruptions,
)
from legwork.sources.versioned import BucketedTable
from legwork.streaming.base import AggregateJob


class DisruptionEpisodes(AggregateJob):
    """Sessionizes cancellations and long delays. A late report can extend an episode or merge two.

    A session window is unsuitable: it emits nothing without a watermark, cannot count distinct
    legs, and would process all of a hub's disruptions in one task. Instead, distinct disruptions
    are partitioned by day, and each episode is stored under every day within its session gap. Each
    batch recomputes the days it changed and the episodes stored under those days.
    """

    keys = ("origin", "minute", "leg_id")

    @cached_property
    def _episodes(self) -> BucketedTable:
        return BucketedTable(self.spark, self._path("episodes"), F.col("day"))

    def read(self) -> DataFrame:
        deduplicated = self._episodes.read().where(
            F.col("day") == _day(F.col("first_minute"))
        )
        return deduplicated.select(
            "origin",
            epoch_minute_to_timestamp("first_minute").alias("first_moment"),
            epoch_minute_to_timestamp("last_minute").alias("last_moment"),
            "disrupted_legs",
        )

    def _bucket(self) -> Column:
        return _day(F.col("minute"))

    def _aggregate(self, raw_flights: DataFrame) -> DataFrame:
        return (
            find_disruptions(clean_flights(raw_flights, self.quarter))
            .groupBy(*self.keys)
            .count()
        )

    def _refresh(self, batch_id: int) -> None:
        last_version = self._episodes.latest()
        if last_version is None:
            self._episodes.replace(
                (),
                _explode_by_day(sessionize_disruptions(self._aggregates.read())),
                batch_id,
            )
        elif changed_days := self._aggregates.changed_since(last_version):
            self._revise(changed_days, batch_id)

    def _revise(self, changed_days: set[int], batch_id: int) -> None:
        changed_days_col = F.lit(sorted(changed_days)).cast("array<bigint>")
        day = F.col("day")
        reopened = _explode_by_day(
            self._episodes.read(changed_days).drop("day").distinct()
        )
        affected_days = changed_days | self._episodes.buckets_of(reopened)

        # Safe to broadcast: per valid airport code, at most two reopened episodes extend into
        # another day, one at each end.
        on_other_days = F.broadcast(
            reopened.where(~F.array_contains(changed_days_col, day))
        )
        in_reopened = F.col("minute").between(
            F.col("first_minute"), F.col("last_minute")
        )
        affected = (
            self._aggregates.read(affected_days)
            .withColumn("day", self._bucket())
            .join(on_other_days, ["origin", "day"], "left")
            .where(F.array_contains(changed_days_col, day) | in_reopened)
            .select(*self.keys)
        )

        rewrite_days = affected_days | {
            changed_day + offset for changed_day in changed_days for offset in (-1, 1)
        }
        unchanged = self._episodes.read(rewrite_days).where(
            ~F.arrays_overlap(_days_within_gap(), changed_days_col)
        )
        self._episodes.replace(
            rewrite_days,
            unchanged.unionByName(_explode_by_day(sessionize_disruptions(affected))),
            batch_id,
        )


def _day(minute: Column) -> Column:
    return F.floor(minute / MINUTES_PER_DAY)


def _days_within_gap() -> Column:
    first = F.col("first_minute")
    last = F.col("last_minute")
    return F.sequence(
        _day(first - EPISODE_GAP_MINUTES), _day(last + EPISODE_GAP_MINUTES)
    )


def _explode_by_day(episodes: DataFrame) -> DataFrame:
    return episodes.withColumn("day", F.explode(_days_within_gap()))
