"""Count connections at each airport without a self-join on legs.

The number of departures in an interval is the difference between two cumulative counts. Arrivals
and departures therefore share one timeline per airport and carrier, and each arrival looks up the
count at the start and end of its layover window. Identical events are pre-aggregated and the
timeline is bucketed into slots of a few hours to limit skew from hubs. As the input grows, the
number of tasks increases rather than their size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.functions.fields import MISSING_CODE

# Each leg expands to roughly four timeline rows, which take about 2 KB to sort and aggregate.
LEGS_PER_TASK = 150_000

_SLOT_KEYS = ("airport_code", "op_carrier", "slot")
_TIME_COLUMNS = ("minute", "last_risky", "latest")


def hub_connections(
    timed_legs: DataFrame,
    min_layover: int = 45,
    max_layover: int = 180,
    min_transfer: int = 30,
    leg_count: int | None = None,
) -> DataFrame:
    """Count available and at-risk connections per airport and carrier.

    Expects the output of `rotations.prepare_timed_legs`. A connection departs within the layover
    limits after the inbound leg's scheduled arrival and does not return to that leg's origin. It is
    at risk if the arrival delay is unknown or leaves less than `min_transfer` minutes.

    `leg_count` is an approximate row count, used only to choose the number of partitions. If it is
    omitted, the legs are counted first.
    """
    legs = timed_legs.where(F.col("op_carrier") != MISSING_CODE)
    num_partitions = _estimate_partition_count(legs, leg_count)
    raw_events = _build_slot_events(legs, min_layover, max_layover, min_transfer)
    events = (
        raw_events.repartition(num_partitions, *raw_events.columns)
        .groupBy(*raw_events.columns)
        .count()
    )
    is_arrival = F.isnotnull("latest")
    count = F.col("count")
    times = F.array_distinct(F.array(*_TIME_COLUMNS))
    timeline = events.repartition(num_partitions, *_SLOT_KEYS).withColumn(
        "at", F.explode(times)
    )

    def cumulative_departures(*keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy("at", is_arrival)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(F.when(is_arrival, 0).otherwise(count)).over(cumulative_window)

    def onward_count_at(time_column: str) -> Column:
        return F.max(F.when(F.col("at") == F.col(time_column), F.col("onward")))

    arrivals = (
        timeline.where("at IS NOT NULL")
        .withColumn(
            "onward",
            cumulative_departures(*_SLOT_KEYS)
            - cumulative_departures(*_SLOT_KEYS, "other_end"),
        )
        .where(is_arrival)
        .groupBy(*events.columns)
        .agg(
            (onward_count_at("latest") - onward_count_at("minute")).alias("options"),
            (onward_count_at("last_risky") - onward_count_at("minute")).alias("risky"),
        )
    )
    return (
        arrivals.where("options > 0")
        .groupBy("airport_code", "op_carrier")
        .agg(
            F.sum(count * F.col("options")).alias("connections"),
            F.sum(count * F.col("risky")).alias("at_risk"),
            F.sum(count).alias("inbound_legs"),
        )
    )


def _estimate_partition_count(legs: DataFrame, leg_count: int | None) -> int:
    """Size partitions by leg count, since AQE would use the compressed size before the explode."""
    required = math.ceil(
        (legs.count() if leg_count is None else leg_count) / LEGS_PER_TASK
    )
    return max(required, legs.sparkSession.sparkContext.defaultParallelism)


def _build_slot_events(
    legs: DataFrame, min_layover: int, max_layover: int, min_transfer: int
) -> DataFrame:
    """Build the departure and arrival events for each time slot.

    Of the time columns, a departure sets only `minute`. An arrival connects to departures in
    (`minute`, `latest`], and those at or before `last_risky` are at risk.
    """
    layover_span = max_layover - min_layover + 1
    slot_minutes = 4 * layover_span

    def build_event(
        airport: str, other_end: str, slot: Column, *times: Column
    ) -> Column:
        endpoints = (
            F.col(airport).alias("airport_code"),
            F.col(other_end).alias("other_end"),
        )
        time_fields = (time.alias(name) for time, name in zip(times, _TIME_COLUMNS))
        return F.struct(*endpoints, slot.alias("slot"), *time_fields)

    # Departures fall on whole minutes, so the bounds can be rounded inward.
    minute = F.col("minute")
    null_time = F.lit(None).cast("long")
    scheduled_arr = minute + F.col("crs_elapsed_time")
    earliest = F.ceil(scheduled_arr + min_layover)
    latest = F.floor(scheduled_arr + max_layover)
    first_safe = F.greatest(
        F.ceil(scheduled_arr + F.col("arr_delay") + min_transfer), earliest
    )
    last_risky = F.when(F.isnull("arr_delay"), latest).otherwise(
        F.least(first_safe - 1, latest)
    )
    arrival_slot = F.floor(earliest / slot_minutes)
    arrival = build_event(
        "dest", "origin", arrival_slot, earliest - 1, last_risky, latest
    )

    # Replicate departures early in a slot to the previous slot, whose last layovers overlap them.
    dep_slot = F.floor(minute / slot_minutes)
    departure, overlap = (
        build_event("origin", "dest", slot, minute, null_time, null_time)
        for slot in (dep_slot, dep_slot - 1)
    )
    events = F.array(
        departure,
        F.when(F.pmod(minute, slot_minutes) < layover_span, overlap),
        F.when(F.col("crs_elapsed_time") > 0, arrival),
    )
    return legs.select("op_carrier", F.inline(events)).where("slot IS NOT NULL")
