"""Analyze aircraft rotations: the sequence of legs flown by each aircraft.

Times are whole minutes since the Unix epoch. `prepare_timed_legs` keeps one leg per aircraft and
minute, so a window partition holds at most 132,480 rows (the minutes in a quarter), even for a
skewed tail number that appears on a third of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from legwork.functions.fields import MISSING_CODE, code
from legwork.functions.routes import is_valid_airport_code, round_trip_id
from legwork.functions.times import (
    MINUTES_PER_DAY,
    departure_epoch_minute,
    epoch_minute_to_timestamp,
)
from legwork.operators.routes import ROUTE_KEY
from legwork.operators.shaping import with_pushdown_barrier
from legwork.operators.skew import first_per_group

LEG_DETAIL_COLUMNS = (
    "leg_id",
    "origin",
    "dest",
    "op_carrier",
    "dep_delay",
    "arr_delay",
    "crs_elapsed_time",
)


def prepare_timed_legs(flown_legs: DataFrame) -> DataFrame:
    """Keep legs with a known tail number, a departure `minute` and valid airport codes.

    Legs are deduplicated by tail number and departure minute.
    """
    parsed_legs = with_pushdown_barrier(
        flown_legs,
        tail_num=code("tail_num"),
        minute=departure_epoch_minute(),
        origin=F.col("origin"),
        dest=F.col("dest"),
    )
    valid_legs = parsed_legs.select("tail_num", "minute", *LEG_DETAIL_COLUMNS).where(
        (F.col("tail_num") != MISSING_CODE)
        & F.isnotnull("minute")
        & is_valid_airport_code("origin")
        & is_valid_airport_code("dest")
    )
    return first_per_group(
        valid_legs,
        ["tail_num", "minute"],
        list(map(F.asc_nulls_last, LEG_DETAIL_COLUMNS)),
    )


def build_rotations(timed_legs: DataFrame) -> DataFrame:
    """Number each aircraft's legs, adding scheduled ground time and an airport continuity flag."""
    minutes_since_previous = F.col("minute") - _lag("minute")
    return timed_legs.select(
        "tail_num",
        epoch_minute_to_timestamp("minute").alias("departure"),
        *LEG_DETAIL_COLUMNS,
        F.row_number().over(_rotation_window()).cast("long").alias("leg_no"),
        _is_connected().alias("connected"),
        (minutes_since_previous - _lag("crs_elapsed_time")).alias("ground_minutes"),
    )


def count_flown_round_trips(timed_legs: DataFrame, max_hours: int = 24) -> DataFrame:
    """Count each route's same-aircraft, out-and-back round trips and the aircraft that flew them.

    In a run of consecutive legs that each reverse the previous one, every second leg is a return.
    """
    reverses_previous = (
        _is_connected()
        & (F.col("dest") == _lag("origin"))
        & (F.col("dest") != F.col("origin"))
        & (F.col("minute") - _lag("minute") <= max_hours * 60)
    )
    return (
        _with_runs(timed_legs, reverses_previous)
        .groupBy("tail_num", round_trip_id().alias(ROUTE_KEY))
        .agg(
            F.count("*").alias("legs"),
            F.count_if(F.col("run_step") % 2 == 1).alias("returns"),
        )
        .groupBy(ROUTE_KEY)
        .agg(
            F.sum("legs").alias("timed_legs"),
            F.sum("returns").alias("round_trips"),
            F.count_if(F.col("returns") > 0).alias("aircraft_count"),
        )
    )


def find_delay_chains(timed_legs: DataFrame, min_delay: float = 15) -> DataFrame:
    """Find each aircraft's same-day delay propagation chains, identified by their first leg."""
    is_same_day = F.floor(F.col("minute") / MINUTES_PER_DAY) == F.floor(
        _lag("minute") / MINUTES_PER_DAY
    )
    has_propagated_delay = (
        _is_connected()
        & is_same_day
        & (_lag("arr_delay") >= min_delay)
        & (F.col("dep_delay") >= min_delay)
    )
    is_downstream = F.col("run_step") > 0
    return (
        _with_runs(timed_legs, has_propagated_delay)
        .groupBy("tail_num", "run_start")
        .agg(
            epoch_minute_to_timestamp(F.min("minute")).alias("root_departure"),
            F.min_by("leg_id", "minute").alias("root_leg_id"),
            F.min_by("origin", "minute").alias("root_origin"),
            F.count_if(is_downstream).alias("later_legs"),
            F.sum(F.when(is_downstream, F.col("dep_delay"))).alias("knock_on_minutes"),
        )
        .where("later_legs > 0")
        .drop("run_start")
    )


def _rotation_window() -> WindowSpec:
    return Window.partitionBy("tail_num").orderBy("minute")


def _lag(col_name: str) -> Column:
    return F.lag(col_name).over(_rotation_window())


def _is_connected() -> Column:
    return F.col("origin") == _lag("dest")


def _with_runs(timed_legs: DataFrame, continues_run: Column) -> DataFrame:
    """Split each rotation into runs, starting a new one wherever `continues_run` is false or null.

    Adds `run_start`, the number of the run's first leg, and `run_step`, the 0-based offset from it.
    """
    leg_no = F.row_number().over(_rotation_window())
    numbered_legs = timed_legs.withColumns(
        {"leg_no": leg_no, "continues": continues_run.eqNullSafe(True)}
    )
    cumulative_window = _rotation_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_start = F.max(F.when(~F.col("continues"), F.col("leg_no"))).over(
        cumulative_window
    )
    with_run_start = numbered_legs.withColumn("run_start", run_start)
    return with_run_start.withColumn("run_step", F.col("leg_no") - F.col("run_start"))
