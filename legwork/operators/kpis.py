"""Operational KPIs per route and per carrier, computed from engineered flight legs.

Every function first aggregates the legs, with partial aggregation before the shuffle. Windows run
only on the aggregated rows, in partitions bounded by the calendar or a small set of values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.functions.fields import MISSING_CODE
from legwork.functions.measures import (
    valid_occupancy_or_null,
    pooled_rate,
    positive_or_null,
    total,
)
from legwork.functions.routes import on_time
from legwork.functions.times import flight_day, flight_month
from legwork.operators.cleaning import DELAY_CAUSES
from legwork.operators.features import is_flown
from legwork.operators.routes import (
    ROUTE_KEY,
    aggregate_legs_by_direction,
    aggregate_route_sales,
    aggregate_route_volume,
)
from legwork.operators.skew import skew_join
from legwork.sources.storage import checkpoint_table


def completion_factor(legs: DataFrame) -> DataFrame:
    """Compute the fraction of each route's scheduled legs that were not cancelled."""
    counts = legs.groupBy(ROUTE_KEY).agg(
        F.count("*").alias("scheduled_legs"),
        F.count_if(is_flown(legs)).alias("flown_legs"),
    )
    return counts.withColumn(
        "completion_factor", F.col("flown_legs") / F.col("scheduled_legs")
    )


def load_factor(flown_legs: DataFrame) -> DataFrame:
    """Compute mean occupancy per route, over all reported rates and over valid rates only."""
    return flown_legs.groupBy(ROUTE_KEY).agg(
        F.count("occupancy_rate").alias("measured_legs"),
        F.avg("occupancy_rate").alias("load_factor"),
        F.avg(valid_occupancy_or_null()).alias("in_bounds_load_factor"),
    )


def compute_direction_balance(flown_legs: DataFrame) -> DataFrame:
    """Count each route's legs by direction, and its round trips when both directions are required."""
    is_forward = F.col("origin") <= F.col("dest")
    direction_counts = flown_legs.groupBy(ROUTE_KEY, "leg_dir").agg(
        F.count_if(is_forward).alias("forward"), F.count("*").alias("legs")
    )
    forward_legs = F.sum("forward")
    reverse_legs = F.sum("legs") - F.sum("forward")
    return direction_counts.groupBy(ROUTE_KEY).agg(
        forward_legs.alias("forward_legs"),
        reverse_legs.alias("reverse_legs"),
        F.min("legs").alias("completed_round_trips"),
        F.least(forward_legs, reverse_legs).alias("strict_round_trips"),
        F.abs(forward_legs - reverse_legs).alias("unpaired_legs"),
    )


def sweep_on_time_thresholds(
    flown_legs: DataFrame, thresholds: Sequence[int] = (0, 15, 30, 60)
) -> DataFrame:
    """Compute departure, arrival and combined on-time rates per route and threshold (in minutes)."""

    def build_metrics(threshold: int) -> Column:
        on_time_dep, on_time_arr = (
            on_time(F.col(name), threshold) for name in ("dep_delay", "arr_delay")
        )
        leg_count = F.count("*")
        return F.struct(
            F.lit(threshold).alias("threshold_min"),
            leg_count.alias("flown_legs"),
            (F.count_if(on_time_dep) / leg_count).alias("on_time_dep_rate"),
            (F.count_if(on_time_arr) / leg_count).alias("on_time_arr_rate"),
            (F.count_if(on_time_dep & on_time_arr) / leg_count).alias(
                "on_time_both_rate"
            ),
        )

    route_metrics = flown_legs.groupBy(ROUTE_KEY).agg(
        F.array(*map(build_metrics, thresholds)).alias("sweep")
    )
    return route_metrics.select(ROUTE_KEY, F.inline("sweep"))


def compute_rolling_punctuality(flown_legs: DataFrame, days: int = 7) -> DataFrame:
    """Compute the rolling `days`-day leg count and on-time arrival rate per route and day flown."""
    daily_counts = flown_legs.groupBy(ROUTE_KEY, flight_day().alias("flight_day")).agg(
        F.count("*").alias("flown_legs"),
        F.count_if("on_time_arr").alias("on_time_legs"),
    )
    route_window = Window.partitionBy(ROUTE_KEY).orderBy(F.unix_date("flight_day"))
    rolling_window = route_window.rangeBetween(1 - days, 0)
    rolling_legs = F.sum("flown_legs").over(rolling_window)
    return daily_counts.select(
        ROUTE_KEY,
        "flight_day",
        "flown_legs",
        rolling_legs.alias(f"legs_{days}d"),
        (F.sum("on_time_legs").over(rolling_window) / rolling_legs).alias(
            f"on_time_arr_rate_{days}d"
        ),
    )


def aggregate_delay_causes(flown_legs: DataFrame) -> DataFrame:
    """Aggregate affected legs, delay minutes and share of route delay per route and reported cause."""
    cause_metrics = [
        F.struct(
            F.lit(cause).alias("cause"),
            F.count(positive_or_null(cause)).alias("affected_legs"),
            F.sum(positive_or_null(cause)).alias("delay_minutes"),
        )
        for cause in DELAY_CAUSES
    ]
    route_minutes = sum(total(positive_or_null(cause)) for cause in DELAY_CAUSES)
    return (
        flown_legs.groupBy(ROUTE_KEY)
        .agg(
            F.array(*cause_metrics).alias("causes"),
            route_minutes.alias("route_minutes"),
        )
        .select(ROUTE_KEY, F.inline("causes"), "route_minutes")
        .where("affected_legs > 0")
        .withColumn("minute_share", F.col("delay_minutes") / F.col("route_minutes"))
        .drop("route_minutes")
    )


def route_coverage(legs: DataFrame, tickets: DataFrame) -> DataFrame:
    """Classify every scheduled or ticketed route as flown, sold, both or neither."""
    leg_counts = completion_factor(legs).drop("completion_factor")
    has_flights = F.col("flown_legs") > 0
    has_sales = F.col("ticket_count") > 0
    status = (
        F.when(has_flights & has_sales, "flown_and_sold")
        .when(has_flights, "flown_only")
        .when(has_sales, "sold_only")
        .otherwise("neither")
    )
    return (
        leg_counts.join(aggregate_route_sales(tickets), ROUTE_KEY, "full")
        .fillna(0, ["scheduled_legs", "flown_legs", "ticket_count"])
        .withColumn("status", status)
    )


def compute_monthly_ranks(flown_legs: DataFrame) -> DataFrame:
    """Rank routes by completed round trips per month, with the month-over-month rank change.

    Ranks are computed over distinct trip counts (at most sqrt(2n) for n legs), so no single task
    has to sort all the routes in a month.
    """
    month_col = "month_start"
    trips_col = "completed_round_trips"
    direction_counts = aggregate_legs_by_direction(
        flown_legs.withColumn(month_col, flight_month()), [month_col]
    )
    volumes = checkpoint_table(
        aggregate_route_volume(direction_counts, [month_col]).select(
            month_col, ROUTE_KEY, trips_col
        )
    )

    cumulative_routes = F.sum("routes").over(
        Window.partitionBy(month_col).orderBy(F.desc(trips_col))
    )
    ranks = (
        volumes.groupBy(month_col, trips_col)
        .agg(F.count("*").alias("routes"))
        .withColumn("route_rank", cumulative_routes - F.col("routes") + 1)
    )

    route_window = Window.partitionBy(ROUTE_KEY).orderBy(month_col)
    has_previous_month = F.lag(month_col).over(route_window) == F.add_months(
        month_col, -1
    )
    return (
        skew_join(volumes, ranks, [month_col, trips_col], "routes")
        .drop("routes")
        .withColumn(
            "previous_rank",
            F.when(has_previous_month, F.lag("route_rank").over(route_window)),
        )
        .withColumn("places_gained", F.col("previous_rank") - F.col("route_rank"))
    )


def compute_carrier_shares(flown_legs: DataFrame) -> DataFrame:
    """Compute each route's carrier count, top carrier and Herfindahl index (sum of squared shares)."""
    carrier_legs = (
        flown_legs.where(F.col("op_carrier") != MISSING_CODE)
        .groupBy(ROUTE_KEY, "op_carrier")
        .agg(F.count("*").alias("legs"))
    )
    total_legs = F.sum("legs")
    return carrier_legs.groupBy(ROUTE_KEY).agg(
        total_legs.alias("flown_legs"),
        F.count("*").alias("carrier_count"),
        F.min(F.struct(-F.col("legs"), "op_carrier"))["op_carrier"].alias("leader"),
        (F.max("legs") / total_legs).alias("leader_share"),
        (F.sum(F.pow("legs", 2)) / F.pow(total_legs, 2)).alias("concentration"),
    )


def build_carrier_rollup(legs: DataFrame) -> DataFrame:
    """Aggregate completion, on-time and load KPIs by carrier-month, carrier, month and overall."""
    was_flown = is_flown(legs)
    occupancy = F.when(was_flown, F.col("occupancy_rate"))
    # Pre-aggregate the legs because cube replicates its input for each grouping set.
    subtotals = legs.groupBy("op_carrier", flight_month().alias("month_start")).agg(
        F.count("*").alias("scheduled"),
        F.count_if(was_flown).alias("flown"),
        F.count_if(was_flown & F.col("on_time_arr")).alias("on_time"),
        F.count(occupancy).alias("measured"),
        F.sum(occupancy).alias("occupancy"),
    )
    grains = F.lit(["carrier_month", "carrier", "month", "total"])
    metrics = {
        "scheduled_legs": F.sum("scheduled"),
        "completion_factor": pooled_rate("flown", "scheduled"),
        "on_time_arr_rate": pooled_rate("on_time", "flown"),
        "load_factor": pooled_rate("occupancy", "measured"),
    }
    return (
        subtotals.cube("op_carrier", "month_start")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("grain", "op_carrier", "month_start", *metrics)
    )


def compare_route_kpis(flown_legs: DataFrame) -> DataFrame:
    """Count each route's legs, round trips and on-time legs before and after a data change.

    The boolean columns `before` and `after` flag which versions contain each leg, so both versions
    are aggregated in a single pass.
    """
    versions = ("before", "after")
    direction_counts = flown_legs.groupBy(ROUTE_KEY, "leg_dir").agg(
        *(F.count_if(version).alias(f"legs_{version}") for version in versions),
        *(
            F.expr(f"count_if({version} AND on_time_arr) AS on_time_{version}")
            for version in versions
        ),
    )

    def count_round_trips(version: str) -> Column:
        return F.coalesce(F.min(positive_or_null(f"legs_{version}")), F.lit(0))

    return direction_counts.groupBy(ROUTE_KEY).agg(
        *(F.sum(f"legs_{version}").alias(f"legs_{version}") for version in versions),
        *(count_round_trips(version).alias(f"trips_{version}") for version in versions),
        *(
            F.sum(f"on_time_{version}").alias(f"on_time_{version}")
            for version in versions
        ),
    )
