"""Row-level features for cleaned legs and tickets: route, direction, on-time flags and revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions.fields import number, quoted
from legwork.functions.routes import leg_direction, on_time, round_trip_id


def engineer_flights(legs: DataFrame, threshold_min: float = 0) -> DataFrame:
    """Add the route, direction and three on-time flags to every leg, including cancelled ones."""
    keys = {"round_trip_id": round_trip_id(), "leg_dir": leg_direction()}
    return legs.withColumns(keys | on_time_flags(legs, threshold_min))


def on_time_flags(
    legs: DataFrame,
    threshold_min: float = 0,
    delays: tuple[str, str] = ("dep_delay", "arr_delay"),
) -> dict[str, Column]:
    """Return flags for whether departure, arrival and both were at most `threshold_min` minutes late.

    `delays` names the two delay columns. A missing column or null delay yields false.
    """
    dep_flag, arr_flag = (
        on_time(_as_number(legs, name), threshold_min) for name in delays
    )
    return {
        "on_time_dep": dep_flag,
        "on_time_arr": arr_flag,
        "on_time_both": dep_flag & arr_flag,
    }


def is_flown(legs: DataFrame, cancelled_column: str = "cancelled") -> Column:
    """Return true unless the cancellation flag is a number with a nonzero integer part."""
    return F.coalesce(F.abs(_as_number(legs, cancelled_column)) < 1, F.lit(True))


def flown_legs(legs: DataFrame) -> DataFrame:
    """Return the legs that were not cancelled."""
    return legs.where(is_flown(legs))


def round_trip_tickets(tickets: DataFrame) -> DataFrame:
    """Filter cleaned tickets to round trips and add their route and `itinerary_revenue`.

    All tickets are kept if there is no `roundtrip` column. Revenue is passengers times fare: null
    if either is null, and 0 if either column is absent.
    """
    if "roundtrip" in tickets.columns:
        tickets = tickets.where("roundtrip = 1")
    has_revenue_columns = {"passengers", "itin_fare"} <= set(tickets.columns)
    revenue = (
        F.col("passengers") * F.col("itin_fare") if has_revenue_columns else F.lit(0.0)
    )
    return tickets.withColumns(
        {"round_trip_id": round_trip_id(), "itinerary_revenue": revenue}
    )


def _as_number(df: DataFrame, name: str) -> Column:
    """Return a raw or cleaned column as a number, or null if the column is absent."""
    dtype = dict(df.dtypes).get(name)
    if dtype is None:
        return F.lit(None).cast("double")
    return number(name) if dtype == "string" else F.col(quoted(name))
