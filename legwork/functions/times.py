"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from legwork.period import Quarter

MINUTES_PER_DAY = 1440
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400

_CLOCK_TIME = r"\A(?:[01]\d|2[0-3])[0-5]\d\z"


def flight_day() -> Column:
    """Return the flight date of a cleaned leg."""
    return F.col("fl_date").cast("date")


def flight_month() -> Column:
    """Truncate a cleaned leg's flight date to the first day of the month."""
    return F.trunc(flight_day(), "month")


def in_quarter(date_column: Column, quarter: Quarter) -> Column:
    """Check whether a date or TIMESTAMP_NTZ falls within the quarter."""
    return F.trunc(date_column.cast("date"), "quarter") == F.lit(
        str(quarter.start)
    ).cast("date")


def departure_minute_of_day() -> Column:
    """Return the scheduled departure in minutes after midnight; null if it is not valid HHmm."""
    dep_time = F.col("crs_dep_time")
    minutes = F.substring(dep_time, 1, 2).cast("int") * 60 + F.substring(
        dep_time, 3, 2
    ).cast("int")
    return F.when(dep_time.rlike(_CLOCK_TIME), minutes)


def departure_epoch_minute() -> Column:
    """Return the scheduled departure in epoch minutes, assuming all airports share a time zone."""
    return (
        F.unix_date(flight_day()).cast("long") * MINUTES_PER_DAY
        + departure_minute_of_day()
    )


def epoch_minute_to_timestamp(minute: Column | str) -> Column:
    """Convert minutes since the Unix epoch to TIMESTAMP_NTZ."""
    minute = F.col(minute) if isinstance(minute, str) else minute
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + minute * F.expr(
        "INTERVAL 1 MINUTE"
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, SECONDS_PER_HOUR))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    days = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")
