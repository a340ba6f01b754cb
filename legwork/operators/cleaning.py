"""Clean raw airports, flights and tickets into typed tables for one quarter.

Parsers are selected by column name. Every column is optional, and columns without a parser pass
through with missing-value markers replaced by null. Only the period filters drop rows: cancelled
legs, one-way tickets and duplicates are kept. All steps are stateless, so they support streaming.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions import fields
from legwork.functions.fields import (
    ISO_DATE,
    MISSING_CODE,
    DateFormat,
    deduplicate_column_names,
    quoted,
)
from legwork.functions.times import in_quarter
from legwork.period import DEFAULT_QUARTER, Quarter

# Columns holding delay minutes by cause.
DELAY_CAUSES = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)

# Columns parsed as numbers or as codes.
FLIGHT_NUMERIC_COLUMNS = (
    "dep_delay",
    "arr_delay",
    "distance",
    "crs_elapsed_time",
    "actual_elapsed_time",
    "air_time",
    *DELAY_CAUSES,
    "occupancy_rate",
)
TICKET_NUMERIC_COLUMNS = ("passengers", "itin_fare", "distance")
TRIP_CODE_COLUMNS = ("op_carrier", "origin", "dest")

# Columns of each input whose type is set by cleaning. All others pass through.
CLEANED_COLUMNS = {
    "airports": ("iata_code", "airport", "city", "state", "country"),
    "flights": ("fl_date", "cancelled", *TRIP_CODE_COLUMNS, *FLIGHT_NUMERIC_COLUMNS),
    "tickets": (
        "year",
        "quarter",
        "roundtrip",
        *TRIP_CODE_COLUMNS,
        *TICKET_NUMERIC_COLUMNS,
    ),
}


def normalize_headers(df: DataFrame, lower_case: bool = False) -> DataFrame:
    """Trim whitespace from column names and add a numeric suffix to duplicates."""
    stripped = (header.strip() for header in df.columns)
    names = deduplicate_column_names(
        map(str.lower, stripped) if lower_case else stripped
    )
    return df if names == df.columns else df.toDF(*names)


def alias_column(df: DataFrame, alias: str, name: str) -> DataFrame:
    """Rename `alias` to `name`, unless that column already exists."""
    return df if name in df.columns else df.withColumnRenamed(alias, name)


def standardize_columns(df: DataFrame) -> DataFrame:
    """Normalize and lowercase column names, and rename `destination` to `dest`."""
    return alias_column(normalize_headers(df, lower_case=True), "destination", "dest")


def filter_quarter(
    df: DataFrame,
    date_column: str = "fl_date",
    quarter: Quarter = DEFAULT_QUARTER,
    date_formats: Sequence[DateFormat] = (ISO_DATE,),
) -> DataFrame:
    """Return the rows dated in the quarter, unmodified, or all rows if `date_column` is absent."""
    if date_column not in df.columns:
        return df
    raw_date = F.col(quoted(date_column))
    if dict(df.dtypes)[date_column] != "string":
        return df.where(
            (raw_date >= str(quarter.start)) & (raw_date < str(quarter.end))
        )
    if tuple(date_formats) == (ISO_DATE,):
        # Redundant with the filter below, but this predicate is pushed down to skip other years.
        df = df.where(raw_date.startswith(f"{quarter.year:04d}-"))
    return df.where(in_quarter(fields.date_time(date_column, date_formats), quarter))


def filter_period_columns(
    df: DataFrame, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Keep rows whose `year` and `quarter` match the quarter. Missing columns are ignored."""
    for name, expected in (("year", quarter.year), ("quarter", quarter.number)):
        if name in df.columns:
            df = df.where(fields.equals_number(name, expected))
    return df


def clean_airports(
    raw: DataFrame, missing_code: str | None = MISSING_CODE
) -> DataFrame:
    """Standardize airport codes without dropping or merging rows."""
    parsers = {"iata_code": partial(fields.code, missing_code=missing_code)}
    return _parse_columns(standardize_columns(raw), parsers)


def clean_flights(
    raw: DataFrame,
    quarter: Quarter | None = DEFAULT_QUARTER,
    date_formats: Sequence[DateFormat] = (ISO_DATE,),
    missing_code: str | None = MISSING_CODE,
) -> DataFrame:
    """Return typed legs for a quarter. `quarter=None` keeps all rows, even undated ones."""
    flights = standardize_columns(raw)
    if quarter is not None:
        flights = filter_quarter(flights, "fl_date", quarter, date_formats)
    parsers = {
        "fl_date": partial(fields.date_time, formats=date_formats),
        "cancelled": fields.flag,
        **dict.fromkeys(
            TRIP_CODE_COLUMNS, partial(fields.code, missing_code=missing_code)
        ),
        **dict.fromkeys(FLIGHT_NUMERIC_COLUMNS, fields.number),
    }
    return _parse_columns(flights, parsers)


def clean_tickets(
    raw: DataFrame,
    quarter: Quarter | None = DEFAULT_QUARTER,
    missing_code: str | None = MISSING_CODE,
) -> DataFrame:
    """Return typed tickets for a quarter. `quarter=None` keeps all rows, even undated ones."""
    tickets = standardize_columns(raw)
    parsers = {
        "year": fields.whole_number,
        "quarter": fields.whole_number,
        "roundtrip": fields.indicator,
        **dict.fromkeys(
            TRIP_CODE_COLUMNS, partial(fields.code, missing_code=missing_code)
        ),
        **dict.fromkeys(TICKET_NUMERIC_COLUMNS, fields.number),
    }
    if quarter is not None:
        tickets = filter_period_columns(tickets, quarter)
        parsers["year"] = lambda _: F.lit(quarter.year).cast("long")
        parsers["quarter"] = lambda _: F.lit(quarter.number).cast("long")
    return _parse_columns(tickets, parsers)


def _parse_columns(
    df: DataFrame, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Apply each parser to its column, casting non-string inputs to string first."""
    typed_columns = [
        name for name, dtype in df.dtypes if name in parsers and dtype != "string"
    ]
    if typed_columns:
        df = df.withColumns(
            {name: F.col(name).cast("string") for name in typed_columns}
        )
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: parsers.get(name, fields.text)(name) for name in string_columns}
    )
