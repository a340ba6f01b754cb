"""Audit raw flights and tickets for data that cleaning drops, repairs or masks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions import fields
from legwork.functions.measures import OCCUPANCY_BOUNDS
from legwork.functions.routes import is_valid_airport_code, is_well_formed
from legwork.functions.times import in_quarter, utc_hour
from legwork.operators.features import is_flown
from legwork.operators.shaping import union_tables
from legwork.period import DEFAULT_QUARTER, Quarter


def flight_rules() -> dict[str, Column]:
    """Map each raw-flight validation rule to a non-null predicate that is true on violation."""
    return {
        "bad_date": fields.date_time("fl_date").isNull(),
        "bad_iata": ~(
            is_valid_airport_code(fields.code("origin"))
            & is_valid_airport_code(fields.code("destination"))
        ),
        "cancelled_not_binary": ~fields.number("cancelled").isin(0, 1).eqNullSafe(True),
        "occupancy_out_of_bounds": (
            fields.number("occupancy_rate").between(*OCCUPANCY_BOUNDS).eqNullSafe(False)
        ),
    }


def with_rule_violations(raw_flights: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of violated rules that is empty for valid rows."""
    violations = [
        F.when(is_violated, name) for name, is_violated in flight_rules().items()
    ]
    return raw_flights.withColumn("reasons", F.concat_ws(",", *violations))


def count_hourly_violations(
    raw_flights: DataFrame, alert_threshold: float = 0.1
) -> DataFrame:
    """Count violations per rule and UTC ingestion hour, flagging failure rates above the threshold."""
    rules = flight_rules()
    violation_flags = raw_flights.select(
        utc_hour("received_at").alias("hour_start"),
        *(is_violated.alias(name) for name, is_violated in rules.items()),
    )
    counts = violation_flags.groupBy("hour_start").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(name).alias(name) for name in rules),
        F.count_if(F.greatest(*rules)).alias("failing_rows"),
    )
    return counts.withColumn(
        "alert", F.col("failing_rows") / F.col("row_count") > alert_threshold
    )


def audit_cancellation_flags(raw_flights: DataFrame) -> DataFrame:
    """Report raw cancellation flags other than 0 or 1, and how each is interpreted.

    Cleaning clips a flag before truncating it to an integer. `flown_if_uncleaned` shows the result
    of truncation alone; the two differ for flags of -1 and below.
    """
    issue = "cancelled_not_binary"
    return raw_flights.where(flight_rules()[issue]).select(
        "leg_id",
        F.col("cancelled").alias("raw_value"),
        fields.number("cancelled").alias("value"),
        F.lit(issue).alias("issue"),
        fields.flag("cancelled").alias("cleaned_flag"),
        is_flown(raw_flights).alias("flown_if_uncleaned"),
    )


def audit_endpoint_codes(raw_df: DataFrame) -> DataFrame:
    """Report origins and destinations that are not three letters, and whether cleaning repairs them.

    Missing values in each column are grouped under the empty string.
    """
    endpoints = raw_df.unpivot([], ["origin", "destination"], "column_name", "stored")
    raw_value = F.coalesce(fields.text("stored"), F.lit(""))
    return (
        endpoints.groupBy("column_name", raw_value.alias("raw_value"))
        .agg(F.count("*").alias("row_count"))
        .where(~is_well_formed(F.upper("raw_value")))
        .withColumn("repairable", is_valid_airport_code(fields.code("raw_value")))
    )


def unreadable_numbers(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count non-missing values that fail numeric parsing, by column and format pattern (`shape`).

    The pattern replaces each run of digits with `9` and each run of words with `a`, so `$ 90` and
    `$ 412` both map to `$ 9`. A frequent pattern indicates a format that should be fixed upstream.
    """
    unpivoted = raw_df.unpivot([], list(columns), "column_name", "cell")
    pattern = F.regexp_replace(
        F.regexp_replace("cell", "[0-9]+", "9"), "[A-Za-z][A-Za-z ]*", "a"
    )
    return (
        unpivoted.where(
            fields.text("cell").isNotNull() & fields.number("cell").isNull()
        )
        .groupBy("column_name", pattern.alias("shape"))
        .agg(F.count("*").alias("row_count"), F.min("cell").alias("example"))
    )


def reconcile_row_counts(
    raw_airports: DataFrame,
    raw_flights: DataFrame,
    raw_tickets: DataFrame,
    quarter: Quarter = DEFAULT_QUARTER,
) -> DataFrame:
    """For each raw table, count the rows that cleaning keeps and those it drops, by reason."""
    # Each predicate is true inside the quarter, false outside it and null if the period is unparseable.
    year = fields.number("year")
    quarter_number = fields.number("quarter")
    ticket_in_quarter = F.when(
        (year % 1 == 0) & (quarter_number % 1 == 0),
        (year == quarter.year) & (quarter_number == quarter.number),
    )

    def count_rows(raw_df: DataFrame, keep_condition: Column) -> DataFrame:
        return raw_df.select(keep_condition.alias("kept")).agg(
            F.count("*").alias("raw_rows"),
            F.count_if(F.isnull("kept")).alias("unreadable_period"),
            F.count_if(~F.col("kept")).alias("other_period"),
            F.count_if("kept").alias("kept_rows"),
        )

    return union_tables(
        {
            "airports": count_rows(raw_airports, F.lit(True)),
            "flights": count_rows(
                raw_flights, in_quarter(fields.date_time("fl_date"), quarter)
            ),
            "tickets": count_rows(raw_tickets, ticket_in_quarter),
        }
    )
