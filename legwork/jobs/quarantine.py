"""Load inputs and quarantine invalid data along with the rejection reason."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.operators.audits import with_rule_violations
from legwork.operators.deliveries import parse_flight_records
from legwork.operators.shaping import union_tables
from legwork.period import DEFAULT_QUARTER, Quarter
from legwork.sources.files import write_with_quarantine


class LoadResult(NamedTuple):
    """The accepted and quarantined tables written by a load."""

    accepted: DataFrame
    quarantined: DataFrame

    def reconciled_with(self, source_df: DataFrame) -> LoadResult:
        """Check that accepted and quarantined row counts sum to the source count, and return self."""
        tables = {"source": source_df, **self._asdict()}
        counts_df = union_tables(
            {name: df.groupBy().count() for name, df in tables.items()}
        )
        row_counts = dict(counts_df.collect())
        if row_counts["accepted"] + row_counts["quarantined"] != row_counts["source"]:
            raise RuntimeError(
                f"The stored tables do not add up to their source: {row_counts}"
            )
        return self


def quarantine_flights(raw_flights: DataFrame, folder: str) -> LoadResult:
    """Write the raw rows that pass every rule and quarantine the rest, leaving values unchanged.

    Raises RuntimeError if the stored row counts do not reconcile with the input.
    """
    validated_df = with_rule_violations(raw_flights)
    accepted_df, quarantined_df = write_with_quarantine(
        validated_df, F.col("reasons") == "", folder
    )
    return LoadResult(accepted_df.drop("reasons"), quarantined_df).reconciled_with(
        raw_flights
    )


def load_flight_deliveries(
    files: DataFrame, folder: str, quarter: Quarter = DEFAULT_QUARTER
) -> LoadResult:
    """Write typed legs parsed from delivered CSV files, and quarantine rejected files and records."""
    records_df = parse_flight_records(files, quarter)
    accepted_df, quarantined_df = write_with_quarantine(
        records_df, F.isnull("refusal"), folder
    )
    return LoadResult(
        accepted_df.drop("refusal"), quarantined_df.select("file_id", "refusal.*")
    )
