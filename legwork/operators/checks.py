"""Generic data-quality checks that report issues without dropping rows.

Each check returns a fixed schema, even when there are no findings.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from legwork.functions.fields import format_decimal, literal, quoted
from legwork.functions.measures import OCCUPANCY_BOUNDS, total
from legwork.functions.routes import is_well_formed
from legwork.operators.skew import skew_join, repeat_rows

ISSUE_LOG_TYPES = {
    "column_name": "string",
    "issue": "string",
    "null_count": "bigint",
    "iata_code": "string",
    "value": "string",
}

_DUPLICATE = "duplicate_key"
_BAD_CODE = "bad_iata"
_OUT_OF_BOUNDS = "occupancy_out_of_bounds"


def profile_columns(df: DataFrame, with_maximum: bool = False) -> DataFrame:
    """Return each column's name, type, row count and null count, computed in a single pass.

    `with_maximum` adds `max_number`, the maximum of each numeric column.
    """

    def build_profile_expr(field: StructField) -> str:
        name = quoted(field.name)
        data_type = field.dataType
        max_expr = (
            f"max({name})"
            if with_maximum and isinstance(data_type, NumericType)
            else "NULL"
        )
        metadata_sql = f"{literal(field.name)}, {literal(data_type.simpleString())}"
        return f"struct({metadata_sql}, count(*), count(*) - count({name}), double({max_expr}))"

    profiles = (
        df.selectExpr(
            f"array({', '.join(map(build_profile_expr, df.schema))}) AS profiles"
        )
        .select(F.inline("profiles"))
        .toDF("column_name", "data_type", "row_count", "null_count", "max_number")
    )
    return profiles if with_maximum else profiles.drop("max_number")


def check_nulls(df: DataFrame) -> DataFrame:
    """Report each column that contains nulls, with its null count."""
    columns_with_nulls = profile_columns(df).where("null_count > 0")
    return columns_with_nulls.select(
        "column_name", F.lit("nulls").alias("issue"), "null_count"
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count as `key_rows`. Null keys are treated as equal."""
    counts = df.groupBy(*map(quoted, keys)).agg(F.count("*").alias("key_rows"))
    return counts.where("key_rows > 1" if keys else "false")


def check_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report the key columns of every row that has a duplicate key."""
    findings = repeat_rows(find_duplicate_keys(df, keys), "key_rows")
    return findings.select(*map(quoted, keys), F.lit(_DUPLICATE).alias("issue"))


def find_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all columns of every row that has a duplicate key, plus the row count for that key."""
    duplicates = skew_join(df, find_duplicate_keys(df, keys), keys, "key_rows")
    return duplicates.withColumn("issue", F.lit(_DUPLICATE))


def check_code_format(df: DataFrame, column: str) -> DataFrame:
    """Report each value that is not three letters. Lowercase passes; nulls and padded values fail."""
    return _select_violations(df, column, _is_malformed(column), _BAD_CODE)


def check_binary(df: DataFrame, column: str = "cancelled") -> DataFrame:
    """Report each flag that is neither 0 nor 1. Nulls fail."""
    return _select_violations(
        df, column, _is_not_binary(column), f"{column}_not_binary"
    )


def check_bounds(
    df: DataFrame,
    column: str = "occupancy_rate",
    bounds: tuple[float, float] = OCCUPANCY_BOUNDS,
    issue: str = _OUT_OF_BOUNDS,
) -> DataFrame:
    """Report each value outside the inclusive bounds. Nulls pass."""
    return _select_violations(df, column, _is_out_of_bounds(column, bounds), issue)


def issue_log(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Run all five checks on cleaned legs and airports and union the findings.

    Checks on missing columns are skipped. Airports are scanned once. Legs are scanned once for
    null counts, and two of their columns once more for both value-level checks.
    """
    findings = [check_nulls(legs)]
    if "iata_code" in airports.columns:
        code = F.col("iata_code")
        row_count = F.col("count")
        checks = [
            F.when(row_count > 1, _issue_struct(_DUPLICATE, iata_code=code)),
            F.when(_is_malformed("iata_code"), _issue_struct(_BAD_CODE, value=code)),
        ]
        code_issues = (
            airports.groupBy(code).count().select(row_count, _explode_issues(checks))
        )
        findings.append(repeat_rows(code_issues, "count"))
    checks = []
    if "cancelled" in legs.columns:
        flag_issue = _issue_struct("cancelled_not_binary", value=F.col("cancelled"))
        checks.append(F.when(_is_not_binary("cancelled"), flag_issue))
    if "occupancy_rate" in legs.columns:
        occupancy_issue = _issue_struct(
            _OUT_OF_BOUNDS, value=format_decimal("occupancy_rate")
        )
        checks.append(
            F.when(
                _is_out_of_bounds("occupancy_rate", OCCUPANCY_BOUNDS), occupancy_issue
            )
        )
    if checks:
        findings.append(legs.select(_explode_issues(checks)))
    return reduce(DataFrame.unionByName, map(_to_issue_log, findings))


def join_cardinality(
    left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: str
) -> DataFrame:
    """Check whether joining to `right` on each column in `left_on` would fan out the left rows.

    Returns `is_safe`, the `max_matches` of any left row (null if `left` is empty), `left_rows` and
    `rows_after_lookup`. Only per-key counts are joined, so the fan-out is never materialized.
    """
    left_counts = (
        left.unpivot([], list(map(quoted, left_on)), "left_column", "key")
        .groupBy("left_column", "key")
        .agg(F.count("*").alias("uses"))
    )
    right_counts = right.groupBy(F.col(quoted(right_on)).alias("key")).agg(
        F.count("*").alias("matches")
    )
    match_count = F.coalesce("matches", F.lit(0))

    def summarize_cardinality(column: str) -> Column:
        is_current_column = F.col("left_column") == column
        max_matches = F.max(F.when(is_current_column, match_count))
        row_count = F.when(is_current_column, F.col("uses"))
        return F.struct(
            F.lit(column).alias("left_column"),
            F.coalesce(max_matches <= 1, F.lit(False)).alias("is_safe"),
            max_matches.cast("double").alias("max_matches"),
            total(row_count).alias("left_rows"),
            total(row_count * F.greatest(match_count, F.lit(1))).alias(
                "rows_after_lookup"
            ),
        )

    stats = left_counts.join(right_counts, "key", "left").agg(
        F.array(*map(summarize_cardinality, left_on)).alias("all")
    )
    return stats.select(F.inline("all"))


def _is_malformed(column: str) -> Column:
    return ~is_well_formed(F.upper(quoted(column))).eqNullSafe(True)


def _is_not_binary(column: str) -> Column:
    return ~F.col(quoted(column)).isin(0, 1).eqNullSafe(True)


def _is_out_of_bounds(column: str, bounds: tuple[float, float]) -> Column:
    return ~F.col(quoted(column)).between(*bounds)


def _select_violations(
    df: DataFrame, column: str, is_violated: Column, issue: str
) -> DataFrame:
    return df.where(is_violated).selectExpr(
        f"{quoted(column)} AS value", f"{literal(issue)} AS issue"
    )


def _issue_struct(
    issue: str, iata_code: Column | None = None, value: Column | None = None
) -> Column:
    record = F.struct(F.lit(issue), F.lit(iata_code), F.lit(value))
    return record.cast("struct<issue: string, iata_code: string, value: string>")


def _explode_issues(checks: Sequence[Column]) -> Column:
    """Emit one row per non-null issue struct."""
    return F.inline(F.array_compact(F.array(*checks)))


def _to_issue_log(findings: DataFrame) -> DataFrame:
    select_exprs = [
        f"CAST({name if name in findings.columns else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in ISSUE_LOG_TYPES.items()
    ]
    return findings.selectExpr(*select_exprs)
