"""Cast raw tables to the types defined in a schema catalog.

A catalog is a table with the case-insensitive columns `table_name`, `column_name` and `dtype` (or
`table`, `column` and `dtype`). An optional `entry_no` column defines the order of its entries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.functions import fields
from legwork.operators.cleaning import alias_column, normalize_headers

REJECTED = "rejected"

# Supported pandas dtype names, mapped to their Spark SQL types.
TARGET_TYPES = {
    "int64": "bigint",
    "Int64": "bigint",
    "float64": "double",
    "object": "string",
    "string": "string",
    "bool": "boolean",
    "datetime64[ns]": "timestamp_ntz",
}

_PARSERS = {
    "bigint": fields.whole_number,
    "double": fields.number,
    "string": fields.text,
    "boolean": fields.boolean,
    "timestamp_ntz": fields.date_time,
    REJECTED: fields.text,
}
_CAST_AUDIT_SCHEMA = (
    "column_name string, target_type string, missing_count bigint, unfit_count bigint"
)


def resolve_target_types(
    catalog: DataFrame | None, tables: Mapping[str, DataFrame]
) -> dict[str, dict[str, str]]:
    """Return the target type of each string column listed in the catalog, keyed by table.

    Name matching ignores case and surrounding whitespace, and a column's last entry takes
    precedence. Unknown dtypes map to `REJECTED`. No types are resolved if the catalog is None or
    lacks a required column.
    """
    target_types: dict[str, dict[str, str]] = {name: {} for name in tables}
    if catalog is None:
        return target_types
    entries = normalize_headers(catalog, lower_case=True)
    entries = alias_column(
        alias_column(entries, "table", "table_name"), "column", "column_name"
    )
    if not {"table_name", "column_name", "dtype"} <= set(entries.columns):
        return target_types

    string_columns = {
        f"{table_name}.{column}".lower(): (table_name, column)
        for table_name, df in tables.items()
        for column, data_type in df.dtypes
        if data_type == "string"
    }
    lookup_key = F.lower(
        F.concat(fields.strip("table_name"), F.lit("."), fields.strip("column_name"))
    )
    entry_order = (
        F.col("entry_no")
        if "entry_no" in entries.columns
        else F.monotonically_increasing_id()
    )
    latest_entries = (
        entries.select(lookup_key.alias("name"), "dtype", entry_order.alias("entry_no"))
        .where(F.col("name").isin(list(string_columns)))
        .groupBy("name")
        .agg(fields.strip(F.max_by("dtype", "entry_no")))
    )
    # Safe to collect: at most one row per input column remains, regardless of catalog size.
    for qualified_name, dtype in latest_entries.collect():
        table_name, column = string_columns[qualified_name]
        target_types[table_name][column] = TARGET_TYPES.get(dtype, REJECTED)
    return target_types


def cast_to_target_types(
    raw_df: DataFrame, target_types: Mapping[str, str]
) -> DataFrame:
    """Cast the listed columns to their target types. Missing and unparseable values become null."""
    return raw_df.withColumns(
        {name: _PARSERS[data_type](name) for name, data_type in target_types.items()}
    )


def audit_casts(raw_df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Count missing values and cast failures for each listed column."""
    if not target_types:
        return raw_df.sparkSession.createDataFrame([], _CAST_AUDIT_SCHEMA)
    column_stats = []
    for name, data_type in target_types.items():
        present_count = F.count(fields.text(name))
        parsed_count = F.count(_PARSERS[data_type](name))
        missing_count = F.count("*") - present_count
        failed_count = present_count - parsed_count
        column_stats.append(
            F.struct(F.lit(name), F.lit(data_type), missing_count, failed_count)
        )
    stats_array = F.array(*column_stats).cast(f"array<struct<{_CAST_AUDIT_SCHEMA}>>")
    return raw_df.agg(stats_array.alias("reports")).select(F.inline("reports"))
