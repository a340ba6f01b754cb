"""Load a raw CSV input, clean it and store the cleaned table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from legwork.functions.fields import ISO_DATE, DateFormat
from legwork.jobs.layout import StorageLayout
from legwork.jobs.publishing import read_catalog
from legwork.operators import cleaning
from legwork.operators.catalog import (
    REJECTED,
    cast_to_target_types,
    resolve_target_types,
)
from legwork.operators.inference import infer_column_types
from legwork.period import DEFAULT_QUARTER, Quarter
from legwork.sources.files import read_raw_csv, spread, write_and_reload, write_table
from legwork.sources.storage import session_settings
from legwork.sources.tables import read_raw

INPUTS = ("airports", "flights", "tickets")


@dataclass(frozen=True)
class ReadOptions:
    """Paths and read options for the CSV inputs.

    Inputs missing from `paths` use the layout's default path. Columns without a cleaning rule
    remain strings, unless `infer_types` is set or a schema `catalog` path is given. In that case
    they are cast to the catalog's type, falling back to a type inferred from all their values.
    `multiline` is passed to `read_raw_csv`.
    """

    paths: Mapping[str, str] = field(default_factory=dict)
    date_formats: Sequence[DateFormat] = (ISO_DATE,)
    multiline: bool = True
    catalog: str | None = None
    infer_types: bool = False
    keep_header_case: bool = False

    def __post_init__(self) -> None:
        if unknown_inputs := set(self.paths) - set(INPUTS):
            raise ValueError(f"The inputs are {INPUTS}, not {sorted(unknown_inputs)}")


class LoadedInput(NamedTuple):
    """A cleaned input with lowercase column names, and the column renames to apply on write."""

    table: DataFrame
    spelling: dict[str, str]


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits generated methods to a size the JVM can JIT-compile.

    Whole-stage codegen would otherwise fuse the parsing and cleaning of a wide record into one
    oversized method that runs interpreted. The setting is session-wide, so wrap threads that load
    inputs concurrently in a single `with` block.
    """
    return session_settings(spark, {"spark.sql.codegen.hugeMethodLimit": "8000"})


def load_input(
    spark: SparkSession,
    layout: StorageLayout,
    input_name: str,
    quarter: Quarter = DEFAULT_QUARTER,
    read_options: ReadOptions = ReadOptions(),
) -> LoadedInput:
    """Read one of the three `INPUTS` from CSV using its header, and apply its cleaning rules."""
    date_formats = read_options.date_formats
    cleaners = {
        "airports": cleaning.clean_airports,
        "flights": partial(
            cleaning.clean_flights, quarter=quarter, date_formats=date_formats
        ),
        "tickets": partial(cleaning.clean_tickets, quarter=quarter),
    }
    path = read_options.paths.get(input_name, layout.raw(input_name))
    should_cast = read_options.infer_types or read_options.catalog is not None
    raw_df = read_raw_csv(
        spark, path, read_options.multiline, typed_ids=not should_cast
    )
    standardized_df = cleaning.standardize_columns(raw_df)
    target_types = (
        _resolve_pass_through_types(standardized_df, input_name, read_options.catalog)
        if should_cast
        else {}
    )
    header_names = _map_header_names(raw_df) if read_options.keep_header_case else {}
    return LoadedInput(
        cleaners[input_name](
            cast_to_target_types(spread(standardized_df), target_types)
        ),
        header_names,
    )


def ingest(
    spark: SparkSession,
    layout: StorageLayout,
    input_name: str,
    quarter: Quarter = DEFAULT_QUARTER,
    read_options: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Clean a raw CSV input, overwrite its processed table, and return the stored copy."""
    cleaned_df, header_names = load_input(
        spark, layout, input_name, quarter, read_options
    )
    with limit_codegen_method_size(spark):
        return write_and_reload(
            cleaned_df.withColumnsRenamed(header_names),
            layout.processed(input_name),
            layout.gzip,
        )


def export_input(
    spark: SparkSession, data_dir: str, layout: StorageLayout, input_name: str
) -> None:
    """Export a raw Parquet table, unchanged, as the CSV input of an analysis."""
    write_table(
        spread(read_raw(spark, data_dir, input_name)),
        layout.raw(input_name),
        layout.gzip,
    )


def _resolve_pass_through_types(
    df: DataFrame, input_name: str, catalog_path: str | None
) -> dict[str, str]:
    pass_through_df = df.drop(*cleaning.CLEANED_COLUMNS[input_name])
    catalog_df = read_catalog(df.sparkSession, catalog_path) if catalog_path else None
    catalog_types = resolve_target_types(catalog_df, {input_name: pass_through_df})[
        input_name
    ]
    valid_types = {
        column: dtype for column, dtype in catalog_types.items() if dtype != REJECTED
    }
    string_columns = [
        column for column, dtype in pass_through_df.dtypes if dtype == "string"
    ]
    return valid_types | infer_column_types(
        pass_through_df, [c for c in string_columns if c not in valid_types]
    )


def _map_header_names(raw_df: DataFrame) -> dict[str, str]:
    """Map standardized names to their header casing. A shortened name maps to the header's prefix."""
    headers = cleaning.normalize_headers(raw_df).columns
    standardized_names = cleaning.standardize_columns(raw_df).columns
    return {
        name: header[: len(name)] for name, header in zip(standardized_names, headers)
    }
