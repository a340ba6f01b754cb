"""Publish typed tables for downstream consumers, with metrics to validate them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions.measures import total
from legwork.functions.times import flight_day
from legwork.jobs.concurrency import run_concurrently
from legwork.operators.catalog import (
    cast_to_target_types,
    resolve_target_types,
    audit_casts,
)
from legwork.operators.features import is_flown
from legwork.operators.routes import ROUTE_KEY
from legwork.operators.shaping import union_tables
from legwork.sources.files import (
    is_parquet,
    read_raw_csv,
    write_and_reload,
    write_table,
)
from legwork.sources.storage import exists, join_path


def export_legs(engineered_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the export at `path`, and return daily control totals from the stored copy."""
    stored_df = write_and_reload(engineered_df, path)
    return stored_df.groupBy(flight_day().alias("flight_day")).agg(
        F.count("*").alias("legs"),
        F.count_if(is_flown(stored_df)).alias("flown_legs"),
        F.count_distinct(ROUTE_KEY).alias("routes"),
        F.count_if(F.isnull("arr_delay")).alias("null_arr_delays"),
        total("distance").alias("miles"),
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a schema catalog from Parquet or CSV, or return None if the path does not exist."""
    if not exists(spark, path):
        return None
    return spark.read.parquet(path) if is_parquet(path) else read_raw_csv(spark, path)


def store_typed_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    catalog_path: str,
    output_dir: str,
) -> DataFrame:
    """Cast raw tables to the catalog's types, write them as Parquet, and report cast failures."""
    target_types = resolve_target_types(read_catalog(spark, catalog_path), tables)

    def write_typed_table(name: str) -> None:
        write_table(
            cast_to_target_types(tables[name], target_types[name]),
            join_path(output_dir, f"{name}.parquet"),
        )

    run_concurrently(spark, write_typed_table, tables)
    return union_tables(
        {
            name: audit_casts(raw_df, target_types[name])
            for name, raw_df in tables.items()
        }
    )
