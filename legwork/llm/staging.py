"""Stage intermediate DataFrames in shared storage to truncate lineage and survive executor loss."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from legwork.sources.storage import (
    new_workspace,
    join_path,
    session_settings,
    temporary_workspace,
)

Stage = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are never read after the write, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def write_and_reload(
    df: DataFrame, path: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. The path must not already exist."""
    spark = df.sparkSession
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**options or {}).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame in shared storage, retaining the files for the caller to read."""
    return write_and_reload(df, new_workspace(df.sparkSession, purpose))


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function that writes and reloads a DataFrame. Staged files are deleted on exit."""
    counter = itertools.count()
    with temporary_workspace(spark, purpose) as staging_dir:
        yield lambda df: write_and_reload(
            df, join_path(staging_dir, str(next(counter)))
        )
