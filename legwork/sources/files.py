"""Lossless readers and writers for CSV and Parquet tables."""

from __future__ import annotations

import csv
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from legwork.functions.csv_text import BYTE_ORDER_MARK, has_unclosed_quote, split_fields
from legwork.functions.fields import deduplicate_column_names, quoted
from legwork.sources.storage import (
    exists,
    contains_only,
    new_workspace,
    join_path,
    session_settings,
    text_lines,
)
from legwork.sources.tables import raw_schema

# Multiline CSV files are not splittable (one task reads each), so cap the records per file.
RECORDS_PER_CSV_FILE = 1_000_000

# Number of padding fields the raw reader adds to its schema beyond those in the header.
_SPARE_FIELDS = 64

# Matches the files Spark leaves in a table directory after a complete or partial write.
_TABLE_FILES_GLOB = "{part-*,_*,.*.crc,.spark-staging-*,outcome=*}"

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}

# The fastest gzip level already compresses CSV well.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them
# when nullValue is set to something else, so use a sentinel that never appears in the data.
_NULL_SENTINEL = uuid.uuid4().hex


def is_parquet(path: str) -> bool:
    """Return whether the path has a Parquet suffix. Any other suffix is treated as CSV."""
    return str(path).rstrip("/").lower().endswith(".parquet")


def read_raw_csv(
    spark: SparkSession, path: str, multiline: bool = True, typed_ids: bool = True
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, keeping fields as strings.

    Only timestamps are typed, plus IDs if `typed_ids` is set. Records may end in LF or CRLF, and
    short records are padded with nulls. A record with too many fields or an unclosed quote fails
    the read, because its field boundaries are ambiguous.

    `multiline` allows line breaks in quoted values, but each file is then read by a single task.
    Without it, Spark splits large files and such a value fails the read as an unclosed quote.
    """
    _require_exists(spark, path)
    schema = raw_schema(
        *deduplicate_column_names(
            name or "unnamed" for name in _read_header(spark, path)
        )
    )
    timestamp_indices = {
        index for index, field in enumerate(schema) if field.dataType == TimestampType()
    }

    # Spark silently pads or truncates records, but exposes the raw text of any that do not match
    # the schema. An oversized schema routes every valid record to the corrupt record column. The
    # padding fields are never read: Spark would throw and catch an error per record lacking them.
    padded_fields = [
        StructField(
            f"slot{index}",
            TimestampType() if index in timestamp_indices else StringType(),
        )
        for index in range(len(schema) + _SPARE_FIELDS)
    ]
    reader = spark.read.schema(
        StructType([*padded_fields, StructField("written", StringType())])
    ).options(
        **_CSV_DIALECT,
        multiLine=multiline,
        lineSep="\n",
        columnNameOfCorruptRecord="written",
        columnPruning=False,
    )
    record = F.expr("coalesce(written, string(slot0), '')")
    raw_text = F.col("written")
    quote_check = F.when(
        has_unclosed_quote(raw_text),
        _malformed_record_error(path, "an unclosed quote", record),
    )
    # The explode blocks predicate pushdown, so each record is split only once.
    records_df = (
        reader.csv(path)
        .where(~raw_text.eqNullSafe(""))
        .select(
            "*",
            F.explode(F.array(quote_check.otherwise(split_fields(raw_text)))).alias(
                "cells"
            ),
        )
    )
    field_count_check = F.when(F.array_size("cells") <= len(schema), True)

    def build_select_expr(index: int, field: StructField) -> str:
        dtype = field.dataType.simpleString() if typed_ids else "string"
        cast_expr = f"try_cast(nullif(get(cells, {index}), '') AS {dtype})"
        return f"{f'slot{index}' if index in timestamp_indices else cast_expr} AS {quoted(field.name)}"

    validated_df = records_df.where(
        field_count_check.otherwise(
            _malformed_record_error(path, "more fields than the header", record)
        )
    )
    return validated_df.selectExpr(
        *(build_select_expr(index, field) for index, field in enumerate(schema))
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions across all cores before expensive per-row work.

    Inputs with at least half as many partitions as the default parallelism are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def write_table(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write a DataFrame as Parquet or CSV based on the path suffix, overwriting any existing table.

    Refuses to overwrite a directory containing non-table files, to guard against mistyped paths.
    `gzip` compresses CSV output, which the readers detect automatically. Parquet is not affected.
    """
    _require_replaceable(df.sparkSession, path)
    if is_parquet(path):
        df.write.mode("overwrite").parquet(path)
        return
    ntz_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    (
        df.withColumns(
            {name: F.col(quoted(name)).cast("string") for name in ntz_columns}
        )
        .write.mode("overwrite")
        .options(**_CSV_DIALECT, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .options(
            maxRecordsPerFile=RECORDS_PER_CSV_FILE, **(_GZIP_OPTIONS if gzip else {})
        )
        .csv(path)
    )


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table written by `write_table`, using the given schema."""
    _require_exists(spark, path)
    reader = spark.read.schema(schema)
    if is_parquet(path):
        return reader.parquet(path)
    return reader.options(
        **_CSV_DIALECT, multiLine=True, enforceSchema=False, nullValue=_NULL_SENTINEL
    ).csv(path)


def write_and_reload(df: DataFrame, path: str, gzip: bool = False) -> DataFrame:
    """Write a DataFrame and read it back from storage."""
    write_table(df, path, gzip)
    return read_table(df.sparkSession, path, df.schema)


def write_with_quarantine(
    df: DataFrame, is_valid: Column, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write accepted and quarantined rows to Parquet in a single pass and return both DataFrames.

    Overwrites the `outcome=accepted` and `outcome=quarantined` partitions.
    """
    _require_replaceable(df.sparkSession, output_dir)
    tagged_df = df.withColumn(
        "outcome", F.when(is_valid, "accepted").otherwise("quarantined")
    )
    writer = tagged_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    with concurrent_outcome_writers(df.sparkSession):
        writer.partitionBy("outcome").parquet(output_dir)
    stored_df = df.sparkSession.read.schema(tagged_df.schema).parquet(output_dir)
    is_accepted = F.col("outcome") == "accepted"
    return stored_df.where(is_accepted).drop("outcome"), stored_df.where(
        ~is_accepted
    ).drop("outcome")


def concurrent_outcome_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task write both outcome partitions concurrently, avoiding a sort.

    The setting is session-wide, so wrap threads that run quarantine writes in a single context.
    """
    # Spark falls back to sort-based writing as soon as this many files are open.
    return session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"})


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize like `checkpoint_table`, but as Parquet so Spark gets accurate size statistics.

    A regular checkpoint keeps the plan's size estimate. In an iterative self-join, that estimate
    is raised to a power on each iteration, until computing it takes longer than the job itself.
    """
    return write_and_reload(
        df, join_path(new_workspace(df.sparkSession, "stage"), "rows.parquet")
    )


def _require_exists(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"No table is stored at {path}")


def _require_replaceable(spark: SparkSession, path: str) -> None:
    if exists(spark, path) and not contains_only(spark, path, _TABLE_FILES_GLOB):
        raise FileExistsError(f"{path} holds more than a table, so it is not replaced")


def _read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Return the files' common header. Raise if headers differ, as columns would be misaligned."""

    def read_first_record(uri: str) -> tuple[str, ...]:
        with text_lines(spark, unquote(uri)) as lines:
            records = csv.reader(
                line.removeprefix(BYTE_ORDER_MARK) + "\n" for line in lines
            )
            return tuple(next(filter(None, records), ()))

    with ThreadPoolExecutor() as pool:
        headers = set(
            pool.map(read_first_record, spark.read.text(path).inputFiles())
        ) - {()}
    if len(headers) > 1:
        raise ValueError(
            f"The files in {path} have different headers: {sorted(headers)[:2]}"
        )
    return next(iter(headers), ())


def _malformed_record_error(path: str, reason: str, record: Column) -> Column:
    preview = F.left(record, F.lit(200))
    return F.raise_error(F.concat(F.lit(f"A record of {path} has {reason}: "), preview))
