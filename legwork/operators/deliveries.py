"""Audit and load CSV deliveries: small files from many senders, each with its own header.

A delivery is a row with a `file_id` and the full file contents in `csv_text`. Files are parsed
within their partition, so loading requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions import fields
from legwork.functions.csv_text import split_fields, split_records
from legwork.functions.routes import on_time
from legwork.functions.times import in_quarter
from legwork.operators.cleaning import clean_flights, clean_tickets
from legwork.operators.inference import resolve_column_type, value_type_bit
from legwork.operators.shaping import with_pushdown_barrier
from legwork.operators.skew import skew_join
from legwork.period import DEFAULT_QUARTER, Quarter
from legwork.sources.storage import checkpoint_table

ACCEPTED = "accepted"
REJECTED = "rejected"
EMPTY = "empty"

DELIVERED_FLIGHT_COLUMNS = (
    "fl_date",
    "op_carrier",
    "origin",
    "dest",
    "dep_delay",
    "arr_delay",
    "cancelled",
    "distance",
    "occupancy_rate",
)


def audit_deliveries(files: DataFrame) -> DataFrame:
    """Return each file's status, column and record counts, ragged record counts and `copy_of`.

    A file is rejected if its header lacks an origin or destination column. `copy_of` is the first
    file with identical contents. Contents are compared by SHA-256 to avoid shuffling them.
    """
    field_counts = F.transform("records", lambda record: F.size(split_fields(record)))
    column_count = F.coalesce(F.array_size("header"), F.lit(0))

    def count_records(predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("widths", predicate)).cast("long")

    audited = checkpoint_table(
        _with_header(files)
        .withColumn("widths", field_counts)
        .select(
            "file_id",
            _file_status().alias("status"),
            column_count.alias("column_count"),
            F.greatest(F.size("widths") - 1, F.lit(0))
            .cast("long")
            .alias("record_count"),
            count_records(lambda field_count: field_count > column_count).alias(
                "long_records"
            ),
            count_records(lambda field_count: field_count < column_count).alias(
                "short_records"
            ),
            F.sha2("csv_text", 256).alias("digest"),
        )
    )
    originals = (
        audited.where(F.col("status") != EMPTY)
        .groupBy("digest")
        .agg(F.min("file_id").alias("original"), F.count("*").alias("deliveries"))
        .where("deliveries > 1")
    )
    return (
        skew_join(audited, originals, ["digest"], "deliveries", "left")
        .withColumn("copy_of", F.nullif("original", "file_id"))
        .drop("digest", "original", "deliveries")
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Return value counts and inferred types for each file and column position.

    `inferred_type` is the column's type within its file. `dataset_type` is the common type of all
    columns with that name across the dataset's files, suitable for a merged schema.
    """
    # Include the header as record 0 so that header-only files keep their columns.
    records = _with_header(files).select(
        "file_id",
        "dataset",
        "header",
        F.posexplode("records").alias("record_no", "record"),
    )
    cells = (
        with_pushdown_barrier(records, cells=split_fields(F.col("record")))
        .where(F.size("cells") <= F.size("header"))
        .select("*", F.posexplode("header").alias("index", "column_name"))
        .withColumns(
            {"position": F.col("index") + 1, "cell": F.get("cells", F.col("index"))}
        )
    )
    is_data_row = F.col("record_no") > 0
    is_missing = fields.text("cell").isNull()
    column_stats = checkpoint_table(
        cells.groupBy("file_id", "position", "dataset", "column_name").agg(
            F.count_if(is_data_row & ~is_missing).alias("value_count"),
            F.count_if(is_data_row & is_missing).alias("missing_count"),
            F.bit_or(F.when(is_data_row, value_type_bit("cell"))).alias("kinds"),
        )
    )
    join_keys = ["dataset", "column_name"]
    dataset_types = column_stats.groupBy(*join_keys).agg(
        resolve_column_type(F.bit_or("kinds")).alias("dataset_type"),
        F.count("*").alias("uses"),
    )
    return skew_join(column_stats, dataset_types, join_keys, "uses").select(
        *("file_id", "position", "column_name", "value_count", "missing_count"),
        resolve_column_type(F.col("kinds")).alias("inferred_type"),
        "dataset_type",
    )


def parse_flight_records(
    files: DataFrame, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Return the rows of `parse_delivered_flights` along with error rows.

    Each rejected file and each record with too many fields yields one error row, whose `refusal`
    holds the file name, reason, record number and raw text.
    """
    raw = _extract_columns(files, dict.fromkeys(DELIVERED_FLIGHT_COLUMNS))
    return (
        clean_flights(raw, quarter=None)
        .where(
            F.isnotnull("refusal")
            | ~_header_contains("FL_DATE")
            | in_quarter(F.col("fl_date"), quarter)
        )
        .withColumn(
            "op_carrier", F.when(_header_contains("OP_CARRIER"), F.col("op_carrier"))
        )
        .withColumn("on_time_arr", on_time(F.col("arr_delay")))
        .drop("header")
    )


def parse_delivered_flights(
    files: DataFrame, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Parse accepted files into typed legs for the quarter.

    Files without a date column keep all their legs. Missing columns are null, except that legs
    default to not cancelled.
    """
    return parse_flight_records(files, quarter).where("refusal IS NULL").drop("refusal")


def parse_delivered_tickets(
    files: DataFrame, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Parse accepted files into typed tickets for the quarter.

    Missing `year`, `quarter` and `roundtrip` columns default to a round trip in the requested
    quarter.
    """
    defaults = {
        "year": str(quarter.year),
        "quarter": str(quarter.number),
        "roundtrip": "1",
    }
    null_defaults = dict.fromkeys(("origin", "dest", "passengers", "itin_fare"))
    valid_records = _extract_columns(files, defaults | null_defaults).where(
        "refusal IS NULL"
    )
    return clean_tickets(valid_records.drop("header", "refusal"), quarter)


def _with_header(files: DataFrame) -> DataFrame:
    """Add `records`, `header` (trimmed names, null for an empty file) and `body` (data records)."""
    names = F.transform(split_fields(F.get("records", 0)), fields.strip)
    body = F.slice("records", 2, F.size("records"))
    files = with_pushdown_barrier(files, records=split_records("csv_text"))
    return with_pushdown_barrier(files, header=names).withColumn("body", body)


def _extract_columns(files: DataFrame, defaults: Mapping[str, str | None]) -> DataFrame:
    """Return each record's requested columns as raw strings, with its header and any `refusal`.

    `defaults` maps each column to the value used when a file lacks it. Short records are padded
    with nulls. A rejected file yields a single row.
    """
    positions = {f"{name}_at": _header_position(name) for name in defaults}
    parsed_files = _with_header(files).withColumns(
        {"status": _file_status(), **positions}
    )
    is_accepted = F.col("status") == ACCEPTED
    is_rejected = F.col("status") == REJECTED
    raw_records = F.when(is_accepted, F.col("body")).when(
        is_rejected, F.array("csv_text")
    )
    records = with_pushdown_barrier(
        parsed_files.select("*", F.posexplode(raw_records).alias("index", "record")),
        cells=F.when(is_accepted, split_fields(F.col("record"))),
    )
    error_details = F.struct(
        "file_name",
        F.when(is_rejected, "unusable_header")
        .otherwise("too_many_fields")
        .alias("reason"),
        F.when(is_accepted, F.col("index") + 1).alias("record_no"),
        F.col("record").alias("text"),
    )
    parse_error = F.when(
        is_rejected | (F.array_size("cells") > F.size("header")), error_details
    )
    values = {
        name: F.when(F.isnull(f"{name}_at"), F.lit(default)).otherwise(
            F.try_element_at("cells", f"{name}_at")
        )
        for name, default in defaults.items()
    }
    return with_pushdown_barrier(records, refusal=parse_error, **values).select(
        "file_id", "header", *defaults, "refusal"
    )


def _header_position(column: str) -> Column:
    """Return the 1-based position of a column's first match in the header, or null if absent."""
    aliases = ["DEST", "DESTINATION"] if column == "dest" else [column.upper()]
    positions = [
        F.nullif(F.array_position("header", name), F.lit(0)) for name in aliases
    ]
    return F.coalesce(*positions).cast("int")


def _header_contains(name: str) -> Column:
    return F.array_contains("header", name)


def _file_status() -> Column:
    is_valid = _header_contains("ORIGIN") & (
        _header_contains("DEST") | _header_contains("DESTINATION")
    )
    return (
        F.when(F.isnull("header"), EMPTY).when(is_valid, ACCEPTED).otherwise(REJECTED)
    )
