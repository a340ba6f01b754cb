"""Raw tables, each stored as `<name>.parquet` (a file or directory) in one data directory.

Source fields arrive as CSV text and are kept as strings; only IDs and timestamps are typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from legwork.sources.storage import join_path

# String columns of flight and ticket records, followed by the columns with non-string types.
LEG_FIELDS = (
    "fl_date",
    "op_carrier",
    "op_carrier_fl_num",
    "tail_num",
    "origin",
    "destination",
    "crs_dep_time",
    "dep_delay",
    "arr_delay",
    "cancelled",
    "distance",
    "crs_elapsed_time",
    "actual_elapsed_time",
    "air_time",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
    "occupancy_rate",
)
TICKET_FIELDS = (
    "year",
    "quarter",
    "op_carrier",
    "origin",
    "destination",
    "roundtrip",
    "passengers",
    "itin_fare",
    "distance",
)
TYPED_FIELDS = {
    "leg_id": LongType(),
    "itin_id": LongType(),
    "revision_id": LongType(),
    "opening_id": LongType(),
    "file_id": LongType(),
    "entry_no": LongType(),
    "received_at": TimestampType(),
    "revised_at": TimestampType(),
}


def raw_schema(*names: str) -> StructType:
    """Build a raw schema from column names. Type lookup ignores case and surrounding whitespace."""
    return StructType(
        [
            StructField(name, TYPED_FIELDS.get(name.strip().lower(), StringType()))
            for name in names
        ]
    )


SCHEMAS = {
    "flights": raw_schema("leg_id", *LEG_FIELDS, "received_at"),
    "tickets": raw_schema("itin_id", *TICKET_FIELDS, "received_at"),
    "flight_revisions": raw_schema(
        "revision_id", "leg_id", "change_kind", "revised_at", *LEG_FIELDS, "received_at"
    ),
    "csv_files": raw_schema(
        "file_id", "dataset", "file_name", "csv_text", "received_at"
    ),
    "airports": raw_schema("iata_code", "airport", "city", "state", "country"),
    "schema_catalog": raw_schema("entry_no", "table_name", "column_name", "dtype"),
    "route_openings": raw_schema(
        *("opening_id", "op_carrier", "origin", "destination"),
        *("opening_date", "weekly_round_trips", "distance"),
    ),
    "opening_flights": raw_schema("leg_id", *LEG_FIELDS, "received_at"),
    "opening_tickets": raw_schema(
        "itin_id", "travel_date", *TICKET_FIELDS, "received_at"
    ),
}


def raw_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return join_path(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(raw_path(data_dir, name))


def stream_raw(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int = 256 * 2**30,
) -> DataFrame:
    """Read a raw table as a file stream, processing any backlog in size-limited micro-batches."""
    # The file source requires a directory or a glob, and a glob also matches a single file.
    pattern = raw_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(SCHEMAS[name])
    # Raise maxFileAge: by default, files over a week older than the newest file are ignored.
    options = {"maxFileAge": "36500d", "maxBytesPerTrigger": max_bytes_per_batch}
    return reader.options(**options).parquet(pattern)
