"""Test helpers for building small raw tables and comparing results with reference SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from legwork.operators.cleaning import clean_flights, clean_tickets
from legwork.operators.features import engineer_flights, flown_legs, round_trip_tickets
from legwork.sources.tables import SCHEMAS

_file_counter = count()


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def leg(origin="AAA", destination="BBB", **overrides) -> dict:
    """Build a raw flight record, defaulting to a completed, on-time flight."""
    return {
        "leg_id": 1,
        "fl_date": "2019-01-15",
        "op_carrier": "XA",
        "op_carrier_fl_num": "100",
        "tail_num": "T1",
        "origin": origin,
        "destination": destination,
        "crs_dep_time": "0800",
        "dep_delay": "0",
        "arr_delay": "0",
        "cancelled": "0",
        "distance": "500",
        "crs_elapsed_time": "60",
        "occupancy_rate": "0.5",
        "received_at": parse_utc("2019-01-15 12:00"),
    } | overrides


def ticket(origin="AAA", destination="BBB", **overrides) -> dict:
    """Build a raw round-trip ticket record."""
    return {
        "itin_id": 1,
        "year": "2019",
        "quarter": "1",
        "op_carrier": "XA",
        "origin": origin,
        "destination": destination,
        "roundtrip": "1",
        "passengers": "1",
        "itin_fare": "100",
        "distance": "1000",
        "received_at": parse_utc("2019-01-15 12:00"),
    } | overrides


def revision(
    revision_id: int, leg_id: int, kind: str | None, revision_date: str, **overrides
) -> dict:
    """Build a raw flight revision record dated `revision_date`."""
    payload = (
        {"received_at": parse_utc(revision_date)}
        if kind == "delete"
        else leg(**overrides)
    )
    metadata = {
        "revision_id": revision_id,
        "change_kind": kind,
        "revised_at": parse_utc(revision_date),
    }
    return payload | metadata | {"leg_id": leg_id}


def make_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name]))


def make_dataframe(spark: SparkSession, records: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def raw(spark: SparkSession, table_name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def engineered(spark: SparkSession, records: list[dict]) -> DataFrame:
    return engineer_flights(clean_flights(raw(spark, "flights", records)))


def flown(spark: SparkSession, records: list[dict]) -> DataFrame:
    return flown_legs(engineered(spark, records))


def sold(spark: SparkSession, records: list[dict]) -> DataFrame:
    return round_trip_tickets(clean_tickets(raw(spark, "tickets", records)))


def append_raw_file(
    data_dir: Path, table_name: str, records: list[dict] | pa.Table
) -> Path:
    """Append a Parquet file to a raw table in `data_dir` and return the file's path."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        records
        if isinstance(records, pa.Table)
        else make_arrow_table(table_name, records)
    )
    path = table_dir / f"part-{next(_file_counter)}.parquet"
    pq.write_table(table, path)
    return path


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite `files` with invalid bytes so that reading any of them fails."""
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(b"?" * len(content))
    yield
    for path, content in original_contents.items():
        assert set(path.read_bytes()) == set(b"?")
        path.write_bytes(content)


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as a sorted list of tuples, selecting only `columns` if given."""
    table = _as_arrow(table)
    values = [
        table.column(name).to_pylist() for name in columns or range(table.num_columns)
    ]
    return sorted(zip(*values), key=_sort_key)


def run_sql(query: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB query over the raw tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _signature(actual) == _signature(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(rows(actual), rows(expected)):
        assert row == expected_row or all(
            map(_close, row, expected_row)
        ), f"{row} differs from {expected_row}"


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _signature(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(field: pa.Field) -> str:
        return "instant" if getattr(field.type, "tz", None) else str(field.type)

    return [(field.name, normalize_type(field)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    null_safe_keys = [(1, value) if value is not None else (0,) for value in row]
    return tuple(
        (1, float(f"{k[1]:.9g}")) if isinstance(k[-1], float) else k
        for k in null_safe_keys
    )


def _close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
