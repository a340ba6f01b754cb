"""Test CSV delivery ingestion against Python's csv reader. Malformed files are synthetic."""

import csv
import io
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from legwork.functions.csv_text import split_fields, split_records
from legwork.jobs.quarantine import load_flight_deliveries
from legwork.plans import ingest, sql
from tests.support import assert_tables_equal, append_raw_file, raw, rows, run_sql

EDGE_CASE_FILES = [
    ("flights", None),
    ("flights", "\ufeff\r\n\n"),
    ("flights", "\ufeff\r\n\n"),
    ("flights", "ORIGIN,DEST"),
    ("flights", "origin,dest\nAAA,BBB\n"),
    ("flights", "ORIGIN,FL_DATE\nAAA,2019-01-01,extra\n"),
    (
        "flights",
        '﻿\n"ORIGIN", DESTINATION\t,DEST,ORIGIN\r\naaa,BBB,ccc,DDD\r\n\r\nAAA\r\n,,,,\r\n',
    ),
    (
        "flights",
        'NOTE,ORIGIN,DEST,FL_DATE,ARR_DELAY\n"a,\n\n""b""",AAA,"B,B",2019-1-2,"-1"\n5" nail,A,B',
    ),
    (
        "flights",
        "FL_DATE,ORIGIN,DEST,OP_CARRIER,CANCELLED\n2019-03-31,A,B,,2\n2019-04-01,A,B,XA,0\n",
    ),
    ("tickets", "ORIGIN,DEST"),
    ("tickets", "ORIGIN,DESTINATION,ITIN_FARE\nBBB,AAA,10\n \n"),
    (
        "tickets",
        "YEAR,ORIGIN,DEST,PASSENGERS,ITIN_FARE\n2019.0,AAA,BBB,2,5\n,AAA,BBB,2,7\n",
    ),
    (
        "tickets",
        "YEAR,ORIGIN,DEST,PASSENGERS,ITIN_FARE\n2019.0,AAA,BBB,2,5\n,AAA,BBB,2,7\n",
    ),
    (
        "tickets",
        "ORIGIN,DEST,PASSENGERS,ITIN_FARE,ROUNDTRIP\nCCC,AAA,1,3,1.9\nCCC,AAA,1,4\n",
    ),
]


def build_delivery_records(files) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "dataset": dataset,
            "file_name": f"{file_id}.csv",
            "csv_text": text,
        }
        for file_id, (dataset, text) in enumerate(files)
    ]


def parse(text: str | None) -> list[list[str]]:
    lines = io.StringIO((text or "").removeprefix("\ufeff"), newline="")
    return [record for record in csv.reader(lines) if record]


def parse_delivery_file(file: dict) -> tuple[str, list[str], list[list[str]]]:
    """Return the status, header and records of a delivered file."""
    header, *records = parse(file["csv_text"]) or [[]]
    header = [name.strip() for name in header]
    has_required_columns = "ORIGIN" in header and (
        "DEST" in header or "DESTINATION" in header
    )
    return (
        "accepted" if has_required_columns else "rejected" if header else "empty",
        header,
        records,
    )


def get_loadable_records(files: list[dict], dataset: str):
    """Yield the file ID and raw fields of each loadable record."""
    for file in files:
        status, header, records = parse_delivery_file(file)
        for record in (
            records if (status, file["dataset"]) == ("accepted", dataset) else ()
        ):
            if len(record) <= len(header):
                padded = record + [None] * len(header)
                fields = {name.lower(): padded[header.index(name)] for name in header}
                destination = fields.get("dest", fields.get("destination"))
                yield file["file_id"], fields | {"destination": destination}


@pytest.fixture(params=["realistic", "odd"])
def data_dir(request, data_root, tmp_path):
    if request.param == "realistic":
        return data_root / "sf0.01"
    append_raw_file(
        tmp_path / "odd", "csv_files", build_delivery_records(EDGE_CASE_FILES)
    )
    return tmp_path / "odd"


@pytest.fixture
def files(data_dir):
    return pq.read_table(data_dir / "csv_files.parquet").sort_by("file_id").to_pylist()


def test_record_and_field_splitting_matches_csv_reader(spark):
    rng = random.Random(0)

    def generate_csv_text() -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        for _ in range(rng.randrange(5)):
            field_indices = range(rng.randrange(1, 5))
            field_chars = (
                rng.choices('ab ,"\n\r\\é', k=rng.randrange(5)) for _ in field_indices
            )
            writer.writerow(map("".join, field_chars))
        return buffer.getvalue()

    long_field_csv = "a,b\n" + '"' + 'x""\n,' * 20_000 + '",' + "y" * 100_000
    texts = [long_field_csv, *(generate_csv_text() for _ in range(500))]
    df = raw(
        spark, "csv_files", build_delivery_records(("flights", text) for text in texts)
    )
    parsed_records = F.transform(split_records("csv_text"), split_fields)
    for text, records in df.select("csv_text", parsed_records).collect():
        assert records == parse(text)


def test_delivery_audit(spark, data_dir, files):
    expected, first_id_by_content = [], {}
    for file in files:
        status, header, records = parse_delivery_file(file)
        length_comparisons = Counter(
            (len(r) > len(header)) - (len(r) < len(header)) for r in records
        )
        duplicate_of = first_id_by_content.get(file["csv_text"]) if header else None
        first_id_by_content.setdefault(file["csv_text"], file["file_id"])
        counts = (
            len(header),
            len(records),
            length_comparisons[1],
            length_comparisons[-1],
        )
        expected.append((file["file_id"], status, *counts, duplicate_of))
    assert rows(ingest.csv_delivery_audit(spark, str(data_dir))) == expected


def test_flight_ingest(spark, data_dir, files, tmp_path):
    # Pass the file ID in leg_id and the file's column names in tail_num to the reference query.
    legs = [
        fields | {"leg_id": file_id, "tail_num": " ".join(fields)}
        for file_id, fields in get_loadable_records(files, "flights")
    ]
    append_raw_file(tmp_path, "flights", legs)
    append_raw_file(tmp_path, "flight_revisions", [])
    reference_sql = sql.expand("""-- uses: typed_reports
        SELECT leg_id AS file_id, fl_date,
               CASE WHEN contains(tail_num, 'op_carrier') THEN op_carrier END AS op_carrier,
               origin, dest, dep_delay, arr_delay, cancelled, distance, occupancy_rate,
               coalesce(arr_delay <= 0, false) AS on_time_arr
        FROM typed_reports
        WHERE NOT contains(tail_num, 'fl_date') OR (year(fl_date) = 2019 AND quarter(fl_date) = 1)
        """)
    assert_tables_equal(
        ingest.csv_flight_ingest(spark, str(data_dir)), run_sql(reference_sql, tmp_path)
    )


def test_ticket_revenue(spark, data_dir, files, tmp_path):
    filter_defaults = {"year": "2019", "quarter": "1", "roundtrip": "1"}
    append_raw_file(
        tmp_path,
        "tickets",
        [
            filter_defaults | fields
            for _, fields in get_loadable_records(files, "tickets")
        ],
    )
    reference_sql = sql.expand("""-- uses: round_trip_tickets
        SELECT round_trip_id, count(*) AS ticket_count,
               coalesce(sum(itinerary_revenue), 0) AS total_revenue
        FROM round_trip_tickets GROUP BY ALL
        """)
    assert_tables_equal(
        ingest.csv_ticket_revenue(spark, str(data_dir)),
        run_sql(reference_sql, tmp_path),
    )


def test_rejected_files_and_records_with_extra_fields_are_quarantined(spark, tmp_path):
    files = raw(spark, "csv_files", build_delivery_records(EDGE_CASE_FILES)).where(
        "dataset = 'flights'"
    )
    assert rows(load_flight_deliveries(files, str(tmp_path)).quarantined) == [
        (4, "4.csv", "unusable_header", None, EDGE_CASE_FILES[4][1]),
        (5, "5.csv", "unusable_header", None, EDGE_CASE_FILES[5][1]),
        (6, "6.csv", "too_many_fields", 3, ",,,,"),
    ]
