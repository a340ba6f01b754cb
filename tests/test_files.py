"""Round-trip tests for table reads and writes. Edge-case strings are synthetic."""

import gzip
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from legwork.sources.files import (
    read_raw_csv,
    read_table,
    write_and_reload,
    write_with_quarantine,
    write_table,
)
from tests.support import rows, make_dataframe, parse_utc

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "  padded\t",
    "a,b",
    '"',
    '""',
    'say "hi", twice',
    "line\nbreak",
    "cr\rlf\r\n",
    "back\\slash\\",
    '\\"',
    "#first",
    "NULL",
    "\ufeffmarked",
    "Ünï 🛫",
    "long " * 2000,
    '\x00"\x00',
    "\uffff",
]
SCHEMA = (
    "text string, number double, flag boolean, moment timestamp_ntz, instant timestamp"
)


@pytest.mark.parametrize(
    "name", ["table.csv", "table", "table.parquet", "TABLE.PARQUET"]
)
def test_write_and_reload_preserves_schema_and_values(spark, tmp_path, name):
    dst_gap_time = datetime(2019, 3, 10, 2, 30)
    instant = parse_utc("2019-11-03 04:00:00.000123")
    records = [
        (text, 0.1 * n, n % 2 == 0, dst_gap_time, instant)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = make_dataframe(spark, [*records, *records[:2], (None,) * 5], SCHEMA)
    path = tmp_path / "absent" / "parents" / name

    reloaded_df = write_and_reload(df, str(path))

    assert reloaded_df.dtypes == df.dtypes
    assert rows(reloaded_df) == rows(df)
    suffix = ".parquet" if name.lower().endswith(".parquet") else ".csv"
    assert {file.suffix for file in path.glob("part-*")} == {suffix}


def test_write_overwrites_existing_table_even_with_empty_input(spark, tmp_path):
    path = str(tmp_path / "table.csv")
    write_table(spark.range(100), path)
    assert rows(write_and_reload(spark.range(2), path)) == [(0,), (1,)]
    assert rows(write_and_reload(spark.range(0), path)) == []
    assert read_raw_csv(spark, path).columns == ["id"]


def test_write_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(2), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_write_with_quarantine_streams_rows_without_buffering(spark, tmp_path):
    def yield_batches_until_both_files_exist(_):
        batch = pa.record_batch({"id": pa.array(range(10_000), pa.int64())})
        for _ in range(500):
            yield batch
            if len(list(tmp_path.rglob("part-*"))) == 2:
                return
        raise AssertionError("The task holds all its rows before it writes any")

    df = spark.range(1, numPartitions=1).mapInArrow(
        yield_batches_until_both_files_exist, "id long"
    )
    original_conf = spark.conf.getAll

    accepted, quarantined = write_with_quarantine(
        df, F.col("id") % 4 > 0, str(tmp_path)
    )

    assert accepted.count() == 3 * quarantined.count() > 0
    assert spark.conf.getAll == original_conf


def test_raw_csv_casts_only_id_and_timestamp_columns(spark, tmp_path):
    path = tmp_path / "raw.csv"
    header = b"\xef\xbb\xbf LEG_ID ,DISTANCE,RECEIVED_AT\r\n"
    path.write_bytes(header + b"7,007,2019-01-01 10:00:00\r\nx,,y\r\n")
    df = read_raw_csv(spark, str(path))
    assert df.columns == [" LEG_ID ", "DISTANCE", "RECEIVED_AT"]
    assert rows(df) == [(None, None, None), (7, "007", parse_utc("2019-01-01 10:00"))]


def test_unnamed_and_duplicate_columns_are_preserved(spark, tmp_path):
    path = tmp_path / "raw.csv"
    path.write_text(",DEST,dest,\n0,AAA,BBB,x\n")
    expected = {"unnamed": "0", "DEST": "AAA", "dest_2": "BBB", "unnamed_2": "x"}
    for multiline in (True, False):
        assert read_raw_csv(spark, str(path), multiline).first().asDict() == expected


def test_raw_csv_preserves_edge_case_strings(spark, tmp_path):
    records = [(text, text) for text in EDGE_CASE_STRINGS if text]
    write_table(
        make_dataframe(spark, records, "first string, last string"),
        str(tmp_path / "raw.csv"),
    )
    assert rows(read_raw_csv(spark, str(tmp_path / "raw.csv"))) == sorted(records)


def write_fares_file(
    tmp_path, num_records: int, header_end="\n", odd_record=None
) -> str:
    """Write ~100-byte records (fare 100, mixed line endings), inserting any `odd_record` midway."""
    lines = [f"{n:090d},a,b,100" + ("\r\n", "\n")[n % 2] for n in range(num_records)]
    if odd_record:
        lines.insert(num_records // 2, odd_record + "\r\n")
    path = tmp_path / "fares.csv"
    path.write_bytes(("id,note,more,fare" + header_end + "".join(lines)).encode())
    return str(path)


parametrize_file_sizes = pytest.mark.parametrize("records", [10, 100_000])
parametrize_multiline = pytest.mark.parametrize("multiline", [True, False])


@parametrize_file_sizes
@parametrize_multiline
@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
def test_mixed_line_endings_preserve_rows_and_fares(
    spark, tmp_path, records, multiline, header_end
):
    df = read_raw_csv(spark, write_fares_file(tmp_path, records, header_end), multiline)
    assert rows(df.groupBy("fare", F.length("id")).count()) == [("100", 90, records)]


@parametrize_file_sizes
def test_quote_inside_unquoted_field_is_literal(spark, tmp_path, records):
    path = write_fares_file(tmp_path, records, odd_record='5" pipe,"a\nb",6" pipe,7')
    df = read_raw_csv(spark, path)
    assert rows(df.where("fare != '100'")) == [('5" pipe', "a\nb", '6" pipe', "7")]
    assert df.count() == records + 1
    with pytest.raises(Exception, match="unclosed quote"):
        read_raw_csv(spark, path, multiline=False).count()


@parametrize_file_sizes
@parametrize_multiline
@pytest.mark.parametrize(
    "record, fault",
    [
        ('"x,a,b,7', "an unclosed quote"),
        ('x,a,b,"7', "an unclosed quote"),
        ('x,"a,b,7\ny,"a",b,7', "an unclosed quote"),
        ("x,a,b,1,204", "more fields than the header: x,a,b,1,204"),
        ("x,a,b,1,204,000", "more fields than the header"),
    ],
)
def test_read_fails_on_malformed_record(
    spark, tmp_path, records, multiline, record, fault
):
    with pytest.raises(Exception, match=f"fares.csv has {fault}"):
        read_raw_csv(
            spark, write_fares_file(tmp_path, records, odd_record=record), multiline
        ).count()


@parametrize_multiline
def test_read_schema_excludes_fields_missing_from_valid_records(
    spark, tmp_path, capsys, multiline
):
    read_raw_csv(spark, write_fares_file(tmp_path, 10), multiline).explain()
    assert "ReadSchema: struct<slot0:string,written:string>" in capsys.readouterr().out


@parametrize_multiline
def test_record_filling_all_overflow_fields_is_rejected(
    spark, tmp_path, monkeypatch, multiline
):
    monkeypatch.setattr("legwork.sources.files._SPARE_FIELDS", 2)
    path = write_fares_file(tmp_path, 10, odd_record="x,a,b,1,204,000")
    with pytest.raises(Exception, match="more fields than the header: x"):
        read_raw_csv(spark, path, multiline).count()


@parametrize_multiline
def test_file_splitting_depends_only_on_multiline_option(
    spark, tmp_path, settings, multiline
):
    settings("spark.sql.files.maxPartitionBytes", 2000)
    path = write_fares_file(tmp_path, 100, odd_record='5" pipe,"a, ""b""",c,7')
    tracker = spark.sparkContext.statusTracker()
    initial_job_ids = set(tracker.getJobIdsForGroup())

    df = read_raw_csv(spark, path, multiline)

    assert set(tracker.getJobIdsForGroup()) <= initial_job_ids
    assert (df.rdd.getNumPartitions() == 1) == multiline
    assert df.count() == 101


@parametrize_multiline
def test_blank_lines_short_records_and_compression(spark, tmp_path, multiline):
    path = tmp_path / "100% raw.csv.gz"
    path.write_bytes(gzip.compress(b'\na,b\r\n\r\n1\r\n\n,\n"x",""\r\n2,3'))
    expected = [(None, None), ("1", None), ("2", "3"), ("x", None)]
    assert rows(read_raw_csv(spark, str(path), multiline)) == expected


def test_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "one.csv").write_text("origin,dest\nAAA,BBB\n")
    (tmp_path / "two.csv").write_text("dest,origin\nBBB,AAA\n")
    with pytest.raises(ValueError, match="different headers"):
        read_raw_csv(spark, str(tmp_path)).collect()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing.csv"):
        read_table(spark, str(tmp_path / "nothing.csv"), "id bigint")
