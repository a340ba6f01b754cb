"""Tests for data quality checks, the schema catalog and row quarantine."""

import pytest

from legwork.jobs.publishing import store_typed_tables
from legwork.jobs.quarantine import quarantine_flights
from legwork.operators import checks
from tests.support import leg, raw, rows, make_dataframe


def column(spark, values, schema):
    return make_dataframe(spark, [(value,) for value in values], schema)


def test_nulls_are_counted_per_column(spark):
    df = make_dataframe(
        spark, [(1, None, None), (2, None, "x")], "id int, `a.b` double, c string"
    )
    assert rows(checks.check_nulls(df)) == [("a.b", "nulls", 2), ("c", "nulls", 1)]


def test_all_rows_with_duplicate_keys_are_reported(spark):
    records = [(None, 1), (None, 2), ("a", 3), ("b", 4), ("b", 4)]
    df = make_dataframe(spark, records, "`k.1` string, n int")
    issues = checks.check_duplicates(df, ["k.1"])
    assert rows(issues, "k.1") == [(None,), (None,), ("b",), ("b",)]
    assert rows(checks.find_duplicate_rows(df, ["k.1"]), "n") == [
        (1,),
        (2,),
        (4,),
        (4,),
    ]
    assert rows(checks.check_duplicates(df, [])) == []


def test_code_format(spark):
    df = column(
        spark, ["AAA", "abc", "NAN", None, " AAA", "AA", "A1A", "AAAA"], "code string"
    )
    invalid_codes = [(None,), (" AAA",), ("A1A",), ("AA",), ("AAAA",)]
    assert rows(checks.check_code_format(df, "code"), "value") == invalid_codes


def test_null_fails_binary_check_and_passes_bounds_check(spark):
    df = column(spark, [None, -1.0, 0.0, 0.7, 1.0, 1.2, 2.0], "x double")
    assert rows(checks.check_binary(df, "x"), "value") == [
        (None,),
        (-1,),
        (0.7,),
        (1.2,),
        (2,),
    ]
    assert rows(checks.check_bounds(df, "x"), "value") == [(-1,), (2,)]


def test_issue_log_skips_missing_columns_and_preserves_schema(spark):
    log = checks.issue_log(spark.range(3), spark.range(3))
    assert log.dtypes == list(checks.ISSUE_LOG_TYPES.items())
    assert log.isEmpty()


@pytest.mark.parametrize(
    "left, expected",
    [
        (["a", "a", "b", "z", None], ("k", False, 2.0, 5, 7)),
        (["b", "z"], ("k", True, 1.0, 2, 2)),
        ([None], ("k", True, 0.0, 1, 1)),
        ([], ("k", False, None, 0, 0)),
    ],
)
def test_join_cardinality(spark, left, expected):
    right = column(spark, ["a", "a", "b", None, None, "c", "c", "c"], "code string")
    result = checks.join_cardinality(
        column(spark, left, "k string"), right, ["k"], "code"
    )
    assert rows(result) == [expected]


def test_quarantine_splits_rows_without_loss_or_modification(spark, tmp_path):
    valid_legs = [
        leg(" aaa", "bbb", occupancy_rate="junk", tail_num=""),
        leg(fl_date="2001-1-1"),
    ]
    invalid_leg = leg(
        "NAN", fl_date="3/2/19", cancelled=None, occupancy_rate="1.21", tail_num="NA"
    )
    flights = raw(spark, "flights", [*valid_legs, invalid_leg, invalid_leg])

    accepted, quarantined = quarantine_flights(flights, str(tmp_path))

    assert rows(accepted) == rows(raw(spark, "flights", valid_legs))
    reasons = "bad_date,bad_iata,cancelled_not_binary,occupancy_out_of_bounds"
    assert rows(quarantined) == [
        (*row, reasons)
        for row in rows(raw(spark, "flights", [invalid_leg, invalid_leg]))
    ]


def run_catalog_cast(spark, tmp_path, catalog: str | None):
    if catalog is not None:
        (tmp_path / "catalog.csv").write_text(catalog)
    records = [("2.0", "NA", "NA"), ("2.5", "9", "x")]
    df = make_dataframe(spark, records, "n string, fee string, note string")
    cast_report = store_typed_tables(
        spark, {"sales": df}, str(tmp_path / "catalog.csv"), str(tmp_path)
    )
    return rows(cast_report), spark.read.parquet(str(tmp_path / "sales.parquet"))


def test_catalog_casts_listed_columns(spark, tmp_path):
    catalog = "Table, COLUMN ,dtype\nsales,n,float64\nSALES, N ,Int64\nsales,fee,money\nother,n,bool\n"
    cast_report, output_df = run_catalog_cast(spark, tmp_path, catalog)
    assert cast_report == [
        ("sales", "fee", "rejected", 1, 0),
        ("sales", "n", "bigint", 0, 1),
    ]
    assert output_df.dtypes == [("n", "bigint"), ("fee", "string"), ("note", "string")]
    assert rows(output_df) == [(None, "9", "x"), (2, None, "NA")]


@pytest.mark.parametrize("catalog", [None, "", "sheet,field,kind\nsales,n,int64\n"])
def test_catalog_is_ignored_when_missing_or_header_is_invalid(spark, tmp_path, catalog):
    cast_report, output_df = run_catalog_cast(spark, tmp_path, catalog)
    assert (cast_report, rows(output_df)) == (
        [],
        [("2.0", "NA", "NA"), ("2.5", "9", "x")],
    )
