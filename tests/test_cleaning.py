"""Tests for cleaning and row-level features on DataFrames with nonstandard schemas."""

from datetime import date, datetime

from legwork.operators.cleaning import (
    clean_airports,
    clean_flights,
    clean_tickets,
    filter_quarter,
    normalize_headers,
)
from legwork.operators.features import (
    engineer_flights,
    flown_legs,
    is_flown,
    on_time_flags,
    round_trip_tickets,
)
from legwork.operators.routes import route_summary
from legwork.period import Quarter
from tests.support import leg, raw, rows, make_dataframe, ticket


def test_normalize_headers_trims_whitespace_and_preserves_case(spark):
    df = spark.range(1).selectExpr("1 AS ` A.b `", "2 AS `C\t`", "3 AS `A.b`")
    assert normalize_headers(df).columns == ["A.b", "C", "A.b_2"]


def test_destination_is_renamed_only_when_dest_is_missing(spark):
    df = make_dataframe(spark, [("bbb", "ccc")], "DEST string, DESTINATION string")
    assert clean_flights(df).first().asDict() == {"dest": "BBB", "destination": "ccc"}
    assert clean_tickets(df.drop("DEST")).first().asDict() == {"dest": "CCC"}


def test_unknown_columns_pass_through(spark):
    schema = "IATA_CODE string, `a.b` string, c string, n int"
    df = make_dataframe(spark, [(" a ", " x ", "N/A", 5)], schema)
    assert rows(clean_airports(df)) == [("A", " x ", None, 5)]


def test_route_summary_requires_only_origin_and_destination(spark):
    trips = make_dataframe(
        spark, [("aaa", "BBB"), ("AAA", "bbb")], "ORIGIN string, DESTINATION string"
    )
    legs = engineer_flights(clean_flights(trips))
    assert set(rows(legs, "on_time_dep", "on_time_arr", "on_time_both")) == {
        (False, False, False)
    }
    summary = route_summary(flown_legs(legs), round_trip_tickets(clean_tickets(trips)))
    assert rows(summary) == [("AAA-BBB", 2, 0.0, 0.0, 0.0, 0.0)]


def test_missing_codes_can_stay_null(spark):
    flights = raw(spark, "flights", [leg(origin="NA")])
    for missing_code, expected in (("NAN", ("NAN", "BBB-NAN")), (None, (None, None))):
        legs = engineer_flights(clean_flights(flights, missing_code=missing_code))
        assert rows(legs.select("origin", "round_trip_id")) == [expected]


def test_cleaning_is_idempotent(spark):
    legs = clean_flights(
        raw(spark, "flights", [leg(" aaa", None, cancelled="2", distance="1e9")])
    )
    tickets = clean_tickets(
        raw(spark, "tickets", [ticket(year="2019.0", roundtrip="1.9")])
    )
    assert rows(clean_flights(legs)) == rows(legs) != []
    assert rows(clean_tickets(tickets)) == rows(tickets) != []


def test_on_time_threshold_is_inclusive(spark):
    flights = raw(
        spark, "flights", [leg(dep_delay="15", arr_delay=d) for d in ("15", "16", None)]
    )
    legs = engineer_flights(clean_flights(flights), threshold_min=15)
    assert rows(legs.select("arr_delay", "on_time_dep", "on_time_both")) == [
        (None, True, False),
        (15.0, True, True),
        (16.0, True, False),
    ]


def test_flags_support_raw_columns_with_custom_names(spark):
    df = make_dataframe(
        spark, [(text,) for text in ("-1", "0.7", "2", "Y")], "odd string"
    )
    on_time = on_time_flags(df, delays=("absent", "odd"))
    flags_df = df.select("odd", is_flown(df, "odd"), on_time["on_time_arr"])
    assert rows(flags_df) == [
        ("-1", False, True),
        ("0.7", True, False),
        ("2", False, False),
        ("Y", True, False),
    ]


def test_filter_quarter_supports_custom_quarter_and_date_column(spark):
    days = ["2018-09-30", "2018-10-1", "2018-12-31 23:59:59", "2019-01-01"]
    raw_df = make_dataframe(spark, [(day,) for day in days], "day string")
    expected_by_dtype = {
        "string": [(days[1],), (days[2],)],
        "date": [(date(2018, 10, 1),), (date(2018, 12, 31),)],
        "timestamp_ntz": [
            (datetime(2018, 10, 1),),
            (datetime(2018, 12, 31, 23, 59, 59),),
        ],
    }
    for dtype, expected in expected_by_dtype.items():
        df = raw_df.select(raw_df.day.cast(dtype))
        assert rows(filter_quarter(df, "day", Quarter(2018, 4))) == expected
    assert filter_quarter(raw_df, "fl_date") is raw_df
