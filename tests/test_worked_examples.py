"""Check reports against hand-calculated results on small synthetic datasets."""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from legwork.cli import main
from legwork.operators.ranking import recommend, score_routes, with_breakeven
from legwork.operators.routes import route_summary
from legwork.plans import discover_reports
from legwork.sources.tables import SCHEMAS
from tests.support import (
    append_raw_file,
    flown,
    leg,
    revision,
    rows,
    sold,
    ticket,
    parse_utc,
)

JANUARY, FEBRUARY, MARCH = (date(2019, month, 1) for month in (1, 2, 3))
RETURN_LEG = leg("BBB", "AAA")


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that collects a report's rows from raw tables; omitted tables are empty."""

    def run_report(
        report_name: str, *columns: str, **tables: list[dict]
    ) -> list[tuple]:
        for table_name in SCHEMAS:
            append_raw_file(tmp_path, table_name, tables.get(table_name, []))
        return rows(discover_reports()[report_name](spark, str(tmp_path)), *columns)

    return run_report


def test_load_factor_with_and_without_implausible_rates(report):
    legs = [leg(occupancy_rate=rate) for rate in ("0", "1.2", "3", "full")]
    excluded_legs = [
        leg(occupancy_rate="1", cancelled="1"),
        leg("CCC", occupancy_rate=None),
    ]
    assert report("load_factor", flights=legs + excluded_legs) == [
        ("AAA-BBB", 3, approx(1.4), 0.6),
        ("BBB-CCC", 0, None, None),
    ]


def test_operating_margin_charges_only_positive_miles(report):
    legs = [
        leg(distance="400"),
        leg(distance="-9"),
        leg(distance=None),
        leg("CCC", distance="8"),
    ]
    assert report(
        "operating_margin", flights=legs, tickets=[ticket(passengers="2")]
    ) == [
        ("AAA-BBB", 3, 200, 150, 50, 0.25),
        ("BBB-CCC", 1, None, 3, -3, None),
    ]


def test_data_dictionary_counts_nulls_after_cleaning(report):
    legs = [leg(None, arr_delay="late"), leg(), leg(fl_date="2018-01-01")]
    entries = {row[:2]: row[2:] for row in report("data_dictionary", flights=legs)}
    assert entries["flights", "arr_delay"] == ("double", 2, 1)
    assert entries["flights", "origin"] == ("string", 2, 0)
    assert entries["flights", "fl_date"] == ("timestamp_ntz", 2, 0)
    assert entries["tickets", "roundtrip"] == ("bigint", 0, 0)


def test_ingest_counts_dropped_rows_by_reason(report):
    legs = [
        leg(fl_date=day)
        for day in ("2019-03-31", "2019-03-31", "2019-04-01", "3/2/19", None)
    ]
    tickets = [ticket(year="2019.0"), ticket(quarter="7"), ticket(quarter="1.5")]
    assert report(
        "ingest_row_counts", flights=legs, tickets=tickets, airports=[{}]
    ) == [
        ("airports", 1, 0, 0, 1),
        ("flights", 5, 2, 1, 2),
        ("tickets", 3, 1, 1, 1),
    ]


def test_preview_shows_earliest_received_rows_including_duplicates(report):
    earliest_leg = leg(leg_id=9, cancelled="1", received_at=parse_utc("2019-01-02"))
    legs = [leg(leg_id=5), earliest_leg, leg(leg_id=4), earliest_leg]
    assert report("table_preview", "leg_id", flights=legs) == [(4,), (9,), (9,)]


def test_top_revenue_breaks_ties_by_ascending_route_id(report):
    tickets = [ticket(f"C{letter}C") for letter in "ABCDEFGHIJK"] + [
        ticket(None, passengers="3")
    ]
    expected = [(f"BBB-C{letter}C", 100) for letter in "ABCDEFGHI"] + [("BBB-NAN", 300)]
    assert report("top_revenue_routes", tickets=tickets) == expected


def test_metric_moments_use_population_statistics(report):
    legs = [leg()] * 3 + [leg("CCC")]
    assert report("metric_moments", flights=legs, tickets=[ticket()]) == [
        (2, 50, 50, 2, 1, 1, 0)
    ]


def test_fare_exactly_at_threshold_is_not_outlier(report):
    fares = ["-200.21", "-200.20", *["100.10"] * 5, *["200.20"] * 5, "500.50", "500.51"]
    low_volume_tickets = [
        ticket("CCC", itin_fare=fare) for fare in ["1"] * 8 + ["9999"]
    ]
    tickets = [
        ticket(itin_id=n, itin_fare=fare) for n, fare in enumerate(fares)
    ] + low_volume_tickets
    assert report("fare_outliers", tickets=tickets) == [
        (0, "AAA-BBB", -200.21, 100.1, 200.2, "low"),
        (13, "AAA-BBB", 500.51, 100.1, 200.2, "high"),
    ]


def test_splitting_passengers_across_tickets_preserves_weighted_median(report):
    original_tickets = [
        ticket(passengers="0.3"),
        ticket(passengers="0.3", itin_fare="200"),
    ]
    split_tickets = [ticket("CCC", passengers="0.3")]
    split_tickets += [
        ticket("CCC", passengers=weight, itin_fare="200") for weight in ("0.1", "0.2")
    ]
    assert report(
        "route_fare_percentiles", "fare_p50", tickets=original_tickets + split_tickets
    ) == [(100,), (100,)]


def test_imputation_uses_route_median_across_both_directions(report):
    legs = [
        leg(distance="100", occupancy_rate="0.25"),
        leg("BBB", "AAA", leg_id=2, distance="200", occupancy_rate="85"),
        leg(leg_id=3, distance="0", occupancy_rate="0.75"),
        leg("CCC", leg_id=4, distance=None),
    ]
    assert report("leg_gap_filling", flights=legs) == [
        (2, "AAA-BBB", 200, 0.5, False, True),
        (3, "AAA-BBB", 150, 0.75, True, False),
        (4, "BBB-CCC", None, 0.5, True, False),
    ]


def test_monthly_ranks_allow_ties_and_compare_only_consecutive_months(report):
    origins_by_month = {1: "AAA AAA CCC CCC DDD", 2: "AAA DDD DDD", 3: "CCC"}
    legs = [
        leg(origin, fl_date=f"2019-{m}-9")
        for m in origins_by_month
        for origin in origins_by_month[m].split()
    ]
    assert report("monthly_route_ranks", flights=legs) == [
        (JANUARY, "AAA-BBB", 2, 1, None, None),
        (JANUARY, "BBB-CCC", 2, 1, None, None),
        (JANUARY, "BBB-DDD", 1, 3, None, None),
        (FEBRUARY, "AAA-BBB", 1, 2, 1, -1),
        (FEBRUARY, "BBB-DDD", 2, 1, 3, 2),
        (MARCH, "BBB-CCC", 1, 1, None, None),
    ]


def test_rollup_totals_weight_every_leg_equally(report):
    legs = [leg(), leg(arr_delay=None), leg(cancelled="1")]
    legs.append(leg(op_carrier=None, occupancy_rate="2"))
    kpis_by_carrier = {"NAN": (1, 1, 1, 2), "XA": (3, 2 / 3, 0.5, 0.5)}
    assert report("carrier_kpi_rollup", flights=legs) == [
        *(
            ("carrier", carrier, None, *kpis)
            for carrier, kpis in kpis_by_carrier.items()
        ),
        *(
            ("carrier_month", carrier, JANUARY, *kpis)
            for carrier, kpis in kpis_by_carrier.items()
        ),
        ("month", None, JANUARY, 4, 0.75, 2 / 3, 1),
        ("total", None, None, 4, 0.75, 2 / 3, 1),
    ]


def test_route_share_breaks_ties_by_ascending_carrier_code(report):
    legs = [
        leg(op_carrier=carrier) for carrier in ("XB", "XB", "XA", " xa", "XC", None)
    ]
    assert report("carrier_route_share", flights=legs) == [
        ("AAA-BBB", 5, 3, "XA", 0.4, 0.36)
    ]


def test_routes_are_scored_independently_per_carrier(report):
    legs = [
        leg(),
        leg("CCC"),
        leg("CCC"),
        leg("CCC", op_carrier="XB"),
        leg(op_carrier=None),
    ]
    tickets = [ticket(), ticket("CCC", op_carrier="XB", itin_fare="900")]
    assert report("carrier_recommended_routes", flights=legs, tickets=tickets) == [
        ("XA", 1, "AAA-BBB", 1, 100, 1, approx(0.2)),
        ("XA", 2, "BBB-CCC", 2, 0, 1, approx(-0.2)),
        ("XB", 1, "BBB-CCC", 1, 900, 1, 0),
    ]


def test_profitable_route_ranks_first_when_profit_weight_is_at_least_volume_weight(
    report,
):
    # Of the 66 weight combinations, 6 weight profit and volume equally and 30 favour each.
    legs = [leg(), leg("CCC"), leg("CCC")]
    assert report("score_weight_sensitivity", flights=legs, tickets=[ticket()]) == [
        ("AAA-BBB", 66, 36, 1),
        ("BBB-CCC", 66, 30, 1),
    ]


def test_connection_capacity_is_minimum_flight_count_across_segments(report):
    def make_hub_legs(hub: str) -> list[dict]:
        return [
            leg(*endpoints)
            for spoke in ("AAA", "BBB")
            for endpoints in ((spoke, hub), (hub, spoke))
        ]

    legs = (
        make_hub_legs("HHH") * 2
        + make_hub_legs("GGG")
        + make_hub_legs("GGG")[:3] * 5
        + make_hub_legs("FFF")[:3]
    )
    tickets = [ticket(), ticket("AAA", "ZZZ"), ticket("AAA", "HHH")]
    assert report("unserved_market_connections", flights=legs, tickets=tickets) == [
        ("AAA-BBB", 100, 2, "HHH", 2),
        ("AAA-ZZZ", 100, 0, None, None),
    ]


def test_airport_with_conflicting_states_maps_to_unknown(report):
    airport_states = [
        ("AAA", "OR"),
        ("aaa", "OR"),
        ("AAA", None),
        ("BBB", "WA"),
        ("BBB", "ID"),
    ]
    airports = [{"iata_code": code, "state": state} for code, state in airport_states]
    tickets = [
        ticket(passengers="2"),
        ticket("AAA", "ZZZ", itin_fare=None),
        ticket("BBB", "AAA"),
    ]
    assert report("state_pair_revenue", airports=airports, tickets=tickets) == [
        ("OR", "unknown", 2, 3, 200),
        ("unknown", "OR", 1, 1, 100),
    ]


def test_airport_scorecard_counts_leg_at_each_valid_endpoint(report):
    legs = [
        leg(),
        leg(dep_delay="5", arr_delay=None),
        leg("AAA", "AAA"),
        leg("AAA", None),
    ]
    assert report(
        "airport_scorecard", flights=[*legs, leg("AAA", "CCC", cancelled="1")]
    ) == [
        ("AAA", 4, 1, 1, 1, 0.75, 1),
        ("BBB", 0, 2, 0, 0, None, 0.5),
        ("CCC", 0, 0, 0, 0, None, None),
    ]


def test_delay_cause_breakdown_counts_only_positive_minutes(report):
    legs = [
        leg(carrier_delay="10", weather_delay="10"),
        leg(carrier_delay="20", nas_delay="-5", security_delay="0"),
        leg(nas_delay="99", cancelled="1"),
    ]
    assert report("delay_cause_breakdown", flights=legs) == [
        ("AAA-BBB", "carrier_delay", 2, 30, 0.75),
        ("AAA-BBB", "weather_delay", 1, 10, 0.25),
    ]


def test_rolling_window_spans_seven_calendar_days(report):
    delays = [(1, "0"), (1, "0"), (1, "0"), (7, "5"), (8, None)]
    legs = [leg(fl_date=f"2019-1-{day}", arr_delay=delay) for day, delay in delays]
    assert report("rolling_route_punctuality", flights=legs) == [
        ("AAA-BBB", date(2019, 1, 1), 3, 3, 1),
        ("AAA-BBB", date(2019, 1, 7), 1, 4, 0.75),
        ("AAA-BBB", date(2019, 1, 8), 1, 2, 0),
    ]


def test_direction_balance_groups_airport_pairs_with_same_route_id(report):
    colliding_legs = [leg("A-B", "C")] * 2 + [leg("C", "A-B")] * 2 + [leg("A", "B-C")]
    legs = [*colliding_legs, leg(), leg(), leg(), RETURN_LEG, leg("CCC", "CCC")]
    assert report("route_direction_balance", flights=legs) == [
        ("A-B-C", 3, 2, 1, 2, 1),
        ("AAA-BBB", 3, 1, 1, 1, 2),
        ("CCC-CCC", 1, 0, 1, 0, 1),
    ]


def test_ticket_deduplication_ignores_formatting_and_received_at_but_not_fare(report):
    duplicate_ticket = ticket(
        " aaa", itin_fare="1e2", received_at=parse_utc("2019-02-02")
    )
    tickets = [ticket(), duplicate_ticket, ticket(itin_fare="50")]
    assert report("ticket_duplicate_impact", tickets=tickets) == [
        ("AAA-BBB", 3, 2, 250, 150)
    ]


def test_slash_date_recovery_can_reduce_round_trip_count(report):
    slash_date_legs = [
        RETURN_LEG | {"fl_date": day}
        for day in ("3/2/19", "2/30/19", "4/1/19", "3/2/2019")
    ]
    legs = [leg(), leg(), *slash_date_legs, leg("CCC")]
    assert report("slash_date_recovery", flights=legs) == [("AAA-BBB", 2, 3, 2, 1)]


def test_heavy_route_threshold_is_three_per_thousand_legs(report):
    legs = [leg()] * 996 + [leg("CCC")] * 3 + [leg("DDD"), leg("DDD", cancelled="1")]
    expected = [("AAA-BBB", 996, 1000), ("BBB-CCC", 3, 1000)]
    assert report("approx_heavy_routes", flights=legs) == expected


def test_unparseable_numbers_are_counted_by_pattern(report):
    tickets = [
        ticket(itin_fare=fare) for fare in ("$ 90", "$ 412", "1,204", "N/A", "7")
    ]
    assert report(
        "unreadable_numbers", tickets=tickets, flights=[leg(distance="1d")]
    ) == [
        ("flights", "distance", "9a", 1, "1d"),
        ("tickets", "itin_fare", "$ 9", 2, "$ 412"),
        ("tickets", "itin_fare", "9,9", 1, "1,204"),
    ]


@pytest.mark.parametrize(
    "fare, passengers", [(1e154, 1), (2e154, 1), (1e200, 1), (1e300, 1e300)]
)
def test_ranking_is_numerically_stable_with_extreme_fare(spark, fare, passengers):
    origins = [letter * 3 for letter in "CDEFGHI"]
    legs = [
        leg(origin)
        for trip_count, origin in enumerate(origins, start=1)
        for _ in range(trip_count)
    ]
    tickets = [
        ticket("FFF", itin_fare=str(fare), passengers=str(passengers)),
        ticket("CCC"),
    ]

    summary_df = route_summary(flown(spark, legs), sold(spark, tickets))
    top_routes = with_breakeven(
        recommend(score_routes(summary_df)), aircraft_cost=1e6
    ).collect()

    assert [row.round_trip_id[-1] for row in top_routes] == list("FIHGE")
    assert top_routes[0].score == approx(0.5 * math.sqrt(6))
    assert all(math.isfinite(metric) for row in top_routes for metric in row[-6:])


def test_back_to_back_legs_need_only_one_aircraft(report):
    def make_scheduled_leg(tail_num, day, dep_time, elapsed_minutes, origin="AAA"):
        schedule = {
            "fl_date": f"2019-1-{day}",
            "crs_dep_time": dep_time,
            "crs_elapsed_time": elapsed_minutes,
        }
        return leg(origin, tail_num=tail_num, distance="0", **schedule)

    legs = [
        make_scheduled_leg("T1", 1, "0800", "60"),
        make_scheduled_leg("T2", 1, "0900", "60"),
        make_scheduled_leg("T1", 1, "2330", "60.5"),
        make_scheduled_leg("T2", 2, "0030", "10"),
        make_scheduled_leg("T3", 2, "0030", "0"),
        make_scheduled_leg("T4", 2, "0030", "1e300", origin="CCC"),
    ]
    assert report(
        "route_fleet_sizing", flights=legs, tickets=[ticket(itin_fare="5e6")]
    ) == [
        ("AAA-BBB", 4, 2, datetime(2019, 1, 2, 0, 30), 120),
        ("BBB-CCC", 1, 1, datetime(2019, 1, 2, 0, 30), 0),
    ]


def test_infers_column_types_per_file_and_widens_per_dataset(report):
    csv_texts = [
        ' A ,B,C,D,E\r\n1,1,true,9223372036854775808,7\n"-2",NA,FALSE,1\n1,2,3,4,5,6\n',
        "A,C,a\n1e3,,x",
        "A,F",
        None,
    ]
    files = [
        {"file_id": n, "dataset": "flights", "csv_text": text}
        for n, text in enumerate(csv_texts)
    ]
    files.append({"file_id": 4, "dataset": "tickets", "csv_text": "A\n +5\t"})
    assert report("csv_schema_inference", csv_files=files) == [
        (0, 1, "A", 2, 0, "bigint", "double"),
        (0, 2, "B", 1, 1, "double", "double"),
        (0, 3, "C", 2, 0, "boolean", "string"),
        (0, 4, "D", 2, 0, "double", "double"),
        (0, 5, "E", 1, 1, "double", "double"),
        (1, 1, "A", 1, 0, "double", "double"),
        (1, 2, "C", 0, 1, "double", "string"),
        (1, 3, "a", 1, 0, "string", "string"),
        (2, 1, "A", 0, 0, "string", "double"),
        (2, 2, "F", 0, 0, "string", "string"),
        (4, 1, "A", 1, 0, "bigint", "bigint"),
    ]


def test_curation_writes_all_rows_with_reasons_and_overwrites_previous_run(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "curated"
    redelivered_leg = leg(received_at=parse_utc("2019-02-02"))
    other_legs = [leg("BBB", leg_id=2), leg("CCC", leg_id=3), leg("DDD", leg_id=4)]
    append_raw_file(data_dir, "flights", [leg(), leg(), redelivered_leg, *other_legs])
    append_raw_file(
        data_dir, "flight_revisions", [revision(1, 4, "delete", "2019-02-02")]
    )
    tickets = [ticket(itin_id=n) for n in (1, *range(10))] + [
        ticket(itin_id=10, itin_fare="9000")
    ]
    append_raw_file(
        data_dir, "tickets", [*tickets, ticket("CCC", itin_id=11, itin_fare="2000")]
    )
    # Simulate partial output left by a previous run.
    (output_dir / "legs" / "outcome=accepted").mkdir(parents=True)
    (output_dir / "legs" / "outcome=accepted" / "part-0.parquet").write_text(
        "half a file"
    )

    assert main(["curate", str(data_dir), str(output_dir)], spark) == 0

    def count_by_reason(table_name: str) -> dict:
        return dict(
            spark.read.parquet(str(output_dir / table_name))
            .groupBy("reason")
            .count()
            .collect()
        )

    assert count_by_reason("legs") == {None: 2, "copy": 2, "bad_ends": 1}
    assert count_by_reason("tickets") == {None: 11, "copy": 1, "fare_outlier": 1}
    summary_df = spark.read.parquet(str(output_dir / "route_summary.parquet"))
    assert rows(
        summary_df, "round_trip_id", "operating_profit", "curated_rank", "raw_rank"
    ) == [
        ("AAA-BBB", 1000, 2, 1),
        ("BBB-BBB", None, None, 3),
        ("BBB-CCC", 2000, 1, 2),
        ("BBB-DDD", None, None, 4),
    ]
