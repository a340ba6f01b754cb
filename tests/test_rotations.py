"""Boundary tests for aircraft rotations and hub connections."""

import re
from datetime import datetime

import pytest

from legwork.operators import rotations
from legwork.operators.connections import hub_connections
from tests.support import flown, leg, rows


def create_timed_legs_df(spark, legs):
    return rotations.prepare_timed_legs(flown(spark, legs))


def build_round_trip_legs(*dep_times, **fields):
    """Build one leg per departure time, alternating direction between AAA and BBB."""
    airports = ["AAA", "BBB"]
    return [
        leg(
            airports[n % 2],
            airports[1 - n % 2],
            leg_id=n,
            crs_dep_time=dep_time,
            **fields,
        )
        for n, dep_time in enumerate(dep_times)
    ]


def test_ground_time_ignores_dst_transition_and_duplicate_legs(spark):
    legs = build_round_trip_legs("0100", "0230", "0400", fl_date="2019-03-10")
    duplicate = legs[1] | {"leg_id": 9, "tail_num": " t1", "origin": "CCC"}
    rotation = rotations.build_rotations(
        create_timed_legs_df(spark, [duplicate, *legs])
    )
    assert rows(
        rotation, "leg_no", "departure", "leg_id", "connected", "ground_minutes"
    ) == [
        (1, datetime(2019, 3, 10, 1, 0), 0, None, None),
        (2, datetime(2019, 3, 10, 2, 30), 1, True, 30),
        (3, datetime(2019, 3, 10, 4, 0), 2, True, 30),
    ]


def test_round_trips_share_no_legs_and_require_return_within_24_hours(spark):
    legs = build_round_trip_legs("0600", "0800", "1000", "1200", "1400")
    for tail_num, dep_time in (("T2", "0800"), ("T3", "0801")):
        return_leg = leg(
            "BBB", "AAA", tail_num=tail_num, fl_date="2019-01-16", crs_dep_time=dep_time
        )
        legs += [leg(tail_num=tail_num), return_leg]
    assert rows(
        rotations.count_flown_round_trips(create_timed_legs_df(spark, legs))
    ) == [("AAA-BBB", 9, 3, 2)]


def test_delay_chain_ends_at_day_boundary(spark):
    legs = build_round_trip_legs(
        "1800", "2000", "2200", "0000", dep_delay="15", arr_delay="15"
    )
    legs[3]["fl_date"] = "2019-01-16"
    expected = ("T1", datetime(2019, 1, 15, 18), 0, "AAA", 2, 30)
    assert rows(rotations.find_delay_chains(create_timed_legs_df(spark, legs))) == [
        expected
    ]


@pytest.mark.parametrize(
    "minutes, delay, connections, at_risk",
    [
        ("60", "15", 3, 0),
        ("60", "15.5", 3, 1),
        ("60", None, 3, 3),
        ("60", "1e300", 3, 3),
        ("60", "-1e300", 3, 0),
        ("60.5", "0", 2, 0),
        ("59.5", "0", 2, 0),
    ],
)
def test_connections_at_layover_boundaries(spark, minutes, delay, connections, at_risk):
    inbound = leg("AAA", "HUB", crs_elapsed_time=minutes, arr_delay=delay)
    overflow_leg = leg("AAA", "HUB", tail_num="T2", crs_elapsed_time="1e300")
    return_leg = leg("HUB", "AAA", tail_num="T3", crs_dep_time="1000")
    outbound = [
        leg("HUB", "CCC", tail_num=dep_time, crs_dep_time=dep_time)
        for dep_time in ("0944", "0945", "1000", "1200", "1201")
    ]
    result = hub_connections(
        create_timed_legs_df(spark, [inbound, overflow_leg, return_leg, *outbound])
    )
    assert rows(result) == [("HUB", "XA", connections, at_risk, 1)]


@pytest.mark.parametrize("tasks_per_core", [2, 5])
def test_partition_count_scales_with_leg_count(
    spark, monkeypatch, capsys, tasks_per_core
):
    monkeypatch.setattr("legwork.operators.connections.LEGS_PER_TASK", 2, raising=False)
    num_pairs = tasks_per_core * spark.sparkContext.defaultParallelism
    inbound = [leg("AAA", "HUB", tail_num=f"T{n}") for n in range(num_pairs)]
    outbound = [
        leg("HUB", "CCC", tail_num=f"T{n}", crs_dep_time="1000")
        for n in range(num_pairs)
    ]

    result = hub_connections(create_timed_legs_df(spark, inbound + outbound))

    result.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(.*slot#.*, (\d+)\), REPART", capsys.readouterr().out
    )
    assert partition_counts == [str(num_pairs)] * 2
    assert rows(result) == [("HUB", "XA", num_pairs**2, 0, num_pairs)]
