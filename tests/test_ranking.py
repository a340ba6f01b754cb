"""Tests for route volume, scoring, break-even and the Pareto front."""

import math
import random

import pytest
from pyspark.sql import functions as F

from legwork.operators import ranking, routes
from legwork.operators.pareto import compute_pareto_front
from tests.support import assert_tables_equal, flown, leg, rows, make_dataframe

ROUTE_METRICS_SCHEMA = (
    "round_trip_id string, operating_profit double, completed_round_trips bigint, "
    "on_time_arr_rate double"
)


def generate_random_routes(count: int, seed: int = 0) -> list[tuple]:
    randrange = random.Random(seed).randrange
    return [
        (f"R{n:03d}", randrange(-3, 9) * 100.0, randrange(1, 70), randrange(5) / 4)
        for n in range(count)
    ]


def test_one_way_routes_count_unless_both_directions_are_required(spark):
    legs = [leg(), leg("AAA", "CCC")] * 2 + [leg("BBB", "AAA"), leg("DDD", "DDD")]
    directions = routes.aggregate_legs_by_direction(flown(spark, legs))
    for require_both, expected_trips in ((False, [1, 2, 1]), (True, [1, 0, 0])):
        volume = routes.aggregate_route_volume(
            directions, require_both_directions=require_both
        )
        assert [row[1] for row in rows(volume)] == expected_trips


def test_z_scores_have_zero_mean_and_unit_stddev(spark):
    scored = ranking.score_routes(
        make_dataframe(spark, generate_random_routes(40), ROUTE_METRICS_SCHEMA)
    )
    for metric in ranking.SCORE_WEIGHTS:
        moments = scored.agg(F.avg(f"{metric}_z"), F.stddev_pop(f"{metric}_z")).first()
        assert tuple(moments) == pytest.approx((0, 1), abs=1e-12)


def test_scores_are_invariant_to_profit_scale_and_partitioning(spark):
    summary = make_dataframe(spark, generate_random_routes(40), ROUTE_METRICS_SCHEMA)
    scaled = summary.repartition(7).withColumn(
        "operating_profit", F.col("operating_profit") * 2
    )
    expected, actual = (
        ranking.score_routes(df).select("round_trip_id", "score")
        for df in (summary, scaled)
    )
    assert_tables_equal(actual, expected)


def test_identical_routes_score_zero_and_ties_break_by_lowest_id(spark):
    tied_routes = make_dataframe(
        spark,
        [(route_id, 0.1, 3, 1 / 3) for route_id in "GFEDCBA"],
        ROUTE_METRICS_SCHEMA,
    )
    top_routes = ranking.recommend(ranking.score_routes(tied_routes)).select(
        "round_trip_id", "score"
    )
    assert top_routes.collect() == [(route_id, 0) for route_id in "ABCDE"]


def test_scores_equal_to_nine_decimals_are_tied(spark):
    scores = [("A", 1.0), ("B", 1 + 1e-12), ("C", 1 + 1e-8)]
    scored = make_dataframe(spark, scores, "round_trip_id string, score double")
    assert [row[0] for row in ranking.recommend(scored).collect()] == ["C", "A", "B"]


def test_break_even(spark):
    cases = [
        ("gain", 100.0, 4, 1.0),
        ("idle", 5.0, 0, 1.0),
        ("loss", -50.0, 1, 1.0),
        ("zero", 0.0, 2, 1.0),
    ]
    df = make_dataframe(spark, cases, ROUTE_METRICS_SCHEMA)

    def get_breakeven_trips(*args):
        return [row[-1] for row in rows(ranking.with_breakeven(df, *args))]

    assert get_breakeven_trips(1000) == [40, 0, -20, 0]
    assert get_breakeven_trips(1000, None) == [40, None, -20, None]
    assert [math.copysign(1, value) for value in get_breakeven_trips(0)] == [1, 1, 1, 1]


@pytest.mark.parametrize(
    "candidates",
    [
        generate_random_routes(300),
        [
            (f"R{a}-{b}", float(-a - b + (a * b) % 3), a, b / 16)
            for a in range(1, 18)
            for b in range(17)
        ],
    ],
    ids=["with many ties", "with a large front"],
)
def test_pareto_front_matches_brute_force(spark, as_if_large, candidates):
    candidates = candidates + [
        (f"{route_id} again", *metrics) for route_id, *metrics in candidates[::3]
    ]

    def dominates(left, right):
        return left[1:] != right[1:] and all(
            a >= b for a, b in zip(left[1:], right[1:])
        )

    expected = [
        route
        for route in candidates
        if not any(dominates(other, route) for other in candidates)
    ]
    assert rows(
        compute_pareto_front(make_dataframe(spark, candidates, ROUTE_METRICS_SCHEMA))
    ) == sorted(expected)
