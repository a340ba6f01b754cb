"""Tests that the models beat simple baselines on holdout data, without data leakage."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from legwork.models import linear, new_routes
from legwork.models.anomalies import score_route_days
from legwork.models.late_arrivals import predict_late_arrival_risk
from legwork.models.occupancy import forecast_load_factors
from legwork.models.segments import COORDINATES, segment_routes
from legwork.operators.cleaning import clean_airports
from legwork.plans import forecasts, sql
from legwork.plans.inputs import Inputs
from legwork.sources.storage import checkpoint_table
from tests.support import (
    assert_tables_equal,
    append_raw_file,
    engineered,
    flown,
    leg,
    raw,
    rows,
    run_sql,
    sold,
    make_dataframe,
    ticket,
)


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.01"


def day(offset: int) -> date:
    return date(2019, 1, 1) + timedelta(days=offset)


def test_late_arrival_model_meets_auc_and_brier_thresholds(spark, data_dir):
    legs = run_sql(sql.build_statement("flown_legs"), data_dir).to_pandas()
    in_march = legs.fl_date >= "2019-03-01"
    scored = forecasts.late_arrival_model(spark, str(data_dir)).toArrow().to_pandas()

    assert sorted(scored.leg_id) == sorted(legs.leg_id[in_march])
    late, risk = scored.late, scored.late_probability
    auc = (risk.rank()[late].mean() - (late.sum() + 1) / 2) / (~late).sum()
    base_rate = 1 - legs.on_time_arr[~in_march].mean()
    assert auc >= 0.63
    assert ((risk - late) ** 2).mean() < 0.96 * ((base_rate - late) ** 2).mean()


def test_late_arrival_model_does_not_leak_holdout_labels(spark, tmp_path):
    history = [
        leg(arr_delay=str(n % 3), crs_dep_time=f"{n % 24:02d}00") for n in range(90)
    ]
    risks = []
    for delay in ("-5", "90"):
        march = {"fl_date": "2019-03-01", "arr_delay": delay, "dep_delay": delay}
        unseen = leg("NEW", None, leg_id=2, crs_dep_time=None, distance="-1", **march)
        append_raw_file(tmp_path / delay, "flights", [*history, leg(**march), unseen])
        scored = forecasts.late_arrival_model(spark, str(tmp_path / delay))
        risks.append(dict(rows(scored, "leg_id", "late_probability")))
    assert risks[0] == pytest.approx(risks[1])
    assert all(0 < risk < 1 for risk in risks[0].values())


def test_late_probability_is_zero_without_late_training_legs(spark):
    legs = flown(spark, [leg()])
    assert rows(predict_late_arrival_risk(legs, legs), "late_probability") == [(0,)]


def test_high_cardinality_categories_do_not_collide(spark):
    train_df = spark.range(20_000).selectExpr(
        "string(id) code", "id % 2 * 2.0D label", "10 weight"
    )
    model = linear.fit_additive(
        train_df, linear.ModelTerms([], [], ["code"], prior_rows=10)
    )
    predicted = model.predict(spark.range(40_000).selectExpr("string(id) code"))
    assert rows(predicted.groupBy("prediction").count()) == [
        (0.5, 1e4),
        (1, 2e4),
        (1.5, 1e4),
    ]


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(linear, "MAX_STEPS", 2)
    legs = flown(spark, [leg(), leg(), leg(arr_delay="9")])
    with pytest.raises(ArithmeticError, match="converge"):
        predict_late_arrival_risk(legs, legs)


def test_fare_model_beats_median_baseline(spark, data_dir):
    tickets = run_sql(sql.build_statement("ingest_tickets"), data_dir).to_pandas()
    has_fare = tickets.itin_fare > 0
    is_holdout = tickets.itin_id % 5 == 0
    result = forecasts.missing_fare_model(spark, str(data_dir)).toArrow().to_pandas()

    expected = {
        "holdout": (has_fare & is_holdout).sum(),
        "missing": tickets.itin_fare.isna().sum(),
    }
    assert result.row_kind.value_counts().to_dict() == expected
    assert result.predicted_fare.between(1, 1e5).all()
    baseline_mae = (
        (result.itin_fare - tickets.itin_fare[has_fare & ~is_holdout].median())
        .abs()
        .mean()
    )
    assert (result.itin_fare - result.predicted_fare).abs().mean() <= 0.7 * baseline_mae


def test_fare_model_does_not_leak_holdout_fares(spark, tmp_path):
    training = [
        ticket(itin_id=5 * n + 1, distance=f"{n}00", itin_fare=f"{n}0")
        for n in range(1, 40)
    ]
    edge_cases = [
        ticket("NEW", None, itin_id=2, itin_fare="$ 5", distance=d)
        for d in (None, "0", "1e300")
    ]
    estimates = []
    for fare in ("1", "99999"):
        append_raw_file(
            tmp_path / fare,
            "tickets",
            [*training, *edge_cases, ticket(itin_id=-10, itin_fare=fare)],
        )
        result = forecasts.missing_fare_model(spark, str(tmp_path / fare))
        estimates.append([estimate for (estimate,) in rows(result, "predicted_fare")])
    assert estimates[0] == pytest.approx(estimates[1])
    assert len(estimates[0]) == 4 and all(
        0 < estimate < math.inf for estimate in estimates[0]
    )


def test_segments_are_compact_and_independent_of_partitioning(spark, data_dir):
    result = forecasts.route_segments(spark, str(data_dir)).toArrow()
    features_sql = sql.expand("""-- uses: route_summary
        SELECT round_trip_id, @z(volume) AS volume_z, @z(profit) AS profit_z,
               @z(on_time_arr_rate) AS punctuality_z
        FROM (SELECT *, ln(1 + completed_round_trips) AS volume,
                     ln(1 + greatest(operating_profit, 0)) AS profit FROM route_summary)
        WINDOW peers AS ()
        """)
    assert_tables_equal(result.drop_columns("segment"), run_sql(features_sql, data_dir))

    routes = result.to_pandas()
    points = routes[list(COORDINATES)]
    inertia = (
        ((points - points.groupby(routes.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(routes.segment) == {0, 1, 2, 3, 4}
    assert inertia <= 0.35 * (points**2).to_numpy().sum()
    assert_tables_equal(
        segment_routes(Inputs(spark, str(data_dir)).summary().repartition(7)), result
    )


@pytest.mark.parametrize("rates", [[0.5], [0, 1e-7, 2e-7, 3e-7, 1]])
def test_up_to_k_distinct_points_get_separate_segments(spark, rates):
    records = [(f"R{n}", 1, -5.0, float(rate)) for n, rate in enumerate(rates * 3)]
    schema = (
        "round_trip_id string, completed_round_trips bigint, operating_profit double, "
        "on_time_arr_rate double"
    )
    assignments = set(
        rows(
            segment_routes(make_dataframe(spark, records, schema)),
            "punctuality_z",
            "segment",
        )
    )
    assert sorted(segment for _, segment in assignments) == list(range(len(rates)))


def test_load_forecast_beats_route_mean_baseline(spark, data_dir):
    legs = run_sql(sql.build_statement("flown_legs"), data_dir).to_pandas()
    legs = legs[legs.occupancy_rate.between(0, 1.2)].assign(
        flight_day=legs.fl_date.dt.date
    )
    loads = legs.groupby(["round_trip_id", "flight_day"]).occupancy_rate.mean()
    means = (
        loads[loads.index.get_level_values(1) < date(2019, 3, 18)]
        .groupby(level=0)
        .mean()
    )

    result = forecasts.load_factor_forecast(spark, str(data_dir)).toArrow().to_pandas()

    forecast = result.set_index(["round_trip_id", "flight_day"], drop=False)
    route_days = [(route, day(76 + n)) for route in means.index for n in range(14)]
    assert sorted(forecast.index) == route_days
    np.testing.assert_allclose(forecast.actual_load, loads.reindex(forecast.index))
    assert forecast.forecast_load.between(0, 1.2).all()
    baseline_mae = (
        (forecast.actual_load - forecast.round_trip_id.map(means)).abs().mean()
    )
    assert (
        forecast.actual_load - forecast.forecast_load
    ).abs().mean() <= 0.9 * baseline_mae


def test_load_forecast_extrapolates_trend_and_seasonality_without_leakage(spark):
    def load_factor(level: float, offset: int) -> float:
        return level + 0.002 * offset + 0.1 * (day(offset).weekday() == 4)

    levels = {"AAA": 0.3, None: 0.6}
    legs = [
        leg(
            origin,
            fl_date=str(day(n)),
            occupancy_rate=str(load_factor(level, n) if n < 70 else 0),
        )
        for origin, level in levels.items()
        for n in range(77)
    ]
    forecast = rows(forecast_load_factors(flown(spark, legs), day(70), days=7))
    expected = [
        load_factor(level, n) for level in levels.values() for n in range(70, 77)
    ]
    assert [row[-1] for row in forecast] == pytest.approx(expected, abs=0.005)


def test_flags_exactly_the_injected_anomalies(spark):
    rng = random.Random(0)
    anomalies = {
        20: {"arr_delay": "120"},
        30: {"cancelled": "1"},
        40: {"occupancy_rate": "0.2"},
    }
    volume_anomalies = {50: 50, 60: 0}

    def normal_leg(origin, offset):
        delay = str(round(rng.gauss(0, 15)))
        occupancy = f"{rng.gauss(0.7, 0.1):.2f}"
        return leg(
            origin, fl_date=str(day(offset)), arr_delay=delay, occupancy_rate=occupancy
        )

    legs = [
        normal_leg("AAA", n) | anomalies.get(n, {})
        for n in range(90)
        for _ in range(volume_anomalies.get(n, 12))
    ]
    sparse_route = [
        normal_leg(None, n) | {"cancelled": str(int(n == 8))} for n in range(0, 90, 2)
    ]
    single_leg = leg("ZZZ", arr_delay="20", occupancy_rate=None)

    scored = score_route_days(engineered(spark, [*legs, *sparse_route, single_leg]))

    measures = {
        20: "delay",
        30: "cancellations",
        40: "occupancy",
        50: "volume",
        60: "volume",
    }
    flagged = rows(
        scored.where("unusual"), "round_trip_id", "flight_day", "main_measure"
    )
    assert flagged == [("AAA-BBB", day(n), measure) for n, measure in measures.items()]


def test_flags_sparse_route_outlier_and_discontinued_route(spark):
    rng = random.Random(0)

    def make_legs(origin, days, legs_per_day):
        return [
            leg(origin, fl_date=str(day(n)), arr_delay=str(round(rng.gauss(0, 15))))
            for n in days
            for _ in range(legs_per_day)
        ]

    steady = make_legs("AAA", range(40), 12)
    discontinued = make_legs("CCC", range(20), 12)
    sparse = [
        *make_legs("DDD", range(4), 1),
        leg("DDD", fl_date=str(day(4)), arr_delay="600"),
    ]

    scored = score_route_days(engineered(spark, steady + discontinued + sparse))

    flagged = rows(
        scored.where("unusual"), "round_trip_id", "flight_day", "main_measure"
    )
    zero_volume_days = [("BBB-CCC", day(n), "volume") for n in range(20, 40)]
    assert flagged == [*zero_volume_days, ("BBB-DDD", day(4), "delay")]


def test_all_route_days_are_scored_with_low_anomaly_rate(spark, data_dir):
    days = forecasts.unusual_route_days(spark, str(data_dir)).toArrow().to_pandas()
    assert days.volume_z.notna().all() and (days.anomaly_score > 0).all()
    assert (days.delay_z.isna() == days.mean_arr_delay.isna()).all()
    assert 0 < days.unusual.mean() < 0.02


def test_peer_estimates_beat_median_baseline_on_holdout_routes(spark, data_root):
    inputs = Inputs(spark, str(data_root / "sf0.1"))
    demand = new_routes.aggregate_market_demand(inputs.sold())
    profiles = checkpoint_table(
        new_routes.build_market_profiles(inputs.flown(), demand, inputs.airports())
    )
    is_holdout = F.pmod(F.xxhash64("round_trip_id"), 4) == 0

    estimates = new_routes.with_peer_estimates(
        profiles.where(is_holdout), profiles.where(~is_holdout)
    )

    routes = estimates.where("round_trips > 0 AND revenue > 0").toArrow().to_pandas()
    for target in ("revenue", "round_trips"):
        log_actual = np.log(routes[target])
        mae = (log_actual - routes[f"peer_log_{target}"]).abs().mean()
        assert mae < 0.95 * (log_actual - log_actual.median()).abs().mean()


def test_new_route_forecast_matches_peers_and_revenue_grows_with_demand(spark):
    legs = [leg(occupancy_rate="0.8"), leg("BBB", "AAA", occupancy_rate="0.8")] * 10
    demand = {
        ("AAA", "BBB"): 200,
        ("CCC", "DDD"): 4,
        ("EEE", "FFF"): 16,
        ("GGG", None): 5,
    }
    tickets = [ticket(*pair) for pair, count in demand.items() for _ in range(count)]
    airports = clean_airports(
        raw(spark, "airports", [{"iata_code": "ccc", "city": "Cedar"}] * 2)
    )

    markets = new_routes.aggregate_market_demand(sold(spark, tickets))
    profiles = new_routes.build_market_profiles(flown(spark, legs), markets, airports)
    forecast = new_routes.forecast_new_routes(
        profiles, cost_per_mile=2, aircraft_cost=1e6
    )

    low_demand, high_demand = forecast.orderBy("round_trip_id").collect()
    assert (
        low_demand.round_trip_id,
        low_demand.city_a,
        low_demand.connecting_revenue,
    ) == ("CCC-DDD", "Cedar", 400)
    assert (
        low_demand.forecast_round_trips,
        low_demand.forecast_load_factor,
    ) == pytest.approx((10, 0.8))
    assert low_demand.forecast_revenue < 20_000 < high_demand.forecast_revenue
    assert low_demand.quarters_to_breakeven is None
    assert high_demand.quarters_to_breakeven == pytest.approx(
        1e6 / (high_demand.forecast_revenue - 20_000)
    )


def test_every_unserved_market_has_a_forecast_and_basis(spark, tmp_path):
    overrides = {
        "CCC": {},
        "DDD": {"distance": "far"},
        "EEE": {"itin_fare": "-5"},
        "FFF": {"distance": None, "itin_fare": None},
    }
    append_raw_file(tmp_path, "airports", [])
    append_raw_file(tmp_path, "flights", [leg(), leg("BBB", "AAA")])
    append_raw_file(
        tmp_path,
        "tickets",
        [ticket(), *(ticket(code, **fields) for code, fields in overrides.items())],
    )

    forecast = forecasts.new_route_forecast(spark, str(tmp_path))

    bases = ["demand_and_length", "demand_only", "length_only", "airports_only"]
    expected = [
        (f"BBB-{code}", basis, pytest.approx(100))
        for code, basis in zip(overrides, bases)
    ]
    assert rows(forecast, "round_trip_id", "basis", "forecast_revenue") == expected


def test_new_route_backtest_error_relative_to_median_baseline(spark, data_root):
    result = (
        forecasts.new_route_backtest(spark, str(data_root / "sf0.1"))
        .toArrow()
        .to_pandas()
    )
    launched = result.dropna().query("actual_revenue > 0")

    def relative_mae(actual, forecast):
        return (actual - forecast).abs().mean() / (
            actual - actual.median()
        ).abs().mean()

    assert len(launched) > 0.85 * len(result) > 100
    log_revenues = np.log(launched.actual_revenue), np.log(launched.forecast_revenue)
    assert relative_mae(*log_revenues) < 1
    # Existing routes are weak predictors of occupancy, so only require near-baseline error.
    assert (
        relative_mae(launched.actual_load_factor, launched.forecast_load_factor) < 1.1
    )

    assert relative_mae(log_revenues[0], np.log(launched.calibrated_revenue)) < 0.7
    assert (
        relative_mae(launched.actual_load_factor, launched.calibrated_load_factor) < 1
    )


def test_revenue_overflow_does_not_affect_other_routes(spark, tmp_path):
    pairs = [("AAA", "BBB"), ("AAA", "CCC"), ("BBB", "CCC")]
    append_raw_file(tmp_path, "airports", [])
    append_raw_file(
        tmp_path,
        "flights",
        [leg(*pair[::step]) for pair in pairs[:2] for step in (1, -1)],
    )
    overflow_ticket = ticket(passengers="1e300", itin_fare="1e300")
    append_raw_file(
        tmp_path, "tickets", [overflow_ticket, *(ticket(*pair) for pair in pairs)]
    )

    assert rows(forecasts.route_segments(spark, str(tmp_path)), "segment") == [
        (0,),
        (1,),
    ]
    forecast = forecasts.new_route_forecast(spark, str(tmp_path))
    assert rows(forecast, "round_trip_id", "forecast_revenue") == [
        ("BBB-CCC", pytest.approx(100))
    ]
