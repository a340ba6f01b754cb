"""Test that sketch, sample and bootstrap estimates stay within their stated error bounds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from legwork.functions import chance
from legwork.operators import sampling, sketches
from legwork.plans import markets, operations, routes, sql
from legwork.plans.inputs import Inputs
from tests.awkward import write_edge_case_tables
from tests.support import flown, leg, rows, run_sql, sold, ticket


@pytest.fixture(params=["realistic", "awkward"])
def data_dir(request, data_root, tmp_path):
    if request.param == "realistic":
        return data_root / "sf0.01"
    write_edge_case_tables(tmp_path)
    return tmp_path


def test_delay_quantiles_are_within_rank_error(spark, data_dir):
    legs = (
        run_sql(sql.build_statement("flown_legs"), data_dir)
        .to_pandas()
        .dropna(subset="arr_delay")
    )
    delays = {
        route: sorted(group) for route, group in legs.groupby("round_trip_id").arr_delay
    }
    estimates = rows(operations.approx_delay_quantiles(spark, str(data_dir)))

    assert [row[:2] for row in estimates] == sorted(
        (r, len(d)) for r, d in delays.items()
    )
    for route, count, *quantiles in estimates:
        for prob, delay in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((prob - 0.005) * count)
            max_rank = math.ceil((prob + 0.005) * count)
            assert delay in delays[route][max(min_rank, 1) - 1 : max_rank]


def test_approx_distinct_aircraft_is_within_tolerance(spark, data_dir):
    reference_sql = sql.expand("""-- uses: flown_legs
        SELECT origin, period, count(*), count(DISTINCT aircraft)
        FROM (SELECT *, @code(tail_num) AS aircraft,
                     unnest([strftime(fl_date, '%Y-%m'), '2019-Q1']) AS period FROM flown_legs)
        WHERE @proper(origin) AND aircraft <> 'NAN' GROUP BY ALL
        """)
    estimates = rows(operations.approx_distinct_aircraft(spark, str(data_dir)))
    for estimated, exact in zip(
        estimates, rows(run_sql(reference_sql, data_dir)), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3] == pytest.approx(exact[3], rel=0.05)


def test_fleet_sketch_size_is_bounded_at_high_cardinality(spark):
    legs = spark.range(300_000).selectExpr(
        "'HUB' AS origin",
        "make_timestamp_ntz(2019, 1 + id % 3, 1, 0, 0, 0) AS fl_date",
        "concat(IF(id % 7 = 0, ' t', 'T'), id % 100000) AS tail_num",
    )
    monthly_sketches = sketches.build_monthly_fleet_sketches(legs)
    assert max(len(row.fleet) for row in monthly_sketches.collect()) < 17_000
    *_, quarter_row = rows(sketches.estimate_distinct_aircraft(monthly_sketches))
    assert quarter_row == ("HUB", "2019-Q1", 300_000, pytest.approx(100_000, rel=0.03))


def test_stratified_sample_is_weighted_ten_percent_per_route(
    spark, data_root, as_if_large
):
    data_dir = data_root / "sf0.01"
    columns = ["round_trip_id", "itin_id", "passengers", "itin_fare"]
    population = run_sql(sql.build_statement("round_trip_tickets"), data_dir).select(
        columns
    )
    sample_table = markets.stratified_ticket_sample(spark, str(data_dir)).toArrow()

    assert Counter(rows(sample_table, *columns)) <= Counter(rows(population))
    tickets = population.to_pandas()
    sample = sample_table.to_pandas()
    stratum_sizes = tickets.groupby("round_trip_id").size()
    sample_by_route = sample.groupby("round_trip_id")
    assert sample_by_route.size().to_dict() == np.ceil(stratum_sizes / 10).to_dict()
    assert sample_by_route.sample_weight.sum().to_dict() == pytest.approx(
        stratum_sizes.to_dict()
    )
    for name in ("itin_fare", "itin_id"):
        for threshold in tickets[name].quantile(np.linspace(0, 1, 50)):
            weighted_cdf = sample.sample_weight[sample[name] <= threshold].sum() / len(
                tickets
            )
            assert weighted_cdf == pytest.approx(
                (tickets[name] <= threshold).mean(), abs=0.08
            )

    repartitioned_df = (
        Inputs(spark, str(data_dir)).sold().select(columns).repartition(5)
    )
    assert rows(sampling.stratified_sample(repartitioned_df)) == rows(sample_table)
    assert rows(sampling.stratified_sample(repartitioned_df, seed=1)) != rows(
        sample_table
    )


def test_duplicates_and_nulls_are_sampled_uniformly(spark):
    kinds = ["copy"] * 8 + [None] * 3 + ["single"]
    df = spark.range(3000).select("id", F.explode(F.lit(kinds)).alias("kind"))
    sample_counts = Counter(
        kind for (kind,) in rows(sampling.stratified_sample(df, "id"), "kind")
    )
    assert sample_counts.total() == 6000
    assert sample_counts == pytest.approx(
        {"copy": 4000, None: 1500, "single": 500}, abs=100
    )


@pytest.mark.parametrize("mean", [1, 16])
def test_poisson_counts_match_theoretical_distribution(spark, mean):
    count = F.sum(chance.unit_poisson(chance.uniform(1, "id")))
    groups = spark.range(400_000 * mean).groupBy(F.expr(f"id div {mean}")).agg(count)
    counts = groups.toArrow().column(1).to_numpy()
    observed = np.bincount(counts) / len(counts)
    exact = [
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        for k in range(len(observed))
    ]
    assert np.abs(observed.cumsum() - np.cumsum(exact)).max() < 0.003


def get_top_routes_for_resample(legs, tickets, rng) -> list[str]:
    legs = legs.assign(legs=rng.poisson(size=len(legs))).query("legs > 0")
    legs = legs.assign(on_time=legs.legs * legs.on_time_arr)
    direction_totals = legs.groupby(["round_trip_id", "leg_dir"])[
        ["legs", "on_time"]
    ].sum()
    by_route = direction_totals.groupby(level=0)
    round_trips = by_route.legs.min()
    revenue = tickets.itinerary_revenue * rng.poisson(size=len(tickets))
    profit = (
        revenue.groupby(tickets.round_trip_id)
        .sum()
        .reindex(round_trips.index, fill_value=0)
    )
    on_time_rate = by_route.on_time.sum() / by_route.legs.sum()
    metrics = ((0.5, profit), (0.3, round_trips), (0.2, on_time_rate))
    score = sum(
        weight * (value - value.mean()) / value.std(ddof=0) for weight, value in metrics
    )
    return list(score.round(9).nlargest(5).index)


def test_stability_matches_row_level_bootstrap(spark, data_root):
    data_dir = data_root / "sf0.001"
    legs, tickets, recommended = (
        run_sql(sql.build_statement(name), data_dir).to_pandas()
        for name in ("flown_legs", "round_trip_tickets", "recommended_routes")
    )
    rng = np.random.default_rng(0)
    selection_counts = Counter()
    for _ in range(300):
        selection_counts.update(get_top_routes_for_resample(legs, tickets, rng))

    result = rows(routes.recommendation_stability(spark, str(data_dir)))

    selection_rates = {route: rate for route, _, rate in result}
    assert selection_rates == pytest.approx(
        {r: selection_counts[r] / 300 for r in set(legs.round_trip_id)}, abs=0.2
    )
    assert sum(selection_rates.values()) == pytest.approx(5)
    assert {route for route, is_recommended, _ in result if is_recommended} == set(
        recommended.round_trip_id
    )


def test_route_is_excluded_from_resamples_without_its_legs(spark):
    legs = flown(spark, [leg(), leg(None, arr_delay=None), leg(None, arr_delay=None)])
    tickets = sold(spark, [ticket(itin_fare=None), ticket("YYY", "ZZZ")])
    result = rows(
        sampling.bootstrap_recommendation_stability(legs, tickets, resamples=2000)
    )
    assert result == [
        ("AAA-BBB", True, pytest.approx(1 - math.exp(-1), abs=0.04)),
        ("BBB-NAN", True, pytest.approx(1 - math.exp(-2), abs=0.04)),
    ]
    assert (
        rows(
            sampling.bootstrap_recommendation_stability(
                legs.repartition(2), tickets, 2000
            )
        )
        == result
    )
