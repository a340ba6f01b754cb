"""Score and rank routes. Ties are broken by ascending route id, so rankings are deterministic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions.fields import MISSING_CODE
from legwork.functions.measures import clip_to_finite
from legwork.operators.ordered import running_sum
from legwork.operators.routes import ROUTE_KEY, route_summary
from legwork.operators.shaping import repartition_for_expansion
from legwork.operators.skew import skew_join, top_per_group
from legwork.sources.storage import checkpoint_table

# Weight of each measure's z-score in the route score.
SCORE_WEIGHTS = {
    "operating_profit": 0.5,
    "completed_round_trips": 0.3,
    "on_time_arr_rate": 0.2,
}

RANKING_LIMIT = 10
RECOMMENDATION_LIMIT = 5

# Compare scores to this many decimals to ignore floating-point noise from summation order.
TIE_DECIMALS = 9


def get_top_routes(
    routes: DataFrame, measure: str, limit: int = RANKING_LIMIT
) -> DataFrame:
    """Return the top `limit` routes by `measure`, in descending order."""
    return routes.orderBy(F.desc(measure), ROUTE_KEY).limit(limit)


def busiest_routes(route_volume: DataFrame, limit: int = RANKING_LIMIT) -> DataFrame:
    """Return the routes with the most completed round trips, with their trip counts."""
    trips_col = "completed_round_trips"
    return get_top_routes(route_volume.select(ROUTE_KEY, trips_col), trips_col, limit)


def score_sort_order(score_col: str = "score") -> list[Column]:
    """Return sort keys that order routes by descending rounded score, then by route id."""
    return [-F.rint(F.col(score_col) * 10**TIE_DECIMALS), F.col(ROUTE_KEY)]


def compute_moments(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count` and each measure's `_mean` and `_deviation` (population stddev) per group.

    A constant measure has a standard deviation of exactly 0, regardless of rounding error. Both
    statistics are finite for any values; infinite inputs are clipped by `clip_to_finite`.
    """
    agg_exprs = ["count(*) AS row_count"]
    for name in measures:
        stddev_sql = f"IF(min({name}) = max({name}), 0D, {_scaled_aggregate_sql('stddev_pop', name)})"
        mean_sql = _scaled_aggregate_sql("avg", name)
        agg_exprs += [f"{mean_sql} AS {name}_mean", f"{stddev_sql} AS {name}_deviation"]
    clipped_df = df.select(
        *by, *(clip_to_finite(F.col(name)).alias(name) for name in measures)
    )
    return clipped_df.groupBy(*by).agg(*map(F.expr, agg_exprs))


def standardize(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each measure's z-score within its group as `<measure>_z`, or 0 if all values are equal.

    Moments are computed by aggregation because a window would shuffle each group to a single task.
    """
    df = checkpoint_table(df)
    moments = compute_moments(df, measures, by)
    moments_struct = F.struct("*").alias("_moments")
    if by:
        with_moments = skew_join(
            df, moments.select(*by, moments_struct), by, "_moments.row_count"
        )
    else:
        with_moments = df.withColumn(
            "_moments", moments.select(moments_struct).scalar()
        )

    def z_score(name: str) -> Column:
        # Halve both operands so the subtraction cannot overflow.
        half_diff = clip_to_finite(F.col(name)) / 2 - F.col(f"_moments.{name}_mean") / 2
        return F.coalesce(
            F.try_divide(half_diff, f"_moments.{name}_deviation") * 2, F.lit(0.0)
        )

    return with_moments.select(
        *df.columns, *(z_score(name).alias(f"{name}_z") for name in measures)
    )


def score_routes(
    summary: DataFrame,
    weights: Mapping[str, float] = SCORE_WEIGHTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the z-score of each weighted measure, and their weighted sum as `score`."""
    score = sum(F.col(f"{name}_z") * weight for name, weight in weights.items())
    return standardize(summary, list(weights), by).withColumn("score", score)


def recommend(scored_routes: DataFrame, limit: int = RECOMMENDATION_LIMIT) -> DataFrame:
    """Return the top `limit` routes by score, in descending order."""
    return scored_routes.orderBy(*score_sort_order()).limit(limit)


def with_rank(scored_routes: DataFrame) -> DataFrame:
    """Add each route's 1-based `rank` by score, without sorting all routes in a single task."""
    running_counts = running_sum(
        scored_routes.withColumn("one", F.lit(1)), ["one"], score_sort_order(), "one"
    )
    return running_counts.select(
        *scored_routes.columns, (F.col("before") + 1).alias("rank")
    )


def recommend_per_group(
    summary: DataFrame, by: Sequence[str], limit: int = RECOMMENDATION_LIMIT
) -> DataFrame:
    """Score routes within each group and keep the top `limit`, with their `position`."""
    top_routes = top_per_group(
        score_routes(summary, by=by), by, score_sort_order(), limit
    )
    score = F.col("score")
    return top_routes.withColumn(
        "score", F.when(F.abs(score) <= 10**-TIE_DECIMALS, 0.0).otherwise(score)
    )


def recommend_per_carrier(flown_legs: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return each known carrier's top routes, scored only on its own legs and tickets."""
    by = ["op_carrier"]
    summary = route_summary(
        flown_legs.where(F.col("op_carrier") != MISSING_CODE), tickets, by
    )
    measures = ("completed_round_trips", "operating_profit", "on_time_arr_rate")
    return recommend_per_group(summary, by).select(
        *by, "position", ROUTE_KEY, *measures, "score"
    )


def mark_recommended(
    scored_routes: DataFrame, limit: int = RECOMMENDATION_LIMIT
) -> DataFrame:
    """Add a `recommended` flag that is true for the routes selected by `recommend`."""
    recommendations = recommend(scored_routes, limit).select(
        ROUTE_KEY, F.lit(True).alias("recommended")
    )
    return scored_routes.join(F.broadcast(recommendations), ROUTE_KEY, "left").fillna(
        {"recommended": False}
    )


def with_breakeven(
    routes: DataFrame, aircraft_cost: float = 0.0, fill_value: float | None = 0.0
) -> DataFrame:
    """Add the profit per round trip and the round trips needed to recover `aircraft_cost`.

    A loss gives a negative trip count, and zero profit gives `fill_value`. Neither column is ever
    infinite.
    """
    profit = clip_to_finite(F.col("operating_profit"))
    profit_per_trip = F.coalesce(
        F.try_divide(profit, "completed_round_trips"), F.lit(0.0)
    )
    # Adding 0.0 normalizes the -0.0 produced by a zero aircraft cost and a negative profit.
    breakeven_trips = (
        clip_to_finite(F.try_divide(F.lit(float(aircraft_cost)), profit_per_trip)) + 0.0
    )
    return routes.withColumns(
        {
            "profit_per_round_trip": profit_per_trip,
            "round_trips_to_breakeven": F.coalesce(
                breakeven_trips, F.lit(fill_value).cast("double")
            ),
        }
    )


def build_leaderboards(summary: DataFrame) -> DataFrame:
    """Rank the busiest, most profitable and recommended routes, keyed by `board` and `position`."""
    entries = score_routes(summary).unpivot(
        ROUTE_KEY,
        [
            F.col("completed_round_trips").cast("double").alias("busiest"),
            F.col("operating_profit").alias("most_profitable"),
            F.col("score").alias("recommended"),
        ],
        "board",
        "metric_value",
    )
    return (
        top_per_group(
            entries, ["board"], score_sort_order("metric_value"), RANKING_LIMIT
        )
        .where(
            (F.col("board") != "recommended")
            | (F.col("position") <= RECOMMENDATION_LIMIT)
        )
        .select("board", "position", ROUTE_KEY, "metric_value")
    )


def compute_weight_sensitivity(
    summary: DataFrame, steps: int = 10, limit: int = RECOMMENDATION_LIMIT
) -> DataFrame:
    """Count how often each route is recommended over a grid of weights in increments of 1/`steps`."""
    measures = list(SCORE_WEIGHTS)
    first_weight = F.col("first_weight")
    second_weight = F.col("second_weight")
    weights = (first_weight, second_weight, steps - first_weight - second_weight)
    score = sum(
        weight / steps * F.col(f"{name}_z") for name, weight in zip(measures, weights)
    )
    scenarios = (
        repartition_for_expansion(standardize(summary, measures), ROUTE_KEY)
        .withColumn("first_weight", F.explode(F.sequence(F.lit(0), F.lit(steps))))
        .withColumn(
            "second_weight", F.explode(F.sequence(F.lit(0), steps - first_weight))
        )
        .select(first_weight, second_weight, ROUTE_KEY, score.alias("score"))
    )
    recommendations = top_per_group(
        scenarios, ["first_weight", "second_weight"], score_sort_order(), limit
    )
    return recommendations.groupBy(ROUTE_KEY).agg(
        F.count("*").alias("times_picked"),
        F.count_if(F.col("position") == 1).alias("times_first"),
        F.min("position").alias("best_position"),
    )


def _scaled_aggregate_sql(agg_name: str, col_name: str) -> str:
    """Build SQL for a mean or standard deviation, scaled so squares cannot overflow or underflow.

    Scaling by a power of two loses no precision. All scales are computed in the same pass that
    finds the maximum absolute value.
    """
    max_abs = f"greatest(-min({col_name}), max({col_name}))"
    scaled_down, scaled_up = (
        f"{agg_name}({col_name} * pow(2, {n})) / pow(2, {n})" for n in (-600, 600)
    )
    return (
        f"CASE WHEN {max_abs} > 1e100 THEN {scaled_down} WHEN {max_abs} < 1e-100 THEN {scaled_up} "
        f"ELSE {agg_name}({col_name}) END"
    )
