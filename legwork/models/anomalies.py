"""Detect daily anomalies in each route's volume, delays, cancellations and occupancy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.functions.measures import valid_occupancy_or_null, total
from legwork.functions.times import flight_day
from legwork.operators.features import is_flown
from legwork.operators.routes import ROUTE_KEY
from legwork.sources.storage import checkpoint_table

# The L2 norm of four independent standard normal z-scores exceeds this on 1 day in 10,000.
ANOMALY_THRESHOLD = 4.85

# Per measure: (variance-stabilized daily value, weight in legs, variance floor). Sampling noise
# alone gives a variance of 0.25 for the square root of a count and the arcsine transform of a rate.
_MEASURES = {
    "volume": ("sqrt(scheduled_legs)", "1", 0.25),
    "cancellations": ("asin(sqrt(cancellation_rate))", "scheduled_legs", 0.25),
    "delay": ("damped_delay", "timed_legs", 0.25),
    "occupancy": ("mean_occupancy", "measured_legs", 0.0025),
}
_OUTPUT_METRICS = (
    "scheduled_legs",
    "cancellation_rate",
    "mean_arr_delay",
    "mean_occupancy",
)

# Prior strength for route baselines: the weight of the network variance in days, and the maximum
# weight of the network mean in legs.
_PRIOR_DAYS = 10
_MAX_PRIOR_LEGS = 10


def score_route_days(
    legs: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each route-day with a z-score per measure, an `anomaly_score` and an `unusual` flag.

    Each day is compared with a leave-one-out baseline for its route, so an outlier cannot skew its
    own baseline. Routes with less history are shrunk more toward the network baseline, so every day
    gets a score. Days with fewer legs have a larger standard error.

    Days with no legs between a route's first day and the network's last day are also scored, but
    only returned if unusual. For unusual days, `main_measure` is the measure with the largest
    absolute z-score.
    """
    observations = _with_z_scores(
        _unpivot_measures(
            _with_idle_days(checkpoint_table(_aggregate_daily_metrics(legs)))
        )
    )
    z, measure = F.col("z"), F.col("measure")
    score = F.sqrt(total(z * z))
    scored = observations.groupBy(ROUTE_KEY, "flight_day", *_OUTPUT_METRICS).agg(
        *(F.max(F.when(measure == name, z)).alias(f"{name}_z") for name in _MEASURES),
        score.alias("anomaly_score"),
        (score > threshold).alias("unusual"),
    )
    abs_z_scores = (
        F.struct(F.abs(f"{name}_z"), F.lit(name).alias("name")) for name in _MEASURES
    )
    main_measure = F.when(F.col("unusual"), F.greatest(*abs_z_scores)["name"])
    return scored.where("scheduled_legs > 0 OR unusual").withColumn(
        "main_measure", main_measure
    )


def _aggregate_daily_metrics(legs: DataFrame) -> DataFrame:
    flown = is_flown(legs)
    delay = F.when(flown, F.col("arr_delay"))
    occupancy = F.when(flown, valid_occupancy_or_null())
    return legs.groupBy(ROUTE_KEY, flight_day().alias("flight_day")).agg(
        F.count("*").alias("scheduled_legs"),
        (F.count_if(~flown) / F.count("*")).alias("cancellation_rate"),
        F.avg(delay).alias("mean_arr_delay"),
        F.avg(occupancy).alias("mean_occupancy"),
        # Delays are long-tailed; asinh keeps one very late leg from dominating the daily mean.
        F.avg(4 * F.signum(delay) * F.asinh(F.abs(delay) / 60)).alias("damped_delay"),
        F.count(delay).alias("timed_legs"),
        F.count(occupancy).alias("measured_legs"),
    )


def _with_idle_days(daily_metrics: DataFrame) -> DataFrame:
    """Fill date gaps after each route's first day with rows that have zero scheduled legs.

    `in_service` is false after the route's last scheduled day. Those days are excluded from its
    baseline; otherwise, zero volume would look normal for a route that was discontinued early.
    """
    next_scheduled = F.lead("flight_day").over(
        Window.partitionBy(ROUTE_KEY).orderBy("flight_day")
    )
    network_end = F.lit(
        daily_metrics.agg(F.max(F.unix_date("flight_day")) + 1).first()[0]
    )
    idle_days = (
        F.coalesce(F.unix_date(next_scheduled), network_end)
        - F.unix_date("flight_day")
        - 1
    )
    metric_columns = [
        name for name in daily_metrics.columns if name not in (ROUTE_KEY, "flight_day")
    ]
    return (
        daily_metrics.withColumns(
            {"idle_days": idle_days, "resumes": next_scheduled.isNotNull()}
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "idle_days")))
        .select(
            ROUTE_KEY,
            F.date_add("flight_day", "offset").alias("flight_day"),
            (F.col("resumes") | (F.col("offset") == 0)).alias("in_service"),
            *(
                F.when(F.col("offset") == 0, F.col(name)).alias(name)
                for name in metric_columns
            ),
        )
        .fillna({"scheduled_legs": 0})
    )


def _unpivot_measures(daily_metrics: DataFrame) -> DataFrame:
    """Unpivot to one row per route, day and measure, dropping null values."""
    measure_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.expr(value_expr).alias("value"),
            F.expr(weight_expr).cast("double").alias("weight"),
            F.lit(min_variance).alias("least_variance"),
        )
        for name, (value_expr, weight_expr, min_variance) in _MEASURES.items()
    ]
    return daily_metrics.select("*", F.inline(F.array(*measure_structs))).where(
        "value IS NOT NULL"
    )


def _baseline_terms() -> dict[str, Column]:
    """Return an observation's contributions to the sufficient statistics of its route baseline."""
    value = F.col("value")
    in_service = F.col("in_service").cast("int")
    weight = in_service * F.col("weight")
    return {
        "days": in_service,
        "weights": weight,
        "sum": weight * value,
        "squares": weight * value**2,
    }


def _sum_squared_deviations(
    weights: Column, weighted_sum: Column, sum_squares: Column
) -> Column:
    """Return the weighted sum of squared deviations from the mean."""
    return F.greatest(sum_squares - F.try_divide(weighted_sum**2, weights), F.lit(0.0))


def _compute_network_baselines(observations: DataFrame) -> DataFrame:
    """Compute each measure's mean across routes, prior weight and within-route sum of squares.

    The lower the between-route variance net of sampling noise, the higher the prior weight.
    """
    sums = {name: F.sum(term) for name, term in _baseline_terms().items()}
    route_stats = observations.groupBy(ROUTE_KEY, "measure").agg(
        *(s.alias(name) for name, s in sums.items())
    )
    n_days, weights, weighted_sum, sum_squares = map(F.col, sums)
    within_ss = F.sum(_sum_squared_deviations(weights, weighted_sum, sum_squares))
    dof = F.sum(n_days - 1)
    within_var = F.try_divide(within_ss, dof)
    between_var = F.var_pop(weighted_sum / weights) - within_var * F.avg(1 / weights)
    prior_weight = F.when(
        between_var > within_var / _MAX_PRIOR_LEGS, within_var / between_var
    ).otherwise(_MAX_PRIOR_LEGS)
    return route_stats.groupBy("measure").agg(
        F.avg(weighted_sum / weights).alias("network_mean"),
        F.greatest(prior_weight, F.lit(1e-6)).alias("network_weight"),
        within_ss.alias("network_scatter"),
        dof.alias("network_freedom"),
    )


def _with_z_scores(observations: DataFrame) -> DataFrame:
    """Add `z`, each value's deviation from its leave-one-out baseline in standard errors."""
    route_window = Window.partitionBy(ROUTE_KEY, "measure")
    terms = _baseline_terms()
    route_totals = {name: F.col(name) for name in terms}
    n_days, weights, weighted_sum, sum_squares = (
        route_totals[name] - term for name, term in terms.items()
    )

    other_routes_var = F.try_divide(
        F.col("network_scatter")
        - _sum_squared_deviations(
            route_totals["weights"], route_totals["sum"], route_totals["squares"]
        ),
        F.col("network_freedom") - (route_totals["days"] - 1),
    )
    prior_ss = _PRIOR_DAYS * F.greatest(other_routes_var, "least_variance")
    dof = F.greatest(n_days - 1, F.lit(0)) + _PRIOR_DAYS
    variance = (
        _sum_squared_deviations(weights, weighted_sum, sum_squares) + prior_ss
    ) / dof

    total_weight = weights + F.col("network_weight")
    mean = (
        weighted_sum + F.col("network_weight") * F.col("network_mean")
    ) / total_weight
    std_error = F.sqrt(
        F.greatest(variance, "least_variance")
        * (1 / F.col("weight") + 1 / total_weight)
    )
    return (
        # Safe to broadcast: the network baselines have one row per measure.
        observations.join(
            F.broadcast(checkpoint_table(_compute_network_baselines(observations))),
            "measure",
        )
        .withColumns(
            {name: F.sum(term).over(route_window) for name, term in terms.items()}
        )
        .withColumn("z", (F.col("value") - mean) / std_error)
    )
