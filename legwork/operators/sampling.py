"""Deterministic sampling and resampling: the same seed and input give the same result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions.chance import uniform, unit_poisson
from legwork.functions.measures import total
from legwork.operators.ordered import running_sum
from legwork.operators.ranking import recommend_per_group
from legwork.operators.routes import ROUTE_KEY, aggregate_route_volume, summarize_routes
from legwork.operators.shaping import repartition_for_expansion
from legwork.operators.skew import repeat_rows
from legwork.sources.storage import checkpoint_table

# Resample ID reserved for the original data, in which every row occurs exactly once.
_OBSERVED_SAMPLE_ID = 0


def stratified_sample(
    df: DataFrame, stratum_col: str = ROUTE_KEY, interval: int = 10, seed: int = 0
) -> DataFrame:
    """Sample one in `interval` rows per stratum, rounded up, and add a `sample_weight` column.

    Uses systematic sampling: the distinct rows of each stratum are ordered randomly, with
    duplicates adjacent, and evenly spaced rows are selected from a random offset. Every row in a
    stratum has exactly the same inclusion probability.
    """
    value_cols = [name for name in df.columns if name != stratum_col]
    row_counts = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("place", uniform(seed, *df.columns))
    )
    stratum_size = F.col("overall")
    sample_size = _integer_divide(stratum_size + (interval - 1), F.lit(interval))
    offset = F.floor(uniform(seed, F.lit("start"), stratum_col) * stratum_size)

    def cumulative_draws(count: Column) -> Column:
        return _integer_divide(
            count.cast("decimal(19, 0)") * sample_size + offset, stratum_size
        )

    rows_before = F.col("before")
    draw_count = cumulative_draws(rows_before + F.col("copies")) - cumulative_draws(
        rows_before
    )
    draws = running_sum(
        row_counts, [stratum_col], ["place", *value_cols], "copies"
    ).select(
        *df.columns,
        (stratum_size / sample_size).alias("sample_weight"),
        draw_count.alias("drawn"),
    )
    return repeat_rows(checkpoint_table(draws.where("drawn > 0")), "drawn").drop(
        "drawn"
    )


def bootstrap_recommendation_stability(
    flown_legs: DataFrame, tickets: DataFrame, resamples: int = 100, seed: int = 0
) -> DataFrame:
    """Return whether each flown route is recommended and the share of resamples that recommend it.

    Uses a Poisson bootstrap: each leg and ticket gets a Poisson(1) weight in every resample. The
    standard error of each share is at most 0.5 / sqrt(resamples).
    """
    leg_counts = checkpoint_table(
        flown_legs.groupBy(ROUTE_KEY, "leg_dir", "on_time_arr").count()
    )
    paid_tickets = tickets.where("itinerary_revenue != 0")
    ticket_counts = checkpoint_table(
        paid_tickets.groupBy(ROUTE_KEY, "itinerary_revenue").count()
    )

    by, count = ["resample"], F.col("count")
    direction_totals = (
        _poisson_resample(leg_counts, resamples, seed)
        .groupBy(*by, ROUTE_KEY, "leg_dir")
        .agg(
            F.sum(count).alias("legs"),
            total(F.when(F.col("on_time_arr"), count)).alias("on_time_legs"),
        )
        .where("legs > 0")
        .withColumn("miles", F.lit(0.0))
    )
    revenue = (
        _poisson_resample(ticket_counts, resamples, seed)
        .groupBy(*by, ROUTE_KEY)
        .agg(F.sum(count * F.col("itinerary_revenue")).alias("total_revenue"))
    )
    summaries = summarize_routes(
        aggregate_route_volume(direction_totals, by), revenue, by
    )

    is_observed = F.col("resample") == _OBSERVED_SAMPLE_ID
    stats = (
        recommend_per_group(summaries, by)
        .groupBy(ROUTE_KEY)
        .agg(
            F.bool_or(is_observed).alias("recommended"),
            (F.count_if(~is_observed) / resamples).alias("pick_share"),
        )
    )
    routes = leg_counts.select(ROUTE_KEY).distinct()
    return routes.join(stats, ROUTE_KEY, "left").fillna(
        {"recommended": False, "pick_share": 0.0}
    )


def _poisson_resample(row_counts: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Expand grouped counts to one row per original row and `resample`, with a Poisson `count`.

    Duplicate rows are numbered so that each gets independent draws regardless of partitioning.
    """
    key_cols = [name for name in row_counts.columns if name != "count"]
    draws = (
        repeat_rows(
            repartition_for_expansion(row_counts, *key_cols), "count", number="row"
        )
        .withColumn("row_hash", F.xxhash64(*key_cols, "row"))
        .withColumn(
            "resample",
            F.explode(F.sequence(F.lit(_OBSERVED_SAMPLE_ID), F.lit(resamples))),
        )
        .withColumn("draw", uniform(seed, "row_hash", "resample"))
    )
    weight = F.when(F.col("resample") == _OBSERVED_SAMPLE_ID, 1).otherwise(
        unit_poisson(F.col("draw"))
    )
    return draws.select("resample", *key_cols, weight.alias("count"))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division."""
    return F.call_function("div", dividend, divisor)
