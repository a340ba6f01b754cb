"""Running aggregates and exact quantiles over groups of any size.

A standard window sorts each group in a single task. These operators instead split the data into
range partitions of roughly equal size, aggregate each one independently, and combine the subtotals
of groups that span multiple partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from legwork.functions.measures import ROUNDING_TOLERANCE
from legwork.operators import skew
from legwork.sources.storage import checkpoint_table

_SAMPLES_PER_RANGE = 32


def running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
) -> DataFrame:
    """Add the sum of `value_col` over the group's preceding rows (`before`) and all rows (`overall`).

    The group columns must be non-null, and `order_by` must be unique within each group. The sort
    order is ascending, with nulls first.
    """

    def add_null_safe(left: Column, right: Column) -> Column:
        return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))

    return _running_aggregate(df, group_cols, order_by, value_col, F.sum, add_null_safe)


def running_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
) -> DataFrame:
    """Like `running_sum`, but compute the maximum; `before` is null if no value precedes the row."""
    return _running_aggregate(df, group_cols, order_by, value_col, F.max, F.greatest)


def compute_value_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct `value`, with its `row_count` and total `weight`.

    `reached` is the cumulative weight up to and including the value, and `overall` is the group
    total. Without a weight column, each row has weight 1. Null values have weight 0.
    """
    row_count = F.count("*")
    value_weight = F.when(
        F.isnotnull("value"), F.sum(weight) if weight else row_count
    ).otherwise(0)
    counts = (
        df.withColumn("value", F.col(value_col))
        .groupBy(*group_cols, "value")
        .agg(row_count.alias("row_count"), value_weight.alias("weight"))
    )
    cumulative = running_sum(counts, group_cols, ["value"], "weight")
    return cumulative.withColumn("reached", F.col("before") + F.col("weight")).drop(
        "before"
    )


def weighted_quantile(probability: float) -> Column:
    """Return a weighted quantile aggregate over the output of `compute_value_distribution`.

    The result is the smallest value whose cumulative share of the weight reaches `probability`.
    """
    target_weight = F.col("overall") * (probability * (1 - ROUNDING_TOLERANCE))
    return F.min(F.when(F.col("reached") >= target_weight, F.col("value")))


def compute_interpolated_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute each group's `row_count` and the exact quantiles named in `probabilities`.

    Quantiles ignore nulls. Quantile p of n sorted values lies at position p(n - 1), with linear
    interpolation between adjacent values.
    """

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("overall") - 1) * probability
        lower, upper = (
            F.min(F.when(F.col("reached") > index, F.col("value")))
            for index in (F.floor(position), F.ceil(position))
        )
        return lower + (upper - lower) * F.max(position % 1)

    return (
        compute_value_distribution(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ),
        )
    )


def _running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    agg_func: Callable[[str], Column],
    merge_func: Callable[[Column, Column], Column],
) -> DataFrame:
    keys = [
        F.col(key) if isinstance(key, str) else key for key in (*group_cols, *order_by)
    ]
    sort_key = F.struct(*(key.alias(f"key{index}") for index, key in enumerate(keys)))
    ranged_df, num_ranges = _with_range_partition(checkpoint_table(df), sort_key)
    partition_cols = [*group_cols, "_range"]

    group_window = Window.partitionBy(*group_cols)
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    spanning_groups = (
        ranged_df.groupBy(*partition_cols)
        .agg(agg_func(value_col).alias("_subtotal"))
        .select(
            *partition_cols,
            agg_func("_subtotal").over(preceding_ranges).alias("_carried"),
            agg_func("_subtotal").over(group_window).alias("_overall"),
            F.count("*").over(group_window).alias("_ranges"),
        )
        .where("_ranges > 1")
    )

    # Use one task per range. Hash partitioning could colocate several ranges of a skewed group.
    partitioned_df = ranged_df.repartitionById(num_ranges, "_range")
    range_window = Window.partitionBy(*partition_cols)
    preceding_rows = range_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a range's first and last groups can span ranges, so at most two rows per range are broadcast.
    return partitioned_df.join(
        F.broadcast(spanning_groups), partition_cols, "left"
    ).select(
        *df.columns,
        merge_func(F.col("_carried"), agg_func(value_col).over(preceding_rows)).alias(
            "before"
        ),
        F.coalesce("_overall", agg_func(value_col).over(range_window)).alias("overall"),
    )


def _with_range_partition(df: DataFrame, sort_key: Column) -> tuple[DataFrame, int]:
    """Return `df` with a `_range` partition id based on `sort_key`, and the number of ranges.

    Boundaries are precomputed from a sample, so assigning the ids requires no shuffle.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(shuffle_partitions, math.ceil(df.count() / skew.ROWS_PER_TASK))
    if num_ranges <= 1:
        return df.withColumn("_range", F.lit(0)), 1

    keys_df = df.select(sort_key.alias("place"))
    sample = keys_df.orderBy(F.xxhash64("place")).limit(num_ranges * _SAMPLES_PER_RANGE)
    sorted_sample = sample.agg(F.sort_array(F.collect_list("place")).alias("drawn"))
    boundaries_sql = f"transform(sequence(1L, {num_ranges - 1}), n -> drawn[n * size(drawn) div {num_ranges}])"
    boundaries_json = F.lit(
        sorted_sample.select(F.to_json(F.expr(boundaries_sql))).first()[0]
    )
    boundaries = F.sort_array(
        F.from_json(boundaries_json, ArrayType(keys_df.schema["place"].dataType))
    )

    def bisect(offset: Column, step: Column) -> Column:
        return offset + F.when(
            F.get(boundaries, offset + step - 1) <= sort_key, step
        ).otherwise(0)

    steps = F.lit(
        [2**power for power in reversed(range((num_ranges - 1).bit_length()))]
    )
    return df.withColumn("_range", F.aggregate(steps, F.lit(0), bisect)), num_ranges
