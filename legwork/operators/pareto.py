"""Pareto front of routes by profit, volume and punctuality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.operators.ordered import running_max
from legwork.operators.routes import ROUTE_KEY
from legwork.operators.skew import skew_join
from legwork.sources.storage import checkpoint_table

PROFIT, TRIPS, RATE = MEASURES = [
    "operating_profit",
    "completed_round_trips",
    "on_time_arr_rate",
]


def compute_pareto_front(summary: DataFrame) -> DataFrame:
    """Return the non-dominated routes, without pairwise comparisons.

    A route is dominated if another is at least as high in all three measures and higher in one.

    Two different trip counts share a binary prefix, after which the larger has a 1 bit. For each
    right shift, points are grouped into blocks by the remaining prefix, so within a block those
    whose next bit is 1 have more trips than those whose next bit is 0. Scanning a block by
    descending on-time rate, a running maximum of profit over the 1-bit points identifies the
    dominated 0-bit points. At shift 0, a block holds equal trip counts and each point can both
    dominate and be dominated. This produces O(n log trips) rows, even if no route is dominated.
    """
    routes = checkpoint_table(summary.select(ROUTE_KEY, *MEASURES))
    num_bits = (routes.agg(F.max(TRIPS)).first()[0] or 0).bit_length()
    points = routes.groupBy(TRIPS, RATE).agg(
        F.max(PROFIT).alias(PROFIT), F.count("*").alias("routes")
    )

    shift = F.col("dropped")
    next_bit = F.when(shift > 0, F.bit_get(TRIPS, shift - 1))
    blocks = points.withColumn(
        "dropped", F.explode(F.sequence(F.lit(0), F.lit(num_bits)))
    )
    blocks = blocks.withColumns(
        {
            "block": F.expr(f"shiftright({TRIPS}, dropped)"),
            "challenge": F.when(~next_bit.eqNullSafe(0), F.col(PROFIT)),
            "defends": ~next_bit.eqNullSafe(1),
        }
    )
    order_by = [-F.col(name) for name in (RATE, TRIPS, PROFIT)]
    is_dominated = F.col("defends") & (F.col("before") >= F.col(PROFIT))
    front = (
        running_max(blocks, ["dropped", "block"], order_by, "challenge")
        .groupBy(*MEASURES, "routes")
        .agg(F.count_if(is_dominated).alias("defeats"))
        .where("defeats = 0")
    )
    return skew_join(routes, front, MEASURES, "routes").select(ROUTE_KEY, *MEASURES)
