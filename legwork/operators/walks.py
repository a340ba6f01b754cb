"""Iterative graph algorithms on the flight network: PageRank and shortest paths from the hub.

Both algorithms keep one state row per airport and propagate it along the edges, using one join and
one aggregation per step. They checkpoint the state every few steps and run until convergence.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwork.operators.network import filter_valid_endpoints, build_flight_edges
from legwork.operators.ordered import compute_interpolated_quantiles
from legwork.sources.storage import checkpoint_table

_WALK_STEPS_PER_CHECKPOINT = 12
_PATH_STEPS_PER_CHECKPOINT = 6


def compute_airport_pagerank(
    flown_legs: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each airport's PageRank over the flown legs, within relative error `tolerance`.

    A random walk starts at every airport and continues with probability `damping`. An airport's
    PageRank is its share of all visits. The state holds the accumulated `visits` and the residual
    mass (`pending`). The largest residual bounds the relative error of every airport.
    """
    edges = build_flight_edges(flown_legs)
    outbound_legs = F.sum("legs").over(Window.partitionBy("origin"))
    transitions = checkpoint_table(
        _with_self_loops(edges, legs=0)
        .withColumn("outbound_legs", outbound_legs)
        .withColumn(
            "chance", F.col("legs") * damping / F.greatest("outbound_legs", F.lit(1))
        )
    )
    airports = transitions.where("origin = dest").select(
        F.col("origin").alias("airport_code"), "outbound_legs"
    )

    state = airports.selectExpr("airport_code", "0D AS visits", "1D AS pending")
    error, extrapolate = 1.0, True
    while error > tolerance / 2:
        state = _run_pagerank_steps(
            state, transitions.select("origin", "dest", "chance"), extrapolate
        )
        previous_error = error
        error = state.agg(F.max(F.abs("pending"))).first()[0] or 0.0
        # Fall back to plain iteration, which always converges, if extrapolation stops helping.
        extrapolate = extrapolate and error < previous_error * damping

    pagerank = F.col("visits") / state.agg(F.sum("visits")).scalar()
    return airports.join(state, "airport_code").select(
        *airports.columns, pagerank.alias("importance")
    )


def compute_hub_distances(flown_legs: DataFrame) -> DataFrame:
    """Compute shortest path lengths, in legs and miles, from the busiest origin to every airport.

    An edge's length is the median positive distance of its legs. Both metrics are relaxed together
    in Bellman-Ford iterations and are null for unreachable airports.
    """
    valid_legs = flown_legs.where("distance > 0")
    medians = compute_interpolated_quantiles(
        valid_legs, ["origin", "dest"], "distance", {"miles": 0.5}
    )
    flight_edges = filter_valid_endpoints(checkpoint_table(medians))
    hub = (
        flight_edges.groupBy(F.col("origin").alias("airport_code"))
        .agg(F.sum("row_count").alias("legs"))
        .orderBy(F.desc("legs"), "airport_code")
        .limit(1)
        .select("airport_code")
    )
    weighted_edges = flight_edges.select(
        "origin", "dest", "miles", F.lit(1).alias("legs")
    )
    edges = checkpoint_table(_with_self_loops(weighted_edges, miles=0.0, legs=0))

    candidates = {
        "fewest_legs": "fewest_legs + legs",
        "fewest_miles": "fewest_miles + miles",
    }
    unchanged = " AND ".join(
        f"min({expr}) <=> {_previous_value_sql(name)}"
        for name, expr in candidates.items()
    )
    relax_exprs = [f"min({expr}) AS {name}" for name, expr in candidates.items()]

    state = hub.selectExpr("*", "0 AS fewest_legs", "0D AS fewest_miles")
    while True:
        for _ in range(_PATH_STEPS_PER_CHECKPOINT):
            state = _aggregate_messages(
                state, edges, [*relax_exprs, f"{unchanged} AS settled"]
            )
        state = checkpoint_table(state)
        if state.where("NOT settled").isEmpty():
            break

    airports = edges.where("origin = dest").select(
        F.col("origin").alias("airport_code"), hub.scalar().alias("hub")
    )
    return airports.join(state.drop("settled"), "airport_code", "left")


def _with_self_loops(edges: DataFrame, **loop_weights: float) -> DataFrame:
    """Add a self-loop to every airport so that its state carries over to the next step."""
    airports = edges.select(
        F.explode(F.array("origin", "dest")).alias("origin")
    ).distinct()
    weight_cols = {name: F.lit(value) for name, value in loop_weights.items()}
    return edges.unionByName(
        airports.withColumns({"dest": F.col("origin"), **weight_cols})
    )


def _previous_value_sql(col_name: str) -> str:
    """Build a SQL aggregate for `_aggregate_messages` that returns an airport's previous value."""
    return f"max(IF(origin = dest, {col_name}, NULL))"


def _aggregate_messages(
    state: DataFrame, edges: DataFrame, agg_exprs: Sequence[str]
) -> DataFrame:
    """Send each airport's state along its outgoing edges and aggregate by destination."""
    messages = state.join(edges, F.expr("airport_code = origin"))
    return messages.groupBy(F.expr("dest AS airport_code")).agg(*map(F.expr, agg_exprs))


def _run_pagerank_steps(
    state: DataFrame, transitions: DataFrame, extrapolate: bool
) -> DataFrame:
    """Propagate the PageRank residuals for one checkpoint interval.

    The state after each step is valid, as is any linear combination of those states with weights
    that sum to 1. Choosing the combination that minimizes the residual (reduced-rank extrapolation)
    takes about a third as many steps as always using the last state.
    """
    # The `trail` array holds the accumulated visits, followed by the residual at each step.
    history = state.select("airport_code", F.array("visits", "pending").alias("trail"))
    append_expr = f"array_append({_previous_value_sql('trail')}, sum(element_at(trail, -1) * chance)) AS trail"
    for _ in range(_WALK_STEPS_PER_CHECKPOINT):
        history = _aggregate_messages(history, transitions, [append_expr])
    history = checkpoint_table(history)

    residuals = [f"trail[{step + 1}]" for step in range(_WALK_STEPS_PER_CHECKPOINT + 1)]
    step_weights = (
        _solve_extrapolation_weights(history, residuals)
        if extrapolate
        else np.eye(len(residuals))[-1]
    )

    def weighted_sum_sql(weights: np.ndarray) -> str:
        return " + ".join(
            f"{expr} * {weight:.17e}D" for expr, weight in zip(residuals, weights)
        )

    # Each step's residual is included in the visits of all later states.
    return history.selectExpr(
        "airport_code",
        f"trail[0] + {weighted_sum_sql(1 - step_weights.cumsum())} AS visits",
        f"{weighted_sum_sql(step_weights)} AS pending",
    )


def _solve_extrapolation_weights(
    history: DataFrame, residuals: Sequence[str]
) -> np.ndarray:
    """Solve for weights that sum to 1 and minimize the L2 norm of the combined residual."""
    dot_products = (
        history.selectExpr(
            "trail", f"posexplode(array({', '.join(residuals)})) AS (wave, amount)"
        )
        .groupBy("wave")
        .agg(*(F.expr(f"sum(amount * {residual})") for residual in residuals))
    )
    gram = np.zeros((len(residuals), len(residuals)))
    for step, *sums in dot_products.collect():
        gram[step] = sums
    if gram[-1, -1] == 0:
        return np.eye(len(residuals))[-1]
    # Successive residuals are nearly collinear. Scaling and a small ridge term stabilize the solve.
    scale = 1 / np.sqrt(gram.diagonal())
    regularized_gram = gram * np.outer(scale, scale) + 1e-13 * np.eye(len(residuals))
    weights = scale * np.linalg.solve(regularized_gram, scale)
    return weights / weights.sum()
