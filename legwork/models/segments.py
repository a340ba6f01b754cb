"""Cluster routes into segments by volume, profit and punctuality.

K-means is implemented with DataFrame aggregations, collecting only the centroids to the driver.
MLlib's initialization depends on partitioning and may leave a cluster empty. This version samples
by route id, so results are independent of storage layout, and it fills as many clusters as possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions.chance import uniform
from legwork.functions.measures import finite_or_null
from legwork.operators.ranking import standardize
from legwork.operators.routes import ROUTE_KEY
from legwork.sources.storage import checkpoint_table

Point = tuple[float, ...]

COORDINATES = ("volume_z", "profit_z", "punctuality_z")


def segment_routes(
    summary: DataFrame,
    num_segments: int = 5,
    seed: int = 0,
    min_improvement: float = 0.005,
) -> DataFrame:
    """Return each route's standardized features and its `segment`, numbered by ascending volume.

    Iteration stops when the relative decrease in inertia (the sum of squared distances) is at most
    `min_improvement`.
    """
    features = {
        "volume": F.log1p("completed_round_trips"),
        "profit": F.log1p(F.greatest(finite_or_null("operating_profit"), F.lit(0.0))),
        "punctuality": F.col("on_time_arr_rate"),
    }
    features_df = summary.withColumns(features).select(ROUTE_KEY, *features)
    points = checkpoint_table(
        standardize(features_df, list(features)).select(ROUTE_KEY, *COORDINATES)
    )

    centroids = _init_centroids(points, num_segments, seed)
    if not centroids:
        return points.withColumn("segment", F.lit(0))
    centroids = _fit_centroids(points, centroids, min_improvement)
    return points.withColumn("segment", _nearest_centroid(centroids)["segment"])


def _init_centroids(points: DataFrame, k: int, seed: int) -> list[Point]:
    """Sample up to `k` distinct centroids, weighted by squared distance (k-means++)."""
    centroids: list[Point] = []
    for i in range(k):
        distance = _nearest_centroid(centroids)["distance"] if centroids else F.lit(1.0)
        priority = distance / -F.log(uniform(seed, ROUTE_KEY, F.lit(i)))
        sampled_row = (
            points.where(distance > 0)
            .orderBy(priority.desc())
            .select(*COORDINATES)
            .first()
        )
        if sampled_row is None:
            break
        centroids.append(tuple(sampled_row))
    return sorted(centroids)


def _fit_centroids(
    points: DataFrame, centroids: list[Point], min_improvement: float
) -> list[Point]:
    """Run Lloyd's algorithm until it converges or an update would leave a cluster empty."""
    candidates, inertia = centroids, float("inf")
    while True:
        clusters = (
            points.withColumn("nearest", _nearest_centroid(candidates))
            .groupBy("nearest.segment")
            .agg(
                F.sum("nearest.distance").alias("spread"),
                F.array(*map(F.avg, COORDINATES)),
            )
            .collect()
        )
        if len(clusters) < len(centroids):
            return centroids
        centroids = candidates
        prev_inertia = inertia
        inertia = sum(cluster.spread for cluster in clusters)
        if inertia >= prev_inertia * (1 - min_improvement):
            return centroids
        candidates = sorted(
            tuple(round(value, 9) for value in cluster[-1]) for cluster in clusters
        )


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its index as `segment`."""
    distance_structs = []
    for segment, centroid in enumerate(centroids):
        squared_diffs = (
            f"power({name} - {value:.17e}D, 2)"
            for name, value in zip(COORDINATES, centroid)
        )
        distance_structs.append(
            f"named_struct('distance', {' + '.join(squared_diffs)}, 'segment', {segment})"
        )
    return F.expr(f"array_min(array({', '.join(distance_structs)}))")
