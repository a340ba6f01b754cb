"""Graph operations on the flight network, with airports as vertices.

Legs are scanned once and aggregated into edges between valid airport codes. An airport's degree is
below 26^3 regardless of its traffic, which bounds every group and adjacency list in this module.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions.fields import MISSING_CODE
from legwork.functions.routes import (
    is_valid_airport_code,
    is_valid_route,
    round_trip_id,
    split_route,
)
from legwork.operators.routes import ROUTE_KEY
from legwork.sources.storage import checkpoint_table


def filter_valid_endpoints(df: DataFrame) -> DataFrame:
    """Keep the legs, tickets or edges between two distinct, valid airport codes."""
    return df.where(
        is_valid_airport_code("origin")
        & is_valid_airport_code("dest")
        & (F.col("origin") != F.col("dest"))
    )


def build_flight_edges(flown_legs: DataFrame, *by: str) -> DataFrame:
    """Build a checkpointed edge list with the `legs` count for each directed airport pair."""
    # Filter after the checkpoint so codes are validated once per edge rather than once per leg.
    counts = flown_legs.groupBy(*by, "origin", "dest").agg(F.count("*").alias("legs"))
    return filter_valid_endpoints(checkpoint_table(counts))


def two_way_legs() -> Column:
    """Aggregate a route's edges to the minimum `legs` of its two directions, or 0 if one-way."""
    return F.when(F.count("*") > 1, F.min("legs")).otherwise(0)


def symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Emit each edge in both directions, preserving `extra_cols`."""
    forward = F.struct("origin", "dest")
    backward = F.struct(F.col("dest").alias("origin"), F.col("origin").alias("dest"))
    return edges.select(F.inline(F.array(forward, backward)), *extra_cols)


def find_carrier_components(flown_legs: DataFrame) -> DataFrame:
    """Find each airport's connected component within each carrier's own network.

    Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014) turn each component into a star around its smallest code. Even a long chain
    of airports converges in a logarithmic number of iterations.
    """
    edges = build_flight_edges(flown_legs, "op_carrier").where(
        F.col("op_carrier") != MISSING_CODE
    )
    graph = checkpoint_table(
        _build_adjacency_lists(symmetrize_edges(edges, "op_carrier"))
    )
    vertex = F.col("airport_code")
    min_vertex = F.least("airport_code", F.array_min("neighbours"))

    def connect_to_min_vertex(
        adjacency_lists: DataFrame, vertices: Column
    ) -> DataFrame:
        return adjacency_lists.withColumn("dest", min_vertex).withColumn(
            "origin", F.explode(vertices)
        )

    while not graph.where((min_vertex < vertex) & (F.size("neighbours") > 1)).isEmpty():
        large_star = connect_to_min_vertex(
            graph, F.filter("neighbours", lambda neighbour: neighbour > vertex)
        )
        small_star = connect_to_min_vertex(
            _build_adjacency_lists(large_star), F.array_append("neighbours", vertex)
        )
        edges = small_star.where("origin != dest")
        graph = checkpoint_table(
            _build_adjacency_lists(symmetrize_edges(edges, "op_carrier"))
        )

    return graph.where(min_vertex == vertex).select(
        "op_carrier",
        F.explode(F.array_append("neighbours", vertex)).alias("airport_code"),
        vertex.alias("component"),
        (F.size("neighbours") + 1).cast("long").alias("component_size"),
    )


def find_unserved_markets(flown_legs: DataFrame, revenue: DataFrame) -> DataFrame:
    """Find routes with ticket sales but no nonstop flight, along with their one-stop connections."""
    edges_by_route = build_flight_edges(flown_legs).groupBy(
        round_trip_id().alias(ROUTE_KEY)
    )
    served_routes = checkpoint_table(
        edges_by_route.agg(two_way_legs().alias("strength"))
    )
    markets = checkpoint_table(revenue.join(served_routes, ROUTE_KEY, "left_anti"))
    first, second = split_route()
    return _with_connections(
        markets.where(is_valid_route() & (first != second)), served_routes
    )


def _with_connections(markets: DataFrame, served_routes: DataFrame) -> DataFrame:
    """Add the one-stop connection count and the strongest connection to valid routes.

    A connection is an airport with two-way service to both endpoints. Its strength is the minimum
    strength of those two routes. Each market is expanded only from its lower-degree endpoint,
    which avoids generating all pairs of a hub's neighbours.
    """
    first, second = split_route()
    two_way_routes = served_routes.where("strength > 0").withColumns(
        {"origin": first, "dest": second}
    )
    edges = symmetrize_edges(two_way_routes, "strength")
    degrees = edges.groupBy("origin").count()

    endpoints = markets.select(ROUTE_KEY, first.alias("first"), second.alias("second"))
    for endpoint_col in ("first", "second"):
        endpoints = endpoints.join(
            F.broadcast(degrees.toDF(endpoint_col, f"{endpoint_col}_partners")),
            endpoint_col,
        )
    oriented_markets = endpoints.selectExpr(
        ROUTE_KEY,
        "IF(first_partners <= second_partners, first, second) AS near",
        "IF(first_partners <= second_partners, second, first) AS far",
    )

    strength = F.least("outward", "onward")
    connections = (
        oriented_markets.join(edges.toDF("near", "via", "outward"), "near")
        .join(edges.toDF("far", "via", "onward"), ["far", "via"])
        .groupBy(ROUTE_KEY)
        .agg(
            F.count("*").alias("connection_count"),
            F.min(F.struct(-strength, "via"))["via"].alias("best_via"),
            F.max(strength).alias("best_strength"),
        )
    )
    return markets.join(connections, ROUTE_KEY, "left").fillna({"connection_count": 0})


def _build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Collect the distinct destinations for each carrier and origin airport."""
    return edges.groupBy("op_carrier", F.col("origin").alias("airport_code")).agg(
        F.collect_set("dest").alias("neighbours")
    )
