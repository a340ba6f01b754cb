"""Tests for graph algorithms, using NumPy references and synthetic graphs of known structure."""

import random
from itertools import combinations, pairwise, product
from string import ascii_uppercase

import numpy as np
import pytest

from legwork.operators import network, walks
from legwork.operators.communities import detect_airport_communities
from legwork.plans import markets, sql
from tests.support import flown, leg, rows, run_sql

AIRPORT_CODES = [
    "".join(letters) for letters in product("AB", ascii_uppercase, ascii_uppercase)
]


def create_legs_df(spark, pairs):
    return flown(spark, [leg(origin, dest) for origin, dest in pairs])


def load_airport_pairs(data_dir) -> list[tuple[str, str]]:
    return rows(
        run_sql(sql.build_statement("network_legs"), data_dir), "origin", "dest"
    )


def build_adjacency_matrix(pairs) -> tuple[list[str], np.ndarray]:
    codes = sorted({code for pair in pairs for code in pair})
    index = {code: i for i, code in enumerate(codes)}
    adjacency = np.zeros((len(codes), len(codes)))
    for origin, dest in pairs:
        adjacency[index[origin], index[dest]] += 1
    return codes, adjacency


def assert_matches_page_rank(result, pairs):
    codes, adjacency = build_adjacency_matrix(pairs)
    n = len(codes)
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transitions = np.where(out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / n)
    expected = np.linalg.solve(np.eye(n) - 0.85 * transitions.T, np.full(n, 0.15 / n))
    actual_codes, departures, pagerank = zip(*rows(result))
    assert (list(actual_codes), list(departures)) == (codes, list(out_degree.ravel()))
    assert pagerank == pytest.approx(expected, rel=1e-8)


def compute_modularity(pairs, communities: dict) -> float:
    codes, adjacency = build_adjacency_matrix(pairs)
    weights = (adjacency + adjacency.T) / (2 * adjacency.sum())
    labels = np.array([communities[code] for code in codes])
    degrees = weights.sum(axis=1)
    return (weights - np.outer(degrees, degrees))[labels[:, None] == labels].sum()


def test_pagerank_on_realistic_flights(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_page_rank(
        markets.airport_importance(spark, str(data_dir)), load_airport_pairs(data_dir)
    )


@pytest.mark.parametrize(
    "pairs",
    [
        [("AAA", "BBB")],
        [("AAA", "BBB"), ("BBB", "AAA")],
        [
            *pairwise([*AIRPORT_CODES[:17], AIRPORT_CODES[0]]),
            ("XXX", AIRPORT_CODES[3]),
            ("XXX", "YYY"),
            ("XXX", "YYY"),
        ],
    ],
    ids=["a dead end", "a shuttle", "a one-way ring"],
)
def test_pagerank_handles_dangling_nodes_and_cycles(spark, pairs):
    invalid_pairs = [("AAA", "AAA"), ("AAA", None), ("A1A", "BBB")]
    assert_matches_page_rank(
        walks.compute_airport_pagerank(create_legs_df(spark, pairs + invalid_pairs)),
        pairs,
    )


def test_connected_components_span_long_chains_and_are_per_carrier(spark):
    chain = random.Random(0).sample(AIRPORT_CODES, 200)
    legs = [leg(a, b) for a, b in pairwise(chain)] + [leg("YYY", "ZZZ")]
    legs += [
        leg(chain[0], "ZZZ", op_carrier="XB"),
        leg(chain[0], "YYY", op_carrier=None),
    ]
    assert rows(network.find_carrier_components(flown(spark, legs))) == sorted(
        [("XA", code, min(chain), 200) for code in chain]
        + [("XA", code, "YYY", 2) for code in ("YYY", "ZZZ")]
        + [("XB", code, chain[0], 2) for code in (chain[0], "ZZZ")]
    )


def test_shortest_paths_minimize_miles_and_hops_independently(spark):
    chain = AIRPORT_CODES[:15]
    legs = [leg(a, b, distance="10") for a, b in pairwise(chain)] + [
        leg("ZZZ", chain[0])
    ]
    legs += [leg(chain[0], chain[-1], distance=miles) for miles in ("100", "200")]
    paths = rows(walks.compute_hub_distances(flown(spark, legs)))
    assert paths[0] == (chain[0], chain[0], 0, 0)
    assert [path[2:] for path in paths[-3:]] == [(13, 130), (1, 140), (None, None)]


def test_communities_on_realistic_flights(spark, data_root):
    data_dir = data_root / "sf0.01"
    pairs = load_airport_pairs(data_dir)
    result = rows(markets.airport_communities(spark, str(data_dir)))

    codes, adjacency = build_adjacency_matrix(pairs)
    assert [row[:2] for row in result] == list(
        zip(codes, (adjacency + adjacency.T).sum(axis=1))
    )
    communities = {code: label for code, _, label in result}
    assert all(
        communities[label] == label <= code for code, label in communities.items()
    )
    assert compute_modularity(pairs, communities) >= 0.45
    reachable = np.linalg.matrix_power(
        (adjacency + adjacency.T + np.eye(len(codes))) > 0, len(codes)
    )
    assert all(
        reachable[codes.index(code), codes.index(label)]
        for code, label in communities.items()
    )


def test_weak_communities_are_detected_deterministically(spark):
    rng = random.Random(3)
    ground_truth = {code: rng.randrange(4) for code in AIRPORT_CODES[:120]}
    pairs = [
        (a, b)
        for a, b in combinations(ground_truth, 2)
        if rng.random() < (0.35 if ground_truth[a] == ground_truth[b] else 0.055)
    ]
    legs = create_legs_df(spark, pairs)

    result = rows(detect_airport_communities(legs), "airport_code", "community")

    assert compute_modularity(pairs, ground_truth) == pytest.approx(0.4, abs=0.001)
    assert compute_modularity(pairs, dict(result)) >= 0.35
    assert (
        rows(
            detect_airport_communities(legs.repartition(5)), "airport_code", "community"
        )
        == result
    )


def test_chain_with_increasing_weights_splits_into_contiguous_communities(spark):
    chain = AIRPORT_CODES[:100]
    pairs = [
        pair
        for weight, pair in enumerate(pairwise(chain), start=50)
        for _ in range(weight)
    ]
    invalid_pairs = [("AAA", "AAA"), ("AAA", None)]
    result = rows(
        detect_airport_communities(create_legs_df(spark, pairs + invalid_pairs))
    )
    communities = {code: label for code, _, label in result}
    assert list(communities) == chain and list(communities.values()) == sorted(
        communities.values()
    )
    assert compute_modularity(pairs, communities) > 0.75
