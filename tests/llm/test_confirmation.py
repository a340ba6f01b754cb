"""Test that verifying large candidate groups preserves connectivity and mostly avoids tiling."""

import random
from fractions import Fraction

import pytest

from legwork.llm import confirmation
from legwork.llm.staging import staging
from tests.llm import brute_force
from tests.llm.samples import mutate_text, generate_text
from tests.support import make_dataframe


def make_variants_with_outlier_first(rng: random.Random) -> list[str]:
    original = generate_text(rng, 200)
    return [
        mutate_text(rng, original, 6),
        *(mutate_text(rng, original, 1) for _ in range(200)),
    ]


def make_templated_texts(rng: random.Random) -> list[str]:
    template = generate_text(rng, 150)
    lengths = [20, *(rng.randint(5, 40) for _ in range(200))]
    suffixes = (
        " ".join(f"p{page}w{n}" for n in range(num_words))
        for page, num_words in enumerate(lengths)
    )
    return [f"{template} {suffix}" for suffix in suffixes]


def make_near_threshold_variants(rng: random.Random) -> list[str]:
    original = generate_text(rng, 200)
    variants = [mutate_text(rng, original, rng.randint(1, 5)) for _ in range(150)]
    return [*variants, *(mutate_text(rng, variant, 2) for variant in variants[::5])]


@pytest.fixture
def tiled_roots(monkeypatch) -> list[int]:
    """Reduce the block size and record the candidate group root of every row sent to a tile."""
    roots, original_tiled = [], confirmation._tiled

    def spy_tiled(df):
        roots.extend(row.root for row in original_tiled(df).select("root").collect())
        return original_tiled(df)

    monkeypatch.setattr(confirmation, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(confirmation, "_tiled", spy_tiled)
    return roots


def test_pruning_large_groups_preserves_connected_components(spark, tiled_roots):
    rng = random.Random(0)
    groups = {
        0: make_variants_with_outlier_first(rng),
        1000: make_templated_texts(rng),
        2000: make_near_threshold_variants(rng),
        3000: make_near_threshold_variants(rng)[:20],
    }
    members = [
        (doc_id, root, text)
        for root, group in groups.items()
        for doc_id, text in enumerate(group, start=root)
    ]
    records = [
        (*ids, list(map(hash, brute_force.shingle_set(text)))) for *ids, text in members
    ]
    shingle_sets = make_dataframe(
        spark, records, "doc_id long, root long, shingles array<long>"
    )

    with staging(spark, "test") as stage:
        edges = confirmation.find_verified_edges(
            shingle_sets, Fraction(85, 100), stage
        ).collect()

    texts = {doc_id: text for doc_id, _, text in members}
    expected = brute_force.near_duplicate_groups(texts, 85)
    assert brute_force.connected_components(texts, edges) == {
        node: root for node, (_, root) in expected.items()
    }
    # Tiling all block pairs would produce 13 rows for each of a group's 200 documents.
    assert tiled_roots.count(0) == 0
    assert tiled_roots.count(1000) <= 200
