"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random

import pytest

from legwork.llm import confirmation, near_duplicates
from legwork.llm.chosen_path import ChosenPathForest
from legwork.llm.components import EDGE_SCHEMA, find_connected_components
from legwork.llm.staging import staging
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe


def get_duplicate_groups(spark, texts: dict, forest: ChosenPathForest) -> dict:
    result = near_duplicates.find_near_duplicate_groups(
        make_corpus(spark, texts.items()), forest
    ).collect()
    assert all(row.kept == (row.doc_id == row.component_id) for row in result)
    return {row.doc_id: (row.n_shingles, row.component_id) for row in result}


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def test_groups_match_brute_force_with_deep_trees_and_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(confirmation, "BLOCK_DOCUMENTS", 16)
    rng = random.Random(0)
    original = generate_text(rng, 200)
    template = generate_text(rng, 150)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("One two", "ONE\ttwo\n", "one two three", "É b", "é b"),
        *[original] * 30,
        *(mutate_text(rng, original, rng.randint(1, 8)) for _ in range(90)),
        *(f"{template} {generate_text(rng, 60)}" for _ in range(60)),
        *(
            make_numbered_words("chain", start, start + 104)
            for start in range(0, 120, 6)
        ),
        *(long_text, mutate_text(rng, long_text, 100)),
    ]
    rng.shuffle(texts)
    texts_by_id = dict(enumerate(texts, start=-20))

    actual = get_duplicate_groups(
        spark, texts_by_id, ChosenPathForest(threshold=0.85, leaf_size=24)
    )

    assert actual == brute_force.near_duplicate_groups(texts_by_id, 85)


def test_groups_pairs_at_threshold_but_not_below(spark):
    texts = {}
    for pair in range(600):
        texts[2 * pair] = make_numbered_words(f"p{pair}w", 0, 104)
        texts[2 * pair + 1] = make_numbered_words(
            f"p{pair}w", 0, 89 if pair < 500 else 88
        )

    groups = get_duplicate_groups(spark, texts, ChosenPathForest(threshold=0.85))

    is_grouped = [groups[2 * pair + 1][1] == 2 * pair for pair in range(600)]
    assert sum(is_grouped[:500]) >= 499 and not any(is_grouped[500:])


def test_forest_adds_trees_for_higher_recall_and_validates_threshold():
    assert ChosenPathForest(recall=0.9).trees < ChosenPathForest(recall=0.99).trees
    with pytest.raises(ValueError, match="threshold"):
        ChosenPathForest(threshold=0.1)


def test_connected_components_with_shuffled_path_star_and_duplicate_edges(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (7, 7),
        (100, 200),
    ]
    with staging(spark, "test") as stage:
        roots = dict(
            find_connected_components(
                make_dataframe(spark, edges, EDGE_SCHEMA), stage
            ).collect()
        )
    expected = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_keeps_first_document_per_group_and_preserves_schema(spark):
    records = [
        (3, "same"),
        (3, "other"),
        (2, "SAME"),
        (2, "SAME"),
        (4, None),
        (5, ""),
        (None, "x"),
    ]
    documents = with_conflicting_columns(make_corpus(spark, records))
    deduplicated = near_duplicates.remove_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert sorted(row[:2] for row in deduplicated.collect()) == [
        (2, "SAME"),
        (4, None),
        (5, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert get_duplicate_groups(spark, {}, ChosenPathForest()) == {}
