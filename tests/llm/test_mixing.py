"""Tests that sources get their capped share of the word budget and mixed output matches the plan."""

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from legwork.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from legwork.llm.mixing import (
    MixConfig,
    mix_documents,
    named_weights,
    plan_mix,
    cyclic_weights,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

MIX = MixConfig(cyclic_weights(5, 2, 1), block_words=8, shard_words=1500)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 120),
    st.lists(st.tuples(st.integers(0, 40), st.integers(0, 50)), max_size=8),
)
def test_sainte_lague_matches_sequential_allocation(seats, parties):
    expected = [0] * len(parties)
    for _ in range(seats):
        eligible = [
            party
            for party, (votes, cap) in enumerate(parties)
            if votes and expected[party] < cap
        ]
        if eligible:
            expected[
                max(
                    eligible, key=lambda p: Fraction(parties[p][0], 2 * expected[p] + 1)
                )
            ] += 1
    assert (
        allocate_sainte_lague(
            seats, [votes for votes, _ in parties], [cap for _, cap in parties]
        )
        == expected
    )


def test_redistributes_excess_above_cap():
    assert allocate_capped_shares(100, [5, 2, 1, 1], [10, 42, 100, 100]) == [
        10,
        42,
        24,
        24,
    ]
    assert allocate_capped_shares(100, [1, 0], [30, 30]) == [30, 0]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(0)
    sizes_by_source = {"B": [100], "a": [50] * 120 + [4000], "é": [0], None: [95] * 20}
    texts = [
        (generate_text(rng, size), None, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    records = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    return with_conflicting_columns(make_corpus(spark, records))


def test_plan_meets_source_targets_deterministically(documents):
    plan = plan_mix(documents, MIX)

    totals = rows(plan.groupBy("source", "source_size", "target").sum("taken"))
    targets = [(None, 1900, 5700), ("B", 100, 300), ("a", 10_000, 6000), ("é", 0, 0)]
    assert totals == [
        (*row, pytest.approx(row[2], abs=MIX.block_words)) for row in targets
    ]
    assert plan.where("taken < 0 OR taken > 3 * size").isEmpty()
    assert plan.where("source = 'a'").select("shard").distinct().count() == 7
    assert rows(plan_mix(documents.repartition(3), MIX)) == rows(plan)
    assert rows(plan_mix(documents, replace(MIX, seed=1))) != rows(plan)


def test_mixed_documents_match_planned_word_counts(documents):
    texts = dict(rows(documents, "doc_id", "text"))
    mixed = mix_documents(documents, MIX)

    word_counts = Counter()
    for row in mixed.collect():
        assert row.text in texts[row.doc_id] and (row.n_chars, row.row) == (
            len(row.text),
            "mine",
        )
        word_counts[row.doc_id] += len(brute_force.words(row.text))

    assert word_counts == Counter(
        dict(rows(plan_mix(documents, MIX), "doc_id", "taken"))
    )
    assert mixed.dtypes == documents.dtypes


def test_plan_includes_edge_case_and_duplicate_rows(spark):
    records = [(None, text, None, "wanted") for text in EDGE_CASE_TEXTS * 2] + [
        (1, "a b", None, "other")
    ]
    config = MixConfig(named_weights({"wanted": 1}), budget_share=5)
    expected = [
        (size, 3 * size)
        for size in map(len, map(brute_force.words, EDGE_CASE_TEXTS * 2))
    ]
    plan = plan_mix(make_corpus(spark, records), config)
    assert rows(plan, "size", "taken") == sorted([*expected, (2, 0)])


def test_plan_rejects_too_many_sources_and_accepts_empty_input(spark, documents):
    with pytest.raises(ValueError, match="sources"):
        plan_mix(documents, replace(MIX, max_sources=3))
    assert plan_mix(make_corpus(spark, []), MIX).collect() == []
