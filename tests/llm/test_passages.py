"""Tests for exact deduplication of repeated passages at any position and frequency."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from legwork.llm import bwt, passages
from legwork.llm.arrays import lengths_to_offsets
from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_corpus,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)

byte_strings = st.lists(st.sampled_from(b"ab\0\xff"), min_size=1, max_size=14).map(
    bytes
)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(byte_strings, min_size=1, max_size=4), min_size=1, max_size=4),
    st.sampled_from(
        [((1,), range(17)), ((1,), range(4)), ((1, 2, 4), [0, 1, 2, 4, 8, 10, 11])]
    ),
)
def test_bwt_merge_sorts_suffixes_and_computes_lcp(shards, merge_case):
    (strides, lengths), depth = merge_case, merge_case[1][-1]
    shards = [*shards, [b"a" + string for string in shards[0]]]
    texts = [
        bwt.to_symbols(
            np.frombuffer(b"".join(shard), np.uint8),
            lengths_to_offsets(list(map(len, shard))),
        )
        for shard in shards
    ]
    merged, lcp = bwt.merge(list(map(bwt.transform, texts)), depth, strides)

    text = np.concatenate(texts).tolist()
    prefixes = [
        text[start : text.index(bwt.END, start)][:depth] for start in merged.suffixes
    ]
    assert sorted(merged.suffixes) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    assert merged.symbols.tolist() == [text[start - 1] for start in merged.suffixes]
    exact_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert lcp[1:].tolist() == [
        max(n for n in lengths if n <= prefix_length) for prefix_length in exact_lcp
    ]


def make_edge_case_texts(window: int) -> dict:
    rng = random.Random(window)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 300)
    at_threshold = generate_text(rng, 90)[:window]
    below_threshold = generate_text(rng, 90)[: window - 1]
    texts = [
        *EDGE_CASE_TEXTS,
        *[original] * 3,
        *(mutate_text(rng, original, 4) for _ in range(5)),
        *(
            f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"
            for _ in range(40)
        ),
        *(
            f"{delimiter}{snippet}{delimiter}"
            for delimiter in "12"
            for snippet in (at_threshold, below_threshold)
        ),
        *(
            generate_text(rng, 30)[:period] * (2 + window // period)
            for period in range(1, 70, 3)
        ),
        "".join(rng.choices("ab", k=3000)),
        f"{generate_text(rng, 30_000)} {passage}",
    ]
    rng.shuffle(texts)
    return dict(zip([-(2**63), 2**63 - 1, *range(-50, 1000, 7)], texts))


@pytest.mark.parametrize("window, anchor_bytes", [(100, 2**15), (100, 400), (12, 400)])
def test_removal_matches_brute_force(spark, monkeypatch, window, anchor_bytes):
    monkeypatch.setattr(passages, "MAX_ANCHOR_BYTES", anchor_bytes)
    texts = make_edge_case_texts(window)

    result = passages.remove_repeated_bytes(
        make_corpus(spark, texts.items()), window
    ).collect()

    actual = {row.doc_id: (list(map(tuple, row.spans)), row.kept) for row in result}
    assert actual == brute_force.removed_spans(texts, window)
    assert all(row.n_bytes == len((texts[row.doc_id] or "").encode()) for row in result)


def test_deduplication_preserves_columns_and_utf8_boundaries(spark):
    passage = generate_text(random.Random(0), 40)
    midpoint = len(passage) // 2
    records = [
        (1, passage[midpoint - 60 : midpoint]),
        (2, passage[midpoint : midpoint + 60]),
        (3, f"{passage}é"),
        (3, "an older version"),
        (4, f"{passage}è and more"),
        (5, f" {passage}\n"),
        (6, None),
        (None, passage),
    ]
    documents = with_conflicting_columns(make_corpus(spark, records))

    deduplicated = passages.deduplicate_passages(documents)

    assert deduplicated.dtypes == documents.dtypes
    result = sorted(deduplicated.collect())
    assert [row[:2] for row in result] == [*records[:3], (4, " and more"), (6, None)]
    assert all(
        row[4:] == (len(row.text or ""), *["mine"] * len(CONFLICTING_COLUMNS))
        for row in result
    )


def test_empty_input_returns_no_rows(spark):
    assert passages.remove_repeated_bytes(make_corpus(spark, [])).collect() == []
