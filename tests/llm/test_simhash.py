"""Tests for SimHash fingerprints and Hamming distance search against brute-force references."""

import random

import pytest
import xxhash

from legwork.llm import simhash
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, make_dataframe

SPARK_HASH_SEED = 42


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    terms = set(brute_force.words((text or "").lower()))
    hashes = {
        term: xxhash.xxh64_intdigest(term.encode(), SPARK_HASH_SEED) for term in terms
    }
    weighted_hashes = [(bits, min(len(term), 15)) for term, bits in hashes.items()]
    bit_sums = [
        sum(w if bits >> bit & 1 else -w for bits, w in weighted_hashes)
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)
    )


def test_fingerprints_match_reference_simhash(spark):
    rng = random.Random(0)
    text = generate_text(rng, 500)
    texts = [
        text,
        mutate_text(rng, text, 3),
        generate_text(rng, 500),
        "ab cd",
        generate_text(rng, 50_000),
    ]
    records = [(None, "no id"), *enumerate(texts + EDGE_CASE_TEXTS)]
    documents = with_conflicting_columns(make_corpus(spark, [*records, records[1]]))

    actual = rows(simhash.compute_fingerprints(documents))

    assert actual == [(doc_id, reference_simhash(text)) for doc_id, text in records]
    original, near_duplicate, unrelated = (
        fingerprint for _, fingerprint in actual[1:4]
    )
    assert (
        hamming_distance(original, near_duplicate) <= 6
        and hamming_distance(original, unrelated) >= 16
    )


@pytest.mark.parametrize("radius, max_bucket", [(3, 256), (2, 8)])
def test_neighbor_search_matches_brute_force(spark, monkeypatch, radius, max_bucket):
    monkeypatch.setattr(simhash, "MAX_BUCKET", max_bucket)
    rng = random.Random(radius)
    centers = [rng.getrandbits(64) for _ in range(20)]
    values = [
        to_signed_int64(
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
        for center in centers * 5 + centers[:1] * 60
    ]
    fingerprints = make_dataframe(
        spark, [(value,) for value in [*values, None]], "fingerprint long"
    )

    actual = dict(simhash.find_near_fingerprints(fingerprints, radius).collect())

    expected = {
        a: sorted({b for b in values if 0 < hamming_distance(a, b) <= radius})
        for a in values
    }
    assert actual == {
        value: neighbors for value, neighbors in expected.items() if neighbors
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.find_near_fingerprints(
            simhash.compute_fingerprints(make_corpus(spark, []))
        ).collect()
        == []
    )
