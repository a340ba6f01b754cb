"""Tests for quality metrics and the policies and ablations computed from the failure bitmask."""

import random
import re

import pytest

from legwork.llm import quality
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, make_dataframe


def test_metrics_match_brute_force_without_python_udfs_or_shuffle(spark, capsys):
    rng = random.Random(0)
    noisy = [
        "".join(rng.choices("aab  \n#é|\r", k=rng.randrange(300))) for _ in range(60)
    ]
    repetitive = [" ".join(rng.choices("ab", k=length)) for length in range(6, 70)]
    texts = [
        *EDGE_CASE_TEXTS,
        *noisy,
        *repetitive,
        (generate_text(rng, 30_000) + "\n") * 2 + generate_text(rng, 500),
    ]
    records = [*enumerate(texts), (0, None), (None, "no id")]

    metrics = quality.compute_quality_metrics(
        with_conflicting_columns(make_corpus(spark, records))
    )

    for row, (doc_id, text) in zip(metrics.collect(), records, strict=True):
        assert (
            row.asDict().items()
            >= {"doc_id": doc_id, **brute_force.compute_text_metrics(text)}.items()
        )
    metrics.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_each_rule_sets_its_own_bit(spark):
    rng = random.Random(1)
    lines = [generate_text(rng, 6) for _ in range(10)]
    clean = "\n".join(lines)
    failing_texts = {
        "too_short": generate_text(rng, 19),
        "repeated_phrases": " ".join(lines * 2),
        "many_symbols": clean.replace(" ", "# "),
        "repeated_lines": "\n".join(f"{line}\nread the whole story" for line in lines),
        "odd_word_length": " ".join(rng.choices("abcdefgh", k=40)),
        "few_letters": " ".join(str(rng.randrange(10**4)) for _ in range(40)),
        "shouting": clean.upper(),
        "mostly_bullets": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}..." for line in lines),
    }
    texts = [*failing_texts.values(), clean, generate_text(rng, 20), None]

    metrics = quality.compute_quality_metrics(make_corpus(spark, enumerate(texts)))

    masks = [quality.rule_mask([rule]) for rule in quality.RULES]
    assert rows(metrics, "doc_id", "failures") == list(enumerate([*masks, 0, 0, 1]))


def test_ablations_match_applying_modified_policy(spark):
    rng = random.Random(2)
    failure_masks = [
        rng.getrandbits(9) & rng.getrandbits(9) & rng.getrandbits(9) for _ in range(300)
    ]
    metrics = make_dataframe(
        spark, [(mask, 10) for mask in failure_masks], "failures long, n_words long"
    )
    policy = quality.QualityPolicy("trial", ("too_short", "shouting", "many_symbols"))

    def count_passing(rules) -> int:
        return sum(not mask & quality.rule_mask(rules) for mask in failure_masks)

    assert quality.apply_policy(metrics, policy).where("kept").count() == count_passing(
        policy.rules
    )
    ablations = quality.compute_ablations(metrics, [policy]).collect()
    assert {row.rule for row in ablations} == set(quality.RULES)
    for row in ablations:
        n_changed = abs(
            count_passing(set(policy.rules) ^ {row.rule}) - count_passing(policy.rules)
        )
        assert (row.n_changed, row.changed_words) == (n_changed, 10 * n_changed)
        assert (row.enforced, row.n_failing) == (
            row.rule in policy.rules,
            300 - count_passing([row.rule]),
        )
    with pytest.raises(ValueError, match="typo"):
        quality.rule_mask(["typo"])


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.compute_ablations(
            quality.compute_quality_metrics(make_corpus(spark, []))
        ).collect()
        == []
    )
