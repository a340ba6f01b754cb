"""Evaluate document quality rules and record failures in a ledger of bitmasks.

A single scan computes all metrics, evaluates all rules, and stores one failure bitmask per
document. Policies and ablations are bitwise operations on this small ledger, so rules can be
enabled or disabled without rescanning the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm.corpus import WORD_PATTERN, let, sanitize_text, words

REPEAT_WINDOW = 8

# SQL failure predicate for each rule, expressed over the metrics. A rule's position determines its
# bit in stored ledgers, so always append new rules.
RULES = {
    "too_short": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 20 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "n_ellipsis_lines > 1 AND 100 * n_ellipsis_lines > 30 * n_lines",
}


def rule_mask(rules: Sequence[str]) -> int:
    """Return the bitmask for the given rules."""
    if unknown := set(rules) - set(RULES):
        raise ValueError(f"Unknown quality rules: {sorted(unknown)}")
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in rules)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of quality rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    def violations(self) -> Column:
        """Return the failure bitmask restricted to the rules this policy enforces."""
        return F.col("failures").bitwiseAND(rule_mask(self.rules))

    def keeps(self) -> Column:
        """Return a predicate matching ledger rows that pass this policy."""
        return self.violations() == 0


LENIENT = QualityPolicy("v1", ("too_short", "repeated_phrases"))
STANDARD = QualityPolicy("v2", tuple(RULES))


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, quality metrics, and bitmask of failed rules (`failures`).

    Null or empty text has all metrics equal to 0 and fails only `too_short`. Each row is evaluated
    independently and in full, without a shuffle, so duplicate rows and null IDs are preserved.
    Other columns are ignored, and empty input returns an empty ledger.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = (
        documents.select("doc_id", sanitize_text().alias("text"))
        .select(
            "doc_id",
            let(words(text), _word_metrics).alias("words"),
            let(lines, _line_metrics).alias("lines"),
            _count_matching_chars(text, r"[#*$%&|<>]").alias("n_symbols"),
            _count_matching_chars(text, r"\p{L}").alias("n_letters"),
            _count_matching_chars(text, r"\p{Lu}").alias("n_capitals"),
        )
        .select("doc_id", "words.*", "lines.*", "n_symbols", "n_letters", "n_capitals")
    )
    counts = metrics.withColumns(
        {name: F.col(name).cast("long") for name in metrics.columns[1:]}
    )
    failure_bits = (
        F.expr(predicate).cast("long") * rule_mask([rule])
        for rule, predicate in RULES.items()
    )
    return counts.withColumn("failures", sum(failure_bits))


def apply_policy(ledger: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add the `kept` flag and the `policy` version to the ledger."""
    return ledger.withColumns({"kept": policy.keeps(), "policy": F.lit(policy.version)})


def compute_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = (LENIENT, STANDARD)
) -> DataFrame:
    """Compute the effect of toggling each rule individually in each policy.

    `n_failing` counts documents that fail the rule. `n_changed` counts documents whose outcome
    would flip if the rule were disabled (when `enforced`) or enabled (otherwise), and
    `changed_words` is their total word count. `also_failed` is the bitwise OR of the failing
    documents' bitmasks. An empty ledger returns no rows.
    """
    failure_counts = ledger.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule).alias("rule"),
            F.lit(rule in policy.rules).alias("enforced"),
            F.lit(rule_mask(policy.rules)).cast("long").alias("mask"),
            F.lit(rule_mask([rule])).cast("long").alias("bit"),
        )
        for policy in policies
        for rule in RULES
    ]
    fails_rule = F.expr("failures & bit != 0").cast("long")
    is_changed = F.expr("(failures & mask = 0) != (failures & (mask ^ bit) = 0)").cast(
        "long"
    )
    return (
        failure_counts.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy", "rule", "enforced")
        .agg(
            F.sum(fails_rule * F.col("documents")).alias("n_failing"),
            F.sum(is_changed * F.col("documents")).alias("n_changed"),
            F.sum(is_changed * F.col("words")).alias("changed_words"),
            F.bit_or(fails_rule * F.col("failures")).alias("also_failed"),
        )
    )


def _count_matching_chars(text: Column, character_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{character_class}+", ""))


def _count_chars(texts: Column) -> Column:
    return F.length(F.concat_ws("", texts))


def _word_metrics(all_words: Column) -> Column:
    n_words = F.size(all_words)
    starts = F.sequence(F.lit(1), n_words - (REPEAT_WINDOW - 1))
    windows = F.transform(
        starts, lambda pos: F.xxhash64(F.slice(all_words, pos, REPEAT_WINDOW))
    )
    n_repeated = F.when(
        n_words > REPEAT_WINDOW, let(windows, _count_repeated_words)
    ).otherwise(0)
    return F.struct(
        n_words.alias("n_words"),
        _count_chars(all_words).alias("word_chars"),
        n_repeated.alias("n_repeat_words"),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by any window whose hash occurs more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_hash = F.get(sorted_windows, i - 1)["window"]
            next_hash = F.get(sorted_windows, i + 1)["window"]
            return (entry["window"] == prev_hash) | (entry["window"] == next_hash)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # The first start has no predecessor, and `least` ignores the resulting null.
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words)
    )


def _line_metrics(lines: Column) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def ends_with_ellipsis(line: Column) -> Column:
        return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")

    distinct_lines = F.array_distinct(lines)
    return F.struct(
        F.size(lines).alias("n_lines"),
        (F.size(lines) - F.size(distinct_lines)).alias("n_dup_lines"),
        (_count_chars(lines) - _count_chars(distinct_lines)).alias("dup_line_chars"),
        count_matching_lines(r"^\s*[-*•‣◦] ").alias("n_bullet_lines"),
        F.size(F.filter(lines, ends_with_ellipsis)).alias("n_ellipsis_lines"),
    )
