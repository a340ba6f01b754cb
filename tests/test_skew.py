"""Tests that a hot key with a third of the rows is spread across partitions with exact results."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from legwork.jobs.revised_flights import RevisedFlights
from legwork.operators import ordered
from legwork.operators.cleaning import clean_flights, clean_tickets
from legwork.operators.curation import screen_legs, screen_tickets
from legwork.operators.revisions import apply_revisions, compute_revision_impact
from legwork.operators.skew import (
    skew_join,
    flag_matching_keys,
    repeat_rows,
    skew_anti_join,
)
from legwork.sources.tables import read_raw
from tests.support import (
    append_raw_file,
    leg,
    raw,
    revision,
    rows,
    make_dataframe,
    ticket,
    parse_utc,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_max_task_share(df, key: str) -> float:
    """Return the largest fraction of the key's rows held by a single partition."""
    key_partitions = rows(df.select("key", F.spark_partition_id()))
    row_counts = Counter(
        partition_id for row_key, partition_id in key_partitions if row_key == key
    )
    return max(row_counts.values()) / row_counts.total()


@pytest.fixture
def readings():
    rng = random.Random(1)
    keys = ["hot"] * 400 + [f"k{rng.randrange(90)}" for _ in range(800)]
    return [
        (key, rng.randrange(-200, 200) / 4, rng.randrange(1, 9) / 2) for key in keys
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_duplicate_rows_across_partitions(spark, how):
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 7 > 0, F.col("id").cast("string")
    )
    df = spark.range(0, 1200, numPartitions=16).select(key.alias("key"))
    duplicate_keys = df.groupBy("key").count().where("count > 1")

    joined = skew_join(df, duplicate_keys, ["key"], "count", how)

    counts = Counter(key for (key,) in rows(df))
    expected = [(key, counts[key] if counts[key] > 1 else None) for (key,) in rows(df)]
    assert rows(joined) == [row for row in expected if how == "left" or row[1]]
    assert get_max_task_share(joined, "hot") < 0.5


def test_skew_join_broadcasts_small_aggregates_to_avoid_shuffle(spark, monkeypatch):
    monkeypatch.setattr("legwork.operators.skew.MAX_BROADCAST_BYTES", 1000)
    df = spark.range(0, 160, numPartitions=16).select(F.lit("hot").alias("key"))
    joined = skew_join(df, df.groupBy("key").count(), ["key"], "count")
    assert get_max_task_share(joined, "hot") == 1 / 16


def test_flag_matching_keys_keeps_hot_key_distributed(spark):
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 7 > 0, F.col("id").cast("string")
    )
    df = spark.range(0, 1200, numPartitions=16).select(key.alias("key"))
    lookup_keys = [("hot",), ("hot",), ("1",), (None,), ("absent",)]

    flagged = flag_matching_keys(
        df, make_dataframe(spark, lookup_keys, "key string"), "key", "listed"
    )

    assert rows(flagged) == [(*row, row in lookup_keys) for row in rows(df)]
    assert get_max_task_share(flagged, "hot") < 0.5


def test_revision_join_splits_hot_leg_id_across_partitions(spark, tmp_path, settings):
    settings("spark.sql.adaptive.skewJoin.enabled", False)
    for _ in range(8):
        hot_legs = [
            leg(f"A{n}", leg_id=leg_id) for n in range(100) for leg_id in (1, 30)
        ]
        append_raw_file(
            tmp_path, "flights", hot_legs + [leg(leg_id=n) for n in range(2, 30)]
        )
    flights = read_raw(spark, str(tmp_path), "flights")
    deletions = [revision(n, n, "delete", "2019-02-01") for n in range(1, 20)]
    revisions = raw(spark, "flight_revisions", deletions)
    revised_table = RevisedFlights(spark, str(tmp_path / "revised"))
    revised_table.create(flights)
    revised_table.merge(revisions)

    remaining = apply_revisions(flights, revisions).withColumn(
        "key", F.expr("string(leg_id)")
    )

    assert revised_table.read().count() == remaining.count() == 880
    assert compute_revision_impact(flights, revisions).count() == 101
    assert get_max_task_share(remaining, "30") < 1


def get_tasks_with_unique_legs(df) -> set[int]:
    leg_partitions = rows(df.select("leg_id", F.spark_partition_id()))
    return {partition_id for leg_id, partition_id in leg_partitions if leg_id > 0}


def test_unrevised_legs_are_not_shuffled(spark, tmp_path):
    append_raw_file(tmp_path, "flights", [leg(leg_id=n) for n in range(200)])
    revisions = raw(spark, "flight_revisions", [revision(1, 0, "delete", "2019-02-01")])

    remaining = apply_revisions(read_raw(spark, str(tmp_path), "flights"), revisions)

    assert rows(remaining, "leg_id") == [(n,) for n in range(1, 200)]
    assert len(get_tasks_with_unique_legs(remaining)) == 1


def test_legs_without_duplicates_are_not_shuffled(spark, tmp_path):
    duplicate = leg(leg_id=0, dep_delay="-0", received_at=parse_utc("2019-01-16"))
    append_raw_file(
        tmp_path, "flights", [duplicate, *(leg(leg_id=n) for n in range(200))]
    )

    screened = screen_legs(clean_flights(read_raw(spark, str(tmp_path), "flights")))

    valid_rows = [(n, None) for n in range(200)]
    assert Counter(rows(screened, "leg_id", "reason")) == Counter(
        [(0, "copy"), *valid_rows]
    )
    assert len(get_tasks_with_unique_legs(screened)) == 1


@pytest.mark.parametrize("words", [1, 2**20])
def test_results_are_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr("legwork.operators.skew.SIEVE_WORDS", words)
    df = make_dataframe(
        spark, [(None,), *((n // 2,) for n in range(200))], "key bigint"
    )
    excluded_keys = make_dataframe(
        spark, [(None,), *((n,) for n in range(0, 100, 4))], "key int"
    )
    unmatched_rows = [(n // 2,) for n in range(200) if n // 2 % 4]
    assert rows(skew_anti_join(df, excluded_keys, "key")) == unmatched_rows

    tickets = [ticket(itin_id=n) for n in (*range(60), *range(25))]
    screened = screen_tickets(clean_tickets(raw(spark, "tickets", tickets)))
    expected = [*((n, None) for n in range(60)), *((n, "copy") for n in range(25))]
    assert Counter(rows(screened, "itin_id", "reason")) == Counter(expected)


def test_repeat_rows_spreads_large_counts_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", True)
    counts = {"hot": 1001, "twenty": 20, "one": 1, "none": 0}
    repeated = repeat_rows(
        make_dataframe(spark, list(counts.items()), "key string, times int"), "times"
    )
    assert Counter(key for key, _ in rows(repeated)) == Counter(counts)
    assert get_max_task_share(repeated, "hot") < 0.5


def test_running_sum_accumulates_across_partitions(spark, readings, monkeypatch):
    records = [
        (key, position, weight) for position, (key, _, weight) in enumerate(readings)
    ]
    df = make_dataframe(spark, records, "key string, place int, weight double")
    # Rows should be shuffled once, into their range partition, with no extra shuffle to find it.
    monkeypatch.delattr(type(df), "repartitionByRange")

    result = ordered.running_sum(df, ["key"], ["place"], "weight")

    totals, expected = Counter(), []
    for key, position, weight in records:
        expected.append((key, position, weight, totals[key]))
        totals[key] += weight
    assert rows(result) == sorted((*row, totals[row[0]]) for row in expected)
    assert get_max_task_share(result, "hot") < 0.9


def test_interpolated_quantiles_match_numpy(spark, readings):
    null_rows = [("hot", None, 1.0), ("only nulls", None, 1.0)]
    df = make_dataframe(
        spark, readings + null_rows, "key string, x double, weight double"
    )
    probs = {"least": 0.0, "quartile": 0.25, "median": 0.5, "most": 1.0}

    quantiles = rows(
        ordered.compute_interpolated_quantiles(df, ["key"], "x", probs), "key", *probs
    )

    values = defaultdict(list)
    for key, value, _ in readings:
        values[key].append(value)
    expected = [
        (key, *np.quantile(values[key], list(probs.values()))) for key in sorted(values)
    ]
    assert quantiles == [*expected, ("only nulls", None, None, None, None)]


def test_weighted_quantiles_match_numpy(spark, readings):
    df = make_dataframe(spark, readings, "key string, x double, weight double")
    distribution = ordered.compute_value_distribution(df, ["key"], "x", "weight")
    for key, median in rows(
        distribution.groupBy("key").agg(ordered.weighted_quantile(0.5))
    ):
        values, weights = zip(
            *(reading[1:] for reading in readings if reading[0] == key)
        )
        assert median == np.quantile(
            values, 0.5, weights=weights, method="inverted_cdf"
        )


def test_results_survive_loss_of_shuffle_output_and_cached_blocks(spark, readings):
    df = make_dataframe(spark, readings, "key string, x double, weight double")
    medians = ordered.compute_interpolated_quantiles(df, ["key"], "x", {"median": 0.5})
    results = [medians, skew_join(df, medians, ["key"], "row_count")]
    expected = [sorted(result.collect()) for result in results]

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)

    assert [sorted(result.collect()) for result in results] == expected
