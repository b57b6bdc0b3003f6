"""Tests for the generic operators on edge cases that are rare in the election tables."""

import math
import statistics
from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallytrace.operators import as_of
from tallytrace.operators.clustering import k_means
from tallytrace.operators.components import component_labels
from tallytrace.operators.intervals import merge_close_intervals, peak_concurrency
from tallytrace.operators.prefixes import find_prefix_duplicates
from tallytrace.operators.quantiles import exact_median, exact_percentiles
from tallytrace.operators.relational import join_null_safe, rollup_by_depth, union_all
from tallytrace.operators.significance import (
    filter_significant,
    binomial_tail_surprisal,
)
from tests.comparing import assert_rows_equal
from tests.made_up import timestamp_at


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1200)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (-1, -1)]
    labels_df = component_labels(
        spark.createDataFrame(
            [*chain, *star, *cycle, (5000, 5000)], "left int, right int"
        )
    )
    component_stats_df = (
        labels_df.groupBy("label")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("label")
    )
    assert_rows_equal(
        component_stats_df, [(0, 300, 301), (1000, 1199, 200), (-3, -1, 3)]
    )


@pytest.mark.parametrize("max_periods", [2, as_of.MAX_PERIODS])
def test_counts_events_by_value_as_of_event_time(
    spark, tiny_blocks, monkeypatch, max_periods
):
    monkeypatch.setattr(as_of, "MAX_PERIODS", max_periods)
    rng = Random(4)
    keys = ["hot", "hot", "hot", "cold", None]

    def random_timestamp():
        return timestamp_at(rng.randrange(60)) + timedelta(
            microseconds=rng.randrange(2)
        )

    changes = [
        (rng.choice(keys), random_timestamp(), rng.randrange(5)) for _ in range(80)
    ]
    events = [
        (rng.choice([*keys, "never changed"]), rng.choice("ab"), random_timestamp())
        for _ in range(600)
    ]
    expected = Counter(
        (
            key,
            label,
            max(
                (row[1:] for row in changes if row[0] == key and row[1] <= time),
                default=(None, None),
            )[1],
        )
        for key, label, time in events
    )
    counts_df = as_of.count_as_of(
        spark.createDataFrame(events, "key string, label string, time timestamp_ntz"),
        spark.createDataFrame(changes, "key string, time timestamp_ntz, value int"),
        keys=["key"],
        time="time",
        value="value",
    )
    assert_rows_equal(counts_df, [(*group, count) for group, count in expected.items()])


def test_weighted_medians_match_standard_library(spark):
    rng = Random(5)
    groups = {
        key: [(rng.randrange(9), rng.randrange(1, 4)) for _ in range(key or 30)]
        for key in [None, 1, 2, 7]
    }
    df = spark.createDataFrame(
        [(key, *pair) for key in groups for pair in groups[key]],
        "key int, value int, n int",
    )
    expanded = {
        key: [value for value, weight in pairs for _ in range(weight)]
        for key, pairs in groups.items()
    }
    expected = [
        (key, len(values), float(statistics.median(values)))
        for key, values in expanded.items()
    ]
    assert_rows_equal(exact_median(df, ["key"], "value", weight="n"), expected)


def test_percentiles_are_not_interpolated(spark):
    df = spark.range(1, 11).selectExpr("0 AS key", "id * 10 AS value")
    assert_rows_equal(
        exact_percentiles(df, ["key"], "value", {"a": 50, "b": 90, "c": 91}),
        [(0, 10, 50, 90, 100)],
    )


def test_binomial_tail_surprisal_is_tight_lower_bound_on_exact_value(spark):
    cases = [
        (successes, 40, rate) for successes in range(41) for rate in (0.01, 0.25, 1.0)
    ]
    tests_df = spark.createDataFrame(cases, "hits int, trials int, rate double")
    for successes, trials, rate, surprisal in tests_df.select(
        "*", binomial_tail_surprisal(*map(col, tests_df.columns))
    ).collect():
        p_value = sum(
            math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
            for n in range(successes, trials + 1)
        )
        assert -1e-9 <= -math.log(p_value) - surprisal <= math.log(2 * trials) / 2


@pytest.mark.parametrize(
    "p_values, found",
    [
        ([0.02, 0.024, 0.04, 0.9], 2),
        ([0.03, 0.03, 0.03, 0.9], 3),
        ([0.02, 0.03, 0.9, 0.9], 0),
        ([], 0),
    ],
)
def test_filter_significant_applies_benjamini_hochberg_step_up(spark, p_values, found):
    tests_df = spark.createDataFrame(
        [(p, -math.log(p)) for p in p_values], "p double, surprise double"
    )
    assert_rows_equal(
        filter_significant(tests_df, "surprise", false_share=0.05).select("p"),
        zip(p_values[:found]),
    )


def test_peak_concurrency_counts_distinct_members_over_half_open_intervals(spark):
    intervals = [
        ("a", 0, 10),
        ("a", 0, 10),
        ("a", 5, 20),
        ("b", 20, 30),
        ("b", 30, 40),
        ("c", 30, 31),
        ("a", 39, 50),
    ]
    intervals_df = spark.createDataFrame(
        [
            (1, member, timestamp_at(start), timestamp_at(end))
            for member, start, end in intervals
        ],
        "place int, member string, start timestamp_ntz, end timestamp_ntz",
    )
    assert_rows_equal(
        peak_concurrency(intervals_df, ["place"], "member", "start", "end"),
        [(1, 3, 2, timestamp_at(30))],
    )


def test_merges_intervals_within_max_gap(spark):
    intervals = [(0, 1000), (400, 400), (1300, 1300), (1601, 1700), (1601, 1601)]
    intervals_df = spark.createDataFrame(
        [(1, timestamp_at(start), timestamp_at(end), 1) for start, end in intervals],
        "key int, start timestamp_ntz, end timestamp_ntz, n int",
    )
    merged_df = merge_close_intervals(
        intervals_df, ["key"], "start", "end", "n", max_pause_sec=300
    )
    assert_rows_equal(
        merged_df,
        [
            (1, timestamp_at(0), timestamp_at(1300), 3),
            (1, timestamp_at(1601), timestamp_at(1700), 2),
        ],
    )


def test_prefix_matching_respects_item_order_and_repetition(spark):
    sequences = {
        1: "abc",
        2: "acb",
        3: "ab",
        4: "abc",
        5: "abd",
        6: "a",
        7: "abb",
        8: "acc",
        9: "b",
        10: "acbb",
    }
    items = [
        (key, 10 * index, item)
        for key, sequence in sequences.items()
        for index, item in enumerate(sequence)
    ]
    duplicates_df = find_prefix_duplicates(
        spark.createDataFrame(items, "key int, no int, item string"),
        "key",
        "no",
        ["item"],
    )
    assert_rows_equal(
        duplicates_df, [(2, 3, 10, 4), (3, 2, 1, 3), (4, 3, 1, 3), (6, 1, 10, 4)]
    )


def test_k_means_finds_a_small_distant_cluster(spark):
    rng = Random(2)
    blobs = {0: (9, 3), 1: (2, 400), 2: (1, 400), 3: (0, 400)}
    rows = [
        (blob, rng.gauss(x, 0.05), rng.gauss(0, 0.05))
        for blob, (x, n) in blobs.items()
        for _ in range(n)
    ]
    clustered_df = k_means(
        spark.createDataFrame(rows, "blob int, x double, y double"), ["x", "y"], k=4
    )
    assert_rows_equal(
        clustered_df.groupBy("blob", "cluster").count(),
        [(blob, blob, n) for blob, (_, n) in blobs.items()],
    )


@pytest.mark.parametrize(
    "values, clusters",
    [
        ([], []),
        ([0.5, 0.5], [0, 0]),
        ([0.1, 0.1, 0.1], [0, 0, 0]),
        ([0.1, 0.9, 0.1], [1, 0, 1]),
        ([0.0, 0.1, 8.0, 8.1], [3, 2, 1, 0]),
    ],
)
def test_k_means_with_no_more_distinct_points_than_clusters(spark, values, clusters):
    assert_rows_equal(
        k_means(spark.createDataFrame(zip(values), "x double"), ["x"], k=4),
        zip(values, clusters),
    )


def test_k_means_raises_if_not_converged(spark):
    with pytest.raises(RuntimeError, match="settled"):
        k_means(
            spark.range(500, numPartitions=1).selectExpr("sqrt(id) AS x"),
            ["x"],
            k=4,
            starts=1,
            max_steps=1,
        )


def test_unions_joins_and_rollups_are_null_safe(spark):
    left_df = spark.createDataFrame([(None, 1), ("a", None)], "key string, x int")
    right_df = spark.createDataFrame([(2, None)], "y int, key string")
    assert_rows_equal(
        union_all([left_df, right_df]),
        [(None, 1, None), ("a", None, None), (None, None, 2)],
    )
    assert_rows_equal(
        join_null_safe(left_df, right_df, ["key"], "left"),
        [(None, 1, 2), ("a", None, None)],
    )
    expected_rollup = [
        (1, None, None, 1),
        (1, "a", None, 1),
        (2, None, 1, 1),
        (2, "a", None, 1),
    ]
    assert_rows_equal(
        rollup_by_depth(left_df, ["key", "x"], F.count("*")), expected_rollup
    )
