"""Tests that window operations match a pure-Python reference regardless of how groups are split into blocks."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from tallytrace.operators import ordering
from tallytrace.operators.ordering import (
    BLOCK_ROWS_SETTING,
    Ordering,
    next_value,
    forward_fill,
    position,
    previous_non_null,
    running_aggregate,
)
from tallytrace.operators.pairing import pair_adjacent, find_unpaired_events
from tests.comparing import assert_rows_equal
from tests.made_up import timestamp_at

ORDERINGS = {
    "whole": lambda df: Ordering(["key"], ["time", "number"]),
    "numbered": lambda df: Ordering.numbered(df, ["key"], "number"),
    "sampled": lambda df: Ordering.sampled(df, ["key"], ["time", "number"]),
    "sampled from other rows": lambda df: Ordering.sampled(
        df.filter("value > 5"), ["key"], ["time", "number"]
    ),
    "divided further": lambda df: Ordering.sampled(df, [], ["time", "number"]).within(
        "key"
    ),
}


def max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", ORDERINGS)
def test_window_operations_match_reference(spark, tiny_blocks, name):
    rng = Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", None, f"cold {number % 40}"]),
            number // 50,
            number,
            value,
        )
        for number in range(-20, 900)
        for value in [
            (
                rng.randrange(10)
                if rng.random() < (0.9 if number < 300 else 0.03)
                else None
            )
        ]
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (row[0] or "", row[2])), key=lambda row: row[0]
    ):
        group = list(group)
        values = [row[3] for row in group] + [None]
        for index, row in enumerate(group):
            exclusive_prefix, inclusive_prefix = (
                [None, *(v for v in values[:end] if v is not None)]
                for end in (index, index + 1)
            )
            total = sum(inclusive_prefix[1:]) if inclusive_prefix[1:] else None
            expected.append(
                (
                    *row,
                    inclusive_prefix[-1],
                    exclusive_prefix[-1],
                    values[index + 1],
                    total,
                    index + 1,
                )
            )

    df = spark.createDataFrame(
        rows, "key string, time int, number int, value int"
    ).repartition(5)
    result_df = ORDERINGS[name](df).with_columns(
        df,
        latest=forward_fill("value"),
        preceding=previous_non_null("value"),
        following=next_value("value"),
        total=running_aggregate(F.sum, "value"),
        position=position(),
    )
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("name", ORDERINGS)
def test_next_value_crosses_block_boundaries(spark, tiny_blocks, name):
    df = spark.range(600).selectExpr(
        "nullif(id % 3, 0) key", "id div 50 time", "id number", "id % 9 value"
    )
    result_df = (
        ORDERINGS[name](df)
        .with_next(df, "next", col("number"))
        .select("number", "next")
    )
    assert_rows_equal(
        result_df,
        [(number, number + 3 if number < 597 else None) for number in range(600)],
    )


@pytest.mark.parametrize("time_type", ["timestamp_ntz", "timestamp"])
def test_block_boundaries_preserve_microsecond_precision(spark, tiny_blocks, time_type):
    time_col = expr(
        f"timestampadd(microsecond, 100 * id + 1, {time_type} '2024-10-27')"
    )
    df = spark.range(300).withColumn("time", time_col)
    result_df = Ordering.sampled(df, [], ["time"]).with_next(df, "next", col("id"))
    assert_rows_equal(result_df.drop("time"), zip(range(300), [*range(1, 300), None]))


def test_all_groups_are_split_when_large_group_count_exceeds_limit(
    spark, tiny_blocks, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_CUTS", 3)
    df = spark.range(200).selectExpr("id % 10 AS key", "id div 10 AS number")
    split_ordering = Ordering.numbered(df, ["key"], "number")
    assert df.select("key", split_ordering.block).distinct().count() == 30
    assert (
        split_ordering.with_columns(df, place=position())
        .filter("place = number + 1")
        .count()
        == 200
    )


def test_small_groups_are_not_split(spark):
    df = spark.range(20_000).selectExpr("id % 3 AS key", "id AS number")
    assert Ordering.numbered(df, ["key"], "number").block is None
    assert Ordering.sampled(df, ["key"], ["number"]).block is None


@pytest.mark.parametrize("name", ["numbered", "sampled"])
def test_skewed_group_with_constant_time_is_spread_across_partitions(
    spark, configure, name
):
    configure(BLOCK_ROWS_SETTING, 200)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = (
        spark.range(40_000)
        .selectExpr("string(id div 40000) AS key", "0 AS time", "id AS number")
        .repartition("key")
    )
    numbered_df = ORDERINGS[name](df).with_columns(df, place=position())
    assert max_partition_fraction(numbered_df.filter("place = number + 1")) < 0.25
    assert numbered_df.filter("place != number + 1").isEmpty()


def test_block_size_grows_when_boundary_limit_is_reached(
    spark, tiny_blocks, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_CUTS", 10)
    df = spark.range(5_000)
    split_ordering = Ordering.sampled(df, [], ["id"])
    assert df.select(split_ordering.block).distinct().count() == 11
    assert (
        split_ordering.with_columns(df, place=position())
        .filter("place = id + 1")
        .count()
        == 5_000
    )


def test_pairs_only_adjacent_start_and_end_events(spark):
    roles = "SSEESBES"
    events_df = spark.createDataFrame(
        [
            (index, timestamp_at(index * index), role in "SB", role in "EB")
            for index, role in enumerate(roles)
        ],
        "place int, time timestamp_ntz, is_start boolean, is_end boolean",
    )
    event_ordering = Ordering([], ["place"])
    assert_rows_equal(
        pair_adjacent(events_df, event_ordering, "time", "end", "gap").select(
            "place", "gap"
        ),
        [(1, 3), (4, 9), (5, 11)],
    )
    assert_rows_equal(
        find_unpaired_events(events_df, event_ordering).select("place"),
        [(0,), (3,), (7,)],
    )
