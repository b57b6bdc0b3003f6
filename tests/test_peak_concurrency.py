"""Tests that peak concurrency is exact regardless of partitioning and shuffles the intervals only once."""

from random import Random

import pytest

from tallytrace.operators.intervals import peak_concurrency
from tallytrace.storage import materialize_as_parquet
from tests.comparing import assert_rows_equal
from tests.costs import sum_stage_metric
from tests.made_up import timestamp_at


@pytest.fixture(params=[0, 18, 10**6])
def large_groups(request, monkeypatch):
    """Vary the skew threshold so that all, some or no groups are treated as large."""
    monkeypatch.setattr("tallytrace.operators.intervals.FREQUENT_ROWS", request.param)


def run_peak_concurrency(spark, intervals: list[tuple]):
    rows = [
        (
            key,
            member,
            *(None if offset is None else timestamp_at(offset) for offset in offsets),
        )
        for key, member, *offsets in intervals
    ]
    intervals_df = spark.createDataFrame(
        rows, "place int, member string, start timestamp_ntz, end timestamp_ntz"
    )
    return peak_concurrency(
        materialize_as_parquet(intervals_df), ["place"], "member", "start", "end"
    )


def compute_expected_peak(key: int | None, intervals: list[tuple]) -> tuple:
    group = [interval[1:] for interval in intervals if interval[0] == key]
    concurrency = {
        time: len({member for member, start, end in group if start <= time < end})
        for _, time, _ in group
    }
    peak_at = max(sorted(concurrency), key=concurrency.get)
    return (
        key,
        len({member for member, _, _ in group}),
        concurrency[peak_at],
        timestamp_at(peak_at),
    )


def test_handles_mixed_durations_duplicates_and_null_keys(spark, large_groups):
    rng, keys, intervals = Random(0), [None, *range(99)], []
    for key in keys * 12:
        start = 15 * rng.randrange(200)
        duration = rng.choice([1, 15, 60, 61, 300, 900, 10**8])
        intervals += [
            (key, rng.choice([None, *"abcdef"]), start, start + duration)
        ] * rng.choice([1, 2])
    assert_rows_equal(
        run_peak_concurrency(spark, intervals),
        [compute_expected_peak(key, intervals) for key in keys],
    )


def test_handles_empty_or_reversed_intervals_and_null_bounds(spark, large_groups):
    intervals = [
        (1, "a", 5, 5),
        (2, "a", 0, 10),
        (2, "b", 50_000, -50_000),
        (2, "b", 0, 10),
        (3, "a", None, 50_000),
        (3, "b", 20, 30),
        (3, "c", 25, None),
    ]
    assert_rows_equal(
        run_peak_concurrency(spark, intervals),
        [(2, 1, 1, timestamp_at(0)), (3, 2, 2, timestamp_at(20))],
    )


def test_intervals_are_shuffled_once(spark):
    peaks_df = run_peak_concurrency(
        spark, [(1, "abc"[i % 3], 10 * i, 10 * i + 15) for i in range(3000)]
    )
    assert (
        sum_stage_metric(
            spark,
            "shuffleWriteRecords",
            lambda: assert_rows_equal(peaks_df, [(1, 3, 2, timestamp_at(10))]),
        )
        < 1.5 * 3000
    )
