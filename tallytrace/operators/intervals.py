"""Operators for overlapping and adjacent time intervals at one-second resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    explode,
    first,
    floor,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    transform,
    when,
)

from tallytrace.functions.parsing import epoch_seconds, seconds_between
from tallytrace.operators.partitioning import FREQUENT_ROWS, estimate_sort_partitions
from tallytrace.storage import materialize_as_parquet

# Any group beyond this limit holds less than 0.1% of all intervals.
_MAX_LARGE_GROUPS = 1000

# One bucket per minute of the day. This also caps how many times a long interval is replicated.
_MAX_TIME_BUCKETS = 1440


def peak_concurrency(
    intervals: DataFrame, keys: Sequence[str], member: str, start: str, end: str
) -> DataFrame:
    """Return each group's distinct ``members`` count, ``peak`` concurrency and earliest peak time (``peak_at``).

    A member is active during any of its intervals, from start (inclusive) to end (exclusive).

    The intervals are materialized, counted per group, and shuffled once. To avoid skew, a large group's minutes
    are assigned round-robin to time buckets. Each bucket receives every interval that overlaps it, so its counts
    are exact for its own minutes and never too high for others. The maximum across buckets is the group's peak.
    """
    # Start and end events are sorted twice, so halve the data per partition.
    num_partitions = 2 * (
        estimate_sort_partitions(intervals)
        or intervals.sparkSession.sparkContext.defaultParallelism
    )
    materialized = materialize_as_parquet(intervals.select(*keys, member, start, end))
    group_hash = F.hash(*keys).cast("bigint")
    is_large = group_hash.isin(_find_large_groups(materialized, group_hash))
    buckets = when(
        is_large,
        _overlapping_time_buckets(start, end, min(num_partitions, _MAX_TIME_BUCKETS)),
    ).otherwise(lit([0]))
    # A group's buckets map to consecutive partitions, so the partition ID identifies the bucket.
    bucket_keys = [*keys, "_task"]
    events = (
        materialized.withColumn("_lane", explode(buckets))
        .select(
            *keys,
            member,
            start,
            end,
            pmod(group_hash + col("_lane"), num_partitions).cast("int").alias("_task"),
        )
        .repartitionById(num_partitions, "_task")
        .select(
            *bucket_keys,
            member,
            stack(lit(2), start, lit(1), end, lit(-1)).alias("moment", "step"),
        )
    )
    member_window = _cumulative_window(*bucket_keys, member)
    open_intervals = F.sum("step").over(member_window)
    transitions = events.withColumns(
        {
            "is_switch": (open_intervals > 0) != (open_intervals > col("step")),
            "is_debut": col("moment").eqNullSafe(first("moment").over(member_window)),
        }
    ).filter("is_switch")
    peak_sort_key = struct((-col("busy")).alias("minus_busy"), "moment")
    first_seen_and_peaks = (
        transitions.withColumn(
            "busy", F.sum("step").over(_cumulative_window(*bucket_keys))
        )
        .filter(col("step") > 0)
        .withColumn(
            "top",
            when(
                peak_sort_key
                == F.min(peak_sort_key).over(Window.partitionBy(*bucket_keys)),
                peak_sort_key,
            ),
        )
        .filter(col("is_debut") | col("top").isNotNull())
    )
    # Repartition first: partially aggregating these few rows before the shuffle would cost each task a third sort.
    return (
        first_seen_and_peaks.repartition(*keys, member)
        .groupBy(*keys, member)
        .agg(bool_or("is_debut").alias("is_debut"), F.min("top").alias("top"))
        .groupBy(*keys)
        .agg(count_if("is_debut").alias("members"), F.min("top").alias("top"))
        .select(
            *keys,
            "members",
            (-col("top.minus_busy")).alias("peak"),
            col("top.moment").alias("peak_at"),
        )
    )


def merge_close_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    count_col: str,
    max_pause_sec: int,
) -> DataFrame:
    """Merge each group's intervals that are at most ``max_pause_sec`` apart, summing ``count_col``.

    Merging incrementally gives the same result as merging everything at once. Intervals that start in the
    same gap-sized time bucket always merge, so they are pre-aggregated before the window.
    """
    aggregates = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        F.sum(count_col).alias(count_col),
    ]
    bucket = floor(epoch_seconds(start) / (max_pause_sec + 1))
    window = Window.partitionBy(*keys).orderBy(start)
    gap_sec = seconds_between(
        F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1)), start
    )
    return (
        intervals.groupBy(*keys, bucket.alias("_slot"))
        .agg(*aggregates)
        .withColumn("_after_break", gap_sec > max_pause_sec)
        .withColumn(
            "_run",
            count_if("_after_break").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "_run")
        .agg(*aggregates)
        .drop("_run")
    )


def _find_large_groups(df: DataFrame, group_hash: Column) -> list[int]:
    sizes = df.groupBy(group_hash).count().filter(col("count") > FREQUENT_ROWS)
    return [
        row[0]
        for row in sizes.orderBy(desc("count")).limit(_MAX_LARGE_GROUPS).collect()
    ]


def _overlapping_time_buckets(start: str, end: str, num_buckets: int) -> Column:
    """Return the distinct buckets an interval overlaps, or all buckets if ``start`` is not before ``end``."""
    first_minute, last_minute = (
        floor(epoch_seconds(time) / 60) for time in (start, end)
    )
    minutes = sequence(first_minute, least(last_minute, first_minute + num_buckets - 1))
    buckets = transform(minutes, lambda minute: pmod(minute, num_buckets))
    return when(col(start) < col(end), buckets).otherwise(
        sequence(lit(0), lit(num_buckets - 1))
    )


def _cumulative_window(*keys: str) -> WindowSpec:
    """Return a window over all events up to the current row. At equal timestamps, ends sort before starts."""
    window = Window.partitionBy(*keys).orderBy("moment", "step")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
