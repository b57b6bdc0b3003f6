"""Tune shuffles and broadcasts to the data size. These choices affect performance only, never results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when

from tallytrace.operators.relational import rollup_by_depth
from tallytrace.storage import get_input_size_bytes

SORT_TASK_BYTES_SETTING = "spark.tallytrace.sortTaskBytes"

# Logs expand to 10-20 times their on-disk size during a sort.
DEFAULT_SORT_TASK_BYTES = 24 << 20

MAX_BROADCAST_ROWS = 2_000_000

# Keys with more rows than this are skewed. Any key beyond the top _MAX_FREQUENT_VALUES holds under 0.1% of all rows.
FREQUENT_ROWS = 65_536
_MAX_FREQUENT_VALUES = 1000
_SAMPLES_PER_FREQUENT_VALUE = 128


def estimate_sort_partitions(rows: DataFrame) -> int | None:
    """Estimate the partition count for an in-memory sort from the input file size, or None if it is small or unknown.

    By default, Spark never exceeds the session's shuffle partition count, and it coalesces partitions
    based on their compressed size.
    """
    spark = rows.sparkSession
    min_partitions = get_input_size_bytes(rows) / int(
        spark.conf.get(SORT_TASK_BYTES_SETTING, str(DEFAULT_SORT_TASK_BYTES))
    )
    cores = spark.sparkContext.defaultParallelism
    return ceil(min_partitions / cores) * cores if min_partitions > 1 else None


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the limit. Expects a narrow, materialized DataFrame."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def aggregate_partitioned_by_first_key(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[GroupedData], DataFrame]
) -> DataFrame:
    """Group by two or more ``keys`` and apply ``aggregate``, partitioning large inputs by the first key only.

    This keeps adjacent rows together, which greatly improves shuffle compression. Skewed keys would overload
    a task, so they are salted with the second key in the same shuffle. If a key pair is itself skewed, the
    skewed keys are instead read separately and rely on partial aggregation to reduce rows before the shuffle.
    """
    num_partitions = estimate_sort_partitions(rows)
    if num_partitions is None:
        return aggregate(rows.groupBy(*keys))
    first, second = keys[:2]
    skewed_keys, has_skewed_pair = _find_skewed_keys(rows, first, second)
    if not skewed_keys:
        return aggregate(rows.repartition(num_partitions, first).groupBy(*keys))
    partition_key = col(first)
    is_listed = partition_key.isNotNull() & partition_key.isin(
        sorted(skewed_keys - {None})
    )
    is_skewed = is_listed | partition_key.isNull() if None in skewed_keys else is_listed
    if has_skewed_pair:
        non_skewed_rows = rows.filter(~is_skewed).repartition(num_partitions, first)
        return aggregate(non_skewed_rows.groupBy(*keys)).unionByName(
            aggregate(rows.filter(is_skewed).groupBy(*keys))
        )
    salt = when(is_skewed, F.hash(second))
    # Grouping by the salt leaves the groups unchanged, but tells Spark that each is already in a single partition.
    return aggregate(
        rows.repartition(num_partitions, partition_key, salt).groupBy(
            *keys, salt.alias("_spread")
        )
    ).drop("_spread")


def _find_skewed_keys(rows: DataFrame, first: str, second: str) -> tuple[set, bool]:
    """Return the skewed values of ``first`` and whether any ``(first, second)`` pair is also skewed.

    Counts are estimated from a small sample because there are nearly as many distinct pairs as rows.
    """
    fraction = _SAMPLES_PER_FREQUENT_VALUE / max(
        FREQUENT_ROWS, _SAMPLES_PER_FREQUENT_VALUE
    )
    sample = rows.select(first, second).sample(fraction, seed=0)
    size = col("_size")
    sizes = rollup_by_depth(
        sample, [first, second], (count("*") / fraction).alias("_size")
    )
    skewed_groups = (
        sizes.filter(size > FREQUENT_ROWS)
        .orderBy(size.desc())
        .limit(2 * _MAX_FREQUENT_VALUES)
        .collect()
    )
    return {row[first] for row in skewed_groups}, any(
        row.depth == 2 for row in skewed_groups
    )
