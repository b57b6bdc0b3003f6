"""Null-safe joins, unions and rollups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, grouping_id, lit, when

MAX_LISTED_VALUES = 200


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner joins and all left join types."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def prefilter_by_keys(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Return a superset of the rows whose ``column`` value is in ``wanted``, using Parquet predicate pushdown.

    Apply this before joining with a small batch. Uses an IN list for up to ``MAX_LISTED_VALUES`` values
    and a min/max range otherwise.
    """
    key = col(column)
    distinct_keys = wanted.select(column).distinct()
    # Both bounds reuse one shuffle, so the keys are read only once. Null sorts lowest.
    lowest = distinct_keys.orderBy(key).limit(MAX_LISTED_VALUES + 1)
    highest = distinct_keys.orderBy(key.desc()).limit(1)
    collected_keys = {row[0] for row in lowest.union(highest).collect()}
    non_null_keys = sorted(collected_keys - {None})
    predicate = (
        key.between(non_null_keys[0], non_null_keys[-1])
        if len(collected_keys) > MAX_LISTED_VALUES
        else key.isin(non_null_keys)
    )
    return rows.filter(
        predicate | key.isNull() if None in collected_keys else predicate
    )


def rollup_by_depth(
    rows: DataFrame, levels: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by each prefix of ``levels``, like a rollup without the grand total.

    ``depth`` is the number of grouping levels, which distinguishes rollup nulls from nulls in the data.
    Spark replicates each input row once per level, so pre-aggregate to the finest level first.
    """
    columns = [col(level) for level in levels]
    depth = lit(len(levels)) - bit_count(grouping_id())
    rolled_up = rows.groupingSets(
        [columns[: i + 1] for i in range(len(levels))], *columns
    ).agg(depth.alias("depth"), *aggregates)
    return rolled_up.select(
        "depth", *(name for name in rolled_up.columns if name != "depth")
    )


def label_join_side(
    in_left: Column, in_right: Column, left_only: str, right_only: str
) -> Column:
    """Label a row ``both`` if it is on both sides of a join, otherwise with the ``left_only`` or ``right_only`` label."""
    return (
        when(in_left & in_right, "both").when(in_left, left_only).otherwise(right_only)
    )
