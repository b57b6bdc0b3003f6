"""Count events by the value in effect at event time (an as-of join).

Events and changes are unioned into one timeline per key and the values are forward-filled. This
avoids comparing each event with every change for its key. Long timelines are split into blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, sort_array

from tallytrace.operators.ordering import Ordering, count_at_most, forward_fill
from tallytrace.operators.relational import union_all
from tallytrace.storage import materialize_as_parquet

MAX_PERIODS = 1000

# Up to this many comparisons in generated code are faster than a binary search, which Spark interprets.
_MAX_INLINE_PERIODS = 16


def count_as_of(
    events: DataFrame, changes: DataFrame, keys: Sequence[str], time: str, value: str
) -> DataFrame:
    """Return the ``count`` of events grouped by all their columns, with ``time`` replaced by the as-of ``value``.

    The value comes from the latest change with the same keys at or before the event, with ties going to the
    greatest value. It is null before the first change. Timestamps and change values must not be null.
    """
    group_cols = [name for name in events.columns if name != time]
    event_counts = events.groupBy(*group_cols, _period(changes, time)).agg(
        F.min(time).alias("_at"), count("*").alias("count")
    )
    deduped_changes = changes.groupBy(*keys, col(time).alias("_at")).agg(
        F.max(value).alias(value)
    )
    timeline = materialize_as_parquet(
        union_all([event_counts.select(*group_cols, "_at", "count"), deduped_changes])
    )

    # Changes have a null count, so they sort before events with the same timestamp.
    ordering = Ordering.sampled(
        timeline,
        keys,
        ["_at", "count", *(name for name in group_cols if name not in keys)],
    )
    return (
        ordering.with_columns(timeline, **{value: forward_fill(value)})
        .filter(col("count").isNotNull())
        .groupBy(*group_cols, value)
        .agg(F.sum("count").alias("count"))
    )


def _period(changes: DataFrame, time: str) -> Column:
    """Return a key shared by events between consecutive changes, for pre-aggregating them before the shuffle.

    Changes usually have few distinct timestamps. If there are too many to collect, fall back to the event time.
    """
    change_times = (
        changes.select(time)
        .distinct()
        .limit(MAX_PERIODS)
        .select(col(time).cast("string"))
        .collect()
    )
    if not 0 < len(change_times) < MAX_PERIODS:
        return col(time)
    boundaries = [
        lit(text).cast(changes.schema[time].dataType) for (text,) in change_times
    ]
    if len(boundaries) <= _MAX_INLINE_PERIODS:
        return sum((boundary <= col(time)).cast("int") for boundary in boundaries)
    return count_at_most(sort_array(array(*boundaries)), len(boundaries), col(time))
