"""Pair each start event with the end event that immediately follows it.

Events have the boolean columns ``is_start`` and ``is_end``; one event may be both. Filter out
all other rows first, since any row between a start and an end prevents them from pairing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallytrace.functions.parsing import seconds_between
from tallytrace.operators.ordering import Ordering, next_value, previous_non_null


def pair_adjacent(
    events: DataFrame, ordering: Ordering, time: str, end_time: str, gap: str
) -> DataFrame:
    """Return start events immediately followed by an end event, with the end time and duration in seconds.

    In the sequence start, start, end, end, only the middle two are paired. ``time`` must not be null.
    """
    return (
        ordering.with_next(events, end_time, when(col("is_end"), col(time)))
        .filter(col("is_start") & col(end_time).isNotNull())
        .withColumn(gap, seconds_between(time, end_time))
        .drop("is_start", "is_end")
    )


def find_unpaired_events(events: DataFrame, ordering: Ordering) -> DataFrame:
    """Return the events that are not part of any pair."""
    with_neighbours = ordering.with_columns(
        events,
        _after_start=previous_non_null("is_start"),
        _before_end=next_value("is_end"),
    )
    is_paired_start = col("is_start") & col("_before_end").eqNullSafe(True)
    is_paired_end = col("is_end") & col("_after_start").eqNullSafe(True)
    return with_neighbours.filter(~is_paired_start & ~is_paired_end).drop(
        "_after_start", "_before_end"
    )
