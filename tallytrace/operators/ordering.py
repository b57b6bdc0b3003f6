"""Skew-resistant window functions over ordered groups of any size.

A standard window sends a whole group to one task. Here, large groups are split into blocks of
consecutive rows. Each block is aggregated to one summary row, and a small window over the summaries
produces two edge rows per block that carry state from the other blocks. The main window then runs per
block with those rows added. The result matches a standard window, which is used when no group is large.
In both cases the partition count scales with large inputs, keeping the sort size per task bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    from_json,
    get,
    isnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from tallytrace.functions.parsing import as_column
from tallytrace.operators.partitioning import estimate_sort_partitions

BLOCK_ROWS_SETTING = "spark.tallytrace.blockRows"
DEFAULT_BLOCK_ROWS = 65_536

# Maximum number of block boundaries. Beyond it, blocks grow instead, keeping the query plan small at any scale.
MAX_CUTS = 20_000
_SAMPLES_PER_BOUNDARY = 8

# Number of tasks that downsample first, bounding the input to the single task that selects the boundaries.
_DOWNSAMPLING_TASKS = 16

# Boundaries are serialized as JSON, which by default keeps only millisecond precision.
_LOSSLESS_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_BLOCK = "_block"
_SIDE = "_side"


@dataclass(frozen=True)
class Scan:
    """A window computation that can be evaluated block by block.

    ``at_row`` evaluates it over a window of rows, ``summary`` aggregates a block to one value, and
    ``at_edge`` combines the summaries of the group's other blocks into the value for the edge rows.
    """

    value: Column
    at_row: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    at_edge: Callable[[Column, WindowSpec], Column]


def forward_fill(value: Column | str) -> Scan:
    """Return a scan for the last non-null value at or before the current row."""
    return Scan(
        as_column(value),
        _cumulative_up_to(0, _last_non_null),
        _last_in_block,
        _cumulative_up_to(-1, _last_non_null),
    )


def previous_non_null(value: Column | str) -> Scan:
    """Return a scan for the last non-null value strictly before the current row."""
    return Scan(
        as_column(value),
        _cumulative_up_to(-1, _last_non_null),
        _last_in_block,
        _cumulative_up_to(-1, _last_non_null),
    )


def next_value(value: Column | str) -> Scan:
    """Return a scan for the next row's value, equivalent to ``lead``."""
    return Scan(as_column(value), _lead, min_by, _lead)


def running_aggregate(
    aggregate: Callable[[Column], Column], value: Column | str
) -> Scan:
    """Return a scan that aggregates up to and including the current row.

    ``aggregate`` must be able to merge its own partial results, like ``sum`` or ``max``.
    """
    return Scan(
        as_column(value),
        _cumulative_up_to(0, aggregate),
        lambda column, _: aggregate(column),
        _cumulative_up_to(-1, aggregate),
    )


def position() -> Scan:
    """Return a scan for the 1-based row number within each group."""
    return running_aggregate(F.sum, lit(1))


@dataclass(frozen=True)
class _BlockBoundaries:
    """The ascending sort keys (``places``) at which new blocks start, and the DataFrame they came from (``rows``)."""

    rows: DataFrame
    places: Column


@dataclass(frozen=True)
class Ordering:
    """A window spec that partitions by ``keys``, sorts ascending by ``order`` and splits large groups into blocks.

    ``order`` must be unique within a group. ``block`` is non-decreasing within a group, and
    ``may_be_cut`` is true for every row of a multi-block group. Neither affects results, so an
    ordering computed on one DataFrame can be reused for others filtered or derived from it.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column | None = None
    may_be_cut: Column | None = None
    cuts: _BlockBoundaries | None = None

    @classmethod
    def numbered(
        cls, rows: DataFrame, keys: Sequence[str], number_col: str
    ) -> Ordering:
        """Order by a sequence number, such as a line number, using fixed-size ranges as blocks.

        Finding the large groups is cheap because Parquet footer statistics skip most of the table.
        If there are too many to collect, all groups are split.
        """
        block_size = _get_block_rows(rows)
        large_groups = (
            rows.filter(col(number_col) >= block_size)
            .select(*keys)
            .distinct()
            .limit(MAX_CUTS)
            .collect()
        )
        if not large_groups:
            return cls(keys, [number_col])
        may_be_cut = (
            _build_group_filter(keys, large_groups)
            if len(large_groups) < MAX_CUTS
            else lit(True)
        )
        return cls(
            keys,
            [number_col],
            when(may_be_cut, floor(col(number_col) / block_size)).otherwise(0),
            may_be_cut,
        )

    @classmethod
    def sampled(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        identity: Sequence[str] = (),
        among: Column | None = None,
    ) -> Ordering:
        """Order by arbitrary columns, choosing evenly spaced block boundaries in one pass over a small sample.

        Boundaries use all ``order`` columns, so even a group with identical timestamps is split. If a few
        stored columns identify a row, pass them as ``identity`` so Spark computes the others only for
        sampled rows. ``among`` restricts sampling to potentially large groups when the rest are known to be small.
        """
        group_key = struct(*keys)
        sort_key = struct(*keys, *order)
        boundaries = (
            (rows if among is None else rows.filter(among))
            .select(
                *keys, *order, xxhash64(*(identity or [*keys, *order])).alias("_draw")
            )
            .filter(
                pmod("_draw", max(_get_block_rows(rows) // _SAMPLES_PER_BOUNDARY, 1))
                == 0
            )
            .repartition(_DOWNSAMPLING_TASKS, "_draw")
            .orderBy("_draw")
            .limit(MAX_CUTS * _SAMPLES_PER_BOUNDARY)
            .withColumn(
                "_nth", row_number().over(Window.partitionBy(group_key).orderBy(*order))
            )
            .filter(col("_nth") % _SAMPLES_PER_BOUNDARY == 0)
            .agg(
                count("*").alias("size"),
                to_json(
                    sort_array(collect_list(sort_key)), _LOSSLESS_TIMESTAMP_FORMATS
                ).alias("places"),
                collect_set(group_key).alias("groups"),
            )
            .first()
        )
        if not boundaries.size:
            return cls(keys, order)
        boundary_keys = from_json(
            lit(boundaries.places),
            rows.select(array(sort_key)).schema[0].dataType,
            _LOSSLESS_TIMESTAMP_FORMATS,
        )
        may_be_cut = _build_group_filter(keys, boundaries.groups)
        block = when(
            may_be_cut, count_at_most(boundary_keys, boundaries.size, sort_key)
        ).otherwise(0)
        return cls(
            keys, order, block, may_be_cut, _BlockBoundaries(rows, boundary_keys)
        )

    def reordered(self, rows: DataFrame, order: Sequence[str]) -> Ordering:
        """Return an ordering with the same keys and a new sort order. Groups known to be small are not resampled."""
        if self.block is None:
            return Ordering(self.keys, order)
        return Ordering.sampled(
            rows,
            self.keys,
            order,
            identity=[*self.keys, *self.order],
            among=self.may_be_cut,
        )

    def within(self, *keys: str) -> Ordering:
        """The same order with each group divided further by ``keys``."""
        return replace(self, keys=[*keys, *self.keys], cuts=None)

    def with_columns(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add or replace one column per scan. All scans share a single shuffle and sort."""
        rows = rows.withColumns({name: scan.value for name, scan in scans.items()})
        if self.block is None:
            if self.keys and (num_partitions := estimate_sort_partitions(rows)):
                rows = rows.repartition(num_partitions, *self.keys)
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return rows.withColumns(
                {name: scan.at_row(col(name), window) for name, scan in scans.items()}
            )

        rows = rows.withColumn(_BLOCK, self.block)
        edge_rows = self._edge_rows(rows, scans)
        return self._per_block(
            rows.withColumn(_SIDE, lit(0)).unionByName(
                edge_rows, allowMissingColumns=True
            ),
            scans,
        )

    def with_next(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add a column with the next row's value (see ``next_value``).

        If ``rows`` is the DataFrame that was sampled, this skips the block summaries and saves a pass:
        each boundary is an actual row, so a copy of it is appended to the previous block.
        """
        scans = {name: next_value(value)}
        if self.cuts is None or self.cuts.rows is not rows:
            return self.with_columns(rows, **scans)
        is_boundary = get(self.cuts.places, col(_BLOCK) - 1) == struct(
            *self.keys, *self.order
        )
        overlapping_blocks = (
            rows.withColumns({name: value, _BLOCK: self.block})
            .withColumn(
                _SIDE, explode(when(is_boundary, lit([0, 1])).otherwise(lit([0])))
            )
            .withColumn(_BLOCK, col(_BLOCK) - col(_SIDE))
        )
        return self._per_block(overlapping_blocks, scans)

    def _per_block(self, rows: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Evaluate the scans over each block and its edge rows, then drop the edge rows."""
        window = Window.partitionBy(*self.keys, _BLOCK).orderBy(_SIDE, *self.order)
        num_partitions = estimate_sort_partitions(rows)
        repartitioned = (
            rows.repartition(num_partitions, *self.keys, _BLOCK)
            if num_partitions
            else rows.repartition(*self.keys, _BLOCK)
        )
        return (
            repartitioned.withColumns(
                {name: scan.at_row(col(name), window) for name, scan in scans.items()}
            )
            .filter(col(_SIDE) == 0)
            .drop(_BLOCK, _SIDE)
        )

    def _edge_rows(self, rows: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Build a leading and a trailing row for each block, carrying state from the group's other blocks."""
        sort_key = struct(*self.order)
        block_window = Window.partitionBy(*self.keys).orderBy(_BLOCK)
        return (
            rows.filter(self.may_be_cut)
            .groupBy(*self.keys, _BLOCK)
            .agg(
                *(
                    scan.summary(col(name), sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
            .withColumns(
                {
                    name: scan.at_edge(col(name), block_window)
                    for name, scan in scans.items()
                }
            )
            .withColumn(_SIDE, explode(lit([-1, 1])))
        )


def count_at_most(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements <= ``value`` in an ascending array of length ``size``, using binary search."""
    steps = lit([1 << bit for bit in reversed(range(size.bit_length()))])
    return F.aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            try_element_at(sorted_array, acc + step) <= value, acc + step
        ).otherwise(acc),
    )


def _get_block_rows(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def _build_group_filter(keys: Sequence[str], groups: Sequence[Row]) -> Column:
    """Build a predicate that can be pushed down to Parquet, so aggregating the large groups skips other data.

    Each key is tested independently, so other groups may also match. These false positives only cause
    unnecessary splits.
    """
    condition = lit(True)
    for key, values in zip(keys, zip(*groups)):
        is_listed = col(key).isin(sorted(set(values) - {None}))
        condition &= (is_listed | isnull(key)) if None in values else is_listed
    return condition


def _cumulative_up_to(
    offset: int, aggregate: Callable[[Column], Column]
) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, window: aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, offset)
    )


def _lead(value: Column, window: WindowSpec) -> Column:
    return lead(value).over(window)


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _last_in_block(value: Column, place: Column) -> Column:
    return max_by(value, when(value.isNotNull(), place))
