"""Indexed storage for processed micro-batches, so that late-arriving rows can correct earlier results."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallytrace.operators.relational import join_null_safe, prefilter_by_keys
from tallytrace.sinks.versions import VersionedTable

# Number of batches between index compactions into one sorted table. Bounds the directories each batch must list.
MERGE_EVERY = 64


class IndexedBatchStore:
    """Store each micro-batch as a table version, with an index of the ``keys`` it affects.

    ``get_affected_keys`` returns one row per key affected by its input rows, including their own keys.
    The index lets a batch skip earlier batches with no keys in common, so logs that arrive complete
    never cause older logs to be reread. The index is sorted to enable Parquet data skipping.
    """

    def __init__(
        self,
        rows: DataFrame,
        path: str,
        keys: Sequence[str],
        get_affected_keys: Callable[[DataFrame], DataFrame],
    ):
        self._keys = keys
        self._touched_by = get_affected_keys
        self._rows = VersionedTable(rows.sparkSession, f"{path}/rows", rows.schema)
        self._index = VersionedTable(
            rows.sparkSession, f"{path}/index", get_affected_keys(rows).schema
        )
        self._merged = VersionedTable(
            rows.sparkSession, f"{path}/merged_index", self._entries_of([]).schema
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store a micro-batch and return all stored rows for the keys it affects.

        The result includes the non-key columns from ``get_affected_keys``. ``is_new`` flags rows from this batch.
        """
        self._rows.publish(batch_df, batch_id)
        self._index.publish(
            self._touched_by(self._rows.rows_of(batch_id)).sortWithinPartitions(
                *self._keys
            ),
            batch_id,
        )
        affected_keys_df = self._index.rows_of(batch_id)
        if batch_id and batch_id % MERGE_EVERY == 0:
            sorted_index_df = (
                self._entries()
                .repartitionByRange(*self._keys)
                .sortWithinPartitions(*self._keys)
            )
            self._merged.publish(sorted_index_df, batch_id)

        candidates_df = prefilter_by_keys(
            self._entries(), affected_keys_df, self._keys[0]
        )
        matched_df = join_null_safe(
            candidates_df, affected_keys_df.select(*self._keys), self._keys, "left_semi"
        )
        history_df = self._rows.history(
            [
                version
                for (version,) in matched_df.select("batch_id").distinct().collect()
            ]
        )
        return join_null_safe(history_df, affected_keys_df, self._keys).withColumn(
            "is_new", col("version") == batch_id
        )

    def _entries(self) -> DataFrame:
        """Return the full index: the latest compacted version plus entries from subsequent batches."""
        compacted_version = max(self._merged.versions(), default=-1)
        recent_df = self._entries_of(
            [
                version
                for version in self._index.versions()
                if version > compacted_version
            ]
        )
        return (
            recent_df
            if compacted_version < 0
            else recent_df.union(self._merged.rows_of(compacted_version))
        )

    def _entries_of(self, batch_ids: Sequence[int]) -> DataFrame:
        return self._index.history(batch_ids).select(
            *self._keys, col("version").alias("batch_id")
        )
