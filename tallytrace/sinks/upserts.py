"""A merge-on-read table whose upsert cost scales with the batch size rather than the table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, monotonically_increasing_id, xxhash64

from tallytrace.operators.bitmaps import bit_mask, build_bitmap, join_bitmap, word_index
from tallytrace.operators.partitioning import estimate_sort_partitions
from tallytrace.operators.relational import join_null_safe, prefilter_by_keys
from tallytrace.sinks.versions import VersionedTable
from tallytrace.storage import clearing_scratch, materialize_as_parquet

# Number of versions between full snapshots, which bounds how many versions a reader has to scan.
FULL_EVERY = 64

_ROW_POSITION_COLUMNS = ["version", "row_id"]


class UpsertTable:
    """A table where each merge writes rows for the affected ``keys`` and deletion vectors for the rows they replace.

    Files are sorted by the keys, so a batch with few distinct values of the first key skips most stored data.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.store = VersionedTable(spark, path, f"{schema}, row_id bigint")
        self._keys = keys

    def read(self) -> DataFrame:
        return self._current().drop(*_ROW_POSITION_COLUMNS)

    def matching(self, changes: DataFrame) -> DataFrame:
        """Return the stored rows whose keys match ``changes`` (null-safe), including their row position columns."""
        change_keys = changes.select(*self._keys).distinct()
        return join_null_safe(
            self._candidates(changes), change_keys, self._keys, "left_semi"
        )

    @clearing_scratch()
    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        version: int | None = None,
        **ledgers: DataFrame,
    ) -> None:
        """Upsert ``changes``, or the result of applying ``combine`` to their union with the stored candidate rows.

        Candidates are matched by key hash, so ``combine`` must operate per key to handle hash collisions.
        It must return the stored rows unmodified for any key that has no changes.

        Explicit versions must be consecutive, starting at 0. Replaying a committed version is a no-op.
        """
        if version is None:
            version = max(self.store.versions(), default=-1) + 1
        if self.store.has(version):
            return
        if version == 0:
            replaced = self._current().limit(0)
        else:
            changes = materialize_as_parquet(changes)
            replaced = materialize_as_parquet(
                self._candidates(changes) if combine else self.matching(changes)
            )
        rows = (
            combine(replaced.drop(*_ROW_POSITION_COLUMNS).unionByName(changes))
            if combine
            else changes
        )
        if version % FULL_EVERY == 0:
            rows = rows.unionByName(
                self._current()
                .join(replaced, _ROW_POSITION_COLUMNS, "left_anti")
                .drop(*_ROW_POSITION_COLUMNS)
            )
        rows = rows.sortWithinPartitions(*self._keys).withColumn(
            "row_id", monotonically_increasing_id()
        )
        self.store.publish(
            rows, version, replaced=_build_deletion_vectors(replaced), **ledgers
        )

    def _candidates(self, changes: DataFrame) -> DataFrame:
        """Return the stored rows whose key hash matches a change. Avoids shuffling full rows for large tables."""
        prefiltered = prefilter_by_keys(self._current(), changes, self._keys[0])
        key_hash = xxhash64(*self._keys).alias("_hash")
        hashed_rows = prefiltered.select("*", key_hash)
        change_hashes = changes.select(key_hash).distinct()
        if estimate_sort_partitions(prefiltered) is None:
            return hashed_rows.join(change_hashes, "_hash", "left_semi").drop("_hash")
        # Force a sort-merge join: Spark assumes the hashes compress as well as the keys and would broadcast far too many.
        hash_matches = hashed_rows.join(
            change_hashes.hint("merge"), "_hash", "left_semi"
        )
        return join_bitmap(
            prefiltered,
            materialize_as_parquet(_build_deletion_vectors(hash_matches)),
            ["version"],
            "row_id",
            "left_semi",
        )

    def _current(self) -> DataFrame:
        versions = self.store.versions()
        active_versions = [
            version
            for version in versions
            if version // FULL_EVERY == versions[-1] // FULL_EVERY
        ]
        if len(active_versions) < 2:
            return self.store.history(active_versions)
        # Legacy tables store one entry per replaced row instead of a bitmap.
        deletion_entries = self.store.ledger(
            "version bigint, word bigint, bits bigint, row_id bigint",
            "replaced",
            active_versions[1:],
        )
        deletion_vectors = deletion_entries.withColumns(
            {
                "word": coalesce("word", word_index("row_id")),
                "bits": coalesce("bits", bit_mask("row_id")),
            }
        )
        return join_bitmap(
            self.store.history(active_versions),
            deletion_vectors,
            ["version"],
            "row_id",
            "left_anti",
        )


def _build_deletion_vectors(stored: DataFrame) -> DataFrame:
    return build_bitmap(stored, ["version"], "row_id", "row_id")
