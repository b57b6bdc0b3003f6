"""Pigeonhole blocking for the Jaccard join: bucket documents that share a sketch segment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from tallytrace.llm.arrays import (
    to_list_array,
    flatten_lists,
    find_run_starts,
    slice_text_batches,
)
from tallytrace.llm.parity_sketch import BAND_MASK, Similarity
from tallytrace.llm.shingles import shingle_hashes
from tallytrace.llm.sizing import MAX_TASKS, num_parts, with_aggregates
from tallytrace.storage import materialize_as_parquet

# Target bin size. The keys for this many shingles (about 20 MB) are sorted together.
_SHINGLES_PER_BIN = 2_000_000

_ENTRY_COLUMNS = ("key", "doc_id", "spare")


def assign_buckets(
    texts_df: DataFrame, similarity: Similarity, total_shingles: int
) -> DataFrame:
    """Return ``(key, band, doc_id)`` rows such that any two matching documents share a ``key``.

    Keys are counted across all documents, and each document drops its most frequent ones. Common
    boilerplate therefore only fills a bucket when it makes up most of the documents' text, and most
    documents are not assigned to any bucket.
    """
    shared_keys_df = materialize_as_parquet(
        _find_shared_keys(
            texts_df, similarity, num_parts(total_shingles, _SHINGLES_PER_BIN)
        )
    )
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("count"), "key"
    )
    return materialize_as_parquet(
        with_aggregates(shared_keys_df, "key")
        .withColumn("band", col("key").bitwiseAND(BAND_MASK))
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") > col("spare"))
        .select("key", "band", "doc_id")
    )


def _find_shared_keys(
    texts_df: DataFrame, similarity: Similarity, num_bins: int
) -> DataFrame:
    """Return the ``(key, doc_id, spare)`` entries whose key occurs more than once.

    Nearly all keys are unique, so they are shuffled as arrays, one per batch slice and bin, instead of as rows.
    """

    def emit_binned_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            band_entries = [
                (*similarity.segment_keys(hashes, band), doc_id)
                for doc_id, hashes in zip(
                    batch["doc_id"].to_pylist(),
                    shingle_hashes(batch["text"], similarity.width),
                )
                for band in similarity.bands(len(hashes))
            ]
            if band_entries:
                keys, drop_counts, doc_ids = zip(*band_entries)
                sizes = list(map(len, keys))
                yield _bin_entries(
                    np.concatenate(keys),
                    np.repeat(doc_ids, sizes),
                    np.repeat(drop_counts, sizes),
                    num_bins,
                )

    def filter_shared_keys(bin_table: pa.Table) -> pa.Table:
        entries = {name: flatten_lists(bin_table[name])[0] for name in _ENTRY_COLUMNS}
        _, inverse, counts = np.unique(
            entries["key"], return_inverse=True, return_counts=True
        )
        return pa.table(entries).filter((counts[inverse] > 1) & (entries["spare"] >= 0))

    return (
        texts_df.mapInArrow(
            emit_binned_keys,
            "bin long, key array<long>, doc_id array<long>, spare array<int>",
        )
        .withColumn("task", (col("bin") % MAX_TASKS).cast("int"))
        .repartitionById(min(num_bins, MAX_TASKS), "task")
        .groupBy("task", "bin")
        .applyInArrow(filter_shared_keys, "key long, doc_id long, spare int")
    )


def _bin_entries(
    keys: np.ndarray, doc_ids: np.ndarray, drop_counts: np.ndarray, num_bins: int
) -> pa.RecordBatch:
    """Partition entries into bins by key, salting hot keys to avoid skew.

    A key that repeats within the batch slice is already known to be shared. Its entries are salted per
    slice, and only one sentinel entry, with a negative ``spare``, goes to the key's unsalted bin.
    """
    distinct_keys, inverse, counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    sentinel_keys = distinct_keys[counts > 1]
    padding = (0, len(sentinel_keys))
    salt = np.pad(np.where(counts[inverse] > 1, doc_ids[0], 0), padding)
    columns = (
        np.append(keys, sentinel_keys),
        np.pad(doc_ids, padding),
        np.pad(np.int32(drop_counts), padding, constant_values=-1),
    )

    bin_ids = (columns[0] // (BAND_MASK + 1) + salt) % num_bins
    order = np.argsort(bin_ids.astype(np.min_scalar_type(num_bins)), kind="stable")
    starts = find_run_starts(bin_ids[order])
    list_arrays = [
        to_list_array(column[order], np.append(starts, len(order)))
        for column in columns
    ]
    return pa.record_batch(
        [bin_ids[order[starts]], *list_arrays], ["bin", *_ENTRY_COLUMNS]
    )
