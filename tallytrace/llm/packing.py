"""Pack documents into training sequences using Sum-of-Squares bin packing (Csirik et al., 2006).

Documents are hash-partitioned into shards, and each shard is packed online. Texts are processed
longest first, so short ones fill the remaining gaps before the shard ends. A task tracks only the
fill levels of its open context windows, never their token ids, and task retries produce the same rows.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from tallytrace.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from tallytrace.llm.sizing import num_tasks
from tallytrace.llm.tokenizing import BroadcastEncoder

# Token ids are emitted as raw bytes, so a trainer can map them to an array without parsing.
ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# A sequence id is the shard number followed by this many bits for the window index within the shard.
_WINDOW_BITS = 32

# Up to this many duplicates of a row get separate windows. Any more share windows, since each would keep one open.
MAX_SEPARATED_REPEATS = 16


class SumOfSquaresPacker:
    """An online bin packer that minimizes the sum of squared counts of partially filled windows per fill level.

    This keeps gaps of many sizes available, so most items soon fill a window exactly.
    Ties are broken by the highest fill level.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._windows: dict[int, list[int]] = defaultdict(list)
        self._opened = 0
        self._origin: int | None = None
        self._barred: deque[int] = deque(maxlen=MAX_SEPARATED_REPEATS - 1)

    def place(self, size: int, origin: int | None = None) -> tuple[int, int]:
        """Assign an item of 1 to ``capacity`` tokens to a window, and return the window and the item's offset in it.

        Consecutive items with the same ``origin`` go to different windows.
        """
        if origin is None or origin != self._origin:
            self._origin = origin
            self._barred.clear()
        level, index = self._best_window(size)
        if level:
            window = self._windows[level].pop(index)
            self._counts[level] -= 1
        else:
            window = self._opened
            self._opened += 1
        if level + size < self._capacity:
            self._windows[level + size].append(window)
            self._counts[level + size] += 1
            self._barred.append(window)
        return window, level

    def _best_window(self, size: int) -> tuple[int, int]:
        """Return the lowest-cost fill level with an eligible window, and that window's index within the level."""
        levels, costs = self._growth_by_level(size)
        while level := int(levels[best := np.argmin(costs)]):
            windows = self._windows[level]
            for index in reversed(range(len(windows))):
                if windows[index] not in self._barred:
                    return level, index
            costs[best] = np.iinfo(costs.dtype).max
        return 0, 0

    def _growth_by_level(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the fill levels that can fit the item, and the change in the sum of squares for each.

        Level 0 represents a new window. Empty and full windows are not counted.
        """
        levels = np.append(
            np.flatnonzero(self._counts[: self._capacity - size + 1])[::-1], 0
        )
        old_level_delta = np.where(levels > 0, 1 - 2 * self._counts[levels], 0)
        new_level_delta = np.where(
            levels + size < self._capacity, 1 + 2 * self._counts[levels + size], 0
        )
        return levels, old_level_delta + new_level_delta


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 2048,
    docs_per_shard: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack ``docs`` ``(doc_id, text)``, returning one row per piece with its ``ids`` as ``ID_TYPE``.

    Each document is encoded as its token ids followed by ``eos_id``, ``doc_tokens`` in total. It is split
    only if it exceeds ``capacity``, into full sequences plus a remainder. ``start`` is the piece's token
    offset within the document, and ``offset`` is its token offset within the sequence ``sequence_id``.

    Null or empty text is encoded as ``eos_id`` alone. Rows with duplicate or null ids are each packed in full.
    Up to ``MAX_SEPARATED_REPEATS`` rows with the same id and text, such as the epochs of a mix, never share
    a sequence, so a model cannot copy one from another. Other columns are ignored, and empty input
    produces empty output.
    """
    encoder = BroadcastEncoder(docs.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity)
        for batch in slice_text_batches(batches):
            token_ids, doc_offsets = encoder.encode(batch["text"], eos_id)
            doc_tokens = np.diff(doc_offsets)
            piece_counts = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            start = concat_ranges(0, piece_counts) * capacity
            length = np.minimum(doc_tokens[doc_indices] - start, capacity)
            origin = np.asarray(batch["draw"])[doc_indices]
            window, offset = np.array(
                list(map(packer.place, length.tolist(), origin.tolist()))
            ).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_indices],
                    "sequence_id": (
                        np.asarray(batch["shard"], np.int64)[doc_indices]
                        << _WINDOW_BITS
                    )
                    + window,
                    "offset": offset,
                    "ids": to_binary_array(
                        token_ids.astype(ID_TYPE), sizes_to_offsets(length)
                    ),
                }
            )

    num_shards = num_tasks(docs.count(), docs_per_shard)
    return (
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        .withColumn("draw", xxhash64("doc_id", "text", lit(seed)))
        .withColumn("shard", pmod("draw", num_shards).cast("int"))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions(octet_length("text").desc(), "draw", "doc_id")
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` padded to ``capacity``, plus its ``doc_ids`` and ``offsets``."""
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
        (capacity - F.sum("length")).cast("int").alias("padding"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        rpad(
            token_ids,
            capacity * ID_TYPE.itemsize,
            lit(np.array(pad_id, ID_TYPE).tobytes()),
        ).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        "padding",
    )
