"""Multi-index hashing over the binary codes of a single task (Norouzi, Punjani and Fleet, 2012).

Codes are split into ``m`` segments, each with its own hash table. Search step ``m * r + s`` probes
table ``s`` at exactly radius ``r``. By the pigeonhole principle, any code not found by step ``d``
differs in more than ``d`` bits, so a search can stop once its k-th distance is at most the step number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from tallytrace.llm.arrays import (
    sizes_to_offsets,
    positions_within_runs,
    concat_ranges,
    find_run_starts,
)

# Maximum number of probes or candidates held in memory at once, unless a single query needs more.
_ROUND_SIZE = 1 << 21


class MultiIndex:
    """A Hamming distance index over the rows of a byte matrix. Segments are sized for about one code per bucket."""

    def __init__(self, codes: np.ndarray):
        self._words = _to_uint64_words(codes)
        self._bits = 8 * codes.shape[1]
        num_segments = math.ceil(self._bits / max(round(math.log2(len(codes))), 1))
        self._tables = [
            _SegmentTable(bits)
            for bits in np.array_split(
                np.unpackbits(codes, axis=1), num_segments, axis=1
            )
        ]

    def search(
        self, codes: np.ndarray, k: int, reach: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's ``k`` nearest rows within Hamming distance ``reach``.

        Returns query indices, row indices and distances. Ties are broken by the lowest row index.
        """
        words = _to_uint64_words(codes)
        num_rows = len(self._words)
        keys = list(
            map(
                _pack_keys,
                np.array_split(np.unpackbits(codes, axis=1), len(self._tables), axis=1),
            )
        )

        # Encode each hit as distance * num_rows + row, so hits sort by distance and then by row.
        no_hit = (reach + 1) * num_rows
        top_hits = np.full((len(codes), k), no_hit)
        active = np.arange(len(codes))
        for step in range(reach + 1):
            radius, segment = divmod(step, len(self._tables))
            for positions, rows in self._tables[segment].probe(
                keys[segment][active], radius
            ):
                queries = active[positions]
                hits = (
                    np.bitwise_count(words[queries] ^ self._words[rows]).sum(
                        axis=1, dtype=np.int64
                    )
                    * num_rows
                    + rows
                )
                is_better = hits < top_hits[queries, -1]
                _merge_top_hits(top_hits, queries[is_better], hits[is_better], no_hit)
            active = active[top_hits[active, -1] // num_rows > step]
        queries, positions = np.nonzero(top_hits < no_hit)
        distances, rows = np.divmod(top_hits[queries, positions], num_rows)
        return queries, rows, distances


class _SegmentTable:
    def __init__(self, bits: np.ndarray):
        keys = _pack_keys(bits)
        self._rows = np.argsort(keys, kind="stable")
        self._sizes = np.bincount(keys, minlength=2 ** bits.shape[1])
        self._starts = sizes_to_offsets(self._sizes)
        self._weights = np.bitwise_count(np.arange(len(self._sizes)))

    def probe(
        self, keys: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (key index, row) pairs where the row's segment differs from the key in ``radius`` bits."""
        flip_masks = np.flatnonzero(self._weights == radius)
        max_candidates = min(len(self._rows), len(flip_masks) * self._sizes.max())
        batch_size = max(_ROUND_SIZE // max(len(flip_masks), max_candidates, 1), 1)
        for start in range(0, len(keys), batch_size):
            buckets = keys[start : start + batch_size, None] ^ flip_masks
            positions, probes = np.nonzero(self._sizes[buckets])
            buckets = buckets[positions, probes]
            sizes = self._sizes[buckets]
            yield np.repeat(start + positions, sizes), self._rows[
                concat_ranges(self._starts[buckets], sizes)
            ]


def _merge_top_hits(
    top_hits: np.ndarray, queries: np.ndarray, hits: np.ndarray, no_hit: int
) -> None:
    """Update ``top_hits`` in place with each query's lowest hits, deduplicating rows found through multiple tables."""
    updated_queries = np.unique(queries)
    stride = no_hit + 1
    encoded = np.sort(
        np.append(
            updated_queries[:, None] * stride + top_hits[updated_queries],
            queries * stride + hits,
        )
    )
    queries, hits = np.divmod(encoded[find_run_starts(encoded)], stride)
    ranks = positions_within_runs(queries)
    in_top_k = ranks < top_hits.shape[1]
    top_hits[queries[in_top_k], ranks[in_top_k]] = hits[in_top_k]


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64)


def _pack_keys(bits: np.ndarray) -> np.ndarray:
    return _to_uint64_words(np.packbits(bits, axis=1, bitorder="little")).view("<i8")[
        :, 0
    ]
