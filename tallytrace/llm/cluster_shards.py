"""Overlapping shards of a vector table, where each vector is assigned to its few nearest clusters.

Each centroid is a pair of sub-centroids, one per half of the dimensions, as in the inverted multi-index (Babenko
and Lempitsky, 2012). A bounded sample and two small codebooks thus give enough shards for billions of vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallytrace.llm.arrays import to_matrix

_LLOYD_STEPS = 8
_ROWS_PER_PRODUCT = 2048


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors in double precision. They must be finite, non-zero and of equal dimension."""
    matrix = to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class ClusterShards:
    first_half: np.ndarray
    second_half: np.ndarray

    @classmethod
    def fitted(cls, sample: np.ndarray, num_shards: int) -> ClusterShards:
        """Fit about ``num_shards`` shards on unit vectors in random order. K-means does not need to converge."""
        num_centroids = math.isqrt(num_shards - 1) + 1
        return cls(
            *(
                _fit_codebook(half, num_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    def nearest(self, points: np.ndarray, overlap: int) -> np.ndarray:
        """Return the ids of each point's ``overlap`` nearest shards, or of all shards if there are fewer."""
        first, second = np.array_split(points, 2, axis=1)
        first_ids, first_distances = _find_nearest_centroids(
            first, self.first_half, overlap
        )
        second_ids, second_distances = _find_nearest_centroids(
            second, self.second_half, overlap
        )
        shard_ids = (
            first_ids[:, :, None] * len(self.second_half) + second_ids[:, None, :]
        ).reshape(len(points), -1)
        distances = (
            first_distances[:, :, None] + second_distances[:, None, :]
        ).reshape(len(points), -1)
        return np.take_along_axis(
            shard_ids, np.argsort(distances, axis=1, kind="stable")[:, :overlap], axis=1
        )


def _fit_codebook(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(_LLOYD_STEPS):
        assignments = _find_nearest_centroids(points, centroids, 1)[0][:, 0]
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each point's ``k`` nearest centroids and their squared distances, minus a per-point constant."""
    k = min(k, len(centroids))
    squared_norms = (centroids**2).sum(axis=1)
    results = []
    for start in range(0, len(points), _ROWS_PER_PRODUCT):
        distances = (
            squared_norms - 2 * points[start : start + _ROWS_PER_PRODUCT] @ centroids.T
        )
        nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
        results.append((nearest, np.take_along_axis(distances, nearest, axis=1)))
    return tuple(map(np.concatenate, zip(*results)))
