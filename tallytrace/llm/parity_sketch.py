"""Parity sketches of sets, and the bounds needed for an exact similarity join on them.

Each element flips one bit of its set's sketch. Shared elements cancel when two sketches are XORed, so
their Hamming distance is at most the size of the sets' symmetric difference, which the similarity
threshold bounds by some ``d``. A sketch has more than ``d`` one-byte segments, so by the pigeonhole
principle two similar sets match on at least one. Single bytes would collide by chance, so a segment's join
key is the XOR of the full hashes of its elements. Sketch length grows with set size, in power-of-two bands.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallytrace.llm.arrays import find_run_starts

# The low bits of a join key store its band.
BAND_MASK = 0b11111

_SEGMENT_BITS = 8

# Segments per element of the maximum symmetric difference for a band's largest set.
# The extra segments allow a set to drop frequent join keys.
_OVERSIZE_FACTOR = 1.4


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``width``-word shingles is at least ``percent`` / 100."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def of_link(self, left: set, right: set) -> float | None:
        """Return the Jaccard similarity of two sets if it meets the threshold, otherwise None."""
        overlap = len(left & right)
        union_size = len(left) + len(right) - overlap
        return (
            overlap / union_size
            if overlap and 100 * overlap >= self.percent * union_size
            else None
        )

    def max_difference(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any matching set."""
        return size * (100 - self.percent) // self.percent

    def may_link(
        self, sizes: np.ndarray, other_sizes: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        """Return a mask that is False where the set sizes or the sketches' Hamming distance rule out a match."""
        min_difference = np.maximum(distances, np.abs(sizes - other_sizes))
        return min_difference * (100 + self.percent) <= (sizes + other_sizes) * (
            100 - self.percent
        )

    def bands(self, size: int) -> range:
        """Return the bands of a set and of any smaller set it could match. Pairs are joined in the smaller set's band."""
        min_size = -(-size * self.percent // 100)
        return range(max(min_size.bit_length(), 1), size.bit_length() + 1)

    def sketch(self, hashes: np.ndarray, band: int) -> bytes:
        flip_counts = np.bincount(
            self._bit_positions(hashes, band), minlength=self._bits(band)
        )
        return np.packbits(flip_counts & 1).tobytes()

    def segment_keys(self, hashes: np.ndarray, band: int) -> tuple[np.ndarray, int]:
        """Return the join keys for a set of hashes sorted in ascending order, and how many keys can be dropped.

        If every set drops its last keys under the same global ordering, matching sets still share a key.
        Empty segments have no keys. Two matching sets that agree only on empty segments both have too few
        non-empty ones, so all such sets in a band get a shared fallback key.
        """
        keys = np.bitwise_xor.reduceat(
            hashes, find_run_starts(self._bit_positions(hashes, band) // _SEGMENT_BITS)
        )
        num_droppable = len(keys) - self.max_difference(len(hashes)) - 1
        if num_droppable < 0:
            keys = np.append(keys, np.uint64(0))
        return keys.view(np.int64) & ~BAND_MASK | band, max(num_droppable, 0)

    def _bits(self, band: int) -> int:
        """Return a band's sketch length in bits, always a multiple of 64."""
        return 64 * (
            1
            + int(_OVERSIZE_FACTOR * self.max_difference(2**band) * _SEGMENT_BITS / 64)
        )

    def _bit_positions(self, hashes: np.ndarray, band: int) -> np.ndarray:
        """Map hashes to bit positions monotonically, so the elements of each segment stay contiguous."""
        return (
            (hashes >> np.uint64(32)) * np.uint64(self._bits(band)) >> np.uint64(32)
        ).view(np.int64)
