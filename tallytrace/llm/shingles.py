"""Word shingling over full texts.

Only A to Z are lowercased, and words are split on ASCII whitespace only. A text with fewer words than
the shingle width produces a single shingle. Null text or text with no words produces none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallytrace.llm.arrays import sizes_to_offsets, find_run_starts

# An odd 64-bit constant with well-distributed bits: 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    """Return the set of unhashed shingles, for exact comparison."""
    words = (text or "").encode().lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def shingle_hashes(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the 64-bit hashes of each text's distinct shingles, in ascending order."""
    word_hashes, offsets = _word_hashes(texts)
    rolling_hashes = _sequence_hashes(word_hashes, width)
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            hashes = np.sort(rolling_hashes[start : end - width + 1])
            yield hashes[find_run_starts(hashes)]
        else:
            yield _sequence_hashes(word_hashes[start:end], max(end - start, 1))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets delimiting each text. Each distinct word is hashed once."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[np.asarray(words.indices)], sizes_to_offsets(
        np.asarray(pc.list_value_length(word_lists).fill_null(0))
    )


def _sequence_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive words."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes += word_hashes[shift : shift + len(hashes)]
        hashes *= _MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes
