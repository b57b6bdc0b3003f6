"""Find sequences that are a prefix of another sequence, without pairwise comparison.

Every prefix gets a 128-bit fingerprint of its items and their positions. A sequence is a duplicate
if its full fingerprint matches a prefix of another. This is an equi-join whose cost scales with
the number of items, even if a third of all sequences are identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from tallytrace.operators.ordering import Ordering, position, running_aggregate
from tallytrace.storage import checkpoint_dataframe, materialize_as_parquet

_HASH_HALVES = ("low", "high")
_FINGERPRINT_COLUMNS = ["length", *_HASH_HALVES]


def find_prefix_duplicates(
    items: DataFrame, key: str, number_col: str, fields: Sequence[str]
) -> DataFrame:
    """Return sequences that are a prefix of a longer one or an exact duplicate of one with a lower key.

    ``key`` identifies the sequence, ``number_col`` orders its items, and ``fields`` are compared with
    null-safe equality. Each row has the sequence's ``length`` and the key (``cover``) and length
    (``cover_length``) of the longest sequence that starts with it. Ties go to the lowest key.
    """
    # Hashing skips nulls, so include a null flag for each field.
    hash_inputs = [*fields, *(isnull(field) for field in fields)]
    hashed = items.select(
        key,
        number_col,
        *(xxhash64(lit(half), *hash_inputs).alias(half) for half in _HASH_HALVES),
    )

    ordering = Ordering.numbered(items, [key], number_col)
    numbered = ordering.with_columns(
        hashed.join(_candidates(hashed, key, number_col), key, "left_semi"),
        length=position(),
    )
    running_hashes = ordering.with_columns(
        numbered,
        **{
            half: running_aggregate(bit_xor, xxhash64("length", half))
            for half in _HASH_HALVES
        },
    )
    prefixes = checkpoint_dataframe(running_hashes.select(key, *_FINGERPRINT_COLUMNS))

    sequences = materialize_as_parquet(
        prefixes.groupBy(key).agg(
            *(max_by(name, "length").alias(name) for name in _FINGERPRINT_COLUMNS)
        )
    )
    longest_matches = (
        prefixes.join(
            sequences.select(*_FINGERPRINT_COLUMNS).distinct(), _FINGERPRINT_COLUMNS
        )
        .join(sequences.select(key, col("length").alias("cover_length")), key)
        .groupBy(*_FINGERPRINT_COLUMNS)
        .agg(
            min_by(key, struct(-col("cover_length"), key)).alias("cover"),
            F.max("cover_length").alias("cover_length"),
        )
    )
    duplicates = sequences.join(longest_matches, _FINGERPRINT_COLUMNS).filter(
        col(key) != col("cover")
    )
    return duplicates.select(key, "length", "cover", "cover_length")


def _candidates(hashed: DataFrame, key: str, number_col: str) -> DataFrame:
    """Return the keys of sequences that share their first item with another. Only these can be in a prefix match."""
    first_hashes = checkpoint_dataframe(
        hashed.groupBy(key).agg(min_by(_HASH_HALVES[0], number_col).alias("opening"))
    )
    shared_hashes = first_hashes.groupBy("opening").count().filter(col("count") > 1)
    return materialize_as_parquet(
        first_hashes.join(shared_hashes, "opening", "left_semi").select(key)
    )
