"""Bitmaps of row numbers, packed into 64-bit words so they are small enough to filter a large table without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
)

from tallytrace.operators.partitioning import broadcast_if_small


def word_index(number_col: str) -> Column:
    return shiftright(col(number_col).cast("bigint"), 6)


def bit_mask(number_col: str) -> Column:
    return _shift_bits("shiftleft", 1, pmod(number_col, 64))


def build_bitmap(
    ranges: DataFrame, keys: Sequence[str], first_col: str, last_col: str
) -> DataFrame:
    """Encode the inclusive ranges ``first_col`` to ``last_col`` as one ``bits`` value per group and ``word``."""
    word_start = col("word") * 64
    start_mask = _shift_bits(
        "shiftleft", -1, greatest(col(first_col) - word_start, lit(0))
    )
    end_mask = _shift_bits(
        "shiftrightunsigned", -1, greatest(word_start + 63 - col(last_col), lit(0))
    )
    return (
        ranges.withColumn(
            "word", explode(sequence(word_index(first_col), word_index(last_col)))
        )
        .groupBy(*keys, "word")
        .agg(bit_or(start_mask.bitwiseAND(end_mask)).alias("bits"))
    )


def join_bitmap(
    df: DataFrame, bitmap: DataFrame, keys: Sequence[str], number_col: str, how: str
) -> DataFrame:
    """Keep rows whose ``number_col`` is set (``left_semi``) or unset (``left_anti``) in a materialized bitmap."""
    renamed = bitmap.select(
        *(col(name).alias(f"_set_{name}") for name in [*keys, "word", "bits"])
    )
    is_set = (word_index(number_col) == col("_set_word")) & (
        bit_mask(number_col).bitwiseAND(col("_set_bits")) != 0
    )
    return df.join(
        broadcast_if_small(renamed),
        [*(col(key) == col(f"_set_{key}") for key in keys), is_set],
        how,
    )


def _shift_bits(function_name: str, value: int, num_bits: Column) -> Column:
    return call_function(function_name, lit(value).cast("bigint"), num_bits.cast("int"))
