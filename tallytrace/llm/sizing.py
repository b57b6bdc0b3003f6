"""Choose task counts, broadcast joins and salting from row counts. These choices affect the plan, never the result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tallytrace.storage import materialize_as_parquet

BROADCAST_ROWS_SETTING = "spark.tallytrace.broadcastRows"
ROWS_PER_SALT_SETTING = "spark.tallytrace.rowsPerSalt"

# About 64 MB as a hash table of ids.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_ROWS_PER_SALT = 256

# Maximum number of tasks per stage. Beyond this, each task processes more rows instead.
MAX_TASKS = 200_000

# Maximum number of keys salted per join, so any key past the limit has less than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 4096


def num_parts(num_rows: int, rows_per_part: int) -> int:
    """Return the number of partitions needed to hold ``num_rows`` rows, at least one."""
    return max(1, -(-num_rows // rows_per_part))


def num_tasks(num_rows: int, rows_per_task: int) -> int:
    return min(num_parts(num_rows, rows_per_task), MAX_TASKS)


def explode_range(count: Column | int) -> Column:
    """Explode a row into one row per integer from 0 to ``count - 1``. ``count`` must be at least 1."""
    return explode(sequence(lit(0), lit(count).cast("long") - 1))


def sample_by_lowest_hash(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Sample the ``size`` rows with the lowest 64-bit hashes, prefiltering so only a few times that many are sorted."""
    fraction = min((2 * size + 100) / max(df.count(), 1), 1)
    return df.filter(hash_col / 2.0**64 + 0.5 <= fraction).orderBy(hash_col).limit(size)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow table of ids or names, and add a broadcast hint if it is within the session's row threshold.

    Broadcasting avoids shuffling the text on the other side of a join. Above the threshold, both sides are shuffled.
    """
    return broadcast(df) if _is_broadcastable(df) else df


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow, materialized lookup table with one row per key.

    Uses a broadcast join if the table is within the row threshold, otherwise ``salted_join``.
    """
    return (
        df.join(broadcast(lookup), list(keys), how)
        if _is_broadcastable(lookup)
        else salted_join(df, lookup, keys, how)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to a table with few rows per key, salting hot keys to avoid skew.

    The rows of ``df`` for a hot key are spread across several salts, and the matching ``lookup`` rows are
    replicated to each salt. ``sizes`` optionally provides a precomputed row ``count`` per key.
    """
    rows_per_salt = _get_int_conf(df, ROWS_PER_SALT_SETTING, DEFAULT_ROWS_PER_SALT)
    sizes = df.groupBy(*keys).count() if sizes is None else sizes
    hot_key_counts = (
        sizes.filter(col("count") > rows_per_salt)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys = materialize_as_parquet(
        hot_key_counts.select(
            *keys,
            least(ceil(col("count") / rows_per_salt), lit(_MAX_SALTS)).alias("_salts"),
        )
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(broadcast(hot_keys), list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    # Rows with a null join key never match, so they can take any salt.
    num_salts = when(isnull(keys[0]), _MAX_SALTS).otherwise(col("_salts"))
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    row_salt = when(num_salts.isNull(), 0).otherwise(
        pmod(xxhash64(*atomic_cols), num_salts)
    )
    exploded_salts = explode_range(coalesce("_salts", lit(1)))
    return (
        add_salt(df, row_salt)
        .join(add_salt(lookup, exploded_salts), [*keys, "_salt"], how)
        .drop("_salt")
    )


def with_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add the per-key ``count`` and aggregates to each row. Unlike a window function, this splits hot keys across tasks."""
    summary = materialize_as_parquet(
        df.groupBy(key).agg(F.count("*").alias("count"), *aggregates)
    )
    return salted_join(df, summary, [key], sizes=summary)


def _is_broadcastable(df: DataFrame) -> bool:
    return df.count() <= _get_int_conf(
        df, BROADCAST_ROWS_SETTING, DEFAULT_BROADCAST_ROWS
    )


def _get_int_conf(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))
