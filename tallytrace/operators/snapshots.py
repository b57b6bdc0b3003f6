"""Change detection between consecutive snapshots of a set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, when

from tallytrace.storage import materialize_as_parquet


def diff_snapshots(
    entries: DataFrame,
    snapshot_pairs: DataFrame,
    series_keys: Sequence[str],
    snapshot_col: str,
    previous_col: str,
) -> DataFrame:
    """Return the entries found in only one snapshot of each pair, with ``change`` set to ``added`` or ``removed``.

    ``series_keys`` and ``snapshot_col`` identify a snapshot, and ``previous_col`` in ``snapshot_pairs`` identifies
    its predecessor in the series. Entries must be distinct. Each counts +1 in a pair's current snapshot and -1
    in its previous snapshot, so unchanged entries sum to zero.
    """
    signed_snapshots = snapshot_pairs.select(
        "*",
        stack(lit(2), snapshot_col, lit(1), previous_col, lit(-1)).alias(
            "_side", "_sign"
        ),
    )
    return (
        entries.withColumnRenamed(snapshot_col, "_side")
        .join(materialize_as_parquet(signed_snapshots), [*series_keys, "_side"])
        .groupBy(
            *snapshot_pairs.columns,
            *(name for name in entries.columns if name not in snapshot_pairs.columns),
        )
        .agg(F.sum("_sign").alias("_sign"))
        .filter(col("_sign") != 0)
        .withColumn("change", when(col("_sign") > 0, "added").otherwise("removed"))
        .drop("_sign")
    )
