"""Exact quantiles for low-cardinality values, such as durations in whole seconds.

Rows are pre-aggregated to counts per distinct value before any shuffle. Each group's window then
holds a histogram whose size is independent of the row count, so hot keys cost no more than others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return one row per group and value with its ``weight``, inclusive cumulative weight (``up_to``) and group ``total``."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    return (
        df.groupBy(*keys, value_col)
        .agg((F.sum(weight) if weight else count("*")).alias("weight"))
        .withColumns(
            {
                "up_to": F.sum("weight").over(
                    window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
                ),
                "total": F.sum("weight").over(
                    window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's row count (``total``) and one nearest-rank percentile column per entry in ``percentiles``."""
    return (
        cumulative_histogram(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.max("total").alias("total"),
            *(
                F.min(
                    when(
                        col("up_to") * 100 >= col("total") * percentile, col(value_col)
                    )
                ).alias(name)
                for name, percentile in percentiles.items()
            ),
        )
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return each group's row count (``total``) and ``median``, averaging the two middle values for an even count.

    ``weight`` optionally names a column of frequency weights.
    """
    lower = F.min(when(col("up_to") * 2 >= col("total"), col(value_col)))
    upper = F.min(when(col("up_to") * 2 > col("total"), col(value_col)))
    return (
        cumulative_histogram(df, keys, value_col, weight)
        .groupBy(*keys)
        .agg(F.max("total").alias("total"), ((lower + upper) / 2).alias("median"))
    )
