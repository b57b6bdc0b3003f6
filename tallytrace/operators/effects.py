"""Estimate additive effects using medians, which are robust to outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallytrace.operators.quantiles import exact_median
from tallytrace.operators.relational import join_null_safe
from tallytrace.storage import materialize_as_parquet


def median_effects(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: str | None = None,
    prior_rows: int = 0,
) -> DataFrame:
    """Compute and materialize each group's row count (``total``) and median value (``effect``).

    ``prior_rows`` shrinks the effect towards zero, as if the group had that many extra rows with no effect.
    """
    shrinkage_factor = col("total") / (col("total") + prior_rows)
    medians = exact_median(df, keys, value_col, weight)
    return materialize_as_parquet(
        medians.select(
            *keys, "total", (col("median") * shrinkage_factor).alias("effect")
        )
    )


def apply_effects(
    df: DataFrame, column: str, effects: DataFrame, sign: int
) -> DataFrame:
    """Add each row's group effect to ``column``, or subtract it if ``sign`` is -1. Unseen groups have zero effect."""
    effects = effects.drop("total")
    joined = join_null_safe(df, effects, effects.drop("effect").columns, "left")
    return joined.withColumn(
        column, col(column) + sign * coalesce("effect", lit(0.0))
    ).drop("effect")


def median_polish(
    df: DataFrame,
    first_factor: str,
    second_factor: str,
    value_col: str,
    iterations: int,
) -> dict[str, DataFrame]:
    """Estimate the effects of two factors by Tukey's median polish, alternately fitting each to the other's residuals."""
    cells = materialize_as_parquet(
        df.groupBy(first_factor, second_factor, value_col).count()
    )
    effects: dict[str, DataFrame] = {}
    for factor, other in [
        (first_factor, second_factor),
        (second_factor, first_factor),
    ] * iterations:
        residuals = (
            apply_effects(cells, value_col, effects[other], sign=-1)
            if other in effects
            else cells
        )
        effects[factor] = median_effects(residuals, [factor], value_col, weight="count")
    return effects
