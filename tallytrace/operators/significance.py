"""Significance testing with correction for multiple comparisons.

Test results are expressed as surprisal, the negative log p-value, because very small p-values underflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, log, when

from tallytrace.operators.ordering import Ordering, running_aggregate
from tallytrace.storage import materialize_as_parquet


def binomial_tail_surprisal(successes: Column, trials: Column, rate: Column) -> Column:
    """Return the upper-tail binomial surprisal of ``successes``, or 0 if the observed rate is at most ``rate``.

    Uses the Chernoff bound for independent trials, which never overstates significance.
    """
    failures = trials - successes
    success_term = successes * log(successes / (trials * rate))
    failure_term = when(
        failures > 0, failures * log(failures / (trials * (1 - rate)))
    ).otherwise(0.0)
    return when(successes / trials > rate, success_term + failure_term).otherwise(0.0)


def filter_significant(
    tests: DataFrame, surprisal_col: str, false_share: float
) -> DataFrame:
    """Return the significant tests, controlling the false discovery rate at ``false_share``.

    Uses the Benjamini-Hochberg procedure (1995): sort the m tests by p-value and keep all up to the last one
    with p <= ``false_share`` * rank / m. Only p-values up to ``false_share`` can pass, so only those are ranked.
    """
    tests = materialize_as_parquet(tests)
    p_value = exp(-col(surprisal_col))
    p_value_counts = materialize_as_parquet(
        tests.filter(p_value <= false_share).groupBy(p_value.alias("p_value")).count()
    )
    ranked = Ordering.sampled(p_value_counts, [], ["p_value"]).with_columns(
        p_value_counts, rank=running_aggregate(F.sum, "count")
    )
    passing = ranked.filter(col("p_value") * tests.count() <= col("rank") * false_share)
    return tests.filter(p_value <= passing.select(F.max("p_value")).scalar())
