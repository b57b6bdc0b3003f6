"""Rank machines by anomaly score to prioritize inspections.

Each machine gets a rate for four anomaly signals, with the whole fleet as the baseline. A signal's score is
the negative log of the fraction of machines with an equal or higher rate, and the scores are summed
(ECOD; Li et al., 2022). This needs no labels or manual thresholds, and no single signal dominates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log,
    min_by,
    struct,
    when,
)

from tallytrace.functions.messages import is_vote
from tallytrace.functions.parsing import integer
from tallytrace.operators.ordering import Ordering, position
from tallytrace.operators.quantiles import cumulative_histogram
from tallytrace.operators.relational import union_all
from tallytrace.plans.deliveries import with_state
from tallytrace.plans.log_quality import compute_clock_deltas
from tallytrace.plans.machines import find_section_mismatches
from tallytrace.plans.pairs import FastVoteRule, pair_events_by_file
from tallytrace.storage import checkpoint_dataframe, materialize_as_parquet
from tallytrace.vocabulary import VOTING_PROGRAM

# Maps each anomaly signal to the count column used as the denominator of its rate.
SIGNAL_DENOMINATORS = {
    "fast_votes": "pairs",
    "clock_jumps": "lines",
    "errors": "lines",
    "mismatched_votes": "votes",
}

# Added to every rate's denominator, so a single anomaly in a short log has little effect.
_SMOOTHING_PSEUDOCOUNT = 20
_ZERO_RATE_BUCKET = -10_000
_MAX_BALLOT_PAUSE_SEC = 12 * 3600
_ALL_DATES_RULE = FastVoteRule(since=date.min)


def rank_machine_anomalies(
    lines: DataFrame, files: DataFrame, registry_rows: DataFrame
) -> DataFrame:
    """Rank the machine codes in the logs, with ``rank`` 1 the most anomalous. Unparseable codes share one row."""
    return rank_by_anomaly_score(compute_anomaly_signals(lines, files, registry_rows))


def compute_anomaly_signals(
    lines: DataFrame,
    files: DataFrame,
    registry_rows: DataFrame,
    rule: FastVoteRule = _ALL_DATES_RULE,
) -> DataFrame:
    """Compute each machine code's signal counts, their denominators, and the most common state among its logs."""
    machine_code = integer("codigo_urna").alias("codigo_urna")
    file_counts = lines.groupBy(machine_code, "file_id").agg(
        count("*").alias("lines"),
        count_if(is_vote()).alias("votes"),
        count_if(col("log_level") == "ERRO").alias("errors"),
    )
    fast_vote_flags = pair_events_by_file(lines, rule).select(
        "codigo_urna",
        lit(1).alias("pairs"),
        rule.is_fast().cast("int").alias("fast_votes"),
    )
    is_forward_jump = (col("acao") == VOTING_PROGRAM) & (
        col("back_sec") < -_MAX_BALLOT_PAUSE_SEC
    )
    clock_jumps = (
        compute_clock_deltas(lines, keep=["codigo_urna", "acao"])
        .filter((col("back_sec") > 0) | is_forward_jump)
        .select(machine_code, lit(1).alias("clock_jumps"))
    )
    mismatches = find_section_mismatches(lines, registry_rows).select(
        "codigo_urna", col("votes").alias("mismatched_votes")
    )
    count_cols = ["lines", "votes", "pairs", *SIGNAL_DENOMINATORS]
    return (
        union_all(
            [with_state(file_counts, files), fast_vote_flags, clock_jumps, mismatches]
        )
        .groupBy("codigo_urna", "sg_uf")
        .agg(
            count("file_id").alias("logs"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .groupBy("codigo_urna")
        .agg(
            min_by("sg_uf", struct(isnull("sg_uf"), -col("logs"), "sg_uf")).alias(
                "sg_uf"
            ),
            *(F.sum(name).alias(name) for name in ["logs", *count_cols]),
        )
        .fillna(0, count_cols)
    )


def rank_by_anomaly_score(signals: DataFrame) -> DataFrame:
    """Score and rank the output of ``compute_anomaly_signals``.

    ``main_sign`` is the signal that contributes most to the score, or null if the score is 0.
    """
    machines = checkpoint_dataframe(signals)
    rate_buckets = machines.select(
        explode(
            create_map(
                *(
                    expr
                    for signal in SIGNAL_DENOMINATORS
                    for expr in (lit(signal), _rate_bucket(signal))
                )
            )
        )
    )
    upper_tail_count = col("total") - col("up_to") + col("weight")
    bucket_scores = materialize_as_parquet(
        cumulative_histogram(rate_buckets, ["key"], "value").withColumn(
            "rarity", log(col("total") / upper_tail_count)
        )
    )
    for signal in SIGNAL_DENOMINATORS:
        signal_scores = bucket_scores.filter(col("key") == signal).select(
            "value", col("rarity").alias(f"{signal}_score")
        )
        machines = machines.withColumn("value", _rate_bucket(signal)).join(
            signal_scores, "value"
        )

    score = sum(col(f"{signal}_score") for signal in SIGNAL_DENOMINATORS)
    top_signal = greatest(
        *(
            struct(col(f"{signal}_score").alias("by"), lit(signal).alias("sign"))
            for signal in SIGNAL_DENOMINATORS
        )
    )
    scored = machines.withColumns(
        {
            "score": score,
            "lead": -score,
            "main_sign": when(score > 0, top_signal["sign"]),
        }
    )
    ranked = Ordering.sampled(scored, [], ["lead", "codigo_urna"]).with_columns(
        scored, rank=position()
    )
    return ranked.select(
        "rank",
        "codigo_urna",
        "score",
        "main_sign",
        *signals.drop("codigo_urna").columns,
    )


def _rate_bucket(signal: str) -> Column:
    """Bucket the signal's rate in 1% log-scale steps to bound the histogram size. Zero maps to the lowest bucket."""
    rate = col(signal) / (col(SIGNAL_DENOMINATORS[signal]) + _SMOOTHING_PSEUDOCOUNT)
    return when(col(signal) > 0, floor(log(rate) * 100)).otherwise(_ZERO_RATE_BUCKET)
