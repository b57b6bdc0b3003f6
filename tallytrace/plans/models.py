"""Statistical models of vote timing, fitted across all logs."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expm1,
    greatest,
    hour,
    lit,
    log1p,
    percentile_approx,
    rint,
)

from tallytrace.operators.clustering import k_means
from tallytrace.operators.effects import median_effects, median_polish, apply_effects
from tallytrace.operators.relational import union_all
from tallytrace.plans.pairs import SECOND_TURN_RULE, FastVoteRule, pair_events_by_file
from tallytrace.plans.votes import get_valid_duration_votes
from tallytrace.storage import materialize_as_parquet

# Inclusive upper bounds, in seconds, of the gap buckets in a log's timing profile.
PROFILE_BUCKET_BOUNDS = (5, 15, 30, 60)

# Vote duration predictors, coarse to fine, each with the vote count at which a group's effect is shrunk
# by half. Votes from one machine are correlated, so small locations need stronger shrinkage.
PREDICTORS = (
    (("turno",), 1),
    (("turno", "mod_urna"), 20),
    (("hour",), 300),
    (("municipio", "zona"), 40),
    (("municipio", "zona", "local_votacao"), 300),
)


def fit_model_and_zone_effects(lines: DataFrame, num_iterations: int = 5) -> DataFrame:
    """Decompose vote duration into machine ``model`` and ``zone`` effects, in seconds, using median polish."""
    votes = get_valid_duration_votes(lines, ["mod_urna", "municipio", "zona"]).select(
        col("mod_urna").alias("model"),
        concat("municipio", lit(":"), "zona").alias("zone"),
        "total_sec",
    )
    return union_all(
        effects.select(lit(factor), factor, "total", "effect").toDF(
            "kind", "name", "votes", "effect_sec"
        )
        for factor, effects in median_polish(
            votes.dropna(), "model", "zone", "total_sec", num_iterations
        ).items()
    )


def build_timing_profiles(
    lines: DataFrame, min_pairs: int = 10, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Compute the share of gaps in each bucket for every log with at least ``min_pairs`` pairs."""
    gap = col("tempo_sec")
    buckets = {
        f"share_{high}": gap.between(low + 1, high)
        for low, high in pairwise((-1, *PROFILE_BUCKET_BOUNDS))
    }
    buckets["share_more"] = gap > PROFILE_BUCKET_BOUNDS[-1]
    shares = (
        (count_if(in_bucket) / count("*")).alias(name)
        for name, in_bucket in buckets.items()
    )
    profiles = (
        pair_events_by_file(lines, rule)
        .groupBy("file_id")
        .agg(count("*").alias("pairs"), *shares)
    )
    return profiles.filter(col("pairs") >= min_pairs).drop("pairs")


def cluster_timing_profiles(
    lines: DataFrame, num_clusters: int = 4, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Cluster logs by timing profile using k-means. Cluster 0 has the largest share of fast votes."""
    profiles = build_timing_profiles(lines, rule=rule)
    return k_means(profiles, profiles.drop("file_id").columns, num_clusters)


def predict_durations(lines: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Return each vote that has a valid duration with its prediction. ``held_out`` logs are excluded from training.

    Effects are multiplicative, so the model is additive in log duration, with each predictor fitted to
    the residuals of the previous ones. A null or unseen header value contributes no effect.
    """
    votes = materialize_as_parquet(
        get_valid_duration_votes(
            lines, ["turno", "mod_urna", "municipio", "zona", "local_votacao"]
        )
        .withColumns(
            {
                "hour": hour("inicio_voto"),
                "held_out": col("file_id") % holdout_modulus == 0,
            }
        )
        .drop("inicio_voto", "fim_voto", "tempo", "tempo_seg")
    )
    is_training = ~col("held_out")
    intercept = (
        votes.filter(is_training)
        .select(log1p(percentile_approx("total_sec", 0.5)))
        .first()[0]
    )
    fitted = votes.withColumn("fit", lit(intercept or 0.0))
    # Round log residuals to 0.01 (about 1%) to keep the histogram used for each median small.
    residual = rint((log1p("total_sec") - col("fit")) * 100) / 100
    for keys, prior_rows in PREDICTORS:
        training = fitted.filter(is_training).withColumn("residual", residual)
        fitted = apply_effects(
            fitted,
            "fit",
            median_effects(training, keys, "residual", prior_rows=prior_rows),
            sign=1,
        )
    return fitted.select(
        "file_id",
        "line_no",
        col("total_sec").alias("duration_sec"),
        "held_out",
        greatest(expm1("fit"), lit(0.0)).alias("predicted_sec"),
    )
