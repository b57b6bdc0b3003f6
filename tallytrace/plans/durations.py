"""Vote duration statistics by location and machine model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    avg,
    col,
    count,
    desc,
    inline,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from tallytrace.functions.messages import header_value, is_header
from tallytrace.functions.parsing import parse_log_timestamp, seconds_between
from tallytrace.operators.ordering import forward_fill, previous_non_null
from tallytrace.operators.quantiles import exact_median, exact_percentiles
from tallytrace.operators.relational import join_null_safe, rollup_by_depth
from tallytrace.plans.votes import line_order, get_valid_duration_votes
from tallytrace.storage import checkpoint_dataframe, materialize_as_parquet
from tallytrace.vocabulary import COUNTED_MESSAGE, ENABLED_MESSAGE, WAITING_MESSAGE

TURN_SECTION_KEYS = ("turno", "municipio", "zona", "secao")
TURN_MODEL_KEYS = ("turno", "mod_urna")


def rollup(lines: DataFrame) -> DataFrame:
    """Roll up vote counts and total, mean and maximum duration by turn, municipality, zone and section."""
    section_stats = (
        get_valid_duration_votes(lines, TURN_SECTION_KEYS)
        .groupBy(*TURN_SECTION_KEYS)
        .agg(
            count("*").alias("count"),
            F.sum("total_sec").alias("seconds"),
            F.max("total_sec").alias("longest"),
        )
    )
    return rollup_by_depth(
        section_stats,
        TURN_SECTION_KEYS,
        F.sum("count").alias("votes"),
        F.sum("seconds").alias("total_sec"),
        (F.sum("seconds") / F.sum("count")).alias("mean_sec"),
        F.max("longest").alias("max_sec"),
    )


def compute_percentiles_by_model(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact duration percentiles per turn and machine model."""
    percentile_cols = {f"p{percent}_sec": percent for percent in percentiles}
    model_stats = exact_percentiles(
        get_valid_duration_votes(lines, TURN_MODEL_KEYS),
        TURN_MODEL_KEYS,
        "total_sec",
        percentile_cols,
    )
    return model_stats.withColumnRenamed("total", "votes")


def estimate_percentiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate duration percentiles per municipality with a mergeable sketch; relative rank error is about ``1 / accuracy``."""
    approx_percentiles = percentile_approx(
        "total_sec", [percent / 100 for percent in percentiles], accuracy
    )
    return (
        get_valid_duration_votes(lines, ["municipio"])
        .groupBy("municipio")
        .agg(count("*").alias("votes"), approx_percentiles.alias("durations"))
        .select(
            "*",
            inline(arrays_zip(lit(list(percentiles)), "durations")).alias(
                "percentile", "duration_sec"
            ),
        )
        .select("municipio", "percentile", "votes", "duration_sec")
    )


def find_slowest_sections(
    lines: DataFrame, top_n: int = 3, min_votes: int = 10
) -> DataFrame:
    """Find the ``top_n`` sections with the highest median duration per zone and turn."""
    rank_window = Window.partitionBy("turno", "municipio", "zona").orderBy(
        desc("median_sec"), "secao"
    )
    return (
        exact_median(
            get_valid_duration_votes(lines, TURN_SECTION_KEYS).dropna(
                subset=TURN_SECTION_KEYS
            ),
            TURN_SECTION_KEYS,
            "total_sec",
        )
        .withColumnsRenamed({"total": "votes", "median": "median_sec"})
        .filter(col("votes") >= min_votes)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
    )


def find_outlier_files(
    lines: DataFrame, mad_threshold: float = 4, min_votes: int = 10
) -> DataFrame:
    """Find logs whose median duration is an outlier among logs of the same turn and model.

    Outliers are over ``mad_threshold`` median absolute deviations (MAD) from the peer median; MAD is robust to outliers.
    """
    log_medians = checkpoint_dataframe(
        exact_median(
            get_valid_duration_votes(lines, TURN_MODEL_KEYS),
            ["file_id", *TURN_MODEL_KEYS],
            "total_sec",
        )
        .filter(col("total") >= min_votes)
        .select("file_id", *TURN_MODEL_KEYS, col("median").alias("median_sec"))
    )
    deviations = _with_peer_median(
        log_medians, "median_sec", "peer_median_sec"
    ).withColumn("distance", F.abs(col("median_sec") - col("peer_median_sec")))
    mad = col("peer_spread_sec")
    return (
        _with_peer_median(deviations, "distance", "peer_spread_sec")
        .filter((mad > 0) & (col("distance") > mad_threshold * mad))
        .drop("distance")
    )


def compute_phase_durations(lines: DataFrame) -> DataFrame:
    """Compute mean desk and booth seconds per model, for votes with the event sequence waiting, enabled, counted."""
    phases = [WAITING_MESSAGE, ENABLED_MESSAGE, COUNTED_MESSAGE]
    is_phase = col("mensagem").isin(phases)
    phase = array_position(lit(phases), col("mensagem"))
    phase_event = struct(
        phase.alias("phase"), parse_log_timestamp("data_hora").alias("at")
    )
    events = lines.filter(is_phase | is_header(["mod_urna"])).select(
        "file_id",
        "line_no",
        when(is_phase, phase_event).alias("third"),
        header_value("mod_urna").alias("mod_urna"),
    )
    ordering = line_order(lines)
    with_previous = ordering.with_columns(
        events, mod_urna=forward_fill("mod_urna"), second=previous_non_null("third")
    )
    triples = ordering.with_columns(
        with_previous.filter(col("third").isNotNull()),
        first=previous_non_null("second"),
    )

    is_valid_sequence = (
        (col("first.phase") == 1)
        & (col("second.phase") == 2)
        & (col("third.phase") == 3)
    )
    desk_sec = seconds_between("first.at", "second.at")
    booth_sec = seconds_between("second.at", "third.at")
    return (
        triples.filter(is_valid_sequence & (desk_sec >= 0) & (booth_sec >= 0))
        .groupBy("mod_urna")
        .agg(
            count("*").alias("votes"),
            avg(desk_sec).alias("mean_desk_sec"),
            avg(booth_sec).alias("mean_booth_sec"),
        )
    )


def _with_peer_median(logs: DataFrame, value_col: str, output_col: str) -> DataFrame:
    medians = exact_median(logs, TURN_MODEL_KEYS, value_col).select(
        *TURN_MODEL_KEYS, col("median").alias(output_col)
    )
    return join_null_safe(logs, materialize_as_parquet(medians), TURN_MODEL_KEYS)
