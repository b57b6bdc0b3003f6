"""Turnout metrics by time and location."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from tallytrace.functions.messages import is_vote
from tallytrace.functions.parsing import (
    truncate_to_hour,
    parse_log_timestamp,
    evaluate_once,
    second_of_day,
    seconds_between,
)
from tallytrace.operators.intervals import peak_concurrency
from tallytrace.operators.ordering import previous_non_null
from tallytrace.operators.quantiles import cumulative_histogram
from tallytrace.plans.deliveries import with_state
from tallytrace.plans.pairs import clock_order
from tallytrace.plans.votes import (
    line_order,
    build_vote_records,
    extract_votes_with_headers,
)
from tallytrace.vocabulary import VOTING_PROGRAM

POLLS_OPEN = timedelta(hours=8)
POLLS_CLOSE = timedelta(hours=17)


def extract_vote_times(lines: DataFrame) -> DataFrame:
    """Return counted votes with a valid timestamp. Also supports streaming DataFrames."""
    votes = lines.filter(is_vote()).select(
        "file_id",
        "line_no",
        evaluate_once(parse_log_timestamp("data_hora")).alias("data_hora"),
    )
    return votes.filter(col("data_hora").isNotNull())


def compare_turns(lines: DataFrame) -> DataFrame:
    """Compare each section's first- and second-round vote counts, deduplicating redelivered votes."""
    section_keys = ("municipio", "zona", "secao")
    dedup_keys = ("data_hora", "codigo_urna", "codigo_verificacao")
    return (
        extract_votes_with_headers(lines, ["turno", *section_keys])
        .filter((col("acao") == VOTING_PROGRAM) & col("turno").isin("1", "2"))
        .dropna(subset=section_keys)
        .select("turno", *section_keys, *dedup_keys)
        .distinct()
        .groupBy(*section_keys)
        .agg(*(count_if(col("turno") == turn).alias(f"votes_{turn}") for turn in "12"))
        .withColumn("turnout_ratio", try_divide("votes_2", "votes_1"))
    )


def count_hourly_votes_by_state(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Count votes per state and hour, with the running total and cumulative share for each day."""
    hourly_file_counts = (
        extract_vote_times(lines)
        .groupBy("file_id", truncate_to_hour("data_hora").alias("hour_start"))
        .count()
    )
    counts_with_state = with_state(hourly_file_counts, files).withColumn(
        "day", col("hour_start").cast("date")
    )
    return cumulative_histogram(
        counts_with_state, ["sg_uf", "day"], "hour_start", weight="count"
    ).select(
        "sg_uf",
        "hour_start",
        col("weight").alias("votes"),
        col("up_to").alias("running_votes"),
        (col("up_to") / col("total")).alias("day_share"),
    )


def summarize_voting_hours(
    lines: DataFrame,
    open_time: timedelta = POLLS_OPEN,
    close_time: timedelta = POLLS_CLOSE,
) -> DataFrame:
    """Summarize votes per log and day: first and last vote, longest gap, and count outside polling hours."""
    votes = extract_vote_times(lines).withColumn(
        "vote_date", col("data_hora").cast("date")
    )
    time_ordering = clock_order(line_order(lines), votes).within("vote_date")
    in_polling_hours = second_of_day("data_hora").between(
        open_time.total_seconds(), close_time.total_seconds()
    )
    return (
        time_ordering.with_columns(votes, previous=previous_non_null("data_hora"))
        .groupBy("file_id", "vote_date")
        .agg(
            count("*").alias("votes"),
            F.min("data_hora").alias("first_vote_at"),
            F.max("data_hora").alias("last_vote_at"),
            F.max(seconds_between("previous", "data_hora")).alias("longest_pause_sec"),
            count_if(~in_polling_hours).alias("outside_hours"),
        )
    )


def compute_peak_load(lines: DataFrame) -> DataFrame:
    """Compute the peak number of sections serving voters concurrently, and its time, per polling place and round."""
    polling_place_keys = ("turno", "municipio", "zona", "local_votacao")
    votes = (
        build_vote_records(lines, [*polling_place_keys, "secao"])
        .filter(col("total_sec") > 0)
        .dropna(subset=[*polling_place_keys, "secao"])
    )
    peaks = peak_concurrency(
        votes, polling_place_keys, member="secao", start="inicio_voto", end="fim_voto"
    )
    return peaks.withColumnsRenamed({"members": "sections", "peak": "peak_sections"})
