"""Analyze the machine codes in the logs and reconcile them with the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    struct,
    when,
)

from tallytrace.functions.messages import is_vote
from tallytrace.functions.parsing import (
    truncate_text_to_hour,
    integer,
    parse_log_timestamp,
    evaluate_once,
    seconds_between,
)
from tallytrace.operators.as_of import count_as_of
from tallytrace.operators.ordering import (
    Ordering,
    next_value,
    previous_non_null,
    running_aggregate,
)
from tallytrace.operators.relational import label_join_side
from tallytrace.plans import registry
from tallytrace.plans.votes import SECTION_HEADERS, extract_section_votes
from tallytrace.storage import checkpoint_dataframe, materialize_as_parquet

# 2^14 registers give a standard error below one percent.
_HLL_LG_CONFIG_K = 14


def find_shared_codes(lines: DataFrame) -> DataFrame:
    """Find machine codes with votes in multiple sections. The fast-vote report mixes those sections' events."""
    return (
        extract_section_votes(lines)
        .groupBy("codigo_urna", "file_id", *SECTION_HEADERS)
        .count()
        .groupBy("codigo_urna")
        .agg(
            count_distinct(*SECTION_HEADERS).alias("sections"),
            count_distinct("municipio").alias("municipalities"),
            count_distinct("file_id").alias("files"),
            F.sum("count").alias("votes"),
        )
        .filter(col("sections") > 1)
    )


def find_machine_handovers(lines: DataFrame) -> DataFrame:
    """Find machine changes between consecutive votes in the same section and election round.

    Each row is a run of consecutive ``votes`` on one machine, ordered by time and then by code. ``pause_sec`` is
    the gap from the previous machine's last vote to the run's first vote, and is never negative. If the previous
    machine also has the next run, ``previous_away_sec`` is the gap between its votes. Machines used concurrently
    produce a handover whenever their votes interleave, so they appear as many short runs with short gaps.
    """
    section_keys = ("turno", *SECTION_HEADERS)
    timestamped_votes = extract_section_votes(lines, section_keys).filter(
        col("data_hora").isNotNull()
    )
    vote_counts = materialize_as_parquet(
        timestamped_votes.groupBy(*section_keys, "data_hora", "codigo_urna").count()
    )
    time_order = Ordering.sampled(
        vote_counts, section_keys, ["data_hora", "codigo_urna"]
    )
    lagged_votes = time_order.with_columns(
        vote_counts,
        previous_machine=previous_non_null("codigo_urna"),
        previous_at=previous_non_null("data_hora"),
    )
    is_handover = col("codigo_urna") != col("previous_machine")
    runs = (
        time_order.with_columns(
            lagged_votes, stint=running_aggregate(F.sum, is_handover.cast("int"))
        )
        .filter(col("stint") > 0)
        .groupBy(*section_keys, "stint", "codigo_urna")
        .agg(
            F.sum("count").alias("votes"),
            F.min("data_hora").alias("data_hora"),
            F.max(when(is_handover, col("previous_machine"))).alias("previous_machine"),
            F.min("previous_at").alias("previous_at"),
        )
    )
    previous_machine_resumes = col("next.codigo_urna") == col("previous_machine")
    return time_order.with_columns(
        materialize_as_parquet(runs),
        next=next_value(struct("codigo_urna", "data_hora")),
    ).select(
        *section_keys,
        "codigo_urna",
        "votes",
        col("data_hora").alias("first_vote_at"),
        "previous_machine",
        seconds_between("previous_at", "data_hora").alias("pause_sec"),
        when(
            previous_machine_resumes, seconds_between("previous_at", "next.data_hora")
        ).alias("previous_away_sec"),
    )


def reconcile_machines(lines: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """Return every machine in the logs or any registry version, with a status showing which sources contain it."""
    log_machines = (
        lines.groupBy("codigo_urna", "file_id")
        .agg(count_if(is_vote()).alias("votes"))
        .groupBy(integer("codigo_urna").alias("codigo_urna"))
        .agg(count_distinct("file_id").alias("files"), F.sum("votes").alias("votes"))
    )
    registry_machines = registry_rows.groupBy(
        integer(registry.MACHINE_COLUMN).alias("codigo_urna")
    ).agg(count_distinct("issued_at").alias("issues"))
    status = label_join_side(
        col("files") > 0, col("issues") > 0, "log_only", "registry_only"
    )
    return (
        log_machines.join(registry_machines, "codigo_urna", "full")
        .filter(col("codigo_urna").isNotNull())
        .fillna(0, ["files", "votes", "issues"])
        .select("codigo_urna", status.alias("status"), "files", "votes", "issues")
    )


def find_section_mismatches(lines: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """Count votes whose section had a different machine, or none, in the registry as of the vote time."""
    votes = extract_section_votes(lines).filter(col("data_hora").isNotNull())
    assignments = registry.select_complete_rows(
        registry_rows, *registry.SECTION_KEYS, "issued_at", registry.MACHINE_COLUMN
    ).toDF(*SECTION_HEADERS, "data_hora", "expected_machine")
    return (
        count_as_of(
            votes,
            assignments,
            SECTION_HEADERS,
            time="data_hora",
            value="expected_machine",
        )
        .filter(~col("codigo_urna").eqNullSafe(col("expected_machine")))
        .withColumnRenamed("count", "votes")
    )


def estimate_active_machines(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct machines per hour, per day (null hour) and overall (null date and hour).

    A log repeats its machine code on every line, so lines are pre-aggregated by raw hour and code before
    parsing or sketching. HLL sketches are built only per hour, then merged for the daily and overall estimates.
    """
    parsed_fields = struct(
        parse_log_timestamp("hour").alias("hour"),
        integer("codigo_urna").alias("machine"),
    )
    return (
        lines.groupBy(truncate_text_to_hour("data_hora").alias("hour"), "codigo_urna")
        .count()
        .select(evaluate_once(parsed_fields).alias("typed"), "count")
        .select("typed.*", "count")
        .dropna()
        .groupBy(
            col("hour").cast("date").alias("log_date"), hour("hour").alias("log_hour")
        )
        .agg(
            F.sum("count").alias("lines"),
            hll_sketch_agg("machine", _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .rollup("log_date", "log_hour")
        .agg(
            F.sum("lines").alias("lines"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("machines"),
        )
    )


def find_heavy_hitter_codes(lines: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find raw machine codes that account for at least ``min_share`` of the lines with a non-null code.

    A log repeats its code on every line, so map-side aggregation leaves about one row per log to shuffle.
    This is as cheap as a sketch and gives exact counts.
    """
    counts = checkpoint_dataframe(
        lines.filter(col("codigo_urna").isNotNull()).groupBy("codigo_urna").count()
    )
    total = counts.select(F.sum("count")).scalar()
    return counts.select(
        "codigo_urna", col("count").alias("estimated_lines"), total.alias("total_lines")
    ).filter(col("estimated_lines") >= col("total_lines") * min_share)
