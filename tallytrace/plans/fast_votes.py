"""Report machines that often count a vote within seconds of enabling the voter, with supporting analyses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    min_by,
    rank,
    struct,
    when,
)

from tallytrace.functions.messages import is_ballot_event
from tallytrace.operators.ordering import running_aggregate
from tallytrace.operators.quantiles import cumulative_histogram
from tallytrace.operators.relational import join_null_safe
from tallytrace.operators.significance import (
    filter_significant,
    binomial_tail_surprisal,
)
from tallytrace.plans.deliveries import with_state
from tallytrace.plans.pairs import (
    SECOND_TURN_RULE,
    FastVoteRule,
    extract_ballot_events,
    clock_order,
    pair_events_by_file,
    pair_events_by_machine,
    pair_events,
    pair_events_with_headers,
)
from tallytrace.plans.registry import (
    get_latest_machine_locations,
    cast_registry_columns,
)
from tallytrace.plans.votes import FILE_KEYS, line_order
from tallytrace.sources.tables import LOG_FIELDS
from tallytrace.storage import materialize_as_parquet


def count_fast_gaps(
    pairs: DataFrame, keys: Sequence[str], rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Count fast pairs (``ocorrencias``) per group and gap, keeping counts of at least ``rule.min_count``."""
    counts = (
        pairs.filter(rule.is_fast())
        .groupBy(*keys, "tempo_sec")
        .agg(F.count("*").alias("ocorrencias"))
    )
    return counts.filter(col("ocorrencias") >= rule.min_count)


def report_order() -> list[Column]:
    return [desc("ocorrencias"), asc("codigo_urna"), asc("tempo_sec")]


def sort_by_frequency(report: DataFrame) -> DataFrame:
    """Sort the report by descending occurrence count.

    A global sort evaluates its input twice, first to sample the range partition bounds.
    Shuffling the small report beforehand keeps that cheap.
    """
    return report.hint("rebalance").orderBy(report_order())


def count_fast_votes(
    lines: DataFrame,
    rule: FastVoteRule = SECOND_TURN_RULE,
    file_keys: Sequence[str] = FILE_KEYS,
) -> DataFrame:
    """Build the fast-vote report: one row per machine code and fast gap that meets the rule's minimum count."""
    return count_fast_gaps(
        pair_events_by_machine(lines, rule, file_keys), ["codigo_urna"], rule
    )


def count_fast_votes_deduplicated(
    lines: DataFrame, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Build the fast-vote report after deduplicating lines that were delivered more than once.

    A duplicate log doubles the pairs that start and end in the same second, which alone can flag a machine.
    """
    first_occurrence = F.min(struct("file_id", "line_no")).alias("first")
    events = (
        lines.filter(is_ballot_event())
        .groupBy(*LOG_FIELDS)
        .agg(first_occurrence)
        .select("first.*", *LOG_FIELDS)
    )
    return count_fast_votes(
        materialize_as_parquet(events.drop("log_level", "codigo_verificacao")), rule
    )


def with_machine_location(report: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """Add the state, municipality and zone from each machine's latest registry entry to the report."""
    locations = get_latest_machine_locations(cast_registry_columns(registry_rows))
    return report.join(locations, "codigo_urna", "left").select(
        *report.columns, "sg_uf", "cd_municipio", "nr_zona"
    )


def count_fast_votes_per_file(
    lines: DataFrame, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Build the fast-vote report per log file, so shared machine codes and duplicate logs cannot mix events."""
    return (
        pair_events_by_file(lines, rule)
        .groupBy("file_id", when(rule.is_fast(), col("tempo_sec")).alias("tempo_sec"))
        .agg(F.count("*").alias("ocorrencias"))
        .withColumn(
            "file_pairs", F.sum("ocorrencias").over(Window.partitionBy("file_id"))
        )
        .filter(rule.is_fast() & (col("ocorrencias") >= rule.min_count))
        .withColumn("pair_share", col("ocorrencias") / col("file_pairs"))
    )


def sweep_thresholds(
    lines: DataFrame,
    max_gaps: Sequence[int] = (1, 2, 3, 5, 10),
    min_counts: Sequence[int] = (3, 5, 10, 20, 50),
    rule: FastVoteRule = SECOND_TURN_RULE,
) -> DataFrame:
    """Compute the report size for each combination of thresholds, pairing the events only once."""
    threshold_cols = ["max_gap_sec", "min_count"]
    thresholds = inline(
        array(
            *(
                struct(lit(gap), lit(count))
                for gap, count in product(max_gaps, min_counts)
            )
        )
    )
    report_sizes = (
        count_fast_votes(
            lines, replace(rule, max_gap_sec=max(max_gaps), min_count=min(min_counts))
        )
        .select("*", thresholds.alias(*threshold_cols))
        .filter(
            (col("tempo_sec") <= col("max_gap_sec"))
            & (col("ocorrencias") >= col("min_count"))
        )
        .groupBy(*threshold_cols)
        .agg(
            F.count("*").alias("report_rows"),
            count_distinct(struct("codigo_urna")).alias("machines"),
            F.sum("ocorrencias").alias("pairs"),
        )
    )
    threshold_grid = lines.sparkSession.range(1, numPartitions=1).select(
        thresholds.alias(*threshold_cols)
    )
    return threshold_grid.join(report_sizes, threshold_cols, "left").fillna(0)


def find_fast_vote_streaks(
    lines: DataFrame, min_length: int = 5, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Find streaks of consecutive fast pairs within each log. Only a slow pair breaks a streak."""
    events = extract_ballot_events(lines, rule)
    time_order = clock_order(line_order(lines), events)
    return (
        time_order.with_columns(
            pair_events(events, time_order),
            slow_so_far=running_aggregate(F.sum, (~rule.is_fast()).cast("int")),
        )
        .filter(rule.is_fast())
        .groupBy("file_id", "slow_so_far")
        .agg(
            min_by("line_no", struct(*time_order.order)).alias("first_line_no"),
            F.min("data_hora").alias("started_at"),
            F.max("data_hora_fim").alias("ended_at"),
            F.count("*").alias("pairs"),
        )
        .filter(col("pairs") >= min_length)
        .drop("slow_so_far")
    )


def compute_fast_rates(
    pairs: DataFrame, keys: Sequence[str], rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Compute the pair count, fast-pair count and fast-pair rate for each group."""
    counts = pairs.groupBy(*keys).agg(
        F.count("*").alias("pairs"), count_if(rule.is_fast()).alias("fast_pairs")
    )
    return counts.withColumn("fast_share", col("fast_pairs") / col("pairs"))


def compute_fast_rate_by_zone(
    lines: DataFrame, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Compute each zone's fast-pair rate and its rank within the municipality."""
    zone_keys = ("municipio", "zona")
    rank_window = Window.partitionBy("municipio").orderBy(desc("fast_share"))
    rates = compute_fast_rates(
        pair_events_with_headers(lines, zone_keys, rule), zone_keys, rule
    )
    return rates.withColumn("zone_rank", rank().over(rank_window))


def compute_fast_rate_by_model(
    lines: DataFrame, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Compute the fast-pair rate per machine model, to distinguish model-wide behavior from individual faults."""
    return compute_fast_rates(
        pair_events_with_headers(lines, ["mod_urna"], rule), ["mod_urna"], rule
    )


def find_significant_fast_vote_logs(
    lines: DataFrame,
    files: DataFrame,
    max_fdr: float = 0.05,
    rule: FastVoteRule = SECOND_TURN_RULE,
) -> DataFrame:
    """Find logs whose fast-pair rate is significantly higher than their state's rate.

    A fixed minimum count is biased toward busy machines and flags more machines as the number of logs grows.
    This test caps the false discovery rate at ``max_fdr``, regardless of the number of logs.
    """
    log_rates = materialize_as_parquet(
        with_state(
            compute_fast_rates(pair_events_by_file(lines, rule), ["file_id"], rule),
            files,
        )
    )
    state_rates = log_rates.groupBy("sg_uf").agg(
        (F.sum("fast_pairs") / F.sum("pairs")).alias("state_share")
    )
    surprisal = binomial_tail_surprisal(
        col("fast_pairs"), col("pairs"), col("state_share")
    )
    scored_logs = join_null_safe(
        log_rates, materialize_as_parquet(state_rates), ["sg_uf"]
    ).withColumn("surprise", surprisal)
    return filter_significant(scored_logs, "surprise", max_fdr)


def compute_gap_distribution(
    lines: DataFrame, files: DataFrame, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Compute the histogram and cumulative distribution of pair gaps for each state."""
    file_gap_counts = (
        pair_events_by_file(lines, rule).groupBy("file_id", "tempo_sec").count()
    )
    return cumulative_histogram(
        with_state(file_gap_counts, files), ["sg_uf"], "tempo_sec", weight="count"
    ).select(
        "sg_uf",
        "tempo_sec",
        col("weight").alias("pairs"),
        (col("up_to") / col("total")).alias("cumulative_share"),
    )
