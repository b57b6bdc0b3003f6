"""Entry points that run each report with default parameters on the tables in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallytrace.plans import (
    acquisition,
    completeness,
    deliveries,
    durations,
    fast_votes,
    inspection,
    log_quality,
    machines,
    models,
    pairs,
    registry,
    turnout,
    votes,
)
from tallytrace.plans.pairs import SECOND_TURN_RULE, FastVoteRule
from tallytrace.sources import portal, registry_csv
from tallytrace.sources.tables import (
    REGISTRY_FIELDS,
    read_archive_tables,
    read_lines_since,
    read_table,
)
from tallytrace.vocabulary import HEADERS

logger = logging.getLogger(__name__)


def fast_vote_report(
    spark: SparkSession, data_dir: str, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """List machines that often count a vote within five seconds of enabling the voter, most frequent first."""
    return fast_votes.sort_by_frequency(
        fast_votes.count_fast_votes(_read_recent_lines(spark, data_dir, rule), rule)
    )


def enable_vote_pairs(
    spark: SparkSession, data_dir: str, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Pair each voter-enabled event with the vote that directly follows it for the same machine code."""
    return pairs.pair_events_by_machine(_read_recent_lines(spark, data_dir, rule), rule)


def unpaired_vote_events(
    spark: SparkSession, data_dir: str, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Find voter-enabled events without a counted vote, and counted votes without a voter-enabled event."""
    return pairs.unpaired_events(_read_recent_lines(spark, data_dir, rule), rule)


def fast_votes_located(
    spark: SparkSession, data_dir: str, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Enrich the fast-vote report with each machine's state, municipality and zone."""
    report = fast_votes.count_fast_votes(
        _read_recent_lines(spark, data_dir, rule), rule
    )
    return fast_votes.with_machine_location(
        report, _read_registry_rows(spark, data_dir)
    )


def fast_vote_report_per_file(
    spark: SparkSession, data_dir: str, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Build the fast-vote report per log file."""
    return fast_votes.count_fast_votes_per_file(
        _read_recent_lines(spark, data_dir, rule), rule
    )


def fast_vote_report_without_copies(
    spark: SparkSession, data_dir: str, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Build the fast-vote report after deduplicating lines that were logged or delivered more than once."""
    return fast_votes.sort_by_frequency(
        fast_votes.count_fast_votes_deduplicated(
            _read_recent_lines(spark, data_dir, rule), rule
        )
    )


def fast_vote_threshold_sweep(
    spark: SparkSession, data_dir: str, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Compute the size of the fast-vote report for different gap thresholds and minimum counts."""
    return fast_votes.sweep_thresholds(
        _read_recent_lines(spark, data_dir, rule), rule=rule
    )


def fast_vote_streaks(
    spark: SparkSession, data_dir: str, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Find streaks of five or more consecutive fast votes within a log."""
    return fast_votes.find_fast_vote_streaks(
        _read_recent_lines(spark, data_dir, rule), rule=rule
    )


def fast_vote_rate_by_zone(
    spark: SparkSession, data_dir: str, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Rank the zones of each municipality by fast-vote rate."""
    return fast_votes.compute_fast_rate_by_zone(_lines(spark, data_dir), rule)


def fast_vote_rate_by_model(
    spark: SparkSession, data_dir: str, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Compute the fast-vote rate per machine model."""
    return fast_votes.compute_fast_rate_by_model(_lines(spark, data_dir), rule)


def fast_votes_beyond_chance(
    spark: SparkSession, data_dir: str, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Find logs with a statistically significant excess of fast votes relative to their state's rate."""
    return fast_votes.find_significant_fast_vote_logs(
        _read_recent_lines(spark, data_dir, rule),
        _read_log_files(spark, data_dir),
        rule=rule,
    )


def gap_distribution_by_state(
    spark: SparkSession, data_dir: str, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Compute each state's distribution of enable-to-vote gaps in seconds, as a baseline for fast votes."""
    return fast_votes.compute_gap_distribution(
        _read_recent_lines(spark, data_dir, rule),
        _read_log_files(spark, data_dir),
        rule,
    )


def header_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the turn, model, municipality, zone, polling place and section onto every log line."""
    return votes.with_headers(_lines(spark, data_dir)).select(
        "file_id", "line_no", *HEADERS
    )


def vote_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per counted vote with its headers, start, end and duration in seconds."""
    return votes.build_vote_records(_lines(spark, data_dir)).drop("tempo")


def vote_duration_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up vote counts and durations by turn, municipality, zone and section."""
    return durations.rollup(_lines(spark, data_dir))


def vote_duration_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact vote duration percentiles per turn and machine model."""
    return durations.compute_percentiles_by_model(_lines(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of vote duration per municipality."""
    return durations.estimate_percentiles(_lines(spark, data_dir))


def slowest_sections_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three sections with the highest median vote duration per zone and turn."""
    return durations.find_slowest_sections(_lines(spark, data_dir))


def duration_outlier_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logs whose median vote duration is an outlier for their turn and machine model."""
    return durations.find_outlier_files(_lines(spark, data_dir))


def vote_phase_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean time at the desk and in the booth per machine model."""
    return durations.compute_phase_durations(_lines(spark, data_dir))


def turn_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each section's votes between the first and second turns."""
    return turnout.compare_turns(_lines(spark, data_dir))


def hourly_turnout_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative turnout by hour for each state and day."""
    return turnout.count_hourly_votes_by_state(
        _lines(spark, data_dir), _read_log_files(spark, data_dir)
    )


def log_voting_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each log by day: first and last vote, longest pause and votes outside polling hours."""
    return turnout.summarize_voting_hours(_lines(spark, data_dir))


def polling_place_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of sections serving voters concurrently at each polling place."""
    return turnout.compute_peak_load(_lines(spark, data_dir))


def clock_setbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log lines where a machine's clock jumps backwards."""
    return log_quality.find_clock_setbacks(_lines(spark, data_dir))


def message_catalog_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the message types logged by each machine model, with their warnings and errors."""
    return log_quality.build_message_catalog(_lines(spark, data_dir))


def log_sequence_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how unusual each log's message sequence is."""
    return log_quality.score_sequence_surprisal(_lines(spark, data_dir))


def folder_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered logs per year, turn and state."""
    return deliveries.count_logs_per_folder(_read_log_files(spark, data_dir))


def unpack_folder_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logs that would overwrite each other if unpacked into folders named by base name."""
    return deliveries.find_base_name_collisions(_read_log_files(spark, data_dir))


def files_without_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered logs with no counted votes."""
    return deliveries.find_logs_without_votes(
        _lines(spark, data_dir), _read_log_files(spark, data_dir)
    )


def redelivered_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logs that are a duplicate or prefix of another delivery, and the delivery to keep instead."""
    return deliveries.find_redelivered_logs(_lines(spark, data_dir))


def log_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay in hours from a log's last vote to its landing time, per year, turn and state."""
    return completeness.compute_delivery_delays(
        _lines(spark, data_dir), _read_log_files(spark, data_dir)
    )


def zone_log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each zone's sections that have a delivered log with votes."""
    return completeness.compute_zone_coverage(
        _lines(spark, data_dir), _read_registry_rows(spark, data_dir)
    )


def machine_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machines that took over a section during a turn, and how long voting paused."""
    return machines.find_machine_handovers(_lines(spark, data_dir))


def shared_machine_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machine codes with votes from multiple sections."""
    return machines.find_shared_codes(_lines(spark, data_dir))


def machine_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the machines in the logs against the registry, in both directions."""
    return machines.reconcile_machines(
        _lines(spark, data_dir), _read_registry_rows(spark, data_dir)
    )


def section_machine_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find votes cast on a machine other than the one assigned to their section at the time."""
    return machines.find_section_mismatches(
        _lines(spark, data_dir), _read_registry_rows(spark, data_dir)
    )


def approx_distinct_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active machines per hour, per day and overall."""
    return machines.estimate_active_machines(_lines(spark, data_dir))


def approx_heavy_machine_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter machine codes by share of all log lines, such as factory or unreadable codes."""
    return machines.find_heavy_hitter_codes(_lines(spark, data_dir))


def registry_csv_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all archived registry extracts by column name."""
    return registry_csv.parse_extracts(
        _read_registry_extracts(spark, data_dir), [*REGISTRY_FIELDS, "pc_bateria"]
    )


def registry_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the registry schema from all values in all archived extracts."""
    return registry_csv.infer_column_types(_read_registry_extracts(spark, data_dir))


def registry_section_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each section's machine assignment history with validity intervals."""
    return registry.build_section_history(_read_registry_rows(spark, data_dir))


def registry_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List machines added to or removed from each zone between consecutive registry snapshots."""
    return registry.diff_registry_snapshots(_read_registry_rows(spark, data_dir))


def registry_machine_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up machine counts across all registry snapshots by contest, state, municipality and zone."""
    return registry.rollup_machine_counts(_read_registry_rows(spark, data_dir))


def machines_in_several_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machines assigned to multiple zones within a single registry snapshot."""
    return registry.find_multi_zone_machines(_read_registry_rows(spark, data_dir))


def municipality_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipalities with multiple spellings in the registry, and the most common spelling of each."""
    return registry.find_name_variants(_read_registry_rows(spark, data_dir))


def machine_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible five percent sample of machines, stratified by municipality."""
    return registry.draw_audit_sample(_read_registry_rows(spark, data_dir))


def machine_swap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of machines that replaced one another."""
    return registry.find_swap_groups(_read_registry_rows(spark, data_dir))


def download_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the file name, URL and local path of each requested archive. Invalid requests are logged."""
    requests = read_table(spark, data_dir, "run_requests")
    for reason, count in (
        acquisition.get_invalid_requests(requests).groupBy("reason").count().collect()
    ):
        logger.warning(
            "%d run requests skipped (%s); invalid_run_requests lists them",
            count,
            reason,
        )
    return acquisition.build_download_manifest(requests)


def invalid_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List run requests that fail validation, with the reason."""
    invalid_requests = acquisition.get_invalid_requests(
        read_table(spark, data_dir, "run_requests")
    )
    return invalid_requests.select(
        "run_id", "job", "turn_date", "requested_at", "reason"
    )


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives that had not landed when a run requested them."""
    return acquisition.find_pending_downloads(
        read_table(spark, data_dir, "run_requests"),
        read_archive_tables(spark, data_dir),
    )


def portal_resource_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the download items from each fetched portal page."""
    return portal.extract_list_items(read_table(spark, data_dir, "portal_pages"))


def portal_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archives added to or removed from each portal page between consecutive complete fetches."""
    return acquisition.diff_portal_listings(read_table(spark, data_dir, "portal_pages"))


def portal_archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archives listed on the portal against landed downloads."""
    pages = read_table(spark, data_dir, "portal_pages")
    return acquisition.reconcile_portal_downloads(
        pages, read_archive_tables(spark, data_dir)
    )


def archive_member_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required members of every readable archive, with their size, SHA-256 and detected format."""
    return acquisition.list_archive_members(read_archive_tables(spark, data_dir))


def model_and_zone_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of machine model and zone on vote duration, in seconds."""
    return models.fit_model_and_zone_effects(_lines(spark, data_dir))


def log_timing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each log's timing profile and assign it to one of four clusters."""
    return models.cluster_timing_profiles(_lines(spark, data_dir))


def vote_duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vote's duration from its turn, machine model, location and hour."""
    return models.predict_durations(_lines(spark, data_dir))


def machine_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all machines for inspection by their timing, clock jumps, errors and registry mismatches."""
    return inspection.rank_machine_anomalies(
        _lines(spark, data_dir),
        _read_log_files(spark, data_dir),
        _read_registry_rows(spark, data_dir),
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def _read_recent_lines(
    spark: SparkSession, data_dir: str, rule: FastVoteRule
) -> DataFrame:
    """Read log lines since ``rule.since``. Use for event-only reports, as headers may predate the cutoff."""
    return read_lines_since(spark, data_dir, rule.since)


def _read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_files")


def _read_registry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_rows")


def _read_registry_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_csv.unpack_extracts(
        read_table(spark, data_dir, "registry_archives")
    )
