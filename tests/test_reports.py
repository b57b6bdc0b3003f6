"""Compare every report and job that can be expressed in SQL with its reference query."""

import pytest

from tallytrace.jobs import catalog as jobs
from tallytrace.jobs import fast_votes_sql as fast_vote_jobs_sql
from tallytrace.jobs import log_tables_sql
from tallytrace.jobs import registry_sql as registry_jobs_sql
from tallytrace.plans import (
    acquisition_sql,
    completeness_sql,
    deliveries_sql,
    durations_sql,
    evidence_sql,
    fast_votes_sql,
    log_quality_sql,
    machines_sql,
    models_sql,
    pairs_sql,
    registry_sql,
    turnout_sql,
    votes_sql,
)
from tallytrace.plans import catalog as reports
from tests.comparing import assert_matches_sql, connect_duckdb

ORDER_DEPENDENT_SQL_BY_REPORT = {
    reports.fast_vote_report: fast_votes_sql.FAST_VOTE_REPORT,
    reports.fast_vote_report_without_copies: fast_votes_sql.FAST_VOTE_REPORT_WITHOUT_COPIES,
    reports.fast_votes_located: fast_votes_sql.FAST_VOTES_LOCATED,
    reports.fast_vote_report_per_file: fast_votes_sql.FAST_VOTE_REPORT_PER_FILE,
    reports.fast_vote_threshold_sweep: fast_votes_sql.FAST_VOTE_THRESHOLD_SWEEP,
    reports.fast_vote_streaks: fast_votes_sql.FAST_VOTE_STREAKS,
    reports.fast_vote_rate_by_zone: fast_votes_sql.FAST_VOTE_RATE_BY_ZONE,
    reports.fast_vote_rate_by_model: fast_votes_sql.FAST_VOTE_RATE_BY_MODEL,
    reports.fast_votes_beyond_chance: fast_votes_sql.FAST_VOTES_BEYOND_CHANCE,
    reports.gap_distribution_by_state: fast_votes_sql.GAP_DISTRIBUTION_BY_STATE,
    jobs.fast_vote_evidence_job: evidence_sql.FAST_VOTE_EVIDENCE,
    reports.enable_vote_pairs: pairs_sql.ENABLE_VOTE_PAIRS,
    reports.unpaired_vote_events: pairs_sql.UNPAIRED_VOTE_EVENTS,
    reports.header_carry_forward: votes_sql.HEADER_CARRY_FORWARD,
    reports.vote_durations: votes_sql.VOTE_DURATIONS,
    reports.vote_duration_rollup: durations_sql.VOTE_DURATION_ROLLUP,
    reports.vote_duration_by_model: durations_sql.VOTE_DURATION_BY_MODEL,
    reports.slowest_sections_per_zone: durations_sql.SLOWEST_SECTIONS_PER_ZONE,
    reports.duration_outlier_files: durations_sql.DURATION_OUTLIER_FILES,
    reports.vote_phase_times: durations_sql.VOTE_PHASE_TIMES,
    reports.turn_comparison: turnout_sql.TURN_COMPARISON,
    reports.log_voting_hours: turnout_sql.LOG_VOTING_HOURS,
    reports.polling_place_peak_load: turnout_sql.POLLING_PLACE_PEAK_LOAD,
    reports.clock_setbacks: log_quality_sql.CLOCK_SETBACKS,
    reports.message_catalog_by_model: log_quality_sql.MESSAGE_CATALOG_BY_MODEL,
    reports.log_sequence_surprise: log_quality_sql.LOG_SEQUENCE_SURPRISE,
    reports.redelivered_logs: deliveries_sql.REDELIVERED_LOGS,
    reports.shared_machine_codes: machines_sql.SHARED_MACHINE_CODES,
    reports.machine_handovers: machines_sql.MACHINE_HANDOVERS,
    reports.zone_log_coverage: completeness_sql.ZONE_LOG_COVERAGE,
    reports.section_machine_mismatch: machines_sql.SECTION_MACHINE_MISMATCH,
    reports.machine_audit_sample: registry_sql.MACHINE_AUDIT_SAMPLE,
    reports.model_and_zone_effects: models_sql.MODEL_AND_ZONE_EFFECTS,
    jobs.fast_vote_daily_append: fast_vote_jobs_sql.FAST_VOTE_DAILY_REPORTS,
}

SQL_BY_REPORT = {
    **ORDER_DEPENDENT_SQL_BY_REPORT,
    reports.hourly_turnout_by_state: turnout_sql.HOURLY_TURNOUT_BY_STATE,
    reports.log_delivery_delays: completeness_sql.LOG_DELIVERY_DELAYS,
    reports.folder_file_counts: deliveries_sql.FOLDER_FILE_COUNTS,
    reports.unpack_folder_collisions: deliveries_sql.UNPACK_FOLDER_COLLISIONS,
    reports.files_without_votes: deliveries_sql.FILES_WITHOUT_VOTES,
    reports.machine_reconciliation: machines_sql.MACHINE_RECONCILIATION,
    reports.approx_heavy_machine_codes: machines_sql.HEAVY_MACHINE_CODES,
    reports.registry_section_history: registry_sql.REGISTRY_SECTION_HISTORY,
    reports.registry_snapshot_changes: registry_sql.REGISTRY_SNAPSHOT_CHANGES,
    reports.registry_machine_rollup: registry_sql.REGISTRY_MACHINE_ROLLUP,
    reports.machines_in_several_zones: registry_sql.MACHINES_IN_SEVERAL_ZONES,
    reports.municipality_name_variants: registry_sql.MUNICIPALITY_NAME_VARIANTS,
    reports.machine_swap_groups: registry_sql.MACHINE_SWAP_GROUPS,
    reports.download_manifest: acquisition_sql.DOWNLOAD_MANIFEST,
    reports.invalid_run_requests: acquisition_sql.INVALID_RUN_REQUESTS,
    reports.pending_downloads: acquisition_sql.PENDING_DOWNLOADS,
    jobs.log_line_validation: log_tables_sql.QUARANTINED_LINES,
    jobs.log_line_merge: log_tables_sql.MERGED_LINES,
    jobs.registry_csv_export: registry_jobs_sql.EXPORTED_ZONES,
    jobs.registry_state_refresh: registry_jobs_sql.NEWEST_STATE_ISSUES,
    jobs.registry_section_upsert: registry_jobs_sql.CURRENT_SECTIONS,
}


@pytest.mark.parametrize("query", SQL_BY_REPORT)
def test_matches_reference_sql(spark, query, data_dir):
    assert_matches_sql(query(spark, data_dir), SQL_BY_REPORT[query], data_dir)


@pytest.mark.parametrize("query", ORDER_DEPENDENT_SQL_BY_REPORT)
def test_splitting_groups_into_blocks_preserves_results(
    spark, query, odd_dir, tiny_blocks
):
    assert_matches_sql(query(spark, odd_dir), SQL_BY_REPORT[query], odd_dir)


@pytest.mark.parametrize("query", SQL_BY_REPORT)
def test_reference_sql_returns_rows_for_edge_case_data(query, odd_dir):
    with connect_duckdb(odd_dir) as connection:
        assert connection.sql(SQL_BY_REPORT[query]).fetchall()


def test_fast_vote_report_is_sorted_by_descending_count(spark, odd_dir):
    with connect_duckdb(odd_dir) as connection:
        expected = connection.sql(fast_votes_sql.FAST_VOTE_REPORT).fetchall()
    assert reports.fast_vote_report(spark, odd_dir).collect() == expected
