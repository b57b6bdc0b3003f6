"""Catalog of batch jobs on the tables of a data folder. Each job reads back and returns its output.

If ``output_dir`` is omitted, a job writes to a new directory under the cluster's shared directory.
Rerunning with the same directory resumes interrupted work and processes new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallytrace.jobs import (
    daily,
    data_folder,
    fast_votes,
    log_tables,
    registry,
    unpacking,
    vote_export,
)
from tallytrace.jobs.loads import split_by_landing_time
from tallytrace.plans.acquisition import find_unreadable_archives
from tallytrace.plans.evidence import build_fast_vote_evidence
from tallytrace.plans.pairs import SECOND_TURN_RULE, FastVoteRule
from tallytrace.sinks.tables import write_table
from tallytrace.sources.log_text import split_staged_files
from tallytrace.sources.tables import read_archive_tables, read_lines_since, read_table
from tallytrace.storage import ScratchDir, clearing_scratch
from tallytrace.vocabulary import HEADERS, LOG_SUFFIX


def daily_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the log job and the registry job with their latest valid parameters."""
    return daily.run_latest(
        read_table(spark, data_dir, "run_requests"),
        data_dir,
        _resolve_output_dir(spark, output_dir),
    )


def fast_vote_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: int | None = None,
    rule: FastVoteRule = SECOND_TURN_RULE,
    seven_zip: bool = False,
) -> DataFrame:
    """Build and write the fast-vote report from the downloaded state archives."""
    archives = read_table(spark, data_dir, "log_archives")
    return fast_votes.append_archive_report(
        archives, _resolve_output_dir(spark, output_dir), run_id, rule, seven_zip
    )


def fast_vote_daily_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: FastVoteRule = SECOND_TURN_RULE,
) -> DataFrame:
    """Populate a table with one fast-vote report per log landing date."""
    lines = read_lines_since(spark, data_dir, rule.since)
    files = read_table(spark, data_dir, "log_files")
    return fast_votes.update_daily_reports(
        lines, files, _resolve_output_dir(spark, output_dir), rule
    )


def fast_vote_evidence_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: FastVoteRule = SECOND_TURN_RULE,
) -> DataFrame:
    """Write the source log lines for each fast-vote report row, for auditing after the logs are deleted."""
    path = f"{_resolve_output_dir(spark, output_dir)}/evidence"
    lines = read_table(spark, data_dir, "log_lines")
    files = read_table(spark, data_dir, "log_files")
    with clearing_scratch():
        return write_table(
            build_fast_vote_evidence(lines, files, rule), path, mode="overwrite"
        ).read()


def vote_duration_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Export one row per vote from the downloaded state archives to numbered CSV packages."""
    archives = read_table(spark, data_dir, "log_archives")
    export = vote_export.export_archives(
        archives, _resolve_output_dir(spark, output_dir), run_id
    )
    return export.rows().select(
        "archive_id",
        "member",
        "line_no",
        "folder",
        "package",
        *HEADERS,
        "inicio_voto",
        "fim_voto",
        "tempo_seg",
    )


def vote_export_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export votes from the loaded logs in two passes: each folder's first package, then the rest."""
    path = f"{_resolve_output_dir(spark, output_dir)}/packages"
    lines = read_table(spark, data_dir, "log_lines")
    files = read_table(spark, data_dir, "log_files")
    vote_export.export_loaded_logs(lines, files, path, max_packages=1)
    return vote_export.package_sizes(vote_export.export_loaded_logs(lines, files, path))


def archive_intake_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the requested archives without failing on missing or corrupt ones."""
    requests = read_table(spark, data_dir, "run_requests")
    return unpacking.take_in(
        requests,
        read_archive_tables(spark, data_dir),
        _resolve_output_dir(spark, output_dir),
    )


def nested_log_unpack_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Extract the files from machine archives nested in state archives and store them with their lineage."""
    return unpacking.store_nested_files(
        read_table(spark, data_dir, "log_archives"),
        _resolve_output_dir(spark, output_dir),
        run_id,
    )


def archived_log_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Load the downloads into the report source tables ``log_files`` and ``log_lines``, and return their join."""
    output_dir = _resolve_output_dir(spark, output_dir)
    data_folder.load_logs(
        read_table(spark, data_dir, "log_archives"), output_dir, run_id
    )
    return read_table(spark, output_dir, "log_files").join(
        read_table(spark, output_dir, "log_lines"), "file_id"
    )


def archived_registry_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Load the downloads into the report source table ``registry_rows``."""
    output_dir = _resolve_output_dir(spark, output_dir)
    data_folder.load_registry(
        read_table(spark, data_dir, "registry_archives"), output_dir, run_id
    )
    return read_table(spark, output_dir, "registry_rows")


def unreadable_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an error table listing the downloads and machine archives that cannot be unzipped."""
    path = f"{_resolve_output_dir(spark, output_dir)}/unreadable"
    return write_table(
        find_unreadable_archives(read_archive_tables(spark, data_dir)),
        path,
        mode="overwrite",
    ).read()


def log_line_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse valid staged log lines into typed columns, then quarantine and return the invalid ones."""
    logs = read_table(spark, data_dir, "staged_files").filter(
        col("path").endswith(LOG_SUFFIX)
    )
    return log_tables.validate_lines(
        split_staged_files(logs), _resolve_output_dir(spark, output_dir)
    ).quarantine


def log_line_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all deliveries, batch by batch, into a deduplicated table of log lines."""
    path = f"{_resolve_output_dir(spark, output_dir)}/merged_lines"
    lines = read_table(spark, data_dir, "log_lines")
    for files in split_by_landing_time(read_table(spark, data_dir, "log_files")):
        log_tables.merge_deliveries(lines, files, path)
    return log_tables.read_merged(spark, path)


def zone_registry_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Write the distinct machines per zone from the downloaded registry archives, partitioned by state."""
    output_dir = _resolve_output_dir(spark, output_dir)
    registry.rebuild_zones(
        read_table(spark, data_dir, "registry_archives"), output_dir, run_id
    )
    return registry.read_zones(spark, output_dir)


def registry_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the deduplicated zone registry as CSV, partitioned by state."""
    path = f"{_resolve_output_dir(spark, output_dir)}/zones_csv"
    return registry.export_zones(
        read_table(spark, data_dir, "registry_rows"), path
    ).read()


def registry_state_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the extracts in landing order, keeping the most recently issued one per contest and state."""
    path = f"{_resolve_output_dir(spark, output_dir)}/current_zones"
    for batch_df in split_by_landing_time(read_table(spark, data_dir, "registry_rows")):
        write_result = registry.refresh_states(batch_df, path)
    return write_result.read()


def registry_section_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the extracts in landing order into a table of the currently expected machine per section."""
    output_dir = _resolve_output_dir(spark, output_dir)
    for batch_df in split_by_landing_time(read_table(spark, data_dir, "registry_rows")):
        registry.upsert_sections(batch_df, output_dir)
    return registry.section_table(spark, output_dir).read()


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or ScratchDir(spark, "output").path
