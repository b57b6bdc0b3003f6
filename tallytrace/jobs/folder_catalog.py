"""Catalog of batch jobs on a folder of raw files, or a table loaded from one. Each job returns its written output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallytrace.jobs import log_folders, log_tables, machine_archives, registry
from tallytrace.plans.pairs import FIRST_TURN_DAY, SECOND_TURN_RULE, FastVoteRule
from tallytrace.sinks.tables import write_table
from tallytrace.sources.log_folder import read_logs
from tallytrace.sources.log_text import TYPED_LINE_SCHEMA
from tallytrace.storage import clearing_scratch


def log_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rule: FastVoteRule = SECOND_TURN_RULE,
) -> DataFrame:
    """Append the fast-vote report for new ``logs/<machine>/*.dat`` files in a landing folder."""
    return log_folders.append_folder_report(spark, input_dir, output_dir, rule)


@clearing_scratch()
def log_votes(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write one row per vote, reading directly from all log files in a directory tree."""
    return _write_votes(read_logs(spark, input_dir), output_dir)


def log_table(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load all logs in a directory tree into one typed table, partitioned by log date."""
    return log_tables.load_log_folder(spark, input_dir, f"{output_dir}/lines").read()


def table_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rule: FastVoteRule = SECOND_TURN_RULE,
) -> DataFrame:
    """Like ``log_report``, but read the typed table loaded or ingested from the landing folder."""
    return log_folders.append_table_report(
        _read_typed_table(spark, input_dir), output_dir, rule
    )


def table_votes(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Like ``log_votes``, but read the typed table loaded or ingested from the folder."""
    return _write_votes(_read_typed_table(spark, input_dir), output_dir)


def ingested_votes(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Ingest new logs from a directory tree into a typed table, and append their votes to a table of vote records."""
    return log_folders.ingest_vote_rows(spark, input_dir, output_dir).votes.all_rows()


def machine_archive_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rule: FastVoteRule = SECOND_TURN_RULE,
    first_turn_since: date = FIRST_TURN_DAY,
) -> DataFrame:
    """Update the fast-vote report for each state and turn from folders of standalone zip and 7z machine archives."""
    return machine_archives.update_folder_reports(
        spark, input_dir, output_dir, rule, first_turn_since
    )


def extract_zones(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Rebuild and overwrite the zone registry from the unpacked extracts in a directory tree."""
    registry.rebuild_zones_from_folder(spark, input_dir, output_dir)
    return registry.read_zones(spark, output_dir)


def _read_typed_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TYPED_LINE_SCHEMA).parquet(path)


def _write_votes(lines: DataFrame, output_dir: str) -> DataFrame:
    return write_table(
        log_folders.extract_votes_by_path(lines),
        f"{output_dir}/vote_rows",
        mode="overwrite",
    ).read()
