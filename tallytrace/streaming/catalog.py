"""Catalog of streaming jobs over a data directory whose tables receive new Parquet files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallytrace.plans.pairs import SECOND_TURN_RULE, FastVoteRule
from tallytrace.sources.tables import read_table
from tallytrace.streaming import counts, ingest, sequences
from tallytrace.streaming.job import StreamJob, stream_table


def log_ingest(spark: SparkSession, data_dir: str, output_dir: str) -> StreamJob:
    """Ingest each log file that arrives anywhere under ``data_dir`` into a typed table, exactly once."""
    return ingest.ingest_logs(spark, data_dir, output_dir)


def registry_distinct(spark: SparkSession, data_dir: str, output_dir: str) -> StreamJob:
    """Append zone and machine combinations, deduplicating across micro-batches."""
    return ingest.ingest_zones(
        stream_table(spark, data_dir, "registry_rows"), output_dir
    )


def archive_vote_counts(
    spark: SparkSession, data_dir: str, output_dir: str
) -> StreamJob:
    """Count archives, logs and votes per year, election round and state as archives arrive."""
    return counts.stream_archive_counts(
        stream_table(spark, data_dir, "log_archives"), output_dir
    )


def votes_per_window(spark: SparkSession, data_dir: str, output_dir: str) -> StreamJob:
    """Track the voting rate in 15-minute sliding windows of event time (the machine's clock)."""
    return counts.stream_window_counts(
        stream_table(spark, data_dir, "log_lines"), output_dir
    )


def zone_vote_counts(spark: SparkSession, data_dir: str, output_dir: str) -> StreamJob:
    """Count incoming votes per zone, using a registry snapshot taken at stream startup."""
    registry_df = read_table(spark, data_dir, "registry_rows")
    return counts.stream_zone_counts(
        stream_table(spark, data_dir, "log_lines"), registry_df, output_dir
    )


def fast_vote_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    rule: FastVoteRule = SECOND_TURN_RULE,
) -> StreamJob:
    """Update the fast-vote report incrementally, pairing events across micro-batches."""
    return sequences.stream_fast_vote_report(
        stream_table(spark, data_dir, "log_lines"), output_dir, rule
    )


def vote_durations(spark: SparkSession, data_dir: str, output_dir: str) -> StreamJob:
    """Transform incoming log lines into vote records with their headers and durations."""
    return sequences.stream_vote_durations(
        stream_table(spark, data_dir, "log_lines"), output_dir
    )


def voting_bursts(spark: SparkSession, data_dir: str, output_dir: str) -> StreamJob:
    """Sessionize each log's incoming votes into bursts, which show when voters were queuing."""
    return sequences.stream_voting_bursts(
        stream_table(spark, data_dir, "log_lines"), output_dir
    )
