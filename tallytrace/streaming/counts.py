"""Streaming aggregations that count incoming archives and votes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from tallytrace.functions.messages import is_ballot_event, is_vote
from tallytrace.functions.names import parse_folder
from tallytrace.functions.parsing import integer, parse_log_timestamp
from tallytrace.jobs.unpacking import extract_matching_lines
from tallytrace.plans.pairs import event_columns
from tallytrace.plans.registry import (
    ZONE_KEYS,
    get_latest_machine_locations,
    cast_registry_columns,
)
from tallytrace.sinks.versions import VersionedTable
from tallytrace.sources.archives import is_kind, top_level_log, unpack_logs
from tallytrace.storage import materialize_as_parquet
from tallytrace.streaming.job import (
    StreamJob,
    build_foreach_batch_job,
    build_aggregate_job,
)
from tallytrace.vocabulary import COUNTED_MESSAGE


def stream_archive_counts(archives_df: DataFrame, output_dir: str) -> StreamJob:
    """Unpack incoming state archives and count archives, logs and votes per year, election round and state."""
    has_error = col("problem").isNotNull()
    totals_df = (
        extract_matching_lines(
            unpack_logs(archives_df, top_level_log), [COUNTED_MESSAGE]
        )
        .groupBy(parse_folder("file_name").alias("folder"))
        .agg(
            count_if(is_kind("archive")).alias("archives"),
            count_if(is_kind("archive") & has_error).alias("unreadable"),
            count_if(is_kind("member") & ~has_error).alias("logs"),
            count_if(is_kind("member") & has_error).alias("skipped"),
            count_if(is_vote()).alias("votes"),
        )
    )
    return build_aggregate_job(totals_df, output_dir)


def stream_window_counts(
    lines_df: DataFrame,
    output_dir: str,
    window_duration: str = "15 minutes",
    slide_duration: str = "5 minutes",
) -> StreamJob:
    """Count enabled voters and counted votes in sliding windows of event time (the machine's clock)."""
    totals_df = (
        lines_df.filter(is_ballot_event())
        .select(*event_columns())
        .groupBy(window("data_hora", window_duration, slide_duration))
        .agg(count_if("is_start").alias("enabled"), count_if("is_end").alias("counted"))
        .select("window.start", "window.end", "enabled", "counted")
        .withColumnsRenamed({"start": "window_start", "end": "window_end"})
    )
    return build_aggregate_job(totals_df, output_dir)


def stream_zone_counts(
    lines_df: DataFrame, registry_df: DataFrame, output_dir: str
) -> StreamJob:
    """Count votes by each machine's latest zone in the registry, grouping unmatched votes under a null zone.

    Each micro-batch is pre-aggregated by machine, so a code shared by most logs does not skew the join.
    """
    zones_df = materialize_as_parquet(
        get_latest_machine_locations(
            cast_registry_columns(registry_df).dropna(subset=ZONE_KEYS)
        ).drop("sg_uf")
    )
    table = VersionedTable(
        lines_df.sparkSession,
        f"{output_dir}/totals",
        "cd_municipio int, nr_zona int, votes bigint, last_vote_at timestamp_ntz",
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = (
            batch_df.groupBy("codigo_urna")
            .agg(count("*").alias("votes"), F.max("data_hora").alias("last_vote_at"))
            .join(zones_df, "codigo_urna", "left")
            .drop("codigo_urna")
            .unionByName(table.snapshot())
            .groupBy(*ZONE_KEYS)
            .agg(
                F.sum("votes").alias("votes"),
                F.max("last_vote_at").alias("last_vote_at"),
            )
        )
        table.publish(totals_df, batch_id)

    votes_df = lines_df.filter(is_vote()).select(
        integer("codigo_urna").alias("codigo_urna"),
        parse_log_timestamp("data_hora").alias("data_hora"),
    )
    return build_foreach_batch_job(votes_df, update_totals, output_dir, table.snapshot)
