"""Exactly-once streaming ingestion into append-only tables."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallytrace.functions.parsing import has_text
from tallytrace.plans.registry import ZONE_REGISTRY_COLUMNS, cast_registry_columns
from tallytrace.sinks.versions import VersionedTable
from tallytrace.sources.log_folder import (
    is_hidden_from_spark,
    list_logs,
    read_listed_lines,
    number_split_lines,
    read_text_splits,
)
from tallytrace.sources.log_text import TYPED_LINE_SCHEMA, parse_lines
from tallytrace.storage import clearing_scratch, small_file_listing
from tallytrace.streaming.job import (
    MAX_FILES_PER_BATCH,
    StreamJob,
    build_foreach_batch_job,
    build_deduplication_job,
    build_landing_reader,
)


def ingest_logs(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    archive_dir: str | None = None,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> StreamJob:
    """Recursively ingest new logs from ``landing_dir``, appending typed lines with their path and line number.

    Files must appear atomically, e.g. via a rename; their modification time does not matter. If ``archive_dir``
    is set to a path outside the landing directory, Spark moves processed files there during a later batch.

    The file stream source ignores names starting with ``_`` or ``.``. These logs are read by explicit path
    whenever the stream starts or catches up, are written under negative version numbers, and are not archived.
    """
    source_df = _stream_landing_splits(
        spark, landing_dir, archive_dir, max_files_per_batch
    )
    table = VersionedTable(
        spark, f"{output_dir}/lines", TYPED_LINE_SCHEMA, compact=True
    )

    def append_batch(splits_df: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id):
            table.publish(
                parse_lines(number_split_lines(splits_df).filter(has_text("line"))),
                batch_id,
            )

    @clearing_scratch()
    def ingest_hidden_files() -> None:
        hidden_file_versions = [version for version in table.versions() if version < 0]
        hidden_files_df = list_logs(spark, landing_dir).filter(
            is_hidden_from_spark("path")
        )
        new_files_df = hidden_files_df.join(
            table.ledger("path string", versions=hidden_file_versions),
            "path",
            "left_anti",
        )
        if not new_files_df.isEmpty():
            lines_df = parse_lines(
                read_listed_lines(new_files_df).filter(has_text("line"))
            )
            table.publish(
                lines_df,
                -len(hidden_file_versions) - 1,
                inputs=new_files_df.select("path"),
            )

    return build_foreach_batch_job(
        source_df,
        append_batch,
        output_dir,
        table.all_rows,
        ingest_hidden_files,
        small_file_listing,
    )


def summarize_files(lines_df: DataFrame) -> DataFrame:
    """Return the line count, valid timestamp count and time range for each ingested file."""
    return lines_df.groupBy("path").agg(
        count("*").alias("lines"),
        count("data_hora").alias("timed_lines"),
        F.min("data_hora").alias("first_time"),
        F.max("data_hora").alias("last_time"),
    )


def ingest_zones(registry_df: DataFrame, output_dir: str) -> StreamJob:
    """Append election, zone and machine combinations, deduplicating across micro-batches."""
    return build_deduplication_job(
        cast_registry_columns(registry_df).select(*ZONE_REGISTRY_COLUMNS), output_dir
    )


@lru_cache(maxsize=16)
def _stream_landing_splits(
    spark: SparkSession, folder: str, archive_dir: str | None, max_files_per_batch: int
) -> DataFrame:
    """Define a stream of text splits from the landing directory.

    The definition is cached across runs because Spark lists the whole directory to create it, then discards the listing.
    """
    reader = build_landing_reader(spark, max_files_per_batch)
    if archive_dir:
        reader.options(cleanSource="archive", sourceArchiveDir=archive_dir)
    return read_text_splits(spark, reader, folder)
