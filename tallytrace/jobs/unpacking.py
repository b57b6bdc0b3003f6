"""Jobs that unpack downloaded archives and store their contents."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from tallytrace.functions.names import base_name
from tallytrace.jobs.runs import Job, Run
from tallytrace.operators.relational import union_all
from tallytrace.plans.acquisition import get_requested_archives
from tallytrace.sinks.versions import VersionedTable
from tallytrace.sources.archives import any_file, is_kind, unpack_files, unpack_members
from tallytrace.sources.log_text import split_fields, split_lines
from tallytrace.storage import clearing_scratch, materialize_as_parquet
from tallytrace.vocabulary import MEMBER_SUFFIX_BY_JOB

_MEMBER_COLUMNS = "archive_id bigint, file_name string, kind string, member string, problem string, size_bytes bigint, content binary"
_FILE_COLUMNS = f"{_MEMBER_COLUMNS}, folder string, inner_name string, sha256 string, first_line_no int"


def extract_matching_lines(unpacked: DataFrame, substrings: Iterable[str]) -> DataFrame:
    """Explode each ``piece`` row from ``unpack_files`` into its lines containing any of ``substrings``.

    Other rows pass through. Unpacking, splitting and filtering run in one stage, so the full log text
    is never materialized.
    """
    keep_condition = reduce(
        or_, map(col("line").contains, substrings), col("line").isNull()
    )
    lines = split_fields(split_lines(unpacked).filter(keep_condition))
    return lines.drop(
        "sha256", "line", "field_count", "log_level", "codigo_verificacao"
    )


def member_store(spark: SparkSession, output_dir: str, job_name: str) -> VersionedTable:
    """Return the table of members that ``take_in`` ingested for a job, plus one row per processed archive."""
    return VersionedTable(spark, f"{output_dir}/{job_name}", _MEMBER_COLUMNS)


@clearing_scratch()
def take_in(
    requests: DataFrame, archives: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Ingest the members of requested archives not yet processed, and return the status of each requested file name.

    The status is ``missing`` if no archive was delivered, ``failed`` if all are unreadable, and ``unpacked`` otherwise.
    """
    requested_files = (
        get_requested_archives(requests).select("job", "file_name").distinct()
    )
    ingested_dfs = []
    for job_name, job_archives in archives.items():
        table = member_store(requests.sparkSession, output_dir, job_name)
        new_archive_ids = materialize_as_parquet(
            job_archives.join(
                requested_files.filter(col("job") == job_name), "file_name", "left_semi"
            )
            .join(
                table.all_rows().filter(is_kind("archive")), "archive_id", "left_anti"
            )
            .select("archive_id")
        )
        if not new_archive_ids.isEmpty():
            table.publish(
                unpack_members(
                    job_archives.join(new_archive_ids, "archive_id", "left_semi"),
                    MEMBER_SUFFIX_BY_JOB[job_name],
                )
            )
        ingested_dfs.append(table.all_rows().withColumn("job", lit(job_name)))

    counts = union_all(ingested_dfs).groupBy("job", "file_name").agg(*_intake_counts())
    status = (
        when(col("deliveries") == 0, "missing")
        .when(col("unreadable") == col("deliveries"), "failed")
        .otherwise("unpacked")
    )
    return (
        requested_files.join(counts, ["job", "file_name"], "left")
        .fillna(0)
        .withColumn("status", status)
    )


def file_store(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table written by ``store_nested_files``.

    To reconstruct a file, concatenate its ``piece`` rows in ``first_line_no`` order.
    """
    return VersionedTable(spark, f"{output_dir}/files", _FILE_COLUMNS)


def store_nested_files(
    archives: DataFrame, output_dir: str, run_id: int | None = None
) -> DataFrame:
    """Store every file from the zipped machine archives with its full lineage, and list all stored files.

    Previously processed archives are skipped. Lineage is stored in columns rather than directory names, so
    files with the same name in different archives never overwrite each other.
    """
    table = file_store(archives.sparkSession, output_dir)

    def run_steps(run: Run) -> None:
        def publish_files() -> None:
            unpacked = unpack_files(read_members(), any_file, digests=True)
            table.publish(
                unpacked.withColumn("folder", base_name("member")), run.number
            )

        read_members = run.stage(
            "unpack", lambda: unpack_members(run.inputs, MEMBER_SUFFIX_BY_JOB["logs"])
        )
        run.step("files", publish_files)
        run.record_failures(lambda: table.rows_of(run.number))

    Job.on_archives(archives, output_dir).carry_out(run_steps, run_id)
    files = table.all_rows().filter(is_kind("file"))
    return files.select(
        "archive_id", "member", "inner_name", "folder", "size_bytes", "sha256"
    )


def _intake_counts() -> list[Column]:
    return [
        count_if(is_kind("archive")).alias("deliveries"),
        count("problem").alias("unreadable"),
        count_if(is_kind("member")).alias("members"),
    ]
