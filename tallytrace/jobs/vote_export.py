"""Export vote records as numbered CSV packages, with one row per vote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from tallytrace.functions.messages import is_vote
from tallytrace.functions.names import parse_folder
from tallytrace.jobs.runs import Job, Run
from tallytrace.jobs.unpacking import extract_matching_lines
from tallytrace.operators.relational import prefilter_by_keys
from tallytrace.plans.votes import build_vote_records
from tallytrace.sinks.packages import LOGS_PER_PACKAGE, PackageExport
from tallytrace.sinks.versions import VersionedTable
from tallytrace.sources.archives import main_log, unpack_logs
from tallytrace.sources.tables import build_string_schema
from tallytrace.vocabulary import (
    COUNTED_MESSAGE,
    HEADER_PREFIXES,
    HEADERS,
    WAITING_MESSAGE,
)

_VOTE_COLUMNS = (
    f"line_no int, {build_string_schema(HEADERS)},"
    " inicio_voto timestamp_ntz, fim_voto timestamp_ntz, total_sec bigint, tempo_seg bigint"
)
_MEMBER_COLUMNS = "archive_id bigint, member string"
_VOTE_TEXTS = (WAITING_MESSAGE, COUNTED_MESSAGE, *HEADER_PREFIXES.values())


def export_loaded_logs(
    lines: DataFrame,
    files: DataFrame,
    path: str,
    max_packages: int | None = None,
    logs_per_package: int = LOGS_PER_PACKAGE,
) -> PackageExport:
    """Export votes from loaded logs that have not been exported yet, continuing the package numbering.

    Logs are skipped if they have no votes or their archive name lacks a year, election round and state.
    """
    export = PackageExport(
        lines.sparkSession, path, "file_id bigint", _VOTE_COLUMNS, logs_per_package
    )
    files_with_votes = lines.filter(is_vote()).select("file_id").distinct()
    logs = files.select(
        "file_id", parse_folder("archive_name").alias("folder")
    ).dropna()

    def build_votes(selected_logs: DataFrame) -> DataFrame:
        return build_vote_records(
            prefilter_by_keys(lines, selected_logs, "file_id")
        ).join(selected_logs, "file_id")

    export.add(
        logs.join(files_with_votes, "file_id", "left_semi"), build_votes, max_packages
    )
    return export


def discarded_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of readable machine archives that ``export_archives`` skipped for having no votes."""
    return VersionedTable(
        spark,
        f"{output_dir}/discarded",
        f"{_MEMBER_COLUMNS}, folder string",
        compact=True,
    )


def export_archives(
    archives: DataFrame,
    output_dir: str,
    run_id: int | None = None,
    logs_per_package: int = LOGS_PER_PACKAGE,
) -> PackageExport:
    """Export votes from the zip and 7z machine archives nested in the state archives to ``<output_dir>/packages``.

    Previously processed archives are skipped, and package numbering continues across runs.
    """
    spark = archives.sparkSession
    export = PackageExport(
        spark,
        f"{output_dir}/packages",
        _MEMBER_COLUMNS,
        _VOTE_COLUMNS,
        logs_per_package,
    )

    def run_steps(run: Run) -> None:
        def unpack() -> DataFrame:
            return extract_matching_lines(
                unpack_logs(run.inputs, main_log, seven_zip=True), _VOTE_TEXTS
            )

        def build_votes(selected_logs: DataFrame) -> DataFrame:
            return build_vote_records(read_lines(), file_keys=export.log_keys).join(
                selected_logs, export.log_keys
            )

        read_lines = run.stage("unpack", unpack)
        read_vote_counts = run.stage(
            "count", lambda: _count_votes_per_member(read_lines())
        )
        run.record_failures(read_lines)
        run.step(
            "discarded",
            lambda: discarded_table(spark, output_dir).publish(
                read_vote_counts().filter("votes = 0"), run.number
            ),
        )
        run.step(
            "packages",
            lambda: export.add(read_vote_counts().filter("votes > 0"), build_votes),
        )

    Job.on_archives(
        archives.filter(parse_folder("file_name").isNotNull()), output_dir
    ).carry_out(run_steps, run_id)
    return export


def package_sizes(export: PackageExport) -> DataFrame:
    """Count the logs and votes in each package by reading its CSV files."""
    return (
        export.rows()
        .groupBy("package", "folder")
        .agg(count_distinct(*export.log_keys).alias("files"), count("*").alias("votes"))
    )


def _count_votes_per_member(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(col("member").isNotNull() & col("problem").isNull())
        .groupBy("archive_id", "member", "file_name")
        .agg(count_if(is_vote()).alias("votes"))
        .select(
            "archive_id", "member", parse_folder("file_name").alias("folder"), "votes"
        )
    )
