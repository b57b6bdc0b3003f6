"""Write the fast-vote report to a table, appending once per archive run or once per log landing date."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date
from pyspark.sql.types import StructType

from tallytrace.jobs.runs import Job, Run
from tallytrace.jobs.unpacking import extract_matching_lines
from tallytrace.operators.relational import prefilter_by_keys
from tallytrace.plans.fast_votes import (
    count_fast_votes,
    count_fast_gaps,
    sort_by_frequency,
    report_order,
)
from tallytrace.plans.pairs import (
    SECOND_TURN_RULE,
    FastVoteRule,
    extract_ballot_events,
    machine_order,
    pair_events,
)
from tallytrace.sinks.tables import WriteResult, read_output_table, write_table
from tallytrace.sinks.versions import VersionedTable
from tallytrace.sources.archives import top_level_log, unpack_logs
from tallytrace.storage import (
    clearing_scratch,
    exists,
    materialize_as_parquet,
    pin_settings,
)
from tallytrace.vocabulary import COUNTED_MESSAGE, ENABLED_MESSAGE

REPORT_COLUMNS = "codigo_urna int, tempo_sec bigint, ocorrencias bigint"


def report_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/report", REPORT_COLUMNS)


def append_archive_report(
    archives: DataFrame,
    output_dir: str,
    run_id: int | None = None,
    rule: FastVoteRule = SECOND_TURN_RULE,
    seven_zip: bool = False,
) -> DataFrame:
    """Build the report from the logs in the given state archives and append it to ``<output_dir>/report``.

    Returns the rows written by the run. With a ``run_id``, all archives are processed; reusing the id
    resumes that run without appending duplicates. Without one, only unprocessed archives are read,
    if there are any. Machine archives in 7z format go to the error table unless ``seven_zip`` is set.
    """

    def run_steps(run: Run) -> DataFrame:
        def extract_lines() -> DataFrame:
            return extract_matching_lines(
                unpack_logs(run.inputs, top_level_log, seven_zip),
                [ENABLED_MESSAGE, COUNTED_MESSAGE],
            )

        lines = run.stage("unpack", extract_lines)
        run.record_failures(lines)
        return append_report(run, lines, ["archive_id", "member", "inner_name"], rule)

    if run_id is None:
        pin_settings(
            archives.sparkSession, output_dir, {"rule": rule, "seven_zip": seven_zip}
        )
    return Job.on_archives(archives, output_dir, incremental=run_id is None).carry_out(
        run_steps, run_id
    )


def append_report(
    run: Run,
    lines: Callable[[], DataFrame],
    file_keys: Sequence[str],
    rule: FastVoteRule,
) -> DataFrame:
    """Append the report as a step of the run and return the written rows, most frequent first."""
    table = report_table(run.job.spark, run.job.output_dir)

    def publish_report() -> None:
        table.publish(
            sort_by_frequency(count_fast_votes(lines(), rule, file_keys)), run.number
        )

    run.step("report", publish_report)
    return table.rows_of(run.number).orderBy(report_order())


@clearing_scratch()
def append_daily_reports(
    lines: DataFrame, files: DataFrame, path: str, rule: FastVoteRule = SECOND_TURN_RULE
) -> WriteResult:
    """Write one report per landing date in ``files``, each using only the logs that landed on that date.

    Pass all files for one date, or for many dates to backfill in a single scan of the lines. Each date is
    its own partition, so rerunning it is idempotent and leaves other dates untouched.
    """
    file_dates = _get_file_run_dates(files)
    events = materialize_as_parquet(
        extract_ballot_events(
            prefilter_by_keys(lines, file_dates, "file_id"), rule
        ).join(file_dates, "file_id")
    )
    pairs = pair_events(events, machine_order(events, within=["run_date"]))
    report = materialize_as_parquet(
        count_fast_gaps(pairs, ["run_date", "codigo_urna"], rule)
    )

    # A late-arriving log can invalidate all findings for its date, and dynamic overwrite skips partitions with no new rows.
    for (run_date,) in (
        file_dates.select("run_date").subtract(report.select("run_date")).collect()
    ):
        if exists(lines.sparkSession, partition_path := f"{path}/run_date={run_date}"):
            write_table(
                report.drop("run_date").limit(0), partition_path, mode="overwrite"
            )
    return write_table(
        report, path, mode="replace_partitions", partition_by=["run_date"]
    )


@clearing_scratch()
def update_daily_reports(
    lines: DataFrame,
    files: DataFrame,
    output_dir: str,
    rule: FastVoteRule = SECOND_TURN_RULE,
) -> DataFrame:
    """Run ``append_daily_reports`` only for dates with unprocessed files, and return the full table."""
    spark = lines.sparkSession
    path = f"{output_dir}/daily_report"
    pin_settings(spark, path, rule)
    processed_files_table = VersionedTable(
        spark, f"{output_dir}/finished_files", "file_id bigint, run_date date"
    )
    new_files = materialize_as_parquet(
        _get_file_run_dates(files).subtract(processed_files_table.all_rows())
    )
    if not new_files.isEmpty():
        files_to_process = files.join(
            new_files.select("run_date").distinct(),
            to_date("landed_at") == col("run_date"),
            "left_semi",
        )
        append_daily_reports(
            lines, materialize_as_parquet(files_to_process), path, rule
        )
        processed_files_table.publish(new_files)
    return read_output_table(
        spark, path, StructType.fromDDL(f"run_date date, {REPORT_COLUMNS}")
    )


def _get_file_run_dates(files: DataFrame) -> DataFrame:
    return files.select("file_id", to_date("landed_at").alias("run_date"))
