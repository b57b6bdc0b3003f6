"""Build the fast-vote report and vote records from a landing directory of extracted logs.

Logs are identified by their relative path and must be written atomically, e.g. via a rename.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallytrace.functions.messages import is_ballot_event
from tallytrace.jobs.fast_votes import append_report
from tallytrace.jobs.runs import Job, Run
from tallytrace.plans.pairs import SECOND_TURN_RULE, FastVoteRule
from tallytrace.plans.votes import build_vote_records
from tallytrace.sinks.versions import VersionedTable
from tallytrace.sources.log_folder import list_logs, read_listed_lines
from tallytrace.sources.log_text import TYPED_LINE_SCHEMA, split_fields, parse_lines
from tallytrace.sources.tables import build_string_schema
from tallytrace.storage import clearing_scratch, pin_settings
from tallytrace.vocabulary import HEADERS

# Path of extracted machine logs, relative to the landing directory.
MACHINE_LOG_PATTERN = r"\Alogs/[^/]+/[^/]*\.dat\z"

_VOTE_COLUMNS = (
    f"path string, line_no int, {build_string_schema(HEADERS)},"
    " inicio_voto timestamp_ntz, fim_voto timestamp_ntz, tempo_seg bigint"
)


@clearing_scratch()
def append_folder_report(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    rule: FastVoteRule = SECOND_TURN_RULE,
) -> DataFrame:
    """Append the fast-vote report for new ``logs/<machine>/*.dat`` files to ``<output_dir>/report``.

    Returns the rows written by the latest run. Previously processed files are not reopened.
    """
    logs = list_logs(spark, landing_dir)
    return _append_incremental_report(
        logs,
        lambda new_logs: split_fields(read_listed_lines(new_logs)),
        output_dir,
        rule,
    )


def append_table_report(
    lines: DataFrame, output_dir: str, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Append the same report as ``append_folder_report``, using a typed table loaded from the landing directory."""
    return _append_incremental_report(
        lines, lambda new_lines: new_lines, output_dir, rule
    )


def extract_votes_by_path(lines: DataFrame) -> DataFrame:
    """Return one row per vote from typed or text log lines, using ``path`` as the file key."""
    return build_vote_records(lines, file_keys=["path"]).drop("tempo", "total_sec")


class IngestionResult(NamedTuple):
    """Output tables of ``ingest_vote_rows``: typed lines, vote records, and logs discarded for having no votes."""

    lines: VersionedTable
    votes: VersionedTable
    discarded: VersionedTable


@clearing_scratch()
def ingest_vote_rows(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> IngestionResult:
    """Recursively ingest new logs as typed lines, then write the vote records derived from the stored lines."""
    tables = IngestionResult(
        VersionedTable(spark, f"{output_dir}/lines", TYPED_LINE_SCHEMA),
        VersionedTable(spark, f"{output_dir}/votes", _VOTE_COLUMNS),
        VersionedTable(spark, f"{output_dir}/discarded", "path string", compact=True),
    )

    def run_steps(run: Run) -> None:
        def publish_table(
            step_name: str, table: VersionedTable, build_df: Callable[[], DataFrame]
        ) -> None:
            run.step(step_name, lambda: table.publish(build_df(), run.number))

        publish_table(
            "lines", tables.lines, lambda: parse_lines(read_listed_lines(run.inputs))
        )
        publish_table(
            "votes",
            tables.votes,
            lambda: extract_votes_by_path(tables.lines.rows_of(run.number)),
        )
        paths_with_votes = tables.votes.rows_of(run.number).select("path").distinct()
        publish_table(
            "discarded",
            tables.discarded,
            lambda: run.inputs.join(paths_with_votes, "path", "left_anti"),
        )

    Job(list_logs(spark, landing_dir), ["path"], output_dir).carry_out(run_steps)
    return tables


def _append_incremental_report(
    inputs: DataFrame,
    read_lines: Callable[[DataFrame], DataFrame],
    output_dir: str,
    rule: FastVoteRule,
) -> DataFrame:
    def run_steps(run: Run) -> DataFrame:
        def extract_events() -> DataFrame:
            return (
                read_lines(run.inputs)
                .filter(is_ballot_event())
                .drop("line", "log_level", "codigo_verificacao")
            )

        return append_report(run, run.stage("events", extract_events), ["path"], rule)

    pin_settings(inputs.sparkSession, output_dir, rule)
    return Job(
        inputs.filter(col("path").rlike(MACHINE_LOG_PATTERN)), ["path"], output_dir
    ).carry_out(run_steps)
