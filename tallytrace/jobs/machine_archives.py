"""Build fast-vote reports per state and election round from standalone machine archives in folders like ``2024_1t_CE``.

A new archive can create or invalidate event pairs involving earlier archives in the same folder. Ballot events are
therefore stored partitioned by folder, and each run recomputes reports only for folders with new events.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_date, when
from pyspark.sql.types import StructType

from tallytrace.functions.messages import is_ballot_event
from tallytrace.functions.names import parse_folder, last_segment, parse_turn
from tallytrace.jobs.fast_votes import REPORT_COLUMNS
from tallytrace.jobs.runs import Job, Run
from tallytrace.jobs.unpacking import extract_matching_lines
from tallytrace.operators.relational import prefilter_by_keys
from tallytrace.plans.fast_votes import count_fast_gaps
from tallytrace.plans.pairs import (
    FIRST_TURN_DAY,
    SECOND_TURN_RULE,
    FastVoteRule,
    event_columns,
    machine_order,
    pair_events,
)
from tallytrace.sinks.tables import read_output_table, write_table
from tallytrace.sinks.versions import VersionedTable
from tallytrace.sources.archives import (
    TARGET_PARTITION_BYTES,
    is_kind,
    top_level_log,
    unpack_files,
)
from tallytrace.sources.files import list_files, read_files_as_members
from tallytrace.storage import clearing_scratch, make_folder, pin_settings
from tallytrace.vocabulary import COUNTED_MESSAGE, ENABLED_MESSAGE, MEMBER_SUFFIX_BY_JOB

_LOG_KEYS = ["member", "inner_name"]
_EVENT_COLUMNS = (
    "member string, inner_name string, line_no int, codigo_urna int, data_hora timestamp_ntz,"
    " is_start boolean, is_end boolean, folder string"
)


@clearing_scratch()
def update_folder_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rule: FastVoteRule = SECOND_TURN_RULE,
    first_turn_since: date = FIRST_TURN_DAY,
) -> DataFrame:
    """Incrementally update ``<output_dir>/report`` from the zip and 7z machine archives under ``input_dir``.

    Archives are identified by path, so files with the same name in different directories are all processed.
    ``folder`` is the first year, round and state match in the path, falling back to the name of ``input_dir``.
    Archives that have no match or are unreadable go to the error table. Events are included from
    ``first_turn_since`` for the first round and from ``rule.since`` otherwise. Returns the stored report.
    """
    report_path = f"{output_dir}/report"
    events_table = VersionedTable(
        spark, f"{output_dir}/events", _EVENT_COLUMNS, partition_by=["folder"]
    )
    folder = coalesce(
        parse_folder("member"), parse_folder(last_segment(lit(input_dir.rstrip("/"))))
    )
    start_date = when(parse_turn("folder") == 1, first_turn_since).otherwise(rule.since)

    def read_report() -> DataFrame:
        make_folder(spark, report_path)
        return read_output_table(
            spark, report_path, StructType.fromDDL(f"folder string, {REPORT_COLUMNS}")
        )

    def run_steps(run: Run) -> None:
        def unpack() -> DataFrame:
            files = unpack_files(
                read_files_as_members(run.inputs),
                top_level_log,
                seven_zip=True,
                share_bytes=TARGET_PARTITION_BYTES,
            )
            error_reason = coalesce(
                "problem", when(is_kind("member") & folder.isNull(), "no_folder")
            )
            return extract_matching_lines(
                files.withColumns({"folder": folder, "problem": error_reason}),
                [ENABLED_MESSAGE, COUNTED_MESSAGE],
            )

        def publish_events() -> None:
            new_events = (
                read_lines()
                .filter(is_ballot_event())
                .select("folder", *_LOG_KEYS, "line_no", *event_columns())
            )
            events_table.publish(
                new_events.filter(
                    col("folder").isNotNull() & (to_date("data_hora") >= start_date)
                ),
                run.number,
            )

        def recompute_report() -> DataFrame:
            changed_folders = (
                events_table.rows_of(run.number).select("folder").distinct()
            )
            affected_events = prefilter_by_keys(
                events_table.all_rows(), changed_folders, "folder"
            ).join(changed_folders, "folder", "left_semi")
            pairs = pair_events(
                affected_events,
                machine_order(affected_events, _LOG_KEYS, within=["folder"]),
            )
            unchanged_rows = read_report().join(changed_folders, "folder", "left_anti")
            return unchanged_rows.unionByName(
                count_fast_gaps(pairs, ["folder", "codigo_urna"], rule)
            )

        read_lines = run.stage("unpack", unpack)
        run.record_failures(read_lines)
        run.step("events", publish_events)
        read_staged_report = run.stage("recount", recompute_report)
        run.step(
            "report",
            lambda: write_table(
                read_staged_report(), report_path, mode="overwrite"
            ).rows,
        )

    pin_settings(
        spark, output_dir, {"rule": rule, "first_turn_since": first_turn_since}
    )
    Job(
        list_files(spark, input_dir, MEMBER_SUFFIX_BY_JOB["logs"]),
        ["path", "size_bytes"],
        output_dir,
    ).carry_out(run_steps)
    return read_report()
