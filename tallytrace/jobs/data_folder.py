"""Incrementally load downloads into the data folder tables that reports and streams read.

Each run adds one version to a table and skips downloads ingested by earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, to_date

from tallytrace.functions.names import parse_issue_time
from tallytrace.functions.parsing import parse_log_timestamp
from tallytrace.jobs.runs import Job, Run
from tallytrace.operators.ordering import Ordering, position
from tallytrace.sinks.versions import VersionedTable
from tallytrace.sources.archives import is_kind, top_level_log, unpack_logs
from tallytrace.sources.log_text import split_fields, split_lines
from tallytrace.sources.registry_csv import parse_extracts, unpack_extracts
from tallytrace.sources.tables import REGISTRY_FIELDS, SCHEMAS, table_path
from tallytrace.storage import materialize_as_parquet

_MEMBER_KEYS = ["archive_id", "member"]
_LOG_KEYS = [*_MEMBER_KEYS, "inner_name"]


def load_logs(archives: DataFrame, data_dir: str, run_id: int | None = None) -> None:
    """Load the logs of each valid machine archive (zip or 7z) into ``log_files`` and their lines into ``log_lines``.

    Each top-level ``.dat`` file is a log with its own ``file_id``. A machine archive with no such file
    is recorded as a log with no lines. Lines are partitioned by ``log_date``.
    """
    spark = archives.sparkSession
    files_table = _table(spark, data_dir, "log_files")
    lines_schema = f"{SCHEMAS['log_lines']}, log_date date"
    lines_table = VersionedTable(
        spark,
        table_path(data_dir, "log_lines"),
        lines_schema,
        partition_by=["log_date"],
    )

    def run_steps(run: Run) -> None:
        def reserve_ids() -> dict[str, int]:
            last_reserved_id = max(
                (ids["last"] for ids in run.job.records("ids").values()), default=0
            )
            return {
                "before": last_reserved_id,
                "last": last_reserved_id + logs().count(),
            }

        def assign_file_ids() -> DataFrame:
            numbered_logs = Ordering.sampled(logs(), [], _LOG_KEYS).with_columns(
                logs(), file_id=position()
            )
            return numbered_logs.withColumn(
                "file_id", col("file_id") + id_range["before"]
            )

        def publish_lines() -> None:
            parsed_lines = split_fields(
                split_lines(
                    unpacked().filter(is_kind("piece")).join(logs_with_ids(), _LOG_KEYS)
                )
            )
            lines_table.publish(
                parsed_lines.withColumn(
                    "log_date", to_date(parse_log_timestamp("data_hora"))
                ),
                run.number,
            )

        def publish_files() -> None:
            logs_with_metadata = logs_with_ids().join(
                run.inputs.select("archive_id", "file_name", "landed_at"), "archive_id"
            )
            log_files = logs_with_metadata.withColumnsRenamed(
                {"file_name": "archive_name", "member": "member_name"}
            )
            files_table.publish(log_files, run.number)

        unpacked = run.stage(
            "unpack", lambda: unpack_logs(run.inputs, top_level_log, seven_zip=True)
        )
        logs = run.stage("logs", lambda: _select_valid_logs(unpacked()))
        id_range = run.step("ids", reserve_ids)
        logs_with_ids = run.stage("number", assign_file_ids)
        run.record_failures(unpacked)
        run.step("lines", publish_lines)
        run.step("files", publish_files)

    Job.on_archives(archives, f"{data_dir}/loads/logs").carry_out(run_steps, run_id)


def load_registry(
    archives: DataFrame, data_dir: str, run_id: int | None = None
) -> None:
    """Load the extracts into ``registry_rows``. ``issued_at`` falls back to ``landed_at`` if the file name has no timestamp."""
    table = _table(archives.sparkSession, data_dir, "registry_rows")
    issued_at = coalesce(parse_issue_time("file_name"), "landed_at").alias("issued_at")

    def run_steps(run: Run) -> None:
        def publish_rows() -> None:
            source_metadata = run.inputs.select(
                "archive_id",
                col("file_name").alias("source_name"),
                issued_at,
                "landed_at",
            )
            table.publish(
                parse_extracts(members(), REGISTRY_FIELDS).join(
                    materialize_as_parquet(source_metadata), "archive_id"
                ),
                run.number,
            )

        members = run.stage("unpack", lambda: unpack_extracts(run.inputs))
        run.record_failures(members)
        run.step("rows", publish_rows)

    Job.on_archives(archives, f"{data_dir}/loads/registry").carry_out(run_steps, run_id)


def _table(spark: SparkSession, data_dir: str, name: str) -> VersionedTable:
    return VersionedTable(spark, table_path(data_dir, name), SCHEMAS[name])


def _select_valid_logs(unpacked: DataFrame) -> DataFrame:
    valid_members = unpacked.filter(is_kind("member") & col("problem").isNull()).select(
        *_MEMBER_KEYS
    )
    return valid_members.join(
        unpacked.filter(is_kind("file")).select(*_LOG_KEYS), _MEMBER_KEYS, "left"
    )
