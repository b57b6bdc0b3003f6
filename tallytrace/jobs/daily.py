"""Daily entry point that builds the report or the registry for a turn, a date and a list of states.

The scheduler only needs to assign each run an id. Restarting a run with the same id resumes it
from its first incomplete step.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_distinct,
    max_by,
    struct,
)

from tallytrace import storage
from tallytrace.jobs.fast_votes import append_archive_report
from tallytrace.jobs.registry import rebuild_zones
from tallytrace.plans.acquisition import get_valid_requests
from tallytrace.plans.pairs import SECOND_TURN_RULE, FastVoteRule
from tallytrace.sources.archive_folder import list_archives
from tallytrace.sources.tables import ARCHIVE_TABLES, read_table, table_path
from tallytrace.vocabulary import (
    ARCHIVE_NAME_TEMPLATES,
    JOB_NAMES,
    STATES,
    TURN_DATE_PATTERN,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Request:
    """Parameters for one run. Invalid values raise ``ValueError`` before anything is read or written."""

    job: str
    run_id: int
    turn_date: str
    states: Sequence[str] = STATES

    def __post_init__(self) -> None:
        if self.job not in JOB_NAMES:
            raise ValueError(
                f"job must be one of {', '.join(JOB_NAMES)}, not {self.job!r}"
            )
        if not re.fullmatch(TURN_DATE_PATTERN, self.turn_date or ""):
            raise ValueError(
                f"turn_date must be <turn>_<ddMMyyyyHHmm>, not {self.turn_date!r}"
            )
        if isinstance(self.states, str):
            raise ValueError(
                f"states must be a list of codes, not the text {self.states!r}"
            )

    def file_names(self) -> set[str]:
        turn, timestamp_text = self.turn_date.split("_")
        template = ARCHIVE_NAME_TEMPLATES[self.job]
        return {
            template.format(
                turn=turn, stamp=timestamp_text, year=timestamp_text[4:8], state=state
            )
            for state in self.states
        }


class Summary(NamedTuple):
    """Run metrics: counts of requested (``wanted``) and ``missing`` file names, ``archives`` read and rows written."""

    job: str
    run_id: int
    wanted: int
    missing: int
    archives: int
    rows_written: int


_SUMMARY_SCHEMA = pa.schema(
    {name: pa.string() if name == "job" else pa.int64() for name in Summary._fields}
)


@storage.clearing_scratch()
def run(
    spark: SparkSession,
    request: Request,
    input_dir: str,
    output_dir: str,
    rule: FastVoteRule = SECOND_TURN_RULE,
    seven_zip: bool = False,
) -> Summary:
    """Append the fast-vote report under ``<output_dir>/logs``, or overwrite the zones under ``<output_dir>/registry``.

    A registry run that finds none of its archives leaves the existing zones unchanged.
    """
    expected_names = request.file_names()
    archives = read_downloads(spark, input_dir, request.job).filter(
        col("file_name").isin(*expected_names)
    )
    archive_count, distinct_name_count = archives.select(
        count("*"), count_distinct("file_name")
    ).first()
    if not archive_count:
        logger.warning(
            "run %d of %s found none of its archives; its result is empty",
            request.run_id,
            request.job,
        )

    job_dir = f"{output_dir}/{request.job}"
    if request.job == "logs":
        rows_written = append_archive_report(
            archives, job_dir, request.run_id, rule, seven_zip
        ).count()
    else:
        rows_written = (
            rebuild_zones(archives, job_dir, request.run_id) if archive_count else 0
        )
    return Summary(
        request.job,
        request.run_id,
        len(expected_names),
        len(expected_names) - distinct_name_count,
        archive_count,
        rows_written,
    )


def run_latest(requests: DataFrame, input_dir: str, output_dir: str) -> DataFrame:
    """Run the latest valid request for each job and return the summaries. Older requests are not backfilled."""
    spark = requests.sparkSession
    latest_request = max_by(
        struct("run_id", "turn_date", array_compact("states")),
        struct("requested_at", "run_id"),
    )
    summaries = [
        run(spark, Request(job, run_id, turn_date, states or []), input_dir, output_dir)
        for job, (run_id, turn_date, states) in sorted(
            get_valid_requests(requests).groupBy("job").agg(latest_request).collect()
        )
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [summary._asdict() for summary in summaries], _SUMMARY_SCHEMA
        )
    )


def read_downloads(spark: SparkSession, input_dir: str, job: str) -> DataFrame:
    """Read the job's archive table if it exists, falling back to the zip files in ``input_dir``."""
    table_name = ARCHIVE_TABLES[job]
    if storage.exists(spark, table_path(input_dir, table_name)):
        return read_table(spark, input_dir, table_name)
    return list_archives(spark, input_dir)
