"""Numbered job runs with input tracking and step-level checkpoints for resuming after a restart."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tallytrace import storage
from tallytrace.operators.relational import prefilter_by_keys
from tallytrace.sinks.versions import VersionedTable, read_folders
from tallytrace.sources.archives import get_unpack_failures

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

MAX_RETRIES = 1

_ERROR_COLUMNS = "archive_id bigint, member string, file_name string, reason string, size_bytes bigint"


def error_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of archives and members skipped due to errors, with one version per run."""
    return VersionedTable(spark, f"{output_dir}/errors", _ERROR_COLUMNS, compact=True)


@dataclass(frozen=True)
class Job:
    """A resumable job over ``inputs`` identified by ``keys``, with run state under ``<output_dir>/runs``.

    If ``incremental`` is true, each run processes only inputs not assigned to another run. Otherwise it processes all.
    """

    inputs: DataFrame
    keys: Sequence[str]
    output_dir: str
    incremental: bool = True

    @classmethod
    def on_archives(
        cls, archives: DataFrame, output_dir: str, incremental: bool = True
    ) -> Job:
        """Create a job that keys table rows by delivery, and listed files by ID regardless of modification time."""
        keys = (
            ["archive_id", "file_name", "landed_at"]
            if "content" in archives.columns
            else ["archive_id"]
        )
        return cls(archives, keys, output_dir, incremental)

    @property
    def spark(self) -> SparkSession:
        return self.inputs.sparkSession

    def carry_out(
        self, run_steps: Callable[[Run], Result], run_id: int | None = None
    ) -> Result:
        """Start or resume the given run and return the result of ``run_steps``.

        If ``run_id`` is omitted, interrupted runs are completed first, then a new run starts if there are input
        changes to process. Otherwise nothing more is written and the latest run's result is returned.
        """
        if run_id is not None:
            return self._attempt(run_steps, run_id)
        started_ids = self.run_ids()
        for unfinished_id in sorted(set(started_ids) - self.records("finished").keys()):
            self._attempt(run_steps, unfinished_id)
        if started_ids and not self._has_news(started_ids[-1]):
            logger.info(
                "nothing is new for %s since run %d", self.output_dir, started_ids[-1]
            )
            return self._attempt(run_steps, started_ids[-1])
        return self._attempt(run_steps, max(started_ids, default=-1) + 1)

    def run_ids(self) -> list[int]:
        return storage.list_folder_numbers(self.spark, f"{self.output_dir}/runs")

    def folder(self, run_id: int) -> str:
        return f"{self.output_dir}/runs/{run_id}"

    def records(self, step_name: str) -> dict[int, object]:
        """Return a step's checkpointed results, keyed by the ID of each run that completed it."""
        paths = {
            run_id: f"{self.folder(run_id)}/{step_name}.json"
            for run_id in self.run_ids()
        }
        completed_ids = (
            run_id for run_id, path in paths.items() if storage.exists(self.spark, path)
        )
        return {
            run_id: json.loads(storage.read_text(self.spark, paths[run_id]))
            for run_id in completed_ids
        }

    def taken_by(self, run_ids: Sequence[int]) -> DataFrame:
        """Return the keys of the inputs assigned to the given runs."""
        manifest_dirs = [f"{self.folder(run_id)}/inputs" for run_id in run_ids]
        return read_folders(
            self.spark, manifest_dirs, self.inputs.select(*self.keys).schema
        )

    def _attempt(self, run_steps: Callable[[Run], Result], run_id: int) -> Result:
        """Execute a run and remove its scratch data on success.

        A new run's directory is published atomically with its input manifest.
        """
        started_ids = self.run_ids()
        if run_id not in started_ids:
            with storage.publishing(self.spark, self.folder(run_id)) as staging_dir:
                self._due().write.parquet(f"{staging_dir}/inputs")
        with storage.clearing_scratch():
            run = Run(
                self,
                run_id,
                takes_all=run_id not in started_ids
                and not (self.incremental and started_ids),
            )
            result = run_steps(run)
        run.step("finished", lambda: True)
        return result

    def _due(self) -> DataFrame:
        input_keys = self.inputs.select(*self.keys).distinct()
        return (
            input_keys.subtract(self.taken_by(self.run_ids()))
            if self.incremental
            else input_keys
        )

    def _has_news(self, last_run_id: int) -> bool:
        if self.incremental:
            return not self._due().isEmpty()
        current_keys = self._due()
        previous_keys = self.taken_by([last_run_id])
        return (
            not current_keys.subtract(previous_keys)
            .union(previous_keys.subtract(current_keys))
            .isEmpty()
        )


class Run:
    """A single job run that checkpoints each completed step in its run directory."""

    def __init__(self, job: Job, run_id: int, takes_all: bool):
        self.job = job
        self.number = run_id
        self._takes_all = takes_all
        token = uuid.UUID(self.step("token", lambda: uuid.uuid4().hex))
        self._work = storage.ScratchDir(
            job.spark, "work", job.folder(run_id), token
        ).path

    @cached_property
    def inputs(self) -> DataFrame:
        """The inputs assigned when the run started, excluding later arrivals."""
        if self._takes_all:
            return self.job.inputs
        manifest = self.job.taken_by([self.number])
        join_keys = list(self.job.keys)
        return prefilter_by_keys(self.job.inputs, manifest, join_keys[0]).join(
            manifest, join_keys, "left_semi"
        )

    def step(self, name: str, action: Callable[[], Result]) -> Result:
        """Return the step's checkpointed result, running ``action`` first if no checkpoint exists.

        The result must be small and JSON-serializable. The action must be idempotent, because the run can be
        interrupted between the action and the checkpoint write.
        """
        spark = self.job.spark
        checkpoint_path = f"{self.job.folder(self.number)}/{name}.json"

        def run_or_load() -> Result:
            if not storage.exists(spark, checkpoint_path):
                storage.write_text(spark, checkpoint_path, json.dumps(action()))
            return json.loads(storage.read_text(spark, checkpoint_path))

        for _ in range(MAX_RETRIES):
            try:
                return run_or_load()
            except Exception:
                logger.warning(
                    "step %s of run %d failed and is tried again",
                    name,
                    self.number,
                    exc_info=True,
                )
        return run_or_load()

    def stage(
        self, name: str, build_df: Callable[[], DataFrame]
    ) -> Callable[[], DataFrame]:
        """Run a step that materializes a DataFrame in the run's scratch directory, and return a reader function.

        The reader rematerializes the data if the scratch directory of an interrupted run has been deleted.
        """
        spark = self.job.spark
        path = f"{self._work}/{name}"

        def materialize() -> str:
            df = build_df()
            if not storage.exists(spark, path):
                with storage.publishing(spark, path) as staging_dir:
                    df.write.parquet(staging_dir)
            return df.schema.toDDL()

        schema = self.step(name, materialize)

        @cache
        def read() -> DataFrame:
            return spark.read.schema(
                schema if storage.exists(spark, path) else materialize()
            ).parquet(path)

        return read

    def record_failures(self, read_unpacked: Callable[[], DataFrame]) -> None:
        """Run a step that appends unpacking failures to the job's error table."""
        errors = error_table(self.job.spark, self.job.output_dir)
        self.step(
            "errors",
            lambda: errors.publish(get_unpack_failures(read_unpacked()), self.number),
        )
