"""Utilities for the cluster's shared file system: scratch directories, checkpoints and atomic publishing.

Paths are resolved through the Hadoop FileSystem API, so any scheme that Spark can write to is supported.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_NO_LOCALITY_SETTING = "spark.sql.sources.ignoreDataLocality"

_RELATION = "LogicalRelation"
_FILE_SOURCE = "HadoopFsRelation"

_pending_cleanup: ContextVar[list[ScratchDir] | None] = ContextVar(
    "scratch folders to clear", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory for intermediate data, initializing it from the Spark config if needed.

    Local sessions fall back to a temporary directory. On a cluster the setting is
    required, because data on a node's local disk is lost if that node fails.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tallytrace-"))
    return sc.getCheckpointDir()


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame like ``checkpoint_dataframe``, but as Parquet so that join planning uses its actual size.

    Spark then broadcasts it if it is under the broadcast threshold, and shuffles it otherwise.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(
        write_scratch(rows, "table")
    )


def get_input_size_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's input files as listed by Spark, ignoring non-file sources."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = [
        leaf.relation()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == _RELATION
    ]
    return sum(
        source.sizeInBytes()
        for source in sources
        if source.getClass().getSimpleName() == _FILE_SOURCE
    )


def write_scratch(rows: DataFrame, label: str) -> str:
    """Write a DataFrame as Parquet to a new scratch directory and return its path."""
    path = ScratchDir(rows.sparkSession, label).path
    rows.write.parquet(path)
    return path


class ScratchDir:
    """A scratch directory named with a random token, under the checkpoint directory by default.

    These are the only paths this library deletes. A resumed run passes its original ``token`` to reuse its directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        label: str,
        parent: str | None = None,
        token: uuid.UUID | None = None,
    ):
        self._spark = spark
        self._path = f"{parent or get_checkpoint_dir(spark)}/{label}-{(token or uuid.uuid4()).hex}"
        if (scratch_dirs := _pending_cleanup.get()) is not None:
            scratch_dirs.append(self)

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


@contextmanager
def clearing_scratch() -> Iterator[None]:
    """Delete the scratch directories created in the block or decorated function once it succeeds.

    DataFrames that read them must not be used afterwards. Directories created outside such a block are retained.
    """
    scratch_dirs: list[ScratchDir] = []
    reset_token = _pending_cleanup.set(scratch_dirs)
    try:
        yield
    finally:
        _pending_cleanup.reset(reset_token)
    for scratch_dir in scratch_dirs:
        scratch_dir.remove()


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path and atomically rename it to ``target`` once the block succeeds.

    Readers never see a partial ``target``. Spark ignores the staging path left by an interrupted run.
    """
    staging_path = f"{target.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    yield staging_path
    fs, source = _resolve_hadoop_path(spark, staging_path)
    if exists(spark, target) or not fs.rename(
        source, _resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"could not publish {target}; is another run writing to it?")


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing parallelism to one task per core, unless the session already configures it.

    By default Spark launches one task per directory, which takes far longer than listing a machine's single log.
    """
    with _temporary_conf_default(
        spark, _LISTING_TASKS_SETTING, spark.sparkContext.defaultParallelism
    ):
        yield


@contextmanager
def small_file_listing(spark: SparkSession) -> Iterator[None]:
    """Apply ``batched_listing`` and skip data locality lookups, since each task reads many files."""
    with batched_listing(spark), _temporary_conf_default(
        spark, _NO_LOCALITY_SETTING, True
    ):
        yield


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_folder_numbers(spark: SparkSession, path: str, prefix: str = "") -> list[int]:
    """Return ``n`` for each ``<prefix><n>`` directory directly under ``path``, in ascending order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(
        int(match[1])
        for name in names
        if (match := re.fullmatch(f"{prefix}(-?[0-9]+)", name))
    )


def is_partitioned(spark: SparkSession, path: str) -> bool:
    """Return whether a ``column=value`` partition directory exists directly under ``path``."""
    fs, pattern = _resolve_hadoop_path(spark, f"{path}/*=*")
    return any(status.isDirectory() for status in fs.globStatus(pattern) or ())


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically."""
    with publishing(spark, path) as staging_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def pin_settings(spark: SparkSession, folder: str, settings: object) -> None:
    """Save an incremental output's settings on first use, and raise ``ValueError`` if a later run changes them."""
    settings_path = f"{folder}/_settings"
    if not exists(spark, settings_path):
        write_text(spark, settings_path, repr(settings))
    if (pinned := read_text(spark, settings_path)) != repr(settings):
        raise ValueError(
            f"{folder} was made with {pinned}; use another folder for {settings!r}"
        )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: int | bool
) -> Iterator[None]:
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
