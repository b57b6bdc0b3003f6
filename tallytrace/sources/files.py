"""List and open the files of a folder tree on the executors.

Spark's built-in readers skip empty files and names starting with ``_`` or ``.``, and cannot select
files through a join. Here the listing is a regular DataFrame, and only files left after filtering are opened.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, timestamp_micros

from tallytrace.sources.containers import BLOCK_BYTES, Chunker, iter_member_rows, uncut
from tallytrace.sources.expansion import expand_rows
from tallytrace.storage import materialize_as_parquet, qualified_path

TASK_BYTES = 128 << 20

_FILE_ENTRY_SCHEMA = "path string, size_bytes bigint, modified_ns bigint"


def list_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Recursively list files with the suffix: relative ``path``, ``location``, ``size_bytes`` and ``landed_at``.

    Folders in the first two levels are distributed across tasks, which list their subtrees in parallel.
    """
    root = qualified_path(spark, folder).rstrip("/")
    entries = expand_rows(
        spark.range(1, numPartitions=1),
        [],
        ["id"],
        lambda _: _entries(root, suffix, False),
        _FILE_ENTRY_SCHEMA,
    )
    for recursive in (False, True):
        repartitioned = entries.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        entries = expand_rows(
            repartitioned,
            [],
            repartitioned.columns,
            partial(_entries, root, suffix, recursive),
            _FILE_ENTRY_SCHEMA,
        )
    return materialize_as_parquet(entries).select(
        "path",
        concat(lit(f"{root}/"), "path").alias("location"),
        "size_bytes",
        timestamp_micros(expr("modified_ns div 1000"))
        .cast("timestamp_ntz")
        .alias("landed_at"),
    )


def estimate_read_partitions(files: DataFrame) -> int:
    """Estimate the partition count from the total file size, which Spark cannot infer from the small listing rows."""
    total_bytes = files.select(F.sum("size_bytes")).first()[0] or 0
    return max(
        files.sparkSession.sparkContext.defaultParallelism, total_bytes // TASK_BYTES
    )


def read_files_as_members(files: DataFrame, chunker: Chunker = uncut) -> DataFrame:
    """Read the listed files as archive member rows, with the file path in ``member``."""

    def read_file(path: str, location: str) -> Iterator[dict]:
        with open_file(location) as source:
            yield from iter_member_rows(
                path, iter(partial(source.read, BLOCK_BYTES), b""), chunker
            )

    return expand_rows(
        files.repartition(estimate_read_partitions(files), "path"),
        [],
        ["path", "location"],
        read_file,
        "archive_id bigint, file_name string, kind string, member string, problem string, size_bytes bigint,"
        " content binary",
    )


def to_arrow_uri(path: str) -> str:
    """Convert a Spark path to a URI that Arrow can open. For S3, Arrow supports only the ``s3`` scheme."""
    return quote(re.sub(r"\As3[an]:", "s3:", path), safe="/:@")


@contextmanager
def open_file(location: str) -> Iterator[BinaryIO]:
    file_system, fs_path = fs.FileSystem.from_uri(to_arrow_uri(location))
    with file_system.open_input_file(fs_path) as file:
        yield io.BufferedReader(_StoredFile(file), BLOCK_BYTES)


class StorageReadError(Exception):
    """An I/O failure, as opposed to corrupt data. It fails the task so that Spark retries it."""


class _StoredFile(io.RawIOBase):
    """Wraps a file on any Arrow file system so that read errors are not mistaken for archive corruption."""

    def __init__(self, file: NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        if position < 0:
            raise OSError("position before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        try:
            data = (
                self._file.read_at(len(buffer), self._position)
                if self._position < self._size
                else b""
            )
        except OSError as error:
            raise StorageReadError(error) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def _entries(
    root: str,
    suffix: str,
    recursive: bool,
    path: str = "",
    size: int | None = None,
    modified: int | None = None,
) -> Iterator[dict]:
    """Yield a file entry unchanged. For a folder (null size), yield its matching files and subfolders still to list."""
    if size is not None:
        yield {"path": path, "size_bytes": size, "modified_ns": modified}
        return
    file_system, root_path = fs.FileSystem.from_uri(to_arrow_uri(root))
    for entry in file_system.get_file_info(
        fs.FileSelector(f"{root_path}/{path}", recursive=recursive)
    ):
        if entry.path.endswith(suffix) if entry.is_file else not recursive:
            yield {
                "path": entry.path.removeprefix(f"{root_path}/"),
                "size_bytes": entry.size,
                "modified_ns": entry.mtime_ns,
            }
