"""Read downloaded state archives from a folder. They may be far too large to fit in a row.

Each task opens an archive by path and reads only its assigned span (index range) of entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from typing import BinaryIO
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tallytrace.functions.names import last_segment
from tallytrace.operators.relational import union_all
from tallytrace.sources.containers import (
    CORRUPT_ARCHIVE_ERRORS,
    SEVEN_ZIP_MAGIC,
    Chunker,
    diagnose_zip_error,
    iter_member_rows,
    uncut,
    extract_verified_files,
    list_zip_entries,
)
from tallytrace.sources.expansion import expand_rows
from tallytrace.sources.files import (
    TASK_BYTES,
    list_files,
    open_file,
    estimate_read_partitions,
)
from tallytrace.storage import checkpoint_dataframe, materialize_as_parquet


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List ``.zip`` files recursively, including empty ones. Each row has a ``path`` instead of the content.

    ``archive_id`` is a hash of the file's relative path, its size and the checksums in its central directory.
    It is stable if the file is touched or downloaded again unchanged, or if the folder is moved.
    """
    files = list_files(spark, folder, ".zip")
    repartitioned = files.repartition(spark.sparkContext.defaultParallelism, "path")
    return materialize_as_parquet(
        expand_rows(
            repartitioned,
            files.columns,
            ["location"],
            _directory_digest,
            "directory binary",
        )
    ).select(
        xxhash64("path", "size_bytes", "directory").alias("archive_id"),
        last_segment("path").alias("file_name"),
        "landed_at",
        col("location").alias("path"),
        "size_bytes",
    )


def unpack_members_by_path(
    archives: DataFrame, suffix: str, cut: Chunker = uncut, span_bytes: int = TASK_BYTES
) -> DataFrame:
    """Implement ``unpack_members`` for listed archives: validate all spans in parallel, then extract valid archives."""
    num_partitions = estimate_read_partitions(archives)
    archive_cols = ["archive_id", "file_name", "size_bytes", "path"]
    span_cols = ["path", "first", "last"]
    spans = expand_rows(
        archives,
        archive_cols,
        ["path"],
        partial(_plan_spans, span_bytes),
        "first int, last int, problem string",
    ).repartition(num_partitions, *span_cols)
    checked_spans = checkpoint_dataframe(
        expand_rows(
            spans,
            [*archive_cols, "first", "last"],
            [*span_cols, "problem"],
            _validate_span,
            "problem string",
        )
    )

    archive_status = checked_spans.groupBy("archive_id", "file_name", "size_bytes").agg(
        F.max("problem").alias("problem")
    )
    valid_spans = checked_spans.join(
        archive_status.filter(col("problem").isNull()), "archive_id", "left_semi"
    )
    members = expand_rows(
        valid_spans.repartition(num_partitions, *span_cols),
        ["archive_id", "file_name"],
        span_cols,
        partial(_extract_span, suffix, cut),
        "kind string, member string, size_bytes bigint, content binary",
    )
    return union_all([members, archive_status.withColumn("kind", lit("archive"))])


def _directory_digest(path: str) -> Iterator[dict]:
    with open_file(path) as source:
        try:
            directory = [
                (info.filename, info.CRC) for info in ZipFile(source).infolist()
            ]
        except CORRUPT_ARCHIVE_ERRORS:
            directory = []
    yield {"directory": sha256(ascii(directory).encode()).digest()}


def _diagnose_source(source: BinaryIO) -> str:
    source.seek(0)
    return diagnose_zip_error(source.read(len(SEVEN_ZIP_MAGIC)))


def _plan_spans(span_bytes: int, path: str) -> Iterator[dict]:
    with open_file(path) as source:
        try:
            entries = list_zip_entries(source)
        except CORRUPT_ARCHIVE_ERRORS:
            yield {"problem": _diagnose_source(source)}
            return
    first, size = 0, 0
    for index, entry in enumerate(entries):
        if size >= span_bytes:
            yield {"first": first, "last": index}
            first, size = index, 0
        size += entry.size
    yield {"first": first, "last": len(entries)}


def _validate_span(
    path: str, first: int | None, last: int | None, problem: str | None
) -> Iterator[dict]:
    if problem is None:
        with open_file(path) as source:
            try:
                extract_verified_files(
                    list_zip_entries(source)[first:last], wanted=lambda name: False
                )
            except CORRUPT_ARCHIVE_ERRORS:
                problem = _diagnose_source(source)
    yield {"problem": problem}


def _extract_span(
    suffix: str, cut: Chunker, path: str, first: int, last: int
) -> Iterator[dict]:
    with open_file(path) as source:
        entries = list_zip_entries(source)
        last_entry_by_name = {entry.name: entry for entry in entries}
        for entry in entries[first:last]:
            if entry.name.endswith(suffix) and last_entry_by_name[entry.name] is entry:
                yield from iter_member_rows(entry.name, entry.blocks(), cut)
