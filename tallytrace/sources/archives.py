"""Unpack state archives and the machine archives nested inside them.

Corrupt downloads do not fail the job. Every archive, member and file produces a metadata row,
with ``problem`` set if it could not be unpacked. The ``kind`` column identifies the row type.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, when, zeroifnull

from tallytrace.functions.parsing import evaluate_once
from tallytrace.sources.archive_folder import unpack_members_by_path
from tallytrace.sources.containers import (
    CORRUPT_ARCHIVE_ERRORS,
    SEVEN_ZIP_MAGIC,
    ZIP_MAGIC,
    Chunker,
    diagnose_zip_error,
    iter_member_rows,
    iter_numbered_chunks,
    uncut,
    extract_verified_files,
    list_zip_entries,
)
from tallytrace.sources.expansion import repartition_chunks, expand_rows
from tallytrace.sources.seven_zip import list_seven_zip_entries
from tallytrace.vocabulary import LOG_SUFFIX, MAIN_LOG_NAME, MEMBER_SUFFIX_BY_JOB

# Maximum compressed size of a machine archive parsed by a single task. Chunks of larger ones are repartitioned.
TARGET_PARTITION_BYTES = 1 << 20

_MEMBER_SCHEMA = (
    "kind string, member string, problem string, size_bytes bigint, content binary"
)
_FILE_SCHEMA = (
    "kind string, inner_name string, problem string, size_bytes bigint, sha256 string,"
    " first_line_no int, content binary"
)


def unpack_members(archives: DataFrame, suffix: str, cut: Chunker = uncut) -> DataFrame:
    """Return an ``archive`` row per archive and, for valid zips, a ``member`` row per name with the suffix.

    The input needs ``archive_id``, ``file_name`` and either ``content`` (raw bytes) or ``path`` (as returned
    by ``list_archives``). If ``cut`` splits a member, the chunks after the first become ``piece`` rows.
    """
    if "content" not in archives.columns:
        return unpack_members_by_path(archives, suffix, cut)
    extract_members = partial(_extract_members, suffix, cut)
    return expand_rows(
        archives,
        ["archive_id", "file_name"],
        ["content"],
        extract_members,
        _MEMBER_SCHEMA,
    )


def unpack_logs(
    archives: DataFrame,
    wanted: Callable[[str], bool],
    seven_zip: bool = False,
    share_bytes: int | None = TARGET_PARTITION_BYTES,
) -> DataFrame:
    """Extract the log members of the state archives and apply ``unpack_files`` to them."""
    return unpack_files(
        unpack_members(archives, MEMBER_SUFFIX_BY_JOB["logs"]),
        wanted,
        seven_zip,
        share_bytes,
    )


def unpack_files(
    members: DataFrame,
    wanted: Callable[[str], bool],
    seven_zip: bool = False,
    share_bytes: int | None = None,
    digests: bool = False,
) -> DataFrame:
    """Repartition the members across the cluster and unpack them as zip or, optionally, 7z.

    ``archive`` and ``member`` rows are retained without their content. Each file of a valid member that
    matches ``wanted`` adds a ``file`` row with its size and, if ``digests`` is set, its SHA-256. Its
    content is emitted as ``piece`` rows of about 1-2 MB, split on line boundaries.

    Compressed files are not splittable, but parsing is much slower than decompression. A member larger
    than ``share_bytes`` is therefore unpacked by one task, and only its chunks are shuffled again.
    """
    input_cols = ["kind", "problem", "size_bytes", "content"]
    passthrough_cols = [name for name in members.columns if name not in input_cols]

    def unpack(df: DataFrame) -> DataFrame:
        return expand_rows(
            df,
            passthrough_cols,
            input_cols,
            partial(_extract_files, wanted, seven_zip, digests),
            _FILE_SCHEMA,
        )

    repartitioned = members.repartition("archive_id", "member")
    if share_bytes is None:
        return unpack(repartitioned)
    # The filters are not pushed below the shuffle, so both branches reuse it and state archives are opened once.
    flagged_members = repartitioned.withColumn(
        "is_large", evaluate_once(zeroifnull(length("content")) > share_bytes)
    )
    large_member_rows = repartition_chunks(
        unpack(flagged_members.filter("is_large")),
        "archive_id",
        "member",
        "inner_name",
        "first_line_no",
    )
    return unpack(flagged_members.filter("NOT is_large")).unionByName(large_member_rows)


def is_kind(kind: str) -> Column:
    return col("kind") == kind


def get_unpack_failures(unpacked: DataFrame) -> DataFrame:
    """Return the archives (null ``member``) and members that failed to unpack, with the reason."""
    return unpacked.filter(col("problem").isNotNull()).select(
        "archive_id",
        "member",
        "file_name",
        col("problem").alias("reason"),
        "size_bytes",
    )


def detect_container_format(content: Column) -> Column:
    """Detect the format from the magic bytes, without checking the file name or the content's integrity."""
    return (
        when(length(content) == 0, "empty")
        .when(content.substr(1, len(ZIP_MAGIC)) == lit(ZIP_MAGIC), "zip")
        .when(content.substr(1, len(SEVEN_ZIP_MAGIC)) == lit(SEVEN_ZIP_MAGIC), "7z")
        .otherwise("other")
    )


def any_file(name: str) -> bool:
    return True


def no_file(name: str) -> bool:
    return False


def top_level_log(name: str) -> bool:
    return name.endswith(LOG_SUFFIX) and "/" not in name


def main_log(name: str) -> bool:
    return name == MAIN_LOG_NAME


def _extract_members(suffix: str, cut: Chunker, content: bytes) -> Iterator[dict]:
    files, problem = _open(content, lambda name: name.endswith(suffix), seven_zip=False)
    yield {"kind": "archive", "problem": problem, "size_bytes": len(content)}
    for name, blocks in files.items():
        yield from iter_member_rows(name, blocks, cut)


def _extract_files(
    wanted: Callable[[str], bool],
    seven_zip: bool,
    digests: bool,
    kind: str,
    problem: str | None,
    size: int,
    content: bytes | None,
) -> Iterator[dict]:
    files = {}
    if kind == "member":
        files, problem = _open(content, wanted, seven_zip)
    yield {"kind": kind, "problem": problem, "size_bytes": size}
    for name, blocks in files.items():
        yield from _iter_file_rows(name, blocks, digests)


def _iter_file_rows(
    name: str, blocks: Iterable[bytes], compute_digest: bool
) -> Iterator[dict]:
    digest, size = hashlib.sha256(), 0
    for chunk in iter_numbered_chunks(blocks):
        yield {"kind": "piece", "inner_name": name, **chunk}
        if compute_digest:
            digest.update(chunk["content"])
        size += len(chunk["content"])
    yield {
        "kind": "file",
        "inner_name": name,
        "size_bytes": size,
        "sha256": digest.hexdigest() if compute_digest else None,
    }


def _open(
    content: bytes, wanted: Callable[[str], bool], seven_zip: bool
) -> tuple[dict, str | None]:
    """Return ``(files, None)`` with the files matching ``wanted``, or ``({}, problem)`` if unpacking fails."""
    as_seven_zip = seven_zip and content.startswith(SEVEN_ZIP_MAGIC)
    try:
        entries = (
            list_seven_zip_entries(content)
            if as_seven_zip
            else list_zip_entries(io.BytesIO(content))
        )
        return extract_verified_files(entries, wanted), None
    except CORRUPT_ARCHIVE_ERRORS:
        return {}, "damaged" if as_seven_zip else diagnose_zip_error(content)
