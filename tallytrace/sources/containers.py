"""Read a single archive inside a task. An archive is valid only if every entry passes its checksum."""

from __future__ import annotations

import lzma
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

ZIP_MAGIC = b"PK"
SEVEN_ZIP_MAGIC = b"7z\xbc\xaf\x27\x1c"
_ZIP_ENTRY_MAGIC = b"PK\x03\x04"

BLOCK_BYTES = 1 << 20
_MAX_BUFFERED_BYTES = 64 << 20

# Exceptions that the decoders raise on corrupt input.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class ArchiveEntry(NamedTuple):
    """A file in an archive. ``blocks`` decompresses it and raises if it is corrupt. Directory names end in a slash."""

    name: str
    size: int
    blocks: Callable[[], Iterator[bytes]]


# Regroups a member's blocks into chunks that can be parsed independently.
Chunker = Callable[[Iterable[bytes]], Iterator[bytes]]


def uncut(blocks: Iterable[bytes]) -> Iterator[bytes]:
    yield b"".join(blocks)


def iter_numbered_chunks(blocks: Iterable[bytes]) -> Iterator[dict]:
    """Yield line-aligned chunks of about 1-2 blocks, each with its ``first_line_no`` and ``content``."""
    buffer, line_no = b"", 1
    for block in blocks:
        if len(buffer) >= BLOCK_BYTES and (split_offset := buffer.rfind(b"\n") + 1):
            yield {"first_line_no": line_no, "content": buffer[:split_offset]}
            buffer, line_no = buffer[split_offset:], line_no + buffer.count(b"\n")
        buffer += block
    if buffer:
        yield {"first_line_no": line_no, "content": buffer}


def iter_member_rows(
    name: str, blocks: Iterable[bytes], chunker: Chunker
) -> Iterator[dict]:
    """Yield a ``member`` row for the first chunk and a ``piece`` row for each subsequent one."""
    for index, chunk in enumerate(chunker(blocks)):
        yield {
            "kind": "piece" if index else "member",
            "member": name,
            "size_bytes": len(chunk),
            "content": chunk,
        }


def list_zip_entries(source: BinaryIO) -> list[ArchiveEntry]:
    archive = zipfile.ZipFile(source)
    # The central directory is located by searching from the end. In a truncated download, the one
    # found may belong to a nested zip, in which case it does not cover the start of the file.
    source.seek(0)
    has_archive_magic = source.read(len(SEVEN_ZIP_MAGIC)).startswith(
        (_ZIP_ENTRY_MAGIC, SEVEN_ZIP_MAGIC)
    )
    first_offset = min(
        (info.header_offset for info in archive.infolist()), default=archive.start_dir
    )
    if first_offset < 0 or (has_archive_magic and first_offset > 0):
        raise zipfile.BadZipFile("the directory is not that of this archive")

    def iter_blocks(info: zipfile.ZipInfo) -> Iterator[bytes]:
        with archive.open(info) as stream:
            yield from iter(partial(stream.read, BLOCK_BYTES), b"")

    return [
        ArchiveEntry(info.filename, info.file_size, partial(iter_blocks, info))
        for info in archive.infolist()
    ]


def extract_verified_files(
    entries: Iterable[ArchiveEntry], wanted: Callable[[str], bool]
) -> dict[str, Iterable[bytes]]:
    """Verify all entries and return the blocks of each file matching ``wanted``, keeping the last entry per name.

    Small files are buffered during verification; the rest are decompressed again when read.
    """
    files = {}
    remaining_buffer_bytes = _MAX_BUFFERED_BYTES
    for entry in entries:
        should_extract = wanted(entry.name) and not entry.name.endswith("/")
        if should_extract and entry.size <= remaining_buffer_bytes:
            remaining_buffer_bytes -= entry.size
            files[entry.name] = list(entry.blocks())
            continue
        deque(entry.blocks(), maxlen=0)
        if should_extract:
            files[entry.name] = entry.blocks()
    return files


def diagnose_zip_error(header: bytes) -> str:
    """Return the reason a file could not be unpacked as a zip, based on its leading bytes."""
    if not header:
        return "empty"
    if header.startswith(ZIP_MAGIC):
        return "damaged"
    return "seven_zip" if header.startswith(SEVEN_ZIP_MAGIC) else "not_zip"
