"""Parse the headers of 7z archives, which some machines use for logs. The standard library handles decompression.

Supports unencrypted archives whose files are uncompressed or use a single LZMA or LZMA2 filter.
"""

from __future__ import annotations

import io
import lzma
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

from tallytrace.sources.containers import BLOCK_BYTES, ArchiveEntry

# Section tags and method identifiers of the 7z format.
_END = 0x00
_HEADER = 0x01
_STREAMS = 0x04
_FILES = 0x05
_PACKED = 0x06
_UNPACKED = 0x07
_SUBSTREAMS = 0x08
_SIZES = 0x09
_CHECKSUMS = 0x0A
_FOLDERS = 0x0B
_FOLDER_SIZES = 0x0C
_COUNTS = 0x0D
_NO_STREAM = 0x0E
_EMPTY_FILE = 0x0F
_NAMES = 0x11
_PACKED_HEADER = 0x17
_STORED = b"\x00"
_LZMA = b"\x03\x01\x01"
_LZMA2 = b"\x21"
_SIGNATURE_HEADER_BYTES = 32


class _Cursor(io.BytesIO):
    def number(self) -> int:
        """Read a variable-length integer. The first byte's leading one-bits give the number of extra bytes."""
        first_byte = self.read(1)[0]
        extra_bytes = 8 - (first_byte ^ 0xFF).bit_length()
        return (
            int.from_bytes(self.read(extra_bytes), "little")
            | (first_byte & (0xFF >> extra_bytes)) << 8 * extra_bytes
        )

    def numbers(self, count: int) -> list[int]:
        return [self.number() for _ in range(count)]

    def flags(self, count: int) -> list[bool]:
        bitmap = self.read((count + 7) // 8)
        return [bool(bitmap and bitmap[i // 8] & 0x80 >> i % 8) for i in range(count)]

    def accept(self, tag: int) -> bool:
        found = self.read(1)[0] == tag
        if not found:
            self.seek(-1, io.SEEK_CUR)
        return found

    def expect(self, *tags: int) -> None:
        if self.read(len(tags)) != bytes(tags):
            raise ValueError("damaged or unsupported 7z header")

    def checksums(self, count: int) -> list[int | None]:
        if not self.accept(_CHECKSUMS):
            return [None] * count
        defined_flags = [True] * count if self.read(1)[0] else self.flags(count)
        return [
            struct.unpack("<I", self.read(4))[0] if is_defined else None
            for is_defined in defined_flags
        ]


def list_seven_zip_entries(data: bytes) -> list[ArchiveEntry]:
    start_checksum, offset, size, checksum = struct.unpack_from("<IQQI", data, 8)
    raw_header = data[
        _SIGNATURE_HEADER_BYTES + offset : _SIGNATURE_HEADER_BYTES + offset + size
    ]
    if (
        zlib.crc32(data[12:_SIGNATURE_HEADER_BYTES]) != start_checksum
        or zlib.crc32(raw_header) != checksum
    ):
        raise ValueError("damaged 7z header")
    header = _Cursor(raw_header)
    if header.accept(_PACKED_HEADER):
        header = _Cursor(b"".join(_parse_streams(header, data)[0].blocks()))
    header.expect(_HEADER)
    streams = _parse_streams(header, data) if header.accept(_STREAMS) else []

    header.expect(_FILES)
    count = header.number()
    sections = {tag: header.read(header.number()) for tag in iter(header.number, _END)}
    names = sections[_NAMES][1:].decode("utf-16-le").split("\0")[:count]
    empty_stream_flags = _Cursor(sections.get(_NO_STREAM, b"")).flags(len(names))
    stream_names = [
        name for name, is_empty in zip(names, empty_stream_flags) if not is_empty
    ]
    empty_entry_names = [
        name for name, is_empty in zip(names, empty_stream_flags) if is_empty
    ]
    empty_file_flags = _Cursor(sections.get(_EMPTY_FILE, b"")).flags(
        len(empty_entry_names)
    )
    return [
        stream._replace(name=name)
        for name, stream in zip(stream_names, streams, strict=True)
    ] + [
        ArchiveEntry(name, 0, partial(iter, ()))
        for name, is_file in zip(empty_entry_names, empty_file_flags)
        if is_file
    ]


def _parse_streams(header: _Cursor, data: bytes) -> list[ArchiveEntry]:
    """Parse stream metadata into unnamed entries. Each 7z folder is one packed stream of concatenated entries."""
    header.expect(_PACKED)
    offset, count = header.numbers(2)
    header.expect(_SIZES)
    pack_offsets = list(
        accumulate(header.numbers(count), initial=_SIGNATURE_HEADER_BYTES + offset)
    )
    header.checksums(count)
    header.expect(_END, _UNPACKED, _FOLDERS)
    num_folders = header.number()
    header.expect(0)
    filters = [_parse_filters(header) for _ in range(num_folders)]
    header.expect(_FOLDER_SIZES)
    unpacked_sizes = header.numbers(num_folders)
    folder_checksums = header.checksums(num_folders)
    header.expect(_END)

    has_substreams = header.accept(_SUBSTREAMS)
    file_counts = (
        header.numbers(num_folders) if header.accept(_COUNTS) else [1] * num_folders
    )
    header.accept(_SIZES)
    file_offsets = [
        list(accumulate(header.numbers(num_files - 1), initial=0))[:num_files]
        for num_files in file_counts
    ]
    inherited_checksums = [
        checksum if num_files == 1 else None
        for checksum, num_files in zip(folder_checksums, file_counts)
    ]
    file_checksums = iter(
        header.checksums(
            sum(
                num_files
                for num_files, checksum in zip(file_counts, inherited_checksums)
                if checksum is None
            )
        )
    )
    header.expect(*[_END] * (1 + has_substreams))

    streams = []
    for i in range(num_folders):
        packed = data[pack_offsets[i] : pack_offsets[i + 1]]
        for start, end in zip(
            file_offsets[i], [*file_offsets[i][1:], unpacked_sizes[i]]
        ):
            checksum = (
                next(file_checksums)
                if inherited_checksums[i] is None
                else inherited_checksums[i]
            )
            streams.append(
                ArchiveEntry(
                    "",
                    end - start,
                    partial(
                        _decompress_blocks, packed, filters[i], start, end, checksum
                    ),
                )
            )
    return streams


def _parse_filters(header: _Cursor) -> list[dict]:
    header.expect(1)
    flags = header.read(1)[0]
    method = header.read(flags & 0x0F)
    properties = header.read(header.number()) if flags & 0x20 else b""
    if method == _STORED:
        return []
    if method == _LZMA2:
        return [
            {
                "id": lzma.FILTER_LZMA2,
                "dict_size": (2 | properties[0] & 1) << (properties[0] // 2 + 11),
            }
        ]
    if method == _LZMA:
        lclppb, dict_size = struct.unpack("<BI", properties)
        return [
            {
                "id": lzma.FILTER_LZMA1,
                "dict_size": dict_size,
                "lc": lclppb % 9,
                "lp": lclppb // 9 % 5,
                "pb": lclppb // 45,
            }
        ]
    raise ValueError(f"unsupported 7z method {method.hex()}")


def _decompress_blocks(
    packed: bytes, filters: list[dict], start: int, end: int, expected: int | None
) -> Iterator[bytes]:
    stream = io.BytesIO(packed)
    if filters:
        stream = lzma.LZMAFile(stream, format=lzma.FORMAT_RAW, filters=filters)
    stream.seek(start)
    checksum = 0
    while stream.tell() < end and (
        block := stream.read(min(BLOCK_BYTES, end - stream.tell()))
    ):
        checksum = zlib.crc32(block, checksum)
        yield block
    if stream.tell() != end or expected not in (None, checksum):
        raise ValueError("damaged 7z content")
