"""Brute-force reference implementations of archive processing, in plain Python and sharing no logic with the library."""

from __future__ import annotations

import csv
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import pairwise

import pyarrow.parquet as pq

from tallytrace.vocabulary import (
    COUNTED_MESSAGE,
    ENABLED_MESSAGE,
    HEADER_PREFIXES,
    WAITING_MESSAGE,
)

SEVEN_ZIP_SIGNATURE = bytes.fromhex("377ABCAF271C")


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_int(text: str | None) -> int | None:
    is_int32 = (
        text and re.fullmatch(" *[+-]?[0-9]+ *", text) and -(2**31) <= int(text) < 2**31
    )
    return int(text) if is_int32 else None


def parse_timestamp(text: str | None) -> datetime | None:
    if not re.fullmatch("[0-9/]{10} [0-9:]{8}", text or ""):
        return None
    try:
        return datetime.strptime(text, "%d/%m/%Y %H:%M:%S")
    except ValueError:
        return None


def folder(file_name: str) -> str | None:
    return next(iter(re.findall("[0-9]{4}_[0-9]t_[A-Z]{2}", file_name)), None)


def unzip(content: bytes) -> dict[str, bytes] | None:
    """Return the files in a zip, or None if it is invalid. Assumes no archive comment, as test zips have none."""
    if content[-22:-18] != b"PK\x05\x06":
        return None
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {
            entry.filename: archive.read(entry)
            for entry in archive.infolist()
            if not entry.is_dir()
        }
    except (zipfile.BadZipFile, zlib.error, EOFError, ValueError):
        return None


def extract_single_7z_file(content: bytes) -> bytes | None:
    """Extract the single LZMA2 file from a 7z archive, using the header only to verify checksums."""
    header = content[32 + int.from_bytes(content[12:20], "little") :]
    try:
        decoder = lzma.LZMADecompressor(
            lzma.FORMAT_RAW, filters=[{"id": lzma.FILTER_LZMA2, "dict_size": 1 << 24}]
        )
        text = decoder.decompress(content[32:])
    except lzma.LZMAError:
        return None
    header_checksum, text_checksum = (
        struct.pack("<I", zlib.crc32(part)) for part in (header, text)
    )
    return (
        text if content[28:32] == header_checksum and text_checksum in header else None
    )


def detect_archive_format(content: bytes) -> str:
    return (
        "zip"
        if content[:2] == b"PK"
        else (
            "7z"
            if content[:6] == SEVEN_ZIP_SIGNATURE
            else "other" if content else "empty"
        )
    )


def members(archives: list[dict], suffix: str) -> Iterator[tuple[dict, str, bytes]]:
    for archive in archives:
        for name, content in (unzip(archive["content"]) or {}).items():
            if name.endswith(suffix):
                yield archive, name, content


def lines(
    content: bytes, skip_blank: bool = False
) -> Iterator[tuple[int, list[str | None]]]:
    for line_no, line in enumerate(
        re.split("\r?\n", content.decode("latin-1")), start=1
    ):
        if line.strip() if skip_blank else line:
            yield line_no, [
                field or None for field in (line + "\t" * 5).split("\t")[:6]
            ]


def iter_parsed_log_lines(
    files: list[tuple[str, bytes]], skip_blank: bool = False
) -> Iterator[tuple]:
    for path, content in files:
        if path.endswith(".dat"):
            for line_no, (raw_timestamp, level, machine_code, *rest) in lines(
                content, skip_blank
            ):
                yield path, line_no, parse_timestamp(raw_timestamp), level, parse_int(
                    machine_code
                ), *rest


def iter_zipped_log_lines(
    archives: list[dict],
) -> Iterator[tuple[dict, str, str, int, list]]:
    for archive, member, content in members(archives, "jez"):
        for name, text in (unzip(content) or {}).items():
            if re.fullmatch(r"[^/]*\.dat", name):
                for line_no, fields in lines(text):
                    yield archive, member, name, line_no, fields


def iter_main_logs(archives: list[dict]) -> Iterator[tuple[dict, str, bytes]]:
    for archive, member, content in members(archives, "jez"):
        if (
            detect_archive_format(content) == "7z"
            and (text := extract_single_7z_file(content)) is not None
        ):
            yield archive, member, text
        elif (files := unzip(content)) is not None:
            yield archive, member, files.get("logd.dat", b"")


def extract_top_level_logs(content: bytes) -> dict[str, bytes]:
    """Return the top-level log files of a valid zip or 7z machine archive."""
    if detect_archive_format(content) == "7z":
        return (
            {"logd.dat": text}
            if (text := extract_single_7z_file(content)) is not None
            else {}
        )
    return {
        name: text
        for name, text in (unzip(content) or {}).items()
        if re.fullmatch(r"[^/]*\.dat", name)
    }


def fast_vote_report(archives: list[dict]) -> list[tuple]:
    return build_fast_vote_report_from_lines(
        (archive["archive_id"], *rest)
        for archive, *rest in iter_zipped_log_lines(archives)
    )


def build_fast_vote_report_from_lines(
    keyed_lines: Iterable[tuple], since: datetime = datetime(2024, 10, 27)
) -> list[tuple]:
    """Build the fast-vote report from ``(*tiebreakers, fields)`` tuples. Tiebreakers order lines with equal timestamps."""
    events_by_machine = defaultdict(list)
    for *tiebreakers, (
        raw_timestamp,
        _,
        machine_code,
        program,
        message,
        _,
    ) in keyed_lines:
        if program == "VOTA" and re.search(
            f"{ENABLED_MESSAGE}|{COUNTED_MESSAGE}", message or ""
        ):
            if (
                parse_timestamp(raw_timestamp)
                and parse_timestamp(raw_timestamp) >= since
            ):
                events_by_machine[parse_int(machine_code)].append(
                    (parse_timestamp(raw_timestamp), *tiebreakers, message)
                )
    gap_counts = Counter(
        (machine, int((end[0] - start[0]).total_seconds()))
        for machine, events in events_by_machine.items()
        for start, end in pairwise(sorted(events))
        if ENABLED_MESSAGE in start[-1] and COUNTED_MESSAGE in end[-1]
    )
    return [
        (machine, gap, count)
        for (machine, gap), count in gap_counts.items()
        if gap <= 5 and count >= 10
    ]


def archive_counts(archives: list[dict]) -> list[tuple]:
    counts_by_folder = defaultdict(Counter)
    for archive in archives:
        counts = counts_by_folder[folder(archive["file_name"])]
        counts.update(archives=1, unreadable=int(unzip(archive["content"]) is None))
        counts.update(
            "skipped" if unzip(log) is None else "logs"
            for _, _, log in members([archive], "jez")
        )
        counts.update(
            votes=sum(
                fields[4] == COUNTED_MESSAGE
                for *_, fields in iter_zipped_log_lines([archive])
            )
        )
    metrics = ("archives", "unreadable", "logs", "skipped", "votes")
    return [
        (name, *(counts[metric] for metric in metrics))
        for name, counts in counts_by_folder.items()
    ]


def votes(text: bytes) -> Iterator[tuple]:
    """Yield each vote's line number, headers, start, end and duration in seconds, rescanning earlier lines per vote."""
    prev_lines = []
    for line_no, (raw_timestamp, _, _, _, message, _) in lines(text):
        if message == COUNTED_MESSAGE:
            headers = [
                next(
                    (
                        msg.split(":")[1].strip()
                        for _, msg in reversed(prev_lines)
                        if msg.startswith(prefix)
                    ),
                    None,
                )
                for prefix in HEADER_PREFIXES.values()
            ]
            start = parse_timestamp(
                next(
                    (ts for ts, msg in reversed(prev_lines) if msg == WAITING_MESSAGE),
                    None,
                )
            )
            end = parse_timestamp(raw_timestamp)
            yield line_no, *headers, start, end, (
                int((end - start).total_seconds()) % 86400 if start and end else None
            )
        prev_lines.append((raw_timestamp, message or ""))


def iter_csv_extracts(
    archives: list[dict],
) -> Iterator[tuple[dict, str, list[str], list[list[str]]]]:
    for archive, member, content in members(archives, "csv"):
        csv.field_size_limit(10**7)
        records = [
            row
            for row in csv.reader(
                io.StringIO(content.decode("latin-1"), newline=""), delimiter=";"
            )
            if row
        ]
        if records:
            yield archive, member, records[0], records[1:]


def iter_csv_extract_rows(
    archives: list[dict], columns: list[str]
) -> Iterator[tuple[dict, str, list]]:
    for archive, member, header, records in iter_csv_extracts(archives):
        for record in records:
            values_by_column = dict(zip(map(str.lower, header), record))
            yield archive, member, [
                values_by_column.get(name) or None for name in columns
            ]


def zone_registry(archives: list[dict]) -> set[tuple]:
    columns = [
        "aa_eleicao",
        "cd_pleito",
        "sg_uf",
        "cd_municipio",
        "nm_municipio",
        "nr_zona",
        "nr_urna_esperada",
    ]
    return {
        tuple(
            value if name in ("sg_uf", "nm_municipio") else parse_int(value)
            for name, value in zip(columns, values)
        )
        for _, _, values in iter_csv_extract_rows(archives, columns)
    }
