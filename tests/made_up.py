"""Test data builders. All logs, archives, registry rows and pages are synthetic, including the corrupt ones."""

from __future__ import annotations

import io
import lzma
import struct
import warnings
import zipfile
import zlib
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallytrace.sources.tables import REGISTRY_FIELDS, SCHEMAS, table_path
from tallytrace.vocabulary import (
    COUNTED_MESSAGE,
    ENABLED_MESSAGE,
    HEADER_PREFIXES,
    WAITING_MESSAGE,
)

ELECTION_DAY = datetime(2024, 10, 27, 8)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def timestamp_at(seconds: int) -> datetime:
    return ELECTION_DAY + timedelta(seconds=seconds)


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.strftime("%d/%m/%Y %H:%M:%S")


def log_archive_name(state: str, election_round: int = 2) -> str:
    return f"bu_imgbu_logjez_rdv_vscmr_2024_{election_round}t_{state}.zip"


def create_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to ``folder`` as Parquet and return the folder's path. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            table_path(str(folder), table_name),
        )
    return str(folder)


def write_files(folder: Path, files: Iterable[tuple[str, bytes]]) -> str:
    folder.mkdir(exist_ok=True)
    for path, content in files:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def make_log_rows(
    file_id: int, *entries: tuple[int | None, str], machine: str | None = "7"
) -> list[tuple]:
    """Build ``log_lines`` rows from (seconds since the polls opened, message) pairs."""
    return [
        (
            file_id,
            line_no,
            None if seconds is None else format_timestamp(timestamp_at(seconds)),
            "INFO",
            machine,
            "VOTA",
            message,
            "AA",
        )
        for line_no, (seconds, message) in enumerate(entries, start=1)
    ]


def make_voter_entries(count: int, gap: int, first: int = 0) -> list[tuple[int, str]]:
    """Build entries for ``make_log_rows``: one voter every 200 seconds, with each vote counted ``gap`` seconds after the voter is enabled."""
    starts = range(first, first + 200 * count, 200)
    return [
        entry
        for start in starts
        for entry in [
            (start, WAITING_MESSAGE),
            (start + 9, ENABLED_MESSAGE),
            (start + 9 + gap, COUNTED_MESSAGE),
        ]
    ]


def serialize_log(lines: Iterable[tuple], line_end: str = "\n") -> bytes:
    return "".join(
        "\t".join(field or "" for field in line[2:]) + line_end for line in lines
    ).encode("latin-1")


def zipped(*entries: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in entries:
            archive.writestr(zipfile.ZipInfo(name), content, method)
    return buffer.getvalue()


def make_zip_with_bad_checksum(*entries: tuple[str, bytes]) -> bytes:
    """Build a ZIP with a valid central directory and valid entries, plus one unrelated entry that fails its CRC check."""
    return zipped(
        *entries, ("seal.bin", b"sound seal"), method=zipfile.ZIP_STORED
    ).replace(b"sound", b"wrong")


def seven_zipped(
    *entries: tuple[str, bytes], method: str = "lzma2", pack_header: bool = False
) -> bytes:
    """Build a solid 7z archive containing the entries."""
    contents = [content for _, content in entries if content]
    packed, streams_info = (
        _encode_7z_streams(contents, method, offset=0) if contents else (b"", b"")
    )
    names = b"\0" + "".join(name + "\0" for name, _ in entries).encode("utf-16-le")
    empty_stream_mask = sum(
        0x80 >> index for index, (_, content) in enumerate(entries) if not content
    )
    header = b"".join(
        [
            b"\x01\x04" + streams_info if contents else b"\x01",
            b"\x05" + _encode_7z_number(len(entries)),
            (
                bytes([0x0E, 1, empty_stream_mask, 0x0F, 1, 0xFF])
                if empty_stream_mask
                else b""
            ),
            b"\x11" + _encode_7z_number(len(names)) + names + b"\0\0",
        ]
    )
    if pack_header:
        packed_header, streams_info = _encode_7z_streams(
            [header], "lzma", offset=len(packed)
        )
        packed = packed + packed_header
        header = b"\x17" + streams_info
    start_header = struct.pack("<QQI", len(packed), len(header), zlib.crc32(header))
    return (
        b"7z\xbc\xaf\x27\x1c\0\x04"
        + struct.pack("<I", zlib.crc32(start_header))
        + start_header
        + packed
        + header
    )


def _encode_7z_streams(
    contents: list[bytes], method: str, offset: int
) -> tuple[bytes, bytes]:
    coder, filter_id = {
        "stored": (b"\x01\x00", None),
        "lzma": (b"\x23\x03\x01\x01\x05\x5d\x00\x00\x01\x00", lzma.FILTER_LZMA1),
        "lzma2": (b"\x21\x21\x01\x08", lzma.FILTER_LZMA2),
    }[method]
    packed = unpacked = b"".join(contents)
    if filter_id:
        packed = lzma.compress(
            unpacked, lzma.FORMAT_RAW, filters=[{"id": filter_id, "dict_size": 1 << 16}]
        )
    return packed, b"".join(
        [
            b"\x06"
            + _encode_7z_number(offset)
            + b"\x01\x09"
            + _encode_7z_number(len(packed))
            + b"\0",
            b"\x07\x0b\x01\0\x01"
            + coder
            + b"\x0c"
            + _encode_7z_number(len(unpacked))
            + b"\0",
            b"\x08\x0d"
            + _encode_7z_number(len(contents))
            + b"\x09"
            + b"".join(_encode_7z_number(len(part)) for part in contents[:-1]),
            b"\x0a\x01"
            + b"".join(struct.pack("<I", zlib.crc32(part)) for part in contents)
            + b"\0\0",
        ]
    )


def _encode_7z_number(value: int) -> bytes:
    extra_bytes = max(value.bit_length() - 1, 0) // 7
    return (
        bytes([0xFF00 >> extra_bytes & 0xFF | value >> 8 * extra_bytes])
        + value.to_bytes(8, "little")[:extra_bytes]
    )


def serialize_csv_extract(
    header: Iterable[str], rows: Iterable[Iterable[str | None]], line_end: str = "\n"
) -> bytes:
    def quote_field(field: str | None) -> str:
        return "" if field is None else '"' + field.replace('"', '""') + '"'

    return "".join(
        ";".join(map(quote_field, row)) + line_end for row in [header, *rows]
    ).encode("latin-1")


def generate_dirty_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate small tables in which every kind of data quality issue occurs frequently."""
    rng = Random(seed)
    logs = _generate_dirty_logs(rng)
    registry = _generate_dirty_registry(rng)
    lines = [line for lines in logs for line in lines]
    archive_names = [log_archive_name("CE")] * 4 + [
        log_archive_name("AC", 1),
        log_archive_name("ce"),
        "by hand.zip",
        None,
    ]
    member_names = [
        "a.logjez",
        "x/a.1.jez",
        "x.y/b.logjez",
        ".jez",
        "A.jez",
        "plain",
        "folder/",
    ]
    return {
        "log_lines": rng.sample(lines, len(lines)),
        "log_files": [
            (
                file_id,
                rng.choice(archive_names),
                rng.choice(member_names),
                timestamp_at(rng.choice([0, 57599, 57600, 900000])),
            )
            for file_id in range(2, len(logs) + 3)
        ],
        "staged_files": _generate_dirty_staged_files(rng, logs),
        "log_archives": _generate_dirty_log_archives(logs),
        "registry_rows": registry,
        "registry_archives": _generate_dirty_registry_archives(registry),
        "portal_pages": _generate_dirty_pages(),
        "run_requests": _generate_dirty_requests(),
    }


_INVALID_TIMESTAMPS = [
    None,
    "",
    "31/09/2024 08:00:00",
    "27/10/2024 24:00:00",
    "27/10/2024 08:00:60",
    "27/10/0000 08:00:00",
    "27/10/2024 8:00:00",
    "27/10/2024 08:00:00 ",
    "2024-10-27 08:00:00",
]
_INVALID_CODES = [None, "", " ", "N/D", "1.0", "1e2", "2147483648", "1 1", "\xa07", "-"]
_NOISE_MESSAGES = [
    None,
    "",
    ":",
    WAITING_MESSAGE,
    ENABLED_MESSAGE,
    COUNTED_MESSAGE,
    COUNTED_MESSAGE + " ",
    COUNTED_MESSAGE.upper(),
    f"Áudio ligado. {ENABLED_MESSAGE}",
    f"{ENABLED_MESSAGE} e {COUNTED_MESSAGE}",
    f"Município: {ENABLED_MESSAGE}",
    "MUNICÍPIO: 9",
    'Cartão "externo" 12 relido: 3',
    "Tecla 4 presa\rde novo",
]


def _generate_dirty_logs(rng: Random) -> list[list[tuple]]:
    logs = [
        _generate_dirty_log(
            rng, voters=400 if index == 0 else rng.choice([0, 3, 25, 40])
        )
        for index in range(36)
    ]
    logs += [
        logs[1],
        logs[1],
        logs[2][:9],
        logs[3] + logs[4],
        logs[3][:5] + logs[5],
        logs[0][:-1],
    ]
    logs += [
        [(None, "a", None, None, None, None)],
        [("a", None, None, None, None, None)],
    ]
    line_no_steps = [rng.choice([1, 1, 3]) for _ in logs]
    return [
        [(file_id, 1 + index * step, *line) for index, line in enumerate(lines)]
        for file_id, (lines, step) in enumerate(zip(logs, line_no_steps))
    ]


def _generate_dirty_log(rng: Random, voters: int) -> list[tuple]:
    machine = rng.choice(
        [
            "80808080",
            "80808080",
            None,
            f"{rng.randrange(1, 12):08}",
            f"{rng.randrange(30)}",
        ]
    )
    timestamp = rng.choice(
        [
            datetime(2024, 10, 6, 1, 50),
            datetime(2024, 10, 26, 23, 55),
            timestamp_at(-300),
            timestamp_at(0),
            timestamp_at(32000),
        ]
    )
    vote_durations = rng.choice(
        [[0, 1], [5, 5, 6], [3], [20, 25, 30], [22, 28, 35], [18, 24, 61], [200, 290]]
    )
    header_values = {
        "turno": "12",
        "mod_urna": ["MV-20", "MV-20", "MV-13"],
        "secao": ["1", "2", "3", "4", "0001"],
    }
    lines = []

    def make_header(name: str) -> str:
        value = rng.choice(header_values.get(name, "1112"))
        return HEADER_PREFIXES[name] + rng.choice(
            [f" {value}"] * 16 + ["", f"\xa0{value}\f: conferido", " x"]
        )

    def append_line(message: str | None, delay: int) -> None:
        nonlocal timestamp
        timestamp += timedelta(
            seconds=(
                delay
                if rng.random() > 0.01
                else rng.choice([-5, -3600, 300, 301, 90000])
            )
        )
        raw_timestamp = (
            rng.choice(_INVALID_TIMESTAMPS)
            if rng.random() < 0.02
            else format_timestamp(timestamp)
        )
        machine_code = (
            rng.choice([*_INVALID_CODES, " +7 ", "-3"])
            if rng.random() < 0.03
            else machine
        )
        level = rng.choice(["INFO"] * 9 + ["ALERTA", "ERRO", None])
        program = rng.choice(["VOTA"] * 40 + ["ENSAIO", "vota", None])
        lines.extend(
            [
                (
                    raw_timestamp,
                    level,
                    machine_code,
                    program,
                    message,
                    rng.choice(["AA", None]),
                )
            ]
            * _sample_copy_count(rng)
        )

    for name in HEADER_PREFIXES:
        if rng.random() < 0.95:
            append_line(make_header(name), 0)
    for _ in range(voters):
        for message, delay in [
            (WAITING_MESSAGE, 1),
            (ENABLED_MESSAGE, rng.randrange(9)),
            (COUNTED_MESSAGE, rng.choice(vote_durations)),
        ]:
            if rng.random() < 0.97:
                append_line(message, delay)
            if rng.random() < 0.04:
                append_line(
                    rng.choice(
                        [*_NOISE_MESSAGES, make_header("secao"), make_header("zona")]
                    ),
                    0,
                )
    return lines


def _sample_copy_count(rng: Random) -> int:
    return 2 if rng.random() < 0.02 else 1


def _generate_dirty_staged_files(rng: Random, logs: list[list[tuple]]) -> list[tuple]:
    malformed_lines = b"\n\r\n \t \n\t\t\t\t\t\none field\na\tb\tc\td\te\tf\tseventh\n\xe7\xe3o\r\r\n27/10/2024 08:00:00\tcut\r"
    files = {
        "logs/a/logd.dat": serialize_log(logs[0]),
        "logs/b/logd.dat": serialize_log(logs[1], "\r\n") + malformed_lines,
        "logs/b/cópia 1+1 100%.dat": serialize_log(logs[2]).rstrip(),
        "logs/b/anterior/logd.dat": serialize_log(logs[3]),
        "logs/[c]{d}*/logd.dat": malformed_lines,
        "logs/folder.dat/logd.dat": malformed_lines,
        "logs/_f/logd.dat": serialize_log(logs[0][:200]),
        "logs/g/_logd.dat": serialize_log(logs[0][200:400]),
        "logs/g/.x.dat": malformed_lines,
        "logs/_h=1/logd.dat": malformed_lines,
        "logs/top.dat": serialize_log(logs[4]),
        "other/a/logd.dat": serialize_log(logs[5]),
        "logs/e/empty.dat": b"",
        "logs/e/blank.dat": b" \n\n",
        "logs/e/LOGD.DAT": malformed_lines,
        "logs/e/logd.dat.tmp": malformed_lines,
    }
    return [
        (path, timestamp_at(rng.randrange(10**6)), content)
        for path, content in files.items()
    ]


def _generate_dirty_log_archives(logs: list[list[tuple]]) -> list[tuple]:
    serialized_logs = [
        serialize_log(lines, "\r\n" if index % 2 else "\n")
        for index, lines in enumerate(logs)
    ]
    machine_archives = [
        (f"m{index}.logjez", zipped(("logd.dat", content)))
        for index, content in enumerate(serialized_logs)
    ]
    large_log_entry = ("logd.dat", b"\n" + serialized_logs[0])
    edge_case_entries = [
        ("twice.jez", zipped(("logd.dat", serialized_logs[1]))),
        ("twice.jez", zipped(("logd.dat", b"replaced"), large_log_entry)),
        (
            "x.y/deep.1.jez",
            zipped(
                ("old/", b""),
                ("old/logd.dat", serialized_logs[0]),
                ("logd.1.dat", serialized_logs[0]),
                ("e", b""),
            ),
        ),
        (' "a,b;ç" nodotjez', zipped(large_log_entry)),
        ("seven.jez", seven_zipped(large_log_entry)),
        ("seven cut.jez", seven_zipped(large_log_entry)[:-9]),
        ("cut.jez", zipped(large_log_entry)[:-30]),
        ("checksum.jez", make_zip_with_bad_checksum(large_log_entry)),
        ("hollow.jez", zipped()),
        ("empty.jez", b""),
        ("noise.jez", b"P"),
        ("upper.JEZ", zipped(large_log_entry)),
        ("m1.jez.sig", b"opaque"),
    ]
    archives = [
        (log_archive_name("CE"), zipped(*machine_archives[:20])),
        (log_archive_name("CE"), zipped(*machine_archives[15:30], *edge_case_entries)),
        (log_archive_name("CE"), zipped(*machine_archives)[:-40]),
        (log_archive_name("CE"), zipped()),
        (log_archive_name("AC", 1), zipped(*machine_archives[30:])),
        (log_archive_name("AL"), make_zip_with_bad_checksum(machine_archives[0])),
        (log_archive_name("AL"), b""),
        (log_archive_name("BA"), b"<html>not found</html>"),
        (log_archive_name("BA"), seven_zipped(machine_archives[0])),
        ("by hand.zip", zipped(*machine_archives[:2])),
    ]
    return [
        (index, name, timestamp_at(index * 40000), content)
        for index, (name, content) in enumerate(archives)
    ]


def _generate_dirty_registry(rng: Random) -> list[tuple]:
    def sample_code(*values: int) -> str | None:
        value = rng.choice(values)
        return (
            rng.choice(_INVALID_CODES)
            if rng.random() < 0.04
            else rng.choice([f"{value}", f" {value:04} "])
        )

    issue_times = [
        datetime(2024, 9, 23, 9),
        datetime(2024, 10, 6, 2, 10),
        timestamp_at(0),
        timestamp_at(400),
    ]
    municipality_names = [
        "SÃO JOÃO",
        "SÃO JOÃO",
        "São João",
        " D'OESTE ",
        'A "B"; C, \\',
        "TWO\nLINES",
        "",
        None,
        "Água",
        "Zona",
    ]
    rows = []
    for index in range(700):
        use_hot_keys = index < 90
        issued_at = rng.choice(issue_times)
        state = rng.choice(["CE", "CE", "CE", "AC", "ce", "007", "a/b", "", None])
        location = [
            sample_code(1, 1, 2),
            rng.choice(municipality_names),
            sample_code(1, 1, 2),
            sample_code(*range(1, 5) if use_hot_keys else range(5, 150)),
        ]
        machine = (
            sample_code(80808080, -3, *range(1, 12))
            if use_hot_keys
            else sample_code(*range(100, 600))
        )
        source = (
            f"CESP_{1 + index % 2}t_{state}_{issued_at:%d%m%Y%H%M}.zip"
            if index % 9
            else "by hand.zip"
        )
        row = (
            source,
            issued_at,
            timestamp_at(rng.randrange(5) * 10**5),
            sample_code(2024),
            sample_code(731, 732),
            state,
        )
        rows += [
            (
                *row,
                *location,
                sample_code(1000),
                machine,
                "700239988714",
                rng.choice([None, "nota"]),
            )
        ] * _sample_copy_count(rng)
    return rows


def _generate_dirty_registry_archives(registry: list[tuple]) -> list[tuple]:
    header = [name.upper() for name in REGISTRY_FIELDS]
    rows = [row[3:] for row in registry]
    standard_entry = ("usual.csv", serialize_csv_extract(header, rows[:600]))
    reordered_csv = serialize_csv_extract(
        ["PC_BATERIA", *header[::-1], "OTHER"],
        [("9.5", *row[::-1], "x") for row in rows[600:]],
    )
    edge_case_entries = [
        ("x/reordered.csv", reordered_csv),
        (
            "short.csv",
            serialize_csv_extract(
                [name.title() for name in header[:-2]],
                [row[:-2] for row in rows[:9]],
                "\r\n",
            ),
        ),
        (
            "ragged.csv",
            b"\nSG_UF;NR_ZONA;WIDE;REAL\n\nCE\nAC;1;2147483648;-.5e3;extra\r\n\r\n;;+7;4.\n \nAL;2;;1",
        ),
        ("long.csv", serialize_csv_extract(["DS_OBSERVACAO"], [["é" * 200_000]])),
        ("header only.csv", b"SG_UF;NEVER_FILLED\n"),
        ("empty.csv", b""),
        ("notes.txt", b"SG_UF\nXX\n"),
    ]
    archives = [
        ("CESP_2t_CE_271020241326.zip", zipped(standard_entry, *edge_case_entries)),
        ("CESP_2t_CE_271020241326.zip", zipped(standard_entry)),
        ("CESP_2t_AC_271020241326.zip", make_zip_with_bad_checksum(standard_entry)),
        ("CESP_1t_AC_061020240210.zip", zipped(edge_case_entries[0])),
        ("by hand.zip", zipped(edge_case_entries[1])),
        ("CESP_1t_AL_061020241406.zip", b""),
    ]
    return [
        (index, name, timestamp_at(index * 40000), content)
        for index, (name, content) in enumerate(archives)
    ]


def _generate_dirty_pages() -> list[tuple]:
    def render_page(*links: str) -> str:
        return (
            '<ul class="resource-list">'
            + "".join(f'<li><a href="{link}">x</a></li>' for link in links)
            + "</ul>"
        )

    archive_name = log_archive_name("CE")
    latest_page = render_page(
        f"/x/{archive_name}?from=/y.zip",
        archive_name,
        "new%20one.zip#a/b",
        "a.ZIP",
        "b.pdf",
    )
    return [
        (1, "https://a.example", timestamp_at(0), render_page("old.zip")),
        (2, "https://a.example", timestamp_at(5), render_page("tied.zip")),
        (3, "https://a.example", timestamp_at(5), latest_page),
        (4, "https://a.example", timestamp_at(9), None),
        (
            5,
            "https://b.example",
            timestamp_at(0),
            render_page(archive_name, "by hand.zip"),
        ),
        (6, "https://c.example", timestamp_at(0), ""),
    ]


def _generate_dirty_requests() -> list[tuple]:
    return [
        (
            1,
            "logs",
            "1_061020241406",
            ["AC", "AC", None, "ac", "", "%s"],
            timestamp_at(0),
        ),
        (2, "logs", "2_271020241326", ["CE"], timestamp_at(-1)),
        (3, "logs", "2_271020241326", ["CE", "AL", "BA", "XX"], timestamp_at(0)),
        (4, "registry", "1_061020241406", None, timestamp_at(0)),
        (5, "registry", "1_061020241406", [], timestamp_at(0)),
        (6, "registry", "2_271020241326", ["CE", "AC", "ZZ", None], timestamp_at(1)),
        (7, "logs", "2_271020241326\n", ["CE"], timestamp_at(9)),
        (8, "logs", "2_2710202413", ["CE"], timestamp_at(9)),
        (9, "registry", None, ["CE"], timestamp_at(9)),
        (10, "Logs", "2_271020241326", ["CE"], timestamp_at(9)),
    ]
