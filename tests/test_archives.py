"""Archive unpacking tests against a pure-Python reference implementation. All corruption is synthetic."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from io import BytesIO
from random import Random
from zipfile import ZIP_STORED

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallytrace.jobs import catalog as jobs
from tallytrace.jobs.folder_catalog import extract_zones
from tallytrace.jobs.unpacking import file_store, extract_matching_lines
from tallytrace.plans import catalog as reports
from tallytrace.sources import containers
from tallytrace.sources.archive_folder import list_archives, unpack_members_by_path
from tallytrace.sources.archives import (
    is_kind,
    main_log,
    top_level_log,
    unpack_files,
    unpack_logs,
    unpack_members,
)
from tallytrace.sources.files import to_arrow_uri
from tallytrace.sources.log_text import split_lines
from tallytrace.sources.registry_csv import (
    infer_column_types,
    parse_extracts,
    read_extract_folder,
    unpack_extracts,
)
from tallytrace.sources.seven_zip import list_seven_zip_entries
from tallytrace.sources.tables import REGISTRY_FIELDS
from tests import by_hand, made_up
from tests.comparing import assert_rows_equal
from tests.made_up import timestamp_at, create_dataframe, seven_zipped, zipped

JOB_CASES = [("logs", "log_archives", "jez"), ("registry", "registry_archives", "csv")]


def unpacked(entries) -> dict[str, bytes]:
    return {
        name: b"".join(blocks)
        for name, blocks in containers.extract_verified_files(
            entries, lambda name: True
        ).items()
    }


def corrupt_byte(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 0x55]) + content[offset + 1 :]


def test_member_listing(spark, data_dir):
    expected = [
        (
            job,
            archive["archive_id"],
            name,
            len(content),
            sha256(content).hexdigest(),
            by_hand.detect_archive_format(content),
        )
        for job, table, suffix in JOB_CASES
        for archive, name, content in by_hand.members(
            by_hand.table(data_dir, table), suffix
        )
    ]
    assert_rows_equal(reports.archive_member_listing(spark, data_dir), expected)


def test_unreadable_archives(spark, data_dir):
    reason_by_format = {
        "empty": "empty",
        "zip": "damaged",
        "7z": "seven_zip",
        "other": "not_zip",
    }
    outer_archives = [
        (job, row, None, row["content"])
        for job, table, _ in JOB_CASES
        for row in by_hand.table(data_dir, table)
    ]
    nested_archives = [
        ("logs", *member)
        for member in by_hand.members(by_hand.table(data_dir, "log_archives"), "jez")
    ]
    expected = [
        (
            job,
            archive["archive_id"],
            name,
            archive["file_name"],
            reason_by_format[by_hand.detect_archive_format(content)],
            len(content),
        )
        for job, archive, name, content in outer_archives + nested_archives
        if by_hand.unzip(content) is None
    ]
    assert_rows_equal(jobs.unreadable_archives(spark, data_dir), expected)


def test_nested_files_are_listed_and_stored_intact(spark, data_dir, tmp_path):
    files = {
        (archive["archive_id"], member, name): text
        for archive, member, content in by_hand.members(
            by_hand.table(data_dir, "log_archives"), "jez"
        )
        for name, text in (by_hand.unzip(content) or {}).items()
    }
    expected = [
        (
            *file_key,
            file_key[1].split("/")[-1].split(".")[0],
            len(text),
            sha256(text).hexdigest(),
        )
        for file_key, text in files.items()
    ]
    assert_rows_equal(
        jobs.nested_log_unpack_job(spark, data_dir, str(tmp_path)), expected
    )

    stored = dict.fromkeys(files, b"")
    for chunk in (
        file_store(spark, str(tmp_path))
        .all_rows()
        .filter(is_kind("piece"))
        .sort("first_line_no")
        .collect()
    ):
        stored[chunk.archive_id, chunk.member, chunk.inner_name] += chunk.content
    assert stored == files


def test_extract_columns_are_resolved_by_header(spark, data_dir):
    rows = by_hand.iter_csv_extract_rows(
        by_hand.table(data_dir, "registry_archives"), [*REGISTRY_FIELDS, "pc_bateria"]
    )
    expected = [
        (archive["archive_id"], member, *values) for archive, member, values in rows
    ]
    assert_rows_equal(reports.registry_csv_union(spark, data_dir), expected)


def test_column_type_inference(spark, data_dir):
    type_checks = {
        "int": lambda text: re.fullmatch("[+-]?[0-9]+", text)
        and -(2**31) <= int(text) < 2**31,
        "bigint": lambda text: re.fullmatch("[+-]?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63,
        "double": lambda text: re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
        ),
    }
    file_counts = Counter()
    values_by_column = defaultdict(list)
    for _, _, header, records in by_hand.iter_csv_extracts(
        by_hand.table(data_dir, "registry_archives")
    ):
        file_counts.update(header)
        for index, name in enumerate(header):
            values_by_column[name] += [
                "".join(record[index : index + 1]) for record in records
            ]
    expected = []
    for name, values in values_by_column.items():
        non_empty = [value for value in values if value]
        inferred_type = next(
            (
                dtype
                for dtype, check in type_checks.items()
                if non_empty and all(map(check, non_empty))
            ),
            "string",
        )
        expected.append(
            (
                name,
                inferred_type,
                file_counts[name],
                len(non_empty),
                len(values) - len(non_empty),
            )
        )
    assert_rows_equal(reports.registry_column_types(spark, data_dir), expected)


def test_chunking_extracts_preserves_rows_and_inferred_types(spark):
    rng = Random(6)
    fields = [
        "",
        "a",
        "ç",
        '"a;b"',
        '"two\r\nlines"',
        '"say ""\n"" twice"',
        'stray"quote',
        '"early"close"',
        '""',
    ]
    line_endings = rng.choices(["\n", "\r\n", "\r", "\n\n"], k=150_000)
    lines = [
        ";".join(rng.choices(fields, k=3)) + line_ending for line_ending in line_endings
    ]
    text = '\n"A\n";B;C\r\n' + "".join(lines) + '"never closed\n' + "x;y\n" * 600_000
    archives = create_dataframe(
        spark,
        "registry_archives",
        [(1, "a.zip", timestamp_at(0), zipped(("big.csv", text.encode("latin-1"))))],
    )
    chunked = unpack_extracts(archives, piece_bytes=1)
    unchunked = unpack_members(archives, "csv")

    assert chunked.filter(is_kind("piece")).count() > 1
    assert_rows_equal(
        infer_column_types(chunked), infer_column_types(unchunked).collect()
    )
    counts = [
        parse_extracts(members, ["a\n", "b", "c"]).groupBy("a\n", "b", "c").count()
        for members in (chunked, unchunked)
    ]
    assert_rows_equal(counts[0], counts[1].collect())


def test_read_extract_folder_infers_types_only_when_enabled(spark, tmp_path):
    extract = made_up.serialize_csv_extract(
        ["NR_ZONA", "NM_MUNICIPIO"], [["007", 'SÃO "A"; B']], "\r\n"
    )
    folder = made_up.write_files(
        tmp_path, [("a.csv", extract), ("b.csv", b"PC.BATERIA;Nr_Zona\n9.5;007")]
    )
    assert_rows_equal(
        read_extract_folder(spark, folder, infer_types=True),
        [('SÃO "A"; B', 7, None), (None, 7, 9.5)],
    )
    assert read_extract_folder(spark, folder).first().nr_zona == "007"


def test_header_matching_is_case_insensitive_for_all_latin_1_letters(spark):
    header = "".join(filter(str.isalpha, map(chr, range(256))))
    archive = zipped(("a.csv", f"{header};SEÇÃO\nx;7".encode("latin-1")))
    members = unpack_extracts(
        create_dataframe(
            spark, "registry_archives", [(1, "a.zip", timestamp_at(0), archive)]
        )
    )
    assert_rows_equal(
        parse_extracts(members, ["seção", header.lower()]), [(1, "a.csv", "7", "x")]
    )


def test_zone_registry_from_mixed_schema_extracts_matches_registry_from_archives(
    spark, data_dir, tmp_path
):
    archives = by_hand.table(data_dir, "registry_archives")
    extracts = [
        (f"_{archive['archive_id']}/{name}", text)
        for archive, name, text in by_hand.members(archives, "csv")
    ]
    for folder, files in [("extracts", extracts), ("none", [])]:
        zones = extract_zones(
            spark, made_up.write_files(tmp_path / folder, files), f"{tmp_path}/out"
        )
        assert_rows_equal(zones, by_hand.zone_registry(archives))


def test_record_and_field_splitting_matches_csv_reader(spark):
    rng = Random(7)
    texts = [
        '"A";b;C\n' + "".join(rng.choices('aç ;;"""\r\n\\\x85', k=40))
        for _ in range(500)
    ]
    archive = zipped(
        *((f"{index}.csv", text.encode("latin-1")) for index, text in enumerate(texts))
    )
    rows = parse_extracts(
        unpack_extracts(
            create_dataframe(
                spark, "registry_archives", [(1, "a.zip", timestamp_at(0), archive)]
            )
        ),
        "cab",
    )
    assert_rows_equal(
        rows,
        [
            (1, name, *values)
            for _, name, values in by_hand.iter_csv_extract_rows(
                [{"content": archive}], "cab"
            )
        ],
    )


@pytest.mark.parametrize("pack", [zipped, seven_zipped])
def test_chunking_large_log_preserves_line_numbers(spark, pack):
    text = "".join(f"{line_no:060}\r\n" for line_no in range(1, 60_001)).encode()
    archives = create_dataframe(
        spark,
        "log_archives",
        [(1, "a.zip", timestamp_at(0), zipped(("m.jez", pack(("logd.dat", text)))))],
    )
    chunks = unpack_logs(archives, main_log, seven_zip=True).filter(is_kind("piece"))
    assert chunks.count() > 2
    assert_rows_equal(
        split_lines(chunks).groupBy(col("line") == col("line_no")).count(),
        [(True, 60_000)],
    )


def test_large_machine_archive_is_split_across_tasks_without_duplicates(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    text = "".join(f"{line_no:060}\n" for line_no in range(150_000)).encode()
    large_archive = zipped(("logd.dat", text), ("old.dat", text[:3_000_000]))
    archives = create_dataframe(
        spark,
        "log_archives",
        [
            (
                1,
                "a.zip",
                timestamp_at(0),
                zipped(("m.jez", large_archive), ("cut.jez", large_archive[:-9])),
            )
        ],
    )
    multi_task_result, single_task_result = (
        unpack_logs(archives, top_level_log, share_bytes=size) for size in (1000, None)
    )

    assert_rows_equal(multi_task_result, single_task_result.collect())
    assert (
        multi_task_result.filter(is_kind("piece"))
        .select(spark_partition_id())
        .distinct()
        .count()
        >= 4
    )


def test_state_and_machine_archives_of_any_size_are_unpacked_once(spark):
    members_read, logs_opened = (spark.sparkContext.accumulator(0) for _ in range(2))

    def count_and_read_member(blocks):
        members_read.add(1)
        yield b"".join(blocks)

    def count_and_accept_log(name):
        logs_opened.add(1)
        return True

    small_archive, large_archive = (
        zipped(
            (
                "logd.dat",
                "".join(f"{line_no} x\n" for line_no in range(line_count)).encode(),
            )
        )
        for line_count in (5, 500_000)
    )
    archives = create_dataframe(
        spark,
        "log_archives",
        [
            (
                1,
                "a.zip",
                timestamp_at(0),
                zipped(("s.jez", small_archive), ("l.jez", large_archive)),
            )
        ],
    )
    files = unpack_files(
        unpack_members(archives, "jez", count_and_read_member),
        count_and_accept_log,
        share_bytes=1000,
    )
    assert (
        extract_matching_lines(files, ["x"]).filter(is_kind("piece")).count() == 500_005
    )
    assert (members_read.value, logs_opened.value) == (2, 2)


def test_unpacking_from_folder_matches_unpacking_from_table(spark, odd_dir, tmp_path):
    small_archive = zipped(("a.jez", b"first"), ("b.jez", b"second"))
    contents = [
        archive["content"] for archive in by_hand.table(odd_dir, "log_archives")
    ]
    contents += [
        corrupt_byte(small_archive, offset) for offset in range(len(small_archive))
    ]
    rows = [
        (index, f"cópia {index}.zip", timestamp_at(0), content)
        for index, content in enumerate(contents)
    ]
    folder = made_up.write_files(
        tmp_path, [(f"x/{name}", content) for _, name, _, content in rows]
    )

    from_table = unpack_members(
        create_dataframe(spark, "log_archives", rows), "jez"
    ).drop("archive_id")
    from_folder = unpack_members_by_path(
        list_archives(spark, folder), "jez", span_bytes=2000
    )
    assert_rows_equal(from_folder.select(*from_table.columns), from_table.collect())


def test_object_store_paths_are_converted_to_arrow_uris():
    assert (
        to_arrow_uri("s3a://example/2º turno/a#1.zip")
        == "s3://example/2%C2%BA%20turno/a%231.zip"
    )


def test_truncated_zip_is_not_mistaken_for_nested_zip():
    nested_zip = zipped(("logd.dat", b"text"))
    outer_zip = zipped(("a.jez", nested_zip), ("b.jez", zipped()), method=ZIP_STORED)
    assert unpacked(
        containers.list_zip_entries(BytesIO(b"#!launcher" + outer_zip))
    ) == {"a.jez": nested_zip, "b.jez": zipped()}
    for length in range(len(outer_zip)):
        with pytest.raises(containers.CORRUPT_ARCHIVE_ERRORS):
            containers.list_zip_entries(BytesIO(outer_zip[:length]))


@pytest.mark.parametrize("method", ["stored", "lzma", "lzma2"])
@pytest.mark.parametrize("pack_header", [False, True])
def test_seven_zip_round_trip(method, pack_header):
    files = {
        "logd.dat": Random(1).randbytes(70_000),
        "vazio": b"",
        "anterior/seção.dat": b"second" * 99,
    }
    assert (
        unpacked(
            list_seven_zip_entries(
                seven_zipped(*files.items(), method=method, pack_header=pack_header)
            )
        )
        == files
    )


def test_corrupt_seven_zip_never_returns_incorrect_bytes():
    files = {"logd.dat": b"some text " * 30}
    valid_archive = seven_zipped(*files.items())
    rejected_count = 0
    for offset in range(8, len(valid_archive)):
        for corrupt_archive in (
            valid_archive[:offset],
            corrupt_byte(valid_archive, offset),
        ):
            try:
                assert unpacked(list_seven_zip_entries(corrupt_archive)) == files
            except containers.CORRUPT_ARCHIVE_ERRORS:
                rejected_count += 1
    assert rejected_count >= 2 * (len(valid_archive) - 8) - 2
