"""Folder job tests against a pure-Python reference, covering incremental loads and failure recovery."""

import re
from collections import defaultdict
from datetime import datetime

import pytest

from tallytrace.jobs import folder_catalog as folders
from tallytrace.jobs.fast_votes import report_table
from tallytrace.jobs.log_folders import ingest_vote_rows
from tallytrace.jobs.runs import error_table
from tallytrace.streaming.ingest import ingest_logs
from tallytrace.vocabulary import ENABLED_MESSAGE
from tests import by_hand
from tests.comparing import assert_rows_equal
from tests.made_up import (
    make_log_rows,
    serialize_log,
    seven_zipped,
    make_voter_entries,
    write_files,
    zipped,
)
from tests.test_jobs import SimulatedFailure, failing, list_part_files, list_work_dirs


@pytest.fixture(scope="module")
def files(odd_dir):
    return [
        (row["path"], row["content"]) for row in by_hand.table(odd_dir, "staged_files")
    ]


def compute_expected_report(files: list[tuple[str, bytes]]) -> list[tuple]:
    logs = [
        (path, content)
        for path, content in files
        if re.fullmatch(r"logs/[^/]+/[^/]*\.dat", path)
    ]
    report = by_hand.build_fast_vote_report_from_lines(
        (path, *line) for path, content in logs for line in by_hand.lines(content)
    )
    assert report
    return report


def extract_votes(files: list[tuple[str, bytes]]) -> list[tuple]:
    return [
        (path, *vote)
        for path, content in files
        if path.endswith(".dat")
        for vote in by_hand.votes(content)
    ]


def extract_machine_archives(data_dir: str) -> list[tuple[str, bytes]]:
    return [
        (f"{folder}/{archive['archive_id']:019}/{name}", content)
        for archive, name, content in by_hand.members(
            by_hand.table(data_dir, "log_archives"), "jez"
        )
        if (folder := by_hand.folder(archive["file_name"]))
    ]


def compute_expected_reports_by_folder(
    archives: list[tuple[str, bytes]],
) -> list[tuple]:
    lines_by_folder = defaultdict(list)
    for path, content in archives:
        for name, text in by_hand.extract_top_level_logs(content).items():
            lines_by_folder[by_hand.folder(path)] += [
                (path, name, *line) for line in by_hand.lines(text)
            ]
    return [
        (folder, *row)
        for folder, lines in lines_by_folder.items()
        for row in by_hand.build_fast_vote_report_from_lines(
            lines, datetime(2024, 10, 6 if "_1t_" in folder else 27)
        )
    ]


def test_raw_logs_and_typed_tables_produce_same_report_and_votes(
    spark, files, tmp_path
):
    landing_dir = write_files(tmp_path / "landing", files)
    assert_rows_equal(
        folders.log_report(spark, landing_dir, f"{tmp_path}/out"),
        compute_expected_report(files),
    )
    assert_rows_equal(
        folders.log_votes(spark, landing_dir, f"{tmp_path}/out"), extract_votes(files)
    )

    folders.log_table(spark, landing_dir, f"{tmp_path}/loaded")
    ingest_logs(spark, landing_dir, f"{tmp_path}/ingested").catch_up()
    for table_dir in (f"{tmp_path}/loaded", f"{tmp_path}/ingested"):
        assert_rows_equal(
            folders.table_report(spark, f"{table_dir}/lines", f"{table_dir}/out"),
            compute_expected_report(files),
        )
        assert_rows_equal(
            folders.table_votes(spark, f"{table_dir}/lines", f"{table_dir}/out"),
            extract_votes(files),
        )


def test_logs_are_reported_exactly_once_despite_failures_and_late_arrivals(
    spark, files, tmp_path
):
    landing_dir = write_files(tmp_path / "landing", files)
    output_dir = tmp_path / "out"
    with failing("report.json"), pytest.raises(SimulatedFailure):
        folders.log_report(spark, landing_dir, str(output_dir))
    assert list_work_dirs(output_dir)

    late_files = [
        (
            "logs/.late/_logd.dat",
            serialize_log(
                make_log_rows(1, *make_voter_entries(12, gap=3), machine="424242")
            ),
        )
    ]
    write_files(tmp_path / "landing", late_files)
    assert_rows_equal(
        folders.log_report(spark, landing_dir, str(output_dir)), [(424242, 3, 12)]
    )
    part_files_before = list_part_files(output_dir)
    folders.log_report(spark, landing_dir, str(output_dir))
    assert_rows_equal(
        report_table(spark, str(output_dir)).all_rows(),
        compute_expected_report(files) + compute_expected_report(late_files),
    )
    assert list_part_files(output_dir) == part_files_before and not list_work_dirs(
        output_dir
    )


def test_vote_rows_are_ingested_incrementally(spark, files, tmp_path):
    output_dir = tmp_path / "out"
    for batch in ([], files[::2], files[1::2]):
        ingest_vote_rows(
            spark, write_files(tmp_path / "landing", batch), str(output_dir)
        )
    part_files_before = list_part_files(output_dir)
    tables = ingest_vote_rows(spark, f"{tmp_path}/landing", str(output_dir))
    assert list_part_files(output_dir) == part_files_before

    votes = extract_votes(files)
    assert_rows_equal(tables.lines.all_rows(), by_hand.iter_parsed_log_lines(files))
    assert_rows_equal(tables.votes.all_rows(), votes)
    log_paths = {path for path, _ in files if path.endswith(".dat")}
    assert_rows_equal(
        tables.discarded.all_rows(), zip(log_paths - {vote[0] for vote in votes})
    )


def test_machine_archive_report_is_independent_of_input_batching(
    spark, odd_dir, tmp_path
):
    archives = extract_machine_archives(odd_dir)
    with failing("report.json"), pytest.raises(SimulatedFailure):
        folders.machine_archive_report(
            spark, write_files(tmp_path / "in", archives[::2]), f"{tmp_path}/out"
        )
    write_files(tmp_path / "in", [*archives[1::2], ("stray.jez", archives[0][1])])
    assert_rows_equal(
        folders.machine_archive_report(spark, f"{tmp_path}/in", f"{tmp_path}/out"),
        compute_expected_reports_by_folder(archives),
    )
    assert {row[0] for row in compute_expected_reports_by_folder(archives)} == {
        "2024_1t_AC",
        "2024_2t_CE",
    }
    error_counts = (
        error_table(spark, f"{tmp_path}/out").all_rows().groupBy("reason").count()
    )
    assert_rows_equal(
        error_counts, [("damaged", 3), ("empty", 1), ("not_zip", 1), ("no_folder", 1)]
    )


def test_late_machine_archive_retracts_findings_only_in_its_own_folder(spark, tmp_path):
    fast_vote_archive = seven_zipped(
        ("logd.dat", serialize_log(make_log_rows(1, *make_voter_entries(10, gap=4))))
    )
    batches = [
        (
            [
                ("2024_2t_CE/m.jez", fast_vote_archive),
                ("2024_2t_AC/m.jez", fast_vote_archive),
            ],
            ["2024_2t_AC", "2024_2t_CE"],
        ),
        (
            [
                (
                    "2024_2t_CE/again/m.jez",
                    zipped(
                        (
                            "logd.1.dat",
                            serialize_log(make_log_rows(2, (10, ENABLED_MESSAGE))),
                        )
                    ),
                )
            ],
            ["2024_2t_AC"],
        ),
        ([], ["2024_2t_AC"]),
    ]
    for archives, expected_folders in batches:
        report = folders.machine_archive_report(
            spark, write_files(tmp_path / "in", archives), f"{tmp_path}/out"
        )
        assert_rows_equal(report, [(folder, 7, 4, 10) for folder in expected_folders])
