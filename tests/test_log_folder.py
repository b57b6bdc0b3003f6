"""Tests for reading log directory trees, checked against a pure-Python reference implementation."""

import re

import pytest

from tallytrace.jobs.log_tables import load_log_folder, validate_lines
from tallytrace.sources.log_folder import (
    number_split_lines,
    read_log_lines,
    read_logs,
    scan_machine_folders,
    read_text_splits,
)
from tallytrace.sources.log_text import split_lines, split_staged_files, parse_lines
from tallytrace.sources.tables import read_table
from tests import by_hand, made_up
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def files(odd_dir):
    return [
        (row["path"], row["content"]) for row in by_hand.table(odd_dir, "staged_files")
    ]


@pytest.fixture(scope="module")
def folder(files, tmp_path_factory):
    return made_up.write_files(
        tmp_path_factory.mktemp("logs") / "área de chegada", files
    )


def test_reads_logs_recursively_in_line_order(spark, folder, files):
    assert_rows_equal(read_logs(spark, folder), by_hand.iter_parsed_log_lines(files))


def test_machine_folder_scan_reads_only_immediate_subfolders(spark, folder, files):
    subfolder_files = [
        (path, content)
        for path, content in files
        if re.fullmatch("logs/[^/]+/[^/]+", path)
    ]
    expected = [
        line[2:]
        for line in by_hand.iter_parsed_log_lines(subfolder_files, skip_blank=True)
    ]
    assert_rows_equal(scan_machine_folders(spark, f"{folder}/logs"), expected)


@pytest.mark.parametrize("whole_file_bytes", [37, 5000])
def test_line_numbers_are_preserved_across_file_splits(
    spark, folder, files, whole_file_bytes
):
    lines_df = read_log_lines(spark, folder, whole_file_bytes=whole_file_bytes)
    assert_rows_equal(parse_lines(lines_df), by_hand.iter_parsed_log_lines(files))


@pytest.mark.parametrize("as_stream_does", [False, True])
def test_no_lines_are_lost_if_parallelism_changes_before_execution(
    spark, tmp_path, configure, as_stream_does
):
    folder = made_up.write_files(
        tmp_path,
        [("a.dat", "".join(f"{line_no}\n" for line_no in range(1, 30_001)).encode())],
    )
    configure("spark.sql.files.openCostInBytes", 1)
    configure("spark.sql.leafNodeDefaultParallelism", 4)
    if as_stream_does:
        lines_df = number_split_lines(read_text_splits(spark, spark.read, folder))
    else:
        lines_df = read_log_lines(spark, folder, whole_file_bytes=20_000)
    configure("spark.sql.leafNodeDefaultParallelism", 3)
    assert_rows_equal(
        lines_df.selectExpr("count(DISTINCT line_no)", "count_if(line = line_no)"),
        [(30_000, 30_000)],
    )


def test_splitting_large_staged_files_preserves_all_lines(spark, odd_dir):
    staged_df = read_table(spark, odd_dir, "staged_files")
    assert_rows_equal(
        split_staged_files(staged_df, whole_file_bytes=5000),
        split_lines(staged_df).collect(),
    )


def test_large_staged_file_is_split_across_partitions(spark):
    text = "".join(
        f"{line_no:060}\r\n" if line_no % 7 else "\n" for line_no in range(1, 210_001)
    )
    lines_df = split_staged_files(
        spark.createDataFrame(
            [("a.dat", text.encode())], "path string, content binary"
        ),
        5000,
    )
    assert_rows_equal(
        lines_df.selectExpr(
            "count(DISTINCT line_no)", "count_if(line = line_no)", "count(*)"
        ),
        [(180_000,) * 3],
    )
    assert lines_df.selectExpr("spark_partition_id()").distinct().count() >= 4


def test_empty_folder_returns_no_lines(spark, tmp_path):
    assert read_logs(spark, str(tmp_path)).isEmpty()


def test_load_is_idempotent_and_writes_one_file_per_date(
    spark, folder, files, tmp_path
):
    load_log_folder(spark, folder, str(tmp_path))
    write_result = load_log_folder(spark, folder, str(tmp_path))
    expected = list(by_hand.iter_parsed_log_lines(files))
    assert_rows_equal(write_result.read().drop("log_date"), expected)
    assert len(list(tmp_path.glob("log_date=*/*.parquet"))) == len(
        {line[2] and line[2].date() for line in expected}
    )


def test_every_line_is_either_accepted_or_quarantined(spark, folder, files, tmp_path):
    accepted_df, quarantine_df, counts = validate_lines(
        read_log_lines(spark, folder), str(tmp_path)
    )
    expected = [line[:2] for line in by_hand.iter_parsed_log_lines(files)]
    assert_rows_equal(
        accepted_df.select("path", "line_no").union(
            quarantine_df.select("path", "line_no")
        ),
        expected,
    )
    assert counts["accepted"] + counts["quarantine"] == len(expected)
    assert (
        accepted_df.dropna(subset=["data_hora", "codigo_urna", "mensagem"]).count()
        == counts["accepted"]
    )
    assert {
        name: spark.read.parquet(f"{tmp_path}/lines/table={name}").count()
        for name in counts
    } == counts
