"""Tests for the data folder's table layout and for loading downloads into it."""

import os
import re

import pytest

from tallytrace.jobs.data_folder import load_logs
from tallytrace.plans import catalog as reports
from tallytrace.sources.archive_folder import list_archives
from tallytrace.sources.tables import read_table, table_path
from tallytrace.streaming import catalog as streams
from tests.comparing import assert_rows_equal
from tests.made_up import (
    make_log_rows,
    log_archive_name,
    serialize_log,
    make_voter_entries,
    write_files,
    zipped,
)


def test_load_logs_is_idempotent_and_partitions_by_date(spark, tmp_path, capsys):
    current_log, old_log = (
        serialize_log(make_log_rows(1, *make_voter_entries(12, gap=3, first=start_sec)))
        for start_sec in (0, -21 * 86_400)
    )
    machine_archive = zipped(
        ("logd.dat", current_log),
        ("logd.1.dat", old_log),
        ("deeper/logd.dat", current_log),
    )
    downloads = write_files(
        tmp_path / "in", [(log_archive_name("CE"), zipped(("m.jez", machine_archive)))]
    )
    data_dir = f"{tmp_path}/data"
    for _ in range(2):
        load_logs(list_archives(spark, downloads), data_dir)
        os.utime(f"{downloads}/{log_archive_name('CE')}", (10**9, 10**9))
    assert_rows_equal(
        read_table(spark, data_dir, "log_lines").groupBy("file_id").count(),
        [(1, 36), (2, 36)],
    )

    report = reports.fast_vote_report(spark, data_dir)
    report.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*log_date#\d+ >= 2024-10-27", capsys.readouterr().out
    )
    assert_rows_equal(report, [(7, 3, 12)])


def test_archive_id_changes_with_content_but_not_location(spark, tmp_path):
    archive_ids = [
        list_archives(
            spark,
            write_files(tmp_path / folder, [("a.zip", zipped(("m.jez", content)))]),
        )
        .first()
        .archive_id
        for folder, content in [
            ("first", b"one"),
            ("moved", b"one"),
            ("changed", b"two"),
        ]
    ]
    assert archive_ids[0] == archive_ids[1] != archive_ids[2]


@pytest.fixture(scope="module")
def registry(spark, odd_dir):
    return read_table(spark, odd_dir, "registry_rows").filter(
        "sg_uf IS DISTINCT FROM ''"
    )


def test_batch_and_streaming_reads_preserve_partition_columns(
    spark, registry, tmp_path
):
    registry.write.partitionBy("sg_uf").parquet(
        table_path(f"{tmp_path}/data", "registry_rows")
    )
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/data", "registry_rows"), registry.collect()
    )
    stream_result = streams.registry_distinct(
        spark, f"{tmp_path}/data", f"{tmp_path}/out"
    ).catch_up()
    assert_rows_equal(
        stream_result.select("sg_uf").distinct(),
        registry.select("sg_uf").distinct().collect(),
    )


def test_read_table_supports_non_partition_subdirectories(spark, registry, tmp_path):
    registry.write.parquet(f"{table_path(str(tmp_path), 'registry_rows')}/2024/october")
    assert_rows_equal(
        read_table(spark, str(tmp_path), "registry_rows"), registry.collect()
    )
