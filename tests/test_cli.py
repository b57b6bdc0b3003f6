"""End-to-end CLI tests, from a folder of downloaded zip files to a report."""

import json
from pathlib import Path

import pytest

from tallytrace.cli import get_catalog_functions, main
from tallytrace.jobs import catalog as jobs
from tallytrace.jobs import folder_catalog
from tallytrace.operators.ordering import BLOCK_ROWS_SETTING
from tallytrace.plans import catalog as reports
from tallytrace.streaming import catalog as streams
from tests.comparing import assert_rows_equal
from tests.made_up import (
    timestamp_at,
    make_log_rows,
    log_archive_name,
    serialize_log,
    seven_zipped,
    make_voter_entries,
    write_files,
    write_tables,
    zipped,
)

FIRST_TURN_LOG = make_log_rows(1, *make_voter_entries(3, gap=8, first=-21 * 86_400))
FIRST_TURN_FLAGS = "--since 2024-10-06 --max-gap-sec 8 --min-count 3"


@pytest.fixture
def downloads(tmp_path):
    machine_archive = zipped(
        ("logd.dat", serialize_log(make_log_rows(1, *make_voter_entries(12, gap=3))))
    )
    return write_files(
        tmp_path / "in",
        [(log_archive_name("CE"), zipped(("m1.logjez", machine_archive)))],
    )


def test_daily_run_prints_summary_and_writes_report(spark, downloads, tmp_path, capsys):
    path_args = f"--input {downloads} --output {tmp_path}"
    main(
        f"daily logs --run-id 7 --turn-date 2_271020241326 --states CE AC {path_args}".split()
    )
    summary = json.loads(capsys.readouterr().out)
    assert summary == {
        "job": "logs",
        "run_id": 7,
        "wanted": 2,
        "missing": 1,
        "archives": 1,
        "rows_written": 1,
    }
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/logs/report"), [(7, 3, 12, 7)])


def test_reports_jobs_and_streams_read_loaded_downloads(
    spark, downloads, tmp_path, capsys
):
    data_arg = f"--data {tmp_path}/data"
    main(f"load logs --run-id 1 --input {downloads} {data_arg}".split())
    main(
        f"report fast_vote_report {data_arg} --output {tmp_path}/report --format csv".split()
    )
    assert_rows_equal(
        spark.read.csv(f"{tmp_path}/report", header=True), [("7", "3", "12")]
    )
    main(f"job vote_export_resume {data_arg} --output {tmp_path}/export".split())
    assert "2024_2t_CE_A0001" in capsys.readouterr().out
    main(f"stream voting_bursts {data_arg} --output {tmp_path}/bursts".split())
    assert "2024-10-27 08:00:12" in capsys.readouterr().out


def test_daily_run_reads_7z_when_enabled_and_records_empty_download_as_error(
    spark, tmp_path, capsys
):
    machine_archive = seven_zipped(
        ("logd.dat", serialize_log(make_log_rows(1, *make_voter_entries(12, gap=3))))
    )
    write_files(
        tmp_path / "in",
        [
            (log_archive_name("CE"), zipped(("m.jez", machine_archive))),
            (log_archive_name("AC"), b""),
        ],
    )
    path_args = f"--input {tmp_path}/in --output {tmp_path}"
    main(
        f"daily logs --run-id 1 --turn-date 2_271020241326 --states CE AC --seven-zip {path_args}".split()
    )
    summary = json.loads(capsys.readouterr().out)
    assert (summary["missing"], summary["archives"], summary["rows_written"]) == (
        0,
        2,
        1,
    )
    errors = spark.read.parquet(f"{tmp_path}/logs/errors").select("file_name", "reason")
    assert_rows_equal(errors, [(log_archive_name("AC"), "empty")])


@pytest.mark.parametrize(
    "command, stored_at",
    [
        ("report fast_vote_report", ""),
        ("job fast_vote_report_job --run-id 5", "report/version=5"),
        ("stream fast_vote_report", "report/version=0"),
    ],
)
def test_fast_vote_rule_flags_apply_to_reports_jobs_and_streams(
    spark, tmp_path, command, stored_at
):
    archive = zipped(("m.jez", zipped(("logd.dat", serialize_log(FIRST_TURN_LOG)))))
    tables_dir = write_tables(
        tmp_path / "files",
        log_lines=FIRST_TURN_LOG,
        log_archives=[(1, "a.zip", timestamp_at(0), archive)],
    )
    for name in ("log_lines.parquet", "log_archives.parquet"):
        write_files(
            tmp_path / "data",
            [(f"{name}/0.parquet", Path(tables_dir, name).read_bytes())],
        )
    main(
        f"{command} {FIRST_TURN_FLAGS} --data {tmp_path}/data --output {tmp_path}/out".split()
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out/{stored_at}"), [(7, 8, 3)])


def test_folder_command_reads_standalone_machine_archives(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "2024_1t_CE",
        [("m.logjez", seven_zipped(("logd.dat", serialize_log(FIRST_TURN_LOG))))],
    )
    main(
        f"folder machine_archive_report --max-gap-sec 8 --min-count 3 --input {input_dir} --output {tmp_path}/o".split()
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/o/report"), [("2024_1t_CE", 7, 8, 3)]
    )


def test_folder_command_reads_unpacked_logs_and_extracts(spark, tmp_path):
    write_files(
        tmp_path / "in",
        [
            ("logs/m/logd.dat", serialize_log(FIRST_TURN_LOG)),
            ("a.csv", b"SG_UF;NR_ZONA\nCE;07"),
        ],
    )
    path_args = f"--input {tmp_path}/in --output {tmp_path}/out"
    main(f"folder log_report {FIRST_TURN_FLAGS} {path_args}".split())
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out/report"), [(7, 8, 3, 0)])
    main(f"folder extract_zones {path_args}".split())
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/zones").select("sg_uf", "nr_zona"),
        [("CE", 7)],
    )


def test_conf_flag_sets_spark_session_config(spark, odd_dir, configure):
    configure(BLOCK_ROWS_SETTING, 1000)
    main(
        f"--conf {BLOCK_ROWS_SETTING}=2000 report folder_file_counts --data {odd_dir}".split()
    )
    assert spark.conf.get(BLOCK_ROWS_SETTING) == "2000"


@pytest.mark.parametrize("catalog", [reports, jobs, folder_catalog, streams])
def test_results_page_lists_every_command_with_its_docstring(catalog):
    page = (Path(__file__).parents[1] / "docs" / "results.md").read_text(
        encoding="utf-8"
    )
    for name, function in get_catalog_functions(catalog).items():
        assert f"| `{name}` | {function.__doc__.replace('``', '`')} |" in page


def test_malformed_turn_date_exits_with_error_message():
    with pytest.raises(SystemExit, match="turn_date"):
        main("daily logs --run-id 1 --turn-date 2_27 --input in --output out".split())
