"""Tests for batch jobs: correctness against reference implementations, failure recovery and idempotency."""

import shutil
from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import count_distinct, day, lit

from tallytrace import storage
from tallytrace.jobs import catalog as jobs
from tallytrace.jobs import (
    daily,
    data_folder,
    fast_votes,
    log_tables,
    registry,
    unpacking,
    vote_export,
)
from tallytrace.jobs.fast_votes_sql import FAST_VOTE_DAILY_REPORTS
from tallytrace.jobs.loads import split_by_landing_time
from tallytrace.jobs.log_tables_sql import MERGED_LINES
from tallytrace.jobs.registry_sql import CURRENT_SECTIONS, NEWEST_STATE_ISSUES
from tallytrace.jobs.runs import error_table
from tallytrace.plans.pairs import FastVoteRule
from tallytrace.plans.registry import CONTEST_SECTION_KEYS, MACHINE_COLUMN
from tallytrace.plans.votes_sql import FILE_CTES, VOTE_DURATIONS
from tallytrace.sources.tables import REGISTRY_FIELDS, read_archive_tables, read_table
from tallytrace.vocabulary import COUNTED_MESSAGE, ENABLED_MESSAGE
from tests import by_hand
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.made_up import (
    timestamp_at,
    serialize_csv_extract,
    create_dataframe,
    make_log_rows,
    log_archive_name,
    serialize_log,
    make_voter_entries,
    write_tables,
    zipped,
)


class SimulatedFailure(Exception):
    pass


@contextmanager
def failing(target_part: str, times: int = 99):
    """Inject a failure just before commit for target paths containing `target_part`. Yields all attempted targets."""
    original_publishing = storage.publishing
    attempted_targets = []

    @contextmanager
    def flaky_publishing(spark, target):
        with original_publishing(spark, target) as staging_path:
            yield staging_path
            attempted_targets.append(target)
            if (
                target_part in target
                and sum(target_part in path for path in attempted_targets) <= times
            ):
                raise SimulatedFailure

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "publishing", flaky_publishing)
        yield attempted_targets


def list_work_dirs(output_dir: Path) -> list[Path]:
    return list(output_dir.rglob("work-*"))


def list_part_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def compute_expected_packages(
    logs_per_folder: Counter, package_size: int
) -> list[tuple[str, int]]:
    return [
        (f"{folder}_A{index + 1:04}", min(package_size, log_count - offset))
        for folder, log_count in logs_per_folder.items()
        for index, offset in enumerate(range(0, log_count, package_size))
    ]


def test_fast_vote_report_from_archives(spark, data_dir):
    report_df = jobs.fast_vote_report_job(spark, data_dir)
    assert_rows_equal(
        report_df, by_hand.fast_vote_report(by_hand.table(data_dir, "log_archives"))
    )
    counts = [row.ocorrencias for row in report_df.collect()]
    assert counts == sorted(counts, reverse=True)


def test_each_run_appends_once_records_errors_and_removes_work_dirs(
    spark, odd_dir, tmp_path
):
    archives_df = read_table(spark, odd_dir, "log_archives")
    for run_id in (1, 2, 1):
        fast_votes.append_archive_report(archives_df, str(tmp_path), run_id)
    expected = by_hand.fast_vote_report(by_hand.table(odd_dir, "log_archives"))
    assert_rows_equal(
        fast_votes.report_table(spark, str(tmp_path)).all_rows(), expected * 2
    )
    reason_counts_df = (
        error_table(spark, str(tmp_path)).rows_of(1).groupBy("reason").count()
    )
    assert_rows_equal(
        reason_counts_df,
        [("damaged", 4), ("empty", 2), ("not_zip", 2), ("seven_zip", 3)],
    )
    assert not list_work_dirs(tmp_path)


@pytest.mark.parametrize("stop_at", ["report/version=", "report.json"])
def test_failed_run_keeps_work_dir_until_resume_succeeds(
    spark, odd_dir, tmp_path, stop_at
):
    archives_df = read_table(spark, odd_dir, "log_archives")
    with failing(stop_at) as attempted_targets, pytest.raises(SimulatedFailure):
        fast_votes.append_archive_report(archives_df, str(tmp_path))
    assert sum(stop_at in target for target in attempted_targets) == 2
    assert len(list_work_dirs(tmp_path)) == 1

    fast_votes.append_archive_report(archives_df.limit(0), str(tmp_path))
    expected = by_hand.fast_vote_report(by_hand.table(odd_dir, "log_archives"))
    assert_rows_equal(
        fast_votes.report_table(spark, str(tmp_path)).all_rows(), expected
    )
    assert not list_work_dirs(tmp_path)


def test_failed_run_is_completed_before_new_archives_are_ingested(
    spark, odd_dir, tmp_path
):
    archives_df = read_table(spark, odd_dir, "log_archives")
    with failing("files/version="), pytest.raises(SimulatedFailure):
        unpacking.store_nested_files(
            archives_df.filter("archive_id = 0"), str(tmp_path)
        )
    unpacking.store_nested_files(archives_df, str(tmp_path))
    extracted_df = (
        unpacking.file_store(spark, str(tmp_path)).history().filter("kind = 'archive'")
    )
    assert_rows_equal(
        extracted_df.select("archive_id", "version"),
        [(archive_id, min(archive_id, 1)) for archive_id in range(10)],
    )
    assert not list_work_dirs(tmp_path)


def test_resumed_run_extracts_again_if_work_dir_was_deleted(spark, odd_dir, tmp_path):
    archives_df = read_table(spark, odd_dir, "log_archives")
    with failing("report/version="), pytest.raises(SimulatedFailure):
        fast_votes.append_archive_report(archives_df, str(tmp_path))
    (work_dir,) = list_work_dirs(tmp_path)
    shutil.rmtree(work_dir)
    expected = by_hand.fast_vote_report(by_hand.table(odd_dir, "log_archives"))
    assert_rows_equal(
        fast_votes.append_archive_report(archives_df, str(tmp_path)), expected
    )


def make_delivery_tables(num_deliveries: int) -> dict[str, list[tuple]]:
    """Build input tables of synthetic deliveries, each with one unique machine and section."""
    tables = defaultdict(list)
    for index in range(num_deliveries):
        machine_zip = zipped(
            (
                "logd.dat",
                serialize_log(
                    make_log_rows(
                        index, *make_voter_entries(10, gap=3), machine=str(index)
                    )
                ),
            )
        )
        section = (
            "2024",
            "732",
            "CE",
            "1",
            "A",
            "1",
            str(index),
            "1",
            str(index),
            None,
            None,
        )
        registry_zip = zipped(
            ("a.csv", serialize_csv_extract(REGISTRY_FIELDS, [section]))
        )
        tables["log_archives"].append(
            (
                index,
                log_archive_name("CE"),
                timestamp_at(index),
                zipped(("m.jez", machine_zip)),
            )
        )
        tables["registry_archives"].append(
            (index, "CESP_2t_CE_271020241326.zip", timestamp_at(index), registry_zip)
        )
        tables["registry_rows"].append(
            (
                "CESP_2t_CE_271020241326.zip",
                timestamp_at(0),
                timestamp_at(index),
                *section,
            )
        )
    return tables


@pytest.mark.parametrize(
    "job, machine_column, rows_per_machine",
    [
        (jobs.zone_registry_job, MACHINE_COLUMN, 1),
        (jobs.registry_section_upsert, MACHINE_COLUMN, 1),
        (jobs.archived_registry_load, MACHINE_COLUMN, 1),
        (jobs.archived_log_load, "codigo_urna", 30),
        (jobs.vote_duration_job, "archive_id", 10),
        (jobs.nested_log_unpack_job, "archive_id", 1),
        (jobs.fast_vote_report_job, "codigo_urna", 1),
    ],
)
def test_job_is_incremental_and_idempotent(
    spark, tmp_path, job, machine_column, rows_per_machine
):
    def run_job(num_deliveries: int) -> Counter:
        result_df = job(
            spark,
            write_tables(tmp_path / "data", **make_delivery_tables(num_deliveries)),
            f"{tmp_path}/out",
        )
        if job is jobs.fast_vote_report_job:
            result_df = fast_votes.report_table(spark, f"{tmp_path}/out").all_rows()
        return Counter(int(row[machine_column]) for row in result_df.collect())

    assert run_job(1) == {0: rows_per_machine}
    assert run_job(2) == {0: rows_per_machine, 1: rows_per_machine}
    paths_before = set(tmp_path.rglob("*"))
    assert run_job(2) == {0: rows_per_machine, 1: rows_per_machine}
    assert set(tmp_path.rglob("*")) == paths_before


def test_existing_report_rejects_different_rule(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **make_delivery_tables(1))
    jobs.fast_vote_report_job(spark, data_dir, f"{tmp_path}/out")
    with pytest.raises(ValueError, match="another folder"):
        jobs.fast_vote_report_job(
            spark, data_dir, f"{tmp_path}/out", rule=FastVoteRule(min_count=3)
        )


def test_step_is_retried_after_transient_failure(spark, odd_dir):
    with failing("report/version=", times=1):
        report_df = jobs.fast_vote_report_job(spark, odd_dir)
    assert_rows_equal(
        report_df, by_hand.fast_vote_report(by_hand.table(odd_dir, "log_archives"))
    )


def test_zone_registry_from_archives(spark, data_dir):
    expected = by_hand.zone_registry(by_hand.table(data_dir, "registry_archives"))
    assert_rows_equal(jobs.zone_registry_job(spark, data_dir), expected)


def test_new_run_overwrites_zone_registry(spark, odd_dir, tmp_path):
    archives_df = read_table(spark, odd_dir, "registry_archives")
    registry.rebuild_zones(archives_df, str(tmp_path), run_id=1)
    expected = by_hand.zone_registry(by_hand.table(odd_dir, "registry_archives")[3:4])
    assert registry.rebuild_zones(
        archives_df.filter("archive_id = 3"), str(tmp_path), run_id=2
    ) == len(expected)
    assert_rows_equal(registry.read_zones(spark, str(tmp_path)), expected)
    assert (tmp_path / "zones" / "sg_uf=CE").is_dir()


def test_daily_run_uses_latest_valid_request_per_job_and_recovers_from_failure(
    spark, odd_dir, tmp_path
):
    log_archives = [
        row
        for row in by_hand.table(odd_dir, "log_archives")
        if "_2t_" in row["file_name"]
    ]
    registry_archives = by_hand.table(odd_dir, "registry_archives")[:3]
    expected = [
        ("logs", 3, 4, 1, 8, len(by_hand.fast_vote_report(log_archives))),
        ("registry", 6, 3, 1, 3, len(by_hand.zone_registry(registry_archives))),
    ]
    with failing("registry/errors"), pytest.raises(SimulatedFailure):
        jobs.daily_run(spark, odd_dir, str(tmp_path))
    assert_rows_equal(jobs.daily_run(spark, odd_dir, str(tmp_path)), expected)
    files_before = list_part_files(tmp_path)
    assert_rows_equal(jobs.daily_run(spark, odd_dir, str(tmp_path)), expected)
    assert list_part_files(tmp_path) == files_before


@pytest.mark.parametrize("job", ["logs", "registry"])
@pytest.mark.parametrize("states", [[], ["CE"]])
def test_run_summary_reports_missing_input(spark, tmp_path, job, states):
    request = daily.Request(job, 1, "2_271020241326", states)
    assert daily.run(spark, request, str(tmp_path), f"{tmp_path}/out") == (
        job,
        1,
        len(states),
        len(states),
        0,
        0,
    )


def test_registry_run_without_archives_preserves_existing_registry(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **make_delivery_tables(2))
    for run_id, turn_date, rows_written in [
        (1, "2_271020241326", 2),
        (2, "2_271020241327", 0),
    ]:
        summary = daily.run(
            spark,
            daily.Request("registry", run_id, turn_date, ["CE"]),
            data_dir,
            f"{tmp_path}/out",
        )
        assert summary.rows_written == rows_written
        assert registry.read_zones(spark, f"{tmp_path}/out/registry").count() == 2


@pytest.mark.parametrize(
    "job, turn_date, states",
    [
        ("Logs", "2_271020241326", []),
        ("logs", "2_2710", []),
        ("logs", None, []),
        ("logs", "2_271020241326", "CE"),
    ],
)
def test_malformed_parameters_are_rejected(job, turn_date, states):
    with pytest.raises(ValueError):
        daily.Request(job, 1, turn_date, states)


def test_ingestion_extracts_only_requested_deliveries_exactly_once(
    spark, odd_dir, tmp_path
):
    requests_df = read_table(spark, odd_dir, "run_requests").filter("run_id >= 2")
    archives_by_job = read_archive_tables(spark, odd_dir)
    unpacking.take_in(
        requests_df,
        {job: df.filter("archive_id < 1") for job, df in archives_by_job.items()},
        str(tmp_path),
    )
    unpacking.take_in(requests_df, archives_by_job, str(tmp_path))
    expected = [
        ("logs", log_archive_name("CE"), 4, 1, 45, "unpacked"),
        ("logs", log_archive_name("AL"), 2, 2, 0, "failed"),
        ("logs", log_archive_name("BA"), 2, 2, 0, "failed"),
        ("logs", log_archive_name("XX"), 0, 0, 0, "missing"),
        ("registry", "CESP_2t_CE_271020241326.zip", 2, 0, 8, "unpacked"),
        ("registry", "CESP_2t_AC_271020241326.zip", 1, 1, 0, "failed"),
        ("registry", "CESP_2t_ZZ_271020241326.zip", 0, 0, 0, "missing"),
    ]
    assert_rows_equal(
        unpacking.take_in(requests_df, archives_by_job, str(tmp_path)), expected
    )
    store = unpacking.member_store(spark, str(tmp_path), "logs")
    assert store.versions() == [0, 1]
    expected_members = by_hand.members(
        by_hand.table(odd_dir, "log_archives")[:4], "jez"
    )
    assert_rows_equal(
        store.all_rows().select("member", "content").dropna(),
        [member[1:] for member in expected_members],
    )


def test_vote_rows_from_archives(spark, data_dir, tmp_path):
    expected, expected_discarded = [], []
    for archive, member, text in by_hand.iter_main_logs(
        by_hand.table(data_dir, "log_archives")
    ):
        if folder := by_hand.folder(archive["file_name"]):
            votes = [
                (archive["archive_id"], member, line_no, folder, *rest)
                for line_no, *rest in by_hand.votes(text)
            ]
            expected += votes
            expected_discarded += (
                [] if votes else [(archive["archive_id"], member, folder)]
            )
    exported_df = jobs.vote_duration_job(spark, data_dir, str(tmp_path))
    assert_rows_equal(exported_df.drop("package"), expected)
    assert_rows_equal(
        vote_export.discarded_table(spark, str(tmp_path)).all_rows(), expected_discarded
    )
    logs_per_folder = Counter(
        folder for _, _, folder in {(row[0], row[1], row[3]) for row in expected}
    )
    assert_rows_equal(
        exported_df.groupBy("package").agg(count_distinct("archive_id", "member")),
        compute_expected_packages(logs_per_folder, 101),
    )


def test_export_package_sizes_for_loaded_logs(spark, data_dir):
    votes_per_file = Counter(
        line["file_id"]
        for line in by_hand.table(data_dir, "log_lines")
        if line["mensagem"] == COUNTED_MESSAGE
    )
    counts_by_folder = defaultdict(list)
    for file in by_hand.table(data_dir, "log_files"):
        if votes_per_file[file["file_id"]] and (
            folder := by_hand.folder(file["archive_name"] or "")
        ):
            counts_by_folder[folder].append(votes_per_file[file["file_id"]])
    sizes_df = jobs.vote_export_resume(spark, data_dir)
    logs_per_folder = Counter(
        {folder: len(counts) for folder, counts in counts_by_folder.items()}
    )
    assert_rows_equal(
        sizes_df.select("package", "files"),
        compute_expected_packages(logs_per_folder, 101),
    )
    assert_rows_equal(
        sizes_df.groupBy("folder").sum("votes"),
        [(folder, sum(counts)) for folder, counts in counts_by_folder.items()],
    )


def test_failed_export_exposes_no_partial_output_and_resumes_package_numbering(
    spark, odd_dir, tmp_path, tiny_blocks
):
    def run_export(max_packages=None):
        lines_df = read_table(spark, odd_dir, "log_lines")
        files_df = read_table(spark, odd_dir, "log_files")
        return vote_export.export_loaded_logs(
            lines_df, files_df, str(tmp_path), max_packages, logs_per_package=2
        )

    initial_row_count = run_export(max_packages=2).rows().count()
    with failing("version=1"), pytest.raises(SimulatedFailure):
        run_export()
    assert spark.read.csv(str(tmp_path), header=True).count() == initial_row_count

    run_export()
    completed_export = run_export()
    assert sorted(path.name for path in tmp_path.glob("version=*")) == [
        "version=0",
        "version=1",
    ]
    exportable_sql = f"WITH {FILE_CTES} SELECT file_id, folder FROM file_folders WHERE folder IS NOT NULL"
    expected_sql = f"FROM ({VOTE_DURATIONS}) JOIN ({exportable_sql}) USING (file_id)"
    assert_matches_sql(completed_export.rows().drop("package"), expected_sql, odd_dir)
    logs_per_folder = Counter(
        row.folder for row in completed_export.finished_logs().collect()
    )
    assert_rows_equal(
        vote_export.package_sizes(completed_export).select("package", "files"),
        compute_expected_packages(logs_per_folder, 2),
    )


def test_rerunning_one_day_leaves_other_partitions_untouched(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "log_lines")
    files_df = read_table(spark, odd_dir, "log_files")
    fast_votes.append_daily_reports(lines_df, files_df, str(tmp_path))
    other_day_files = {
        path
        for path in list_part_files(tmp_path)
        if path.parent.name != "run_date=2024-10-27"
    }
    write_result = fast_votes.append_daily_reports(
        lines_df, files_df.filter("date(landed_at) = '2024-10-27'"), str(tmp_path)
    )
    assert (
        write_result.rows
        and other_day_files
        and other_day_files < list_part_files(tmp_path)
    )
    assert_matches_sql(write_result.read(), FAST_VOTE_DAILY_REPORTS, odd_dir)


def test_update_recomputes_only_days_with_new_files_and_drops_stale_findings(
    spark, tmp_path
):
    log_rows = [
        *make_log_rows(1, *make_voter_entries(10, gap=4)),
        *make_log_rows(2, *make_voter_entries(10, gap=4)),
        *make_log_rows(3, (10, ENABLED_MESSAGE)),
    ]
    file_rows = [
        (1, None, "a", timestamp_at(0)),
        (2, None, "b", timestamp_at(86_400)),
        (3, None, "c", timestamp_at(86_401)),
    ]

    def update_reports(num_files: int):
        tables = create_dataframe(spark, "log_lines", log_rows), create_dataframe(
            spark, "log_files", file_rows[:num_files]
        )
        return fast_votes.update_daily_reports(*tables, str(tmp_path)).select(
            day("run_date"), "ocorrencias"
        )

    assert_rows_equal(update_reports(1), [(27, 10)])
    first_day_files = list_part_files(tmp_path)
    assert_rows_equal(update_reports(2), [(27, 10), (28, 10)])
    assert_rows_equal(update_reports(3), [(27, 10)])
    files_before = list_part_files(tmp_path)
    assert_rows_equal(update_reports(3), [(27, 10)])
    assert first_day_files < files_before == list_part_files(tmp_path)


def test_merge_result_is_unaffected_by_batching_reruns_or_failures(
    spark, odd_dir, tmp_path
):
    lines_df = read_table(spark, odd_dir, "log_lines")
    files_df = read_table(spark, odd_dir, "log_files")
    log_tables.merge_deliveries(
        lines_df, files_df.filter("file_id > 30"), str(tmp_path)
    )
    rows_before = log_tables.read_merged(spark, str(tmp_path)).collect()
    with failing("version=1"), pytest.raises(SimulatedFailure):
        log_tables.merge_deliveries(lines_df, files_df, str(tmp_path))
    assert_rows_equal(log_tables.read_merged(spark, str(tmp_path)), rows_before)

    for batch_filter in ("file_id % 2 = 0", "true", "file_id < 9"):
        log_tables.merge_deliveries(
            lines_df, files_df.filter(batch_filter), str(tmp_path)
        )
    assert_matches_sql(
        log_tables.read_merged(spark, str(tmp_path)), MERGED_LINES, odd_dir
    )


def test_refresh_overwrites_only_changed_state_partitions(spark, odd_dir, tmp_path):
    registry_df = read_table(spark, odd_dir, "registry_rows")
    for batch_df in reversed(split_by_landing_time(registry_df, loads=3)):
        write_result = registry.refresh_states(batch_df, str(tmp_path))
    assert_matches_sql(write_result.read(), NEWEST_STATE_ISSUES, odd_dir)

    files_before = list_part_files(tmp_path)
    assert registry.refresh_states(registry_df, str(tmp_path)).rows == 0
    update_df = registry_df.filter("sg_uf = 'AC' AND cd_pleito = '731'").limit(1)
    registry.refresh_states(
        update_df.withColumn("issued_at", lit("2025-01-01").cast("timestamp_ntz")),
        str(tmp_path),
    )
    assert {path.parent for path in files_before ^ list_part_files(tmp_path)} == {
        tmp_path / "cd_pleito=731" / "sg_uf=AC"
    }
    assert write_result.read().filter("sg_uf = 'AC' AND cd_pleito = 731").count() == 1


def test_upsert_is_idempotent_after_failure(spark, odd_dir, tmp_path):
    early_df, late_df = split_by_landing_time(
        read_table(spark, odd_dir, "registry_rows")
    )
    with failing("quarantine"), pytest.raises(SimulatedFailure):
        registry.upsert_sections(late_df, str(tmp_path))
    for batch_df in (late_df, early_df.union(late_df), late_df):
        registry.upsert_sections(batch_df, str(tmp_path))
    assert_matches_sql(
        registry.section_table(spark, str(tmp_path)).read(), CURRENT_SECTIONS, odd_dir
    )
    expected_quarantined = [
        row.values()
        for row in by_hand.table(odd_dir, "registry_rows")
        if any(
            by_hand.parse_int(row[name]) is None
            for name in (*CONTEST_SECTION_KEYS, MACHINE_COLUMN)
        )
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("version"),
        expected_quarantined,
    )


def compute_expected_loaded_lines(data_dir: str) -> list[tuple]:
    return [
        (archive["file_name"], member, archive["landed_at"], line_no, *fields)
        for archive, member, content in by_hand.members(
            by_hand.table(data_dir, "log_archives"), "jez"
        )
        for text in by_hand.extract_top_level_logs(content).values()
        for line_no, fields in by_hand.lines(text)
    ]


def test_log_tables_from_archives(spark, data_dir):
    assert_rows_equal(
        jobs.archived_log_load(spark, data_dir).drop("file_id"),
        compute_expected_loaded_lines(data_dir),
    )


def test_incremental_load_appends_only_new_archives_with_new_file_ids(
    spark, odd_dir, tmp_path
):
    archives_df = read_table(spark, odd_dir, "log_archives")
    data_folder.load_logs(archives_df.filter("archive_id > 0"), str(tmp_path), run_id=1)
    with failing("log_files.parquet"), pytest.raises(SimulatedFailure):
        data_folder.load_logs(archives_df, str(tmp_path), run_id=2)
    data_folder.load_logs(archives_df, str(tmp_path), run_id=2)

    files_df = read_table(spark, str(tmp_path), "log_files")
    lines_df = read_table(spark, str(tmp_path), "log_lines")
    assert_rows_equal(
        files_df.join(lines_df, "file_id", "right").drop("file_id"),
        compute_expected_loaded_lines(odd_dir),
    )
    assert_rows_equal(files_df.select("file_id"), zip(range(1, files_df.count() + 1)))


def test_registry_table_from_archives(spark, odd_dir):
    issue_times = [datetime(2024, 10, 27, 13, 26)] * 3 + [
        datetime(2024, 10, 6, 2, 10),
        timestamp_at(160_000),
    ]
    expected = [
        (
            archive["file_name"],
            issue_times[archive["archive_id"]],
            archive["landed_at"],
            *values,
        )
        for archive, _, values in by_hand.iter_csv_extract_rows(
            by_hand.table(odd_dir, "registry_archives"), REGISTRY_FIELDS
        )
    ]
    assert_rows_equal(jobs.archived_registry_load(spark, odd_dir), expected)
