"""Tests for the scans and shuffles in the physical plans of the main reports."""

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tallytrace.operators.ordering import BLOCK_ROWS_SETTING
from tallytrace.plans import catalog as reports
from tallytrace.plans.votes import with_headers
from tallytrace.storage import materialize_as_parquet


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(report) -> str:
        report(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "report",
    [
        reports.enable_vote_pairs,
        reports.unpaired_vote_events,
        reports.fast_vote_report_per_file,
        reports.fast_vote_streaks,
        reports.header_carry_forward,
        reports.vote_durations,
        reports.clock_setbacks,
        reports.log_voting_hours,
    ],
)
def test_one_scan_and_one_shuffle(plan_of, report):
    plan = plan_of(report)
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (1, 1)
    assert "Python" not in plan and "Arrow" not in plan


def test_pairing_scans_once_when_machine_is_split_into_blocks(plan_of, tiny_blocks):
    plan = plan_of(reports.enable_vote_pairs)
    assert "_block" in plan and (steps(plan, "Scan"), steps(plan, "Exchange")) == (1, 1)


@pytest.mark.parametrize(
    "report",
    [reports.vote_durations, reports.header_carry_forward, reports.clock_setbacks],
)
def test_large_log_summary_pushes_down_file_id_filter(plan_of, report, configure):
    configure(BLOCK_ROWS_SETTING, 400)
    plan = plan_of(report)
    assert steps(plan, "Scan") == 2 and re.search(
        r"PushedFilters: .*(In|EqualTo)\(file_id,", plan
    )


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_header_forward_fill_task_size_stays_bounded_as_table_grows(
    spark, configure, tiny_tasks, block_rows
):
    configure(BLOCK_ROWS_SETTING, block_rows)

    def get_max_rows_per_task(num_rows: int) -> int:
        message_expr = "if(id % 20 = 0, 'Zona Eleitoral: ' || (id div 20), md5(string(id))) AS mensagem"
        lines_df = spark.range(num_rows, numPartitions=1).selectExpr(
            "id div 20 AS file_id", "id % 20 AS line_no", message_expr
        )
        filled_df = with_headers(materialize_as_parquet(lines_df)).withColumn(
            "task", spark_partition_id()
        )
        task_row_counts = [
            row[1]
            for row in filled_df.groupBy("task")
            .agg(expr("count_if(zona = file_id)"))
            .collect()
        ]
        assert sum(task_row_counts) == num_rows
        return max(task_row_counts)

    assert get_max_rows_per_task(24_000) < 2.5 * get_max_rows_per_task(3000)


def test_headers_and_start_time_are_forward_filled_in_one_window(plan_of):
    assert steps(plan_of(reports.vote_durations), "Window") == 1


def test_fast_vote_report_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of(reports.fast_vote_report)
    assert re.search(
        r"PushedFilters: .*EqualTo\(acao,VOTA\).*StringContains\(mensagem", plan
    )
    assert "log_level" not in plan and "codigo_verificacao" not in plan


@pytest.mark.parametrize(
    "report", [reports.pending_downloads, reports.portal_archive_coverage]
)
def test_archive_name_reports_prune_content_column(plan_of, report):
    assert "content" not in plan_of(report)
