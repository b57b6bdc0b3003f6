"""Tests that large-table merges limit read and shuffle volume and return the same rows as small-table merges."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, xxhash64

from tallytrace.jobs import log_tables
from tallytrace.jobs.log_tables_sql import MERGED_LINES
from tallytrace.operators import partitioning
from tallytrace.operators.bitmaps import build_bitmap, join_bitmap
from tallytrace.operators.relational import prefilter_by_keys
from tallytrace.sinks.upserts import UpsertTable
from tallytrace.sources.tables import read_table
from tallytrace.storage import materialize_as_parquet
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.costs import sum_stage_metric

MERGE_SCHEMA = "a string, b string, value bigint"


def add_up(rows):
    return rows.groupBy("a", "b").agg(F.sum("value").alias("value"))


def test_merge_shuffles_incoming_text_once_and_skips_unmatched_stored_text(
    spark, tmp_path, configure, tiny_tasks
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    # Synthetic 1024-character messages that compress poorly. The second half duplicates ten lines from the first.
    content_id_sql = "if(id < 1990, id, id - 1990)"
    lines_df = spark.range(2000).selectExpr(
        "id div 100 AS file_id",
        "int(id % 100) AS line_no",
        *(
            f"'x' AS {name}"
            for name in ("data_hora", "log_level", "acao", "codigo_verificacao")
        ),
        f"string({content_id_sql} % 50) AS codigo_urna",
        f"array_join(transform(sequence(1, 8), part -> sha2({content_id_sql} || ' ' || part, 512)), '') AS mensagem",
    )
    lines_df, path = materialize_as_parquet(lines_df), str(tmp_path)
    files_df = spark.range(20).selectExpr(
        "id AS file_id", "TIMESTAMP_NTZ '2024-10-27' AS landed_at"
    )
    log_tables.merge_deliveries(lines_df, files_df.filter("file_id < 10"), path)

    def merge_second_batch():
        log_tables.merge_deliveries(lines_df, files_df, path)
        assert (
            sorted(row.copies for row in log_tables.read_merged(spark, path).collect())
            == [1] * 1980 + [2] * 10
        )

    assert (
        sum_stage_metric(spark, "shuffleWriteBytes", merge_second_batch)
        < 1.5 * 1000 * 1024
    )


@pytest.mark.parametrize("frequent_code", ["'factory'", "NULL"])
def test_skewed_machine_code_needs_no_extra_scan(
    spark, tmp_path, monkeypatch, tiny_tasks, frequent_code
):
    monkeypatch.setattr(partitioning, "FREQUENT_ROWS", 500)
    # Each synthetic line appears twice. Half of the lines share a machine code.
    lines_df = spark.range(8000).selectExpr(
        "id div 400 AS file_id",
        "int(id % 400) AS line_no",
        "string(nullif(id % 4000, 0)) AS data_hora",
        f"if(id % 2 = 0, {frequent_code}, string(id % 400)) AS codigo_urna",
        *(
            f"'x' AS {name}"
            for name in ("log_level", "acao", "mensagem", "codigo_verificacao")
        ),
    )
    lines_df, path = materialize_as_parquet(lines_df), str(tmp_path)
    files_df = spark.range(20).selectExpr(
        "id AS file_id", "TIMESTAMP_NTZ '2024-10-27' AS landed_at"
    )

    assert (
        sum_stage_metric(
            spark,
            "inputRecords",
            lambda: log_tables.merge_deliveries(lines_df, files_df, path),
        )
        < 2.5 * 8000
    )
    merged_df = log_tables.read_merged(spark, path)
    assert_rows_equal(
        merged_df.select("file_id", "line_no", "copies"),
        [(*divmod(index, 400), 2) for index in range(4000)],
    )
    assert (
        max(
            row["count"]
            for row in merged_df.groupBy(input_file_name()).count().collect()
        )
        < 2000
    )


@pytest.mark.parametrize("key", ["x", None])
def test_hot_key_duplicates_are_aggregated_before_shuffle(
    spark, monkeypatch, configure, key
):
    monkeypatch.setattr(partitioning, "FREQUENT_ROWS", 500)
    configure(partitioning.SORT_TASK_BYTES_SETTING, 500)
    df = materialize_as_parquet(
        spark.createDataFrame(
            [(key, key, 1)] * 5000 + [(key, "y", 1), ("y", key, 1)], MERGE_SCHEMA
        )
    )

    def aggregate_duplicates():
        totals_df = partitioning.aggregate_partitioned_by_first_key(
            df, ["a", "b"], lambda grouped: grouped.sum("value")
        )
        assert_rows_equal(totals_df, [(key, key, 5000), (key, "y", 1), ("y", key, 1)])

    assert sum_stage_metric(spark, "shuffleWriteRecords", aggregate_duplicates) < 500


@pytest.mark.parametrize("null", [[], [None]])
@pytest.mark.parametrize(
    "values, kept", [([], []), ([7, 3, 7], [3, 7]), (range(900, 0, -3), range(3, 901))]
)
def test_prefilter_scans_keys_once(spark, values, kept, null):
    df = spark.createDataFrame(zip([None, *range(1000)]), "key int")
    keys_df = materialize_as_parquet(
        spark.createDataFrame(zip([*values, *null]), "key int")
    )
    assert sum_stage_metric(
        spark, "inputRecords", lambda: prefilter_by_keys(df, keys_df, "key")
    ) == len(values) + len(null)
    assert_rows_equal(prefilter_by_keys(df, keys_df, "key"), zip([*kept, *null]))


@pytest.mark.parametrize("frequent_rows", [0, 30, 10**6])
def test_merged_lines_are_independent_of_hot_key_threshold(
    spark, odd_dir, tmp_path, monkeypatch, tiny_tasks, frequent_rows
):
    monkeypatch.setattr(partitioning, "FREQUENT_ROWS", frequent_rows)
    lines_df = read_table(spark, odd_dir, "log_lines")
    files_df = read_table(spark, odd_dir, "log_files")
    for batch_filter in ("file_id % 2 = 0", "true"):
        log_tables.merge_deliveries(
            lines_df, files_df.filter(batch_filter), str(tmp_path)
        )
    assert_matches_sql(
        log_tables.read_merged(spark, str(tmp_path)), MERGED_LINES, odd_dir
    )


@pytest.mark.parametrize("combine", [None, add_up])
def test_hash_collisions_do_not_merge_distinct_keys(
    spark, tmp_path, configure, combine
):
    configure(partitioning.SORT_TASK_BYTES_SETTING, 100)
    rows = [("x", None, 1), (None, "x", 2)]
    assert (
        spark.createDataFrame(rows, MERGE_SCHEMA)
        .select(xxhash64("a", "b"))
        .distinct()
        .count()
        == 1
    )
    table = UpsertTable(spark, str(tmp_path), MERGE_SCHEMA, ["a", "b"])
    for row in rows:
        table.merge(spark.createDataFrame([row, ("x", "x", 5)], MERGE_SCHEMA), combine)
    assert_rows_equal(table.read(), [*rows, ("x", "x", 10 if combine else 5)])


def test_reads_table_with_per_row_tombstones(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), MERGE_SCHEMA, ["a", "b"])
    storage_schema = f"{MERGE_SCHEMA}, row_id bigint"
    table.store.publish(
        spark.createDataFrame([("a", "a", 1, 126), ("b", "b", 1, 127)], storage_schema)
    )
    replaced_df = spark.createDataFrame([(0, 127)], "version bigint, row_id bigint")
    table.store.publish(
        spark.createDataFrame([("b", "b", 2, 127)], storage_schema),
        replaced=replaced_df,
    )
    assert_rows_equal(table.read(), [("a", "a", 1), ("b", "b", 2)])


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_bitmap_membership_matches_input_ranges(spark, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    ranges = [
        (0, -70, -64),
        (0, -1, 0),
        (0, 63, 63),
        (0, 100, 260),
        (0, 250, 270),
        (1, 64, 127),
    ]
    bitmap_df = build_bitmap(
        spark.createDataFrame(ranges, "key int, first int, last int"),
        ["key"],
        "first",
        "last",
    )
    df = spark.range(-100, 300).selectExpr(
        "explode(array(0, 1)) AS key", "int(id) AS number"
    )
    expected = {
        (key, number)
        for key, first, last in ranges
        for number in range(first, last + 1)
    }
    assert_rows_equal(
        join_bitmap(df, bitmap_df, ["key"], "number", "left_semi"), expected
    )
    assert join_bitmap(
        df, bitmap_df, ["key"], "number", "left_anti"
    ).count() == 800 - len(expected)
