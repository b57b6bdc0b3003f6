"""Tests for writing, publishing and reading back tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tallytrace import storage
from tallytrace.operators import relational
from tallytrace.sinks import upserts
from tallytrace.sinks.tables import write_table
from tallytrace.sinks.upserts import UpsertTable
from tallytrace.sinks.versions import VersionedTable
from tests.comparing import assert_rows_equal
from tests.made_up import timestamp_at

KEY_VALUE_SCHEMA = "key string, value bigint"


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), KEY_VALUE_SCHEMA)


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("value").alias("value"))


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_edge_case_strings_round_trip(spark, tmp_path, file_format):
    texts = [None, "", " ", " a ", '"', '""', 'a"b', "a,b;c", "\\", '\\"']
    texts += ["a\nb", "a\r\nb", "a\r", "#a", "ção", "null"]
    states = [None, "CE", "ce", "007", "a/b=%c ", "São"]
    rows = [
        (text, states[index % len(states)], timestamp_at(index), text)
        for index, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows, "first string, state string, time timestamp_ntz, last string"
    )
    write_result = write_table(
        df, f"{tmp_path}/table", partition_by=["state"], file_format=file_format
    )
    assert write_result.rows == len(rows)
    assert_rows_equal(write_result.read(), rows)
    assert len(list(tmp_path.glob("table/state=*/part-*"))) == len(states)


@pytest.mark.parametrize(
    "mode, expected",
    [
        ("append", [("a", 1), ("b", 1), ("b", 2)]),
        ("overwrite", [("b", 2)]),
        ("replace_partitions", [("a", 1), ("b", 2)]),
    ],
)
def test_write_modes(spark, tmp_path, mode, expected):
    write_table(
        create_key_value_df(spark, ("a", 1), ("b", 1)),
        f"{tmp_path}/table",
        partition_by=["key"],
    )
    assert_rows_equal(
        write_table(
            create_key_value_df(spark, ("b", 2)), f"{tmp_path}/table", mode, ["key"]
        ).read(),
        expected,
    )


def test_versioned_table_reads_all_rows_and_latest_snapshot(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA)
    assert table.all_rows().isEmpty() and table.snapshot().isEmpty()
    table.publish(create_key_value_df(spark, ("a", 1), ("b", 1), ("b", 2)), 9)
    table.publish(create_key_value_df(spark, ("b", 3)))
    table.publish(create_key_value_df(spark, ("repeated", 0)), 10)
    assert_rows_equal(table.all_rows(), [("a", 1), ("b", 1), ("b", 2), ("b", 3)])
    assert_rows_equal(table.snapshot(), [("b", 3)])


def test_failed_publish_is_not_visible_to_readers(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA)
    table.publish(create_key_value_df(spark, ("a", 1)), inputs=spark.range(1))
    with pytest.raises(PySparkException):
        table.publish(
            create_key_value_df(spark, ("b", 2)),
            inputs=spark.range(1).selectExpr("1 div id AS id"),
        )
    assert_rows_equal(spark.read.parquet(table.path), [("a", 1, 0)])
    assert_rows_equal(table.ledger("id bigint"), [(0,)])


def test_small_upsert_skips_unrelated_versions_and_writes_only_changed_rows(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 1)
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for batch_id in range(20):
        table.merge(
            spark.range(100, numPartitions=1).selectExpr(
                f"'{batch_id} ' || id AS key", "1L AS value"
            ),
            add_up,
        )

    configure("spark.sql.adaptive.enabled", False)
    updates_df = create_key_value_df(spark, ("3 7", 5), ("new", 2))
    matched_df = table.matching(updates_df)
    assert [(row.key, row.value) for row in matched_df.collect()] == [("3 7", 1)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 100

    table.merge(updates_df, add_up)
    assert_rows_equal(table.store.rows_of(20).drop("row_id"), [("3 7", 6), ("new", 2)])
    assert_rows_equal(
        table.read().select(count("*"), count_distinct("key"), F.sum("value")),
        [(2001, 2001, 2007)],
    )


def test_upsert_handles_null_keys_retries_large_batches_and_full_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "FULL_EVERY", 3)
    monkeypatch.setattr(relational, "MAX_LISTED_VALUES", 2)
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert table.read().isEmpty()
    for version, keys in [
        (0, "abc"),
        (1, [None, "a"]),
        (1, "x"),
        (2, [None, "b", "c"]),
        (3, "cd"),
        (4, "a"),
    ]:
        table.merge(
            create_key_value_df(spark, *((key, 1) for key in keys)), add_up, version
        )
    table.merge(create_key_value_df(spark, ("b", 7), ("b", 8)))
    assert_rows_equal(
        table.read(), [(None, 2), ("a", 3), ("b", 7), ("b", 8), ("c", 3), ("d", 1)]
    )
    assert not any(
        f"version={version}/" in path
        for path in table.read().inputFiles()
        for version in range(3)
    )


def test_scratch_dirs_use_checkpoint_dir_and_cleanup_is_scoped(spark):
    outer_path = storage.write_scratch(spark.range(1), "same")
    with storage.clearing_scratch():
        scoped_path = storage.write_scratch(spark.range(1), "same")
        assert storage.exists(spark, scoped_path)
    assert storage.exists(spark, outer_path) and not storage.exists(spark, scoped_path)
    assert Path(urlparse(outer_path).path).is_relative_to(
        spark.conf.get(storage.CHECKPOINT_SETTING)
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_checkpoint_dir(stub_session)
