"""Tests for salted joins and hash-based sampling."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from tallytrace.llm.sizing import (
    ROWS_PER_SALT_SETTING,
    sample_by_lowest_hash,
    salted_join,
)
from tests.comparing import assert_rows_equal


def test_salted_join_distributes_hot_and_null_keys_and_matches_plain_join(
    spark, configure
):
    configure(ROWS_PER_SALT_SETTING, 10)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS value")

    joined_df = salted_join(skewed_df, lookup_df, ["key"], "left")
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", "left").collect())
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 600
    )


def test_sample_returns_rows_with_lowest_hashes(spark):
    df, hash_col = spark.range(5000), xxhash64("id")
    assert (
        sample_by_lowest_hash(df, hash_col, 20).collect()
        == df.orderBy(hash_col).limit(20).collect()
    )
