"""Exact nearest neighbour search over binary codes by incremental multi-index hashing.

The corpus is hash-partitioned into shards, and every query block searches every shard. A shard's local
k-th distance is larger than the global one, so all shards search only within a common radius. A query
with ``k`` hits across all shards is provably complete, and only the rest are retried with a larger radius.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from tallytrace.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_lists,
    concat_ranges,
)
from tallytrace.llm.multi_index import MultiIndex
from tallytrace.llm.sizing import MAX_TASKS, explode_range, num_parts, salted_join
from tallytrace.operators.relational import union_all
from tallytrace.storage import materialize_as_parquet

# Assuming uniform codes, the initial radius covers this multiple of k codes. Each round scales that by the growth factor.
_INITIAL_OVERSAMPLING = 4
_GROWTH_FACTOR = 16

# Smaller query blocks do not justify the cost of building a shard's hash tables.
_MIN_BLOCK_QUERIES = 256


def sign_code(vector: Column | str) -> Column:
    """Encode one bit per element: 1 if positive, else 0 (including null and NaN). Null or empty vectors give null."""

    @arrow_udf("binary")
    def pack_sign_bits(vectors: pa.Array) -> pa.Array:
        values, value_offsets = flatten_lists(vectors)
        sizes = np.diff(value_offsets)
        byte_offsets = sizes_to_offsets(-(-sizes // 8))
        bits = np.zeros(8 * byte_offsets[-1], bool)
        bits[concat_ranges(8 * byte_offsets[:-1], sizes)] = values > 0
        return pc.if_else(
            sizes > 0, to_binary_array(np.packbits(bits), byte_offsets), None
        )

    return pack_sign_bits(vector)


def find_nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    shard_rows: int = 1 << 20,
    block_queries: int = 1 << 16,
) -> DataFrame:
    """Find the ``k`` rows of ``corpus`` ``(vec_id, code)`` nearest to each row of ``queries`` ``(query_id, code)``.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and the Hamming ``distance``. Ties are broken by
    ascending id, nulls first. A query that is in the corpus matches itself.

    Only codes of equal length are compared, so a query may get fewer than ``k`` rows. Null codes are skipped.
    Duplicate rows on either side count separately. Other columns are ignored. Empty input gives empty output.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = materialize_as_parquet(queries.select("query_id", "code"))
    corpus = corpus.select(col("vec_id").cast("long"), "code")
    # Only the k smallest ids per code can appear in a result. Spark applies this limit before the shuffle.
    corpus = materialize_as_parquet(
        _select_top_k(corpus, ["vec_id"], k).drop("rank")
    ).filter(octet_length("code") > 0)
    pending = materialize_as_parquet(
        queries.select("code").filter(octet_length("code") > 0).distinct()
    )

    corpus_size, completed = corpus.count(), []
    num_shards = num_parts(corpus_size, shard_rows)
    coverage = _INITIAL_OVERSAMPLING * k / max(corpus_size, 1)
    while not completed or not pending.isEmpty():
        hits = _select_top_k(
            _search_shards(pending, corpus, k, coverage, num_shards, block_queries),
            ["distance", "vec_id"],
            k,
        )
        is_complete = (F.count("*").over(Window.partitionBy("code")) == k) | lit(
            coverage >= 1
        )
        completed.append(
            materialize_as_parquet(
                hits.withColumn("has_all", is_complete).filter("has_all")
            )
        )
        if coverage >= 1:
            break
        pending = materialize_as_parquet(
            pending.join(completed[-1], "code", "left_anti")
        )
        coverage *= _GROWTH_FACTOR
    return salted_join(queries, union_all(completed), ["code"]).select(
        "query_id", "rank", "vec_id", "distance"
    )


def _select_top_k(df: DataFrame, order_cols: list[str], k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("code").orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def _search_shards(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    coverage: float,
    num_shards: int,
    block_queries: int,
) -> DataFrame:
    """Return each shard's ``k`` nearest rows per query ``code``, within the radius spanning ``coverage`` of the code space."""

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_idx = corpus_idx = distances = np.empty(0, np.int64)
        if len(block) and len(shard):
            shard = shard.sort_by("vec_id", null_placement="at_start")
            query_codes = _to_byte_matrix(block["code"])
            index = MultiIndex(_to_byte_matrix(shard["code"]))
            query_idx, corpus_idx, distances = index.search(
                query_codes,
                k,
                _compute_search_radius(8 * query_codes.shape[1], coverage),
            )
        columns = [
            block["code"].take(query_idx),
            shard["vec_id"].take(corpus_idx),
            distances,
        ]
        return pa.table(columns, ["code", "vec_id", "distance"])

    num_queries = queries.count()
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        num_parts(num_queries, block_queries),
        min(parallelism // num_shards, num_queries // _MIN_BLOCK_QUERIES),
    )

    def group_by_tile(df: DataFrame, block: Column, shard: Column) -> GroupedData:
        tile = col("block") * num_shards + col("shard")
        df = (
            df.withColumns({"block": block, "shard": shard})
            .withColumn("tile", tile)
            .drop("block", "shard")
        )
        df = df.withColumn("length", octet_length("code"))
        return df.repartition(
            min(2 * num_blocks * num_shards, MAX_TASKS), "tile", "length"
        ).groupBy("tile", "length")

    return (
        group_by_tile(
            queries, pmod(xxhash64("code"), num_blocks), explode_range(num_shards)
        )
        .cogroup(
            group_by_tile(
                corpus, explode_range(num_blocks), pmod(xxhash64("code"), num_shards)
            )
        )
        .applyInArrow(search_tile, "code binary, vec_id long, distance long")
    )


def _compute_search_radius(num_bits: int, coverage: float) -> int:
    """Return the smallest Hamming radius that contains the fraction ``coverage`` of all possible codes."""
    cumulative_counts = accumulate(
        math.comb(num_bits, distance) for distance in range(num_bits)
    )
    return (
        num_bits
        if coverage >= 1
        else sum(count / 2**num_bits < coverage for count in cumulative_counts)
    )


def _to_byte_matrix(codes: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_numpy()), np.uint8).reshape(len(codes), -1)
