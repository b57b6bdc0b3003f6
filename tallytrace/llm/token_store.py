"""Store a tokenized corpus as ORC files in ascending ``doc_id`` order.

``<path>/tokens`` has one file per ``doc_id`` range. ORC run-length encodes the integers and splits each
file into stripes that tasks read independently. Row indexes and Bloom filters on ``doc_id`` let
lookups skip files, stripes and row groups. Each row stores its token offset within its file, and
``<path>/shards`` stores each file's starting offset, so global offsets are never computed in a single task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, spark_partition_id

from tallytrace.llm.arrays import to_list_array, flatten_lists, slice_text_batches
from tallytrace.llm.sizing import broadcast_if_small, num_tasks
from tallytrace.llm.tokenizing import BroadcastEncoder
from tallytrace.storage import publishing

_TOKEN_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARD_SCHEMA = "shard int, shard_start long"


@dataclass(frozen=True)
class OrcLayout:
    """File, stripe and indexed row group sizes for a token store. ORC requires at least 1,000 rows per group."""

    docs_per_file: int = 8192
    stripe_bytes: int = 8 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each document ``(doc_id, text)``, append ``eos_id``, and publish the store to a new ``path``.

    Null or empty text is encoded as ``eos_id`` alone, and long texts are never split across rows. Null ids
    sort first. Rows with duplicate ids are all stored, ordered by text. Other columns are ignored, and
    empty input produces an empty store.
    """
    spark = docs.sparkSession
    encoder = BroadcastEncoder(spark, tokenizer_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in slice_text_batches(batches):
            token_ids, doc_offsets = encoder.encode(batch["text"], eos_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "offset": tokens_written + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": to_list_array(token_ids, doc_offsets),
                }
            )
            tokens_written += len(token_ids)

    tokenized_docs = (
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        .repartitionByRange(num_tasks(docs.count(), layout.docs_per_file), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", spark_partition_id())
        .mapInArrow(encode_partition, _TOKEN_SCHEMA)
    )
    with publishing(spark, path) as staging_path:
        tokenized_docs.write.options(**layout.writer_options()).orc(
            f"{staging_path}/tokens"
        )
        shard_sizes = (
            _read_token_rows(spark, staging_path)
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("size"))
        )
        shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
        shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
            f"{staging_path}/shards"
        )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    shards = broadcast_if_small(spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards"))
    start = col("shard_start") + col("offset")
    return (
        _read_token_rows(spark, path)
        .join(shards, "shard")
        .select("doc_id", start.alias("start"), "n_tokens", "ids")
    )


def ids_crc32(token_ids: Column | str) -> Column:
    """Return the unsigned CRC-32 of an array of token ids, each encoded as four little-endian bytes."""

    @arrow_udf("long")
    def crc32(id_lists: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(id_lists)
        values = values.astype("<u4")
        return pa.array(
            [
                zlib.crc32(values[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            pa.int64(),
        )

    return crc32(token_ids)


def _read_token_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens")
