"""Exact Jaccard similarity self-join on document word shingles, using parity sketches.

1. Deduplicate identical shingle sets, using the smallest document id as the representative.
2. Bucket representatives that share a sketch segment (``jaccard_buckets``).
3. Verify each member against its bucket's leader, which clusters a group of near-duplicates in linear time.
4. In buckets that still span multiple components, compare sketches across components in bounded tiles.
5. Verify the candidate pairs that pass the Hamming distance filter against their actual shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    lit,
    min_by,
    nvl2,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallytrace.llm.arrays import slice_text_batches
from tallytrace.llm.classes import find_connected_components, with_component_label
from tallytrace.llm.jaccard_buckets import assign_buckets
from tallytrace.llm.parity_sketch import Similarity
from tallytrace.llm.shingles import shingle_hashes, shingle_set
from tallytrace.llm.sizing import (
    broadcast_if_small,
    explode_range,
    join_lookup,
    salted_join,
    with_aggregates,
)
from tallytrace.storage import materialize_as_parquet

TILE_ROWS = 1024


def find_jaccard_components(
    docs_df: DataFrame,
    similarity: Similarity = Similarity(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``copy_of`` for each row of ``docs_df``.

    ``component_id`` is the smallest id in the connected component of matching documents, and ``copy_of``
    is the smallest id with identical shingles. Texts without words, null texts and null ids never match.
    Rows that share an id are treated as one document, which can match on any of its texts. Texts are
    not truncated, other columns are ignored, and empty input returns an empty DataFrame.
    """
    join = _ParityJoin(docs_df, similarity, tile_rows)
    labels_df = find_connected_components(join.verified(join.leader_pairs()))
    if not (pairs_df := join.pairs_across(labels_df, without_leaders=True)).isEmpty():
        labels_df = find_connected_components(
            labels_df.toDF("left", "right").union(
                join.verified(pairs_df).drop("jaccard")
            )
        )
    components_df = with_component_label(
        join.members, "component_id", "node", labels_df
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "copy_of")


def find_jaccard_pairs(
    docs_df: DataFrame,
    similarity: Similarity = Similarity(),
    tile_rows: int = TILE_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching representative pairs ``(left, right, jaccard)`` and a ``(doc_id, copy_of)`` mapping.

    ``copy_of`` is the document's representative. Edge cases are handled as in ``find_jaccard_components``.
    Prefer that function for deduplication, since the pair count is quadratic in the number of near-duplicates.
    """
    join = _ParityJoin(docs_df, similarity, tile_rows)
    empty_labels_df = docs_df.sparkSession.createDataFrame([], "node long, label long")
    return join.verified(join.pairs_across(empty_labels_df)), join.members.select(
        "doc_id", "copy_of"
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the rows with the smallest id in each component from ``find_jaccard_components``.

    Rows with a null id are also kept, and all columns are preserved.
    """
    components_df = find_jaccard_components(docs_df, similarity)
    duplicates_df = materialize_as_parquet(
        components_df.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    return docs_df.join(
        broadcast_if_small(duplicates_df),
        docs_df["doc_id"] == duplicates_df["doc_id"],
        "left_anti",
    )


class _ParityJoin:
    """Materialized intermediate tables for one similarity join.

    ``members`` has one row per document; its ``node`` column represents that document in all other tables.
    """

    def __init__(self, docs_df: DataFrame, similarity: Similarity, tile_rows: int):
        self._similarity = similarity
        self._tile_rows = tile_rows
        texts_df = docs_df.select(
            col("doc_id").cast("long"), col("text").cast("string")
        )
        self.members = materialize_as_parquet(
            _with_representatives(
                materialize_as_parquet(
                    _compute_fingerprints(texts_df, similarity.width)
                )
            )
        )

        duplicates_df = self.members.filter(col("node") != col("doc_id")).select(
            "doc_id"
        )
        deduped_df = texts_df.filter(col("doc_id").isNotNull()).join(
            broadcast_if_small(duplicates_df), "doc_id", "left_anti"
        )
        buckets_df = assign_buckets(
            deduped_df,
            similarity,
            self.members.agg(F.sum("n_shingles")).first()[0] or 0,
        )
        with_leaders_df = with_aggregates(
            buckets_df, "key", F.min("doc_id").alias("leader")
        )
        self._buckets = materialize_as_parquet(
            with_leaders_df.filter(col("count") > 1).drop("count")
        )
        self._followers = self._buckets.filter(col("doc_id") != col("leader"))

        candidate_ids_df = materialize_as_parquet(
            self._buckets.select("doc_id").distinct()
        )
        self._texts = materialize_as_parquet(
            texts_df.join(broadcast_if_small(candidate_ids_df), "doc_id", "left_semi")
        )

    def leader_pairs(self) -> DataFrame:
        """Pair each bucket's leader (its smallest id) with every other member."""
        return materialize_as_parquet(
            self._followers.select("leader", "doc_id").toDF("left", "right").distinct()
        )

    def pairs_across(
        self, labels_df: DataFrame, without_leaders: bool = False
    ) -> DataFrame:
        """Return candidate pairs that share a bucket, have different labels and pass the sketch distance filter.

        No single component contains both sides of such a pair, so only members outside one component need
        to probe the bucket. A random member's component is used, as it is likely to be the largest.
        Buckets with identical members are deduplicated.
        """
        members_df = (self._followers if without_leaders else self._buckets).drop(
            "leader"
        )
        members_df = with_component_label(members_df, "label", "doc_id", labels_df)
        members_df = join_lookup(
            members_df,
            materialize_as_parquet(_find_multi_label_buckets(members_df)),
            ["key"],
        )
        members_df = materialize_as_parquet(
            members_df.withColumn("probes", col("label") != col("main_label")).drop(
                "main_label"
            )
        )

        member_ids_df = broadcast_if_small(members_df.select("doc_id"))
        sketches_df = _compute_sketches(
            self._texts.join(member_ids_df, "doc_id", "left_semi"), self._similarity
        )
        similarity = self._similarity
        return materialize_as_parquet(
            _build_tiles(members_df, self._tile_rows)
            .join(sketches_df, ["doc_id", "band"])
            .groupBy("key", "probe_block", "target_block")
            .applyInArrow(
                lambda tile: _find_candidate_pairs(tile, similarity),
                "left long, right long",
            )
            .distinct()
        )

    def verified(self, pairs_df: DataFrame) -> DataFrame:
        """Return the ``(left, right)`` pairs that meet the similarity threshold, with their ``jaccard`` score."""
        similarity = self._similarity

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            get_shingles = lru_cache(maxsize=2)(
                lambda text: shingle_set(text, similarity.width)
            )
            for batch in batches:
                shingle_pairs = (
                    tuple(get_shingles(text.as_py()) for text in pair)
                    for pair in zip(*batch.columns[2:])
                )
                scores = pa.array(
                    [similarity.of_link(*pair) for pair in shingle_pairs], pa.float64()
                )
                yield batch.select(["left", "right"]).append_column(
                    "jaccard", scores
                ).filter(scores.is_valid())

        with_texts_df = pairs_df
        for side in ("right", "left"):
            texts_df = self._texts.toDF(side, f"{side}_text")
            with_texts_df = salted_join(
                with_texts_df, texts_df, [side], sizes=pairs_df.groupBy(side).count()
            )
        with_texts_df = with_texts_df.select("left", "right", "left_text", "right_text")
        return with_texts_df.mapInArrow(
            verify_pairs, "left long, right long, jaccard double"
        )


def _compute_fingerprints(texts_df: DataFrame, shingle_width: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = list(shingle_hashes(batch["text"], shingle_width))
            columns = (
                batch["doc_id"],
                list(map(len, shingle_sets)),
                list(map(xxhash.xxh3_128_digest, shingle_sets)),
            )
            yield pa.record_batch(
                list(columns), ["doc_id", "n_shingles", "fingerprint"]
            )

    return texts_df.mapInArrow(
        fingerprint_batches, "doc_id long, n_shingles long, fingerprint binary"
    )


def _with_representatives(fingerprints_df: DataFrame) -> DataFrame:
    """Assign each row its representative id (``copy_of``) and graph ``node``.

    An id with multiple rows is its own ``node``, since its texts may duplicate different documents.
    """
    min_doc_id = F.min(when(col("n_shingles") > 0, col("doc_id"))).alias("first")
    duplicate_ids_df = (
        fingerprints_df.groupBy("doc_id").count().filter(col("count") > 1)
    )
    return (
        join_lookup(
            with_aggregates(fingerprints_df, "fingerprint", min_doc_id).drop("count"),
            materialize_as_parquet(duplicate_ids_df),
            ["doc_id"],
            "left",
        )
        .withColumn(
            "copy_of",
            when(col("first") < col("doc_id"), col("first")).otherwise(col("doc_id")),
        )
        .withColumn("node", nvl2("count", "doc_id", "copy_of"))
        .select("doc_id", "n_shingles", "copy_of", "node")
    )


def _find_multi_label_buckets(members_df: DataFrame) -> DataFrame:
    """Return one ``key`` per distinct multi-label member set, with a random member's label as ``main_label``."""
    member_checksums = [
        F.sum(xxhash64(lit(seed), "doc_id").cast("decimal(20)")) for seed in (1, 2)
    ]
    buckets_df = members_df.groupBy("key").agg(
        (F.min("label") < F.max("label")).alias("is_mixed"),
        min_by("label", xxhash64("doc_id")).alias("main_label"),
        struct(*member_checksums).alias("identity"),
    )
    return (
        buckets_df.filter("is_mixed")
        .groupBy("identity", "main_label")
        .agg(F.min("key").alias("key"))
        .drop("identity")
    )


def _compute_sketches(texts_df: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "doc_id": doc_id,
                        "band": band,
                        "size": len(hashes),
                        "sketch": similarity.sketch(hashes, band),
                    }
                    for doc_id, hashes in zip(
                        batch["doc_id"], shingle_hashes(batch["text"], similarity.width)
                    )
                    for band in similarity.bands(len(hashes))
                ],
                pa.schema(
                    {
                        "doc_id": pa.int64(),
                        "band": pa.int64(),
                        "size": pa.int64(),
                        "sketch": pa.binary(),
                    }
                ),
            )

    return texts_df.mapInArrow(
        sketch_batches, "doc_id long, band long, size long, sketch binary"
    )


def _build_tiles(members_df: DataFrame, tile_rows: int) -> DataFrame:
    """Split each bucket's probes and targets (all members) into blocks, and form a tile per block pair."""

    def assign_block(num_blocks_col: str) -> Column:
        return pmod(xxhash64("doc_id"), num_blocks_col)

    block_counts_df = members_df.groupBy("key").agg(
        ceil(count_if("probes") / tile_rows).alias("probe_blocks"),
        ceil(count("*") / tile_rows).alias("target_blocks"),
    )
    members_df = join_lookup(
        members_df, materialize_as_parquet(block_counts_df), ["key"]
    )
    probes_df = members_df.filter("probes").withColumns(
        {
            "probe_block": assign_block("probe_blocks"),
            "target_block": explode_range(col("target_blocks")),
        }
    )
    targets_df = members_df.withColumns(
        {
            "probe_block": explode_range(col("probe_blocks")),
            "target_block": assign_block("target_blocks"),
        }
    )
    return probes_df.unionByName(targets_df.withColumn("probes", lit(False))).drop(
        "probe_blocks", "target_blocks"
    )


def _find_candidate_pairs(tile: pa.Table, similarity: Similarity) -> pa.Table:
    ids, labels, sizes, is_probe = (
        np.asarray(tile[name]) for name in ("doc_id", "label", "size", "probes")
    )
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint64).reshape(
        len(tile), -1
    )
    pairs = [np.empty((2, 0), np.int64)]
    for probe in np.flatnonzero(is_probe):
        targets = np.flatnonzero(~is_probe & (labels != labels[probe]))
        distances = np.bitwise_count(sketches[targets] ^ sketches[probe]).sum(
            axis=1, dtype=np.int64
        )
        candidate_ids = ids[
            targets[similarity.may_link(sizes[probe], sizes[targets], distances)]
        ]
        pairs.append(
            [
                np.minimum(candidate_ids, ids[probe]),
                np.maximum(candidate_ids, ids[probe]),
            ]
        )
    return pa.table(list(np.concatenate(pairs, axis=1)), ["left", "right"])
