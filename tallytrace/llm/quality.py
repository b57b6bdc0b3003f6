"""A quality classifier: a byte-level network trained on a bounded sample and applied to each document's full text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from tallytrace.functions.parsing import as_column
from tallytrace.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    slice_text_batches,
    iter_text_spans,
)
from tallytrace.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    chunk_texts,
    train_with_adam,
)
from tallytrace.llm.sizing import sample_by_lowest_hash
from tallytrace.storage import materialize_as_parquet

MIN_SCORE = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    The sample is limited to ``sample_docs`` labelled documents, selected by a hash of their ids, and to
    ``sample_chunks`` chunks evenly spaced across each document's full text: at most 13 MB by default.
    Each of the ``steps`` trains on ``batch_chunks`` random chunks from each of ``batch_docs`` random documents.
    """

    sample_docs: int = 4096
    sample_chunks: int = 32
    filters: int = 32
    hidden: int = 16
    steps: int = 400
    batch_docs: int = 48
    batch_chunks: int = 4
    learning_rate: float = 0.02
    seed: int = 0


def fit_quality(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ByteNetwork:
    """Train a network to predict ``labels`` ``(doc_id, quality)`` from only the text of ``docs`` ``(doc_id, text)``.

    Labels other than 0 or 1 and labels with no matching document are ignored. Multiple labels for a document
    are averaged, and only one text is used per ``doc_id``. With no labels, every text scores 0.5.
    The result is deterministic regardless of how the input is partitioned.
    """
    rng = np.random.default_rng(config.seed)
    network = ByteNetwork.untrained(config.filters, config.hidden, rng)
    sample = sorted(_sample_training_data(docs, labels, config).collect())
    if not sample:
        return network

    chunks = np.frombuffer(b"".join(row.chunks for row in sample), np.uint8).reshape(
        -1, CHUNK_BYTES
    )
    doc_offsets = sizes_to_offsets(
        np.array([len(row.chunks) // CHUNK_BYTES for row in sample])
    )
    quality = np.array([row.quality for row in sample])

    def generate_batches() -> Iterator[tuple[np.ndarray, ...]]:
        shape = config.batch_docs, config.batch_chunks
        while True:
            doc_indices = rng.integers(len(sample), size=config.batch_docs)
            chunk_indices = rng.integers(
                doc_offsets[doc_indices, None],
                doc_offsets[doc_indices + 1, None],
                shape,
            )
            yield chunks[chunk_indices.ravel()], np.full(*shape), quality[doc_indices]

    train_with_adam(
        network,
        generate_batches(),
        np.linspace(config.learning_rate, 0, config.steps, endpoint=False),
    )
    return network


def quality_score(network: ByteNetwork, text: Column | str = "text") -> Column:
    """Return the probability of label 1, computed over the full text without truncation. Null is scored as empty text."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            network.probabilities(*chunk_texts(texts[span]))
            for span in iter_text_spans(texts)
        ]
        return pa.array(np.concatenate([[], *scores]))

    return score(as_column(text).cast("string"))


def drop_low_quality(
    docs: DataFrame, network: ByteNetwork, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``min_score``, with all columns. Rows are scored independently."""
    return docs.filter(quality_score(network) >= min_score)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    def sample_chunks_evenly(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            chunks, counts = chunk_texts(batch["text"])
            sample_counts = np.minimum(counts, config.sample_chunks)
            doc_indices = np.repeat(np.arange(len(batch)), sample_counts)
            chunk_indices = (
                sizes_to_offsets(counts)[doc_indices]
                + concat_ranges(0, sample_counts)
                * counts[doc_indices]
                // sample_counts[doc_indices]
            )
            packed = [
                part.tobytes()
                for part in np.split(
                    chunks[chunk_indices], np.cumsum(sample_counts)[:-1]
                )
            ]
            yield batch.select(["doc_id", "quality"]).append_column(
                "chunks", pa.array(packed, pa.binary())
            )

    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    id_hash = xxhash64("doc_id", lit(config.seed))
    sampled_labels = sample_by_lowest_hash(
        materialize_as_parquet(mean_labels.join(docs, "doc_id", "left_semi")),
        id_hash,
        config.sample_docs,
    )
    return (
        docs.join(broadcast(sampled_labels), "doc_id")
        .mapInArrow(sample_chunks_evenly, "doc_id long, quality double, chunks binary")
        .groupBy("doc_id", "quality")
        .agg(F.min("chunks").alias("chunks"))
    )
