"""Tests for the quality classifier: gradients, full-text coverage and held-out accuracy."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tallytrace.llm import arrays, catalog
from tallytrace.llm.byte_network import FILTER_BYTES, ByteNetwork, chunk_texts
from tallytrace.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    fit_quality,
    quality_score,
)
from tests import by_hand
from tests.comparing import assert_rows_equal
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    junk,
    prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_labelled_docs(seed: int, count: int) -> list[tuple[int, str, int]]:
    rng = Random(seed)
    return [
        (doc_id, (junk, prose)[doc_id % 2](rng, rng.randint(30, 200)), doc_id % 2)
        for doc_id in range(count)
    ]


def score_texts(network: ByteNetwork, *texts: str | None) -> list[float]:
    return network.probabilities(*chunk_texts(pa.array(texts, pa.string()))).tolist()


@pytest.fixture(scope="module")
def tables(spark):
    rows = generate_labelled_docs(1, 300)
    docs = [row[:2] for row in rows] + [
        rows[0][:2],
        (None, "no id"),
        (900, None),
        (901, ""),
    ]
    labels = [row[::2] for row in rows] + [
        (1, 1),
        (None, 0),
        (2, None),
        (3, 7),
        (900, 1),
        (901, 1),
        (999, 0),
    ]
    return with_conflicting_columns(
        create_dataframe(spark, docs)
    ), with_conflicting_columns(create_dataframe(spark, labels, LABEL_SCHEMA))


@pytest.fixture(scope="module")
def network(tables):
    return fit_quality(*tables)


@pytest.mark.parametrize("size", [4, 95, 96, 97, 189, 190, 1000])
def test_chunks_cover_every_byte_ngram_of_filter_width(size):
    text = "".join(Random(size).choices([chr(code) for code in range(33, 127)], k=size))
    chunks, counts = chunk_texts(pa.array(["before", text, "after"]))
    actual_ngrams = {
        ngram.tobytes()
        for chunk in chunks[1:-1]
        for ngram in sliding_window_view(chunk, FILTER_BYTES)
    }
    expected_ngrams = {
        text[start : start + FILTER_BYTES].encode()
        for start in range(size - FILTER_BYTES + 1)
    }
    assert {
        ngram for ngram in actual_ngrams if b"\xff" not in ngram
    } == expected_ngrams and counts.sum() == len(chunks)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(0, 0.3, param.shape) for param in ByteNetwork.untrained(4, 3, rng))
    )
    batch = chunk_texts(pa.array(["short", prose(Random(1), 60), ""]))
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(model: ByteNetwork) -> float:
        return -np.log(np.abs(1 - labels - model.probabilities(*batch))).mean()

    for name, gradient in network.gradients(*batch, labels)._asdict().items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_classifies_unseen_synthetic_texts(network):
    _, texts, labels = zip(*generate_labelled_docs(2, 200))
    assert np.mean((np.array(score_texts(network, *texts)) >= 0.5) == labels) >= 0.98


def test_start_and_end_of_long_text_contribute_equally_to_score(network):
    clean_text = prose(Random(3), 20_000)
    noisy_text = "LOUD!! NOISE!! " * 60_000
    noise_first_score, noise_last_score, clean_score = score_texts(
        network, noisy_text + clean_text, clean_text + noisy_text, clean_text
    )
    assert (
        noise_first_score == pytest.approx(noise_last_score, abs=0.01)
        and noise_last_score < 0.5 < clean_score
    )


def test_training_is_independent_of_partitioning(tables):
    docs_df, labels_df = tables
    config = TrainingConfig(sample_docs=50, steps=5)
    repartitioned_network = fit_quality(
        docs_df.repartition(5), labels_df.repartition(3), config
    )
    assert all(
        map(
            np.array_equal,
            fit_quality(docs_df, labels_df, config),
            repartitioned_network,
        )
    )


def test_edge_case_texts_score_the_same_batched_and_individually(
    spark, network, monkeypatch
):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 40)
    docs_df = create_dataframe(spark, enumerate(EDGE_CASE_TEXTS * 2)).coalesce(1)
    expected = [
        (doc_id, *score_texts(network, text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    assert_rows_equal(docs_df.select("doc_id", quality_score(network)), expected)
    assert all(0 <= score <= 1 for _, score in expected)


def test_filtering_preserves_all_columns_and_duplicate_rows(spark, network):
    (_, noisy_text, _), (_, clean_text, _) = generate_labelled_docs(4, 2)
    docs_df = with_conflicting_columns(
        create_dataframe(
            spark,
            [(1, clean_text), (1, clean_text), (None, clean_text), (2, noisy_text)],
        )
    )
    assert_rows_equal(drop_low_quality(docs_df, network), docs_df.collect()[:3])
    assert drop_low_quality(create_dataframe(spark, []), network).isEmpty()


def test_scores_default_to_one_half_without_labels_or_documents(spark, tables):
    docs_df, labels_df = tables
    for network in (
        fit_quality(docs_df, create_dataframe(spark, [], LABEL_SCHEMA)),
        fit_quality(create_dataframe(spark, []), labels_df),
    ):
        assert score_texts(network, None, "text") == [0.5, 0.5]


def test_held_out_accuracy_on_sample_tables(spark, sample_dir):
    scored_by_id = {
        row.doc_id: row for row in catalog.document_quality(spark, sample_dir).collect()
    }
    assert len(scored_by_id) == len(by_hand.table(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scored_by_id.items()
    )
    held_out = [
        label
        for label in by_hand.table(sample_dir, "labels")
        if scored_by_id[label["doc_id"]].held_out
    ]
    for quality in (0, 1):
        predictions = [
            scored_by_id[label["doc_id"]].predicted
            for label in held_out
            if label["quality"] == quality
        ]
        assert predictions.count(quality) >= (0.98 if quality else 0.9) * len(
            predictions
        )
