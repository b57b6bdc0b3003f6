"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from dataclasses import replace
from math import inf, nan, sqrt

import numpy as np
import pytest

from tallytrace.llm import catalog
from tallytrace.llm.embedding_dedup import (
    GraphSearchConfig,
    find_near_duplicate_vectors,
)
from tallytrace.llm.proximity_graph import NO_NODE, ProximityGraph
from tests import by_hand
from tests.comparing import assert_rows_equal
from tests.llm.made_up import create_dataframe, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + sqrt(1 - cosine**2) * orthogonal


def generate_near_duplicate_embeddings(
    seed: int, singles: int, crowd: int
) -> np.ndarray:
    """Generate pairs just above and below the threshold, transitive chains, exact duplicates and a dense cluster."""
    rng = np.random.default_rng(seed)
    base = normalize_vectors(rng.normal(size=(singles, 64)))
    near_duplicates = rotate_vectors(rng, base[:150], 0.951)
    extras = [
        rotate_vectors(rng, near_duplicates[:50], 0.96),
        rotate_vectors(rng, base[150:250], 0.949),
        base[:20],
        base[:5],
    ]
    return rng.permutation(
        np.vstack(
            [
                base,
                near_duplicates,
                *extras,
                rotate_vectors(rng, base[[-1] * crowd], 0.985),
            ]
        )
    )


def assert_approximates_brute_force(
    actual: list, vectors: np.ndarray, min_recall: float
) -> None:
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    true_components = np.arange(len(vectors))
    while not np.array_equal(
        true_components,
        min_labels := np.where(adjacency, true_components, len(vectors)).min(axis=1),
    ):
        true_components = min_labels
    ids, degrees, components, is_kept = (
        np.array(column) for column in list(zip(*sorted(actual)))[:4]
    )
    true_degrees = adjacency.sum(axis=1) - 1

    assert (
        ids.tolist() == list(range(len(vectors)))
        and (is_kept == (ids == components)).all()
    )
    assert (
        (degrees <= true_degrees).all()
        and degrees.sum() % 2 == 0
        and (true_components[components] == true_components).all()
    )
    assert (components <= ids).all() and (
        np.bincount(components)[components] > 1
    ).tolist() == (degrees > 0).tolist()
    assert degrees.sum() >= min_recall * true_degrees.sum()
    assert (~is_kept).sum() >= min_recall * (true_components != ids).sum()


def test_pruned_graph_is_sparse_and_greedy_search_finds_near_duplicates():
    rng = np.random.default_rng(1)
    vectors = normalize_vectors(rng.normal(size=(2000, 32)))
    graph = ProximityGraph.built(
        vectors.astype(np.float32), degree=12, beam=16, alpha=1.2
    )
    nearest, expanded = graph.greedy_search(
        rotate_vectors(rng, vectors[:200], 0.95).astype(np.float32), beam=32
    )
    assert (nearest == np.arange(200)[:, None]).any(axis=1).mean() >= 0.97
    assert (expanded != NO_NODE).sum(axis=1).mean() < 60

    angles = rng.uniform(0, 3, 500)
    arc_graph = ProximityGraph.built(
        np.column_stack([np.cos(angles), np.sin(angles)]), degree=12, beam=16, alpha=1.0
    )
    assert (arc_graph.neighbours != NO_NODE).sum(axis=1).mean() < 6


def test_recall_near_similarity_threshold(spark):
    vectors = generate_near_duplicate_embeddings(2, singles=5000, crowd=200)
    df = with_conflicting_columns(
        create_dataframe(spark, enumerate((vectors * 3).tolist()), EMBEDDING_SCHEMA)
    )
    assert_approximates_brute_force(
        find_near_duplicate_vectors(df).collect(), vectors, 0.97
    )


def test_finds_large_cluster_split_across_shards(spark):
    vectors = generate_near_duplicate_embeddings(3, singles=700, crowd=500)
    df = create_dataframe(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    result_df = find_near_duplicate_vectors(
        df, search=GraphSearchConfig(shard_rows=128)
    )
    assert_approximates_brute_force(result_df.collect(), vectors, 0.95)


def test_low_audited_recall_widens_search_or_raises(spark):
    vectors = generate_near_duplicate_embeddings(4, singles=600, crowd=1)
    narrow_config = GraphSearchConfig(shard_rows=64, overlap=1)
    df = create_dataframe(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    with pytest.raises(RuntimeError, match="recall"):
        find_near_duplicate_vectors(df, search=replace(narrow_config, attempts=1))
    assert_approximates_brute_force(
        find_near_duplicate_vectors(df, search=narrow_config).collect(), vectors, 0.95
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [1.0, -inf],
    ]
    rows = [*enumerate(invalid_vectors * 2, start=100), (None, [1.0, 0.0])]
    rows += [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e299]),
        (3, [1e-300, -0.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [(5, [1.0, 0.0, 0.0]), (6, [2.0, 0.0, 0.1]), (7, [0.5] * 5000)]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(100, 114), None, 4, 7)]
    expected += [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False)]
    expected += [(5, 1, 5, True), (6, 1, 5, False)]
    assert_rows_equal(
        find_near_duplicate_vectors(
            create_dataframe(spark, rows, EMBEDDING_SCHEMA)
        ).drop("audited_recall"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(
        create_dataframe(spark, [], EMBEDDING_SCHEMA)
    ).isEmpty()


def test_sample_embeddings_approximate_brute_force(spark, sample_dir):
    rows = sorted(
        by_hand.table(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    actual = catalog.near_duplicate_embeddings(spark, sample_dir).collect()
    assert_approximates_brute_force(
        actual, np.array([row["embedding"] for row in rows]), 0.95
    )
