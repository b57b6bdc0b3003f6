"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallytrace.llm import arrays, catalog
from tallytrace.llm.jaccard_buckets import assign_buckets
from tallytrace.llm.jaccard_join import (
    drop_near_duplicates,
    find_jaccard_components,
    find_jaccard_pairs,
)
from tallytrace.llm.parity_sketch import Similarity
from tallytrace.llm.shingles import shingle_hashes, shingle_set
from tallytrace.llm.sizing import BROADCAST_ROWS_SETTING, ROWS_PER_SALT_SETTING
from tests import by_hand
from tests.comparing import assert_rows_equal
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    prose,
    with_conflicting_columns,
    generate_words,
)


def build_shingles(text: str | None, width: int) -> frozenset:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(" ".join(tokens[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    sets: dict[int, frozenset], threshold_percent: int
) -> list[tuple[int, int, float]]:
    overlaps = (
        (left, right, len(sets[left] & sets[right]))
        for left, right in combinations(sorted(sets), 2)
    )
    pair_sizes = (
        (left, right, overlap, len(sets[left]) + len(sets[right]) - overlap)
        for left, right, overlap in overlaps
    )
    return [
        (*pair, overlap / union)
        for *pair, overlap, union in pair_sizes
        if 0 < threshold_percent * union <= 100 * overlap
    ]


def compute_expected_clusters(
    rows: list[tuple], similarity: Similarity = Similarity()
) -> list[tuple]:
    sets = {doc_id: build_shingles(text, similarity.width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in sets}
    for left, right, _ in brute_force_similar_pairs(sets, similarity.percent):
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return [(doc_id, len(sets[doc_id]), min(components[doc_id])) for doc_id in sets]


def generate_corpus(seed: int) -> list[tuple]:
    """Generate near-duplicate chains at various text lengths, a dense cluster and boilerplate-heavy documents."""
    rng, texts = Random(seed), list(EDGE_CASE_TEXTS)
    for size in (4, 5, 8, 9, 12, 20, 36, 66, 70, 130, 260, 3000):
        words = generate_words(rng, size)
        for _ in range(7):
            texts.append(rng.choice([" ", "\n\t"]).join(words))
            words = words[rng.randint(0, size // 12) :] + generate_words(
                rng, rng.randint(0, size // 7 + 1)
            )
    base_words = generate_words(rng, 100)
    boilerplate = prose(rng, 60)
    for _ in range(60):
        edited_words = base_words.copy()
        for position in rng.sample(range(100), rng.randint(0, 3)):
            edited_words[position] = "edit"
        texts.append(" ".join(edited_words))
    texts += [f"{boilerplate} {prose(rng, rng.randint(5, 25))}" for _ in range(40)]
    return list(zip(rng.sample(range(-50, 10**4), len(texts)), texts))


@given(
    st.lists(
        st.none() | st.text("aAbÉé \t\n\x0b\x0c\r\x1c\xa0\0", max_size=30), max_size=5
    ),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_hashed_and_plain_shingle_counts_match_reference(texts, width):
    expected = [len(build_shingles(text, width)) for text in texts]
    assert [
        len(hashes) for hashes in shingle_hashes(pa.array(texts, pa.string()), width)
    ] == expected
    assert [len(shingle_set(text, width)) for text in texts] == expected


@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([30, 50, 80, 95, 100]),
    st.integers(0, 10**6),
)
@settings(max_examples=1500, deadline=None)
def test_sets_at_threshold_pass_segment_and_sketch_filters(
    overlap, split_ratio, threshold_percent, seed
):
    similarity = Similarity(percent=threshold_percent)
    union = np.random.default_rng(seed).integers(
        2**64, size=overlap * 100 // threshold_percent, dtype=np.uint64
    )
    left_only_count = int(split_ratio * (len(union) - overlap))
    sets = np.sort(union[: left_only_count + overlap]), np.sort(union[left_only_count:])
    band = similarity.bands(min(map(len, sets)))[-1]
    assert all(band in similarity.bands(len(hashes)) for hashes in sets)

    (left_keys, left_slack), (right_keys, right_slack) = (
        similarity.segment_keys(hashes, band) for hashes in sets
    )
    assert len(np.intersect1d(left_keys, right_keys)) > max(left_slack, right_slack)
    left_sketch, right_sketch = (
        int.from_bytes(similarity.sketch(hashes, band)) for hashes in sets
    )
    assert similarity.may_link(
        *map(len, sets), (left_sketch ^ right_sketch).bit_count()
    )


def test_components_match_brute_force(spark):
    rows = generate_corpus(1)
    assert_rows_equal(
        find_jaccard_components(
            with_conflicting_columns(create_dataframe(spark, rows))
        ).drop("copy_of"),
        compute_expected_clusters(rows),
    )


def test_results_are_independent_of_tiling_slicing_salting_and_broadcast(
    spark, configure, monkeypatch
):
    configure(BROADCAST_ROWS_SETTING, 0)
    configure(ROWS_PER_SALT_SETTING, 2)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(arrays, "SLICE_BYTES", 2000)
    rows = generate_corpus(2)
    similarity = Similarity(width=3, percent=85)
    components = find_jaccard_components(
        create_dataframe(spark, rows), similarity, tile_rows=8
    )
    assert_rows_equal(
        components.drop("copy_of"), compute_expected_clusters(rows, similarity)
    )


def test_returns_all_similar_pairs_of_distinct_texts(spark):
    rows = generate_corpus(3)
    sets = {doc_id: build_shingles(text, 5) for doc_id, text in rows}
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(sets.items(), reverse=True)
        if shingles
    }
    pairs, members = find_jaccard_pairs(create_dataframe(spark, rows), tile_rows=16)
    assert_rows_equal(
        pairs,
        brute_force_similar_pairs(
            {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, 80
        ),
    )
    assert_rows_equal(
        members,
        [
            (doc_id, canonical_ids.get(shingles, doc_id))
            for doc_id, shingles in sets.items()
        ],
    )


def test_shared_boilerplate_produces_no_candidate_buckets(spark):
    rng = Random(4)
    boilerplate = prose(rng, 60)
    docs = create_dataframe(
        spark, [(doc_id, f"{boilerplate} {prose(rng, 120)}") for doc_id in range(300)]
    )
    assert assign_buckets(docs, Similarity(), total_shingles=0).isEmpty()


def test_handles_null_and_duplicate_ids(spark):
    first, second, third = (prose(Random(seed), 50) for seed in range(3))
    rows = [
        (1, first),
        (2, second),
        (9, first),
        (9, second),
        (5, third),
        (5, third),
        (None, first),
        (6, ""),
        (7, ""),
    ]
    expected = [
        (1, 46, 1, 1),
        (2, 46, 1, 2),
        (9, 46, 1, 1),
        (9, 46, 1, 2),
        (5, 46, 5, 5),
        (5, 46, 5, 5),
    ]
    expected += [(None, 46, None, None), (6, 0, 6, 6), (7, 0, 7, 7)]
    assert_rows_equal(find_jaccard_components(create_dataframe(spark, rows)), expected)


def test_deduplication_compares_long_texts_in_full_and_preserves_columns(spark):
    head, tail, other_tail = (prose(Random(seed), 60_000) for seed in range(3))
    rows = [
        (1, f"{head} {tail}"),
        (2, f"{head} {other_tail}"),
        (None, None),
        (3, f"Changed. {head} {tail}"),
    ]
    docs = with_conflicting_columns(create_dataframe(spark, rows))
    assert_rows_equal(drop_near_duplicates(docs), docs.collect()[:3])


def test_empty_input_returns_no_rows(spark):
    assert find_jaccard_components(create_dataframe(spark, [])).isEmpty()


@pytest.mark.parametrize("width, percent", [(0, 80), (5, 0), (5, 101)])
def test_rejects_invalid_similarity_parameters(width, percent):
    with pytest.raises(ValueError):
        Similarity(width, percent)


def test_sample_documents_match_brute_force(spark, sample_dir):
    expected = compute_expected_clusters(
        [(row["doc_id"], row["text"]) for row in by_hand.table(sample_dir, "documents")]
    )
    assert_rows_equal(
        catalog.near_duplicate_documents(spark, sample_dir).drop("copy_of"), expected
    )
