"""Tests for the corpus pipeline, validating each stage against the previous stage's output."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq

import corpus_pipeline
from tests import by_hand
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    junk,
    prose,
    tokenize_text,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import compute_expected_clusters
from tests.llm.test_mixing import size, compute_expected_targets
from tests.llm.test_packing import (
    END_ID,
    NAME,
    pack_token_ids,
    validate_and_get_sequence_lengths,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_stage_outputs(spark, data_dir: str, output_dir) -> list[list[dict]]:
    corpus_pipeline.run(spark, data_dir, str(output_dir))
    return [
        pq.read_table(output_dir / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES
    ]


def write_corpus(spark, data_dir, docs: list[tuple], labels: list[tuple]) -> str:
    with_conflicting_columns(
        create_dataframe(spark, docs, DOCUMENT_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def assert_all_packed(mixed: list[dict], pieces: list[dict]) -> None:
    tokenized = [
        (row["doc_id"], tokenize_text(NAME, row["text"], END_ID)) for row in mixed
    ]
    expected = [
        (doc_id, start, pack_token_ids(ids[start : start + 2048]))
        for doc_id, ids in tokenized
        for start in range(0, len(ids), 2048)
    ]
    assert Counter(
        (piece["doc_id"], piece["start"], piece["ids"]) for piece in pieces
    ) == Counter(expected)


def test_each_stage_produces_expected_output(spark, sample_dir, tmp_path):
    filtered, deduplicated, mixed, pieces = collect_stage_outputs(
        spark, sample_dir, tmp_path
    )
    docs_by_id = {row["doc_id"]: row for row in by_hand.table(sample_dir, "documents")}
    assert all(
        row == docs_by_id[row["doc_id"]] for row in filtered + deduplicated + mixed
    )

    retained_ids = {row["doc_id"] for row in filtered}
    labels = by_hand.table(sample_dir, "labels")
    assert sum(
        (label["doc_id"] in retained_ids) == label["quality"] for label in labels
    ) >= 0.98 * len(labels)

    clusters = compute_expected_clusters(
        [(row["doc_id"], row["text"]) for row in filtered]
    )
    assert sorted(row["doc_id"] for row in deduplicated) == sorted(
        {canonical_id for *_, canonical_id in clusters}
    )
    assert len(deduplicated) < len(filtered) < len(docs_by_id)

    _, targets = compute_expected_targets(
        [(row["doc_id"], row["text"], row["source"]) for row in deduplicated]
    )
    max_doc_size = max(size(row["text"]) for row in deduplicated)
    for source, target in targets.items():
        assert (
            abs(
                sum(size(row["text"]) for row in mixed if row["source"] == source)
                - target
            )
            <= max_doc_size
        )
    assert set(Counter(row["doc_id"] for row in mixed).values()) == {1, 2}

    assert_all_packed(mixed, pieces)
    assert len({(piece["doc_id"], piece["sequence_id"]) for piece in pieces}) == len(
        pieces
    )
    paths_before_rerun = set(tmp_path.rglob("*"))
    assert validate_and_get_sequence_lengths(
        corpus_pipeline.run(spark, sample_dir, str(tmp_path)).drop("ids").collect(),
        2048,
    )
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_edge_case_rows_and_extra_columns_pass_through_every_stage(spark, tmp_path):
    rng = Random(1)
    clean_texts = [*EDGE_CASE_TEXTS[:8], *(prose(rng, 50) for _ in range(60))]
    noisy_texts = [junk(rng, 50) for _ in range(40)]
    docs = [
        (doc_id, text, None, rng.choice(["a", None]), None)
        for doc_id, text in enumerate(clean_texts + noisy_texts)
    ]
    labels = [(doc_id, int(doc_id < len(clean_texts))) for doc_id in range(len(docs))]
    docs += [
        docs[20],
        (None, prose(rng, 50), "en", "a", 1),
        (500, clean_texts[21], "en", "b", 1),
    ]
    docs += [(501, prose(rng, 30_000), "en", "a", 1)]

    filtered, deduplicated, mixed, pieces = collect_stage_outputs(
        spark, write_corpus(spark, tmp_path, docs, labels), tmp_path / "out"
    )
    assert Counter(row["doc_id"] for row in filtered) == Counter(
        [*range(len(clean_texts)), 20, None, 500, 501]
    )
    duplicate_ids = Counter([clean_texts.index("ONE"), 500])
    assert (
        Counter(row["doc_id"] for row in deduplicated)
        == Counter(row["doc_id"] for row in filtered) - duplicate_ids
    )
    assert mixed and all(
        row in deduplicated and row["score"] == "extra" for row in mixed
    )
    assert_all_packed(mixed, pieces)


def test_empty_input_produces_empty_stage_outputs(spark, tmp_path):
    assert (
        collect_stage_outputs(
            spark, write_corpus(spark, tmp_path, [], []), tmp_path / "out"
        )
        == [[]] * 4
    )
