"""Tests for source mixing: targets against an iterative redistribution reference, and the schedule against fair queueing invariants."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from tallytrace.llm import catalog
from tallytrace.llm.mixing import MixConfig, SourceMix, cyclic_weights
from tallytrace.llm.sizing import BROADCAST_ROWS_SETTING
from tests import by_hand
from tests.comparing import assert_rows_equal
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    prose,
    plan_uses_python,
    with_conflicting_columns,
)

DOCS = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def size(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_expected_targets(rows: list[tuple]) -> tuple[Counter, dict]:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += size(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        budget_per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in sizes.keys() - capped
        )
        targets = {
            source: budget_per_weight * weight for source, weight in weights.items()
        } | capped
        if not (
            over_cap := {
                source: 2.0 * sizes[source]
                for source in sizes
                if targets[source] > 2 * sizes[source]
            }
        ):
            return sizes, targets
        capped |= over_cap


def assert_near_targets(allotment: list, rows: list[tuple]) -> None:
    sizes, targets = compute_expected_targets(rows)
    rows_by_id = {row.doc_id: row for row in allotment}
    sampled_sizes = Counter()
    assert len(allotment) == len(rows)
    for doc_id, text, source in rows:
        row = rows_by_id[doc_id]
        assert (row.size, row.source_size, row.target) == (
            size(text),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[source] += row.taken
    max_doc_size = max(size(text) for _, text, _ in rows)
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_size
        for source, target in targets.items()
    )
    assert -1 <= 1.5 * sizes.total() - sampled_sizes.total() <= max_doc_size


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    sources = ["hot"] * 12 + [
        "Zulu",
        "alpha",
        "alpha",
        "Émile",
        "Émile",
        "",
        None,
        None,
        "～",
        "🙂",
    ]
    texts = [*EDGE_CASE_TEXTS, *(prose(rng, rng.randint(1, 40)) for _ in range(1500))]
    return [
        (doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)
    ] + [(-1, " ", "wordless")]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return catalog.build_source_mix(
        with_conflicting_columns(create_dataframe(spark, rows, DOCS))
    )


def test_each_source_is_within_tolerance_of_its_target(mix, rows):
    assert_near_targets(mix.allotment().collect(), rows)
    assert not plan_uses_python(mix.allotment()) and not plan_uses_python(
        mix.schedule()
    )


def test_schedule_follows_fair_queueing_and_matches_documents(mix, rows):
    _, targets = compute_expected_targets(rows)
    schedule = sorted(
        mix.schedule().collect(), key=lambda entry: (entry.position, -entry.size)
    )
    cumulative_sizes = Counter()
    epochs = defaultdict(list)
    for entry in (entry for entry in schedule if entry.size):
        cumulative_sizes[entry.source] += entry.size
        epochs[entry.source].append(entry.epoch)
        assert entry.position == cumulative_sizes.total()
        assert entry.finish == pytest.approx(
            cumulative_sizes[entry.source] / targets[entry.source]
        )
        assert all(
            -1e-6 <= min(entry.finish, 1) * target - cumulative_sizes[source] + 40 <= 80
            for source, target in targets.items()
        )
    assert all(
        source_epochs == sorted(source_epochs) for source_epochs in epochs.values()
    )
    assert [entry.doc_id for entry in schedule[:50]] != sorted(
        entry.doc_id for entry in schedule[:50]
    )

    rows_by_id = {row[0]: row for row in rows}
    expected = [(*rows_by_id[entry.doc_id], "extra", "extra") for entry in schedule]
    assert_rows_equal(
        mix.documents().select("doc_id", "text", "source", "uses", "row"), expected
    )


def test_allotment_is_independent_of_partitioning_and_join_strategy(
    spark, mix, rows, configure
):
    expected = mix.allotment().collect()
    configure(BROADCAST_ROWS_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_rows_equal(
        catalog.build_source_mix(
            create_dataframe(spark, rows[::-1], DOCS).repartition(3)
        ).allotment(),
        expected,
    )


def test_handles_duplicate_rows_null_ids_long_texts_and_unweighted_sources(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (1, "c", "x"),
        (None, "w " * 10**5, None),
        (2, "d", "y"),
        (3, "e", "z"),
    ]
    weights_df = create_dataframe(
        spark, [("x", 1.0), (None, 5.0), ("y", 0.0), ("absent", 9.0)], WEIGHTS
    )
    mix = SourceMix(
        create_dataframe(spark, rows, DOCS),
        weights_df,
        MixConfig(budget=9, max_epochs=3),
    )
    assert_rows_equal(mix.documents(), rows[:4] * 3)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = create_dataframe(
        spark, [(0, "", source) for source in (None, "🙂", "～", "a", "Z", "a")], DOCS
    )
    assert_rows_equal(
        cyclic_weights(docs_df, (3, 1, 2)),
        [("Z", 3.0), ("a", 1.0), ("～", 2.0), ("🙂", 3.0), (None, 1.0)],
    )


def test_empty_input_produces_empty_allotment(spark):
    assert (
        catalog.build_source_mix(create_dataframe(spark, [], DOCS))
        .allotment()
        .isEmpty()
    )


def test_sample_data_mix_is_within_tolerance_of_targets(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in by_hand.table(sample_dir, "documents")
    ]
    assert_near_targets(catalog.source_mix(spark, sample_dir).collect(), rows)
