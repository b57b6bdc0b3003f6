"""Tests for approximate aggregates and models, using exact values, held-out votes and injected anomalies."""

from bisect import bisect_left, bisect_right
from random import Random

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, lit

from tallytrace.plans import catalog as reports
from tallytrace.plans.inspection import (
    SIGNAL_DENOMINATORS,
    rank_machine_anomalies,
    rank_by_anomaly_score,
)
from tallytrace.plans.machines_sql import EXACT_DISTINCT_MACHINES
from tallytrace.plans.models import predict_durations
from tallytrace.plans.models_sql import TIMING_PROFILES
from tallytrace.plans.votes_sql import VOTE_DURATIONS
from tallytrace.vocabulary import COUNTED_MESSAGE
from tests import by_hand
from tests.comparing import assert_matches_sql, connect_duckdb
from tests.made_up import (
    timestamp_at,
    create_dataframe,
    make_log_rows,
    make_voter_entries,
)

TIMED_VOTES_FROM_CLAUSE = f"FROM ({VOTE_DURATIONS}) WHERE total_sec >= 0"


def run_query(query: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def test_approx_percentile_rank_error_is_within_half_a_percentage_point(
    spark, data_dir
):
    durations = dict(
        run_query(
            f"SELECT municipio, list_sort(list(total_sec)) {TIMED_VOTES_FROM_CLAUSE} GROUP BY ALL",
            data_dir,
        )
    )
    estimates = reports.approx_duration_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in estimates}) == len(estimates) == 3 * len(durations)
    for municipio, percentile, vote_count, estimate in estimates:
        lower_rank = bisect_left(durations[municipio], estimate)
        upper_rank = bisect_right(durations[municipio], estimate)
        assert vote_count == len(durations[municipio]) and lower_rank < upper_rank
        assert (
            100 * lower_rank / vote_count - 0.5
            <= percentile
            <= 100 * upper_rank / vote_count + 0.5
        )


def test_approx_distinct_machine_counts_are_within_five_percent(spark, data_dir):
    exact_counts = {
        (day, hour): (line_count, machine_count)
        for day, hour, line_count, machine_count in run_query(
            EXACT_DISTINCT_MACHINES, data_dir
        )
    }
    estimates = reports.approx_distinct_machines(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for day, hour, line_count, machine_count in estimates:
        assert (line_count, machine_count) == (
            exact_counts[day, hour][0],
            pytest.approx(exact_counts[day, hour][1], rel=0.05, abs=2),
        )


def test_timing_profiles(spark, data_dir):
    assert_matches_sql(
        reports.log_timing_clusters(spark, data_dir).drop("cluster"),
        TIMING_PROFILES,
        data_dir,
    )


def test_timing_clusters_converge_with_cost_comparable_to_spark_ml(spark, sample_dir):
    clustered = reports.log_timing_clusters(spark, sample_dir).drop("file_id")
    matrix = np.array(clustered.collect())
    points = matrix[:, :-1]
    labels = matrix[:, -1].astype(int)
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert centroids[:, 0].argmax() == 0

    vectors = VectorAssembler(
        inputCols=clustered.columns[:-1], outputCol="features"
    ).transform(clustered)
    baseline_cost = min(
        KMeans(k=4, seed=seed).fit(vectors).summary.trainingCost for seed in range(3)
    )
    assert squared_distances.min(axis=1).sum() <= baseline_cost * 1.01


def test_every_timed_vote_gets_a_prediction(spark, data_dir):
    predictions = reports.vote_duration_prediction(spark, data_dir)
    query = f"SELECT file_id, line_no, total_sec AS duration_sec, file_id % 5 = 0 AS held_out {TIMED_VOTES_FROM_CLAUSE}"
    assert_matches_sql(
        predictions.where("predicted_sec BETWEEN 0 AND 1e6").drop("predicted_sec"),
        query,
        data_dir,
    )


def test_predictions_outperform_median_baseline_on_held_out_votes(spark, sample_dir):
    votes = reports.vote_duration_prediction(spark, sample_dir).toPandas()
    held_out = votes[votes.held_out]
    train_median = votes[~votes.held_out].duration_sec.median()

    def mean_absolute_log_error(predicted) -> float:
        return np.abs(np.log1p(predicted) - np.log1p(held_out.duration_sec)).mean()

    assert len(held_out) >= 1000
    assert mean_absolute_log_error(
        held_out.predicted_sec
    ) <= 0.9 * mean_absolute_log_error(train_median)


def test_held_out_votes_are_excluded_from_training(spark):
    lines = make_log_rows(1, *make_voter_entries(30, gap=11)) + make_log_rows(
        5, *make_voter_entries(90, gap=150)
    )
    predictions = (
        predict_durations(create_dataframe(spark, "log_lines", lines))
        .select("predicted_sec")
        .distinct()
        .collect()
    )
    assert predictions == [(pytest.approx(20),)]


def test_every_machine_code_gets_one_rank(spark, data_dir):
    ranking = reports.machine_anomaly_ranking(spark, data_dir).sort("rank").collect()
    lines = by_hand.table(data_dir, "log_lines")
    assert {row.codigo_urna for row in ranking} == {
        by_hand.parse_int(line["codigo_urna"]) for line in lines
    }
    assert sum(row.lines for row in ranking) == len(lines)
    assert sum(row.votes for row in ranking) == sum(
        line["mensagem"] == COUNTED_MESSAGE for line in lines
    )
    assert [row.rank for row in ranking] == list(range(1, len(ranking) + 1))
    assert [row.score for row in ranking] == sorted(
        (row.score for row in ranking), reverse=True
    )


def test_machines_with_injected_anomalies_rank_first(spark, tiny_blocks):
    rng, lines, registry = Random(8), [], []
    for machine in range(1, 61):
        headers = [
            (0, "Município: 1"),
            (0, "Zona Eleitoral: 1"),
            (0, f"Seção Eleitoral: {machine}"),
        ]
        entries = make_voter_entries(
            20, gap=2 if machine in (1, 5) else rng.randrange(20, 60)
        )
        entries += (
            make_voter_entries(3, gap=30)
            if machine in (2, 5)
            else make_voter_entries(1, gap=rng.choice([3, 30]), first=9000)
        )
        lines += make_log_rows(machine, *headers, *entries, machine=str(machine))
        if machine == 3:
            lines += [
                (3, 1000 + offset, None, "ERRO", "3", "VOTA", "Tecla 4 presa", "AA")
                for offset in range(9)
            ]
        location = ("CE", "1", "A", "1", str(machine), "1")
        expected_machine = "999" if machine == 4 else str(machine)
        registry.append(
            (
                "x",
                timestamp_at(-9),
                timestamp_at(-9),
                "2024",
                "732",
                *location,
                expected_machine,
                None,
                None,
            )
        )

    tables = (
        create_dataframe(spark, "log_lines", lines),
        create_dataframe(spark, "log_files", []),
        create_dataframe(spark, "registry_rows", registry),
    )
    top_row, *other_rows = rank_machine_anomalies(*tables).sort("rank").take(5)
    assert top_row.codigo_urna == 5
    assert {row.codigo_urna: row.main_sign for row in other_rows} == dict(
        enumerate(SIGNAL_DENOMINATORS, start=1)
    )


def test_very_rare_signal_ranks_above_no_signal(spark):
    counts = {name: lit(0) for name in SIGNAL_DENOMINATORS} | {
        name: lit(10**9) for name in SIGNAL_DENOMINATORS.values()
    }
    signals = (
        spark.range(5)
        .toDF("codigo_urna")
        .withColumns(counts | {"errors": (col("codigo_urna") == 3).cast("int")})
    )
    top_row = rank_by_anomaly_score(signals).where("rank = 1").first()
    assert (top_row.codigo_urna, top_row.main_sign) == (3, "errors")
