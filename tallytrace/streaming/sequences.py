"""Streaming jobs that compute order-dependent results from out-of-order log lines.

Late data can change earlier results, so previous input must be retained. It is stored in tables
rather than Spark's per-key state, where all data for one machine code would have to fit in a single
task. Each micro-batch recomputes only the affected results and publishes them under its batch ID.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence, when

from tallytrace.functions.messages import is_vote_boundary_or_header
from tallytrace.functions.parsing import epoch_seconds
from tallytrace.jobs.fast_votes import REPORT_COLUMNS, report_table
from tallytrace.operators.intervals import merge_close_intervals
from tallytrace.operators.relational import join_null_safe
from tallytrace.plans.pairs import (
    SECOND_TURN_RULE,
    FastVoteRule,
    extract_ballot_events,
    machine_order,
    pair_events,
)
from tallytrace.plans.turnout import extract_vote_times
from tallytrace.plans.votes import build_vote_records
from tallytrace.sinks.upserts import UpsertTable
from tallytrace.sources.tables import build_string_schema
from tallytrace.storage import pin_settings
from tallytrace.streaming.arrivals import IndexedBatchStore
from tallytrace.streaming.job import StreamJob, build_foreach_batch_job
from tallytrace.vocabulary import HEADERS

_TIME_BUCKET_SEC = 900
_GAP_KEYS = ["codigo_urna", "tempo_sec"]


def stream_fast_vote_report(
    lines: DataFrame, output_dir: str, rule: FastVoteRule = SECOND_TURN_RULE
) -> StreamJob:
    """Incrementally update the fast-vote report. A late event can create a pair or invalidate a counted one."""
    spark = lines.sparkSession
    events = extract_ballot_events(lines, rule).withColumn("slot", _time_bucket(0))
    event_store = IndexedBatchStore(
        events,
        f"{output_dir}/events",
        ["codigo_urna", "slot"],
        partial(_get_affected_time_buckets, rule),
    )
    report = report_table(spark, output_dir)
    counts = UpsertTable(spark, f"{output_dir}/counts", REPORT_COLUMNS, _GAP_KEYS)
    pin_settings(spark, output_dir, rule)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not counts.store.has(batch_id):
            counts.merge(
                _sum_gap_counts(
                    _compute_fast_pair_deltas(event_store.add(batch_df, batch_id), rule)
                ),
                _sum_gap_counts,
                batch_id,
            )
        updated_counts = counts.store.rows_of(batch_id).select(*report.schema.names)
        findings = updated_counts.filter(col("ocorrencias") >= max(rule.min_count, 1))
        report.publish(
            join_null_safe(
                report.snapshot(), updated_counts, _GAP_KEYS, "left_anti"
            ).union(findings),
            batch_id,
        )

    return build_foreach_batch_job(events, process_batch, output_dir, report.snapshot)


def stream_vote_durations(lines: DataFrame, output_dir: str) -> StreamJob:
    """Upsert one row per vote. A late header or start event updates the subsequent votes in the same log."""
    spark = lines.sparkSession
    marker_lines = lines.filter(is_vote_boundary_or_header()).select(
        "file_id", "line_no", "data_hora", "mensagem"
    )
    line_store = IndexedBatchStore(
        marker_lines, f"{output_dir}/lines", ["file_id"], _get_first_new_line_numbers
    )
    votes = UpsertTable(
        spark,
        f"{output_dir}/votes",
        f"file_id bigint, line_no int, {build_string_schema(HEADERS)},"
        " inicio_voto timestamp_ntz, fim_voto timestamp_ntz, tempo_seg bigint",
        ["file_id", "line_no"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        vote_records = build_vote_records(
            line_store.add(batch_df, batch_id), keep=["first_new"]
        )
        updated_votes = vote_records.filter(col("line_no") >= col("first_new")).drop(
            "first_new", "tempo", "total_sec"
        )
        votes.merge(updated_votes, version=batch_id)

    return build_foreach_batch_job(marker_lines, process_batch, output_dir, votes.read)


def stream_voting_bursts(
    lines: DataFrame, output_dir: str, max_pause_sec: int = 300
) -> StreamJob:
    """Sessionize each log's votes into bursts with gaps of at most ``max_pause_sec``.

    A late vote can merge two bursts. The bursts are the only state needed from earlier batches.
    """
    bursts = UpsertTable(
        lines.sparkSession,
        f"{output_dir}/bursts",
        "file_id bigint, first_vote_at timestamp_ntz, last_vote_at timestamp_ntz, votes bigint",
        ["file_id"],
    )

    def merge_bursts(intervals: DataFrame) -> DataFrame:
        return merge_close_intervals(
            intervals,
            ["file_id"],
            "first_vote_at",
            "last_vote_at",
            "votes",
            max_pause_sec,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        single_vote_bursts = batch_df.select(
            "file_id", "data_hora", "data_hora", lit(1)
        )
        bursts.merge(
            single_vote_bursts.toDF(
                "file_id", "first_vote_at", "last_vote_at", "votes"
            ),
            merge_bursts,
            batch_id,
        )

    return build_foreach_batch_job(
        extract_vote_times(lines), process_batch, output_dir, bursts.read
    )


def _sum_gap_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_GAP_KEYS).agg(F.sum("ocorrencias").alias("ocorrencias"))


def _get_first_new_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_id").agg(F.min("line_no").alias("first_new"))


def _time_bucket(offset_sec: int) -> Column:
    return floor((epoch_seconds("data_hora") + offset_sec) / _TIME_BUCKET_SEC)


def _get_affected_time_buckets(rule: FastVoteRule, events: DataFrame) -> DataFrame:
    """Return each machine's time buckets within ``rule.max_gap_sec`` of an event; other fast pairs cannot change."""
    time_buckets = explode(
        sequence(_time_bucket(-rule.max_gap_sec), _time_bucket(rule.max_gap_sec))
    )
    return events.select("codigo_urna", time_buckets.alias("slot")).distinct()


def _compute_fast_pair_deltas(
    affected_events: DataFrame, rule: FastVoteRule
) -> DataFrame:
    """Return +1 and -1 rows for fast pairs that sum to the net count change caused by the new events.

    Affected events are paired twice, with (+1) and without (-1) the new events, so unchanged pairs cancel out.
    """
    signs = when(col("is_new"), lit([1])).otherwise(lit([1, -1]))
    events = affected_events.withColumn("ocorrencias", explode(signs))
    pairs = pair_events(events, machine_order(events, within=["ocorrencias"]))
    return pairs.filter(rule.is_fast()).select(
        "codigo_urna", "tempo_sec", "ocorrencias"
    )
