"""Extract the log lines supporting the fast-vote report, so findings can be verified without the full logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    sequence,
    struct,
    when,
)

from tallytrace.functions.parsing import seconds_between
from tallytrace.operators.bitmaps import build_bitmap, join_bitmap
from tallytrace.operators.relational import join_null_safe
from tallytrace.plans.fast_votes import count_fast_gaps
from tallytrace.plans.pairs import (
    SECOND_TURN_RULE,
    FastVoteRule,
    extract_ballot_events,
    machine_order,
)
from tallytrace.sources.tables import LOG_FIELDS
from tallytrace.storage import materialize_as_parquet

# Bin size for the range join of pairs to lines. Binning splits up long logs and bounds the number of comparisons.
_BLOCK_LINES = 256


def build_fast_vote_evidence(
    lines: DataFrame, files: DataFrame, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Return one row per reported pair and supporting log line, with the line's raw fields and source file.

    A line's ``role`` is ``start``, ``end``, or ``between`` (by line number, only if both events are in the same log).
    """
    role = (
        when(_is_line("start_file_id", "start_line_no"), "start")
        .when(_is_line("end.file_id", "end.line_no"), "end")
        .otherwise("between")
    )
    line_ranges = materialize_as_parquet(
        _explode_line_ranges(_get_reported_pairs(lines, rule), files)
    )
    # Few lines are evidence. Filtering during the scan keeps the rest out of the join's shuffle and sort.
    evidence_bitmap = materialize_as_parquet(
        build_bitmap(line_ranges, ["file_id"], "first", "last")
    )
    return (
        join_bitmap(lines, evidence_bitmap, ["file_id"], "line_no", "left_semi")
        .withColumn("block", floor(col("line_no") / _BLOCK_LINES))
        .join(line_ranges, ["file_id", "block"])
        .filter(col("line_no").between(col("first"), col("last")))
        .select(
            *("start_file_id", "start_line_no", "file_id", "line_no"),
            role.alias("role"),
            *("machine", "tempo_sec", "archive_name", "member_name", *LOG_FIELDS),
        )
    )


def _get_reported_pairs(lines: DataFrame, rule: FastVoteRule) -> DataFrame:
    events = extract_ballot_events(lines, rule)
    fast_pairs = materialize_as_parquet(
        machine_order(events)
        .with_next(
            events,
            "end",
            when(col("is_end"), struct("file_id", "line_no", "data_hora")),
        )
        .withColumn("tempo_sec", seconds_between("data_hora", "end.data_hora"))
        .filter(col("is_start") & rule.is_fast())
        .select("file_id", "line_no", "codigo_urna", "tempo_sec", "end")
        .toDF("start_file_id", "start_line_no", "machine", "tempo_sec", "end")
    )
    return join_null_safe(
        fast_pairs,
        count_fast_gaps(fast_pairs, ["machine"], rule),
        ["machine", "tempo_sec"],
        "left_semi",
    )


def _explode_line_ranges(pairs: DataFrame, files: DataFrame) -> DataFrame:
    """Explode each pair into its line ranges (``first`` to ``last``), with one row per ``block`` a range overlaps."""

    def build_line_range(file_id_col: str, start_col: str, end_col: str) -> Column:
        bounds = least(start_col, end_col).alias("first"), greatest(
            start_col, end_col
        ).alias("last")
        return struct(col(file_id_col).alias("file_id"), *bounds)

    same_file_ranges = array(
        build_line_range("start_file_id", "start_line_no", "end.line_no")
    )
    cross_file_ranges = array(
        build_line_range("start_file_id", "start_line_no", "start_line_no"),
        build_line_range("end.file_id", "end.line_no", "end.line_no"),
    )
    blocks = sequence(
        floor(col("first") / _BLOCK_LINES), floor(col("last") / _BLOCK_LINES)
    )
    return (
        pairs.select(
            "*",
            inline(
                when(
                    col("start_file_id") == col("end.file_id"), same_file_ranges
                ).otherwise(cross_file_ranges)
            ),
        )
        .join(files.select("file_id", "archive_name", "member_name"), "file_id", "left")
        .withColumn("block", explode(blocks))
    )


def _is_line(file_id_col: str, line_no_col: str) -> Column:
    return (col("file_id") == col(file_id_col)) & (col("line_no") == col(line_no_col))
