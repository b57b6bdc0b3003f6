"""Process logs in line order to forward-fill header values and build one row per counted vote."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, struct, when

from tallytrace.functions.messages import (
    header_value,
    is_header,
    is_vote,
    sets_header,
    is_vote_boundary_or_header,
    text_after_colon,
)
from tallytrace.functions.parsing import integer, parse_log_timestamp, seconds_between
from tallytrace.operators.ordering import Ordering, forward_fill
from tallytrace.vocabulary import HEADERS, WAITING_MESSAGE

FILE_KEYS = ("file_id",)
SECTION_HEADERS = ("municipio", "zona", "secao")
SECONDS_PER_DAY = 86_400


def line_order(lines: DataFrame, file_keys: Sequence[str] = FILE_KEYS) -> Ordering:
    """Order each log by line number. ``file_keys`` are the columns that uniquely identify a log file."""
    return Ordering.numbered(lines, file_keys, "line_no")


def with_headers(lines: DataFrame, headers: Sequence[str] = HEADERS) -> DataFrame:
    """Forward-fill each header within its log, using the latest value at or before each line."""
    return line_order(lines).with_columns(
        lines, **{name: forward_fill(header_value(name)) for name in headers}
    )


def extract_votes_with_headers(lines: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Return vote-counted lines with the given headers. Cheaper than ``build_vote_records``, which also tracks start times."""
    relevant_lines = lines.filter(is_vote() | is_header(headers)).withColumn(
        "is_vote", is_vote()
    )
    return with_headers(relevant_lines, headers).filter("is_vote").drop("is_vote")


def extract_section_votes(
    lines: DataFrame, headers: Sequence[str] = SECTION_HEADERS
) -> DataFrame:
    """Return typed votes whose machine code and headers all parse as integers. Invalid timestamps become null."""
    # Wrap in a struct so a non-integer header still overrides the previous value in the forward fill.
    header_code = struct(integer(text_after_colon("mensagem")).alias("code"))
    parsed_lines = lines.filter(is_vote() | is_header(headers)).select(
        "file_id",
        "line_no",
        *(when(sets_header(name), header_code).alias(name) for name in headers),
        when(is_vote(), integer("codigo_urna")).alias("codigo_urna"),
        when(is_vote(), parse_log_timestamp("data_hora")).alias("data_hora"),
    )
    return (
        line_order(lines)
        .with_columns(parsed_lines, **{name: forward_fill(name) for name in headers})
        .withColumns({name: col(name)["code"] for name in headers})
        .dropna(subset=[*headers, "codigo_urna"])
        .drop("line_no")
    )


def build_vote_records(
    lines: DataFrame,
    headers: Sequence[str] = HEADERS,
    keep: Sequence[str] = (),
    file_keys: Sequence[str] = FILE_KEYS,
) -> DataFrame:
    """Build one row per counted vote with the given headers, the ``keep`` passthrough columns and timing columns.

    A vote runs from ``inicio_voto``, the latest waiting-for-voter event, to ``fim_voto``. That start
    time applies to every vote until the next waiting event, and is null if the event's timestamp is
    invalid. The duration is returned as the interval ``tempo``, as ``total_sec``, which is negative if
    the clock was set back, and as ``tempo_seg``, the seconds modulo one day, from 0 to 86399.
    """
    parsed_lines = lines.filter(is_vote_boundary_or_header(headers)).select(
        *file_keys,
        "line_no",
        *keep,
        is_vote().alias("is_vote"),
        when(is_vote(), parse_log_timestamp("data_hora")).alias("fim_voto"),
        # Wrap in a struct so a waiting event with an invalid timestamp still overrides the previous one.
        when(
            col("mensagem") == WAITING_MESSAGE,
            struct(parse_log_timestamp("data_hora").alias("time")),
        ).alias("wait"),
        *(header_value(name).alias(name) for name in headers),
    )
    filled_lines = line_order(lines, file_keys).with_columns(
        parsed_lines, **{name: forward_fill(name) for name in ["wait", *headers]}
    )
    start_time = col("wait.time")
    return filled_lines.filter("is_vote").select(
        *file_keys,
        "line_no",
        *keep,
        *headers,
        start_time.alias("inicio_voto"),
        "fim_voto",
        (col("fim_voto") - start_time).alias("tempo"),
        seconds_between(start_time, "fim_voto").alias("total_sec"),
        pmod(seconds_between(start_time, "fim_voto"), SECONDS_PER_DAY).alias(
            "tempo_seg"
        ),
    )


def get_valid_duration_votes(lines: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Return vote records with a non-null, non-negative duration. Only these are valid for statistics."""
    return build_vote_records(lines, headers).filter(col("total_sec") >= 0)
