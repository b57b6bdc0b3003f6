"""Pair each voter-enabled event with the vote-counted event that immediately follows it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tallytrace.functions.messages import (
    header_value,
    is_ballot_event,
    is_header,
    mentions,
)
from tallytrace.functions.parsing import integer, parse_log_timestamp, evaluate_once
from tallytrace.operators.ordering import Ordering, previous_non_null
from tallytrace.operators.pairing import pair_adjacent, find_unpaired_events
from tallytrace.plans.votes import FILE_KEYS, line_order
from tallytrace.vocabulary import COUNTED_MESSAGE, ENABLED_MESSAGE


@dataclass(frozen=True)
class FastVoteRule:
    """Fast-vote thresholds: earliest event date, maximum gap in seconds, and minimum count for a finding."""

    since: date = date(2024, 10, 27)
    max_gap_sec: int = 5
    min_count: int = 10

    def covers(self, event_time: Column) -> Column:
        return event_time >= lit(self.since.isoformat()).cast("timestamp_ntz")

    def is_fast(self) -> Column:
        return col("tempo_sec") <= self.max_gap_sec


SECOND_TURN_RULE = FastVoteRule()
FIRST_TURN_DAY = date(2024, 10, 6)


def event_columns() -> list[Column]:
    """Return the columns needed for pairing: machine code, timestamp, and start and end flags."""
    return [
        integer("codigo_urna").alias("codigo_urna"),
        evaluate_once(parse_log_timestamp("data_hora")).alias("data_hora"),
        mentions(ENABLED_MESSAGE).alias("is_start"),
        mentions(COUNTED_MESSAGE).alias("is_end"),
    ]


def extract_ballot_events(
    lines: DataFrame,
    rule: FastVoteRule = SECOND_TURN_RULE,
    file_keys: Sequence[str] = FILE_KEYS,
) -> DataFrame:
    """Return the voting program's voter-enabled and vote-counted events within the rule's date range."""
    events = lines.filter(is_ballot_event()).select(
        *file_keys, "line_no", *event_columns()
    )
    return events.filter(rule.covers(col("data_hora")))


def machine_order(
    events: DataFrame, file_keys: Sequence[str] = FILE_KEYS, within: Sequence[str] = ()
) -> Ordering:
    """Order events by timestamp per machine code, across log files. Unparseable codes form one group.

    ``within`` lists additional partition columns.
    """
    line_keys = [*file_keys, "line_no"]
    return Ordering.sampled(
        events, [*within, "codigo_urna"], ["data_hora", *line_keys], identity=line_keys
    )


def clock_order(line_ordering: Ordering, events: DataFrame) -> Ordering:
    """Order each log's events by timestamp, breaking ties by line number."""
    return line_ordering.reordered(events, ["data_hora", "line_no"])


def pair_events(events: DataFrame, ordering: Ordering) -> DataFrame:
    """Return start events immediately followed by an end event, adding end time ``data_hora_fim`` and gap ``tempo_sec``."""
    return pair_adjacent(
        events, ordering, time="data_hora", end_time="data_hora_fim", gap="tempo_sec"
    )


def pair_events_by_machine(
    lines: DataFrame,
    rule: FastVoteRule = SECOND_TURN_RULE,
    file_keys: Sequence[str] = FILE_KEYS,
) -> DataFrame:
    """Pair events per machine code. A pair may span log files and keeps its start event's file and line number."""
    events = extract_ballot_events(lines, rule, file_keys)
    return pair_events(events, machine_order(events, file_keys))


def pair_events_by_file(
    lines: DataFrame, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Pair events within each log file, regardless of machine code."""
    events = extract_ballot_events(lines, rule)
    return pair_events(events, clock_order(line_order(lines), events))


def pair_events_with_headers(
    lines: DataFrame, headers: Sequence[str], rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Pair events as in ``pair_events_by_file``, adding the header values as of the line before each start event."""
    line_ordering = line_order(lines)
    parsed_lines = lines.filter(is_ballot_event() | is_header(headers)).select(
        "file_id",
        "line_no",
        is_ballot_event().alias("is_event"),
        *event_columns(),
        *(header_value(name).alias(name) for name in headers),
    )
    filled_lines = line_ordering.with_columns(
        parsed_lines, **{name: previous_non_null(name) for name in headers}
    )
    events = filled_lines.filter(col("is_event") & rule.covers(col("data_hora"))).drop(
        "is_event"
    )
    return pair_events(
        events, clock_order(line_ordering, extract_ballot_events(lines, rule))
    )


def unpaired_events(
    lines: DataFrame, rule: FastVoteRule = SECOND_TURN_RULE
) -> DataFrame:
    """Return each log's unpaired voter-enabled events (``no_vote``) and vote-counted events (``not_enabled``)."""
    events = extract_ballot_events(lines, rule)
    return find_unpaired_events(events, clock_order(line_order(lines), events)).select(
        "file_id",
        "line_no",
        when(col("is_start"), "no_vote").otherwise("not_enabled").alias("kind"),
        col("data_hora").alias("event_time"),
    )
