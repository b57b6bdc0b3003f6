"""Strict parsers for log text. Malformed values become null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    concat_ws,
    explode,
    hour,
    lit,
    make_timestamp_ntz,
    minute,
    second,
    substring,
    typeof,
    when,
)

# All Unicode whitespace characters, including the no-break space.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_TIMESTAMP_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d:\d\d\z"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that a later filter does not recompute it. The value is unchanged.

    Predicate pushdown moves a filter below the projection that defines its column, so Spark evaluates
    the expression twice. The explode blocks that pushdown.
    """
    return explode(array(value))


def integer(text: Column | str) -> Column:
    """Parse a signed 32-bit integer from ASCII digits, allowing surrounding spaces and leading zeros."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text).try_cast("int")


def parse_log_timestamp(text: Column | str) -> Column:
    """Parse a valid timestamp in the exact format ``dd/MM/yyyy HH:mm:ss`` as ``timestamp_ntz``.

    Machines log wall-clock time, so the session time zone and daylight saving time never apply.
    Timestamp columns pass through without parsing; the optimizer prunes the unused branch.
    """
    text = as_column(text)
    day, month, year, time_part = (
        substring(text, start, length)
        for start, length in [(1, 2), (4, 2), (7, 4), (11, 9)]
    )
    iso_text = concat(concat_ws("-", year, month, day), time_part)
    parsed = when(text.rlike(_TIMESTAMP_PATTERN), iso_text).try_cast("timestamp_ntz")
    return when(
        typeof(text).startswith("timestamp"), text.try_cast("timestamp_ntz")
    ).otherwise(parsed)


def truncate_text_to_hour(text: Column | str) -> Column:
    """Zero the minutes and seconds of a log timestamp string, or return null if they are invalid."""
    text = as_column(text)
    return when(
        text.rlike(r"\A.{14}[0-5]\d:[0-5]\d\z"),
        concat(substring(text, 1, 14), lit("00:00")),
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds between two wall-clock timestamps, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a wall-clock timestamp to seconds since 1970-01-01, without time zone conversion."""
    return seconds_between(lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def second_of_day(timestamp: Column | str) -> Column:
    return hour(timestamp) * 3600 + minute(timestamp) * 60 + second(timestamp)


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. Unlike ``date_trunc``, this involves no time zone conversion."""
    return make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.day(timestamp),
        hour(timestamp),
        lit(0),
        lit(0),
    )


def trim_white_space(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def has_text(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return as_column(text).rlike(f"[^{WHITE_SPACE}]")


def null_if_empty(text: Column | str) -> Column:
    text = as_column(text)
    return when(text != "", text)
