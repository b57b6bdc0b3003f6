"""Column expressions for classifying and parsing log messages."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    get,
    lit,
    regexp_replace,
    split,
    substring_index,
    when,
)

from tallytrace.functions.parsing import trim_white_space
from tallytrace.vocabulary import (
    COUNTED_MESSAGE,
    ENABLED_MESSAGE,
    HEADER_PREFIXES,
    HEADERS,
    VOTING_PROGRAM,
    WAITING_MESSAGE,
)


@cache
def is_vote() -> Column:
    """Check whether the message exactly matches the vote-counted message."""
    return col("mensagem") == COUNTED_MESSAGE


@cache
def mentions(text: str) -> Column:
    return col("mensagem").contains(text)


@cache
def is_ballot_event() -> Column:
    """Check whether the line is from the voting program and contains the voter-enabled or vote-counted message."""
    return (col("acao") == VOTING_PROGRAM) & (
        mentions(ENABLED_MESSAGE) | mentions(COUNTED_MESSAGE)
    )


@cache
def sets_header(header: str) -> Column:
    return col("mensagem").startswith(HEADER_PREFIXES[header])


def is_header(headers: Iterable[str] = HEADERS) -> Column:
    """Check whether the line sets any of the given headers."""
    return reduce(or_, map(sets_header, headers), lit(False))


def is_vote_boundary_or_header(headers: Iterable[str] = HEADERS) -> Column:
    """Check whether the line starts or ends a vote, or sets a header included in vote records."""
    return col("mensagem").isin(WAITING_MESSAGE, COUNTED_MESSAGE) | is_header(headers)


def text_after_colon(text: Column | str) -> Column:
    """Return the trimmed text between the first and second colons, or null if there is no colon."""
    return trim_white_space(get(split(text, ":", 3), 1))


@cache
def header_value(header: str) -> Column:
    """Extract the header's value, or null if the line does not set that header."""
    return when(sets_header(header), text_after_colon("mensagem"))


@cache
def message_template() -> Column:
    """Return the message text before the first colon, with each number replaced by ``#``."""
    return regexp_replace(substring_index("mensagem", ":", 1), "[0-9]+", "#")
