"""Chat formatting by prefix-target expansion, using only DataFrame expressions.

Each assistant turn becomes a separate training example: all preceding turns are the context, and the
loss mask covers only the reply. Each conversation is rendered once, and its examples are sliced as
prefixes of that string after the shuffle, so the shuffled data is no larger than the input.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    floor,
    isnull,
    left,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
    zip_with,
)

TARGET_ROLE = "assistant"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    In roles and texts, these markers and the ``reserved`` strings are escaped with a backslash after their
    first character, and backslashes are doubled. Escaping is reversible and prevents turn injection.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self._controls}
        if any(
            len(token) < 2 or "\\" in token or first_chars & set(token[1:])
            for token in self._controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and initials that none holds later"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escaped(self, text: Column) -> Column:
        first_char_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self._controls
        )
        return regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def unescaped(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def heading(self, role: Column) -> Column:
        return concat(lit(self.turn_start), self.escaped(role), lit(self.text_start))

    def parsed(self, formatted: Column) -> Column:
        """Parse a formatted string into an array of ``(role, text)`` turns."""

        def parse_turn(rendered: Column) -> Column:
            parts = split(
                substr(rendered, lit(len(self.turn_start) + 1)),
                re.escape(self.text_start),
            )
            return struct(
                self.unescaped(parts[0]).alias("role"),
                self.unescaped(parts[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    turns_per_task: int = 512,
) -> DataFrame:
    """Build one example per assistant row of ``turns`` ``(conv_id, turn, role, text)``.

    Each has ``conv_id``, ``n_turns``, the ``formatted`` turns through that reply, and a loss mask given as
    the zero-based code point range ``[loss_start, loss_end)``. With ``keep_unanswered``, a conversation
    that ends without a reply gets an extra example with all its turns and an empty mask, so no turn is lost.

    Output size is quadratic in conversation length, so conversations with more than ``turns_per_task`` turns
    are split across tasks. Only the last example has to hold every turn in a single string.

    Null roles and texts are treated as empty, null turns sort last, and null ids form one conversation. Rows with the
    same turn number are all kept, ordered by role and text. Other columns are ignored. Empty input gives empty output.
    """
    conversations = _render_conversations(turns, template)
    is_long = col("total") > turns_per_task
    turn_offset = col("part") * turns_per_task
    long_parts = (
        conversations.filter(is_long)
        .withColumn(
            "part",
            explode(sequence(lit(0), floor((col("total") - 1) / turns_per_task))),
        )
        .repartition("conv_id", "part")
    )
    parts = (
        conversations.filter(~is_long)
        .withColumn("part", lit(0))
        .unionByName(long_parts)
    )

    def append_end_offset(acc: Column, turn: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + turn.chars)

    char_offset = aggregate(
        F.slice("turns", 1, turn_offset), lit(0), lambda acc, turn: acc + turn.chars
    )
    part_turns = F.slice("turns", turn_offset + 1, turns_per_task)
    boundaries = zip_with(
        part_turns,
        F.slice(
            aggregate(part_turns, array(char_offset), append_end_offset),
            2,
            turns_per_task,
        ),
        lambda turn, end: struct(
            turn.reply_chars.alias("reply_chars"), end.alias("end")
        ),
    )
    n_turns = turn_offset + col("place") + 1
    loss_end = col("mark.end") - len(template.turn_end)
    return (
        parts.select(
            "conv_id",
            "part",
            "whole",
            "total",
            posexplode(boundaries).alias("place", "mark"),
        )
        .filter(
            col("mark.reply_chars").isNotNull()
            | (lit(keep_unanswered) & (n_turns == col("total")))
        )
        .select(
            "conv_id",
            n_turns.cast("long").alias("n_turns"),
            left("whole", "mark.end").alias("formatted"),
            (loss_end - zeroifnull("mark.reply_chars")).alias("loss_start"),
            loss_end.alias("loss_end"),
            (n_turns == col("total")).alias("is_whole"),
        )
    )


def compute_example_digests(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests for validating formatted examples against the source.

    ``n_turns`` and ``turns_sha256`` (over role, LF, text, LF of each turn) come from parsing the example
    flagged ``is_whole``. ``loss_chars`` and ``loss_sha256`` cover the unescaped text of all loss masks, in
    order. ``formatted_chars`` is the total length of all examples.
    """
    loss_span = substr(
        "formatted", col("loss_start") + 1, col("loss_end") - col("loss_start")
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    loss_text = array_join(
        sort_array(collect_list(struct("n_turns", "reply"))).reply, ""
    )
    return (
        examples.withColumn(
            "turns", when(col("is_whole"), template.parsed(col("formatted")))
        )
        .select(
            "conv_id",
            "n_turns",
            array_size("turns").alias("parsed_turns"),
            sha2(array_join(lines, ""), 256).alias("digest"),
            template.unescaped(loss_span).alias("reply"),
            length("formatted").alias("chars"),
        )
        .groupBy("conv_id")
        .agg(
            F.max("parsed_turns").cast("long").alias("n_turns"),
            F.max("digest").alias("turns_sha256"),
            length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            F.sum("chars").alias("formatted_chars"),
            count("*").alias("n_examples"),
        )
    )


def _render_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each conversation as ``whole``, with ``turns`` holding each turn's ``chars`` and its reply length, if any."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    turn = struct(
        isnull("turn"), "turn", role.alias("role"), template.escaped(text).alias("text")
    )
    sorted_turns = sort_array(collect_list(turn))
    conversations = turns.groupBy("conv_id").agg(
        count("*").alias("total"), sorted_turns.alias("turns")
    )

    def render_turn(turn: Column) -> Column:
        return concat(template.heading(turn.role), turn.text, lit(template.turn_end))

    def compute_lengths(turn: Column, rendered: Column) -> Column:
        reply_chars = when(turn.role == TARGET_ROLE, length(turn.text))
        return struct(length(rendered).alias("chars"), reply_chars.alias("reply_chars"))

    return conversations.withColumn("written", transform("turns", render_turn)).select(
        "conv_id",
        "total",
        array_join("written", "").alias("whole"),
        zip_with("turns", "written", compute_lengths).alias("turns"),
    )
