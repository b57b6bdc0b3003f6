"""Detect licenses using phrase matching and an exact set-containment join of text blocks with notice templates.

A block is a sequence of lines ending at a blank line or a line that ends a sentence, so line-wrapped
notices stay intact. A block matches a template if it contains a given fraction of the template's
distinct words. Words are ordered by block frequency across the corpus, and the length, prefix and
positional filters of Xiao et al. (2008) prune only pairs that cannot match. The scan uses only
DataFrame expressions, and the texts are read once and never shuffled.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collate,
    collect_set,
    concat,
    create_map,
    exists,
    explode,
    from_json,
    get,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tallytrace.llm.license_notices import NOTICES, PHRASES
from tallytrace.storage import materialize_as_parquet

# Listed individually because Java regexes use a lookup table for single characters but test ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]
)
_WORD = f"[^{_SEPARATORS}]+"
_BLOCK_END = r"[.!?\n][ \t\r]*+\n"

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    docs_df: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_percent: int = 90,
) -> DataFrame:
    """Return the licenses named or quoted in the full text of each ``(doc_id, text)`` row of ``docs_df``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. ``n_base`` is the
    number of phrase matches, ``first_word`` and ``last_word`` are their minimum and maximum zero-based
    start positions (null if there are none), and ``base_labels`` lists their labels. ``labels`` also
    includes notices with at least ``min_percent`` of their words in a single block. ``score`` is the
    highest such containment ratio: 1 for a phrase match, and 0 if nothing matches.

    Null text is treated as empty. Rows with duplicate or null ids are scanned independently. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    templates = [
        (label, set(_split_words(notice_text))) for label, notice_text in notices
    ]
    vocabulary = sorted(set().union(*(words for _, words in templates)))
    scanned_df = materialize_as_parquet(_scan_documents(docs_df, phrases, vocabulary))

    matches_df = _match_blocks_to_templates(scanned_df, templates, min_percent)
    doc_matches_df = matches_df.groupBy("row").agg(
        collect_set("label").alias("quoted"), F.max("share").alias("share")
    )
    phrase_labels = col("places.label")
    return scanned_df.join(doc_matches_df, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        array_min("places.start").cast("long").alias("first_word"),
        array_max("places.start").cast("long").alias("last_word"),
        _join_distinct_labels(phrase_labels).alias("base_labels"),
        _join_distinct_labels(concat(phrase_labels, coalesce("quoted", array()))).alias(
            "labels"
        ),
        when(F.size("places") > 0, 1.0)
        .otherwise(coalesce("share", lit(0.0)))
        .alias("score"),
    )


def _split_words(text: str) -> list[str]:
    words = re.findall(_WORD, text.translate(_LOWER_CASE))
    if not words:
        raise ValueError(f"{text!r} has no words")
    return words


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _scan_documents(
    docs_df: DataFrame, phrases: Mapping[str, str], vocabulary: list[str]
) -> DataFrame:
    """Extract each document's phrase matches (``places``) and in-vocabulary words per block (``blocks``)."""
    tokenized_phrases = [
        (_split_words(phrase), label) for phrase, label in phrases.items()
    ]
    text = _lowercase_for_matching(coalesce("text", lit("")), [*phrases, *vocabulary])
    phrase_matches = [
        _find_phrase_positions(col("words"), phrase, label)
        for phrase, label in tokenized_phrases
    ]
    last_words = sorted({phrase[-1] for phrase, _ in tokenized_phrases})
    may_contain_phrase = reduce(or_, map(col("text").contains, last_words), lit(False))

    def summarize_block(words: Column) -> Column:
        vocab_words = array_distinct(
            F.filter(words, lambda word: word.isin(vocabulary))
        )
        return struct(F.size(words).alias("n_words"), vocab_words.alias("known"))

    return (
        docs_df.select("doc_id", text.alias("text"))
        .select(
            "doc_id",
            transform(
                transform(split("text", _BLOCK_END), _words), summarize_block
            ).alias("blocks"),
            when(may_contain_phrase, _words(col("text")))
            .otherwise(array())
            .alias("words"),
        )
        .select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            aggregate("blocks.n_words", lit(0), lambda total, size: total + size)
            .cast("long")
            .alias("n_words"),
            concat(
                array().cast("array<struct<start: int, label: string>>"),
                *phrase_matches,
            ).alias("places"),
            col("blocks.known").alias("blocks"),
        )
    )


def _lowercase_for_matching(text: Column, search_terms: Iterable[str]) -> Column:
    """Lowercase A-Z. Other letters may also change if that cannot affect matches against ``search_terms``."""
    if not all(map(str.isascii, search_terms)):
        return translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # ``lower`` is much faster, and the Kelvin sign is the only non-ASCII character it maps to plain ASCII.
    # The collation makes the result independent of the JVM locale.
    text = replace(text, lit("\N{KELVIN SIGN}"), lit("\N{REPLACEMENT CHARACTER}"))
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _find_phrase_positions(words: Column, phrase: list[str], label: str) -> Column:
    def matches_at(start: Column) -> Column:
        return reduce(
            and_,
            (get(words, start + offset) == word for offset, word in enumerate(phrase)),
        )

    starts = F.filter(sequence(lit(0), F.size(words) - 1), matches_at)
    starts = when(array_contains(words, phrase[-1]), starts).otherwise(array())
    return transform(
        starts, lambda start: struct(start.alias("start"), lit(label).alias("label"))
    )


def _match_blocks_to_templates(
    scanned_df: DataFrame, templates: list[tuple[str, set[str]]], min_percent: int
) -> DataFrame:
    """Return one ``(row, label, share)`` row per matching block-template pair."""
    blocks_df = scanned_df.select("row", explode("blocks").alias("words"))
    ranked_words = _sort_words_by_frequency(
        blocks_df, set().union(*(words for _, words in templates))
    )
    rank_by_word = create_map(
        *(
            lit(value)
            for rank, word in enumerate(ranked_words)
            for value in (word, rank)
        )
    )
    rank_by_word = rank_by_word.cast("map<string, int>")
    min_overlap = min(
        (_min_matching_words(words, min_percent) for _, words in templates), default=1
    )
    entries = _build_prefix_entries(templates, ranked_words, min_percent)
    prefix_words = sorted({ranked_words[entry["rank"]] for entry in entries})

    # Blocks with no prefix words cannot match, so filter them out before ranking their words.
    probes_df = (
        blocks_df.filter(
            (F.size("words") >= min_overlap)
            & exists("words", lambda word: word.isin(prefix_words))
        )
        .select(
            "row",
            sort_array(transform("words", lambda word: rank_by_word[word])).alias(
                "block"
            ),
        )
        .select(
            "*",
            posexplode(F.slice("block", 1, F.size("block") - min_overlap + 1)).alias(
                "place", "rank"
            ),
        )
    )
    prefixes_df = _build_prefix_table(scanned_df.sparkSession, entries)
    length_filter = F.size("block") >= col("needed")
    positional_filter = F.size("block") - col("place") >= col("needed")
    return (
        probes_df.join(broadcast(prefixes_df), "rank")
        .filter(length_filter & positional_filter)
        .withColumn("shared", array_intersect("template", "block"))
        .filter(
            (F.size("shared") >= col("needed")) & (array_min("shared") == col("rank"))
        )
        .select("row", "label", (F.size("shared") / F.size("template")).alias("share"))
    )


def _sort_words_by_frequency(blocks_df: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the template vocabulary by ascending block frequency. Collects one count per word to the driver."""
    counts = dict(
        blocks_df.select(explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _min_matching_words(words: set[str], min_percent: int) -> int:
    return -(-len(words) * min_percent // 100)


def _build_prefix_entries(
    templates: list[tuple[str, set[str]]], ranked_words: list[str], min_percent: int
) -> list[dict]:
    """Index each template by enough of its rarest words that any matching block must contain at least one."""
    rank_by_word = {word: rank for rank, word in enumerate(ranked_words)}
    rows = []
    for label, words in templates:
        ranks, min_overlap = sorted(
            rank_by_word[word] for word in words
        ), _min_matching_words(words, min_percent)
        prefix = ranks[: len(ranks) - min_overlap + 1]
        rows += [
            {"rank": rank, "label": label, "template": ranks, "needed": min_overlap}
            for rank in prefix
        ]
    return rows


def _build_prefix_table(spark: SparkSession, entries: list[dict]) -> DataFrame:
    schema = (
        "array<struct<rank: int, label: string, template: array<int>, needed: int>>"
    )
    return spark.range(1).select(inline(from_json(lit(json.dumps(entries)), schema)))
