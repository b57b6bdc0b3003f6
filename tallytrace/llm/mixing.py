"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue containing its documents once per epoch, reshuffled every epoch. An entry's
virtual finish time is the cumulative word count of its queue, including the entry, divided by the
source's target. The mix is all entries ordered by finish time and truncated at the budget, so any
contiguous slice has the target proportions to within one document per source. Everything is
implemented with DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    get,
    least,
    lit,
    nvl2,
    regexp_count,
    row_number,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tallytrace.llm.sizing import explode_range, join_lookup, num_parts
from tallytrace.storage import materialize_as_parquet

_WORD = r"[^\x20\x09-\x0D]+"

# Queues and the mix are sorted in ranges of about this many entries, regardless of source skew.
_ENTRIES_PER_RANGE = 250_000
_MIN_RANGES = 256


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: ``budget`` is a multiple of the corpus word count, and ``max_epochs`` caps the uses per document."""

    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "budget must not be negative, and max_epochs must be positive"
            )


class SourceMix:
    """A mix of ``docs`` ``(doc_id, text, source)`` weighted by ``weights`` ``(source, weight)``.

    The budget is split across sources by weight. Each source is capped at ``max_epochs``, and any excess
    is redistributed to the others. Documents are never truncated, and the result is deterministic.

    A null source is treated as a regular source. Sources with no positive weight or no words are excluded.
    Null text has zero words. Duplicate rows (same id, text and source) are each counted, and are included
    or excluded together. A null id is treated as a regular value, other columns do not affect the mix,
    and empty input produces empty output.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
    ):
        self._docs, self._recipe = docs, config
        word_count = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long")
        self._sizes = materialize_as_parquet(
            docs.select(
                "doc_id",
                _null_safe_source_key(),
                _document_hash(),
                word_count.alias("size"),
            )
        )
        self._sources = materialize_as_parquet(
            _allocate_budget(self._sizes, weights, config)
        )
        self._served = self._serve(
            max(num_parts(self._sizes.count(), _ENTRIES_PER_RANGE), _MIN_RANGES)
        )

    def schedule(self) -> DataFrame:
        """Return one row per document use. ``position``, the inclusive running word count, gives the training order."""
        return self._served.select(
            "doc_id", "queue.source", "epoch", "size", "finish", "position"
        )

    def allotment(self) -> DataFrame:
        """Return each document's ``size`` in words, its source's size and ``target``, and the words ``taken`` from it."""
        return self._with_uses(self._sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("uses") * col("size")).alias("taken"),
            "uses",
        )

    def documents(self) -> DataFrame:
        """Return the rows of ``docs`` with all columns, repeated once per use in the mix."""
        docs_with_uses = self._with_uses(
            self._docs.select(
                struct("*").alias("row"), _null_safe_source_key(), _document_hash()
            )
        )
        return (
            docs_with_uses.filter(col("uses") > 0)
            .withColumn("use", explode_range(col("uses")))
            .select("row.*")
        )

    def _serve(self, num_ranges: int) -> DataFrame:
        entries = (
            join_lookup(self._sizes, self._sources.filter(col("target") > 0), ["queue"])
            .withColumn("epoch", explode_range(self._recipe.max_epochs))
            .withColumn("draw", self._draw(col("epoch")))
            .drop("identity", "source_size")
        )
        range_id = floor((col("epoch") + col("draw") / 2.0**64) * num_ranges)
        queued = _with_cumulative_size(
            entries, "queued", ["queue"], range_id, ["epoch", "draw"]
        )
        finish_times = materialize_as_parquet(
            queued.withColumn("finish", col("queued") / col("target")).drop(
                "queued", "target"
            )
        )

        range_id = floor(col("finish") * num_ranges * self._recipe.max_epochs)
        mixed = _with_cumulative_size(
            finish_times, "position", [], range_id, ["finish", "queue", "epoch", "draw"]
        )
        budget = self._sources.agg(F.round(F.sum("target"))).first()[0] or 0
        return mixed.filter(col("position") <= budget)

    def _with_uses(self, df: DataFrame) -> DataFrame:
        """Add a ``uses`` column with the number of times each row appears in the mix.

        The mix takes a prefix of each queue, so the last included entry determines the count for every
        row. This avoids shuffling the text.
        """
        cutoffs = self._served.groupBy("queue").agg(
            F.max(struct("epoch", "draw")).alias("last")
        )
        sources = materialize_as_parquet(self._sources.join(cutoffs, "queue", "left"))
        use_count = col("last.epoch") + (
            self._draw(col("last.epoch")) <= col("last.draw")
        ).cast("long")
        return join_lookup(df, sources, ["queue"]).withColumn(
            "uses", coalesce(use_count, lit(0))
        )

    def _draw(self, epoch: Column) -> Column:
        return xxhash64("identity", epoch, lit(self._recipe.seed))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` rows that repeat ``cycle`` over the sources in code point order, nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(lit([float(value) for value in cycle]), rank % len(cycle))
    return docs.select("source").distinct().withColumn("weight", weight)


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("queue")


def _document_hash() -> Column:
    return xxhash64("doc_id", "text").alias("identity")


def _allocate_budget(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by water-filling over one row per source.

    Sources hit their limits in order of limit / weight. For each source, assuming that only the
    preceding sources are capped gives a candidate level in words per unit of weight. The true level
    is the maximum of these candidates.
    """
    weights = weights.filter(col("weight") > 0).groupBy(_null_safe_source_key())
    sources = (
        doc_sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.agg(F.max("weight").cast("double").alias("weight")), "queue", "left"
        )
    )
    weight = col("weight")
    limit = nvl2("weight", col("source_size") * config.max_epochs, lit(0))
    limit_window = Window.orderBy(limit / weight, "queue")
    preceding_rows = limit_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = limit_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    remaining_words = F.sum("source_size").over(all_rows) * config.budget - zeroifnull(
        F.sum(limit).over(preceding_rows)
    )
    remaining_weight = F.sum(weight).over(all_rows) - zeroifnull(
        F.sum(weight).over(preceding_rows)
    )
    target = least(limit.cast("double"), weight * F.max("level").over(all_rows))
    source_levels = sources.withColumn(
        "level", try_divide(remaining_words, remaining_weight)
    )
    return source_levels.select("queue", "source_size", target.alias("target"))


def _with_cumulative_size(
    entries: DataFrame,
    output_col: str,
    keys: Sequence[str],
    range_id: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add a running sum of ``size`` per ``keys``, ordered by ``order_cols`` and including the current row and its ties.

    ``range_id`` splits that ordering into consecutive ranges. Each range is sorted independently, and
    only the range totals are combined.
    """
    entries = entries.withColumn("range", range_id)
    range_offset = F.sum("total").over(
        Window.partitionBy(*keys).orderBy("range")
    ) - col("total")
    range_totals = entries.groupBy(*keys, "range").agg(F.sum("size").alias("total"))
    running_sum = F.sum("size").over(
        Window.partitionBy(*keys, "range").orderBy(*order_cols)
    )
    return (
        entries.join(
            range_totals.select(*keys, "range", range_offset.alias("before")),
            [*keys, "range"],
        )
        .withColumn(output_col, col("before") + running_sum)
        .drop("range", "before")
    )
