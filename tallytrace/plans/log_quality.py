"""Quality checks for machine logs: clock consistency, message templates and message sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, log, when

from tallytrace.functions.messages import message_template
from tallytrace.functions.parsing import parse_log_timestamp, seconds_between
from tallytrace.operators.ordering import previous_non_null
from tallytrace.plans.votes import line_order, with_headers
from tallytrace.storage import checkpoint_dataframe, materialize_as_parquet


def compute_clock_deltas(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compare each valid timestamp with the previous valid timestamp in the same log.

    ``back_sec`` is the number of seconds the clock moved backwards, and is negative if it advanced.
    """
    parsed_lines = lines.select(
        "file_id", "line_no", *keep, parse_log_timestamp("data_hora").alias("line_time")
    )
    lagged_lines = line_order(lines).with_columns(
        parsed_lines,
        previous_line_no=previous_non_null(
            when(col("line_time").isNotNull(), col("line_no"))
        ),
        previous_time=previous_non_null("line_time"),
    )
    return lagged_lines.dropna(subset=["line_time", "previous_time"]).select(
        "file_id",
        "line_no",
        *keep,
        "previous_line_no",
        "previous_time",
        "line_time",
        seconds_between("line_time", "previous_time").alias("back_sec"),
    )


def find_clock_setbacks(lines: DataFrame) -> DataFrame:
    """Find lines where a log's clock moves backwards. Durations spanning these lines are unreliable."""
    return compute_clock_deltas(lines).filter(col("back_sec") > 0)


def build_message_catalog(lines: DataFrame) -> DataFrame:
    """Count lines, distinct log files, warnings and errors per machine model and message template."""
    templated_lines = lines.withColumn("template", message_template())
    return (
        with_headers(templated_lines, ["mod_urna"])
        .groupBy("mod_urna", "template")
        .agg(
            count("*").alias("lines"),
            count_distinct("file_id").alias("files"),
            count_if(col("log_level") == "ALERTA").alias("alert_lines"),
            count_if(col("log_level") == "ERRO").alias("error_lines"),
        )
    )


def score_sequence_surprisal(lines: DataFrame) -> DataFrame:
    """Score each log by the surprisal, in nats, of its transitions between message templates.

    Transition probabilities are estimated from all logs using a first-order Markov chain with add-one smoothing.
    """
    transition_keys = ["previous", "template"]
    templated_lines = lines.filter(col("mensagem").isNotNull()).withColumn(
        "template", message_template()
    )
    file_counts = checkpoint_dataframe(
        line_order(lines)
        .with_columns(templated_lines, previous=previous_non_null("template"))
        .groupBy("file_id", *transition_keys)
        .count()
    )
    # A log's first line has no predecessor, so it is not a transition, but it still counts toward distinct templates.
    global_counts = checkpoint_dataframe(
        file_counts.groupBy(*transition_keys).agg(F.sum("count").alias("taken"))
    )
    num_templates = global_counts.select(count_distinct("template")).scalar()
    outgoing_counts = global_counts.groupBy("previous").agg(
        F.sum("taken").alias("departures")
    )
    surprisals = global_counts.join(outgoing_counts, "previous").select(
        *transition_keys,
        log((col("departures") + num_templates) / (col("taken") + 1)).alias("surprise"),
    )
    return (
        file_counts.join(materialize_as_parquet(surprisals), transition_keys)
        .groupBy("file_id")
        .agg(
            F.sum("count").alias("steps"),
            (F.sum(col("count") * col("surprise")) / F.sum("count")).alias(
                "mean_surprise"
            ),
            F.max("surprise").alias("max_surprise"),
        )
    )
