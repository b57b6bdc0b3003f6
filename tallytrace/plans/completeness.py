"""Coverage and delivery delay metrics for an election's logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, try_divide

from tallytrace.functions.names import parse_registry_turn, parse_folder
from tallytrace.functions.parsing import integer, seconds_between
from tallytrace.operators.quantiles import exact_percentiles
from tallytrace.operators.relational import union_all
from tallytrace.plans.registry import SECTION_KEYS, ZONE_KEYS, select_complete_rows
from tallytrace.plans.turnout import extract_vote_times
from tallytrace.plans.votes import SECTION_HEADERS, extract_votes_with_headers

SECONDS_PER_HOUR = 3600


def compute_zone_coverage(lines: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """Count expected sections, those with logged votes, and unexpected sections with votes, per turn and zone.

    A section is expected if it is in the latest registry snapshot that lists the zone. An absence of findings
    is inconclusive while a zone's ``coverage`` is low.
    """
    turn_zone_keys = ["turn", *ZONE_KEYS]
    headers = ["turno", *SECTION_HEADERS]
    registry_sections = select_complete_rows(
        registry_rows.withColumn("turn", parse_registry_turn("source_name")),
        "turn",
        *SECTION_KEYS,
        "issued_at",
    )
    logged_sections = (
        extract_votes_with_headers(lines, headers)
        .groupBy(*headers)
        .agg(count("*").alias("votes"))
        .select(
            *(
                integer(header).alias(key)
                for header, key in zip(headers, ["turn", *SECTION_KEYS])
            ),
            "votes",
        )
        .dropna()
    )
    is_latest = col("last_listed_at") == F.max("last_listed_at").over(
        Window.partitionBy(*turn_zone_keys)
    )
    return (
        union_all([registry_sections, logged_sections])
        .groupBy("turn", *SECTION_KEYS)
        .agg(F.max("issued_at").alias("last_listed_at"), F.sum("votes").alias("votes"))
        .groupBy(*turn_zone_keys, "last_listed_at")
        .agg(count("*").alias("sections"), count("votes").alias("logged"))
        .withColumn("expected", is_latest.eqNullSafe(True).cast("int"))
        .groupBy(*turn_zone_keys)
        .agg(
            F.sum(col("expected") * col("sections")).alias("expected_sections"),
            F.sum(col("expected") * col("logged")).alias("logged_sections"),
            F.sum((1 - col("expected")) * col("logged")).alias("unexpected_sections"),
        )
        .withColumn("coverage", try_divide("logged_sections", "expected_sections"))
    )


def compute_delivery_delays(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Compute percentiles of the whole hours from a log's last vote to its landing, per year, turn and state.

    These indicate how long to wait before a report is complete. A delay can be negative if the
    machine's clock is ahead.
    """
    last_votes = (
        extract_vote_times(lines)
        .groupBy("file_id")
        .agg(F.max("data_hora").alias("last_vote_at"))
    )
    delays = last_votes.join(files, "file_id").select(
        parse_folder("archive_name").alias("folder"),
        floor(seconds_between("last_vote_at", "landed_at") / SECONDS_PER_HOUR).alias(
            "hours"
        ),
    )
    percentile_cols = {"p50_hours": 50, "p90_hours": 90, "max_hours": 100}
    return exact_percentiles(
        delays, ["folder"], "hours", percentile_cols
    ).withColumnRenamed("total", "logs")
