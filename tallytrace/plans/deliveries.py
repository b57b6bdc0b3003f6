"""File-level reports on delivered logs: origin, name collisions, duplicates and logs without votes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    struct,
    when,
)

from tallytrace.functions.messages import is_vote
from tallytrace.functions.names import (
    base_name,
    parse_folder,
    parse_state,
    parse_turn,
    parse_year,
)
from tallytrace.operators.prefixes import find_prefix_duplicates
from tallytrace.sources.tables import LOG_FIELDS


def with_state(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``sg_uf``, parsed from the source archive name of each ``file_id``; null if unknown."""
    return df.join(
        files.select(
            "file_id", parse_state(parse_folder("archive_name")).alias("sg_uf")
        ),
        "file_id",
        "left",
    )


def count_logs_per_folder(files: DataFrame) -> DataFrame:
    """Count delivered logs per year, turn and state. Unrecognized archive names are grouped under a null folder."""
    return (
        files.withColumn("folder", parse_folder("archive_name"))
        .groupBy(
            "folder",
            parse_year("folder").alias("election_year"),
            parse_turn("folder").alias("turn"),
            parse_state("folder").alias("sg_uf"),
        )
        .agg(
            count("*").alias("files"),
            count_distinct("member_name").alias("member_names"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def find_base_name_collisions(files: DataFrame) -> DataFrame:
    """Find logs that would overwrite each other in folders named by base name, and the last of them to land."""
    return (
        files.groupBy(base_name("member_name").alias("base_name"))
        .agg(
            count("*").alias("files"),
            count_distinct("archive_name").alias("archives"),
            max_by("file_id", struct("landed_at", "file_id")).alias("last_file_id"),
        )
        .filter(col("files") > 1)
    )


def find_logs_without_votes(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Find delivered logs with no counted votes, including empty logs, and return their line counts."""
    counts_per_file = lines.groupBy("file_id").agg(
        count("*").alias("lines"), count_if(is_vote()).alias("votes")
    )
    return (
        files.join(counts_per_file, "file_id", "left")
        .fillna(0, ["lines", "votes"])
        .filter(col("votes") == 0)
        .select("file_id", "archive_name", "member_name", "lines")
    )


def find_redelivered_logs(lines: DataFrame) -> DataFrame:
    """Find logs that are a duplicate (``same``) or prefix (``beginning``) of another log, and the file to keep."""
    return find_prefix_duplicates(lines, "file_id", "line_no", LOG_FIELDS).select(
        "file_id",
        col("cover").alias("kept_file_id"),
        when(col("length") == col("cover_length"), "same")
        .otherwise("beginning")
        .alias("relation"),
        col("length").alias("lines"),
    )
