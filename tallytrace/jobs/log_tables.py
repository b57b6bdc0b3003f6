"""Consolidate many small log files into a few large tables."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tallytrace.operators.partitioning import (
    broadcast_if_small,
    aggregate_partitioned_by_first_key,
)
from tallytrace.operators.relational import prefilter_by_keys
from tallytrace.sinks.tables import WriteResult, write_table
from tallytrace.sinks.upserts import UpsertTable
from tallytrace.sources.log_folder import read_logs
from tallytrace.sources.log_text import (
    line_validation_error,
    split_fields,
    typed_fields,
)
from tallytrace.sources.tables import LOG_FIELDS, SCHEMAS
from tallytrace.storage import clearing_scratch, materialize_as_parquet

logger = logging.getLogger(__name__)

_LINE_KEYS = ["codigo_urna", *(name for name in LOG_FIELDS if name != "codigo_urna")]


@clearing_scratch()
def load_log_folder(spark: SparkSession, folder: str, path: str) -> WriteResult:
    """Recursively load all logs in ``folder`` and overwrite a typed table partitioned by log date."""
    lines = read_logs(spark, folder).withColumn(
        "log_date", col("data_hora").cast("date")
    )
    return write_table(lines, path, mode="overwrite", partition_by=["log_date"])


class ValidationResult(NamedTuple):
    """The two tables written by ``validate_lines``, with row counts keyed by table name."""

    accepted: DataFrame
    quarantine: DataFrame
    counts: dict[str, int]


def validate_lines(lines: DataFrame, output_dir: str) -> ValidationResult:
    """Split lines (``path``, ``line_no``, ``line``) into accepted and quarantine tables in a single pass.

    Valid lines are written with typed columns to ``<output_dir>/lines/table=accepted``. Invalid lines go
    to the ``table=quarantine`` partition with their raw text and rejection reason.
    """
    is_valid = col("reason").isNull()
    row_counts = Observation()
    validated_lines = (
        split_fields(lines)
        .select("path", "line_no", *typed_fields(), "field_count", "line")
        .withColumn("reason", line_validation_error())
        .withColumn("raw_line", when(~is_valid, col("line")))
        .withColumn("table", when(is_valid, "accepted").otherwise("quarantine"))
        .drop("field_count", "line")
        .observe(
            row_counts,
            count_if(is_valid).alias("accepted"),
            count("reason").alias("quarantine"),
        )
    )
    stored_lines = write_table(
        validated_lines,
        f"{output_dir}/lines",
        mode="overwrite",
        partition_by=["table"],
        compact=False,
    ).read()
    logger.info(
        "accepted %(accepted)d lines and set %(quarantine)d aside", row_counts.get
    )
    return ValidationResult(
        stored_lines.filter(col("table") == "accepted").select(
            "path", "line_no", *LOG_FIELDS
        ),
        stored_lines.filter(col("table") == "quarantine").select(
            "path", "line_no", "reason", "raw_line"
        ),
        row_counts.get,
    )


@clearing_scratch()
def merge_deliveries(lines: DataFrame, files: DataFrame, path: str) -> None:
    """Upsert the logs listed in ``files`` into a table of deduplicated lines.

    Previously loaded files are skipped. Each load reads the existing lines for the machine codes in
    the batch and writes only the batch's lines.
    """
    table = _merged_table(lines.sparkSession, path)
    loaded_files = table.store.ledger("file_id bigint")
    new_files = materialize_as_parquet(
        files.select("file_id", "landed_at").join(loaded_files, "file_id", "left_anti")
    )
    if not new_files.isEmpty():
        new_lines = prefilter_by_keys(lines, new_files, "file_id").join(
            broadcast_if_small(new_files), "file_id"
        )
        table.merge(
            new_lines.withColumn("copies", lit(1)), _deduplicate_lines, inputs=new_files
        )


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read each distinct line with the file and line number of its earliest arrival and its ``copies`` count."""
    return _merged_table(spark, path).read().drop("landed_at")


def _merged_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = f"{SCHEMAS['log_lines']}, copies bigint, landed_at timestamp_ntz"
    return UpsertTable(spark, path, schema, _LINE_KEYS)


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return aggregate_partitioned_by_first_key(
        lines, _LINE_KEYS, _aggregate_duplicate_lines
    )


def _aggregate_duplicate_lines(equal_lines: GroupedData) -> DataFrame:
    # Spark uses a sort-based aggregate here, so the output is already in the table's sort order.
    first_occurrence = F.min(struct("landed_at", "file_id", "line_no")).alias("first")
    return equal_lines.agg(first_occurrence, F.sum("copies").alias("copies")).select(
        "first.*", *LOG_FIELDS, "copies"
    )
