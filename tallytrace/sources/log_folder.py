"""Read a folder tree of unpacked log files in batch or streaming mode."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    decode,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    substr,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tallytrace.functions.parsing import has_text, evaluate_once
from tallytrace.sources.expansion import expand_rows
from tallytrace.sources.files import list_files, open_file, estimate_read_partitions
from tallytrace.sources.log_text import WHOLE_FILE_BYTES, split_lines, parse_lines
from tallytrace.storage import absolute_path, materialize_as_parquet, small_file_listing
from tallytrace.vocabulary import ENCODING, LOG_SUFFIX


def list_logs(spark: SparkSession, folder: str, depth: int | None = None) -> DataFrame:
    """List all log files using ``list_files``, optionally only those nested exactly ``depth`` folders deep."""
    logs = list_files(spark, folder, LOG_SUFFIX)
    return logs if depth is None else logs.filter(size(split("path", "/")) == depth + 1)


def read_listed_lines(
    logs: DataFrame, chunk_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Return every non-empty ``line`` of the listed files, with its ``path`` and ``line_no``.

    Large files are read in chunks, after a first pass that counts each chunk's lines. Chunk boundaries
    depend only on the file, so both passes agree even if the cluster changes between them.
    """

    def read_chunk(location: str, start: int) -> Iterator[dict]:
        yield {
            "content": _read_lines_in_byte_range(location, start, start + chunk_bytes)
        }

    def count_lines(location: str, start: int) -> Iterator[dict]:
        yield {
            "lines": _read_lines_in_byte_range(
                location, start, start + chunk_bytes
            ).count(b"\n")
        }

    num_partitions = estimate_read_partitions(logs)
    chunk_cols = ["location", "start"]
    is_large = col("size_bytes") > chunk_bytes
    start_offsets = explode(sequence(lit(0), col("size_bytes") - 1, lit(chunk_bytes)))
    large_file_chunks = (
        logs.filter(is_large)
        .withColumn("start", start_offsets)
        .repartition(num_partitions, *chunk_cols)
    )
    first_line_no = (
        F.sum("lines").over(Window.partitionBy("path").orderBy("start"))
        - col("lines")
        + 1
    )
    chunks = (
        expand_rows(
            large_file_chunks,
            ["path", *chunk_cols],
            chunk_cols,
            count_lines,
            "lines bigint",
        )
        .select("path", *chunk_cols, first_line_no.cast("int").alias("first_line_no"))
        .union(logs.filter(~is_large).select("path", "location", lit(0), lit(1)))
    )
    repartitioned = chunks.repartition(num_partitions, *chunk_cols)
    return split_lines(
        expand_rows(
            repartitioned,
            ["path", "first_line_no"],
            chunk_cols,
            read_chunk,
            "content binary",
        )
    )


def read_log_lines(
    spark: SparkSession,
    folder: str,
    depth: int | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """List a folder's logs and read them with ``read_listed_lines``."""
    return read_listed_lines(list_logs(spark, folder, depth), whole_file_bytes)


def read_logs(spark: SparkSession, folder: str, depth: int | None = None) -> DataFrame:
    """Parse every non-empty log line into typed fields, with its ``path`` and ``line_no``."""
    return parse_lines(read_log_lines(spark, folder, depth))


def scan_machine_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the non-blank lines of the logs unpacked to ``<folder>/<machine>/*.dat`` into typed fields."""
    return parse_lines(
        read_log_lines(spark, folder, depth=1).filter(has_text("line"))
    ).drop("path", "line_no")


def is_hidden_from_spark(path_col: str) -> Column:
    """Check whether Spark's built-in readers, and therefore ``read_text_splits``, skip this relative path."""
    return col(path_col).rlike(r"(\A|/)(\.|_[^/=]*(/|\z))|\._COPYING_/")


def read_text_splits(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read the undecoded lines of the log files visible to Spark, each tagged with its input split."""
    reader = reader.format("text").schema("value string")
    with small_file_listing(spark):
        raw_lines = reader.options(
            recursiveFileLookup=True, pathGlobFilter=f"*{LOG_SUFFIX}", lineSep="\n"
        ).load(folder)
    return raw_lines.select(
        _relative_path(spark, folder).alias("path"),
        col("_metadata.file_size").alias("file_bytes"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").cast("binary").alias("raw"),
    )


def number_split_lines(splits: DataFrame) -> DataFrame:
    """Number and decode the rows from ``read_text_splits``, which must not have been shuffled since they were read.

    Split sizes depend on the executors currently available, so two scans may differ. The rows are
    therefore materialized once, and both the split boundaries and the lines are derived from that copy.
    """
    raw_lines = materialize_as_parquet(
        splits.withColumn("read_order", monotonically_increasing_id())
    )
    cumulative_window = Window.partitionBy("path").orderBy("split_start")
    # The byte count assumes a newline after every line, so it can exceed the file size only at the last split.
    lacks_trailing_newline = F.sum("bytes").over(cumulative_window) > col("file_bytes")
    split_offsets = (
        raw_lines.groupBy("path", "split_start", "file_bytes")
        .agg(
            count("*").alias("lines"),
            F.max("read_order").alias("last"),
            F.sum(length("raw") + 1).alias("bytes"),
        )
        .select(
            "path",
            "split_start",
            (F.sum("lines").over(cumulative_window) - col("last")).alias("shift"),
            when(lacks_trailing_newline, col("last")).alias("unended"),
        )
        .filter(~is_hidden_from_spark("path"))
    )
    text = decode("raw", ENCODING)
    ends_in_crlf = text.endswith("\r") & ~col("read_order").eqNullSafe(col("unended"))
    line = when(ends_in_crlf, left(text, length("raw") - 1)).otherwise(text)
    return (
        raw_lines.join(materialize_as_parquet(split_offsets), ["path", "split_start"])
        .select(
            "path",
            (col("read_order") + col("shift")).cast("int").alias("line_no"),
            evaluate_once(line).alias("line"),
        )
        .filter(col("line") != "")
    )


def _read_lines_in_byte_range(location: str, start: int, end: int) -> bytes:
    with open_file(location) as source:
        if start:
            source.seek(start - 1)
            source.readline()
        lines = source.read(max(end - source.tell(), 0))
        return (
            lines + source.readline() if lines and not lines.endswith(b"\n") else lines
        )


def _relative_path(spark: SparkSession, folder: str) -> Column:
    without_scheme = regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
    decoded_path = url_decode(replace(without_scheme, lit("+"), lit("%2B")))
    return substr(decoded_path, lit(len(absolute_path(spark, folder).rstrip("/")) + 2))
