"""Shared streaming utilities: file sources, checkpointing, and available-now and processing-time triggers."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tallytrace.sinks.versions import VersionedTable
from tallytrace.sources.tables import select_schema_columns, scan_table
from tallytrace.storage import batched_listing, clearing_scratch

MAX_FILES_PER_BATCH = 100_000


def build_landing_reader(
    spark: SparkSession, max_files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataStreamReader:
    """Build a file stream reader, raising ``maxFileAge`` so Spark does not skip files a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet table in ``data_dir`` as a streaming DataFrame."""
    return select_schema_columns(
        scan_table(
            spark, build_landing_reader(spark, max_files_per_batch), data_dir, name
        ),
        name,
    )


class StreamJob:
    """A streaming job that checkpoints to ``<output_dir>/progress`` and resumes from there on restart.

    ``before_start`` runs before each start. ``listing_context`` configures file listing during ``catch_up``.
    """

    def __init__(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        output_dir: str,
        read_result: Callable[[], DataFrame],
        before_start: Callable[[], None] = lambda: None,
        listing_context: Callable[
            [SparkSession], AbstractContextManager
        ] = batched_listing,
    ):
        self._spark = spark
        self._writer = writer.option("checkpointLocation", f"{output_dir}/progress")
        self._prepare = before_start
        self._listing = listing_context
        self.result = read_result

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self._prepare()
        with self._listing(self._spark):
            self._writer.trigger(availableNow=True).start().awaitTermination()
        return self.result()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a background query with a processing-time trigger; ``result()`` can be read at any time."""
        self._prepare()
        return self._writer.trigger(processingTime=interval).start()


def build_foreach_batch_job(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    read_result: Callable[[], DataFrame],
    before_start: Callable[[], None] = lambda: None,
    listing_context: Callable[[SparkSession], AbstractContextManager] = batched_listing,
) -> StreamJob:
    """Build a job that passes each micro-batch and its ID to ``write_batch``. A restart may replay the last batch."""
    writer = df.writeStream.foreachBatch(clearing_scratch()(write_batch))
    return StreamJob(
        df.sparkSession, writer, output_dir, read_result, before_start, listing_context
    )


def build_aggregate_job(totals_df: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that writes a low-cardinality aggregate in complete output mode after each micro-batch."""
    table = VersionedTable(
        totals_df.sparkSession, f"{output_dir}/totals", totals_df.schema
    )
    writer = totals_df.writeStream.outputMode("complete").foreachBatch(
        partial(_publish_aggregate, table)
    )
    return StreamJob(totals_df.sparkSession, writer, output_dir, table.snapshot)


def build_deduplication_job(df: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that appends each distinct row once, no matter how late its duplicates arrive.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. A row is new if its earliest and latest batch timestamps are equal.
    """
    new_rows_df = (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
    )
    table = VersionedTable(df.sparkSession, f"{output_dir}/distinct", df.schema)
    writer = new_rows_df.writeStream.outputMode("update").foreachBatch(
        partial(_publish_aggregate, table)
    )
    return StreamJob(df.sparkSession, writer, output_dir, table.all_rows)


def _publish_aggregate(table: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    if table.has(batch_id):
        # A replayed batch must be recomputed for Spark to commit the aggregation state.
        batch.write.format("noop").mode("append").save()
    else:
        table.publish(batch, batch_id)
