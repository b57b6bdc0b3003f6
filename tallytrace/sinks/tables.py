"""Write Parquet and CSV tables as compacted, evenly sized files, and read them back losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tallytrace.storage import batched_listing

# UTF-8 CSV with a header and quotes escaped by doubling. Null is an empty field and an empty string is "".
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


@dataclass(frozen=True)
class WriteResult:
    """The output location of a table write and the number of rows written."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str
    counter: Observation

    @property
    def rows(self) -> int:
        return self.counter.get["rows"]

    def read(self) -> DataFrame:
        return read_output_table(self.spark, self.path, self.schema, self.file_format)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    compact: bool = True,
) -> WriteResult:
    """Write a DataFrame, counting rows during the write to avoid recomputing it.

    ``mode`` is one of Spark's save modes, or ``replace_partitions`` for dynamic partition overwrite.
    ``compact`` rebalances the rows into files of Spark's advisory partition size: a small table or
    partition becomes one file, and a large one is still written by many tasks.
    """
    if compact:
        df = df.hint("rebalance", *partition_by)
    observation = Observation()
    writer = (
        df.observe(observation, count("*").alias("rows"))
        .write.format(file_format)
        .partitionBy(*partition_by)
    )
    if file_format == "csv":
        writer.options(**_CSV_DIALECT)
    is_dynamic_overwrite = mode == "replace_partitions"
    writer.option(
        "partitionOverwriteMode", "dynamic" if is_dynamic_overwrite else "static"
    )
    writer.save(path, mode="overwrite" if is_dynamic_overwrite else mode)
    return WriteResult(df.sparkSession, path, df.schema, file_format, observation)


def read_output_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    partition_paths: Sequence[str] = (),
) -> DataFrame:
    """Read a ``write_table`` output, or only its given ``partition_paths``, with the original types and column order."""
    reader = spark.read.format(file_format).schema(schema).option("basePath", path)
    if file_format == "csv":
        # With a null marker that never occurs, only unquoted empty fields read as null.
        reader.options(**_CSV_DIALECT, multiLine="true", nullValue=uuid.uuid4().hex)
    with batched_listing(spark):
        return reader.load(list(partition_paths) or path).select(*schema.names)
