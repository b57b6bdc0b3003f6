"""Schemas and readers for the source tables, each stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from tallytrace.storage import batched_listing, is_partitioned

# The tab-separated fields of a log line, in file order.
LOG_FIELDS = (
    "data_hora",
    "log_level",
    "codigo_urna",
    "acao",
    "mensagem",
    "codigo_verificacao",
)
LOG_SCHEMA = StructType(
    [StructField(name, StringType(), nullable=True) for name in LOG_FIELDS]
)

# The fields of a registry extract, in their usual order.
REGISTRY_FIELDS = (
    "aa_eleicao",
    "cd_pleito",
    "sg_uf",
    "cd_municipio",
    "nm_municipio",
    "nr_zona",
    "nr_secao",
    "nr_local_votacao",
    "nr_urna_esperada",
    "cd_carga",
    "ds_observacao",
)


def build_string_schema(columns: tuple[str, ...]) -> str:
    """Build a DDL schema that declares every column as a string."""
    return ", ".join(f"{name} string" for name in columns)


_ARCHIVE_SCHEMA = (
    "archive_id bigint, file_name string, landed_at timestamp_ntz, content binary"
)

SCHEMAS = {
    "log_lines": f"file_id bigint, line_no int, {build_string_schema(LOG_FIELDS)}",
    "log_files": "file_id bigint, archive_name string, member_name string, landed_at timestamp_ntz",
    "staged_files": "path string, landed_at timestamp_ntz, content binary",
    "log_archives": _ARCHIVE_SCHEMA,
    "registry_archives": _ARCHIVE_SCHEMA,
    "registry_rows": (
        f"source_name string, issued_at timestamp_ntz, landed_at timestamp_ntz, {build_string_schema(REGISTRY_FIELDS)}"
    ),
    "portal_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "run_requests": "run_id bigint, job string, turn_date string, states array<string>, requested_at timestamp_ntz",
}

ARCHIVE_TABLES = {"logs": "log_archives", "registry": "registry_archives"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a file or directory tree, using its declared schema to avoid a schema inference job."""
    return select_schema_columns(scan_table(spark, spark.read, data_dir, name), name)


def read_lines_since(spark: SparkSession, data_dir: str, start_date: date) -> DataFrame:
    """Read ``log_lines`` from ``start_date`` onward, or all rows if the table is not partitioned by ``log_date``."""
    lines_df = scan_table(spark, spark.read, data_dir, "log_lines")
    if "log_date" in lines_df.columns:
        lines_df = lines_df.filter(col("log_date") >= start_date)
    return select_schema_columns(lines_df, "log_lines")


def scan_table(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    data_dir: str,
    name: str,
) -> DataFrame:
    """Read a table with its ``column=value`` partition columns, or with recursive file lookup if unpartitioned."""
    path = table_path(data_dir, name)
    with batched_listing(spark):
        return reader.schema(SCHEMAS[name]).parquet(
            path, recursiveFileLookup=not is_partitioned(spark, path)
        )


def select_schema_columns(df: DataFrame, name: str) -> DataFrame:
    return df.select([column.split()[0] for column in SCHEMAS[name].split(",")])


def read_archive_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the tables of downloaded archives, keyed by job."""
    return {
        job: read_table(spark, data_dir, name) for job, name in ARCHIVE_TABLES.items()
    }
