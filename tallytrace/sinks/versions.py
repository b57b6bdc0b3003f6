"""Versioned tables stored as numbered folders: ``version=0``, ``version=1`` and so on.

Versions are immutable and published atomically, so an interrupted write leaves the previous table
readable and rewriting an existing version is a no-op. Assumes a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tallytrace import storage
from tallytrace.sinks.tables import read_output_table, write_table

# Subfolder of a version. The leading underscore hides it from readers of the table.
_LEDGER_DIR = "_ledger"


class VersionedTable:
    """A table whose versions can be read either as incremental appends or as full snapshots.

    Set ``compact`` when many tasks would each write only a few rows. Partitioned tables are always compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        compact: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = partition_by
        self._file_format = file_format
        self._compact = compact or bool(partition_by)

    def versions(self) -> list[int]:
        return storage.list_folder_numbers(self.spark, self.path, "version=")

    def folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def has(self, version: int) -> bool:
        return storage.exists(self.spark, self.folder(version))

    def publish(
        self, rows: DataFrame, version: int | None = None, **ledgers: DataFrame
    ) -> None:
        """Write the rows as the given version (default: the next one). Does nothing if it already exists.

        Each additional DataFrame, such as the ``inputs`` the rows came from, is written to the ``ledger``
        of the same name in the same atomic commit.
        """
        if version is None:
            version = max(self.versions(), default=-1) + 1
        if self.has(version):
            return
        with storage.publishing(self.spark, self.folder(version)) as staging_path:
            write_table(
                rows.select(*self.schema.names),
                staging_path,
                partition_by=self._partition_by,
                file_format=self._file_format,
                compact=self._compact,
            )
            for name, ledger_df in ledgers.items():
                ledger_df.write.parquet(f"{staging_path}/{_LEDGER_DIR}/{name}")

    def rows_of(self, version: int) -> DataFrame:
        return read_output_table(
            self.spark, self.folder(version), self.schema, self._file_format
        )

    def history(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Return the rows of the given versions (default: all), with a ``version`` column."""
        schema = StructType([*self.schema, StructField("version", LongType())])
        folders = [
            self.folder(version)
            for version in (self.versions() if versions is None else versions)
        ]
        if not folders:
            return read_folders(self.spark, [], schema)
        return read_output_table(
            self.spark, self.path, schema, self._file_format, folders
        )

    def all_rows(self) -> DataFrame:
        """Return the union of all versions, for tables where each version appends rows."""
        return self.history().drop("version")

    def snapshot(self) -> DataFrame:
        """Return the latest version, for tables where each version replaces the previous one."""
        versions = self.versions()
        return self.rows_of(versions[-1]) if versions else self.all_rows()

    def ledger(
        self, schema: str, name: str = "inputs", versions: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the entries of the named ledger for the given versions (default: all)."""
        folders = map(self.folder, self.versions() if versions is None else versions)
        return read_folders(
            self.spark, [f"{folder}/{_LEDGER_DIR}/{name}" for folder in folders], schema
        )


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    if folders:
        return spark.read.schema(schema).parquet(*folders)
    # limit(0) tells the optimizer that the relation is empty, so it can prune joins and unions with it.
    return spark.createDataFrame([], schema).limit(0)
