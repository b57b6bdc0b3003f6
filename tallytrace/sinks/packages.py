"""Export logs as numbered CSV packages, each holding up to a fixed number of complete logs from one folder.

The export is written in incremental batches to ``<path>/version=<batch>/package=<name>/``. Each batch is
committed atomically with its ledger of exported logs, so readers never see a partial or duplicate package.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit
from pyspark.sql.types import StructType

from tallytrace.functions.names import package_name
from tallytrace.operators.ordering import Ordering, position
from tallytrace.sinks.versions import VersionedTable
from tallytrace.storage import (
    checkpoint_dataframe,
    clearing_scratch,
    materialize_as_parquet,
)

LOGS_PER_PACKAGE = 101


class PackageExport:
    """Incremental CSV export. ``key_schema`` is the DDL for a log's key columns, and ``data_schema`` for the rest."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: str,
        data_schema: str,
        logs_per_package: int = LOGS_PER_PACKAGE,
    ):
        self.log_keys = StructType.fromDDL(key_schema).names
        schema = f"{key_schema}, {data_schema}, folder string, package string"
        self._table = VersionedTable(
            spark, path, schema, partition_by=["package"], file_format="csv"
        )
        self._ledger_columns = f"{key_schema}, folder string, package_no bigint"
        self._logs_per_package = logs_per_package

    def rows(self) -> DataFrame:
        """Read all exported rows back from the CSV files."""
        return self._table.all_rows()

    def finished_logs(self) -> DataFrame:
        return self._table.ledger(self._ledger_columns)

    @clearing_scratch()
    def add(
        self,
        logs: DataFrame,
        build_rows: Callable[[DataFrame], DataFrame],
        max_packages: int | None = None,
    ) -> None:
        """Export ``logs`` (key columns and ``folder``) in one batch, skipping those already exported.

        ``build_rows`` receives the batch's logs with their ``folder`` and ``package_no``, and returns their
        rows including both columns. ``max_packages`` caps the packages per folder in this batch, to limit
        the work lost if the job is interrupted.
        """
        packages = materialize_as_parquet(self._next_packages(logs, max_packages))
        if not packages.isEmpty():
            rows = build_rows(packages).withColumn(
                "package", package_name("folder", "package_no")
            )
            self._table.publish(rows, inputs=packages)

    def _next_packages(self, logs: DataFrame, max_packages: int | None) -> DataFrame:
        """Assign pending logs to packages, continuing from each folder's last package number."""
        exported_logs = self.finished_logs()
        pending_logs = checkpoint_dataframe(
            logs.select(*self.log_keys, "folder").join(
                exported_logs, self.log_keys, "left_anti"
            )
        )
        ranked_logs = Ordering.sampled(
            pending_logs, ["folder"], self.log_keys
        ).with_columns(pending_logs, place=position())
        batch_package_no = ceil(col("place") / self._logs_per_package)
        if max_packages is not None:
            ranked_logs = ranked_logs.filter(batch_package_no <= max_packages)
        package_offsets = exported_logs.groupBy("folder").agg(
            F.max("package_no").alias("taken")
        )
        package_no = batch_package_no + coalesce("taken", lit(0))
        return ranked_logs.join(package_offsets, "folder", "left").select(
            *self.log_keys, "folder", package_no.alias("package_no")
        )
