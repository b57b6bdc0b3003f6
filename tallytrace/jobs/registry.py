"""Jobs that build and maintain the zone registry tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    exists,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallytrace import storage
from tallytrace.functions.parsing import integer, null_if_empty
from tallytrace.jobs.runs import Job, Run
from tallytrace.operators.relational import join_null_safe
from tallytrace.plans.registry import (
    CONTEST_SECTION_KEYS,
    MACHINE_COLUMN,
    ZONE_REGISTRY_COLUMNS,
    select_complete_rows,
    cast_registry_columns,
    build_zone_registry,
)
from tallytrace.sinks.tables import WriteResult, read_output_table, write_table
from tallytrace.sinks.upserts import UpsertTable
from tallytrace.sinks.versions import VersionedTable
from tallytrace.sources.registry_csv import (
    parse_extracts,
    list_extracts,
    read_extracts_as_members,
    unpack_extracts,
)

logger = logging.getLogger(__name__)

_ZONE_COLUMNS = (
    "aa_eleicao int, cd_pleito int, sg_uf string, cd_municipio int, nm_municipio string, nr_zona int,"
    " nr_urna_esperada int"
)
_SECTION_COLUMNS = (
    "cd_pleito int, cd_municipio int, nr_zona int, nr_secao int, nr_urna_esperada int,"
    " issued_at timestamp_ntz, first_issued_at timestamp_ntz"
)
_EXTRACT_KEYS = ["source_name", "issued_at", "landed_at"]


def rebuild_zones(
    archives: DataFrame, output_dir: str, run_id: int | None = None
) -> int:
    """Overwrite ``<output_dir>/zones`` with the archives' distinct rows, partitioned by state.

    Returns the number of rows written. Reusing a ``run_id`` only resumes that run. If it is omitted, a new
    run starts unless the previous run had identical archives.
    """

    def run_steps(run: Run) -> int:
        read_members = run.stage("unpack", lambda: unpack_extracts(run.inputs))
        run.record_failures(read_members)
        return run.step(
            "zones",
            lambda: write_zones(
                parse_extracts(read_members(), ZONE_REGISTRY_COLUMNS), output_dir
            ),
        )

    return Job.on_archives(archives, output_dir, incremental=False).carry_out(
        run_steps, run_id
    )


@storage.clearing_scratch()
def rebuild_zones_from_folder(spark: SparkSession, folder: str, output_dir: str) -> int:
    """Rebuild the zones table from unpacked extracts found recursively in ``folder``. No-op if there are none."""
    extracts = list_extracts(spark, folder)
    if extracts.isEmpty():
        logger.warning(
            "%s holds no extract, so the zone registry stays as it is", folder
        )
        return 0
    return write_zones(
        parse_extracts(read_extracts_as_members(extracts), ZONE_REGISTRY_COLUMNS),
        output_dir,
    )


def write_zones(extracts: DataFrame, output_dir: str) -> int:
    """Overwrite the zones table from parsed extracts and return the number of rows written."""
    result = write_table(
        build_zone_registry(extracts),
        f"{output_dir}/zones",
        mode="overwrite",
        partition_by=["sg_uf"],
    )
    logger.info("the zone registry has %d rows", result.rows)
    return result.rows


def read_zones(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the zones table, which is empty until a run has processed extracts."""
    storage.make_folder(spark, f"{output_dir}/zones")
    return read_output_table(
        spark, f"{output_dir}/zones", StructType.fromDDL(_ZONE_COLUMNS)
    )


def export_zones(rows: DataFrame, path: str) -> WriteResult:
    """Overwrite the CSV export of distinct zones and machines, partitioned by state.

    Empty states and municipality names become null, since most CSV readers cannot tell empty strings from null.
    """
    zones = build_zone_registry(
        rows.withColumns(
            {name: null_if_empty(name) for name in ("sg_uf", "nm_municipio")}
        )
    )
    result = write_table(
        zones, path, mode="overwrite", partition_by=["sg_uf"], file_format="csv"
    )
    logger.info("exported %d registry rows to %s", result.rows, path)
    return result


def refresh_states(load: DataFrame, path: str) -> WriteResult:
    """Refresh the table of the most recently issued rows per contest and state from a batch of extracts.

    A partition is overwritten only if the batch has a later ``issued_at`` or new rows for the stored one.
    """
    spark = load.sparkSession
    partition_cols = ["cd_pleito", "sg_uf"]
    incoming = (
        cast_registry_columns(load)
        .withColumn("sg_uf", null_if_empty("sg_uf"))
        .select(*ZONE_REGISTRY_COLUMNS, "issued_at")
    )
    storage.make_folder(spark, path)
    stored = read_output_table(spark, path, incoming.schema)
    candidates = storage.checkpoint_dataframe(
        incoming.withColumn("is_stored", lit(False))
        .unionByName(stored.withColumn("is_stored", lit(True)))
        .groupBy(*incoming.columns)
        .agg(bool_or("is_stored").alias("is_stored"))
    )
    changed_partitions = (
        candidates.groupBy(*partition_cols)
        .agg(
            F.max("issued_at").alias("issued_at"),
            F.max(when(~col("is_stored"), col("issued_at"))).alias("newest_unstored"),
        )
        .filter(col("issued_at") == col("newest_unstored"))
    )
    updates = join_null_safe(
        candidates, changed_partitions, [*partition_cols, "issued_at"], "left_semi"
    ).drop("is_stored")
    return write_table(
        updates, path, mode="replace_partitions", partition_by=partition_cols
    )


def section_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    keys = [
        "cd_municipio",
        *(name for name in CONTEST_SECTION_KEYS if name != "cd_municipio"),
    ]
    return UpsertTable(spark, f"{output_dir}/sections", _SECTION_COLUMNS, keys)


@storage.clearing_scratch()
def upsert_sections(load: DataFrame, output_dir: str) -> None:
    """Upsert unprocessed extracts into the table of each section's currently expected machine.

    The latest ``issued_at`` takes precedence regardless of arrival order. Rows with an incomplete key or no
    machine go to ``<output_dir>/quarantine``, which is written last and so also tracks processed extracts.
    """
    quarantine = VersionedTable(
        load.sparkSession, f"{output_dir}/quarantine", load.schema, compact=True
    )
    extracts = load.groupBy(*_EXTRACT_KEYS).count()
    new_extracts = storage.materialize_as_parquet(
        extracts.subtract(quarantine.ledger(extracts.schema.toDDL()))
    )
    if new_extracts.isEmpty():
        return
    load = load.join(new_extracts, _EXTRACT_KEYS, "left_semi")
    required_cols = (*CONTEST_SECTION_KEYS, MACHINE_COLUMN)
    valid_rows = select_complete_rows(load, *required_cols, "issued_at").withColumn(
        "first_issued_at", col("issued_at")
    )
    section_table(load.sparkSession, output_dir).merge(
        valid_rows, _get_latest_per_section
    )
    quarantine.publish(
        load.filter(exists(array(*map(integer, required_cols)), isnull)),
        inputs=new_extracts,
    )


def _get_latest_per_section(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*CONTEST_SECTION_KEYS).agg(
        max_by(MACHINE_COLUMN, struct("issued_at", MACHINE_COLUMN)).alias(
            MACHINE_COLUMN
        ),
        F.max("issued_at").alias("issued_at"),
        F.min("first_issued_at").alias("first_issued_at"),
    )
