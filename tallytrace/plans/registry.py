"""Transformations of the zone registry, whose extracts list the expected machine for each section."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    sha2,
    struct,
)

from tallytrace.functions.parsing import integer, evaluate_once
from tallytrace.operators.components import component_labels, relabel
from tallytrace.operators.ordering import Ordering, position
from tallytrace.operators.relational import rollup_by_depth
from tallytrace.operators.snapshots import diff_snapshots
from tallytrace.storage import checkpoint_dataframe, materialize_as_parquet

MACHINE_COLUMN = "nr_urna_esperada"
ZONE_KEYS = ("cd_municipio", "nr_zona")
SECTION_KEYS = (*ZONE_KEYS, "nr_secao")
CONTEST_SECTION_KEYS = ("cd_pleito", *SECTION_KEYS)

# The columns of the deduplicated zone registry.
ZONE_REGISTRY_COLUMNS = (
    "aa_eleicao",
    "cd_pleito",
    "sg_uf",
    "cd_municipio",
    "nm_municipio",
    "nr_zona",
    MACHINE_COLUMN,
)

_INTEGER_COLUMNS = (
    "aa_eleicao",
    "cd_pleito",
    "cd_municipio",
    "nr_zona",
    "nr_secao",
    "nr_local_votacao",
    MACHINE_COLUMN,
)


def cast_registry_columns(registry: DataFrame) -> DataFrame:
    """Cast the year and code columns to integers so leading zeros are ignored. Other columns are unchanged."""
    return registry.withColumns(
        {name: integer(name) for name in _INTEGER_COLUMNS if name in registry.columns}
    )


def select_complete_rows(registry: DataFrame, *columns: str) -> DataFrame:
    """Cast and select the given columns, dropping rows with a null in any of them."""
    return (
        cast_registry_columns(registry)
        .select(evaluate_once(struct(*columns)).alias("row"))
        .select("row.*")
        .dropna()
    )


def build_zone_registry(registry: DataFrame) -> DataFrame:
    """Return the distinct combinations of election, zone and expected machine."""
    return (
        cast_registry_columns(registry).select(*ZONE_REGISTRY_COLUMNS).dropDuplicates()
    )


def get_latest_machine_locations(typed_registry: DataFrame) -> DataFrame:
    """Return the latest location of each machine (``codigo_urna``), breaking ties by the lowest location key."""
    location_keys = (*ZONE_KEYS, "sg_uf")
    age = lit("9999-12-31").cast("timestamp_ntz") - col("issued_at")
    sort_key = struct(
        age, *(field for name in location_keys for field in (isnull(name), col(name)))
    )
    return (
        typed_registry.filter(col(MACHINE_COLUMN).isNotNull())
        .groupBy(col(MACHINE_COLUMN).alias("codigo_urna"))
        .agg(F.min(sort_key).alias("best"))
        .select("codigo_urna", *(f"best.{name}" for name in location_keys))
    )


def build_section_history(
    registry: DataFrame, keys: Sequence[str] = CONTEST_SECTION_KEYS
) -> DataFrame:
    """Build an SCD Type 2 history of each section's expected machine; ``valid_to`` is null for the current row.

    If a snapshot lists several machines, the highest code is used, so each window partition has one row per snapshot.
    """
    section_window = Window.partitionBy(*keys).orderBy("issued_at")
    return (
        select_complete_rows(registry, *keys, "issued_at", MACHINE_COLUMN)
        .groupBy(*keys, "issued_at")
        .agg(F.max(MACHINE_COLUMN).alias(MACHINE_COLUMN))
        .withColumn(
            "is_change",
            ~col(MACHINE_COLUMN).eqNullSafe(lag(MACHINE_COLUMN).over(section_window)),
        )
        .filter("is_change")
        .select(
            *keys,
            row_number().over(section_window).alias("version"),
            MACHINE_COLUMN,
            col("issued_at").alias("valid_from"),
            lead("issued_at").over(section_window).alias("valid_to"),
        )
    )


def diff_registry_snapshots(registry: DataFrame) -> DataFrame:
    """Return the machines ``added`` to or ``removed`` from each zone between a state's consecutive snapshots."""
    series_keys = ["cd_pleito", "sg_uf"]
    entry_keys = [*ZONE_KEYS, MACHINE_COLUMN]
    entries = checkpoint_dataframe(
        select_complete_rows(
            registry, *series_keys, "issued_at", *entry_keys
        ).distinct()
    )
    snapshot_pairs = (
        entries.select(*series_keys, "issued_at")
        .distinct()
        .withColumn(
            "previous_issued_at",
            lag("issued_at").over(
                Window.partitionBy(*series_keys).orderBy("issued_at")
            ),
        )
        .dropna()
    )
    changes = diff_snapshots(
        entries, snapshot_pairs, series_keys, "issued_at", "previous_issued_at"
    )
    return changes.select(*entries.columns, "change", "previous_issued_at")


def rollup_machine_counts(registry: DataFrame) -> DataFrame:
    """Roll up row and distinct machine counts by contest, state, municipality and zone, across all extracts."""
    levels = ("cd_pleito", "sg_uf", *ZONE_KEYS)
    return rollup_by_depth(
        cast_registry_columns(registry).groupBy(*levels, MACHINE_COLUMN).count(),
        levels,
        F.sum("count").alias("registry_lines"),
        count_distinct(MACHINE_COLUMN).alias("machines"),
    )


def find_multi_zone_machines(registry: DataFrame) -> DataFrame:
    """Find machines assigned to more than one zone in the same snapshot."""
    group_keys = ("cd_pleito", "issued_at", MACHINE_COLUMN)
    return (
        select_complete_rows(registry, *group_keys, *ZONE_KEYS)
        .distinct()
        .groupBy(*group_keys)
        .agg(
            count("*").alias("zones"),
            count_distinct("cd_municipio").alias("municipalities"),
        )
        .filter(col("zones") > 1)
    )


def find_name_variants(registry: DataFrame) -> DataFrame:
    """For municipalities with multiple spellings, return each variant alongside the most frequent one."""
    spelling_counts = materialize_as_parquet(
        select_complete_rows(registry, "cd_municipio", "nm_municipio")
        .groupBy("cd_municipio", "nm_municipio")
        .agg(count("*").alias("registry_lines"))
    )
    most_frequent_names = (
        spelling_counts.groupBy("cd_municipio")
        .agg(
            min_by(
                "nm_municipio", struct(-col("registry_lines"), "nm_municipio")
            ).alias("usual_name"),
            count("*").alias("spellings"),
        )
        .filter(col("spellings") > 1)
    )
    return spelling_counts.join(most_frequent_names.drop("spellings"), "cd_municipio")


def draw_audit_sample(
    registry: DataFrame, machines_per_sample: int = 20, seed: str = "audit"
) -> DataFrame:
    """Sample one in ``machines_per_sample`` machines, rounded up, stratified by contest and municipality.

    Machines with the lowest ``ticket``, the SHA-256 of ``<seed>:<contest>:<machine>``, are selected,
    so the sample is reproducible.
    """
    stratum_keys = ["cd_pleito", "cd_municipio"]
    machines = checkpoint_dataframe(
        select_complete_rows(registry, *stratum_keys, MACHINE_COLUMN)
        .distinct()
        .withColumn(
            "ticket", sha2(concat_ws(":", lit(seed), "cd_pleito", MACHINE_COLUMN), 256)
        )
    )
    stratum_sizes = machines.groupBy(*stratum_keys).agg(count("*").alias("population"))
    return (
        Ordering.sampled(machines, stratum_keys, ["ticket"])
        .with_columns(machines, draw_no=position())
        .withColumn("draw_no", col("draw_no").cast("int"))
        .join(materialize_as_parquet(stratum_sizes), stratum_keys)
        .filter(
            (col("draw_no") - 1).cast("bigint") * machines_per_sample
            < col("population")
        )
    )


def find_swap_groups(registry: DataFrame) -> DataFrame:
    """Group machines into connected components, linking those that were ever assigned to the same section."""
    assignments = materialize_as_parquet(
        select_complete_rows(registry, *SECTION_KEYS, MACHINE_COLUMN).distinct()
    )
    # An edge from each machine to its section's lowest machine code connects the section without generating all pairs.
    sections = materialize_as_parquet(
        assignments.groupBy(*SECTION_KEYS).agg(F.min(MACHINE_COLUMN).alias("group"))
    )
    labels = component_labels(
        assignments.join(sections, list(SECTION_KEYS))
        .select("group", MACHINE_COLUMN)
        .toDF("left", "right")
    )

    section_counts = sections.groupBy(col("group").alias(MACHINE_COLUMN)).agg(
        count("*").alias("sections")
    )
    machines = (
        assignments.select(MACHINE_COLUMN)
        .distinct()
        .join(section_counts, MACHINE_COLUMN, "left")
        .withColumn("group", col(MACHINE_COLUMN))
    )
    members = materialize_as_parquet(relabel(machines, "group", labels))
    groups = members.groupBy("group").agg(
        F.min(MACHINE_COLUMN).alias("group_machine"),
        count("*").alias("machines"),
        F.sum("sections").alias("sections"),
    )
    return (
        members.select(MACHINE_COLUMN, "group")
        .join(materialize_as_parquet(groups), "group")
        .drop("group")
    )
