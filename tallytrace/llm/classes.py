"""Connected components for grouping near duplicates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tallytrace.llm.sizing import join_lookup, num_parts, with_aggregates
from tallytrace.operators.components import component_labels
from tallytrace.storage import materialize_as_parquet


def find_connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return each ``node`` of the integer edges ``(left, right)`` with its component's smallest node as ``label``.

    Tasks first contract bounded batches of edges into star graphs. Edges are not partitioned by key, so
    high-degree nodes cause no skew and input locality is preserved. This resolves most components;
    only stars that share a node are passed to the general iterative algorithm.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += len(batch)
            if num_edges >= edges_per_task:
                yield _contract_to_stars(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield _contract_to_stars(buffer)

    edges = materialize_as_parquet(
        edges.select("left", "right").filter(col("left") != col("right"))
    )
    coalesced = edges.coalesce(num_parts(edges.count(), edges_per_task))
    stars = materialize_as_parquet(
        coalesced.mapInArrow(contract_partition, "node long, centre long")
    )
    nodes = materialize_as_parquet(
        stars.groupBy("node").agg(
            F.min("centre").alias("label"), F.max("centre").alias("highest")
        )
    )
    labels = nodes.drop("highest")
    shared_nodes = nodes.filter(col("label") < col("highest"))
    if shared_nodes.isEmpty():
        return labels

    merged = materialize_as_parquet(
        component_labels(
            stars.join(shared_nodes, "node")
            .select("centre", "label")
            .toDF("left", "right")
        )
    )
    min_labels = with_aggregates(
        merged, "label", F.min("node").alias("smallest")
    ).select("node", "smallest")
    return materialize_as_parquet(
        with_component_label(
            labels,
            "label",
            "label",
            materialize_as_parquet(min_labels.toDF("node", "label")),
        )
    )


def with_component_label(
    df: DataFrame, output_col: str, node_col: str, labels: DataFrame
) -> DataFrame:
    """Add each row's component label as ``output_col``. An isolated node is labelled with its own id."""
    labelled = join_lookup(df, labels.toDF(node_col, "_label"), [node_col], "left")
    return (
        labelled.select(*df.columns, "_label")
        .withColumn(output_col, coalesce("_label", node_col))
        .drop("_label")
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each index pair in place. ``roots`` maps each index to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.stack(
        [np.asarray(column) for column in pa.Table.from_batches(batches).columns]
    )
    nodes, node_idx = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, *node_idx.reshape(endpoints.shape))
    return pa.record_batch({"node": nodes, "centre": nodes[roots]})
