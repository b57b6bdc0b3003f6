"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration labels every node with the lowest-hash node within two hops and drops edges whose
endpoints share a label. The graph shrinks by a constant factor per iteration regardless of topology:
a long chain takes O(log n) iterations, and a hub takes one without collecting its edges in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tallytrace.storage import materialize_as_parquet


def component_labels(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each ``node`` linked to another node by the ``(left, right)`` edges.

    The label is a node of the component. Two nodes share a label if and only if a path connects them.
    """
    contractions = []
    remaining_edges = _normalize_edges(edges)
    while not remaining_edges.isEmpty():
        contractions.append(
            _compute_contraction_labels(remaining_edges, seed=len(contractions))
        )
        remaining_edges = _normalize_edges(
            relabel(
                relabel(remaining_edges, "left", contractions[-1]),
                "right",
                contractions[-1],
            )
        )

    labels = remaining_edges.toDF("node", "label")
    for contraction in reversed(contractions):
        labels = relabel(contraction, "label", labels)
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in a column with their labels. Nodes without a label are unchanged."""
    lookup = labels.select(col("node").alias(column), col("label").alias("_label"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    return materialize_as_parquet(
        ordered.filter(col("left") != col("right")).distinct()
    )


def _compute_contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = array("left", "right")
    neighbours = edges.select(
        explode(endpoints).alias("node"), endpoints.alias("ends")
    ).withColumn("label", explode("ends"))
    min_hash_label = min_by("label", xxhash64("label", lit(seed))).alias("label")
    one_hop_labels = neighbours.groupBy("node").agg(min_hash_label)
    return materialize_as_parquet(
        relabel(neighbours, "label", one_hop_labels).groupBy("node").agg(min_hash_label)
    )
