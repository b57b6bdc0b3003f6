"""Near-duplicate vector detection by range search in a robust-pruned graph.

1. Deduplicate identical vectors into nodes, and assign each node to a few overlapping cluster shards.
2. Build a graph per shard. Shards too large for one task are split into parts, each with its own graph.
3. Merge each node's adjacency lists across its shards.
4. Within each shard, search every part's merged graph for every member, and verify the candidates.
5. Compare a sample against all nodes by brute force. If recall is too low, retry with a wider search.

Each pair is counted in its lowest-numbered common shard. Tasks emit counts and one link per node, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from tallytrace.llm.arrays import to_list_array, to_matrix, sizes_to_offsets
from tallytrace.llm.classes import (
    find_connected_components,
    union_sets,
    with_component_label,
)
from tallytrace.llm.cluster_shards import ClusterShards, normalize_vectors
from tallytrace.llm.proximity_graph import (
    BLOCK_SIZE,
    ProximityGraph,
    adjacency_matrix,
    pair_cosines,
)
from tallytrace.llm.sizing import (
    explode_range,
    join_lookup,
    sample_by_lowest_hash,
    num_parts,
    salted_join,
    num_tasks,
)
from tallytrace.storage import materialize_as_parquet

# Two hashes that together identify a vector. Adjacency lists use only the first.
_NODE_KEYS = ["node", "node_check"]

# The search also traverses nodes within this multiple of the cosine distance threshold for a link.
_DETOUR_FACTOR = 2

# Upper bound on the rounding error of a cosine similarity, since the search runs in single precision.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class GraphSearchConfig:
    """Index parameters and the minimum measured recall.

    Shards hold ``shard_rows`` nodes on average, and a part holds at most twice that. Centroids are fitted
    on a hash-based sample of ``sample_rows`` nodes, of which ``audit_rows`` are used to measure recall. The
    search runs up to ``attempts`` times, doubling ``overlap``, ``degree`` and ``beam`` on each retry.
    """

    shard_rows: int = 2048
    overlap: int = 3
    degree: int = 12
    beam: int = 16
    alpha: float = 1.2
    sample_rows: int = 16_384
    audit_rows: int = 2048
    min_recall: float = 0.95
    attempts: int = 3

    def widened(self) -> GraphSearchConfig:
        return replace(
            self, overlap=2 * self.overlap, degree=2 * self.degree, beam=2 * self.beam
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    search: GraphSearchConfig = GraphSearchConfig(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row of ``embeddings`` ``(vec_id, embedding)``.

    Pairs found by the search are linked if their double-precision cosine similarity is at least ``min_cosine``.
    ``component_id`` is the smallest id in the connected component, and that id is marked ``kept``. ``audited_recall``
    is the recall measured on the audit sample; the job fails if no attempt reaches ``min_recall``.

    Rows get no links if the id is null, or the vector is null, empty, zero or has a null or non-finite element.
    Vectors of different dimensions are never linked. Duplicate rows are linked to each other, and rows with the
    same id share a component. Other columns are ignored. Empty input gives empty output.
    """
    df = embeddings.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
    df = df.withColumns(
        {name: _fingerprint(seed) for seed, name in enumerate(_NODE_KEYS)}
    )
    nodes = materialize_as_parquet(
        df.filter(col("node").isNotNull())
        .groupBy(*_NODE_KEYS, "vector")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("length", size("vector"))
    )
    matches, recall = _find_links_with_recall_check(nodes, min_cosine, search)

    link_counts = matches.groupBy(*_NODE_KEYS).agg(F.sum("rows").alias("rows"))
    node_stats = nodes.join(link_counts, _NODE_KEYS, "left").select(
        *_NODE_KEYS,
        col("vec_id").alias("first"),
        (col("copies") - 1 + zeroifnull("rows")).alias("n_links"),
    )
    key_counts = nodes.withColumnRenamed("copies", "count")
    df = materialize_as_parquet(
        salted_join(df.drop("vector"), node_stats, _NODE_KEYS, "left", key_counts).drop(
            *_NODE_KEYS
        )
    )
    spanning_edges = (
        matches.select("vec_id", "root")
        .union(df.select("vec_id", "first"))
        .toDF("left", "right")
    )
    return with_component_label(
        df, "component_id", "vec_id", find_connected_components(spanning_edges)
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        "component_id",
        col("vec_id").eqNullSafe(col("component_id")).alias("kept"),
        lit(recall).alias("audited_recall"),
    )


def _fingerprint(seed: int) -> Column:
    """Hash the vector, or return null for an invalid row. Spark orders NaN above infinity, so NaN is rejected too."""
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = size(array_compact("vector")) == size("vector")
    is_valid = (
        col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return when(is_valid, xxhash64(lit(seed), "vector"))


def _find_links_with_recall_check(
    nodes: DataFrame, min_cosine: float, search: GraphSearchConfig
) -> tuple[DataFrame, float]:
    sample = sample_by_lowest_hash(nodes, col("node"), search.sample_rows).toArrow()
    node_count = nodes.count()
    exact_counts = _count_exact_links(nodes, sample[: search.audit_rows], min_cosine)
    for _ in range(search.attempts):
        members = _assign_shards(nodes, node_count, sample, search)
        task_count = num_tasks(node_count * search.overlap, search.shard_rows)
        matches = materialize_as_parquet(
            _search(
                _with_merged_neighbours(members, search, task_count),
                min_cosine,
                search,
                task_count,
            )
        )
        if (recall := _compute_recall(matches, exact_counts)) >= search.min_recall:
            return matches, recall
        search = search.widened()
    raise RuntimeError(
        f"recall stays below {search.min_recall} after {search.attempts} attempts"
    )


def _group_by_dimension(
    nodes: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    return (
        (dim, nodes.filter(pc.field("length") == dim))
        for dim in pc.unique(nodes["length"]).to_pylist()
    )


def _assign_shards(
    nodes: DataFrame, node_count: int, sample: pa.Table, search: GraphSearchConfig
) -> DataFrame:
    """Return one row per node and ``shard`` in its ``shards``, with its ``part`` index and the shard's count of ``parts``."""
    clusters_by_dim = {
        dim: ClusterShards.fitted(
            normalize_vectors(rows["vector"]),
            num_parts(
                node_count * len(rows) // len(sample) * search.overlap,
                search.shard_rows,
            ),
        )
        for dim, rows in _group_by_dimension(sample)
    }

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, rows in (
            group for batch in batches for group in _group_by_dimension(batch)
        ):
            shard_ids = np.zeros((len(rows), 1), np.int64)
            if dim in clusters_by_dim:
                shard_ids = clusters_by_dim[dim].nearest(
                    normalize_vectors(rows["vector"]), search.overlap
                )
            yield rows.append_column(
                "shards",
                to_list_array(
                    shard_ids.ravel(), np.arange(len(rows) + 1) * shard_ids.shape[1]
                ),
            )

    assigned = materialize_as_parquet(
        nodes.mapInArrow(assign_batches, f"{nodes.schema.toDDL()}, shards array<long>")
    )
    members = assigned.withColumn("shard", explode("shards"))
    part_count = ceil(F.count("*") / (2 * search.shard_rows)).alias("parts")
    parts_per_shard = materialize_as_parquet(
        members.groupBy("length", "shard").agg(part_count)
    )
    return join_lookup(members, parts_per_shard, ["length", "shard"]).withColumn(
        "part", pmod("node_check", "parts")
    )


def _with_merged_neighbours(
    members: DataFrame, search: GraphSearchConfig, task_count: int
) -> DataFrame:
    def build_adjacency_lists(part: pa.Table) -> pa.Table:
        part = part.sort_by("node")
        points = normalize_vectors(part["vector"]).astype(np.float32)
        neighbours = ProximityGraph.built(
            points, search.degree, search.beam, search.alpha
        ).neighbours
        is_edge = neighbours >= 0
        adjacency_lists = to_list_array(
            np.asarray(part["node"])[neighbours[is_edge]],
            sizes_to_offsets(is_edge.sum(axis=1)),
        )
        return pa.table({"node": part["node"], "neighbours": adjacency_lists})

    part_keys = ["length", "shard", "part"]
    merged_neighbours = (
        members.select(*part_keys, "node", "vector")
        .repartition(task_count, *part_keys)
        .groupBy(*part_keys)
        .applyInArrow(build_adjacency_lists, "node long, neighbours array<long>")
        .groupBy("node")
        .agg(
            sort_array(array_distinct(flatten(collect_list("neighbours")))).alias(
                "neighbours"
            )
        )
    )
    return members.join(merged_neighbours, "node")


def _search(
    members: DataFrame, min_cosine: float, search: GraphSearchConfig, task_count: int
) -> DataFrame:
    """Return, per node and tile, the counts of linked ``nodes`` and ``rows`` and the ``root`` of its local component."""
    tile_keys = ["length", "shard", "query_part", "graph_part"]
    return (
        members.withColumn("other", explode_range(col("parts")))
        .withColumns(
            {
                "query_part": least("part", "other"),
                "graph_part": greatest("part", "other"),
            }
        )
        .repartition(task_count, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _search_tile(tile, min_cosine, search.beam),
            "node long, node_check long, vec_id long, nodes long, rows long, root long",
        )
    )


def _search_tile(tile: pa.Table, min_cosine: float, beam_width: int) -> pa.Table:
    tile = tile.sort_by("node")
    queries, targets = (
        np.flatnonzero(pc.equal(tile["part"], tile[part_col]))
        for part_col in ("query_part", "graph_part")
    )
    shard = tile["shard"][0].as_py()
    shards = to_matrix(tile["shards"])
    copies = np.asarray(tile["copies"])
    is_link = _find_verified_links(tile, queries, targets, min_cosine, beam_width)

    node_counts = np.zeros(len(tile), np.int64)
    row_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for start in range(0, len(queries), BLOCK_SIZE):
        left, right = np.nonzero(is_link[start : start + BLOCK_SIZE])
        left, right = queries[start + left], targets[right]
        in_lower_shard = (shards[left, :, None] == shards[right, None, :]).any(
            axis=2
        ) & (shards[left] < shard)
        left, right = (
            endpoints[~in_lower_shard.any(axis=1)] for endpoints in (left, right)
        )
        union_sets(roots, left, right)
        for src, dst in ((left, right), (right, left)):
            np.add.at(node_counts, src, 1)
            np.add.at(row_counts, src, copies[dst])
    stats = {
        "nodes": node_counts,
        "rows": row_counts,
        "root": tile["vec_id"].take(roots),
    }
    return pa.table(
        {name: tile[name] for name in (*_NODE_KEYS, "vec_id")} | stats
    ).filter(node_counts > 0)


def _find_verified_links(
    tile: pa.Table,
    queries: np.ndarray,
    targets: np.ndarray,
    min_cosine: float,
    beam_width: int,
) -> np.ndarray:
    """Return a query-by-target mask of verified links. Within one part, a pair found in either direction is set once."""
    is_link = np.zeros((len(queries), len(targets)), bool)
    if not is_link.size:
        return is_link
    points = normalize_vectors(tile["vector"])
    is_same_part = np.array_equal(queries, targets)
    graph = _build_part_graph(tile.take(targets), points[targets])
    for start in range(0, len(queries), BLOCK_SIZE):
        block_f64 = points[queries[start : start + BLOCK_SIZE]]
        block_f32 = block_f64.astype(np.float32)
        seeds, _ = graph.greedy_search(block_f32, beam_width)
        if is_same_part:
            seeds = np.column_stack([seeds, start + np.arange(len(block_f32))])
        query_idx, candidate_idx = graph.expand_range(
            block_f32,
            seeds,
            1 - _DETOUR_FACTOR * (1 - min_cosine) - _ROUNDING_TOLERANCE,
        )
        is_link[start + query_idx, candidate_idx] = (
            pair_cosines(block_f64, points, query_idx, targets[candidate_idx])
            >= min_cosine
        )
    return np.triu(is_link | is_link.T, 1) if is_same_part else is_link


def _build_part_graph(part: pa.Table, points: np.ndarray) -> ProximityGraph:
    """Build the subgraph induced by the part. Edges to outside nodes are traversed in the shard that produced them."""
    adjacency_lists = part["neighbours"].combine_chunks()
    neighbour_idx = pc.index_in(adjacency_lists.flatten(), part["node"])
    sources = np.asarray(
        pc.list_parent_indices(adjacency_lists).filter(neighbour_idx.is_valid())
    )
    neighbours = adjacency_matrix(
        len(part), sources, np.asarray(neighbour_idx.drop_null())
    )
    return ProximityGraph(points.astype(np.float32), neighbours)


def _count_exact_links(
    nodes: DataFrame, audit_sample: pa.Table, min_cosine: float
) -> dict[int, int]:
    """Count each sampled node's links to other nodes by brute force, omitting nodes with none."""
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(
        {
            dim: (np.asarray(rows["node"]), normalize_vectors(rows["vector"]))
            for dim, rows in _group_by_dimension(audit_sample)
        }
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[start : start + 4 * BLOCK_SIZE]
            for batch in batches
            for start in range(0, len(batch), 4 * BLOCK_SIZE)
        )
        for dim, rows in (
            group
            for block in blocks
            for group in _group_by_dimension(block)
            if group[0] in broadcast_sample.value
        ):
            node_ids, points = broadcast_sample.value[dim]
            is_link = points @ normalize_vectors(rows["vector"]).T >= min_cosine
            link_counts = (
                is_link & (node_ids[:, None] != np.asarray(rows["node"]))
            ).sum(axis=1)
            yield pa.record_batch({"node": node_ids, "nodes": link_counts}).filter(
                link_counts > 0
            )

    return dict(
        nodes.mapInArrow(count_links, "node long, nodes long")
        .groupBy("node")
        .agg(F.sum("nodes"))
        .collect()
    )


def _compute_recall(matches: DataFrame, exact_counts: dict[int, int]) -> float:
    """Return the lower of overall recall and mean per-node recall, so that large groups cannot dominate."""
    if not exact_counts:
        return 1.0
    found_counts = dict(
        matches.filter(col("node").isin(list(exact_counts)))
        .groupBy("node")
        .agg(F.sum("nodes"))
        .collect()
    )
    hits, expected = np.array(
        [(found_counts.get(node, 0), count) for node, count in exact_counts.items()]
    ).T
    return float(min(hits.sum() / expected.sum(), (hits / expected).mean()))
