"""A flat, robust-pruned graph over the unit vectors of a single task (Vamana; Subramanya et al., 2019).

Adjacency lists are stored as the rows of a matrix, padded with ``NO_NODE``. Each step is vectorized
over a batch of points.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallytrace.llm.arrays import positions_within_runs, find_run_starts

NO_NODE = -1

# Number of points inserted or queried per batch.
BLOCK_SIZE = 256


@dataclass(frozen=True)
class ProximityGraph:
    points: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def built(
        cls, points: np.ndarray, degree: int, beam: int, alpha: float
    ) -> ProximityGraph:
        """Build the graph by starting from the medoid and inserting the other points in batches of doubling size.

        Each new point selects up to ``degree`` neighbours from the nodes its search expanded and the other
        points in its batch. Those neighbours get reverse edges, and are re-pruned once they exceed
        ``2 * degree`` edges.
        """
        graph = cls(points, np.full((len(points), 2 * degree), NO_NODE))
        pending = np.delete(np.arange(len(points)), graph.medoid())
        while len(pending):
            batch, pending = np.split(
                pending, [min(len(points) - len(pending), BLOCK_SIZE)]
            )
            _, expanded = graph.greedy_search(points[batch], beam)
            batch_neighbours = batch[
                np.argsort(-points[batch] @ points[batch].T, axis=1)[
                    :, : degree // 4 + 2
                ]
            ]
            graph.neighbours[batch, :degree] = graph._pruned(
                batch, np.hstack([expanded, batch_neighbours]), degree, alpha
            )
            graph._link_back(batch, degree, alpha)
        return graph

    def medoid(self) -> int:
        return int(np.argmax(self.points @ self.points.mean(axis=0)))

    def greedy_search(
        self, queries: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search from the medoid, returning each query's ``beam`` nearest nodes and the nodes expanded."""
        nodes = np.full((len(queries), beam), NO_NODE)
        nodes[:, 0] = self.medoid()
        cosines = self._cosines(queries, nodes)
        is_open = nodes != NO_NODE
        seen = self._marked(nodes)
        expanded = []
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            best = np.where(is_open[active], cosines[active], -np.inf).argmax(axis=1)
            is_open[active, best] = False
            expanded.append(np.full(len(queries), NO_NODE))
            expanded[-1][active] = nodes[active, best]

            candidates = self.neighbours[nodes[active, best]]
            candidates[seen[active[:, None], candidates]] = NO_NODE
            seen[active[:, None], candidates] = True
            merged = np.hstack(
                [cosines[active], self._cosines(queries[active], candidates)]
            )
            top_indices = (
                np.arange(len(active))[:, None],
                np.argpartition(-merged, beam - 1, axis=1)[:, :beam],
            )
            cosines[active] = merged[top_indices]
            nodes[active] = np.hstack([nodes[active], candidates])[top_indices]
            is_open[active] = np.hstack([is_open[active], candidates != NO_NODE])[
                top_indices
            ]
        return nodes, np.stack(expanded, axis=1)

    def expand_range(
        self, queries: np.ndarray, start_nodes: np.ndarray, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, node) pairs reachable from ``start_nodes`` along paths whose nodes all meet ``min_cosine``.

        There is no beam limit, so a query finds every member of a large near-duplicate cluster. Edges are
        treated as undirected, because pruning leaves most of such a cluster pointing at a few nodes that
        cannot point back.
        """
        frontier = seen = np.ascontiguousarray(self._marked(start_nodes)[:, :NO_NODE].T)
        in_range = np.zeros_like(seen)
        while frontier.any():
            nodes, rows = np.nonzero(frontier)
            in_range[nodes, rows] = (
                pair_cosines(queries, self.points, rows, nodes) >= min_cosine
            )
            frontier = self._adjacent_to(in_range) & ~seen
            seen = seen | frontier
        return np.nonzero(in_range)[::-1]

    def _adjacent_to(self, mask: np.ndarray) -> np.ndarray:
        """Propagate each node's row of ``mask`` along its edges, 64 bits at a time."""
        adjacent, offsets = self._undirected
        words = np.packbits(
            np.pad(mask, [(0, 0), (0, -mask.shape[1] % 64)]), axis=1
        ).view(np.uint64)
        reached = np.bitwise_or.reduceat(words.take(adjacent, axis=0), offsets)
        return np.unpackbits(reached.view(np.uint8), axis=1, count=mask.shape[1]).view(
            bool
        )

    @cached_property
    def _undirected(self) -> tuple[np.ndarray, np.ndarray]:
        """The flattened undirected adjacency lists, including self-loops, and each node's start offset."""
        sources, positions = np.nonzero(self.neighbours != NO_NODE)
        targets = self.neighbours[sources, positions]
        all_nodes = np.arange(len(self.points))
        src = np.concatenate([sources, targets, all_nodes])
        dst = np.concatenate([targets, sources, all_nodes])
        order = np.argsort(src)
        return dst[order], find_run_starts(src[order])

    def _marked(self, nodes: np.ndarray) -> np.ndarray:
        """Return a membership mask for each row of ``nodes``, with an extra last column for ``NO_NODE``."""
        mask = np.zeros((len(nodes), len(self.points) + 1), bool)
        np.put_along_axis(mask, nodes, True, axis=1)
        return mask

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, cosines)

    def _pruned(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> np.ndarray:
        """Select up to ``degree`` neighbours per node using robust pruning.

        Candidates are visited nearest first. Each selected candidate prunes those that are ``alpha``
        times closer to it than to the node.
        """
        candidates = _deduplicate_neighbours(
            np.where(candidates == nodes[:, None], NO_NODE, candidates)
        )
        cosines = self._cosines(self.points[nodes], candidates)
        nearest_first = np.arange(len(nodes))[:, None], np.argsort(-cosines, axis=1)
        candidates = candidates[nearest_first]
        distances = 1 - cosines[nearest_first]
        vectors = self.points[candidates]
        occludes = (
            alpha * (1 - vectors @ vectors.transpose(0, 2, 1)) < distances[:, None, :]
        )

        is_selected = candidates != NO_NODE
        for rank in range(candidates.shape[1]):
            is_selected[:, rank + 1 :] &= ~(
                is_selected[:, rank, None] & occludes[:, rank, rank + 1 :]
            )
        rows, positions = np.nonzero(
            is_selected & (is_selected.cumsum(axis=1) <= degree)
        )
        return adjacency_matrix(len(nodes), rows, candidates[rows, positions], degree)

    def _link_back(self, new_nodes: np.ndarray, degree: int, alpha: float) -> None:
        rows, positions = np.nonzero(self.neighbours[new_nodes] != NO_NODE)
        targets, target_rows = np.unique(
            self.neighbours[new_nodes[rows], positions], return_inverse=True
        )
        incoming = adjacency_matrix(len(targets), target_rows, new_nodes[rows])
        adjacency = _deduplicate_neighbours(
            np.hstack([self.neighbours[targets], incoming])
        )
        needs_pruning = adjacency[:, 2 * degree] != NO_NODE
        pruned = self._pruned(
            targets[needs_pruning], adjacency[needs_pruning], degree, alpha
        )
        adjacency[needs_pruning] = NO_NODE
        adjacency[needs_pruning, :degree] = pruned
        self.neighbours[targets] = adjacency[:, : 2 * degree]


def adjacency_matrix(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray, min_width: int = 1
) -> np.ndarray:
    """Convert an edge list to a matrix with one row of targets per source node, padded with ``NO_NODE``."""
    order = np.argsort(sources, kind="stable")
    positions = positions_within_runs(sources[order])
    matrix = np.full((num_nodes, positions.max(initial=min_width - 1) + 1), NO_NODE)
    matrix[sources[order], positions] = targets[order]
    return matrix


def pair_cosines(
    queries: np.ndarray, points: np.ndarray, rows: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each (row, node) pair, using one matrix product over the referenced vectors."""
    row_mask = np.zeros(len(queries), bool)
    node_mask = np.zeros(len(points), bool)
    row_mask[rows] = node_mask[nodes] = True
    return (queries[row_mask] @ points[node_mask].T)[
        row_mask.cumsum()[rows] - 1, node_mask.cumsum()[nodes] - 1
    ]


def _deduplicate_neighbours(adjacency: np.ndarray) -> np.ndarray:
    """Remove duplicate nodes from each row and move the padding to the end."""
    adjacency = np.sort(adjacency, axis=1)
    adjacency[:, 1:][adjacency[:, 1:] == adjacency[:, :-1]] = NO_NODE
    return np.sort(adjacency, axis=1)[:, ::-1]
