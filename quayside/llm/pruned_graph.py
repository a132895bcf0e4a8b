"""Proximity graph for a single shard, built with the Vamana algorithm (Subramanya et al., 2019).

Points are distinct unit vectors, compared by cosine distance (1 - cosine similarity). Search and pruning
are vectorized, with one array row per query or node. Node lists are padded with -1.
"""

from dataclasses import dataclass

import numpy as np

from quayside.llm.arrays import parent_indices, concat_ranges, runs

_NUM_ENTRY_POINTS = 32
_INSERT_BATCH_SIZE = 256
_PRUNE_BATCH_SIZE = 128
# A beam slot packs the distance bits, node id and an expanded flag into an int64 that sorts by distance.
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass
class PrunedGraph:
    """Graph with one row of out-neighbours per point in ``edges``. Every search starts from all ``entries``."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, max_degree: int, beam_width: int, alpha: float
    ) -> "PrunedGraph":
        """Build the graph by inserting points in random order. Every point is reachable from the entry points."""
        order = np.random.default_rng(0).permutation(len(points))
        graph = cls(points, np.full((len(points), max_degree), -1, np.int32), order[:1])
        num_inserted = 1
        while num_inserted < len(points):
            # Points in the same batch cannot find each other, so keep batches small relative to the graph.
            nodes = order[
                num_inserted : num_inserted
                + min(num_inserted // 8 + 1, _INSERT_BATCH_SIZE)
            ]
            _, visited = graph.search(points[nodes], beam_width)
            graph._prune(nodes, visited, alpha)
            graph._link_back(nodes, alpha)
            num_inserted += len(nodes)
            graph.entries = order[: min(num_inserted, _NUM_ENTRY_POINTS)]
        graph._enter_unreached()
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search, returning the ``beam_width`` nearest nodes found and all expanded nodes for each query."""
        beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
        seen = np.zeros((len(queries), len(self.points) + 1), bool)
        seen[:, -1] = True
        active = np.arange(len(queries))
        frontier = np.tile(self.entries, (len(queries), 1))
        visited = []
        while len(active):
            distances = self._distances(frontier, queries[active])
            slots = distances.view(np.int32).astype(np.int64) << 32 | frontier << 1
            slots[seen[active[:, None], frontier]] = _EMPTY_SLOT
            seen[active[:, None], frontier] = True
            beams[active] = merged = np.sort(np.hstack([beams[active], slots]))[
                :, :beam_width
            ]

            next_slot = (merged & 1).argmin(axis=1)
            has_unexpanded = beams[active, next_slot] & 1 == 0
            active = active[has_unexpanded]
            next_slot = next_slot[has_unexpanded]
            beams[active, next_slot] |= 1
            visited.append(np.full(len(queries), -1))
            visited[-1][active] = _decode_node_ids(beams[active, next_slot])
            frontier = self.edges[visited[-1][active]]
        return _decode_node_ids(beams), np.stack(visited, axis=1)

    def _distances(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        return np.abs(
            1 - (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        )

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray, alpha: float) -> None:
        """Rebuild the nodes' adjacency lists, leaving a third free so that reverse edges rarely trigger pruning."""
        max_neighbours = self.edges.shape[1] - self.edges.shape[1] // 3
        for start in range(0, len(nodes), _PRUNE_BATCH_SIZE):
            batch = slice(start, start + _PRUNE_BATCH_SIZE)
            self._set_edges(
                nodes[batch],
                self._diverse(nodes[batch], candidates[batch], max_neighbours, alpha),
            )

    def _diverse(
        self,
        nodes: np.ndarray,
        candidates: np.ndarray,
        max_neighbours: int,
        alpha: float,
    ) -> np.ndarray:
        """Apply robust pruning: repeatedly select the nearest candidate and skip those closer to it than to the node.

        A second pass fills the remaining slots, skipping only candidates that are closer to a selected neighbour
        by a factor of ``alpha``. The strict pass runs first to preserve edges that leave a tight cluster.
        """
        candidates = candidates[:, (candidates >= 0).any(axis=0)]
        distances = np.where(
            candidates < 0, np.inf, self._distances(candidates, self.points[nodes])
        )
        vectors = self.points[candidates]
        pairwise_distances = 1 - vectors @ np.ascontiguousarray(
            vectors.transpose(0, 2, 1)
        )
        distance_to_selected = np.full(distances.shape, np.inf, np.float32)
        selected = np.full((len(nodes), max_neighbours), -1)
        counts = np.zeros(len(nodes), int)
        # Square alpha because cosine distance is proportional to squared Euclidean distance for unit vectors.
        for factor in (1, alpha**2):
            rows = np.flatnonzero(counts < max_neighbours)
            while len(rows):
                eligible_distances = np.where(
                    factor * distance_to_selected[rows] > distances[rows],
                    distances[rows],
                    np.inf,
                )
                has_candidate = np.isfinite(eligible_distances.min(axis=1))
                rows = rows[has_candidate]
                nearest_idx = eligible_distances.argmin(axis=1)[has_candidate]
                selected[rows, counts[rows]] = candidates[rows, nearest_idx]
                counts[rows] += 1
                distances[rows, nearest_idx] = np.inf
                distance_to_selected[rows] = np.minimum(
                    distance_to_selected[rows], pairwise_distances[rows, nearest_idx]
                )
                rows = rows[counts[rows] < max_neighbours]
        return selected

    def _link_back(self, nodes: np.ndarray, alpha: float) -> None:
        """Add reverse edges for ``nodes``, pruning any target that exceeds the maximum degree."""
        source_idx, edge_idx = np.nonzero(self.edges[nodes] >= 0)
        edge_targets = self.edges[nodes[source_idx], edge_idx]
        order = np.argsort(edge_targets, kind="stable")
        starts, sizes = runs(edge_targets[order])
        targets = edge_targets[order][starts]
        incoming = np.full((len(starts), sizes.max()), -1)
        incoming[parent_indices(sizes), concat_ranges(0, sizes)] = nodes[
            source_idx[order]
        ]
        candidates = np.hstack([self.edges[targets], incoming])
        within_limit = (candidates >= 0).sum(axis=1) <= self.edges.shape[1]
        self._set_edges(targets[within_limit], candidates[within_limit])
        self._prune(targets[~within_limit], candidates[~within_limit], alpha)

    def _set_edges(self, nodes: np.ndarray, neighbours: np.ndarray) -> None:
        neighbours = -np.sort(-neighbours)[:, : self.edges.shape[1]]
        self.edges[nodes] = -1
        self.edges[nodes, : neighbours.shape[1]] = neighbours

    def _enter_unreached(self) -> None:
        """Add entry points until every node is reachable, since pruning can remove a node's last incoming edge."""
        reached = np.append(np.zeros(len(self.points), bool), True)
        frontier = self.entries
        while not reached.all():
            if not len(frontier):
                frontier = reached.argmin(keepdims=True)
                self.entries = np.append(self.entries, frontier)
            reached[frontier] = True
            neighbours = np.unique(self.edges[frontier])
            frontier = neighbours[~reached[neighbours]]


def _decode_node_ids(slots: np.ndarray) -> np.ndarray:
    return np.where(slots == _EMPTY_SLOT, -1, (slots & 0xFFFFFFFF) >> 1)
