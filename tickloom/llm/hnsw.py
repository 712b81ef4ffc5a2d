"""Hierarchical navigable small world (HNSW) index over unit vectors (Malkov and Yashunin, 2018).

Searches and inserts are batched so that they can be vectorised with NumPy. The input vectors must
be shuffled, because each layer holds a prefix of the nodes in the layer below.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

NEW_LINKS = 16
MAX_LINKS = 2 * NEW_LINKS
BUILD_BEAM_WIDTH = 48
NO_NODE = -1

_BATCH_SIZE = 256


@dataclass(frozen=True)
class Graph:
    """HNSW graph of float32 `vectors`, with adjacency lists for each layer, top layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Build the index top-down. Each layer copies and is searched via the one above it."""
        sizes = [len(vectors)]
        while sizes[0] > NEW_LINKS:
            sizes.insert(0, sizes[0] // NEW_LINKS)
        graph = cls(vectors, [])
        links = np.empty((0, MAX_LINKS), np.int32)
        n_inserted = 1
        for size in sizes:
            links = np.pad(
                links, ((0, size - len(links)), (0, 0)), constant_values=NO_NODE
            )
            graph.layers.append(links)
            while n_inserted < size:
                end = min(size, 2 * n_inserted, n_inserted + _BATCH_SIZE)
                graph._insert(np.arange(n_inserted, end))
                n_inserted = end
        return graph

    def search(
        self, queries: np.ndarray, beam: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of query indices, the `beam` nearest nodes found, and their cosines."""
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            nodes = np.zeros((len(batch), 1), np.int32)
            for links in self.layers:
                width = beam if links is self.layers[-1] else 1
                nodes, cosines = self._walk(links, batch, nodes[:, 0], width)
            yield start + np.arange(len(batch)), nodes, cosines

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, cosines)

    def _walk(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first beam search on one layer until every node in each beam is expanded."""
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        nodes[:, 0] = entry_points
        cosines = self._cosines(queries, nodes)
        rows = np.arange(len(queries))
        visited, expanded = np.zeros((2, len(queries), len(links) + 1), bool)
        visited[rows, entry_points] = expanded[:, NO_NODE] = True
        while (pending := ~expanded[rows[:, None], nodes[rows]]).any():
            rows = rows[pending.any(axis=1)]
            pending = pending[pending.any(axis=1)]
            current = nodes[rows, pending.argmax(axis=1)]
            unvisited = np.where(
                visited[rows[:, None], links[current]], NO_NODE, links[current]
            )
            visited[rows[:, None], unvisited] = expanded[rows, current] = True
            nodes[rows], cosines[rows] = _select_top_k(
                np.hstack([nodes[rows], unvisited]),
                np.hstack([cosines[rows], self._cosines(queries[rows], unvisited)]),
                beam,
            )
        return nodes, cosines

    def _insert(self, new_nodes: np.ndarray) -> None:
        """Link new nodes bidirectionally to neighbours in the graph or earlier in the batch."""
        links = self.layers[-1]
        vectors = self.vectors[new_nodes]
        ((_, nearest, cosines),) = self.search(vectors, BUILD_BEAM_WIDTH)
        is_earlier = new_nodes < new_nodes[:, None]
        candidates, _ = _select_top_k(
            np.hstack([nearest, np.where(is_earlier, new_nodes, NO_NODE)]),
            np.hstack([cosines, np.where(is_earlier, vectors @ vectors.T, -np.inf)]),
            BUILD_BEAM_WIDTH,
        )
        links[new_nodes, :NEW_LINKS] = neighbours = self._diverse(
            new_nodes, candidates, NEW_LINKS
        )

        # Add at most NEW_LINKS reverse links per target, preferring sources that rank it highest.
        ranks, sources = np.nonzero(neighbours.T != NO_NODE)
        order = np.argsort(neighbours[sources, ranks], kind="stable")
        targets, counts = np.unique(neighbours[sources, ranks], return_counts=True)
        reverse_links = np.full((len(targets), counts.max()), NO_NODE, np.int32)
        reverse_links[np.arange(counts.max()) < counts[:, None]] = new_nodes[
            sources[order]
        ]
        merged = -np.sort(
            -np.hstack([links[targets], reverse_links[:, :NEW_LINKS]]), axis=1
        )
        links[targets] = merged[:, :MAX_LINKS]
        to_prune = np.flatnonzero(merged[:, MAX_LINKS] != NO_NODE)
        for batch in np.split(to_prune, range(_BATCH_SIZE, len(to_prune), _BATCH_SIZE)):
            links[targets[batch]] = self._diverse(
                targets[batch], merged[batch], MAX_LINKS
            )

    def _diverse(
        self, base_nodes: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        """Select `k` neighbours per base node with the HNSW diversity heuristic.

        Candidates are preferred if they are closer to the base node than to any candidate already
        preferred. The others fill any remaining slots.
        """
        cosines = self._cosines(self.vectors[base_nodes], candidates)
        candidates, cosines = _select_top_k(candidates, cosines, candidates.shape[1])
        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) >= cosines[:, None, :]
        pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1]):
            pruned[:, rank + 1 :] |= dominates[:, rank, rank + 1 :] & ~pruned[:, [rank]]
        selected = np.argsort(pruned, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(candidates, selected, axis=1)


def _select_top_k(
    nodes: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-cosines, axis=1)[:, :k]
    return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(
        cosines, order, axis=1
    )
