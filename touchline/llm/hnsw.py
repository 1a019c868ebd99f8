"""Hierarchical navigable small-world (HNSW) graph for a single shard (Malkov and Yashunin, 2018).

Points are expected in random order. Each layer holds a prefix of them that is ``degree`` times smaller
than the layer below. Insertions and queries are batched so that every step is vectorized.
"""

from dataclasses import dataclass

import numpy as np

from touchline.llm.ragged import lengths_to_offsets, get_parent_indices_and_positions

NO_NODE = -1

_SEARCH_BATCH_SIZE = 256


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    diffs = left - right
    return np.einsum("...i,...i->...", diffs, diffs)


def _select_k_nearest(
    k: int, distances: np.ndarray, *aligned_arrays: np.ndarray
) -> list[np.ndarray]:
    order = np.argsort(distances, axis=1, kind="stable")[:, :k]
    order += np.arange(len(order))[:, None] * distances.shape[1]
    return [values.take(order) for values in (distances, *aligned_arrays)]


def _beam_search(
    points: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_nodes: np.ndarray,
    beam_width: int,
):
    """Search one layer and return each query's top ``beam_width`` squared distances and nodes, nearest first."""
    nodes = np.full((len(queries), beam_width), NO_NODE)
    distances = np.full((len(queries), beam_width), np.inf)
    nodes[:, 0], distances[:, 0] = entry_nodes, _squared_distances(
        points[entry_nodes], queries
    )
    unvisited = nodes != NO_NODE
    seen = np.zeros((len(queries), len(links) + 1), bool)
    seen[:, NO_NODE] = seen[np.arange(len(queries)), entry_nodes] = True
    while len(rows := np.flatnonzero(unvisited.any(axis=1))):
        nearest = unvisited[rows].argmax(axis=1)
        unvisited[rows, nearest] = False
        neighbours = links[nodes[rows, nearest]]
        is_new = ~seen[rows[:, None], neighbours]
        query_idx = np.repeat(rows, is_new.sum(axis=1))
        new_nodes = neighbours[is_new]
        seen[query_idx, new_nodes] = True
        new_distances = np.full(neighbours.shape, np.inf)
        new_distances[is_new] = _squared_distances(
            points.take(new_nodes, axis=0), queries.take(query_idx, axis=0)
        )
        merged = map(
            np.hstack,
            (
                (distances[rows], new_distances),
                (nodes[rows], neighbours),
                (unvisited[rows], is_new),
            ),
        )
        distances[rows], nodes[rows], unvisited[rows] = _select_k_nearest(
            beam_width, *merged
        )
    return distances, nodes


def _select_diverse_neighbours(
    points: np.ndarray, centres: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Select up to ``k`` neighbours per centre using the HNSW diversity heuristic.

    Prefer candidates closer to the centre than to any selected neighbour, then fill with the nearest pruned ones.
    """
    diffs = points[candidates] - points[centres][:, None]
    distances = np.where(
        candidates == NO_NODE, np.inf, np.einsum("bci,bci->bc", diffs, diffs)
    )
    dot_products = diffs @ diffs.transpose(0, 2, 1)
    rows = np.arange(len(centres))
    is_pruned = candidates == NO_NODE
    for nearest in np.argsort(distances, axis=1, kind="stable").T:
        is_selected = ~is_pruned[rows, nearest]
        is_pruned |= is_selected[:, None] & (
            2 * dot_products[rows, nearest] > distances[rows, nearest][:, None]
        )
        is_pruned[rows, nearest] = ~is_selected
    return np.take_along_axis(
        candidates, np.lexsort((distances, is_pruned))[:, :k], axis=1
    )


def _add_reverse_links(
    points: np.ndarray, links: np.ndarray, sources: np.ndarray, neighbours: np.ndarray
) -> None:
    """Add the reverse of each new link and prune adjacency lists that exceed the maximum degree."""
    row, column = np.nonzero(neighbours != NO_NODE)
    order = np.argsort(neighbours[row, column], kind="stable")
    targets, new_link_counts = np.unique(neighbours[row, column], return_counts=True)
    degrees = (links[targets] != NO_NODE).sum(axis=1)
    max_degree = links.shape[1]
    padded_links = np.hstack(
        [links[targets], np.full((len(targets), new_link_counts.max()), NO_NODE)]
    )
    target_idx, position = get_parent_indices_and_positions(new_link_counts)
    padded_links[target_idx, degrees[target_idx] + position] = sources[row[order]]
    links[targets] = padded_links[:, :max_degree]

    new_degrees = degrees + new_link_counts
    overflow_rows = np.argsort(new_degrees, kind="stable")[
        np.count_nonzero(new_degrees <= max_degree) :
    ]
    for start in range(0, len(overflow_rows), _SEARCH_BATCH_SIZE):
        rows = overflow_rows[start : start + _SEARCH_BATCH_SIZE]
        links[targets[rows]] = _select_diverse_neighbours(
            points,
            targets[rows],
            padded_links[rows, : new_degrees[rows].max()],
            max_degree,
        )


@dataclass(frozen=True, eq=False)
class Graph:
    """HNSW graph of distinct points, with one array of adjacency lists per layer, bottom layer first."""

    points: np.ndarray
    layers: tuple[np.ndarray, ...]

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam_width: int) -> "Graph":
        """Build the graph from the top layer down. Bottom-layer nodes have up to ``2 * degree`` neighbours."""
        layer_sizes = [len(points)]
        while layer_sizes[-1] >= 2 * degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        graph = cls(points, ())
        for size in reversed(layer_sizes):
            max_degree = 2 * degree if size == len(points) else degree
            graph = cls(
                points,
                (
                    graph._layer_below(size, max_degree, degree, beam_width),
                    *graph.layers,
                ),
            )
        return graph

    def _layer_below(
        self, size: int, max_degree: int, degree: int, beam_width: int
    ) -> np.ndarray:
        links = np.full((size, max_degree), NO_NODE)
        num_inserted = 1
        while num_inserted < size:
            batch = np.arange(
                num_inserted,
                min(
                    num_inserted + min(num_inserted // 4 + 1, _SEARCH_BATCH_SIZE), size
                ),
            )
            batch_points = self.points[batch]
            upper_nodes_inserted = self.layers and num_inserted >= len(self.layers[0])
            entry_nodes = self._descend(
                batch_points, self.layers if upper_nodes_inserted else ()
            )
            distances, nodes = _beam_search(
                self.points, links, batch_points, entry_nodes, beam_width
            )

            # The batch is not in the graph yet, so add its earlier points as candidates directly.
            diffs = batch_points - batch_points[0]
            squared_norms = np.einsum("bi,bi->b", diffs, diffs)
            is_earlier = batch < batch[:, None]
            batch_distances = np.where(
                is_earlier,
                squared_norms[:, None] + squared_norms - 2 * diffs @ diffs.T,
                np.inf,
            )
            candidate_pool = np.hstack([nodes, np.where(is_earlier, batch, NO_NODE)])
            _, candidates = _select_k_nearest(
                beam_width, np.hstack([distances, batch_distances]), candidate_pool
            )
            neighbours = _select_diverse_neighbours(
                self.points, batch, candidates, degree
            )
            links[batch, : neighbours.shape[1]] = neighbours
            _add_reverse_links(self.points, links, batch, neighbours)
            num_inserted += len(batch)
        return links

    def _descend(
        self, queries: np.ndarray, layers: tuple[np.ndarray, ...]
    ) -> np.ndarray:
        entry_nodes = np.zeros(len(queries), np.int64)
        for links in reversed(layers):
            entry_nodes = _beam_search(self.points, links, queries, entry_nodes, 1)[1][
                :, 0
            ]
        return entry_nodes

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return squared distances and indices of up to ``beam_width`` approximate neighbours per query, nearest first."""
        return _beam_search(
            self.points,
            self.layers[0],
            queries,
            self._descend(queries, self.layers[1:]),
            beam_width,
        )

    def flattened(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each point's neighbours, bottom layer first, and the per-point offsets into it."""
        sources = np.concatenate(
            [np.repeat(np.arange(len(links)), links.shape[1]) for links in self.layers]
        )
        neighbours = np.concatenate([links.reshape(-1) for links in self.layers])
        return neighbours[np.argsort(sources, kind="stable")], lengths_to_offsets(
            np.bincount(sources)
        )

    @classmethod
    def from_flat(
        cls, points: np.ndarray, neighbours: np.ndarray, offsets: np.ndarray
    ) -> "Graph":
        """Reconstruct a graph from the output of :meth:`flattened`."""
        lengths, layers, start = np.diff(offsets), [], 0
        for stop in np.unique(lengths).tolist():
            layers.append(
                neighbours[
                    offsets[:-1][lengths >= stop, None] + np.arange(start, stop)
                ].astype(np.int64)
            )
            start = stop
        return cls(points, tuple(layers))
