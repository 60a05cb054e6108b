"""A hierarchical navigable small-world (HNSW) graph over the unit vectors of one shard.

Based on Malkov and Yashunin (2018). Inserts and searches are batched so that NumPy can vectorize
them. Nodes must be in random order, because each layer is a prefix of the layer below.
"""

from __future__ import annotations

import numpy as np

from cardrisk.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    run_lengths,
)

BATCH_SIZE = 256
NO_NODE = -1

_UPPER_LAYER_BEAM_WIDTH = 2
_PAIR_BATCH_SIZE = 1 << 13


def paired_dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
):
    """Return the dot product of ``left[left_idx[n]]`` and ``right[right_idx[n]]`` for each n."""
    products = np.empty(len(left_idx), left.dtype)
    for start in range(0, len(left_idx), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        products[batch] = np.einsum(
            "nd,nd->n", left[left_idx[batch]], right[right_idx[batch]]
        )
    return products


class HnswGraph:
    """An HNSW index. ``layers`` holds NO_NODE-padded adjacency lists, bottom layer first."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.size, self.layers = len(vectors), layers
        # Append a padding row for NO_NODE (-1) to index.
        self._vectors = np.vstack([vectors, np.zeros(vectors.shape[1])]).astype(
            np.float32
        )
        self._adjacency = None

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build a graph with ``degree`` neighbours per node, or up to double in the bottom layer."""
        layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
        while len(layers[-1]) >= 2 * degree:
            layers.append(
                np.full((len(layers[-1]) // degree, degree), NO_NODE, np.int32)
            )
        graph = cls(vectors, layers)
        for start in range(0, len(vectors), BATCH_SIZE):
            graph._insert(
                np.arange(start, min(start + BATCH_SIZE, len(vectors))), degree, beam
            )
        return graph

    def within(
        self, queries: np.ndarray, min_cosine: float, beam: int, seed_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Range search: return the query and node indices found with cosine >= ``min_cosine``.

        The search descends the layers, then expands breadth-first from every hit and from each
        query's entry in ``seed_nodes``, so the beam width doesn't limit the number of hits. A beam
        at least as wide as the graph makes the search exhaustive.
        """
        queries = queries.astype(np.float32)
        is_candidate = np.full((len(queries), self.size + 1), beam >= self.size)
        if beam < self.size:
            nearest = np.zeros((len(queries), 1), np.int32)
            for level, layer in reversed(list(enumerate(self.layers))):
                nearest = self._search(
                    queries, nearest, layer, _UPPER_LAYER_BEAM_WIDTH if level else beam
                )
            np.put_along_axis(
                is_candidate, np.column_stack([nearest, seed_nodes]), True, axis=1
            )
        offsets, neighbours = self._both_ways()
        visited = np.zeros_like(is_candidate)
        hits = np.zeros_like(is_candidate)
        visited[:, NO_NODE] = True
        while len(frontier := np.flatnonzero(is_candidate & ~visited)):
            visited |= is_candidate
            query_idx, node_idx = np.divmod(frontier, self.size + 1)
            is_hit = (
                paired_dot_products(queries, query_idx, self._vectors, node_idx)
                >= min_cosine
            )
            query_idx = query_idx[is_hit]
            node_idx = node_idx[is_hit]
            hits[query_idx, node_idx] = True
            for start in range(0, len(node_idx), _PAIR_BATCH_SIZE):
                batch = slice(start, start + _PAIR_BATCH_SIZE)
                degrees = offsets[node_idx[batch] + 1] - offsets[node_idx[batch]]
                adjacent = neighbours[concat_ranges(offsets[node_idx[batch]], degrees)]
                is_candidate[np.repeat(query_idx[batch], degrees), adjacent] = True
        return np.nonzero(hits)

    def _both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bottom layer as undirected CSR adjacency, so that every node is reachable."""
        if self._adjacency is None:
            source, slot = np.nonzero(self.layers[0] != NO_NODE)
            target = self.layers[0][source, slot].astype(np.int64)
            edges = np.union1d(source * self.size + target, target * self.size + source)
            node, neighbour = np.divmod(edges, self.size)
            self._adjacency = (
                counts_to_offsets(np.bincount(node, minlength=self.size)),
                neighbour,
            )
        return self._adjacency

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = (self._vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, products)

    def _search(
        self, queries: np.ndarray, candidates: np.ndarray, layer: np.ndarray, beam: int
    ):
        """Search one layer best-first from ``candidates``. Return the ``beam`` nearest, sorted."""
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), self.size + 1), bool)
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        unexpanded = np.zeros(nodes.shape, bool)
        while len(active):
            new_nodes = np.where(
                visited[active[:, None], candidates], NO_NODE, candidates
            )
            visited[active[:, None], candidates] = True
            new_scores = self._cosines(queries[active], new_nodes)
            top_idx = np.argsort(-np.hstack([scores[active], new_scores]), axis=1)[
                :, :beam
            ]
            top_idx += np.arange(len(active))[:, None] * (beam + new_nodes.shape[1])
            for state, new in (
                (scores, new_scores),
                (nodes, new_nodes),
                (unexpanded, new_nodes != NO_NODE),
            ):
                state[active] = np.hstack([state[active], new]).take(top_idx)
            active = active[unexpanded[active].any(axis=1)]
            slot = unexpanded[active].argmax(axis=1)
            unexpanded[active, slot] = False
            candidates = layer[nodes[active, slot]]
        return nodes

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        queries = self._vectors[batch]
        nearest = np.full((len(batch), 1), 0 if batch[0] else NO_NODE, np.int32)
        for layer in reversed(self.layers):
            new_nodes = batch[batch < len(layer)]
            nearest = self._search(
                queries,
                nearest,
                layer,
                beam if len(new_nodes) else _UPPER_LAYER_BEAM_WIDTH,
            )
            if len(new_nodes):
                # The batch isn't in the graph yet, so compare its nodes pairwise.
                pairwise = queries[: len(new_nodes)] @ queries[: len(new_nodes)].T
                np.fill_diagonal(pairwise, np.inf)
                batch_nearest = new_nodes[
                    np.argsort(-pairwise, axis=1)[:, 1 : degree + 1]
                ]
                neighbours = self._select(
                    new_nodes,
                    np.hstack([nearest[: len(new_nodes)], batch_nearest]),
                    degree,
                )
                layer[new_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(layer, new_nodes, neighbours, degree)

    def _link_back(
        self,
        layer: np.ndarray,
        new_nodes: np.ndarray,
        neighbours: np.ndarray,
        degree: int,
    ):
        source = np.repeat(new_nodes, neighbours.shape[1])
        target = neighbours.ravel()
        is_missing = (layer[target] != source[:, None]).all(axis=1)
        missing = np.flatnonzero(is_missing & (target != NO_NODE))
        missing = missing[np.argsort(target[missing], kind="stable")]
        source, target = source[missing], target[missing]
        is_run_start = run_start_mask(target)
        nodes = target[is_run_start]
        rank = concat_ranges(0, run_lengths(is_run_start))
        max_degree = layer.shape[1]
        incoming = np.full((len(nodes), degree), NO_NODE, np.int32)
        incoming[np.cumsum(is_run_start) - 1, rank % degree] = source
        candidates = -np.sort(-np.hstack([layer[nodes], incoming]), axis=1)
        layer[nodes] = candidates[:, :max_degree]
        overflowing = np.flatnonzero(candidates[:, max_degree] != NO_NODE)
        for start in range(0, len(overflowing), BATCH_SIZE):
            batch = overflowing[start : start + BATCH_SIZE]
            layer[nodes[batch]] = self._select(
                nodes[batch], candidates[batch], max_degree
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select up to ``limit`` neighbours per node with the HNSW diversity heuristic.

        Candidates nearer to the node than to any already selected neighbour come first. Remaining
        slots are filled with the nearest pruned candidates.
        """
        cosines = self._cosines(self._vectors[nodes], candidates)
        order = np.argsort(-cosines, axis=1)
        candidates, cosines = (
            np.take_along_axis(array, order, axis=1) for array in (candidates, cosines)
        )
        vectors = self._vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        pruned = candidates == NO_NODE
        for slot in range(candidates.shape[1] - 1):
            pruned[:, slot + 1 :] |= (
                dominates[:, slot, slot + 1 :] & ~pruned[:, slot, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(pruned, kind="stable")[:, :limit], axis=1
        )
