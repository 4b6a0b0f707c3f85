"""Hierarchical navigable small-world (HNSW) graph for a single shard (Malkov and Yashunin, 2018).

Nodes arrive in random order, so each layer is simply a prefix of the layer below. Searches and insertions are
batched so that they run as vectorized array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from matinee.llm.batches import sizes_to_offsets, slice_by_size

NO_NODE = -1
NODES_PER_BATCH = 512
PAIRS_PER_STEP = 1 << 16
# Random links per node that are never pruned. They let a search escape a large cluster of near-duplicates.
LONG_RANGE_LINKS = 2
MAX_CANDIDATES = 48


def layer_sizes(n_nodes: int, degree: int) -> list[int]:
    """Return the number of nodes in each layer, bottom layer first."""
    sizes = [n_nodes]
    while sizes[-1] > degree:
        sizes.append(-(-sizes[-1] // (degree // 2)))
    return sizes


class HnswGraph:
    """HNSW index over unit `vectors`. Each of the `layers`, bottom first, has one row of neighbours per node."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build the graph in batches. A batch at most doubles the graph and never crosses a layer boundary."""
        sizes = layer_sizes(len(vectors), degree)
        rng = np.random.default_rng(0)
        graph = cls(
            vectors,
            [
                np.full((size, degree + LONG_RANGE_LINKS), NO_NODE, np.int32)
                for size in sizes
            ],
        )
        start = 1
        while start < len(vectors):
            stop = min(
                2 * start,
                start + NODES_PER_BATCH,
                *(size for size in sizes if size > start),
            )
            graph._insert(np.arange(start, stop), degree, beam, rng)
            start = stop
        return graph

    def within(
        self, queries: np.ndarray, threshold: float, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run a range search, yielding batches of unique (query, node) pairs with similarity of at least `threshold`.

        Each beam search match is expanded along links in both directions while the nodes still meet the threshold,
        so the beam width does not cap the number of results. A beam as wide as the graph falls back to brute force.
        """
        if beam >= len(self.vectors):
            for query_idx, similarities in enumerate(queries @ self.vectors.T):
                if len(nodes := np.flatnonzero(similarities >= threshold)):
                    yield np.full(len(nodes), query_idx), nodes
            return
        entry_points = np.zeros(len(queries), np.int32)
        for links in self.layers[:0:-1]:
            entry_points = self._beam_search(links, queries, entry_points, 1)[0][:, 0]
        nodes, similarities = self._beam_search(
            self.layers[0], queries, entry_points, beam
        )
        yield from self._spread(
            queries,
            threshold,
            np.nonzero(similarities >= threshold)[0],
            nodes[similarities >= threshold],
        )

    def _beam_search(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search one layer best-first, returning each query's nearest nodes and their similarities, nearest first."""
        active = np.arange(len(queries))
        # The extra column is the one that the NO_NODE sentinel indexes.
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, NO_NODE] = visited[active, entry_points] = True
        keys = np.zeros((len(queries), beam), np.int64)
        keys[:, -1:] = _pack_beam_entries(
            self._similarities(queries, entry_points[:, None]), entry_points[:, None]
        )
        while len(active):
            unexpanded_keys = keys[active] * (keys[active] & 1)
            has_unexpanded = unexpanded_keys.any(axis=1)
            active = active[has_unexpanded]
            slot = unexpanded_keys.argmax(axis=1)[has_unexpanded]
            keys[active, slot] -= 1
            neighbours = links[_unpack_beam_entries(keys[active, slot])[0]]
            new_keys = (
                _pack_beam_entries(
                    self._similarities(queries[active], neighbours), neighbours
                )
                * ~visited[active[:, None], neighbours]
            )
            visited[active[:, None], neighbours] = True
            keys[active] = np.sort(np.hstack([keys[active], new_keys]), axis=1)[
                :, -beam:
            ]
        return _unpack_beam_entries(keys[:, ::-1])

    def _spread(
        self,
        queries: np.ndarray,
        threshold: float,
        query_idx: np.ndarray,
        node_idx: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        offsets, neighbours = self._undirected
        n_nodes = len(self.vectors)
        degrees = np.diff(offsets)
        visited = np.zeros(len(queries) * n_nodes, bool)
        visited[query_idx * n_nodes + node_idx] = True
        frontiers = [(query_idx, node_idx)]
        while frontiers:
            query_idx, node_idx = frontiers.pop()
            yield query_idx, node_idx
            for chunk in slice_by_size(degrees[node_idx], PAIRS_PER_STEP):
                sizes = degrees[node_idx[chunk]]
                slots = np.repeat(
                    offsets[node_idx[chunk]] - sizes_to_offsets(sizes)[:-1], sizes
                ) + np.arange(sizes.sum())
                pair_keys = (
                    np.repeat(query_idx[chunk] * n_nodes, sizes) + neighbours[slots]
                )
                pair_keys = np.unique(pair_keys[~visited[pair_keys]])
                visited[pair_keys] = True
                next_query_idx, next_node_idx = np.divmod(pair_keys, n_nodes)
                is_match = (
                    np.einsum(
                        "ij,ij->i", queries[next_query_idx], self.vectors[next_node_idx]
                    )
                    >= threshold
                )
                if is_match.any():
                    frontiers.append(
                        (next_query_idx[is_match], next_node_idx[is_match])
                    )

    @cached_property
    def _undirected(self) -> tuple[np.ndarray, np.ndarray]:
        """The bottom layer as an undirected graph in CSR format: per-node offsets and neighbour indices."""
        sources, slots = np.nonzero(self.layers[0] != NO_NODE)
        targets = self.layers[0][sources, slots]
        nodes = np.append(sources, targets)
        neighbours = np.append(targets, sources)
        return (
            sizes_to_offsets(np.bincount(nodes, minlength=len(self.vectors))),
            neighbours[np.argsort(nodes)],
        )

    def _insert(
        self, batch: np.ndarray, degree: int, beam: int, rng: np.random.Generator
    ) -> None:
        vectors = self.vectors[batch]
        entry_points = np.zeros(len(batch), np.int32)
        # Nodes in the same batch are not yet reachable through the graph, so compare them directly.
        batch_similarities = vectors @ vectors.T - 4 * np.eye(
            len(batch), dtype=np.float32
        )
        batch_neighbours = batch[
            np.argsort(-batch_similarities, axis=1)[
                :, : min(degree // 4, len(batch) - 1)
            ]
        ]
        for links in reversed(self.layers):
            in_layer = batch[0] < len(links)
            candidates = self._beam_search(
                links, vectors, entry_points, beam if in_layer else 1
            )[0]
            entry_points = candidates[:, 0]
            if in_layer:
                neighbours = self._select(
                    batch, np.hstack([candidates, batch_neighbours]), degree // 2
                )
                links[batch, : neighbours.shape[1]] = neighbours
                long_range = (
                    rng.integers(batch[0], size=(len(batch), 1))
                    + np.arange(min(LONG_RANGE_LINKS, batch[0]))
                ) % batch[0]
                is_duplicate = (long_range[:, :, None] == neighbours[:, None, :]).any(
                    axis=2
                )
                links[batch, degree : degree + long_range.shape[1]] = np.where(
                    is_duplicate, NO_NODE, long_range
                )
                self._link_back(links[:, :degree], batch, neighbours)

    def _link_back(
        self, links: np.ndarray, batch: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse links from the selected neighbours to each new node, pruning neighbour lists that overflow."""
        rows, slots = np.nonzero(neighbours != NO_NODE)
        sources = batch[rows]
        targets = neighbours[rows, slots]
        missing = np.flatnonzero((links[targets] != sources[:, None]).all(axis=1))
        missing = missing[np.argsort(targets[missing], kind="stable")]
        nodes, group_starts, group_idx = np.unique(
            targets[missing], return_index=True, return_inverse=True
        )
        positions = np.arange(len(missing)) - group_starts[group_idx]
        reverse_links = np.full((len(nodes), positions.max() + 1), NO_NODE, np.int32)
        reverse_links[group_idx, positions] = sources[missing]
        merged = np.sort(np.hstack([links[nodes], reverse_links]), axis=1)[:, ::-1]
        degree = links.shape[1]
        links[nodes] = merged[:, :degree]
        overflow = np.flatnonzero(merged[:, degree] != NO_NODE)
        for chunk in slice_by_size(
            np.full(len(overflow), merged.shape[1]), PAIRS_PER_STEP
        ):
            links[nodes[overflow[chunk]]] = self._select(
                nodes[overflow[chunk]], merged[overflow[chunk]], degree
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select up to `count` neighbours per node with the HNSW diversity heuristic.

        Candidates closer to the node than to any already selected neighbour come first, and the nearest pruned
        candidates fill the remaining slots.
        """
        similarities = np.where(
            candidates == NO_NODE,
            -2,
            self._similarities(self.vectors[nodes], candidates),
        )
        order = np.argsort(-similarities, axis=1)[:, : max(count, MAX_CANDIDATES)]
        candidates, similarities = (
            np.take_along_axis(array, order, axis=1)
            for array in (candidates, similarities)
        )
        candidate_vectors = self.vectors[candidates]
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > similarities[:, None, :]
        )
        is_pruned = candidates == NO_NODE
        for slot in range(candidates.shape[1] - 1):
            is_pruned[:, slot + 1 :] |= (
                dominates[:, slot, slot + 1 :] & ~is_pruned[:, slot, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, axis=1, kind="stable")[:, :count], axis=1
        )

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]


def _pack_beam_entries(similarities: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack beam entries into integers that sort by similarity. The low bit means unexpanded; zero is an empty slot."""
    return (
        (similarities + np.float32(2)).view(np.int32).astype(np.int64) << 32
        | (nodes + 1) << 1
        | 1
    )


def _unpack_beam_entries(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (keys.astype(np.int32) >> 1) - 1, (keys >> 32).astype(np.int32).view(
        np.float32
    ) - 2
