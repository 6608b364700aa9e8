"""Hierarchical navigable small-world (HNSW) graph for inner product search in one shard (Malkov and Yashunin, 2018).

Nodes are numbered from the top layer down, so every layer is a prefix of the nodes and node 0 is the entry point. The
adjacency lists of all layers are stored in one flat array, with -1 marking an empty slot. Searches run in lockstep and
nodes are inserted in small batches, so that the work can be vectorized with numpy.
"""

from dataclasses import dataclass

import numpy as np

from tallyhall.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets
from tallyhall.llm.search.blocks import paired_inner_products

SEARCH_BATCH_SIZE = 256
EXPANDED_PER_STEP = 4

Beam = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Graph:
    """An HNSW graph: node ``vectors``, node counts per layer from the bottom up, and the flat ``neighbours`` array."""

    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "Graph":
        """Build a graph from vectors already in random order. One in ``degree`` nodes is promoted to the next layer."""
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(sizes[-1] // degree)
        graph = cls(
            vectors,
            np.array(sizes, np.int32),
            np.full(degree * (sizes[0] + sum(sizes)), -1, np.int32),
        )
        start = 1
        while start < len(vectors):
            end = min(
                start + min(start, SEARCH_BATCH_SIZE),
                *(size for size in sizes if size > start),
            )
            graph._insert(np.arange(start, end), degree, beam_width)
            start = end
        return graph

    def layers(self) -> list[np.ndarray]:
        """Return adjacency list views with one row per node, top layer first. The bottom layer has twice the degree."""
        slot_counts = self.layer_sizes * (
            len(self.neighbours) // (self.layer_sizes[0] + self.layer_sizes.sum())
        )
        slot_counts[0] *= 2
        flat_layers = np.split(self.neighbours, sizes_to_offsets(slot_counts)[1:-1])
        return [
            links.reshape(size, -1)
            for links, size in zip(flat_layers, self.layer_sizes)
        ][::-1]

    def search(self, queries: np.ndarray, beam_width: int) -> Beam:
        """Return the best nodes found for each query and their scores, best first, padded with -1 and -inf."""
        *upper_layers, bottom_layer = self.layers()
        beam = self._entry(queries)
        for links in upper_layers:
            beam = self._search_layer(links, queries, beam, 1)
        return self._search_layer(bottom_layer, queries, beam, beam_width)

    def _entry(self, queries: np.ndarray) -> Beam:
        return np.zeros((len(queries), 1), np.int64), queries @ self.vectors[:1].T

    def _insert(self, nodes: np.ndarray, degree: int, beam_width: int) -> None:
        new_vectors = self.vectors[nodes]
        # Nodes in the same batch are not yet reachable through the graph, so compare them directly.
        not_self = nodes != nodes[:, None]
        batch_peers = np.where(not_self, nodes, -1), np.where(
            not_self, new_vectors @ new_vectors.T, -np.inf
        )
        beam = self._entry(new_vectors)
        for links in self.layers():
            in_layer = nodes[0] < len(links)
            beam = self._search_layer(
                links, new_vectors, beam, beam_width if in_layer else 1
            )
            if in_layer:
                selected = self._diverse(
                    *_prune_beam(*map(np.hstack, zip(beam, batch_peers)), beam_width),
                    degree,
                )
                links[nodes, : selected.shape[1]] = selected
                self._link_back(links, nodes, selected)

    def _search_layer(
        self, links: np.ndarray, queries: np.ndarray, beam: Beam, beam_width: int
    ) -> Beam:
        padding = (0, 0), (0, beam_width - beam[0].shape[1])
        nodes = np.pad(beam[0], padding, constant_values=-1)
        scores = np.pad(beam[1], padding, constant_values=-np.inf)
        in_frontier = nodes >= 0
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, -1] = True
        np.put_along_axis(visited, nodes, True, axis=1)
        while len(active := np.flatnonzero(in_frontier.any(axis=1))):
            discovered = []
            for _ in range(min(beam_width, EXPANDED_PER_STEP)):
                slot = in_frontier[active].argmax(axis=1)
                neighbours = np.where(
                    in_frontier[active, slot, None], links[nodes[active, slot]], -1
                )
                in_frontier[active, slot] = False
                flat_idx = active[:, None] * visited.shape[1] + neighbours
                discovered.append(np.where(visited.take(flat_idx), -1, neighbours))
                visited.put(flat_idx, True)
            new_nodes = np.hstack(discovered)
            candidate_scores = np.hstack(
                [scores[active], self._scores(queries[active], new_nodes)]
            )
            top_idx = np.argsort(-candidate_scores, axis=1, kind="stable")[
                :, :beam_width
            ]
            scores[active] = np.take_along_axis(candidate_scores, top_idx, axis=1)
            nodes[active] = np.take_along_axis(
                np.hstack([nodes[active], new_nodes]), top_idx, axis=1
            )
            in_frontier[active] = np.take_along_axis(
                np.hstack([in_frontier[active], new_nodes >= 0]), top_idx, axis=1
            )
        return nodes, scores

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = np.full(nodes.shape, -np.inf)
        slots = np.flatnonzero(nodes >= 0)
        scores.put(
            slots,
            paired_inner_products(
                queries, slots // nodes.shape[1], self.vectors, nodes.take(slots)
            ),
        )
        return scores

    def _diverse(
        self, candidates: np.ndarray, scores: np.ndarray, degree: int
    ) -> np.ndarray:
        """Select up to ``degree`` diverse neighbours from candidates sorted best first.

        Prefers candidates that are closer to the node than to any higher-ranked candidate already selected.
        """
        vectors = self.vectors[candidates]
        is_closer_to_node = vectors @ vectors.transpose(0, 2, 1) <= scores[:, None, :]
        is_selected = candidates >= 0
        for rank in range(candidates.shape[1] - 1):
            is_selected[:, rank + 1 :] &= (
                is_closer_to_node[:, rank, rank + 1 :] | ~is_selected[:, rank, None]
            )
        return np.take_along_axis(
            candidates,
            np.argsort(~is_selected, axis=1, kind="stable")[:, :degree],
            axis=1,
        )

    def _link_back(
        self, links: np.ndarray, nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse links from the selected neighbours, pruning adjacency lists that exceed the maximum degree."""
        source = np.repeat(nodes, selected.shape[1])
        target = selected.ravel()
        missing = np.flatnonzero(
            (target >= 0) & (links[target] != source[:, None]).all(axis=1)
        )
        missing = missing[np.argsort(target[missing], kind="stable")]
        offsets = run_offsets(target[missing])
        order_by_count = np.argsort(np.diff(offsets), kind="stable")
        degree = links.shape[1]
        for start in range(0, len(order_by_count), SEARCH_BATCH_SIZE):
            batch = order_by_count[start : start + SEARCH_BATCH_SIZE]
            targets = target[missing[offsets[batch]]]
            counts = np.diff(offsets)[batch]
            new_links = np.full((len(batch), counts.max()), -1)
            new_links[np.arange(counts.max()) < counts[:, None]] = source[
                missing[concat_ranges(offsets[batch], counts)]
            ]
            merged = -np.sort(-np.hstack([links[targets], new_links]), axis=1)
            links[targets] = merged[:, :degree]
            overfull = targets[merged[:, degree] >= 0]
            merged = merged[merged[:, degree] >= 0]
            links[overfull] = self._diverse(
                *_prune_beam(
                    merged, self._scores(self.vectors[overfull], merged), 2 * degree
                ),
                degree,
            )


def _prune_beam(nodes: np.ndarray, scores: np.ndarray, beam_width: int) -> Beam:
    top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :beam_width]
    return np.take_along_axis(nodes, top_idx, axis=1), np.take_along_axis(
        scores, top_idx, axis=1
    )
