"""A hierarchical navigable small-world (HNSW) graph over one shard's unit vectors, built and searched in batches.

See Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using hierarchical navigable
small world graphs" (2018). Vectors arrive in random order, so each layer is simply a prefix of the one below.

A large group of near-duplicates would saturate any beam that reaches it. A near-duplicate of an existing node therefore
gets no links of its own and is assigned to that node's cluster (its *ball*). A search returns the clusters it finds
within range of the query.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tightknit.llm.kernels.arrays import (
    segment_offsets,
    segment_positions,
    concat_ranges,
)

# Number of neighbors selected per node on each layer. Each node has the same number of extra slots for reverse links.
DEGREE = 16

BUILD_BEAM_WIDTH = 48
_QUERIES_PER_BATCH = 512

# Number of beam nodes expanded per step, to amortize the cost of merging.
_EXPANSIONS_PER_STEP = 2

# For upper layers up to this size, one matrix product finds the entry point faster than graph traversal.
_SCAN_SIZE = 4096

# Angular tolerance for single-precision rounding error.
_SLACK = 3e-3

# Number of vector components gathered at once, small enough to fit in the CPU cache.
_GATHER_SIZE = 1 << 17

# Sentinel for an empty beam slot. A beam entry packs, from the high bits down: 2 minus the cosine, the node, and a bit
# that is set until the node is expanded. Sorting the entries therefore puts the nearest first.
_EMPTY_ENTRY = np.int64(0x7F800000FFFFFFFE)


class SmallWorldGraph:
    """HNSW index. ``layers[0]`` links all nodes (-1 in empty slots); ``centres`` maps vectors to cluster centres."""

    def __init__(
        self, vectors: np.ndarray, layers: list[np.ndarray], centres: np.ndarray
    ):
        self.vectors = vectors.astype(np.float32, copy=False)
        self.layers = layers
        self.centres = centres

    @classmethod
    def build(
        cls, vectors: np.ndarray, threshold: float
    ) -> tuple[SmallWorldGraph, np.ndarray]:
        """Return the graph and a mask of the vectors whose insertion search found a nearby earlier vector."""
        sizes = [len(vectors)]
        while sizes[-1] > DEGREE:
            sizes.append(sizes[-1] // DEGREE)
        graph = cls(
            vectors,
            [np.full((size, 2 * DEGREE), -1, np.int32) for size in sizes],
            np.arange(len(vectors)),
        )
        start = 1
        has_neighbor = np.zeros(len(vectors), bool)
        while start < len(vectors):
            end = min(start + min(start, _QUERIES_PER_BATCH), len(vectors))
            has_neighbor[start:end] = graph._insert(np.arange(start, end), threshold)
            start = end
        return graph, has_neighbor

    @cached_property
    def _radii(self) -> np.ndarray:
        """The angular radius of each node's cluster. Only valid once the graph is fully built."""
        radii = np.zeros(len(self.centres))
        members = np.flatnonzero(self.centres != np.arange(len(self.centres)))
        centres = self.centres[members]
        np.maximum.at(
            radii,
            centres,
            _angles(
                np.einsum("nd,nd->n", self.vectors[members], self.vectors[centres])
            ),
        )
        return radii

    def balls_in_reach(
        self, queries: np.ndarray, threshold: float, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(query, centre)`` for each cluster found that may hold a vector meeting the cosine threshold.

        A query whose beam is saturated with such clusters is retried with a wider one. A beam as wide as the graph
        scans every node.
        """
        max_angles = self._radii + np.arccos(threshold) + _SLACK
        queries, pending, hits = (
            queries.astype(np.float32),
            np.arange(len(queries)),
            [np.zeros((2, 0), np.int64)],
        )
        while pending.size:
            retry_rows = []
            step = max(1, min(_QUERIES_PER_BATCH, 2**17 // beam_width))
            for rows in np.split(pending, range(step, len(pending), step)):
                neighbors, cosines = self._nearest(queries[rows], beam_width)
                in_range = (neighbors >= 0) & (
                    _angles(cosines) <= max_angles[neighbors]
                )
                needs_retry = in_range[:, -1] & (beam_width < len(self.vectors))
                in_range[needs_retry] = False
                hits.append((rows[np.nonzero(in_range)[0]], neighbors[in_range]))
                retry_rows.append(rows[needs_retry])
            pending = np.concatenate(retry_rows)
            beam_width = 2 * beam_width
        return np.concatenate([rows for rows, _ in hits]), np.concatenate(
            [neighbors for _, neighbors in hits]
        )

    def _nearest(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if beam_width >= len(self.vectors):
            nodes = np.unique(self.centres)
            return np.tile(nodes, (len(queries), 1)), queries @ self.vectors[nodes].T
        return self._search(
            self.layers[0], queries, self._descend(self.layers[1:], queries), beam_width
        )

    def _descend(self, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
        """Descend these fully built layers and return each query's entry point into the layer below."""
        if not layers:
            return np.zeros(len(queries), np.int64)
        if len(layers[0]) <= _SCAN_SIZE:
            return self.centres[
                (queries @ self.vectors[: len(layers[0])].T).argmax(axis=1)
            ]
        return self._search(layers[0], queries, self._descend(layers[1:], queries), 1)[
            0
        ][:, 0]

    def _search(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched beam search on one layer; return the nodes found, nearest first, and their cosines.

        No visited set, which would grow with the shard, is needed: a node evicted from a beam is too far to re-enter.
        """
        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        beams[:, :1] = self._entries(queries, entry_points[:, None])
        rows, active = np.arange(len(queries)), beams
        while len(rows):
            nodes = _expand_beams(active, links)
            active = _merge_candidates(
                active, self._cosines(queries[rows], nodes), nodes
            )
            has_unexpanded = (np.bitwise_or.reduce(active, axis=1) & 1).astype(bool)
            beams[rows[~has_unexpanded]] = active[~has_unexpanded]
            rows = rows[has_unexpanded]
            active = active[has_unexpanded]
        return (beams.astype(np.int32) >> 1).astype(np.int64), 2 - (beams >> 32).astype(
            np.int32
        ).view(np.float32)

    def _entries(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Pack each query's nodes as new beam entries. A node's entry is bitwise identical regardless of position."""
        return _pack_beam_entries(self._cosines(queries, nodes), nodes)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = np.empty(nodes.shape, np.float32)
        step = max(_GATHER_SIZE // (nodes.shape[1] * queries.shape[1]), 1)
        for start in range(0, len(nodes), step):
            chunk = slice(start, start + step)
            np.einsum(
                "qnd,qd->qn",
                self.vectors.take(nodes[chunk], axis=0),
                queries[chunk],
                out=cosines[chunk],
            )
        return cosines

    def _insert(self, batch: np.ndarray, threshold: float) -> np.ndarray:
        queries = self.vectors[batch]
        n_insert_layers = sum(batch[0] < len(links) for links in self.layers)
        results = []
        entry_points = self._descend(self.layers[n_insert_layers:], queries)
        for links in reversed(self.layers[:n_insert_layers]):
            neighbors, cosines = self._search(
                links, queries, entry_points, BUILD_BEAM_WIDTH
            )
            results.append((links, neighbors, cosines))
            entry_points = neighbors[:, 0]

        # The batch is not in the graph yet, so compare each vector directly with the earlier ones in the batch.
        batch_cosines = np.where(
            np.tri(len(batch), k=-1, dtype=bool), queries @ queries.T, -np.inf
        )
        # A cluster's radius never exceeds the threshold angle.
        has_neighbor = _angles(
            np.maximum(cosines[:, 0], batch_cosines.max(axis=1))
        ) <= 2 * (np.arccos(threshold) + _SLACK)
        is_duplicate = cosines[:, 0] >= threshold
        self.centres[batch[is_duplicate]] = neighbors[is_duplicate, 0]
        batch_cosines[:, is_duplicate] = -np.inf
        for row in np.flatnonzero(
            ~is_duplicate & (batch_cosines.max(axis=1) >= threshold)
        ):
            if batch_cosines[row].max() >= threshold:
                self.centres[batch[row]], is_duplicate[row] = (
                    batch[batch_cosines[row].argmax()],
                    True,
                )
                batch_cosines[:, row] = -np.inf

        for links, neighbors, cosines in results:
            if (new_rows := np.flatnonzero(~is_duplicate & (batch < len(links)))).size:
                candidates = np.hstack(
                    [neighbors[new_rows], np.tile(batch, (len(new_rows), 1))]
                )
                self._link(
                    links,
                    batch[new_rows],
                    self._choose(
                        candidates,
                        np.hstack([cosines[new_rows], batch_cosines[new_rows]]),
                    ),
                )
        return has_neighbor

    def _choose(self, candidates: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Select neighbors, preferring those closer to the new node than to any selected so far, then the nearest."""
        nearest = np.partition(
            _pack_beam_entries(cosines, np.arange(cosines.shape[1])), BUILD_BEAM_WIDTH
        )[:, :BUILD_BEAM_WIDTH]
        order = np.sort(nearest).astype(np.int32) >> 1
        cosines = np.take_along_axis(cosines, order, axis=1)
        candidates = np.where(
            np.isfinite(cosines), np.take_along_axis(candidates, order, axis=1), -1
        )
        vectors = self.vectors[candidates]
        is_occluded = vectors @ vectors.transpose(0, 2, 1).copy() > cosines[:, :, None]
        is_diverse = candidates >= 0
        for rank in range(1, BUILD_BEAM_WIDTH):
            is_diverse[:, rank] &= ~(
                is_occluded[:, rank, :rank] & is_diverse[:, :rank]
            ).any(axis=1)
        return np.take_along_axis(
            candidates,
            np.argsort(~is_diverse, axis=1, kind="stable")[:, :DEGREE],
            axis=1,
        )

    def _link(
        self, links: np.ndarray, nodes: np.ndarray, neighbors: np.ndarray
    ) -> None:
        """Link new nodes to their neighbors and add reverse links, keeping each neighbor's ``DEGREE`` nearest."""
        links[nodes, :DEGREE] = neighbors
        order = np.argsort(neighbors, axis=None)[(neighbors < 0).sum() :]
        targets, rows, n_new = np.unique(
            neighbors.ravel()[order], return_inverse=True, return_counts=True
        )
        sources = nodes[order // DEGREE]
        slots = (links[targets, DEGREE:] >= 0).sum(axis=1)[rows] + segment_positions(
            n_new
        )
        has_capacity = slots < DEGREE
        links[targets[rows[has_capacity]], DEGREE + slots[has_capacity]] = sources[
            has_capacity
        ]
        # Merge overflow links with the existing ones, a few at a time, and keep the nearest.
        for chunk_id in np.unique(slots[~has_capacity] // 4):
            in_chunk = slots // 4 == chunk_id
            full_nodes, inverse = np.unique(
                targets[rows[in_chunk]], return_inverse=True
            )
            candidates = np.pad(
                links[full_nodes, DEGREE:], ((0, 0), (0, 4)), constant_values=-1
            )
            candidates[inverse, DEGREE + slots[in_chunk] % 4] = sources[in_chunk]
            links[full_nodes, DEGREE:] = (
                np.sort(self._entries(self.vectors[full_nodes], candidates))[
                    :, :DEGREE
                ].astype(np.int32)
                >> 1
            )


def _expand_beams(beams: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Mark the nearest unexpanded entries of each beam as expanded, and return their neighbors.

    A beam with too few unexpanded entries re-expands its first node, which adds no new candidates.
    """
    rows = np.arange(len(beams))
    is_unexpanded = (beams & 1).astype(bool)
    expanded = []
    for _ in range(min(_EXPANSIONS_PER_STEP, beams.shape[1])):
        nearest = rows, is_unexpanded.argmax(axis=1)
        is_unexpanded[nearest] = False
        beams[nearest] &= ~1
        expanded.append(beams[nearest].astype(np.int32) >> 1)
    return links.take(np.transpose(expanded), axis=0).reshape(len(beams), -1)


def _merge_candidates(
    beams: np.ndarray, cosines: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Merge candidate nodes into the beams and deduplicate. Most are too far and are filtered out before sorting."""
    width = beams.shape[1]
    furthest = (beams[:, -1:] >> 32).astype(np.int32).view(np.float32)
    is_near = (2 - cosines <= furthest) & (nodes >= 0)
    near_indices = np.flatnonzero(is_near)
    counts = np.count_nonzero(is_near, axis=1)
    merged = np.full((len(beams), width + counts.max()), _EMPTY_ENTRY)
    merged[:, :width] = beams
    slots = concat_ranges(
        np.arange(width, merged.size + width, merged.shape[1]), counts
    )
    merged.put(
        slots, _pack_beam_entries(cosines.take(near_indices), nodes.take(near_indices))
    )
    # The stable sort is only faster when the rows are nearly sorted.
    merged.sort(kind="stable" if len(near_indices) < beams.size // 3 else None)
    # Entries for the same node differ at most in the lowest bit, and the expanded one sorts first.
    is_first = np.ones(merged.shape, bool)
    is_first[:, 1:] = ((merged[:, 1:] ^ merged[:, :-1]) > 1) | (
        merged[:, 1:] == _EMPTY_ENTRY
    )
    windows = sliding_window_view(merged[is_first], width)
    return windows[segment_offsets(np.count_nonzero(is_first, axis=1))[:-1]]


def _pack_beam_entries(cosines: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack cosines and nodes into unexpanded beam entries. Node -1 becomes ``_EMPTY_ENTRY``."""
    entries = np.subtract(2, cosines, dtype=np.float32).view(np.int32).astype(np.int64)
    entries <<= 32
    entries |= 2 * nodes + 1
    return _clear_negative_entries(entries)


def _clear_negative_entries(entries: np.ndarray) -> np.ndarray:
    """Replace negative entries with ``_EMPTY_ENTRY``, in place and without branching."""
    np.minimum(
        entries.view(np.uint64), np.uint64(_EMPTY_ENTRY), out=entries.view(np.uint64)
    )
    return entries


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
