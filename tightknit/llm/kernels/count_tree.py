"""Jaccard similarity join within one tile, using R-trees over count vectors.

Shingles are hashed into groups, and each set is represented by its vector of per-group counts. The overlap of two sets
is at most the sum of their element-wise minima, and a bounding box's upper corner bounds that sum for all its points.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from tightknit.llm.kernels.arrays import from_lists, merge_components, segment_ids

FANOUT = 8

# Number of array cells processed per search or verification batch.
_CELLS_PER_STEP = 1 << 21


class CountTree:
    """A packed R-tree over the given ``rows`` of ``points``.

    ``levels[0]`` holds the points, and each higher level holds bounding boxes over ``FANOUT`` entries of the level
    below. Each entry stores its upper corner and its minimum and maximum set sizes.
    """

    def __init__(self, points: np.ndarray, rows: np.ndarray, height: int):
        sizes = points.sum(axis=1)
        self.rows = _packing_order(
            np.column_stack([points, sizes]), rows, FANOUT**height
        )
        self.levels = [(points[self.rows], sizes[self.rows], sizes[self.rows])]
        for _ in range(height):
            children = self.levels[-1]
            starts = np.arange(0, len(children[0]), FANOUT)
            reductions = zip((np.maximum, np.minimum, np.maximum), children)
            self.levels.append(
                tuple(ufunc.reduceat(values, starts) for ufunc, values in reductions)
            )

    def join(
        self, other: CountTree, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate row pairs not pruned by the overlap bound. A self-join yields each pair once."""
        offsets_a, offsets_b = np.divmod(np.arange(FANOUT**2), FANOUT)
        step = max(1, _CELLS_PER_STEP // (FANOUT**2 * self.levels[0][0].shape[1]))
        stack = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            level, a, b = stack.pop()
            corners, min_sizes, max_sizes = self.levels[level - 1]
            other_corners, other_min_sizes, other_max_sizes = other.levels[level - 1]
            a, b = (FANOUT * a[:, None] + offsets_a).ravel(), (
                FANOUT * b[:, None] + offsets_b
            ).ravel()
            is_valid = (a < len(corners)) & (b < len(other_corners))
            if other is self:
                is_valid &= a <= b if level > 1 else a < b
            a, b = a[is_valid], b[is_valid]
            max_overlap = np.minimum(corners[a], other_corners[b]).sum(axis=1)
            max_overlap = np.minimum(
                max_overlap, np.minimum(max_sizes[a], other_max_sizes[b])
            )
            is_candidate = _meets_threshold(
                max_overlap, min_sizes[a] + other_min_sizes[b], threshold
            )
            a, b = a[is_candidate], b[is_candidate]
            if level == 1:
                yield self.rows[a], other.rows[b]
            else:
                stack += [
                    (level - 1, a[i : i + step], b[i : i + step])
                    for i in range(0, len(a), step)
                ]


class BitSets:
    """One bitset per set, with a bit for each element that occurs in at least two sets."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        codes = pd.factorize(elements)[0]
        is_shared = np.bincount(codes) > 1
        shared_mask = is_shared[codes]
        bits = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
        self._rows = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
        flat_indices = (
            segment_ids(sizes)[shared_mask] * self._rows.shape[1] + bits // 64
        )
        np.add.at(
            self._rows.ravel(),
            flat_indices,
            np.uint64(1) << (bits % 64).astype(np.uint64),
        )

    def overlaps(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of each pair of sets."""
        sizes = np.zeros(len(a), np.int64)
        step = max(1, _CELLS_PER_STEP // self._rows.shape[1])
        for i in range(0, len(a), step):
            batch = slice(i, i + step)
            sizes[batch] = np.bitwise_count(
                self._rows[a[batch]] & self._rows[b[batch]]
            ).sum(axis=1)
        return sizes


def join_tile(tile: pa.Table, threshold: Fraction, n_groups: int) -> pa.Table:
    """Link similar sets between a cell's ``row`` and ``column`` blocks, and return ``(node, piece, n_links)``.

    Pairs that also share an ``earlier`` cell are handled by that cell, so each link is counted once.
    """
    shingles, sizes = from_lists(tile["shingles"])
    cells, n_cells = from_lists(tile["earlier"])
    shingle_sets = BitSets(shingles.to_numpy(), sizes)
    earlier_cells = BitSets(cells.to_numpy(), n_cells)
    flat_indices = segment_ids(sizes) * n_groups + shingles.to_numpy() % n_groups
    points = (
        np.bincount(flat_indices, minlength=len(tile) * n_groups)
        .reshape(-1, n_groups)
        .astype(np.int32)
    )

    blocks = tile["block"].to_numpy()
    row = tile["row"][0].as_py()
    column = tile["column"][0].as_py()
    height = next(height for height in range(1, 64) if FANOUT**height >= len(tile))
    trees = {
        block: CountTree(points, np.flatnonzero(blocks == block), height)
        for block in {row, column}
    }

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    components = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for a, b in trees[row].join(trees[column], threshold):
        is_new_pair = earlier_cells.overlaps(a, b) == 0
        a, b = a[is_new_pair], b[is_new_pair]
        is_match = _meets_threshold(
            shingle_sets.overlaps(a, b), sizes[a] + sizes[b], threshold
        )
        a, b = a[is_match], b[is_match]
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        components = merge_components(components, a, b)
    return pa.table(
        {"node": nodes, "piece": nodes[components], "n_links": n_links}
    ).filter(n_links > 0)


def _meets_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check the Jaccard threshold in integer arithmetic, given the overlap of two sets and the sum of their sizes."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _packing_order(points: np.ndarray, rows: np.ndarray, capacity: int) -> np.ndarray:
    """Order rows for bulk loading by recursively splitting each node along its widest dimension."""
    if len(rows) <= FANOUT:
        return rows
    rows = rows[
        np.argsort(points[rows, np.ptp(points[rows], axis=0).argmax()], kind="stable")
    ]
    child_size = capacity // FANOUT
    return np.concatenate(
        [
            _packing_order(points, rows[i : i + child_size], child_size)
            for i in range(0, len(rows), child_size)
        ]
    )
