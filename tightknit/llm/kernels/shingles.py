"""Compute word shingle sets for a batch of texts."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tightknit.llm.kernels.arrays import (
    mix64,
    segment_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
    segment_sums,
    to_lists,
    to_structs,
    window_hashes,
)
from tightknit.llm.kernels.words import Words, from_bytes

# Extend the minimum prefix needed for prefix filtering by one probe per this many shingles.
_EXTRA_PROBES = 12


def shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    """Return each text's distinct shingles as 64-bit hashes."""
    shingles, offsets = _shingle_sets(texts, width)
    return to_lists(shingles.view(np.int64), offsets)


def profile_sets(texts: pa.Array, width: int, threshold: Fraction) -> pa.Array:
    """Return ``(fingerprint, n_shingles, probes, max_unique)`` for each text's shingle set.

    The probes are the set's smallest hashes, used for prefix filtering. If two sets share ``a`` shingles, the smallest
    ``k`` of those are among the smallest ``size - a + k`` of each set. A set therefore has no match if more than
    ``max_unique`` of its probes are not probes of any other set.
    """
    shingles, offsets = _shingle_sets(texts, width)
    sizes = np.diff(offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_probes = np.minimum(sizes, sizes - min_overlap + 1 + sizes // _EXTRA_PROBES)
    sums = np.column_stack(
        [segment_sums(shingles, offsets), segment_sums(mix64(shingles), offsets)]
    )
    return to_structs(
        fingerprint=from_bytes(
            sums.ravel().view(np.uint8), 16 * np.arange(len(offsets)), pa.binary()
        ),
        n_shingles=sizes,
        probes=to_lists(
            shingles[concat_ranges(offsets[:-1], n_probes)].view(np.int64),
            segment_offsets(n_probes),
        ),
        max_unique=n_probes - (1 + min_overlap // _EXTRA_PROBES),
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct shingles and per-text offsets. Texts with too few words are padded to one shingle."""
    words = Words(texts, lower=True)
    sizes = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    starts = segment_offsets(sizes)[:-1]
    padded = np.zeros(sizes.sum(), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    counts = np.maximum(sizes - width + 1, 0)
    shingles = window_hashes(padded, width)[concat_ranges(starts, counts)]
    offsets = segment_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = run_starts(shingles, segment_ids(counts))
    return shingles[is_distinct], segment_offsets(segment_sums(is_distinct, offsets))
