"""Compact serialization of word pairs. Each packed row holds the pairs from one text chunk for one bucket.

One row per token would shuffle five times the size of the text. Packed, a token takes about five bytes: frequent
words have small codes, sorted pairs are delta-encoded, and integers are stored as varints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tightknit.llm.kernels.arrays import segment_offsets, run_starts
from tightknit.llm.kernels.words import to_bytes, from_bytes

# A rare word's code is its hash with this bit set. Frequent words have codes below ``n_codes``.
RARE_FLAG = np.uint64(1 << 63)

PACKED_PAIRS_SCHEMA = "bucket long, codes binary, hashes binary, numbers binary"


def pack_pairs(
    buckets: np.ndarray,
    contexts: np.ndarray,
    words: np.ndarray,
    values: np.ndarray,
    n_codes: int,
) -> dict:
    """Pack code pairs and their integer values into ``PACKED_PAIRS_SCHEMA`` columns, with one row per bucket."""
    order, offsets, codes = _pack_codes(buckets, contexts, words, n_codes)
    return {
        "bucket": buckets[order[offsets[:-1]]],
        "codes": codes,
        "hashes": _pack_hashes(
            np.column_stack([contexts[order], words[order]]).ravel(), 2 * offsets
        ),
        "numbers": encode_varints(values[order], offsets),
    }


def unpack_pairs(
    batch: pa.RecordBatch, n_codes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unpack a batch into contexts, words, values and the number of pairs in each row."""
    deltas, sizes = decode_varints(batch["codes"])
    prefix_sums = segment_offsets(deltas)
    keys = (
        prefix_sums[1:] - np.repeat(prefix_sums[segment_offsets(sizes)[:-1]], sizes)
    ).view(np.uint64)
    pairs = np.column_stack(np.divmod(keys, n_codes + 1))
    pairs[pairs == n_codes] = to_bytes(batch["hashes"])[0].view(np.uint64)
    return (
        pairs[:, 0].copy(),
        pairs[:, 1].copy(),
        decode_varints(batch["numbers"])[0],
        sizes,
    )


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment of integers as varints: seven bits per byte, low bits first, plus a continuation bit."""
    values = values.astype(np.uint64)
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    starts = segment_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while positions.size:
        has_more = values > 127
        data[positions] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        values = values[has_more] >> 7
    return from_bytes(data, starts[offsets], pa.binary())


def decode_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint segments into a flat integer array and the number of values in each segment."""
    data, offsets = to_bytes(packed)
    ends = np.flatnonzero(data < 128)
    sizes = np.diff(np.searchsorted(ends, offsets))
    n_extra_bytes = np.diff(ends, prepend=-1) - 1
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(n_extra_bytes)
    lookback = 1
    while pending.size:
        values[pending] = values[pending] << 7 | data[ends[pending] - lookback] & 127
        pending = pending[n_extra_bytes[pending] > lookback]
        lookback = lookback + 1
    return values, sizes


def _pack_codes(
    buckets: np.ndarray, contexts: np.ndarray, words: np.ndarray, n_codes: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Sort pairs by bucket and key, and return the sort order, bucket offsets and delta-encoded keys."""
    keys = np.minimum(contexts, n_codes) * (n_codes + 1) + np.minimum(words, n_codes)
    order = np.argsort(keys)
    order = order[
        np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max()))[order], kind="stable"
        )
    ]
    bucket_starts = np.flatnonzero(run_starts(buckets[order]))
    keys = keys[order]
    deltas = np.diff(keys, prepend=keys[:1])
    offsets = np.append(bucket_starts, len(order))
    deltas[bucket_starts] = keys[bucket_starts]
    return order, offsets, encode_varints(deltas, offsets)


def _pack_hashes(codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    rare_idx = np.flatnonzero(codes >= RARE_FLAG)
    return from_bytes(
        codes[rare_idx].view(np.uint8),
        8 * np.searchsorted(rare_idx, offsets),
        pa.binary(),
    )
