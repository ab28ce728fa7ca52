"""Hash the anchors and windows in a batch of texts, and remove marked windows.

A text's *marks* are the ``first`` and ``last`` start positions of each contiguous run of anchors or windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tightknit.llm.kernels.arrays import (
    combine_hashes,
    span_mask,
    from_lists,
    mix64,
    segment_offsets,
    segment_ids,
    segment_positions,
    run_starts,
    segment_sums,
    to_lists,
    to_structs,
    window_hashes,
)
from tightknit.llm.kernels.words import Words, from_bytes, text_chunks


def hash_anchors(
    batches: Iterable[pa.RecordBatch], window: int, period: int, cover: list[int]
) -> Iterator[pa.RecordBatch]:
    """Yield hashed occurrences of anchors starting at ``cover`` positions, for texts of at least ``window`` words."""
    for chunk in _deduplicate_documents(batches):
        words = Words(chunk["text"])
        anchor_width = window - period + 1
        n_starts = np.where(words.counts >= window, words.counts - anchor_width + 1, 0)
        positions = segment_positions(n_starts)
        in_cover = np.isin(np.arange(period), cover)[positions % period]
        text_idx = segment_ids(n_starts)[in_cover]
        positions = positions[in_cover]
        keys = window_hashes(words.hashes(), anchor_width)[
            words.offsets[text_idx] + positions
        ]
        yield _build_occurrence_batch(
            chunk, text_idx, positions, keys, np.zeros(len(keys), np.int32)
        )


def extend_anchors(
    batches: Iterable[pa.RecordBatch], window: int, period: int
) -> Iterator[pa.RecordBatch]:
    """Yield hashed occurrences of all windows that contain a marked anchor."""
    for chunk in _deduplicate_documents(batches):
        words = Words(chunk["text"])
        first_starts, last_starts, _ = _marks_to_word_ranges(chunk["marks"], words)
        starts = words.window_starts(window)
        starts = starts[
            span_mask(first_starts - period + 1, last_starts + 1, len(words))[starts]
        ]
        text_idx, hashes = words.text_of(starts), words.hashes()
        keys, checksums = (
            window_hashes(word_hashes, window)[starts]
            for word_hashes in (hashes, mix64(hashes))
        )
        yield _build_occurrence_batch(
            chunk,
            text_idx,
            starts - words.offsets[text_idx],
            keys,
            checksums.astype(np.int32),
        )


def cut_windows(texts: pa.Array, marks: pa.Array, window: int) -> pa.Array:
    """Remove the marked windows from each text and return ``(text, n_words, n_removed, removed_spans)``."""
    words = Words(texts)
    first_starts, last_starts, text_idx = _marks_to_word_ranges(marks, words)
    ends = last_starts + window

    # Each span includes its trailing whitespace, up to the next word or the end of the text.
    start_bytes = words.starts[first_starts]
    end_bytes = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.text_offsets[text_idx + 1]
    )
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    remaining_bytes = words.data[~span_mask(start_bytes, end_bytes, len(words.data))]
    cleaned = from_bytes(
        remaining_bytes,
        words.text_offsets - segment_offsets(end_bytes - start_bytes)[span_offsets],
    )
    spans = to_structs(
        start=first_starts - words.offsets[text_idx], end=ends - words.offsets[text_idx]
    )
    return to_structs(
        text=pc.if_else(texts.is_valid(), cleaned, None),
        n_words=words.counts,
        n_removed=segment_sums(ends - first_starts, span_offsets),
        removed_spans=to_lists(spans, span_offsets),
    )


def _deduplicate_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield chunks, each deduplicated by ``(id, tag)``. Rows must arrive sorted by document key."""
    for chunk in text_chunks(batches):
        yield chunk.filter(run_starts(chunk["id"].to_numpy(), chunk["tag"].to_numpy()))


def _build_occurrence_batch(
    chunk: pa.RecordBatch,
    text_idx: np.ndarray,
    positions: np.ndarray,
    keys: np.ndarray,
    checksums: np.ndarray,
) -> pa.RecordBatch:
    """Build a ``(key, check, id, tag, position, repeats, is_repeated)`` batch from inputs in occurrence order.

    An occurrence that ``repeats`` an earlier one in its chunk is a known duplicate, so it is given a unique key. This
    limits skew: even a passage found in every document sends only one row per chunk to its key's partition.
    """
    ids = chunk["id"].to_numpy()
    tags = chunk["tag"].to_numpy()
    codes = pd.factorize(keys)[0]
    first_idx = np.flatnonzero(run_starts(np.maximum.accumulate(codes)))[codes]
    is_duplicate = (first_idx < np.arange(len(keys))) & (
        checksums[first_idx] == checksums
    )
    has_duplicates = np.zeros(len(keys), dtype=bool)
    has_duplicates[first_idx[is_duplicate]] = True
    keys[is_duplicate] = combine_hashes(
        combine_hashes(mix64(ids), tags)[text_idx[is_duplicate]],
        positions[is_duplicate],
    )
    location = {
        "id": ids[text_idx],
        "tag": tags[text_idx],
        "position": positions.astype(np.int32),
    }
    flags = {"repeats": is_duplicate, "is_repeated": has_duplicates}
    return pa.record_batch(
        {"key": keys.view(np.int64), "check": checksums, **location, **flags}
    )


def _marks_to_word_ranges(
    marks: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's first and last start as batch-level word indices, along with its text index."""
    runs, n_runs = from_lists(marks)
    text_idx = segment_ids(n_runs)
    first_starts, last_starts = (
        words.offsets[text_idx] + runs.field(name).to_numpy()
        for name in ("first", "last")
    )
    return first_starts, last_starts, text_idx
