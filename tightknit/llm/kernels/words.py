"""Split batches of texts into words directly on their UTF-8 bytes, without creating Python strings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tightknit.llm.kernels.arrays import (
    segment_offsets,
    concat_ranges,
    run_starts,
    span_hashes,
)

# Bytes of text a task processes at once. Intermediate arrays use about twenty times as much memory.
CHUNK_BYTES = 2 << 20


def text_slices(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of at most ``n_bytes`` of text, not counting each slice's last row. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_starts = np.flatnonzero(run_starts(segment_offsets(sizes)[:-1] // n_bytes))
    return [
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    ]


def text_chunks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying ``text_slices`` to its ``text`` column."""
    for batch in batches:
        yield from (batch[rows] for rows in text_slices(batch["text"], n_bytes))


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build an Arrow array from a byte buffer and offsets. ``data_type`` defaults to string."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type or pa.string(), len(offsets) - 1, buffers)


class Words:
    """Words in a batch of texts, delimited by space, tab, line feed, vertical tab, form feed or carriage return.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at index ``offsets[t]``.
    ``lower`` lowercases ASCII letters only.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, self.text_offsets = to_bytes(
            pc.ascii_lower(texts) if lower else texts
        )
        self._in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)
        continues_word = np.zeros(len(self.data) + 1, dtype=bool)
        np.logical_and(self._in_word[:-1], self._in_word[1:], out=continues_word[1:-1])
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        return from_bytes(
            self.data[self._in_word], segment_offsets(self.ends - self.starts)
        )

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and each word's index into them."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that lies within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1
