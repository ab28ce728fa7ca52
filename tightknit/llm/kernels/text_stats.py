"""Compute the per-text counts used to assess text quality."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from tightknit.llm.kernels.arrays import (
    combine_hashes,
    span_mask,
    segment_ids,
    segment_sums,
    span_hashes,
    to_structs,
    window_hashes,
)
from tightknit.llm.kernels.words import Words

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 8


def count_texts(texts: pa.Array) -> pa.Array:
    """Return a struct with the ``COUNT_COLUMNS`` fields for each text."""
    words = Words(texts)

    def count_bytes(values: bytes | range) -> np.ndarray:
        positions = np.flatnonzero(
            np.isin(np.arange(256), list(values)).take(words.data)
        )
        return np.diff(np.searchsorted(positions, words.text_offsets))

    n_lines, n_dup_lines = _count_lines(words)
    return to_structs(
        n_words=words.counts,
        # Count code points by excluding UTF-8 continuation bytes (0x80 to 0xBF).
        word_chars=segment_sums(words.ends - words.starts, words.offsets)
        - count_bytes(range(0x80, 0xC0)),
        n_symbols=count_bytes(_SYMBOLS),
        n_capitals=count_bytes(range(ord("A"), ord("Z") + 1)),
        n_digits=count_bytes(b"0123456789"),
        n_lines=n_lines,
        n_dup_lines=n_dup_lines,
        n_repeat_words=_count_repeat_words(words),
    )


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line in the same text."""
    line_offsets = np.union1d(
        words.text_offsets, np.flatnonzero(words.data == ord("\n")) + 1
    )
    first_words = np.searchsorted(words.starts, line_offsets)
    has_word = np.diff(first_words) > 0
    starts = line_offsets[:-1][has_word]
    ends = line_offsets[1:][has_word]
    text_ids = words.text_of(first_words[:-1][has_word])
    hashes = span_hashes(words.data, starts, ends - (words.data[ends - 1] == ord("\n")))
    is_duplicate = pd.Index(combine_hashes(hashes, text_ids)).duplicated()
    return np.bincount(text_ids, minlength=len(words.counts)), np.bincount(
        text_ids[is_duplicate], minlength=len(words.counts)
    )


def _count_repeat_words(words: Words) -> np.ndarray:
    """Count the words covered by n-grams that occur at least twice in their text, including the first occurrence."""
    starts = words.window_starts(_REPEAT_WINDOW)
    ngram_keys = combine_hashes(
        window_hashes(words.hashes(), _REPEAT_WINDOW)[starts],
        segment_ids(words.counts)[starts],
    )
    starts = starts[pd.Index(ngram_keys).duplicated(keep=False)]
    return segment_sums(
        span_mask(starts, starts + _REPEAT_WINDOW, len(words)), words.offsets
    )
