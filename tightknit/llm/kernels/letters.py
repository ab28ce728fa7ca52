"""Tokenization into runs of Unicode letters, and character hashing for n-grams."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tightknit.llm.kernels.arrays import mix64, segment_offsets
from tightknit.llm.kernels.words import Words


def extract_letter_runs(tokens: pa.Array) -> Words:
    """Extract lowercased runs of letters and combining marks from each token. Tokens must not contain whitespace."""
    code_points = _code_points("\n".join(tokens.to_pylist()))
    lookup = np.full(int(code_points.max(initial=ord("\n"))) + 1, ord(" "), np.uint32)
    lookup[ord("\n")] = ord("\n")
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup[code_point] = ord(chr(code_point).lower()[0])
    lines = pa.array([lookup[code_points].tobytes().decode("utf-32-le")])
    return Words(pc.split_pattern(lines, "\n").flatten()[: len(tokens)])


def hash_padded_chars(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return the character hashes, word offsets and padded lengths."""
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
    return (
        mix64(_code_points(f" {'  '.join(words.to_pylist())} ")),
        segment_offsets(lengths)[:-1],
        lengths,
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
