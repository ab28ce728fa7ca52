"""Extract word and stem (word prefix) features from a batch of texts for a linear classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tightknit.llm.kernels.arrays import (
    combine_hashes,
    segment_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
    to_lists,
    to_structs,
)
from tightknit.llm.kernels.letters import extract_letter_runs, hash_padded_chars
from tightknit.llm.kernels.words import Words

# Stems let the classifier recognise variants of an insult that are missing from the labelled data.
STEM_LENGTHS = range(3, 9)


@dataclass(frozen=True)
class TextFeatures:
    """Sparse features. Text ``t`` has ``n_words[t]`` words and the next ``sizes[t]`` of ``columns`` and ``values``.

    Each column is an index into ``hashes``. A feature that occurs n times in a text has the value ``log2(1 + n)``.
    """

    hashes: pd.Index
    n_words: np.ndarray
    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def cues_of(texts: pa.Array, vocabulary: pd.Index | None = None) -> TextFeatures:
    """Extract features from full texts, limited to ``vocabulary`` if given. Each distinct token is processed once."""
    tokenized = Words(texts)
    tokens, token_ids = tokenized.vocabulary()
    words = extract_letter_runs(tokens)
    hashes, is_feature = _hash_word_features(words)
    vocabulary = (
        pd.Index(pd.unique(hashes[is_feature])) if vocabulary is None else vocabulary
    )
    columns = vocabulary.get_indexer(hashes[is_feature])
    is_feature[is_feature] = columns >= 0

    per_token = segment_sums(is_feature.sum(axis=1), words.offsets)
    occurrences = columns[columns >= 0][
        concat_ranges(segment_offsets(per_token)[token_ids], per_token[token_ids])
    ]
    packed_keys = (
        np.repeat(segment_ids(tokenized.counts) << 32, per_token[token_ids])
        | occurrences
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    sizes = np.bincount(packed_keys >> 32, minlength=len(texts))
    n_words = segment_sums(words.counts[token_ids], tokenized.offsets)
    return TextFeatures(
        vocabulary,
        n_words,
        sizes,
        packed_keys.astype(np.int32),
        np.log2(1 + counts).astype(np.float32),
    )


def cue_differences(texts: pa.Array, others: pa.Array) -> pa.Array:
    """Return ``(hashes, values)`` per row: the non-zero features of ``texts`` minus ``others``, sorted by hash."""
    features = cues_of(pa.concat_arrays([texts, others]))
    is_other, rows = np.divmod(segment_ids(features.sizes), len(texts))
    signed = {
        "row": rows,
        "hash": features.hashes.values[features.columns],
        "value": np.where(is_other, -1, 1) * features.values,
    }
    diffs = (
        pd.DataFrame(signed)
        .groupby(["row", "hash"], as_index=False)
        .sum()
        .query("value != 0")
    )
    offsets = segment_offsets(np.bincount(diffs["row"], minlength=len(texts)))
    return to_structs(
        hashes=to_lists(diffs["hash"].values, offsets),
        values=to_lists(diffs["value"].values, offsets),
    )


def _hash_word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of word and stem hashes per word, and a mask of the features each word is long enough to have."""
    char_hashes, starts, sizes = hash_padded_chars(words.strings())
    hashes = [words.hashes()]
    stem_hash = np.zeros(len(words), np.uint64)
    for length in range(1, STEM_LENGTHS.stop):
        stem_hash = combine_hashes(
            stem_hash, char_hashes[starts + np.minimum(length, sizes - 1)]
        )
        if length in STEM_LENGTHS:
            hashes.append(stem_hash)
    return np.column_stack(hashes).view(np.int64), sizes[:, None] - 2 >= np.array(
        [0, *STEM_LENGTHS]
    )
