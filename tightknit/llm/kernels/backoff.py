"""Count word and character n-gram features per language, and score batches of texts with a backoff model.

A feature's *gain* in a language is its log10 frequency minus that of an unseen feature, stored as an integer multiple
of ``UNIT``. Features missing from a language have zero gain, so the model is sparse. Sums are exact in any order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tightknit.llm.kernels.arrays import (
    combine_hashes,
    from_lists,
    mix64,
    segment_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
    to_lists,
    to_structs,
    window_hashes,
)
from tightknit.llm.kernels.letters import extract_letter_runs, hash_padded_chars
from tightknit.llm.kernels.words import Words, text_chunks, text_slices

UNDETERMINED_LANGUAGE = "und"
UNIT = 1e-6

# The ``order`` of whole-word features. Character n-gram orders start at 1.
WORD = 0

# Each distinct word is processed once per chunk, so larger chunks are more efficient.
VOCABULARY_BYTES = 6 << 20

# Maximum number of cells (characters x languages) scored at once.
_MAX_CELLS = 1 << 20


@dataclass(frozen=True)
class FeatureGains:
    """Sparse ``(feature, language, gain)`` entries, sorted by feature hash."""

    features: np.ndarray
    languages: np.ndarray
    gains: np.ndarray
    n_languages: int

    def means(
        self, features: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the floored mean gains of each segment's known features, and a mask of segments that have any."""
        # Sorted lookups are cache-friendly: consecutive binary searches follow mostly the same path.
        distinct, inverse = np.unique(features, return_inverse=True)
        starts, ends = (
            np.searchsorted(self.features, distinct, side)[inverse]
            for side in ("left", "right")
        )
        n_entries = ends - starts
        entries = concat_ranges(starts, n_entries)
        n_known = segment_sums(n_entries > 0, segment_offsets(sizes))
        sums = np.zeros((len(sizes), self.n_languages), np.int64)
        flat_indices = (
            np.repeat(segment_ids(sizes) * self.n_languages, n_entries)
            + self.languages[entries]
        )
        np.add.at(sums.ravel(), flat_indices, self.gains[entries].astype(np.int64))
        return sums // np.maximum(n_known, 1)[:, None], n_known > 0

    def of_words(
        self, words: pa.Array, orders: Iterable[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (language x word) gains from each word's first matching order, and an out-of-vocabulary mask."""
        gains = np.zeros((self.n_languages, len(words)), np.int32)
        is_oov = np.ones(len(words), bool)
        for order in orders:
            oov_indices = np.flatnonzero(is_oov)
            oov_words = words.take(oov_indices)
            for chunk in text_slices(oov_words, _MAX_CELLS // max(self.n_languages, 1)):
                means, is_known = self.means(*extract_features(oov_words[chunk], order))
                gains[:, oov_indices[chunk]], is_oov[oov_indices[chunk]] = (
                    means.T,
                    ~is_known,
                )
        return gains, is_oov


def extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the words or their space-padded n-grams, and the count per word. Space unigrams are skipped."""
    if order == WORD:
        return Words(words).hashes().view(np.int64), np.ones(len(words), np.int64)
    (char_hashes, starts, sizes), trim = hash_padded_chars(words), int(order == 1)
    n_grams = np.maximum(sizes - order + 1 - 2 * trim, 0)
    ngram_hashes = window_hashes(char_hashes, order)[
        concat_ranges(starts + trim, n_grams)
    ]
    return (
        combine_hashes(ngram_hashes, mix64(np.array([order]))).view(np.int64),
        n_grams,
    )


def feature_lists(words: pa.Array, order: int) -> pa.Array:
    """Return the output of ``extract_features`` as a list column."""
    features, sizes = extract_features(words, order)
    return to_lists(features, segment_offsets(sizes))


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate ``(lang, text)`` rows into per-chunk ``(lang, word, n)`` counts."""
    for chunk in text_chunks(batches, VOCABULARY_BYTES):
        for lang in pc.unique(chunk["lang"]):
            tokens, token_ids = Words(
                chunk["text"].filter(pc.equal(chunk["lang"], lang))
            ).vocabulary()
            words = extract_letter_runs(tokens)
            counts = pa.table(
                {
                    "word": words.strings(),
                    "n": np.repeat(np.bincount(token_ids), words.counts),
                }
            )
            counts = counts.group_by("word", use_threads=False).aggregate(
                [("n", "sum")]
            )
            columns = {
                "lang": pa.repeat(lang, len(counts)),
                "word": counts["word"],
                "n": counts["n_sum"],
            }
            yield from pa.table(columns).to_batches()


def count_features(
    batches: Iterable[pa.RecordBatch], max_order: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate ``(lang, word, n)`` rows into ``(lang, order, feature, n)`` counts of words and their n-grams."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            for order in range(max_order + 1):
                hashes, sizes = extract_features(lang_batch["word"], order)
                codes, features = pd.factorize(hashes)
                counts = np.bincount(
                    codes, np.repeat(lang_batch["n"].to_numpy(), sizes)
                ).astype(np.int64)
                labels = {
                    "lang": pa.repeat(lang, len(features)),
                    "order": np.full(len(features), order, np.int32),
                }
                yield pa.record_batch({**labels, "feature": features, "n": counts})


def sum_gains(
    texts: pa.Array, model: FeatureGains, orders: Iterable[int], list_open: bool
) -> pa.Array:
    """Return ``(n_words, sums, open)`` per text: word count, total gain per language and out-of-vocabulary words.

    ``open`` holds ``(word, n)`` entries and is empty unless ``list_open`` is set. Texts without letters have no words.
    """
    tokenized = Words(_null_if_no_letters(texts))
    tokens, token_ids = tokenized.vocabulary()
    runs = extract_letter_runs(tokens)
    words, word_ids = runs.vocabulary()
    word_ids = word_ids[concat_ranges(runs.offsets[token_ids], runs.counts[token_ids])]
    n_words = segment_sums(runs.counts[token_ids], tokenized.offsets)

    gains, is_oov = model.of_words(words, orders)
    sums = np.array(
        [
            segment_sums(lang_gains[word_ids], segment_offsets(n_words))
            for lang_gains in gains
        ],
        np.int64,
    )
    oov_positions = np.flatnonzero((is_oov & list_open)[word_ids])
    text_ids = np.searchsorted(np.cumsum(n_words), oov_positions, side="right")
    packed_keys, counts = np.unique(
        text_ids << 32 | word_ids[oov_positions], return_counts=True
    )
    oov_counts = to_structs(word=words.take(packed_keys & 0xFFFFFFFF), n=counts)
    return to_structs(
        n_words=n_words,
        sums=to_lists(sums.T.ravel(), model.n_languages * np.arange(len(texts) + 1)),
        open=to_lists(
            oov_counts,
            segment_offsets(np.bincount(packed_keys >> 32, minlength=len(texts))),
        ),
    )


def predict_languages(
    sums: pa.Array, n_words: pa.Array, languages: list[str]
) -> pa.Array:
    """Compute ``(lang_pred, score, margin)`` from each text's summed gains."""
    n_words = n_words.to_numpy()
    sums = from_lists(sums)[0].to_numpy()
    means = (
        sums.reshape(len(n_words), len(languages))
        * UNIT
        / np.maximum(n_words, 1)[:, None]
    )
    best = np.full(len(n_words), len(languages))
    score = np.zeros(len(n_words))
    margin = np.zeros(len(n_words))
    if languages:
        has_words = n_words > 0
        # Pad with a zero-gain baseline, which serves as the runner-up when there is no other language.
        second, first = np.sort(np.pad(means[has_words], ((0, 0), (1, 0))))[:, -2:].T
        best[has_words], margin[has_words] = (
            means[has_words].argmax(axis=1),
            first - second,
        )
        score[has_words] = 1 / (10 ** (means[has_words] - first[:, None])).sum(axis=1)
    return to_structs(
        lang_pred=pa.array([*languages, UNDETERMINED_LANGUAGE]).take(best),
        score=score,
        margin=margin,
    )


def _null_if_no_letters(texts: pa.Array) -> pa.Array:
    """Replace texts without letters with null. Avoids Arrow's ``if_else``, which corrupts a sliced array's offsets."""
    has_letter = (
        pc.match_substring_regex(texts, r"\p{L}")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    return texts.take(pa.array(np.arange(len(texts)), mask=~has_letter))
