"""Tokenize batches of documents and split the token ids into pieces."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tightknit.llm.kernels.arrays import (
    segment_offsets,
    segment_ids,
    segment_positions,
    concat_ranges,
    segment_sums,
)
from tightknit.llm.kernels.words import (
    Words,
    to_bytes,
    from_bytes,
    text_chunks,
    text_slices,
)

# Flattened token ids, each word's start offset into them, and each word's token count.
WordIds = tuple[np.ndarray, np.ndarray, np.ndarray]

# Chunk size in bytes. Each distinct word is encoded once per chunk.
_VOCABULARY_BYTES = 48 << 20
_WORDS_PER_CALL = 10_000

# Sample words and whitespace used to detect which fast paths a tokenizer supports.
_PROBE_TEXT = "It's  a Test:\n\nnaïve\tUNBELIEVABLY!! long words, 12 345\r\n(and \x0b\x0c more) of the text. Über? "
_PROBE_TEXT += " ".join(f"mark{mark}" for mark in punctuation)

# Lowercase Latin-1 letters. Their Unicode normalisation and lowercasing do not depend on adjacent characters.
_LETTERS = ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_ONLY_LETTERS = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"


class Encoder:
    """Tokenizer wrapper with two fast paths, each used only if it matches full tokenization on a probe text.

    If the tokenizer discards whitespace, each distinct word is encoded once. If it also lowercases and splits off
    punctuation, "Word," and "word" share a stem, and stems of Latin-1 letters go directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = {
            ord(letter): self._as_model_sees(letter) for letter in _LETTERS
        }
        self._shortcut = next(
            filter(self._is_faithful, (self._encode_stems, self._encode_words)), None
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, flattened token ids and per-text token counts for each slice of ``texts``."""
        slices = text_slices(texts)
        if not self._shortcut:
            yield from (
                (rows, *_flatten_ids(self._fully(texts[rows].to_pylist())))
                for rows in slices
            )
            return
        vocabulary, encoded_slices = _build_shared_vocabulary(
            texts[rows] for rows in slices
        )
        ids, starts, sizes = self._shortcut(vocabulary)
        for rows, (codes, offsets) in zip(slices, encoded_slices):
            n_ids = sizes[codes]
            yield rows, ids[concat_ranges(starts[codes], n_ids)], segment_sums(
                n_ids, offsets
            )

    def _as_model_sees(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _is_faithful(self, fast_path: Callable[[pa.Array], WordIds]) -> bool:
        ids, starts, sizes = fast_path(pa.array(_PROBE_TEXT.split()))
        return [ids[concat_ranges(starts, sizes)].tolist()] == list(
            self._fully([_PROBE_TEXT])
        )

    def _encode_stems(self, words: pa.Array) -> WordIds:
        data, offsets = to_bytes(words)
        stems = pc.ascii_rtrim(words, punctuation)
        has_alpha_stem = _is_alphabetic(stems)
        stem_ends = np.where(
            has_alpha_stem,
            offsets[:-1] + pc.binary_length(stems).to_numpy(),
            offsets[1:],
        )
        segments = from_bytes(
            data, np.append(0, np.column_stack([stem_ends, offsets[1:]]))
        )
        segments = pc.if_else(
            np.repeat(has_alpha_stem, 2), pc.utf8_lower(segments), segments
        ).dictionary_encode()
        pa.default_memory_pool().release_unused()
        ids, starts, sizes = self._encode_words(
            segments.dictionary, _is_alphabetic(segments.dictionary)
        )
        codes = segments.indices.to_numpy()
        n_ids = sizes[codes].reshape(-1, 2).sum(axis=1)
        return (
            ids[concat_ranges(starts[codes], sizes[codes])],
            segment_offsets(n_ids)[:-1],
            n_ids,
        )

    def _encode_words(
        self, words: pa.Array, is_alpha: np.ndarray | None = None
    ) -> WordIds:
        is_alpha = np.zeros(len(words), dtype=bool) if is_alpha is None else is_alpha
        alpha_rows = np.flatnonzero(is_alpha)
        other_rows = np.flatnonzero(~is_alpha)
        encoded_batches = [
            _flatten_ids(
                encode(
                    words.take(rows[i : i + _WORDS_PER_CALL])
                    .to_numpy(zero_copy_only=False)
                    .tolist()
                )
            )
            for rows, encode in (
                (alpha_rows, self._by_model),
                (other_rows, self._fully),
            )
            for i in range(0, len(rows) + 1, _WORDS_PER_CALL)
        ]
        ids, sizes = map(np.concatenate, zip(*encoded_batches))
        inverse_order = np.argsort(
            np.concatenate([alpha_rows, other_rows]), kind="stable"
        )
        return ids, segment_offsets(sizes)[inverse_order], sizes[inverse_order]

    def _fully(self, texts: list[str]) -> Iterator[list[int]]:
        return (
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        )

    def _by_model(self, words: list[str]) -> Iterator[list[int]]:
        normalized = (
            word if word.isascii() else word.translate(self._spellings)
            for word in words
        )
        return (
            [token.id for token in tokens]
            for tokens in map(self._tokenizer.model.tokenize, normalized)
        )


def tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize ``(doc_id, text)`` batches into ``(doc_id, piece, start, length, ids)`` batches."""
    for chunk in text_chunks(batches, _VOCABULARY_BYTES):
        for rows, ids, n_ids in encoder.encode(chunk["text"].fill_null("")):
            ids = np.insert(ids, np.cumsum(n_ids), end_id)
            n_ids = n_ids + 1
            n_pieces = -(-n_ids // capacity)
            doc_indices = segment_ids(n_pieces)
            piece_indices = segment_positions(n_pieces)
            lengths = np.minimum(
                n_ids[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"][rows].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": from_bytes(
                        ids.view(np.uint8), 4 * segment_offsets(lengths), pa.binary()
                    ),
                }
            )


def _build_shared_vocabulary(
    slices: Iterable[pa.Array],
) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the distinct words across all slices, plus each slice's dictionary codes and per-text word offsets."""
    strings, offsets = zip(
        *[(words.strings(), words.offsets) for words in map(Words, slices)]
    )
    encoded = pa.chunked_array(strings).dictionary_encode().combine_chunks()
    codes = np.split(
        encoded.indices.to_numpy(),
        np.cumsum([slice_offsets[-1] for slice_offsets in offsets]),
    )
    # Arrow's allocator would otherwise retain the words and their hash table, which are larger than all later data.
    del strings
    pa.default_memory_pool().release_unused()
    return encoded.dictionary, list(zip(codes, offsets))


def _is_alphabetic(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, _ONLY_LETTERS).to_numpy(zero_copy_only=False)


def _flatten_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ids and list lengths, consuming one list at a time to avoid garbage collection."""
    ids, sizes = [], []
    for id_list in id_lists:
        ids += id_list
        sizes.append(len(id_list))
    return np.array(ids, "<u4"), np.array(sizes, np.int64)
