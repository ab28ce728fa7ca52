"""Build one shard of an inverted index and accumulate its documents' BM25 scores for a batch of queries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tightknit.llm.kernels.arrays import (
    from_lists,
    segment_offsets,
    segment_ids,
    segment_positions,
    concat_ranges,
    to_lists,
)
from tightknit.llm.kernels.words import Words, to_bytes, from_bytes

# Byte translation table: lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps the rest to spaces.
_TERM_BYTES = np.frombuffer(
    bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower(),
    np.uint8,
)

_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "slots": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class BM25Scorer:
    """Okapi BM25 in integer arithmetic. Holds the corpus totals, ``k1`` in tenths and ``b`` in hundredths."""

    n_docs: int
    n_terms: int
    k1: int
    b: int

    def damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return the denominator's length normalization term. Intermediates may exceed 64 bits, but results fit."""
        relative_lengths = (
            doc_lengths.astype(object) * (self.b * self.n_docs) // self.n_terms
        )
        return self.k1 * (100 - self.b + relative_lengths.astype(np.int64))


def extract_terms(texts: pa.Array) -> Words:
    """Tokenize each text into terms, preserving their order."""
    data, offsets = to_bytes(texts)
    return Words(from_bytes(_TERM_BYTES[data], offsets))


def term_lists(texts: pa.Array) -> pa.Array:
    """Return the output of ``extract_terms`` as a list column."""
    terms = extract_terms(texts)
    return to_lists(terms.strings(), terms.offsets)


def index_shard(
    docs: pa.RecordBatch, shard: int, allowed_terms: pa.Array | None
) -> Iterator[pa.RecordBatch]:
    """Yield a null-term metadata row of document IDs and lengths, then one posting list row per term."""
    words = extract_terms(docs["text"])
    non_empty = np.flatnonzero(words.counts)
    if not len(non_empty):
        return
    doc_lengths = words.counts[non_empty]
    row_offsets = [0, len(non_empty)]
    yield _build_index_batch(
        shard,
        counts=to_lists(doc_lengths, row_offsets),
        doc_ids=to_lists(docs["doc_id"].take(non_empty), row_offsets),
    )

    vocabulary, codes = words.vocabulary()
    term_doc_keys = codes.astype(np.int64) * len(non_empty) + segment_ids(doc_lengths)
    if allowed_terms is not None:
        term_doc_keys = term_doc_keys[
            pc.is_in(vocabulary, allowed_terms).to_numpy(zero_copy_only=False)[codes]
        ]
    term_doc_keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
    terms, n_postings = np.unique(term_doc_keys // len(non_empty), return_counts=True)
    offsets = segment_offsets(n_postings)
    slots = to_lists(term_doc_keys % len(non_empty), offsets)
    yield _build_index_batch(
        shard,
        term=vocabulary.take(terms),
        slots=slots,
        counts=to_lists(term_freqs, offsets),
    )


def update_accumulators(
    query_batch: pa.Table, postings: pa.Table, scorer: BM25Scorer
) -> pa.Table:
    """Return the single-row query batch with the scores from one term partition added to its accumulators."""
    sizes, slots, scores = _flatten_scores(
        _accumulate_scores(query_batch, postings, scorer)
    )
    for name, values in {
        "sizes": sizes.astype(np.int32),
        "slots": slots.astype(np.int32),
        "scores": scores,
    }.items():
        query_batch = query_batch.set_column(
            query_batch.column_names.index(name),
            name,
            to_lists(values, [0, len(values)]),
        )
    return query_batch


def select_top_documents(
    query_batch: pa.Table, postings: pa.Table, scorer: BM25Scorer, k: int
) -> pa.Table:
    """Score the last term partition and return each query's top ``k`` in this shard as ``(item, doc_id, score)``."""
    doc_ids, _ = from_lists(query_batch["doc_ids"])
    sizes, slots, scores = _flatten_scores(
        _top_k_with_ties(*hits, k)
        for hits in _accumulate_scores(query_batch, postings, scorer)
    )
    query_idx = segment_ids(sizes)
    id_ranks = pc.rank(doc_ids).to_numpy()
    top_k = np.lexsort((id_ranks[slots], -scores, query_idx))[
        segment_positions(sizes) < k
    ]
    first_query_id = query_batch["bundle"][0].as_py()
    return pa.table(
        {
            "item": first_query_id + query_idx[top_k],
            "doc_id": doc_ids.take(slots[top_k]),
            "score": scores[top_k],
        }
    )


def _accumulate_scores(
    query_batch: pa.Table, postings: pa.Table, scorer: BM25Scorer
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query in the batch, yield the slots and updated scores of the documents with a positive score."""
    doc_lengths, sizes, acc_slots, acc_scores = (
        _flatten_list_column(query_batch, name)[0]
        for name in ("lengths", "sizes", "slots", "scores")
    )
    (slots, n_postings), (term_freqs, _) = _flatten_list_column(
        postings, "slots"
    ), _flatten_list_column(postings, "counts")
    saturated_tf = (
        1_000_000_000
        * term_freqs
        // (1000 * term_freqs + scorer.damping(doc_lengths)[slots])
    )
    posting_scores = np.repeat(postings["weight"].to_numpy(), n_postings) * saturated_tf
    starts = segment_offsets(n_postings)

    query_idx, queries_per_term = _flatten_list_column(postings, "askers")
    terms_per_query = np.bincount(query_idx, minlength=len(sizes))
    query_terms = np.split(
        segment_ids(queries_per_term)[np.argsort(query_idx)],
        np.cumsum(terms_per_query)[:-1],
    )
    for terms, start, size in zip(query_terms, segment_offsets(sizes), sizes):
        scores = np.zeros(len(doc_lengths), np.int64)
        scores[acc_slots[start : start + size]] = acc_scores[start : start + size]
        posting_idx = concat_ranges(starts[terms], n_postings[terms])
        np.add.at(scores, slots[posting_idx], posting_scores[posting_idx])
        matched_slots = np.flatnonzero(scores)
        yield matched_slots, scores[matched_slots]


def _top_k_with_ties(
    slots: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots and scores of the top ``k`` documents, including ties at the cutoff."""
    if len(scores) <= k:
        return slots, scores
    is_top_k = scores >= np.partition(scores, -k)[-k]
    return slots[is_top_k], scores[is_top_k]


def _flatten_scores(
    query_hits: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slots, scores = zip(*query_hits)
    return (
        np.array([len(query_slots) for query_slots in slots]),
        np.concatenate(slots),
        np.concatenate(scores),
    )


def _flatten_list_column(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    values, sizes = from_lists(table[column])
    return values.to_numpy().astype(np.int64), sizes


def _build_index_batch(shard: int, **columns: pa.Array) -> pa.RecordBatch:
    n_rows = len(columns["counts"])
    columns["shard"] = pa.repeat(shard, n_rows)
    return pa.record_batch(
        {name: columns.get(name, pa.nulls(n_rows)) for name in _INDEX_SCHEMA.names}
    ).cast(_INDEX_SCHEMA)
