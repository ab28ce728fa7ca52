"""Scatter-gather scoring with a bigram model too large for one task: build requests, score by bucket, aggregate.

Each text chunk routes every token to its bigram's bucket, tagged with its document's index in the chunk (its *slot*),
and receives one sum per slot. A bigram of two rare words needs two buckets, so it is split into two lookups with
separate slots, which are combined during aggregation. Responses are fixed-point negative log10 values, so their sums
are order-independent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext

from tightknit.llm.kernels.arrays import (
    segment_offsets,
    segment_ids,
    run_starts,
    to_lists,
)
from tightknit.llm.kernels.bigrams import PARCEL_BYTES, encode_bigrams
from tightknit.llm.kernels.gibbs import Prior
from tightknit.llm.kernels.parcels import (
    PACKED_PAIRS_SCHEMA,
    RARE_FLAG,
    encode_varints,
    pack_pairs,
    decode_varints,
    unpack_pairs,
)
from tightknit.llm.kernels.restaurants import (
    BucketLayout,
    PairCounts,
    sum_by,
    unpack_fields,
)
from tightknit.llm.kernels.words import text_chunks, text_slices

# Row types, in the order a bucket reads them. QUESTION is a scoring request; ROLL is a chunk's document manifest.
PAIRS, SAMPLES, QUESTION, ROLL = range(4)

REQUEST_SCHEMA = f"{PACKED_PAIRS_SCHEMA}, kind int, chunk long, doc_ids array<long>"
RESPONSE_SCHEMA = "chunk long, numbers binary, doc_ids array<long>"
SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# Additive smoothing constant for the unigram baseline.
SMOOTHING = 0.1

_FIXED_POINT_UNIT = 2.0**-32
_RESPONSE_WIDTH = 4


@dataclass(frozen=True)
class ModelSummary:
    """Bounded-size model statistics: per-code counts, mean table counts and mean root probabilities, plus totals."""

    layout: BucketLayout
    context_prior: Prior
    counts: np.ndarray
    context_tables: np.ndarray
    probabilities: np.ndarray
    n_tokens: int
    n_words: int
    n_samples: int


class Predictor:
    """The predictive weights of one bucket, averaged over the samples.

    Per-word arrays hold all frequent words, then the bucket's local words, then one fallback entry for any other word.
    """

    def __init__(
        self,
        summary: ModelSummary,
        bucket: int,
        pairs: PairCounts,
        sums: list[np.ndarray],
    ):
        prior = summary.context_prior
        n_words = len(pairs.codes) + 1
        tables = np.ones(len(pairs.keys))
        root_probs = np.full(n_words, summary.probabilities[-1])
        owned_idx = np.flatnonzero(summary.layout.is_at_home(pairs.codes, bucket))
        tables[pairs.is_repeated], root_probs[owned_idx] = (
            total / summary.n_samples for total in sums
        )
        # Each token is the context of exactly one other, so a context's customer count equals its word's token count.
        counts = np.append(summary.counts, sum_by(pairs.context, pairs.counts, n_words))
        total_tables = np.append(
            summary.context_tables, sum_by(pairs.context, tables, n_words)
        )

        self._words = pd.Index(pairs.codes)
        self._keys = pd.Index(pairs.keys)
        self._n_codes = summary.layout.n_codes
        total_customers = counts[
            self._listed_at(pairs.codes[pairs.context], pairs.context)
        ]
        self._own = np.append(
            prior.own_weight(pairs.counts, tables, total_customers), 0
        )
        self._parent = prior.parent_weight(total_tables, counts)
        self._root = np.append(summary.probabilities, root_probs)
        self._base = _to_fixed_neg_log10(
            (counts + SMOOTHING)
            / (summary.n_tokens + SMOOTHING * (summary.n_words + 1))
        )
        self._is_unknown = counts == 0

    def answer(self, requests: pa.RecordBatch) -> pa.Array:
        """For each request row, encode every slot with its total score, baseline score and unknown token count.

        For a bigram of two rare words, the values are instead the backoff weight, the bigram weight and an unseen flag.
        """
        contexts, words, slots, sizes = unpack_pairs(requests, self._n_codes)
        context_idx = self._words.get_indexer(contexts)
        word_idx = self._words.get_indexer(words)
        bigram_weights = self._own[
            self._keys.get_indexer(
                np.where(word_idx < 0, -1, context_idx * len(self._words) + word_idx)
            )
        ]
        context_idx = self._listed_at(contexts, context_idx)
        word_idx = self._listed_at(words, word_idx)
        columns = [
            _to_fixed_neg_log10(
                bigram_weights + self._parent[context_idx] * self._root[word_idx]
            ),
            self._base[word_idx],
            self._is_unknown[word_idx],
        ]
        split_idx = np.flatnonzero((contexts >= RARE_FLAG) & (words >= RARE_FLAG))
        columns[0][split_idx], columns[1][split_idx] = _to_fixed_neg_log10(
            self._parent[context_idx[split_idx]]
        ), _to_fixed_neg_log10(bigram_weights[split_idx])
        columns[2][split_idx] = bigram_weights[split_idx] == 0

        groups, keys = pd.factorize(segment_ids(sizes) << 32 | slots, sort=True)
        sums = [
            sum_by(groups, values.astype(np.int64, copy=False), len(keys))
            for values in columns
        ]
        offsets = _RESPONSE_WIDTH * np.searchsorted(
            keys >> 32, np.arange(len(sizes) + 1)
        )
        return encode_varints(
            np.column_stack([keys & 0xFFFFFFFF, *sums]).ravel(), offsets
        )

    def _listed_at(self, codes: np.ndarray, local_idx: np.ndarray) -> np.ndarray:
        return np.where(
            codes < RARE_FLAG,
            codes.view(np.int64),
            local_idx + self._n_codes * (local_idx >= 0),
        )


def ask(
    batches: Iterable[pa.RecordBatch], layout: BucketLayout
) -> Iterator[pa.RecordBatch]:
    """Convert ``(doc_id, text)`` to ``REQUEST_SCHEMA`` rows: each chunk's packed pairs and token count manifest."""
    for chunk_id, docs in enumerate(
        text_chunks(batches, PARCEL_BYTES), TaskContext.get().partitionId() << 32
    ):
        packed_pairs, manifest = _pack_pairs_and_manifest(docs["text"], layout)
        yield _build_request_batch(
            packed_pairs,
            QUESTION,
            chunk_id,
            pa.nulls(len(packed_pairs["bucket"]), pa.list_(pa.int64())),
        )

        null_binary = pa.nulls(1, pa.binary())
        columns = {
            "bucket": [-1 - chunk_id],
            "codes": null_binary,
            "hashes": null_binary,
            "numbers": manifest,
        }
        yield _build_request_batch(
            columns,
            ROLL,
            chunk_id,
            to_lists(docs["doc_id"], segment_offsets([len(docs)])),
        )


def answer(
    batches: Iterable[pa.RecordBatch], summary: ModelSummary
) -> Iterator[pa.RecordBatch]:
    """Score requests and yield ``RESPONSE_SCHEMA`` rows.

    The input must be sorted by bucket, salt and kind. Only one bucket's model is held in memory at a time.
    """
    empty = np.zeros(0, np.uint64)
    default_predictor = Predictor(
        summary, 0, PairCounts(empty, empty, empty), [empty, empty]
    )
    predictors, pairs = {}, None
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        kinds = batch["kind"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(buckets, kinds)).tolist(), len(batch)]
        ):
            rows = batch[start:end]
            if kinds[start] == PAIRS:
                predictors = {}
                pairs = PairCounts(*unpack_pairs(rows, summary.layout.n_codes)[:3])
            elif kinds[start] == SAMPLES:
                sums = unpack_fields(rows["sums"][0].values)
                predictors = {
                    buckets[start]: Predictor(summary, buckets[start], pairs, sums)
                }
                pairs = None
            elif kinds[start] == ROLL:
                yield rows.select(["chunk", "numbers", "doc_ids"])
            else:
                for requests in (
                    rows[row_slice]
                    for row_slice in text_slices(rows["numbers"], 1 << 20)
                ):
                    responses = predictors.get(
                        buckets[start], default_predictor
                    ).answer(requests)
                    yield requests.select(["chunk", "numbers", "doc_ids"]).set_column(
                        1, "numbers", responses
                    )


def add_answers(answers: pa.Table) -> pa.Table:
    """Aggregate one chunk's manifest and responses into one ``SCORE_SCHEMA`` row per document."""
    is_manifest = answers["doc_ids"].is_valid().to_numpy(zero_copy_only=False)
    manifest = answers.filter(is_manifest)
    doc_ids = manifest["doc_ids"][0].values
    n_tokens, split_doc_slots = np.split(
        decode_varints(manifest["numbers"].combine_chunks())[0], [len(doc_ids)]
    )
    values, _ = decode_varints(answers["numbers"].filter(~is_manifest).combine_chunks())
    slots, *columns = values.reshape(-1, _RESPONSE_WIDTH).T
    sums = np.array(
        [
            sum_by(slots, column, len(doc_ids) + 2 * len(split_doc_slots))
            for column in columns
        ]
    )

    (backoff_scores, bigram_scores, is_unseen), word_results = (
        sums[:, len(doc_ids) :: 2],
        sums[:, len(doc_ids) + 1 :: 2],
    )
    word_results[0] = _to_fixed_neg_log10(
        (1 - is_unseen) * 10 ** (-_FIXED_POINT_UNIT * bigram_scores)
        + 10 ** (-_FIXED_POINT_UNIT * (backoff_scores + word_results[0]))
    )
    split_sums = [
        sum_by(split_doc_slots, column, len(doc_ids)) for column in word_results
    ]
    score, base_score, n_unknown = sums[:, : len(doc_ids)] + split_sums
    counts = {"n_tokens": n_tokens, "n_known": n_tokens - n_unknown}
    return pa.table(
        {
            "doc_id": doc_ids,
            **counts,
            "base_score": -base_score * _FIXED_POINT_UNIT,
            "score": -score * _FIXED_POINT_UNIT,
        }
    )


def _pack_pairs_and_manifest(
    texts: pa.Array, layout: BucketLayout
) -> tuple[dict, pa.Array]:
    """Return the packed pairs and a manifest: each text's token count, then each split bigram's document slot."""
    contexts, words, n_tokens = encode_bigrams(texts, layout)
    slots = segment_ids(n_tokens)
    split_idx = np.flatnonzero((contexts >= RARE_FLAG) & (words >= RARE_FLAG))
    manifest = encode_varints(
        np.append(n_tokens, slots[split_idx]),
        segment_offsets([len(texts) + len(split_idx)]),
    )
    slots[split_idx] = len(texts) + 2 * np.arange(len(split_idx))
    slots = np.append(slots, slots[split_idx] + 1)
    words = np.append(words, words[split_idx])
    contexts = np.append(
        contexts, np.full(len(split_idx), layout.no_context, np.uint64)
    )
    return (
        pack_pairs(
            layout.buckets(contexts, words), contexts, words, slots, layout.n_codes
        ),
        manifest,
    )


def _build_request_batch(
    columns: dict, kind: int, chunk_id: int, doc_ids: pa.Array
) -> pa.RecordBatch:
    metadata = {
        "kind": np.full(len(doc_ids), kind, np.int32),
        "chunk": np.full(len(doc_ids), chunk_id),
    }
    return pa.record_batch({**columns, **metadata, "doc_ids": doc_ids})


def _to_fixed_neg_log10(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to fixed-point negative log10 values. A probability of 0 maps to 0."""
    return np.rint(
        np.log10(np.where(probabilities > 0, probabilities, 1)) / -_FIXED_POINT_UNIT
    ).astype(np.int64)
