"""Bigram model training tasks: count tokens, partition bigrams into buckets, and run Gibbs sweeps per bucket."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa

from tightknit.llm.kernels.arrays import segment_offsets, to_lists, to_structs
from tightknit.llm.kernels.gibbs import Prior
from tightknit.llm.kernels.parcels import (
    RARE_FLAG,
    encode_varints,
    pack_pairs,
    decode_varints,
    unpack_pairs,
)
from tightknit.llm.kernels.restaurants import (
    BucketLayout,
    PairCounts,
    Seating,
    SweepState,
    sum_by,
    unpack_fields,
)
from tightknit.llm.kernels.words import Words, text_chunks

# Hash of the end-of-text token, which also serves as the context of a text's first token.
END_TOKEN = 0

# Bytes of input text per set of parcels (serialised bigram counts).
PARCEL_BYTES = 6 << 20

_CHUNKS_PER_COUNT = 24

WORD_COUNTS = ("code", "context_tables", "root_customers", "root_tables")
TALLY_SCHEMA = ", ".join(f"{name} long" for name in WORD_COUNTS)
SEATING_SCHEMA = f"bucket long, seating array<binary>, tally binary, news array<struct<bucket long, {TALLY_SCHEMA}>>"


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and the token count per text, lower-casing A-Z and appending ``END_TOKEN`` to each text."""
    words = Words(texts, lower=True)
    return np.insert(words.hashes(), words.offsets[1:], END_TOKEN), words.counts + 1


def encode_bigrams(
    texts: pa.Array, layout: BucketLayout
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context codes, the token codes and the token count per text."""
    hashes, n_tokens = token_hashes(texts)
    codes = layout.codes(hashes)
    return np.roll(codes, 1), codes, n_tokens


def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial ``(token, n)`` counts, pre-aggregated over several text chunks at a time."""
    partials = (
        pd.Series(token_hashes(chunk["text"])[0]).value_counts(sort=False)
        for chunk in text_chunks(batches)
    )
    while group := list(islice(partials, _CHUNKS_PER_COUNT)):
        counts = pd.concat(group)
        codes, tokens = pd.factorize(counts.index.to_numpy())
        yield pa.record_batch(
            {
                "token": tokens.view(np.int64),
                "n": sum_by(codes, counts.to_numpy(), len(tokens)),
            }
        )


def send_pairs(
    batches: Iterable[pa.RecordBatch], layout: BucketLayout
) -> Iterator[pa.RecordBatch]:
    """Pack bigram counts into parcels by bucket. A bigram of two rare words goes to both words' home buckets."""
    for chunk in text_chunks(batches, PARCEL_BYTES):
        yield pa.record_batch(
            pack_pairs(*_count_bucketed_bigrams(chunk["text"], layout), layout.n_codes)
        )


def merge_parcels(parcels: pa.Table, n_codes: int) -> pa.Table:
    """Merge a bucket's parcels into one and add an ``n_tokens`` total."""
    contexts, words, counts = PairCounts(
        *unpack_pairs(parcels.combine_chunks().to_batches()[0], n_codes)[:3]
    ).as_codes()
    merged = pack_pairs(
        np.full(len(counts), parcels["bucket"][0].as_py()),
        contexts,
        words,
        counts,
        n_codes,
    )
    return pa.table({**merged, "n_tokens": [counts.sum()]})


def seat_buckets(
    batches: Iterable[pa.RecordBatch], layout: BucketLayout, priors: tuple[Prior, Prior]
) -> Iterator[pa.RecordBatch]:
    """Build each bucket's initial ``SEATING_SCHEMA`` row from its merged parcel."""
    for batch in batches:
        for row, bucket in enumerate(batch["bucket"].to_pylist()):
            pairs = PairCounts(*unpack_pairs(batch[row : row + 1], layout.n_codes)[:3])
            yield _build_seating_row(
                Seating.start(pairs, layout, bucket, priors), layout, bucket
            )


def sweep_bucket(
    row: pa.Table,
    updates: pa.Table,
    layout: BucketLayout,
    state: SweepState,
    is_sample: bool,
) -> pa.Table:
    """Run one Gibbs sweep on a bucket using its incoming count updates, and return its next ``SEATING_SCHEMA`` row."""
    bucket = row["bucket"][0].as_py()
    seating = Seating(*unpack_fields(row["seating"][0].values))
    seating.sweep(
        layout,
        bucket,
        state,
        np.array([updates[name].to_numpy() for name in WORD_COUNTS]),
        is_sample,
    )
    return pa.Table.from_batches([_build_seating_row(seating, layout, bucket)])


def add_tallies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode packed tallies into ``TALLY_SCHEMA`` rows, summed by code within each batch."""
    for batch in batches:
        values, sizes = decode_varints(batch["tally"])
        codes, *counts = np.hstack(
            [
                tally.reshape(len(WORD_COUNTS), -1)
                for tally in np.split(values, np.cumsum(sizes))
            ]
        )
        group_ids, codes = pd.factorize(codes)
        yield pa.record_batch(
            [codes, *[sum_by(group_ids, column, len(codes)) for column in counts]],
            names=WORD_COUNTS,
        )


def _count_bucketed_bigrams(texts: pa.Array, layout: BucketLayout) -> list[np.ndarray]:
    """Return the bucket, context, word and count arrays for the distinct bigrams in the texts."""
    contexts, words, _ = encode_bigrams(texts, layout)
    contexts, words, counts = PairCounts(
        contexts, words, np.ones(len(words), np.int32)
    ).as_codes()
    buckets = layout.buckets(contexts, words)
    replicated = np.flatnonzero((words >= RARE_FLAG) & (layout.home(words) != buckets))
    columns = (
        np.concatenate([column, column[replicated]])
        for column in (contexts, words, counts)
    )
    return [np.concatenate([buckets, layout.home(words[replicated])]), *columns]


def _build_seating_row(
    seating: Seating, layout: BucketLayout, bucket: int
) -> pa.RecordBatch:
    tally = seating.tally(layout, bucket).ravel()
    updates = to_structs(
        **dict(zip(("bucket", *WORD_COUNTS), seating.news(layout, bucket)))
    )
    packed, updates = (
        to_lists(values, [0, len(values)]) for values in (seating.packed(), updates)
    )
    tally = encode_varints(tally, segment_offsets([len(tally)]))
    return pa.record_batch(
        {"bucket": [bucket], "seating": packed, "tally": tally, "news": updates}
    )
