"""Chinese restaurant process state of a Pitman-Yor bigram model, for one bucket of word pairs.

Each context has a restaurant, in which each occurrence of a following word is a customer and that word is the dish.
Every table adds one customer to the root restaurant, which all contexts share. Predictions depend on the seating
arrangement only through the number of tables per dish, so these table counts are the sampled state.

A word has three *counts*: the tables in its own restaurant, and its customers and tables in the root. A rare word's
*home* bucket holds all its pairs, and so has its complete counts. A pair of two rare words is replicated to both home
buckets, which exchange those counts and then draw identical samples. Frequent words are spread over all buckets, and
their counts are shared through ``SweepState``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tightknit.llm.kernels.arrays import combine_hashes, segment_offsets, run_starts
from tightknit.llm.kernels.gibbs import Prior
from tightknit.llm.kernels.parcels import RARE_FLAG, encode_varints, decode_varints

# Random stream IDs, one for each kind of variable sampled in a Gibbs sweep.
_CONTEXT_RATE, _CONTEXT_TABLES, _ROOT_RATE, _ROOT_TABLES = range(4)


@dataclass(frozen=True)
class BucketLayout:
    """Partitioning of word pairs into buckets. ``frequent`` holds the frequent words' hashes, indexed by code."""

    frequent: np.ndarray
    n_buckets: int

    @property
    def no_context(self) -> int:
        """A sentinel code that is assigned to no word, so its restaurant is always empty."""
        return len(self.frequent)

    @property
    def n_codes(self) -> int:
        return len(self.frequent) + 1

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        indices = pd.Index(self.frequent).get_indexer(hashes)
        return np.where(indices >= 0, indices.view(np.uint64), hashes | RARE_FLAG)

    def names(self, codes: np.ndarray) -> np.ndarray:
        """Return layout-independent word IDs: the codes these words would have if none were frequent."""
        word_ids = codes.copy()
        is_frequent = codes < RARE_FLAG
        word_ids[is_frequent] = self.frequent[codes[is_frequent]] | RARE_FLAG
        return word_ids

    def home(self, codes: np.ndarray) -> np.ndarray:
        """Return the home bucket of each rare word."""
        return (codes % self.n_buckets).view(np.int64)

    def is_at_home(self, codes: np.ndarray, bucket: int) -> np.ndarray:
        return (codes >= RARE_FLAG) & (self.home(codes) == bucket)

    def buckets(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Assign each pair a bucket: by its context if rare, else by its word if rare, else by a hash of both."""
        return self.home(
            np.where(
                contexts >= RARE_FLAG,
                contexts,
                np.where(words >= RARE_FLAG, words, combine_hashes(contexts, words)),
            )
        )


@dataclass(frozen=True)
class SweepState:
    """Global state shared by all buckets for one sweep. ``counts`` has a column per frequent word, indexed by code."""

    context_prior: Prior
    root_prior: Prior
    n_words: int
    counts: np.ndarray
    all_customers: int
    all_tables: int
    seed: tuple[int, ...]

    def keys(self, stream_id: int, word_ids: np.ndarray) -> np.ndarray:
        """Derive each word's RNG key for this sweep and random stream."""
        return combine_hashes(
            word_ids,
            np.random.SeedSequence([stream_id, *self.seed]).generate_state(
                1, np.uint64
            ),
        )

    def root_probabilities(
        self, customers: np.ndarray, tables: np.ndarray
    ) -> np.ndarray:
        """Return the root's predictive probabilities, with a uniform base over the known words and one unknown word."""
        uniform = self.root_prior.parent_weight(self.all_tables, self.all_customers) / (
            self.n_words + 1
        )
        return (
            self.root_prior.own_weight(customers, tables, self.all_customers) + uniform
        )

    def draw_root_tables(
        self, customers: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        rate = self.root_prior.draw_rates(
            np.array([self.all_tables]), self.keys(_ROOT_RATE, np.zeros(1, np.uint64))
        )
        rates = np.repeat(rate / (self.n_words + 1), len(word_ids))
        return self.root_prior.draw_tables(
            customers, rates, self.keys(_ROOT_TABLES, word_ids)
        )


class PairCounts:
    """A bucket's distinct word pairs and their ``counts``. ``context`` and ``word`` index into the sorted codes."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray):
        indices, self.codes = pd.factorize(
            np.concatenate([contexts, words]), sort=True, size_hint=len(words) // 8
        )
        keys = indices[: len(contexts)] * len(self.codes) + indices[len(contexts) :]
        order = np.argsort(keys)
        group_starts = np.flatnonzero(run_starts(keys[order]))
        self.keys = keys[order[group_starts]]
        self.counts = np.add.reduceat(counts[order], group_starts, dtype=np.int64)
        self.context, self.word = np.divmod(self.keys, len(self.codes))
        self.is_repeated = self.counts > 1

    def as_codes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context code, word code and count of each pair."""
        return self.codes[self.context], self.codes[self.word], self.counts


@dataclass
class Seating:
    """Markov chain state of one bucket: fields per repeated pair, then fields per word, then two sample accumulators.

    A pair that occurs once always has exactly one table. The per-word counts cover only this bucket's pairs.
    """

    context: np.ndarray
    word: np.ndarray
    customers: np.ndarray
    tables: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    tables_sum: np.ndarray
    probability_sum: np.ndarray

    def __post_init__(self):
        self.codes, self.counts = self.codes.view(np.uint64), self.counts.reshape(3, -1)

    @classmethod
    def start(
        cls,
        pairs: PairCounts,
        layout: BucketLayout,
        bucket: int,
        priors: tuple[Prior, Prior],
    ) -> Seating:
        tables = priors[0].first_tables(pairs.counts)
        is_local = layout.is_at_home(pairs.codes, bucket)
        counts = [
            sum_by(side, tables, len(pairs.codes))
            for side in (pairs.context, pairs.word)
        ]
        counts = np.array([*counts, priors[1].first_tables(counts[1]) * is_local])
        context, word, *pair_state = (
            column[pairs.is_repeated]
            for column in (pairs.context, pairs.word, pairs.counts, tables)
        )
        is_needed = is_local | (pairs.codes < RARE_FLAG)
        is_needed[context] = is_needed[word] = True
        indices = np.cumsum(is_needed) - 1
        sums = (np.zeros_like(context), np.zeros(is_local.sum()))
        return cls(
            indices[context],
            indices[word],
            *pair_state,
            pairs.codes[is_needed],
            counts[:, is_needed],
            *sums,
        )

    def sweep(
        self,
        layout: BucketLayout,
        bucket: int,
        state: SweepState,
        remote_counts: np.ndarray,
        is_sample: bool,
    ) -> None:
        """Run one Gibbs sweep, first adding the current seating to the accumulators if ``is_sample`` is set.

        ``remote_counts`` holds the code and three counts of each word received from other home buckets.
        """
        is_local = layout.is_at_home(self.codes, bucket)
        is_frequent = self.codes < RARE_FLAG
        global_counts = self.counts.copy()
        word_ids = layout.names(self.codes)
        global_counts[:, is_frequent] = state.counts[:, self.codes[is_frequent]]
        global_counts[
            :, np.searchsorted(self.codes, remote_counts[0].view(np.uint64))
        ] = remote_counts[1:]
        root_probs = state.root_probabilities(*global_counts[1:])
        if is_sample:
            self.tables_sum += self.tables
            self.probability_sum += root_probs[is_local]

        rates = state.context_prior.draw_rates(
            global_counts[0], state.keys(_CONTEXT_RATE, word_ids)
        )
        keys = combine_hashes(
            state.keys(_CONTEXT_TABLES, word_ids)[self.context], word_ids[self.word]
        )
        tables = state.context_prior.draw_tables(
            self.customers, rates[self.context] * root_probs[self.word], keys
        )
        self.counts[:2] += [
            sum_by(side, tables - self.tables, len(self.codes))
            for side in (self.context, self.word)
        ]
        self.counts[2, is_local] = state.draw_root_tables(
            self.counts[1, is_local], word_ids[is_local]
        )
        self.tables = tables

    def tally(self, layout: BucketLayout, bucket: int) -> np.ndarray:
        """Return this bucket's frequent-word codes and counts, plus its own rare words' totals under ``no_context``."""
        is_frequent = self.codes < RARE_FLAG
        is_local = layout.is_at_home(self.codes, bucket)
        frequent_counts = np.vstack([self.codes.view(np.int64), self.counts])[
            :, is_frequent
        ]
        return np.column_stack(
            [
                frequent_counts,
                [layout.no_context, *self.counts[:, is_local].sum(axis=1)],
            ]
        )

    def news(self, layout: BucketLayout, bucket: int) -> np.ndarray:
        """Return ``(destination, code, counts)`` for each other bucket sharing a repeated pair with a local word."""
        is_local = layout.is_at_home(self.codes, bucket)
        src = np.concatenate([self.context, self.word])
        dst = np.concatenate([self.word, self.context])
        is_cross_bucket = is_local[src] & ((self.codes >= RARE_FLAG) & ~is_local)[dst]
        message_keys = (
            layout.home(self.codes[dst[is_cross_bucket]]) * len(self.codes)
            + src[is_cross_bucket]
        )
        dst_buckets, words = np.divmod(np.unique(message_keys), len(self.codes))
        return np.vstack(
            [dst_buckets, self.codes.view(np.int64)[words], self.counts[:, words]]
        )

    def packed(self) -> pa.Array:
        columns = [column.ravel().view(np.int64) for column in vars(self).values()]
        return encode_varints(
            np.concatenate(columns),
            segment_offsets([len(column) for column in columns]),
        )


def unpack_fields(packed: pa.Array) -> list[np.ndarray]:
    """Deserialize the fields of a packed ``Seating``, or a trailing slice of them."""
    values, sizes = decode_varints(packed)
    *columns, probability_sum = np.split(values, np.cumsum(sizes)[:-1])
    return [*columns, probability_sum.view(np.float64)]


def sum_by(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    sums = np.zeros(n_groups, values.dtype)
    np.add.at(sums, groups, values)
    return sums
