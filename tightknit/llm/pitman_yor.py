"""Language model scoring with a hierarchical Pitman-Yor bigram model, without vocabulary or context pruning.

Each context is a Chinese restaurant process whose parent is the shared unigram (root) restaurant; see Teh, "A
hierarchical Bayesian language model based on Pitman-Yor processes" (2006). The model is a table of bigram buckets,
and the number of buckets grows with the corpus. A rare word's bigrams are colocated in one bucket. Frequent words
would be hot keys, so their bigrams are spread across all buckets. Each Gibbs sweep resamples the seating of every
repeated bigram in parallel, using the root state from the previous sweep. Frequent-word counts are then aggregated,
and rare-word counts are sent to the buckets that hold a bigram containing the word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tightknit.llm.frames import DOC_KEY, select_keyed_texts, workspace
from tightknit.llm.kernels.bigrams import (
    PARCEL_BYTES,
    SEATING_SCHEMA,
    TALLY_SCHEMA,
    WORD_COUNTS,
    add_tallies,
    count_tokens,
    merge_parcels,
    seat_buckets,
    send_pairs,
    sweep_bucket,
)
from tightknit.llm.kernels.gibbs import Prior
from tightknit.llm.kernels.parcels import PACKED_PAIRS_SCHEMA, RARE_FLAG
from tightknit.llm.kernels.predictions import (
    RESPONSE_SCHEMA,
    PAIRS,
    REQUEST_SCHEMA,
    SAMPLES,
    SCORE_SCHEMA,
    ModelSummary,
    add_answers,
    answer,
    ask,
)
from tightknit.llm.kernels.restaurants import BucketLayout, SweepState
from tightknit.plans.joins import HotKeys, repartition_for_compute, union
from tightknit.plans.staging import SizedFrame, release_staged_tables, stage
from tightknit.settings import get_shuffle_partitions

CONTEXT_PRIOR = Prior(discount=0.85, strength=10.0)
ROOT_PRIOR = Prior(discount=0.7, strength=10.0)

# If the corpus cannot fill this many buckets, shrink them (down to a tenth of their size) to keep all cores busy.
_TARGET_BUCKETS = 64

# A word whose bigrams could exceed this fraction of a bucket is spread across all buckets.
_HOT_KEY_FRACTION = 0.5

# Every task holds 32 bytes per frequent word. This limit is enough for tens of trillions of tokens.
_MAX_FREQUENT_WORDS = 1 << 22


@dataclass(frozen=True)
class BigramModel:
    """A trained model: two materialized tables with one row per bucket, and a ``summary`` of bounded size."""

    pairs: DataFrame
    samples: DataFrame
    summary: ModelSummary


def train_bigrams(
    docs: DataFrame,
    priors: tuple[Prior, Prior] = (CONTEXT_PRIOR, ROOT_PRIOR),
    burn_in: int = 4,
    n_samples: int = 3,
    seed: int = 0,
    n_frequent: int = 65_000,
    bucket_tokens: int = 1_500_000,
) -> BigramModel:
    """Train a bigram model on ``text``, tokenized into words (with A-Z lowercased) plus one end token per row.

    After ``burn_in`` Gibbs sweeps, each restaurant's predictive probabilities are averaged over ``n_samples``
    seatings. Null text is treated as empty, and duplicate rows are all counted. Words are identified by 63-bit hashes.
    The model depends on the rows and the seed, but not on row order. Empty input gives an empty vocabulary.

    The last two arguments only affect the layout: ``n_frequent`` is the minimum number of words assigned short
    frequent-word codes, and ``bucket_tokens`` is the target number of tokens per bucket. Any word that could overflow
    a bucket is also treated as frequent.
    """
    if not (0 <= n_frequent <= _MAX_FREQUENT_WORDS and n_samples > 0):
        raise ValueError(
            f"n_frequent must lie between 0 and {_MAX_FREQUENT_WORDS}, and n_samples above 0"
        )
    texts = docs.select("text")
    with workspace(docs.sparkSession, PARCEL_BYTES) as retain:
        counts = (
            texts.mapInArrow(count_tokens, "token long, n long")
            .groupBy("token")
            .agg(F.sum("n").alias("n"))
        )
        is_hot = 2 * F.col("n") > _HOT_KEY_FRACTION * bucket_tokens
        vocabulary = stage(
            counts, n_tokens=F.coalesce(F.sum("n"), F.lit(0)), n_hot=F.count_if(is_hot)
        )
        if (n_hot := vocabulary.metrics["n_hot"]) > _MAX_FREQUENT_WORDS:
            raise ValueError(
                f"{n_hot} words could overfill a bucket: raise bucket_tokens"
            )
        frequent_words = (
            vocabulary.df.orderBy(F.desc("n"), "token")
            .limit(max(n_frequent, n_hot))
            .toArrow()
        )
        n_tokens = vocabulary.metrics["n_tokens"]
        n_words = vocabulary.n_rows
        n_buckets = max(
            1,
            math.ceil(n_tokens / bucket_tokens),
            min(10 * n_tokens // bucket_tokens, _TARGET_BUCKETS),
        )
        layout = BucketLayout(
            frequent_words["token"].to_numpy().view(np.uint64), n_buckets
        )
        release_staged_tables(vocabulary)

        pairs_by_bucket = repartition_for_compute(
            texts.mapInArrow(partial(send_pairs, layout=layout), PACKED_PAIRS_SCHEMA),
            "bucket",
        ).groupBy("bucket")
        merged = pairs_by_bucket.applyInArrow(
            lambda rows: merge_parcels(rows, layout.n_codes),
            f"{PACKED_PAIRS_SCHEMA}, n_tokens long",
        )
        pairs = stage(merged).df
        seatings = stage(
            pairs.mapInArrow(
                partial(seat_buckets, layout=layout, priors=priors), SEATING_SCHEMA
            )
        )
        samples, table_counts, root_probabilities = _run_chain(
            seatings, layout, priors, n_words, burn_in, n_samples, seed
        )
        counts = np.append(frequent_words["n"].to_numpy(), 0)
        summary = ModelSummary(
            layout,
            priors[0],
            counts,
            table_counts,
            root_probabilities,
            n_tokens,
            n_words,
            n_samples,
        )
        return BigramModel(retain(pairs), retain(samples), summary)


def score_texts(docs: DataFrame, model: BigramModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score, perplexity)`` for each ``(doc_id, text)`` row.

    ``score`` is the log10 probability of the full text, with all out-of-vocabulary words mapped to one unknown word.
    ``base_score`` is the same under a unigram model with add-0.1 smoothing. Null or empty text consists of just the
    end token. A model trained on no rows scores 0. Every row is scored, including those with null or duplicate ids,
    and other columns are ignored. Empty input returns no rows. Texts are never truncated, so a task needs memory of
    about 30 times the text size.
    """
    # Sort so that chunk boundaries are deterministic across task retries.
    texts = (
        select_keyed_texts(docs).sortWithinPartitions(*DOC_KEY).select("doc_id", "text")
    )
    requests = texts.mapInArrow(
        partial(ask, layout=model.summary.layout), REQUEST_SCHEMA
    )
    responses = _colocate_with_buckets(requests, model).mapInArrow(
        partial(answer, summary=model.summary), RESPONSE_SCHEMA
    )
    with workspace(docs.sparkSession, PARCEL_BYTES) as retain:
        scores = retain(
            stage(responses.groupBy("chunk").applyInArrow(add_answers, SCORE_SCHEMA)).df
        )
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _colocate_with_buckets(requests: DataFrame, model: BigramModel) -> DataFrame:
    """Partition and sort so that each bucket's model rows precede its requests.

    Buckets skewed by a very common bigram are replicated and salted.
    """
    n_tasks = min(
        model.summary.layout.n_buckets, get_shuffle_partitions(requests.sparkSession)
    )
    n_salts = F.ceil(
        F.col("n_tokens") / max(model.summary.n_tokens / n_tasks, 1)
    ).alias("n_salts")
    # Fewer than n_tasks buckets can exceed twice a task's share, so the list is small enough to broadcast.
    hot_buckets = HotKeys(model.pairs.select("bucket", n_salts).where("n_salts > 2"))
    model_tables = [
        model.pairs.withColumn("kind", F.lit(PAIRS)),
        model.samples.withColumn("kind", F.lit(SAMPLES)),
    ]
    salt_expr = "explode(if(chunk IS NULL, sequence(0, n_salts - 1), array(pmod(xxhash64(chunk), n_salts)))) AS salt"
    salted = (
        hot_buckets.add_to(union([*model_tables, requests]), ["bucket"])
        .selectExpr("*", salt_expr)
        .drop("n_tokens", "n_salts")
    )
    return repartition_for_compute(salted, "bucket", "salt").sortWithinPartitions(
        "bucket", "salt", "kind"
    )


def _run_chain(
    seatings: SizedFrame,
    layout: BucketLayout,
    priors: tuple[Prior, Prior],
    n_words: int,
    burn_in: int,
    n_samples: int,
    seed: int,
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Run the Gibbs sampler.

    Return the per-bucket sums over all samples, and the frequent words' mean context table counts and mean root
    probabilities.
    """
    state, samples = None, []
    for sweep in range(burn_in + n_samples):
        counts = _sum_bucket_counts(seatings.df, layout)
        customer_counts = counts[1, :-1]
        word_ids = layout.frequent | RARE_FLAG
        counts[2, :-1] = (
            state.draw_root_tables(customer_counts, word_ids)
            if state
            else priors[1].first_tables(customer_counts)
        )
        _, total_customers, total_tables = counts.sum(axis=1).tolist()
        counts[:, layout.no_context] = 0
        state = SweepState(
            *priors, n_words, counts, total_customers, total_tables, (sweep, seed)
        )
        if is_sample := sweep >= burn_in:
            samples.append((counts[0], state.root_probabilities(*counts[1:])))
        resampled = _sweep(seatings.df, layout, state, is_sample)
        if len(samples) == n_samples:
            resampled = resampled.select(
                "bucket", F.slice("seating", -2, 2).alias("sums")
            )
        previous, seatings = seatings, stage(resampled)
        release_staged_tables(previous)
    return seatings.df, *np.mean(samples, axis=0)


def _sweep(
    seatings: DataFrame, layout: BucketLayout, state: SweepState, is_sample: bool
) -> DataFrame:
    """Run one Gibbs sweep: exchange count updates between buckets and resample their seatings."""
    current = seatings.select("bucket", "seating")
    updates = seatings.select(F.inline("news"))
    cogrouped = (
        repartition_for_compute(current, "bucket")
        .groupBy("bucket")
        .cogroup(repartition_for_compute(updates, "bucket").groupBy("bucket"))
    )
    return cogrouped.applyInArrow(
        lambda row, bucket_updates: sweep_bucket(
            row, bucket_updates, layout, state, is_sample
        ),
        SEATING_SCHEMA,
    )


def _sum_bucket_counts(seatings: DataFrame, layout: BucketLayout) -> np.ndarray:
    """Sum ``Seating.tally`` across buckets and return the three counts for each word code."""
    totals = (
        seatings.select("tally")
        .mapInArrow(add_tallies, TALLY_SCHEMA)
        .groupBy("code")
        .sum(*WORD_COUNTS[1:])
        .toArrow()
    )
    codes, *sums = (column.to_numpy() for column in totals.columns)
    counts = np.zeros((len(sums), layout.n_codes), np.int64)
    counts[:, codes] = sums
    return counts
