"""Tests for the Pitman-Yor bigram model: Gibbs sampler convergence, normalization and sensitivity to word order."""

import collections
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import create_df, make_edge_case_rows
from tests.support.compare import assert_same_rows, collect_rows
from tightknit.llm.kernels.arrays import mix64, segment_offsets
from tightknit.llm.kernels.gibbs import LISTED_CUSTOMERS, Prior
from tightknit.llm.kernels.parcels import encode_varints, decode_varints
from tightknit.llm.kernels.stirling import LogStirlingNumbers
from tightknit.llm.pitman_yor import (
    CONTEXT_PRIOR,
    ROOT_PRIOR,
    score_texts,
    train_bigrams,
)

WORDS = [f"w{n}" for n in range(12)]
SHORT_CHAIN = {"burn_in": 1, "n_samples": 2}


def make_markov_text(n_words, seed):
    """Generate text from a Markov chain in which each word is usually followed by its successor in ``WORDS``."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(n_words):
        state = (state + 1) % len(WORDS) if rng.random() < 0.8 else rng.randrange(4)
        words.append(WORDS[state])
    return " ".join(words)


TRAINING_ROWS = [(n, make_markov_text(n % 40, n)) for n in range(150)]


def exact_table_count_distribution(n_customers, prior, other_tables, parent_prob):
    """Return a dish's table count distribution in the Chinese restaurant process, adding one customer at a time."""
    weights = np.ones(1)
    for n_seated in range(1, n_customers):
        table_counts = np.arange(1, n_seated + 1)
        new_table_weights = (
            prior.strength + prior.discount * (other_tables + table_counts)
        ) * parent_prob
        weights = np.append(
            weights * (n_seated - prior.discount * table_counts), 0
        ) + np.append(0, weights * new_table_weights)
        weights /= weights.sum()
    return weights


@pytest.mark.parametrize(
    "customers", [1, 2, 7, LISTED_CUSTOMERS, LISTED_CUSTOMERS + 1, 1000, 3000]
)
@pytest.mark.parametrize(
    "other_tables, parent",
    [(0, 1e-6), (3, 0.2), (5000, 0.002), (10**5, 0.01), (10**9, 0.1)],
)
def test_gibbs_sampler_converges_to_exact_table_count_distribution(
    customers, other_tables, parent
):
    prior = Prior(0.8, 2.0)
    table_counts = np.ones(10_000, np.int64)
    # The chain mixes slowly only when the dish has a large share of the restaurant's tables.
    for step in range(6 if other_tables == 3 else 2):
        rng_keys = mix64(np.arange(2 * len(table_counts)) + (step << 32)).reshape(2, -1)
        rates = prior.draw_rates(other_tables + table_counts, rng_keys[0])
        table_counts = prior.draw_tables(
            np.full(len(table_counts), customers), rates * parent, rng_keys[1]
        )
    expected_pmf = exact_table_count_distribution(
        customers, prior, other_tables, parent
    )
    histogram = np.bincount(table_counts - 1, minlength=customers)
    assert table_counts.mean() == pytest.approx(
        expected_pmf @ np.arange(1, customers + 1), rel=0.06
    )
    assert histogram / len(table_counts) == pytest.approx(expected_pmf, abs=0.02)
    # Kolmogorov-Smirnov test at a significance level of 0.001.
    assert np.abs(
        np.cumsum(histogram / len(table_counts) - expected_pmf)
    ).max() < 1.95 / math.sqrt(len(table_counts))


@pytest.mark.parametrize("discount", [0.05, 0.5, 0.85, 0.97])
def test_integrated_stirling_numbers_satisfy_recurrence(discount):
    n = np.full(1100, 1100)
    t = np.arange(1, 1101)
    integrated = LogStirlingNumbers(discount)
    assert integrated(n, t) == pytest.approx(
        LogStirlingNumbers(discount, 1100)(n, t), abs=1e-6
    )
    t = np.unique(np.geomspace(2, 10**9, 40).astype(np.int64))
    n = np.full(len(t), 10**9)
    expected = np.logaddexp(
        integrated(n, t - 1), integrated(n, t) + np.log(n - discount * t)
    ) - np.log(n + 1)
    assert integrated(n + 1, t) == pytest.approx(expected, abs=1e-3)


def sequential_gibbs_scores(training_rows, texts, n_sweeps=120):
    """Score texts with a Gibbs sampler that reseats one customer at a time, averaging probabilities after burn-in."""
    rng = random.Random(0)
    priors = collections.defaultdict(lambda: CONTEXT_PRIOR, {(): ROOT_PRIOR})
    table_sizes = collections.defaultdict(list)
    n_customers = collections.Counter()
    n_tables = collections.Counter()

    def extract_bigrams(text):
        tokens = brute_force.tokenize(text)
        return [
            ((prev_word,), word) for prev_word, word in zip([None, *tokens], tokens)
        ]

    def get_table_weights(context, word):
        """Return the seating weight of each of the word's existing tables, followed by that of a new table."""
        prior = priors[context]
        parent_prob = get_probability((), word) if context else 1 / (vocab_size + 1)
        new_table_weight = (
            prior.strength + prior.discount * n_tables[context]
        ) * parent_prob
        return [
            *[size - prior.discount for size in table_sizes[context, word]],
            new_table_weight,
        ]

    def get_probability(context, word):
        return sum(get_table_weights(context, word)) / (
            priors[context].strength + n_customers[context]
        )

    def update_seating(context, word, delta):
        sizes = [*table_sizes[context, word], 0]
        [table] = rng.choices(
            range(len(sizes)), get_table_weights(context, word) if delta > 0 else sizes
        )
        sizes[table] += delta
        table_delta = len(sizes := list(filter(None, sizes))) - len(
            table_sizes[context, word]
        )
        table_sizes[context, word] = sizes
        n_customers[context] += delta
        n_tables[context] += table_delta
        if table_delta and context:
            update_seating((), word, table_delta)

    training_bigrams = [
        bigram for _, text in training_rows for bigram in extract_bigrams(text)
    ]
    vocab_size = len({word for _, word in training_bigrams})
    prob_samples = collections.defaultdict(list)
    for sweep in range(n_sweeps):
        for bigram in training_bigrams:
            for delta in (-1, 1) if sweep else (1,):
                update_seating(*bigram, delta)
        for bigram in (
            {bigram for text in texts for bigram in extract_bigrams(text)}
            if sweep >= n_sweeps // 2
            else ()
        ):
            prob_samples[bigram].append(get_probability(*bigram))
    return [
        sum(
            math.log10(np.mean(prob_samples[bigram]))
            for bigram in extract_bigrams(text)
        )
        for text in texts
    ]


@pytest.mark.concurrent
def test_scores_match_sequential_sampler_with_no_frequent_words(spark):
    texts = [
        make_markov_text(300, "new"),
        " ".join(random.Random(0).choices([*WORDS, "unknown"], k=300)),
    ]
    model = train_bigrams(
        create_df(spark, TRAINING_ROWS),
        burn_in=5,
        n_samples=8,
        n_frequent=0,
        bucket_tokens=4000,
    )
    assert (model.summary.layout.n_codes, model.summary.layout.n_buckets) == (1, 7)
    actual = [
        row.score
        for row in sorted(
            score_texts(create_df(spark, enumerate(texts)), model).collect()
        )
    ]
    assert actual == pytest.approx(
        sequential_gibbs_scores(TRAINING_ROWS, texts), rel=0.02
    )


@pytest.mark.concurrent
def test_scores_are_layout_independent_and_common_words_do_not_skew_buckets(spark):
    training_rows = TRAINING_ROWS + [
        (n, f"the a{n} the b{n % 300} c{n % 200}") for n in range(1500)
    ]
    docs, scores = create_df(spark, training_rows), []
    for n_frequent, bucket_tokens in [(100_000, 10**6), (0, 20_000), (3, 900)]:
        model = train_bigrams(
            docs, n_frequent=n_frequent, bucket_tokens=bucket_tokens, **SHORT_CHAIN
        )
        scores.append(sorted(row.score for row in score_texts(docs, model).collect()))
        assert model.pairs.selectExpr("max(n_tokens)").first()[0] < 2 * bucket_tokens
    assert scores[0] == pytest.approx(scores[1], rel=1e-8) and scores[
        0
    ] == pytest.approx(scores[2], rel=1e-8)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "n_frequent, bucket_tokens", [(60_000, 10**6), (30, 5000), (0, 9000)]
)
def test_counts_and_baseline_match_brute_force_on_edge_cases(
    spark, n_frequent, bucket_tokens
):
    training_rows = (
        TRAINING_ROWS + make_edge_case_rows() + [(500, "hot pair " * 20_000)]
    )
    rows = [*training_rows, (600, "W1 never w2 seen before"), (601, "Ä")]
    model = train_bigrams(
        create_df(spark, training_rows),
        n_frequent=n_frequent,
        bucket_tokens=bucket_tokens,
        **SHORT_CHAIN,
    )
    actual = collect_rows(score_texts(create_df(spark, rows), model))
    assert_same_rows(
        [row[:4] for row in actual], brute_force.unigram_scores(training_rows, rows)
    )
    assert all(
        score < 0 and perplexity == pytest.approx(10 ** (-score / n))
        for _, n, _, _, score, perplexity in actual
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("n_frequent", [0, 5, 100])
def test_text_probabilities_sum_to_one(spark, n_frequent):
    model = train_bigrams(
        create_df(spark, TRAINING_ROWS),
        n_frequent=n_frequent,
        bucket_tokens=700,
        **SHORT_CHAIN,
    )
    words = [*WORDS, "unknown"]
    texts = ["", *words, *[f"{a} {b}" for a in words for b in words]]
    scored_rows = score_texts(create_df(spark, enumerate(texts)), model).collect()
    probs = {texts[row.doc_id]: 10**row.score for row in scored_rows}

    # P("a b") = start(a) * transition(a, b) * end(b), so this is a similarity transform of the transition matrix.
    transitions = np.array(
        [[probs[f"{a} {b}"] / probs[a] for b in words] for a in words]
    )
    nonempty_prob = np.array([probs[word] for word in words]) @ np.linalg.inv(
        np.eye(len(words)) - transitions
    ).sum(axis=1)
    assert probs[""] + nonempty_prob == pytest.approx(1, abs=1e-6)


@pytest.mark.concurrent
@pytest.mark.parametrize("n_frequent", [0, 2, 100])
def test_scores_match_closed_form_when_seating_is_unique(spark, n_frequent):
    priors = Prior(0.5, 1.0), Prior(0.25, 2.0)
    model = train_bigrams(
        create_df(spark, [(1, "a b c")]),
        priors,
        n_frequent=n_frequent,
        bucket_tokens=2,
        **SHORT_CHAIN,
    )
    p_oov = (2 + 0.25 * 4) / 6 / 5
    p_in_vocab = 0.75 / 6 + p_oov
    p_seen_bigram = 0.25 + 0.75 * p_in_vocab
    p_unseen_bigram = 0.75 * p_in_vocab
    expected = [
        (0, math.log10(p_seen_bigram**4)),
        (1, math.log10(p_unseen_bigram**3)),
        (2, math.log10(p_seen_bigram * 0.75 * p_oov * p_in_vocab)),
    ]
    actual = score_texts(create_df(spark, enumerate(["A b c", "c a", "a z"])), model)
    assert_same_rows(actual.select("doc_id", "score"), expected)


@pytest.mark.concurrent
def test_held_out_texts_score_higher_than_baseline_and_shuffled_texts(spark):
    texts = [make_markov_text(200, seed) for seed in range(1000, 1010)]
    shuffled_texts = [
        " ".join(random.Random(0).sample(text.split(), 200)) for text in texts
    ]
    docs = create_df(spark, enumerate(texts + shuffled_texts))
    models = [
        train_bigrams(
            create_df(spark, TRAINING_ROWS, n_partitions=n),
            n_frequent=5,
            bucket_tokens=700,
        )
        for n in (1, 5)
    ]
    single_partition_rows, multi_partition_rows = (
        sorted(score_texts(docs, model).collect()) for model in models
    )
    assert single_partition_rows == multi_partition_rows
    assert all(
        row.perplexity < 3 and row.score > row.base_score
        for row in single_partition_rows[:10]
    )
    assert all(row.perplexity > 20 for row in single_partition_rows[10:])


@pytest.mark.concurrent
def test_handles_empty_input(spark):
    model = train_bigrams(create_df(spark, []), **SHORT_CHAIN)
    assert collect_rows(score_texts(create_df(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0, 0, 1)
    ]
    assert score_texts(create_df(spark, []), model).collect() == []


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_varint_encoding_round_trips(segments):
    numbers = [number for segment in segments for number in segment]
    sizes = list(map(len, segments))
    decoded = decode_varints(
        encode_varints(np.array(numbers, np.int64), segment_offsets(sizes))
    )
    assert [array.tolist() for array in decoded] == [numbers, sizes]
