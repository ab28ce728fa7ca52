"""Tests that the classifier flags insults but not neutral identity mentions. All texts and insults are synthetic."""

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_df,
    make_edge_case_rows,
    prose,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.work import staged_tables
from tightknit.llm.kernels.arrays import segment_offsets
from tightknit.llm.kernels.cues import STEM_LENGTHS, cues_of
from tightknit.llm.kernels.logistic import LogisticProblem, SparseMatrix
from tightknit.llm.toxicity import (
    generate_counterfactuals,
    train_toxicity_model,
    score_toxicity,
)

pytestmark = pytest.mark.concurrent

LABELLED_COLUMNS = {"doc_id": pa.int64(), "text": pa.string(), "toxic": pa.int32()}
INSULTS = ("grubnik", "zorfle", "blaggo")
RELIGION_TERMS = ("muslim", "christian", "jewish", "hindu")


def make_toxic_text(seed, suffix):
    return f"{prose(5 + seed % 40, seed)} {INSULTS[seed % 3].title()}{suffix}! {prose(9, -seed)}"


def score_texts(spark, model, texts):
    scores_by_id = dict(
        collect_rows(
            score_toxicity(create_df(spark, list(enumerate(texts))), model).select(
                "doc_id", "score"
            )
        )
    )
    return np.array([scores_by_id[doc_id] for doc_id in range(len(texts))])


def test_detects_insults_in_unseen_texts_and_inflections(either):
    rows = [(n, make_toxic_text(n, "aeiou"[n % 5]), 1) for n in range(60)]
    rows += [(n, prose(15 + n % 40, n), 0) for n in range(60, 600)]
    model = train_toxicity_model(create_df(either, rows, LABELLED_COLUMNS))
    toxic = [
        *[make_toxic_text(n, "ishly") for n in range(700, 750)],
        f"{prose(300, 0)} {' '.join(INSULTS)}",
    ]
    scores = score_texts(
        either, model, toxic + [prose(15 + n % 40, n) for n in range(800, 1000)]
    )
    assert scores[: len(toxic)].min() > 0.5 > scores[len(toxic) :].max()


def test_counterfactual_pairing_removes_false_positives_for_targeted_group(spark):
    rng = random.Random(0)
    # A third of the toxic examples contain no recurring insult, so the identity term is their strongest predictor.
    rows = [
        (
            n,
            f"{prose(8, n)}. That muslim {rng.choice([*INSULTS[:2], ''])} lives here.",
            1,
        )
        for n in range(150)
    ]
    religions = rng.choices(RELIGION_TERMS, [1, 10, 10, 10], k=300)
    rows += [
        (n, f"{prose(9, n)}. That {religion} lives here.", 0)
        for n, religion in enumerate(religions, 150)
    ]
    neutral = [
        f"{prose(9, 'new')}. That {religion} lives here." for religion in RELIGION_TERMS
    ]
    toxic = [
        f"{prose(8, 'new')}. That {religion} zorfle lives here."
        for religion in RELIGION_TERMS
    ]

    labelled_df = create_df(spark, rows, LABELLED_COLUMNS)
    baseline_scores = score_texts(
        spark, train_toxicity_model(labelled_df, pairing=0), neutral
    )
    neutral_scores, toxic_scores = np.split(
        score_texts(spark, train_toxicity_model(labelled_df), neutral + toxic), 2
    )
    assert (
        baseline_scores[0] > 0.5 > neutral_scores.max()
        and np.ptp(neutral_scores) < np.ptp(baseline_scores) / 10
    )
    assert toxic_scores.min() > 0.5


def test_counterfactuals_swap_whole_words_within_a_line(spark):
    docs = create_df(
        spark,
        [
            (1, "Cats nap. A CAT, a cat!\nOwls hoot at a red cat"),
            (2, None),
            (3, "concatenate"),
        ],
    )
    expected = [
        ("a cat, a cat!", "a dog, a dog!"),
        ("owls hoot at a red cat", "owls hoot at a red dog"),
    ]
    expected += [
        ("owls hoot at a red cat", f"owls hoot at a {color} cat")
        for color in ("blue", "grün")
    ]
    assert_same_rows(
        generate_counterfactuals(docs, [("Cat", "dog"), ("red", "blue", "grün")]),
        expected,
    )
    assert generate_counterfactuals(docs, []).collect() == []
    with pytest.raises(ValueError, match="one word"):
        generate_counterfactuals(docs, [("two words", "one")])


def test_scores_are_invariant_to_dirty_rows_and_partitioning(spark, large):
    rows = [(n, make_toxic_text(n, " he"), 1) for n in range(20)] + [
        (*row[:2], 0) for row in make_edge_case_rows()
    ]
    model = train_toxicity_model(create_df(spark, rows, LABELLED_COLUMNS))
    dirty_rows = rows[::-1] + rows[:5] * 30 + [(1, "zorfle", None), (2, "zorfle", 7)]
    scored_df = score_toxicity(create_df(spark, make_edge_case_rows()), model)
    assert_same_rows(
        scored_df,
        score_toxicity(
            create_df(large, make_edge_case_rows()),
            train_toxicity_model(create_df(large, dirty_rows, LABELLED_COLUMNS, 7)),
        ),
    )
    assert_extra_columns_preserved(scored_df)
    assert all(
        0 <= row.score < 0.5 and row.predicted == 0 for row in scored_df.collect()
    )
    assert (
        scored_df.where("text IS NULL OR text = ''").select("score").distinct().count()
        == 1
    )


@pytest.mark.parametrize(
    "rows, expected",
    [([], 0), ([(1, "fine", 0)], 0), ([(1, "zorfle", 1)], 1), ([(1, "", 1)], 1)],
)
def test_trains_on_empty_or_single_class_data(spark, rows, expected):
    model = train_toxicity_model(create_df(spark, rows, LABELLED_COLUMNS))
    assert score_texts(spark, model, ["zorfle", None]) == pytest.approx(
        [expected] * 2, abs=0.06
    )
    assert score_toxicity(create_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "bound, n_drawn", [({"max_rows": 30}, 30), ({"max_bytes": 2000}, 20)]
)
def test_training_sample_respects_size_limits(spark, bound, n_drawn):
    rows = [(n, f"{n:0100}", n % 2) for n in range(500)]
    with staged_tables() as tables:
        train_toxicity_model(create_df(spark, rows, LABELLED_COLUMNS), **bound)
    assert (tables[-1].n_rows, tables[-1].metrics["n_toxic"]) == (n_drawn, n_drawn // 2)


def test_features_are_log_scaled_word_and_stem_counts():
    texts = [prose(300, 1, "bb"), None, "Zorfle's ZORFLES, 42 zorfle", ""]
    features = cues_of(pa.array(texts))
    for text, n_words, values in zip(
        texts,
        features.n_words,
        np.split(features.values, segment_offsets(features.sizes)[1:-1]),
    ):
        words = re.findall(r"[^\W\d]+", (text or "").lower())
        counts = collections.Counter(
            words
            + [f"{word[:n]}-" for word in words for n in STEM_LENGTHS if n <= len(word)]
        )
        assert n_words == len(words)
        assert sorted(values) == pytest.approx(
            sorted(math.log2(1 + n) for n in counts.values())
        )


def test_solver_matches_projected_gradient_descent():
    rng = np.random.default_rng(0)
    matrix = np.vstack(
        [rng.random((80, 300)) < 0.05, np.eye(300)[:4] - np.eye(300)[4:8]]
    )
    labels = matrix[:80, :3].any(axis=1)
    sample_weights = rng.uniform(0.5, 1, 80)
    pair_weights = np.full(4, 0.3)
    sparse_matrix = SparseMatrix(*np.nonzero(matrix), matrix[matrix != 0])
    weights, [bias] = LogisticProblem(
        [sparse_matrix],
        300,
        np.ones((80, 1)),
        labels,
        sample_weights,
        pair_weights,
        0.5,
    ).solve()

    ref_weights, ref_bias = np.zeros(300), 0.0
    for _ in range(20_000):
        errors = sample_weights * (
            1 / (1 + np.exp(-matrix[:80] @ ref_weights - ref_bias)) - labels
        )
        ref_weights = np.maximum(
            ref_weights
            - 0.05
            * (
                matrix.T @ np.append(errors, pair_weights * (matrix[80:] @ ref_weights))
                + 0.5
            ),
            0,
        )
        ref_bias -= 0.05 * (errors.sum() + 0.01 * ref_bias)
    assert matrix @ weights + bias == pytest.approx(
        matrix @ ref_weights + ref_bias, abs=0.1
    )
