"""Tests for source mixing: weighted token budgets, shortfall redistribution and per-leaf sampling of shuffled epochs."""

import collections
import itertools
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_df,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.support.compare import assert_same_rows
from tightknit.llm.frames import doc_key_columns
from tightknit.llm.mixing import MixtureConfig, allocate_budgets, mix_sources

pytestmark = pytest.mark.concurrent

LEAVES = [
    ("web", "aa", "s0"),
    ("web", "aa", "s1"),
    ("web", "bb", "s0"),
    ("books", "aa", "s2"),
]
MIXTURE = MixtureConfig(
    {"s2": "books"},
    weights={("web",): 3, ("web", "aa"): 2},
    n_tokens=1200,
    max_epochs=2,
)
ROWS = [(n, prose(1 + n % 17, n), *LEAVES[max(n % 6 - 2, 0)][1:]) for n in range(600)]


@pytest.mark.parametrize(
    "available, expected",
    [
        ([999, 999, 999, 999], [300, 300, 300, 300]),
        ([50, 999, 999, 999], [100, 500, 300, 300]),
        ([50, 100, 999, 999], [100, 200, 600, 300]),
        ([50, 100, 100, 999], [100, 200, 200, 700]),
        ([50, 100, 100, 100], [100, 200, 200, 200]),
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(available, expected):
    assert allocate_budgets(dict(zip(LEAVES, available)), MIXTURE) == dict(
        zip(LEAVES, expected)
    )


def test_zero_weight_gets_no_budget_and_integer_budgets_sum_to_total():
    mixture = MixtureConfig(
        weights={("web", "bb"): 0, ("books", "aa", "s2"): 0}, n_tokens=101
    )
    assert list(allocate_budgets(dict.fromkeys(LEAVES, 999), mixture).values()) == [
        50,
        51,
        0,
        0,
    ]


def test_leaf_budgets_are_filled_with_full_epochs_first(either):
    mixture = replace(MIXTURE, n_tokens=8000, max_epochs=3)
    available = collections.Counter()
    for _, text, lang, source in ROWS:
        available[mixture.domains.get(source, "web"), lang, source] += len(
            split_words(text)
        )
    actual = mix_sources(create_df(either, ROWS), mixture).collect()
    assert len({(row.doc_id, row.epoch) for row in actual}) == len(actual)
    for leaf, budget in allocate_budgets(available, mixture).items():
        tokens_by_epoch = collections.Counter()
        for row in actual:
            tokens_by_epoch[row.epoch] += len(split_words(row.text)) * (
                (row.domain, row.lang, row.source) == leaf
            )
        assert budget <= tokens_by_epoch.total() < budget + 17
        assert all(
            tokens_by_epoch[epoch] == available[leaf]
            for epoch in range(budget // available[leaf])
        )


def allocate_tokens_greedily(available, mixture):
    """Allocate tokens one by one, at each level to the non-full child with the lowest allocation-to-weight ratio."""
    allocated = collections.Counter()
    for _ in range(mixture.n_tokens):
        eligible_leaves = [
            leaf
            for leaf in available
            if allocated[leaf] < mixture.max_epochs * available[leaf]
        ]
        for depth in (1, 2, 3) if eligible_leaves else ():
            node = min(
                (leaf[:depth] for leaf in eligible_leaves),
                key=lambda child: (allocated[child] + 0.5) / mixture.weights[child],
            )
            eligible_leaves = [leaf for leaf in eligible_leaves if leaf[:depth] == node]
            allocated[node] += 1
    return {leaf: allocated[leaf] for leaf in available}


@pytest.mark.parametrize("seed", range(5))
def test_budgets_match_greedy_allocation(seed):
    rng = random.Random(seed)
    available = {
        leaf: rng.choice([3, 40, 900])
        for leaf in rng.sample(list(itertools.product("abc", repeat=3)), 14)
    }
    weights = {
        leaf[:depth]: rng.randint(1, 5) for leaf in available for depth in (1, 2, 3)
    }
    mixture = MixtureConfig(weights=weights, n_tokens=1000 * (1 + seed), max_epochs=2)
    assert allocate_budgets(available, mixture) == pytest.approx(
        allocate_tokens_greedily(available, mixture), abs=2
    )


def test_sample_matches_sequential_scan_of_shuffled_epochs(spark):
    mixture = replace(MIXTURE, n_tokens=7000, max_epochs=3)
    docs = create_df(spark, ROWS)
    doc_hash = F.xxhash64(F.lit(mixture.seed), *doc_key_columns().values())
    rows_by_leaf = collections.defaultdict(list)
    sort_keys = F.array(
        *[
            F.shiftrightunsigned(F.xxhash64(doc_hash, F.lit(epoch)), 1)
            for epoch in range(3)
        ]
    )
    for row in docs.withColumn("draws", sort_keys).collect():
        rows_by_leaf[
            mixture.domains.get(row.source, "web"), row.lang, row.source
        ].append(row)
    available = {
        leaf: sum(len(split_words(row.text)) for row in rows)
        for leaf, rows in rows_by_leaf.items()
    }
    expected = []
    for leaf, budget in allocate_budgets(available, mixture).items():
        for epoch, _, row in sorted(
            (epoch, row.draws[epoch], row)
            for epoch in range(3)
            for row in rows_by_leaf[leaf]
        ):
            expected += [(row.doc_id, epoch)] * (budget > 0)
            budget -= len(split_words(row.text))
    assert_same_rows(mix_sources(docs, mixture).select("doc_id", "epoch"), expected)


def test_sample_is_prefix_of_order_determined_by_seed_and_epoch(spark):
    def sample_last_epoch_ids(n_tokens, seed=0, n_partitions=3):
        docs = create_df(spark, [row[:2] for row in ROWS], n_partitions=n_partitions)
        mixed_df = mix_sources(
            docs, MixtureConfig(n_tokens=n_tokens, seed=seed), F.lit(1)
        )
        return {
            row.doc_id
            for row in mixed_df.where(F.col("epoch") == n_tokens // 600).collect()
        }

    sampled_ids = sample_last_epoch_ids(200)
    assert len(sampled_ids) == 200 and sampled_ids == sample_last_epoch_ids(
        200, n_partitions=7
    )
    assert sampled_ids < sample_last_epoch_ids(201)
    assert (
        len(sampled_ids & sample_last_epoch_ids(200, seed=1)) < 100
        and len(sampled_ids & sample_last_epoch_ids(800)) < 100
    )


def test_handles_edge_case_rows(either):
    actual = mix_sources(
        create_df(either, make_edge_case_rows()).withColumn("epoch", F.lit("stale")),
        MixtureConfig(share=9, max_epochs=2),
    )
    expected = [
        (*row, epoch)
        for row in make_edge_case_rows()
        if split_words(row[1])
        for epoch in (0, 1)
    ]
    assert_same_rows(
        actual.select("doc_id", "text", "lang", "source", "epoch"), expected
    )
    assert_extra_columns_preserved(actual)


def test_handles_empty_input_and_rejects_too_many_leaves(spark):
    assert mix_sources(create_df(spark, []), MIXTURE).collect() == []
    with pytest.raises(ValueError, match="max_leaves"):
        mix_sources(create_df(spark, ROWS), MIXTURE, max_leaves=3)
