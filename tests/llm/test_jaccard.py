"""Tests that the Jaccard similarity join finds exactly the same links as a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_near_duplicate,
    create_df,
    make_edge_case_rows,
    prose,
)
from tests.support.compare import assert_same_rows
from tightknit.llm import jaccard
from tightknit.llm.jaccard import drop_near_duplicates, jaccard_groups
from tightknit.llm.kernels.count_tree import CountTree

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def make_near_duplicate_corpus():
    """Generate near duplicates of varying length and edit distance.

    Also includes a large cluster, a chain, exact duplicates and documents that share a passage.
    """
    texts = [
        make_near_duplicate(prose(n, n), n_edits, n_edits)
        for n in (3, 6, 12, 30, 90, 400)
        for n_edits in range(min(n, 9))
    ]
    texts += [make_near_duplicate(prose(80, "crowd"), 1 + n % 3, n) for n in range(90)]
    texts += itertools.accumulate(
        range(25),
        lambda text, seed: make_near_duplicate(text, 2, seed),
        initial=prose(150, "chain"),
    )
    texts += [prose(40, "copied"), prose(40, "copied").upper().replace(" ", "\n ")] * 20
    texts += [prose(50, "passage") + " " + prose(n, n) for n in range(0, 60, 2)]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    return [*zip(ids, texts), (None, prose(40, "copied"))]


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "width, threshold, block_weight",
    [(4, 0.85, 250_000), (5, 0.8, 3000), (1, 0.5, 9000), (2, 1.0, 500)],
)
def test_groups_and_links_match_brute_force(either, width, threshold, block_weight):
    rows = make_near_duplicate_corpus() + make_edge_case_rows()
    groups_df = jaccard_groups(
        create_df(either, rows), width, threshold, block_weight=block_weight
    )
    assert_same_rows(
        groups_df.select(*COLUMNS), brute_force.jaccard_groups(rows, width, threshold)
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("threshold, block_weight", [(0.8, 700), (0.88, 2000)])
def test_components_match_brute_force_without_link_counting(
    either, threshold, block_weight
):
    groups_df = jaccard_groups(
        create_df(either, make_near_duplicate_corpus()),
        4,
        threshold,
        count_links=False,
        block_weight=block_weight,
    )
    expected = brute_force.jaccard_groups(make_near_duplicate_corpus(), 4, threshold)
    assert_same_rows(groups_df.select(*COLUMNS[:3]), [row[:3] for row in expected])


@pytest.mark.concurrent
def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(23)]
    rows = [(n, " ".join(words[:n])) for n in (23, 20)] + [
        (n, " ".join(words[::-1][: n - 100])) for n in (123, 119)
    ]
    groups_df = jaccard_groups(create_df(spark, rows), 4, 0.85).select(*COLUMNS)
    assert_same_rows(
        groups_df,
        [(23, 20, 20, 1), (20, 17, 20, 1), (123, 20, 123, 0), (119, 16, 119, 0)],
    )


@pytest.mark.concurrent
def test_keeps_one_document_per_group(either):
    rows = make_near_duplicate_corpus() + make_edge_case_rows()
    deduplicated_df = drop_near_duplicates(create_df(either, rows))
    expected = {
        row[:2]
        for row, group in zip(rows, brute_force.jaccard_groups(rows, 5, 0.8))
        if group[2] == row[0]
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert_extra_columns_preserved(deduplicated_df)


@pytest.mark.concurrent
def test_empty_input(spark):
    assert drop_near_duplicates(create_df(spark, [])).collect() == []


@pytest.fixture
def copies_in_tiles(monkeypatch):
    """Record the number of shingle set replicas in each ``_join_tiles`` call."""
    replica_counts = []
    original_join = jaccard._join_tiles

    def spy_join_tiles(shingle_sets, partners_df, **options):
        replica_counts.append(partners_df.selectExpr("explode(partners)").count())
        return original_join(shingle_sets, partners_df, **options)

    monkeypatch.setattr(jaccard, "_join_tiles", spy_join_tiles)
    return replica_counts


def test_near_duplicate_cluster_is_connected_with_linear_replication(
    spark, copies_in_tiles
):
    rows = [(n, f"{prose(60, 'crowd')} end{n}") for n in range(2000)]
    groups_df = jaccard_groups(
        create_df(spark, rows), count_links=False, block_weight=10_000
    )
    assert_same_rows(
        groups_df.select("doc_id", "component_id"), [(n, 0) for n in range(2000)]
    )
    assert sum(copies_in_tiles) <= 7 * len(rows)


def test_shared_passage_produces_no_join_candidates(spark, copies_in_tiles):
    rows = [(n, prose(70, "passage") + " " + prose(30, n)) for n in range(2000)]
    rows += [(-n, "a b c d e") for n in range(1, 999)]
    assert jaccard_groups(create_df(spark, rows)).where("kept").count() == 2001
    assert copies_in_tiles == [0]


def test_compilations_are_not_replicated_per_quoted_document(spark, monkeypatch):
    replicated_shingle_counts = []
    original_join = jaccard._join_tiles

    def spy_join_tiles(shingle_sets, partners_df, **options):
        replicated_shingle_counts.append(
            partners_df.join(shingle_sets.df, "node")
            .selectExpr("sum(size(shingles) * size(partners))")
            .first()[0]
        )
        return original_join(shingle_sets, partners_df, **options)

    monkeypatch.setattr(jaccard, "_join_tiles", spy_join_tiles)
    rows = [(n, prose(40, n)) for n in range(4000)]
    rows += [
        (5000 + n, " ".join(text for _, text in rows[n:4000])) for n in (0, 50, 2000)
    ]
    groups_df = jaccard_groups(create_df(spark, rows), 4, 0.85)
    assert_same_rows(
        groups_df.where("n_links > 0").select("doc_id", "component_id"),
        [(5000, 5000), (5050, 5000)],
    )
    assert (
        sum(replicated_shingle_counts)
        < 4 * groups_df.selectExpr("sum(n_shingles)").first()[0]
    )


def test_quoted_emails_are_not_replicated_per_reply(spark, copies_in_tiles):
    rows = list(enumerate(itertools.accumulate(f"{prose(12, n)} " for n in range(250))))
    assert_same_rows(
        jaccard_groups(create_df(spark, rows)).select(*COLUMNS),
        brute_force.jaccard_groups(rows, 5, 0.8),
    )
    assert sum(copies_in_tiles) < 4 * len(rows)


def test_count_tree_join_returns_exactly_the_pairs_meeting_similarity_bound():
    rng = np.random.default_rng(0)
    points = (
        rng.poisson(6, (30, 16)).repeat(10, axis=0) + rng.poisson(0.6, (300, 16))
    ).astype(np.int32)
    tree = CountTree(points, np.arange(300), height=3)
    actual = [
        tuple(sorted(pair))
        for a, b in tree.join(tree, Fraction(9, 10))
        for pair in zip(a, b)
    ]
    expected = [
        (a, b)
        for a, b in itertools.combinations(range(300), 2)
        if 10 * np.minimum(points[a], points[b]).sum()
        >= 9 * np.maximum(points[a], points[b]).sum()
    ]
    assert sorted(actual) == expected and 100 < len(expected) < 1300
