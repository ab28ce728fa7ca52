"""Tests that near-duplicate vectors are found with high recall and that no pair below the threshold is linked."""

import math

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import VECTOR_COLUMNS, create_df
from tests.support.compare import assert_same_rows
from tightknit.llm.embeddings import embedding_groups
from tightknit.llm.kernels.shards import INITIAL_BEAM_WIDTH, calibrate_beam_width
from tightknit.llm.kernels.small_world import SmallWorldGraph

pytestmark = pytest.mark.concurrent


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosines(vectors, cosines, rng):
    """Return vectors with exactly the given cosine similarities to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def make_test_vectors(n_dims=48):
    """Generate random vectors, pairs around the threshold, a tight and a loose cluster, a chain and exact duplicates."""
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(2500, n_dims)))
    chain = [base[-1:]]
    for _ in range(40):
        chain.append(rotate_to_cosines(chain[-1], np.array([0.96]), rng))
    parts = [
        base,
        rotate_to_cosines(base[:500], rng.uniform(0.94, 0.97, 500), rng),
        rotate_to_cosines(base[[600] * 400], np.full(400, 0.995), rng),
        rotate_to_cosines(base[[601] * 300], rng.uniform(0.95, 0.99, 300), rng),
        *chain[1:],
    ]
    vectors = np.concatenate(parts) * rng.uniform(0.1, 10, (sum(map(len, parts)), 1))
    return rng.permutation(np.concatenate([vectors, vectors[[3000] * 200]]))


@pytest.mark.parametrize("shard_bytes", [32 << 20, 400_000, 500_000])
def test_recall_against_brute_force(either, shard_bytes):
    vectors = make_test_vectors()
    edges = np.argwhere(
        np.triu(l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95, 1)
    ).tolist()
    expected = brute_force.label_components(range(len(vectors)), edges)
    vectors_df = create_df(either, enumerate(vectors.tolist()), VECTOR_COLUMNS)
    actual = (
        embedding_groups(vectors_df, shard_bytes=shard_bytes)
        .orderBy("vec_id")
        .collect()
    )

    assert len(actual) == len(vectors)
    for row, (component, n_links) in zip(actual, expected):
        assert row.n_links <= n_links and expected[row.component_id][0] == component
        assert row.component_id <= row.vec_id and row.kept == (
            row.component_id == row.vec_id
        )
    assert sum(row.n_links for row in actual) >= 0.99 * 2 * len(edges)
    assert (
        np.mean(
            [row.n_links for row, (_, n_links) in zip(actual, expected) if n_links == 1]
        )
        >= 0.97
    )
    assert 0.98 <= actual[0].audited_recall <= 1


@pytest.mark.parametrize("n_vectors, beam", [(2, 1), (17, 2), (700, 1), (700, 48)])
def test_range_search_returns_unique_matches_within_radius(n_vectors, beam):
    vectors = np.random.default_rng(beam).normal(size=(n_vectors, 6))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    graph, _ = SmallWorldGraph.build(vectors, 0.9999)
    matches = list(zip(*graph.balls_in_reach(vectors, 0.8, beam)))
    assert (
        len(matches) == len(set(matches)) >= 0.99 * (vectors @ vectors.T >= 0.8).sum()
    )
    assert all(vectors[query] @ vectors[center] > 0.79 for query, center in matches)


def test_calibration_increases_beam_width_when_recall_is_low():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(3000, 200)))
    (graph, _), queries = SmallWorldGraph.build(vectors, 0.4), rotate_to_cosines(
        vectors[:1000], np.full(1000, 0.401), rng
    )

    def measure_recall(beam_width):
        query_indices, match_indices = graph.balls_in_reach(queries, 0.4, beam_width)
        return (query_indices == match_indices).sum() / len(queries)

    beam_width, audited_recall = calibrate_beam_width(graph, queries, 0.4, 0.97)
    assert (
        measure_recall(INITIAL_BEAM_WIDTH) < 0.9
        and measure_recall(beam_width) >= 0.95
        and audited_recall == pytest.approx(measure_recall(beam_width), abs=0.03)
    )
    assert measure_recall(len(vectors)) == 1


def test_near_threshold_pairs_are_distinguished_across_blocks(spark):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(17_000, 24)))
    vectors = np.concatenate(
        [
            base,
            rotate_to_cosines(base[:200], 0.95 + 1e-9 * (-1.0) ** np.arange(200), rng),
        ]
    )
    linked_rows = (
        embedding_groups(create_df(spark, enumerate(vectors.tolist()), VECTOR_COLUMNS))
        .where("n_links > 0")
        .collect()
    )
    assert (
        all(
            row.component_id == row.vec_id % 17_000 in range(0, 200, 2)
            for row in linked_rows
        )
        and len(linked_rows) >= 194
    )


def test_edge_case_rows(either):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [1e300, 1e300]),
        (22, [1e-300, 1.1e-300]),
        (23, [-1.0, -1.0]),
    ]
    rows += [
        (30, [1.0, 1.0, 0.0]),
        (None, [0.0, 0.0, 1.0]),
        (41, [2.0]),
        (40, [3.0]),
        (None, None),
    ]
    expected = [(n, 0, n, True) for n in (*range(12), 23, 30, None, None)] + [
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 20, None, 22)]
    assert_same_rows(
        embedding_groups(create_df(either, rows, VECTOR_COLUMNS)).drop(
            "audited_recall"
        ),
        expected,
    )


@pytest.mark.parametrize("kind", ["float", "double", "int", "decimal(5, 2)"])
def test_numeric_types_are_compared_in_double_precision(spark, kind):
    rows = [
        (1, [3.0, 4.0, 0.0]),
        (2, [3.0, 4.0, -0.0]),
        (3, [4.0, 3.0, 0.0]),
        (4, [0.0, 0.0, 0.0]),
        (5, [1.0, None]),
    ]
    vectors_df = create_df(spark, rows, VECTOR_COLUMNS).selectExpr(
        "vec_id", f"CAST(embedding AS array<{kind}>)", "0 AS packed"
    )
    for threshold, n_links in (
        (0.96 - 1e-12, [2, 2, 2, 0, 0]),
        (0.96 + 1e-12, [1, 1, 0, 0, 0]),
    ):
        assert_same_rows(
            embedding_groups(vectors_df, threshold).select("vec_id", "n_links"),
            list(enumerate(n_links, 1)),
        )


def test_input_is_read_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    vectors_df = create_df(
        spark, [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, None)], VECTOR_COLUMNS
    )
    assert (
        embedding_groups(vectors_df.mapInArrow(count_rows, vectors_df.schema))
        .where("kept")
        .count()
        == 2
    )
    assert rows_read.value == 3


def test_empty_input(spark):
    assert embedding_groups(create_df(spark, [], VECTOR_COLUMNS)).collect() == []
