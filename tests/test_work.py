"""Tests that results stay correct and cost stays bounded on paths, triangle strips, hubs and long histories."""

import collections
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import brute_force, graphs, tables
from tests.support.compare import assert_same_rows, assert_valid_coloring, collect_rows
from tests.support.graphs import create_graph
from tests.support.work import staged_tables
from tightknit.operators import neighborhoods, sampling, similarity, stored_lists
from tightknit.operators.coloring import color_nodes
from tightknit.operators.kmeans import assign_clusters
from tightknit.plans.staging import stage
from tightknit.streaming.triangles import NewTriangles

RUNGS = range(0, 2000, 2)
LADDER = (
    graphs.path(RUNGS)
    + graphs.path(range(1, 2000, 2))
    + [(node, node + 1) for node in RUNGS]
)
CORE_CLIQUE = graphs.complete(range(-20, -14))


def make_follower_graph(n_followers, seed=0):
    """Return edges linking each follower to 5 of 40 hubs at random, so nearly all followers have distinct hub sets."""
    rng = random.Random(seed)
    return [
        (hub, node)
        for node in range(n_followers)
        for hub in rng.sample(range(-40, 0), 5)
    ]


@pytest.mark.concurrent
def test_coloring_of_triangle_strip_with_sequential_ids(either):
    edges = [(node, node + step) for step in (1, 2) for node in range(2002 - step)]
    with staged_tables() as staged:
        colors = dict(collect_rows(color_nodes(create_graph(either, edges))))
    assert_valid_coloring(colors, brute_force.neighbors(edges))
    assert sum(table.df.columns == ["id"] for table in staged) < 35


@pytest.mark.concurrent
def test_small_batches_search_only_affected_neighborhoods_and_bound_file_count(
    spark, tmp_path
):
    history = graphs.bipartite([-1], range(5000)) + [
        (node, node + 1) for node in range(0, 5000, 2)
    ]
    batches = [
        [(10 * n, 10 * n + 2), (10 * n + 1, 10 * n + 2), (-1, 9000 + n)]
        for n in range(40)
    ]
    job = NewTriangles(spark, tmp_path)
    job.process(tables.create_df(spark, "edge_log", tables.logged(history)), "history")
    with staged_tables() as staged:
        for batch_id, batch in enumerate(batches):
            job.process(
                tables.create_df(spark, "edge_log", tables.logged(batch)), batch_id
            )
            assert len(job.store.read("edges").inputFiles()) <= 12
    assert max(table.n_rows for table in staged) < 10
    expected = brute_force.cliques(brute_force.neighbors(sum(batches, history)), 3)
    assert_same_rows(job.result().drop("closed_at"), expected)


@pytest.mark.concurrent
def test_anchor_ids_of_two_hubs_are_concatenated_in_chunks(large):
    anchors = range(-3000, 3000, 3)
    graph = create_graph(large, [(1, 2), *graphs.bipartite([1, 2], anchors)])
    chunks = neighborhoods.anchor_id_pieces(graph).collect()
    assert max(chunk.anchor_ids.count(",") for chunk in chunks) < len(anchors) / 5
    assert collect_rows(neighborhoods.anchor_ids(graph)) == [
        (1, 2, ",".join(map(str, anchors)))
    ]


@pytest.mark.parametrize(
    "module, find", [(similarity, similarity.similar_neighborhoods)]
)
def test_candidate_pairs_in_follower_graph_are_bounded_by_input_and_output_size(
    spark, monkeypatch, module, find
):
    original_fn = module.pairs_between
    staged_pairs = []
    monkeypatch.setattr(
        module,
        "pairs_between",
        lambda *args: staged_pairs.append(stage(original_fn(*args)))
        or staged_pairs[-1].df,
    )
    edges = make_follower_graph(8000)
    actual = collect_rows(find(create_graph(spark, edges)))
    assert sum(table.n_rows for table in staged_pairs) < 10 * (len(edges) + len(actual))

    adjacency = np.zeros((8000, 40), np.float32)
    adjacency[[node for _, node in edges], [hub for hub, _ in edges]] = 1
    shared_counts = adjacency @ adjacency.T
    np.fill_diagonal(shared_counts, 0)
    if module is similarity:
        assert_same_rows(
            actual,
            [
                (a, b, 5, 1.0)
                for a, b in np.argwhere(np.triu(shared_counts == 5)).tolist()
            ],
        )
    else:
        top_matches = np.argsort(-shared_counts.astype(np.int8), axis=1, kind="stable")[
            :, :5
        ].tolist()
        expected = [
            (a, rank, b, shared_counts[a, b])
            for a, matches in enumerate(top_matches)
            for rank, b in enumerate(matches, 1)
        ]
        assert_same_rows([row for row in actual if row[0] >= 0], expected)


def test_pairs_are_generated_once_without_broadcasts(large, monkeypatch):
    pair_count = large.sparkContext.accumulator(0)
    original_fn = neighborhoods.neighbor_pairs

    def count_rows(batches):
        for batch in batches:
            pair_count.add(len(batch))
            yield batch

    for module in (neighborhoods, stored_lists):
        monkeypatch.setattr(
            module,
            "neighbor_pairs",
            lambda lists_df: original_fn(lists_df).mapInArrow(
                count_rows, original_fn(lists_df).schema
            ),
        )
    graph = create_graph(
        large, [(-1, -2), *graphs.bipartite([-1, -2, -3], range(3000))]
    )
    lists_df = stage(
        neighborhoods.higher_neighbors(neighborhoods.orient_edges(graph))
    ).df
    for build_df, n_rows in (
        (
            lambda: neighborhoods.close_pairs(
                neighborhoods.candidate_pairs(graph), graph
            ),
            3000,
        ),
        (
            lambda: neighborhoods.open_pairs(
                neighborhoods.candidate_pairs(graph), graph
            ),
            2,
        ),
        (lambda: stored_lists.triangles_from_lists(lists_df), 3000),
    ):
        pair_count.value = 0
        assert (
            len(collect_rows(build_df())) == n_rows and 9000 <= pair_count.value < 9200
        )


def test_clique_size_with_zero_count_does_not_force_exact_counting(spark, monkeypatch):
    sampling_rates = collections.defaultdict(float)
    original_fn = sampling._sampled_counts
    monkeypatch.setattr(
        sampling,
        "_sampled_counts",
        lambda lists, rates, seed: sampling_rates.update(rates)
        or original_fn(lists, rates, seed),
    )
    graph = create_graph(
        spark, [(a, b) for a, b in graphs.complete(range(100)) if (a - b) % 4]
    )
    for seed in range(4):
        estimates = dict(
            collect_rows(
                sampling.estimate_clique_counts(
                    graph, (4, 5), seed=seed, absolute_error=200
                )
            )
        )
        assert (
            estimates == pytest.approx({4: 25**4, 5: 0}, rel=0.06)
            and estimates[4] != 25**4
        )
        multi_size_rates = dict(sampling_rates)
        sampling.estimate_clique_counts(graph, (4,), seed=seed, absolute_error=200)
        assert (
            multi_size_rates[4] == sampling_rates[4]
            and max(multi_size_rates.values()) < 0.25
        )


def test_kmeans_warns_when_max_cost_is_exceeded(spark):
    with pytest.warns(UserWarning, match="k-means reached a cost of 1, not 0.1"):
        assign_clusters(
            spark.range(4),
            [F.expr("id + 10 * (id DIV 2)")],
            2,
            "cluster",
            seed=0,
            max_cost=0.1,
        )
