"""Group searches stay exact above the broadcast limit, with bounded shuffle volume, staged rows and memory."""

import random
import tracemalloc
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from tests.support import brute_force, graphs, tables
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.graphs import create_edges_df, create_graph
from tests.support.work import staged_tables
from tests.test_growth import shuffled
from tests.test_shuffle_volume import make_hub_follower_graph, with_broadcast_limit
from tightknit.operators import (
    bursts,
    changes,
    components,
    learning,
    matching,
    similarity,
)
from tightknit.operators.local_communities import local_communities
from tightknit.plans.staging import stage
from tightknit.sources.batch_store import BatchStore
from tightknit.streaming.adjacency import ADJACENCY_TABLES, update_adjacency


@pytest.mark.concurrent
def test_clique_changes_counts_large_batch_without_staging_wedges(spark):
    session = with_broadcast_limit(spark, 3000)
    rng = random.Random(0)
    inner_edges = graphs.random_graph(range(8), 0.6, 0) + graphs.random_graph(
        range(30, 36), 0.5, 1
    )
    old_edges = {*graphs.bipartite(range(30), range(30, 60)), *inner_edges}
    new_edges = old_edges ^ {
        *rng.sample(sorted(old_edges), 150),
        *graphs.complete(range(6, 10)),
        *graphs.complete([0, 30, 70, 71]),
    }
    change_rows = [
        (*edge, changes.ADDED if edge in new_edges else changes.REMOVED)
        for edge in old_edges ^ new_edges
    ]
    changed_edges = stage(
        session.createDataFrame(change_rows, "src bigint, dst bigint, value int")
    )
    with staged_tables() as staged:
        actual = collect_rows(
            changes.clique_changes(
                create_edges_df(session, sorted(old_edges)), changed_edges, [3, 4, 5]
            )
        )
    cliques_by_size = {
        k: [
            set(brute_force.cliques(brute_force.neighbors(edges), k))
            for edges in (old_edges, new_edges)
        ]
        for k in (3, 4, 5)
    }
    assert_same_rows(
        actual,
        [
            (k, len(before - after), len(after - before))
            for k, (before, after) in cliques_by_size.items()
        ],
    )
    assert max(table.n_rows for table in staged) < 2 * len(old_edges)


@pytest.mark.concurrent
def test_clique_bursts_does_not_shuffle_contact_pairs_far_apart_in_time(spark):
    session = with_broadcast_limit(spark, 20_000)
    edges = graphs.complete(range(120))
    days = random.Random(0).sample(range(1, len(edges) + 1), len(edges))
    rows = [
        (a, b, tables.hour(48 * day), tables.hour(0))
        for (a, b), day in zip(edges, days)
    ]
    rows += [
        (a, b, tables.hour(a + b), tables.hour(0)) for a, b in graphs.complete(range(4))
    ]
    with shuffled(session) as metrics:
        bursts_df = bursts.clique_bursts(
            tables.create_df(session, "edge_log", rows), "seen_at", timedelta(hours=24)
        )
        assert [row.members for row in bursts_df.collect()] == [[0, 1, 2, 3]]
    assert 0 < metrics["bytes"] < 250 * len(edges)


@pytest.mark.concurrent
def test_arcs_are_assigned_to_shards_without_a_shuffle(spark, tmp_path):
    session = with_broadcast_limit(spark, 4000)
    edges = make_hub_follower_graph() + graphs.bipartite([-1], range(60, 3060))
    staged_edges = stage(create_edges_df(session, edges))
    store = BatchStore(session, str(tmp_path), ADJACENCY_TABLES)
    with shuffled(session) as metrics, store.batch("first") as write:
        update_adjacency(store, write, staged_edges)
    arcs = collect_rows(store.read("arcs"))
    assert_same_rows(
        [(node, nbr) for node, _, nbr in arcs], edges + [(b, a) for a, b in edges]
    )
    assert {(node, shard) for node, shard, _ in arcs if shard} == {(-1, 1), (-1, 2)}
    assert 0 < metrics["rows"] < 2 * len(edges)


@pytest.mark.concurrent
def test_weighted_edges_are_staged_once_alongside_adjacency_lists(spark):
    edges = graphs.random_graph(range(60), 0.5, 0)
    graph = create_graph(with_broadcast_limit(spark, 1000), edges)
    weights = brute_force.triangle_weights(brute_force.neighbors(edges))
    with staged_tables() as staged:
        [(_, members, conductance)] = collect_rows(
            local_communities(graph, graph.spark.range(1), max_size=5)
        )
    assert conductance == pytest.approx(brute_force.conductance(weights, set(members)))
    assert conductance == pytest.approx(brute_force.greedy_conductance(weights, 0, 5))
    assert max(table.n_rows for table in staged) <= len(edges)


def test_task_memory_does_not_grow_with_neighborhood_count(spark, monkeypatch):
    edges_df = create_edges_df(spark, [(1, 2), (2, 3)]).selectExpr("0L AS apex", "*")
    captured_udfs = []
    original_map_in_arrow = type(edges_df).mapInArrow
    monkeypatch.setattr(
        type(edges_df),
        "mapInArrow",
        lambda *args: captured_udfs.append(args[1]) or original_map_in_arrow(*args),
    )
    assert (
        components.label_components(edges_df, ["apex"])
        .select("root")
        .distinct()
        .count()
        == 1
    )

    def measure_peak_memory(n_rows):
        ids = np.arange(n_rows)
        batch = pa.record_batch({"apex": ids // 20, "src": ids, "dst": ids + 1})
        tracemalloc.start()
        try:
            assert (
                sum(output_batch.num_rows for output_batch in captured_udfs[0]([batch]))
                >= n_rows
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(3_000_000) < 1.5 * measure_peak_memory(500_000)


@pytest.mark.concurrent
def test_similarity_does_not_shuffle_pairs_with_few_common_neighbors(spark):
    session = with_broadcast_limit(spark, 0)
    edges = graphs.random_graph(range(400), 0.04, 0)
    edges += graphs.bipartite([400, 401], range(0, 120, 10))
    graph = create_graph(session, edges)
    nbrs = brute_force.neighbors(edges)
    with shuffled(session) as metrics:
        actual = collect_rows(similarity.similar_neighborhoods(graph))
    overlaps = [
        (a, b, len(nbrs[a] & nbrs[b]), len(nbrs[a] | nbrs[b]))
        for a, b in graphs.complete(sorted(nbrs))
    ]
    assert_same_rows(
        actual,
        [
            (a, b, n, n / n_union)
            for a, b, n, n_union in overlaps
            if n >= 5 and 2 * n >= n_union
        ],
    )
    assert actual and 0 < metrics["rows"] < 9 * len(edges)


@pytest.mark.concurrent
def test_profile_lookup_does_not_shuffle_arcs_to_high_degree_nodes(spark):
    session = with_broadcast_limit(spark, 4000)
    edges = graphs.complete(range(60)) + [(0, 60)]
    edges += [(node, node + 1) for node in range(60, 180, 2)]
    graph = create_graph(session, edges)
    baseline_graph = create_graph(session, edges)
    nbrs = brute_force.neighbors(edges)
    with shuffled(session) as baseline_metrics:
        stage(learning.node_profiles(baseline_graph))
    with shuffled(session) as metrics:
        actual = learning.account_features(graph, session.range(-2, 180)).collect()
    assert len(actual) == 182
    for row in actual:
        node_nbrs = nbrs.get(row.id, [])
        log_degrees = np.log1p([len(nbrs[nbr]) for nbr in node_nbrs] or [0])
        expected = np.log1p(len(node_nbrs)), log_degrees.mean(), log_degrees.std()
        assert (
            row.log_degree,
            row.mean_nbr_degree,
            row.spread_nbr_degree,
        ) == pytest.approx(expected, abs=1e-9)
    assert 0 < metrics["rows"] - baseline_metrics["rows"] < 2 * len(edges)


@pytest.mark.concurrent
def test_cliques_of_high_degree_nodes_are_weighted_without_a_shuffle(spark):
    edges = graphs.complete(range(24))
    edges += [
        edge
        for start in range(100, 180, 4)
        for edge in graphs.complete(range(start, start + 4))
    ]
    session = with_broadcast_limit(spark, 1000)
    nbrs = brute_force.neighbors(edges)
    with shuffled(session) as metrics:
        actual = [
            tuple(row.members)
            for row in matching.disjoint_cliques(
                create_graph(session, edges), 4
            ).collect()
        ]
    assert_same_rows(actual, brute_force.greedy_disjoint_cliques(nbrs, 4))
    assert 0 < metrics["rows"] < 5 * len(brute_force.cliques(nbrs, 4))
