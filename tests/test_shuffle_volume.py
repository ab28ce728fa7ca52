"""Tests that results stay correct and shuffle volume stays bounded when tables are too large to broadcast."""

import random

import pytest

from tests.support import brute_force, graphs, tables
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.graphs import create_graph
from tests.support.work import staged_tables
from tests.test_growth import shuffled
from tightknit.operators import coloring, motifs, sampling
from tightknit.settings import BROADCAST_BYTES
from tightknit.streaming.triangles import NewTriangles, WeeklyTriangles


def with_broadcast_limit(spark, max_bytes):
    """Return a new session that broadcasts only tables of at most ``max_bytes``."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, max_bytes)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def make_hub_follower_graph():
    """Return edges linking each of 3,000 followers to five of 60 hubs, plus a few edges between followers."""
    rng = random.Random(0)
    hub_edges = [
        (hub, node) for node in range(60, 3060) for hub in rng.sample(range(60), 5)
    ]
    return sorted(
        {
            *hub_edges,
            *[tuple(sorted(rng.sample(range(60, 3060), 2))) for _ in range(500)],
        }
    )


@pytest.mark.concurrent
def test_building_adjacency_lists_shuffles_hub_edges_once(spark):
    session = with_broadcast_limit(spark, 4000)
    edges = make_hub_follower_graph()
    graph = create_graph(session, edges)
    nbrs = brute_force.neighbors(edges)
    assert graph.degrees.n_bytes > 4000
    with shuffled(session) as metrics:
        actual = {row.id: row.nbrs for row in graph.higher.table.df.collect()}
    sort_keys = {node: (len(node_nbrs), node) for node, node_nbrs in nbrs.items()}
    higher_nbrs = {
        a: sorted(
            (b for b in node_nbrs if sort_keys[b] > sort_keys[a]), key=sort_keys.get
        )
        for a, node_nbrs in nbrs.items()
    }
    assert actual == {
        node: node_nbrs for node, node_nbrs in higher_nbrs.items() if node_nbrs
    }
    assert 0 < metrics["rows"] < 2 * len(edges)


@pytest.mark.concurrent
def test_resolving_color_conflicts_does_not_shuffle_unaffected_edges(spark):
    session = with_broadcast_limit(spark, 4000)
    edges = graphs.bipartite(range(5), range(5, 3005)) + graphs.random_graph(
        range(5000, 5020), 0.3, 0
    )
    graph = create_graph(session, edges)
    with shuffled(session) as metrics:
        actual = collect_rows(coloring.color_nodes(graph))
    colors = dict(actual)
    assert all(colors[a] != colors[b] for a, b in edges)
    assert_same_rows(
        actual, collect_rows(coloring.color_nodes(create_graph(spark, edges)))
    )
    assert 0 < metrics["rows"] < 3.2 * len(edges)


@pytest.mark.concurrent
def test_cycles_are_counted_without_shuffling_a_row_per_wedge(spark):
    session = with_broadcast_limit(spark, 0)
    side_size = 90
    graph = create_graph(
        session,
        graphs.bipartite(range(0, 2 * side_size, 2), range(1, 2 * side_size, 2)),
    )
    with shuffled(session) as metrics:
        actual = dict(collect_rows(motifs.four_node_motifs(graph)))
    n_stars = 2 * side_size * side_size * (side_size - 1) * (side_size - 2) // 6
    n_cycles = (side_size * (side_size - 1) // 2) ** 2
    assert actual == {
        "path": 0,
        "star": n_stars,
        "cycle": n_cycles,
        "tailed_triangle": 0,
        "diamond": 0,
        "clique": 0,
    }
    assert 0 < metrics["rows"] < 9 * side_size * side_size


@pytest.mark.concurrent
def test_largest_sketches_are_not_shuffled_per_edge(spark):
    session = with_broadcast_limit(spark, 150_000)
    edges = make_hub_follower_graph()
    graph = create_graph(session, edges)
    with shuffled(session) as metrics:
        actual = collect_rows(sampling.estimate_two_hop_reach(graph))
    nbrs = brute_force.neighbors(edges)
    assert len(actual) == len(nbrs)
    for node, degree, reach in actual:
        assert degree == len(nbrs[node])
        assert reach == pytest.approx(
            len(nbrs[node].union(*[nbrs[nbr] for nbr in nbrs[node]])), rel=0.15
        )
    assert 0 < metrics["bytes"] < 100 * len(edges)


def max_staged_rows_for_bulk_batch(job, spark, edges):
    batch_df = tables.create_df(
        spark, "edge_log", [(a, b, tables.hour(0), tables.hour(1)) for a, b in edges]
    )
    with staged_tables() as staged, job.store.batch("all") as write:
        job.apply(batch_df, write)
    return max(table.n_rows for table in staged)


@pytest.mark.concurrent
def test_bulk_batch_reports_triangles_without_materializing_wedges(spark, tmp_path):
    job = NewTriangles(spark, str(tmp_path))
    edges = graphs.bipartite(range(40), range(40, 80)) + [(0, 1)]
    assert max_staged_rows_for_bulk_batch(job, spark, edges) <= 2 * len(edges)
    assert_same_rows(
        job.result().drop("closed_at"), [(0, 1, node) for node in range(40, 80)]
    )


@pytest.mark.concurrent
def test_new_week_is_counted_without_materializing_wedges(spark, tmp_path):
    job = WeeklyTriangles(spark, str(tmp_path))
    edges = graphs.bipartite(range(40), range(40, 80)) + [(0, 1)]
    assert max_staged_rows_for_bulk_batch(job, spark, edges) <= 2 * len(edges)
    assert_same_rows(job.result().drop("week_start"), [(0, len(edges), 40)])
