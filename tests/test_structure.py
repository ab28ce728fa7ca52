"""Tests for connected components, peeling, coloring and clustering against brute-force references."""

import collections
import itertools
import random
from fractions import Fraction

import pytest

from tests.support import brute_force, graphs, tables
from tests.support.compare import assert_same_rows, assert_valid_coloring, collect_rows
from tests.support.graphs import create_graph
from tightknit.jobs import cliques
from tightknit.operators.coloring import color_nodes
from tightknit.operators.components import connected_components
from tightknit.operators.peeling import approximate_densest_triangle_subgraph
from tightknit.operators.walks import spectral_clusters

pytestmark = pytest.mark.concurrent


@pytest.fixture(scope="module")
def nbrs(awkward_dir):
    return brute_force.neighbors(tables.read_rows(awkward_dir, "edge_log"))


def test_pruning_produces_k_truss(either, awkward_dir, nbrs, tmp_path):
    cliques.prune_for_cliques(either, awkward_dir, tmp_path)
    retained_edges = collect_rows(either.read.parquet(f"{tmp_path}/edges"))
    assert_same_rows(
        retained_edges,
        [(*edge, support) for edge, support in brute_force.truss(nbrs, 5).items()],
    )
    assert sorted(
        brute_force.cliques(brute_force.neighbors(retained_edges), 5)
    ) == sorted(brute_force.cliques(nbrs, 5))


def test_coloring_is_valid_for_long_path_and_cycle_with_sequential_ids(spark):
    edges = graphs.path(range(900)) + graphs.ring(range(1000, 1301))
    assert_valid_coloring(
        dict(collect_rows(color_nodes(create_graph(spark, edges)))),
        brute_force.neighbors(edges),
    )


def test_connected_components_of_long_paths_and_hub(either):
    random_ids = random.Random(0).sample(range(-(10**12), -1), 3000)
    rows = graphs.make_dirty_rows(
        graphs.path(range(3000))
        + graphs.path(random_ids)
        + graphs.bipartite([10**6], range(5000, 7000))
    )
    components = brute_force.components(brute_force.neighbors(rows))
    expected = [
        (node, min_id, len(component))
        for component, min_id in zip(components, map(min, components))
        for node in component
    ]
    assert_same_rows(
        connected_components(graphs.create_edges_df(either, rows).where("src <> dst")),
        expected,
    )


@pytest.mark.parametrize("chance", [0.35, 0.6])
def test_densest_subgraph_meets_approximation_bound_and_no_node_removal_improves_it(
    either, chance
):
    rows = graphs.make_dirty_rows(graphs.random_graph(range(13), chance, 5))
    triangles = [
        set(triangle)
        for triangle in brute_force.cliques(brute_force.neighbors(rows), 3)
    ]

    def density(nodes):
        return Fraction(
            sum(triangle <= set(nodes) for triangle in triangles), len(nodes)
        )

    counts = dict(
        collect_rows(approximate_densest_triangle_subgraph(create_graph(either, rows)))
    )
    max_density = max(
        density(nodes)
        for size in range(3, 14)
        for nodes in itertools.combinations(range(13), size)
    )
    assert counts == brute_force.memberships(
        triangle for triangle in triangles if triangle <= counts.keys()
    )
    assert density(counts) >= Fraction(3, 10) * max_density > 0
    assert all(density(counts.keys() - {node}) <= density(counts) for node in counts)


def test_densest_subgraph_finds_clique_in_sparse_graph(spark):
    sparse_edges = graphs.bipartite([0], range(100, 400)) + graphs.ring(range(100, 400))
    result_df = approximate_densest_triangle_subgraph(
        create_graph(spark, graphs.complete(range(9)) + sparse_edges)
    )
    assert_same_rows(result_df, [(node, 28) for node in range(9)])


@pytest.mark.parametrize("tolerance", [0.001, 0.0001])
def test_spectral_clusters_of_overlapping_communities_with_hub_are_balanced_and_cut_few_triangles(
    spark, tolerance
):
    edges = [
        edge
        for n in range(24)
        for edge in graphs.random_graph(range(10 * n, 10 * n + 14), 0.7, n)
    ]
    edges += graphs.bipartite([-1], range(0, 244, 2))
    edges += [
        edge
        for start in (1000, 1100, 1200)
        for edge in graphs.complete(range(start, start + 12))
    ]
    result_df = spectral_clusters(
        create_graph(spark, edges), n_clusters=4, max_share=0.4, tolerance=tolerance
    )
    clusters = dict(collect_rows(result_df.select("id", "cluster_id")))
    triangles = brute_force.cliques(brute_force.neighbors(edges), 3)
    assert max(collections.Counter(clusters.values()).values()) <= 0.41 * len(clusters)
    assert sum(
        len({clusters[node] for node in triangle}) > 1 for triangle in triangles
    ) <= 0.12 * len(triangles)
