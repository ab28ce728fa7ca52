"""Samples and estimates are reproducible and within their stated error bounds of the brute-force results."""

import collections
import math
import statistics

import pytest

from tests.support import brute_force, graphs, tables
from tests.support.compare import assert_same_rows, collect_rows
from tightknit.jobs import streams
from tightknit.operators import sampling

pytestmark = pytest.mark.concurrent

EDGES = [
    *graphs.mixed_graph(),
    *[
        edge
        for n in range(60)
        for edge in graphs.random_graph(range(1000 + 12 * n, 1016 + 12 * n), 0.85, n)
    ],
    *graphs.bipartite([-7000], range(1000, 4000, 2)),
]
NBRS = brute_force.neighbors(EDGES)


@pytest.fixture(scope="module")
def copies(tmp_path_factory):
    """Two input directories that represent the same graph with different raw rows."""
    logs = [tables.logged(graphs.make_dirty_rows(EDGES, seed)) for seed in (1, 2)]
    return [
        tables.write_tables(tmp_path_factory.mktemp("copy"), edge_log=log)
        for log in logs
    ]


def run_on_both(job, session, data_dirs):
    first, second = (collect_rows(job(session, data_dir)) for data_dir in data_dirs)
    assert sorted(first) == sorted(second)
    return first


def assert_close_to_triangle_count(estimate):
    support = brute_force.truss(NBRS, 2).values()
    n_triangles = sum(support) / 3
    n_edge_sharing_pairs = sum(math.comb(n, 2) for n in support)
    assert abs(estimate - n_triangles) <= 4 * math.sqrt(
        63 * n_triangles + 6 * n_edge_sharing_pairs
    )


def test_estimate_includes_rare_clique(large):
    graph = graphs.create_graph(
        large,
        graphs.complete(range(4)) + graphs.bipartite(range(10, 50), range(50, 90)),
    )
    assert_same_rows(
        sampling.estimate_clique_counts(graph, (4, 5), standard_error=0.3),
        [(4, 1.0), (5, 0.0)],
    )


def test_returns_all_cliques_when_sample_size_exceeds_clique_count(spark):
    sample_df = sampling.sample_cliques(
        graphs.create_graph(spark, graphs.complete(range(6))), 4, 1000
    )
    assert sample_df.distinct().count() == 15


@pytest.mark.parametrize(
    "job, expected",
    [
        (streams.stream_triangle_estimate, [(0, 0, 0.0)]),
    ],
)
def test_handles_empty_graph(spark, empty_dir, job, expected):
    assert_same_rows(job(spark, empty_dir), expected)
