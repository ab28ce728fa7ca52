"""Above the broadcast limit, results stay exact while shuffles, staged tables and task memory stay small."""

import collections
import random
import time
import tracemalloc
import uuid
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pytest

from tests.support import brute_force, graphs
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.graphs import create_graph
from tightknit.operators import cliques, kernels, neighborhoods, triangles
from tightknit.operators.graph import Graph, HigherNeighborLists
from tightknit.plans.staging import stage
from tightknit.settings import BROADCAST_BYTES

# Long adjacency lists in which few neighbour pairs form triangles, as in a co-purchase graph.
WIDE_GRAPH_EDGES = sorted(
    {*graphs.random_graph(range(1500), 0.035, 0), *graphs.complete(range(7))}
)


@pytest.fixture(scope="module")
def tight(spark):
    """A session that broadcasts only very small tables."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, "60000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@contextmanager
def shuffled(spark):
    """Yield a counter that is populated on exit with the shuffle ``rows`` and ``bytes`` written by this thread's jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = collections.Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            last_attempt = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=last_attempt.shuffleWriteRecords(),
                bytes=last_attempt.shuffleWriteBytes(),
            )


@pytest.mark.concurrent
def test_close_pairs_does_not_shuffle_open_wedges(tight):
    graph = create_graph(tight, WIDE_GRAPH_EDGES)
    pairs_df = neighborhoods.candidate_pairs(graph)
    with shuffled(tight) as metrics:
        closed_pairs = collect_rows(
            neighborhoods.close_pairs(pairs_df, graph).selectExpr(
                "anchor.id a", "lo.id b", "hi.id c"
            )
        )
    assert_same_rows(
        [tuple(sorted(row)) for row in closed_pairs],
        brute_force.cliques(brute_force.neighbors(WIDE_GRAPH_EDGES), 3),
    )
    assert 0 < metrics["rows"] < pairs_df.count() / 3


def make_communities_with_hub():
    edges = [
        edge
        for start in range(0, 3000, 30)
        for edge in graphs.random_graph(range(start, start + 30), 0.7, start)
    ]
    return edges + graphs.bipartite([graphs.LOWEST], range(3000))


def test_stage_cleans_up_shuffle_output(spark):
    session = spark.newSession()
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()

    def get_shuffle_ids():
        return set(output_tracker.shuffleStatuses().keys().mkString(" ").split())

    initial_ids = get_shuffle_ids()
    table = stage(session.range(1000).repartition(3, "id"))
    deadline = time.monotonic() + 5
    while get_shuffle_ids() - initial_ids and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not get_shuffle_ids() - initial_ids
    assert table.df.count() == 1000 and session.conf.get(cleanup_key) == "false"


def record_join_candidate_counts(monkeypatch):
    """Patch ``HigherNeighborLists.join`` and return a list that records the candidate count of each call."""
    original_join = HigherNeighborLists.join
    candidate_counts = []

    def count_and_join(lists, branches):
        candidate_counts.append(branches.selectExpr("sum(size(cands))").first()[0])
        return original_join(lists, branches)

    monkeypatch.setattr(HigherNeighborLists, "join", count_and_join)
    return candidate_counts


def test_clique_counts_shuffles_few_non_triangle_candidates(tight, monkeypatch):
    candidate_counts = record_join_candidate_counts(monkeypatch)
    nbrs = brute_force.neighbors(WIDE_GRAPH_EDGES)
    expected = {k: len(brute_force.cliques(nbrs, k)) for k in (3, 4, 5)}
    assert (
        dict(
            collect_rows(
                cliques.clique_counts(create_graph(tight, WIDE_GRAPH_EDGES), expected)
            )
        )
        == expected
    )
    assert max(candidate_counts) < 2 * expected[3]


def test_top_triangles_shuffles_few_candidates_and_preserves_weights(
    tight, monkeypatch
):
    candidate_counts = record_join_candidate_counts(monkeypatch)
    graph = Graph(
        graphs.create_edges_df(tight, WIDE_GRAPH_EDGES).selectExpr(
            "*", "least((src + 3 * dst) % 40, 2) + 1 AS value"
        )
    )
    ranked = []
    for triangle in brute_force.cliques(brute_force.neighbors(WIDE_GRAPH_EDGES), 3):
        weights = [min((a + 3 * b) % 40, 2) + 1 for a, b in graphs.complete(triangle)]
        ranked.append((*triangle, min(weights), sum(weights)))
    ranked.sort(key=lambda row: (-row[3], -row[4], row[:3]))
    expected = [(rank, *row) for rank, row in enumerate(ranked, 1)]
    assert_same_rows(triangles.top_triangles_by_weight(graph, len(ranked)), expected)
    assert max(candidate_counts) < 2 * len(ranked)


def bytes_per_contracted_edge(n_chunks, **cardinalities):
    """Contract random edges with the given columns and return peak NumPy memory divided by the chunk size."""
    rng = np.random.default_rng(0)
    chunk_size = 100_000
    batch = pa.record_batch(
        {
            name: rng.integers(cardinality, size=n_chunks * chunk_size)
            for name, cardinality in cardinalities.items()
        }
    )
    tracemalloc.start()
    try:
        collections.deque(kernels.contract_chunks([batch], chunk_size), maxlen=0)
        return tracemalloc.get_traced_memory()[1] / chunk_size
    finally:
        tracemalloc.stop()


def test_contraction_memory_is_bounded_by_chunk_size():
    assert bytes_per_contracted_edge(6, src=50_000, dst=50_000) < 90


def test_contraction_memory_is_bounded_with_many_neighborhoods():
    assert bytes_per_contracted_edge(6, apex=2000, src=20, dst=20) < 90
