"""Tests for clique counting, enumeration and search against known graphs and brute-force results."""

import collections
import itertools
import math

import pytest
from pyspark.sql import functions as F

from tests.support import brute_force, graphs, tables
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.graphs import create_graph
from tightknit import (
    Graph,
    clique_counts,
    cliques_per_anchor,
    cliques_per_node,
    list_cliques,
)
from tightknit.jobs import cliques as jobs
from tightknit.operators import pivoting
from tightknit.operators.motifs import four_node_motifs

pytestmark = pytest.mark.concurrent

STAR = graphs.bipartite([0], range(1, 6))

# Each case holds the edges, the expected 3-, 4- and 5-clique counts, and the expected triangle count per anchor.
KNOWN_GRAPH_CASES = {
    "path": (graphs.path(range(4)), (0, 0, 0), {}),
    "star": (STAR, (0, 0, 0), {}),
    "ring": (graphs.ring([1, 2, 3, 4]), (0, 0, 0), {}),
    "diamond": ([(1, 2), (1, 3), (2, 3), (2, 4), (3, 4)], (2, 0, 0), {1: 1, 4: 1}),
    "complete": (graphs.complete(range(1, 6)), (10, 5, 1), {1: 6, 2: 3, 3: 1}),
    "bipartite": (graphs.bipartite([1, 2, 3], [4, 5, 6]), (0, 0, 0), {}),
    "wheel": (STAR + graphs.ring([1, 2, 3, 4, 5]), (5, 0, 0), {1: 2, 2: 1, 3: 1, 4: 1}),
    "dirty": (
        [(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (3, 3), (4, None)],
        (1, 0, 0),
        {1: 1},
    ),
}


def collect_members(df):
    return sorted(tuple(sorted(row.members)) for row in df.collect())


def test_counts_known_graphs_independently_by_scope(either):
    rows = [
        (name, *edge)
        for name, (edges, _, _) in KNOWN_GRAPH_CASES.items()
        for edge in edges
    ]
    graph = Graph.from_rows(
        either.createDataFrame(rows, "name string, src int, dst int"), scope=["name"]
    )
    expected_totals = [
        (name, k, n)
        for name, (_, counts, _) in KNOWN_GRAPH_CASES.items()
        for k, n in zip((3, 4, 5), counts)
    ]
    assert_same_rows(clique_counts(graph, [3, 4, 5]), expected_totals)
    expected_per_anchor = [
        (name, *item)
        for name, (_, _, by_anchor) in KNOWN_GRAPH_CASES.items()
        for item in by_anchor.items()
    ]
    assert_same_rows(cliques_per_anchor(graph, 3), expected_per_anchor)


def test_handles_large_k_and_k_above_maximum_clique_size(spark):
    graph = create_graph(spark, graphs.complete(range(10)) + [(0, 20)])
    assert_same_rows(
        clique_counts(graph, [8, 10, 11, 500]), [(8, 45), (10, 1), (11, 0), (500, 0)]
    )
    assert collect_members(list_cliques(graph, 9)) == list(
        itertools.combinations(range(10), 9)
    )
    assert_same_rows(
        cliques_per_node(graph, [7]).drop("degree"),
        [(20, 0), *[(n, 84) for n in range(10)]],
    )


def test_counts_cliques_in_wheel_graph_with_high_degree_hub(large):
    n = 100_000
    rim_df = large.range(n)
    edges_df = rim_df.selectExpr("id AS src", f"(id + 1) % {n} AS dst").union(
        rim_df.selectExpr("-1", "id")
    )
    assert_same_rows(clique_counts(Graph.from_rows(edges_df), [3, 4]), [(3, n), (4, 0)])


def test_pivot_search_matches_brute_force(spark):
    edges = [
        edge
        for n, edge_probability in enumerate((0.3, 0.5, 0.7, 0.8, 0.9))
        for edge in graphs.random_graph(range(20 * n, 20 * n + 15), edge_probability, n)
    ]
    graph = create_graph(spark, edges)
    nbrs = brute_force.neighbors(edges)
    all_cliques = brute_force.all_cliques(nbrs)
    counts_by_size = collections.Counter(map(len, all_cliques))
    assert_same_rows(pivoting.count_cliques_by_size(graph), counts_by_size.items())
    assert collect_members(pivoting.find_maximum_cliques(graph)) == sorted(
        c for c in all_cliques if len(c) == max(counts_by_size)
    )
    for min_size in (3, 6):
        expected = sorted(
            clique
            for clique in brute_force.maximal_cliques(nbrs)
            if len(clique) >= min_size
        )
        assert (
            collect_members(pivoting.find_maximal_cliques(graph, min_size)) == expected
        )


def test_pivot_search_does_not_enumerate_subsets_of_large_clique(spark):
    graph = create_graph(spark, graphs.complete(range(66))[1:])
    expected = [(k, math.comb(66, k) - math.comb(64, k - 2)) for k in range(3, 66)]
    assert_same_rows(pivoting.count_cliques_by_size(graph), expected)
    assert collect_members(pivoting.find_maximal_cliques(graph)) == [
        (0, *range(2, 66)),
        tuple(range(1, 66)),
    ]


def test_maximum_cliques_of_triangle_free_graph_are_edges(spark):
    assert (
        collect_members(pivoting.find_maximum_cliques(create_graph(spark, STAR)))
        == STAR
    )


def test_near_clique_job_reports_missing_edges(spark, tmp_path, empty_dir):
    data_dir = tables.write_tables(
        tmp_path,
        edge_log=tables.logged(
            graphs.make_dirty_rows(graphs.complete(range(-2, 6))[1:])
        ),
    )
    assert_same_rows(
        jobs.near_clique_search(spark, data_dir),
        [("-2,-1,0,1,2,3,4,5", 8, 1, 27 / 28, "-2:-1")],
    )
    assert jobs.near_clique_search(spark, empty_dir).count() == 0


def test_motif_counts_match_brute_force(spark):
    edges = graphs.random_graph(range(16), 0.4, 3) + graphs.bipartite([99], range(14))
    assert_same_rows(
        four_node_motifs(create_graph(spark, edges)),
        brute_force.count_motifs(brute_force.neighbors(edges)).items(),
    )


def test_motif_counts_are_exact_beyond_double_precision(spark):
    n = 500_003
    star = Graph(
        spark.range(1, n + 1).select(
            F.lit(0).cast("bigint").alias("src"), F.col("id").alias("dst")
        )
    )
    assert {
        motif: count for motif, count in collect_rows(four_node_motifs(star)) if count
    } == {"star": math.comb(n, 3)}


def test_count_cliques_reads_parquet_and_writes_counts(spark, tmp_path):
    spark.createDataFrame(
        graphs.complete(range(7)), "src int, dst smallint"
    ).write.parquet(f"{tmp_path}/edges")
    jobs.count_cliques(spark, f"{tmp_path}/edges", (6, 3), tmp_path / "out")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/counts"), [(3, 35), (6, 7)])


@pytest.mark.parametrize("sizes", [(2,), (4, 0), ()])
def test_rejects_sizes_below_three(spark, sample_dir, sizes):
    with pytest.raises(ValueError, match="k must be at least 3"):
        jobs.clique_count(spark, sample_dir, k=sizes)


def test_small_change_batch_updates_stored_totals(either, tmp_path):
    edges = graphs.mixed_graph() + graphs.complete(range(1000, 1006))[1:]
    changes = [
        (1, "add", 1001, 1000, tables.hour(1)),
        (2, "remove", 1002, 1003, tables.hour(1)),
    ]
    changes.append((3, "remove", 8, 7, tables.hour(1)))
    data_dir = tables.write_tables(
        tmp_path / "data", edge_log=tables.logged(edges), edge_changes=changes
    )
    old_nbrs = brute_force.neighbors(edges)
    new_nbrs = brute_force.neighbors({*edges, (1000, 1001)} - {(1002, 1003), (7, 8)})
    cliques_by_size = {
        k: [set(brute_force.cliques(nbrs, k)) for nbrs in (old_nbrs, new_nbrs)]
        for k in (3, 4, 5)
    }

    update_df = jobs.clique_count_update(
        either, data_dir, tmp_path / "out", k=(3, 4, 5)
    )
    assert_same_rows(
        update_df,
        [
            (k, len(old), len(old - new), len(new - old), len(new))
            for k, (old, new) in cliques_by_size.items()
        ],
    )
    assert_same_rows(
        either.read.parquet(f"{tmp_path}/out/totals"),
        [(k, len(new)) for k, (_, new) in cliques_by_size.items()],
    )


def test_updates_stored_totals_without_full_recount(spark, tmp_path):
    changes = [(1, "remove", 0, 1, tables.hour(1))]
    data_dir = tables.write_tables(
        tmp_path / "data",
        edge_log=tables.logged(graphs.complete(range(5))),
        edge_changes=changes,
    )
    totals_path = f"{tmp_path}/counts"
    spark.createDataFrame(
        [(3, 1000), (4, 500)], "k int, n_cliques bigint"
    ).write.parquet(totals_path)
    assert_same_rows(
        jobs.clique_count_update(spark, data_dir, totals_path=totals_path),
        [(3, 1000, 3, 0, 997), (4, 500, 3, 0, 497)],
    )
    with pytest.raises(ValueError, match="one total for each"):
        jobs.clique_count_update(spark, data_dir, k=(3, 5), totals_path=totals_path)
