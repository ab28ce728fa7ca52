"""Property-based tests that clique counts are independent of a graph's input representation."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import brute_force, graphs
from tests.support.compare import assert_same_rows
from tightknit import Graph, clique_counts


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    ids=st.lists(
        st.integers(graphs.LOWEST, graphs.HIGHEST), min_size=6, max_size=12, unique=True
    ),
    chance=st.floats(0.4, 0.95),
    seed=st.integers(0, 1000),
)
def test_counts_match_brute_force_regardless_of_ids_duplicates_and_partitioning(
    spark, ids, chance, seed
):
    rows = graphs.make_dirty_rows(graphs.random_graph(ids, chance, seed), seed)
    graph = Graph.from_rows(
        graphs.create_edges_df(spark, rows).repartition(1 + seed % 5)
    )
    nbrs = brute_force.neighbors(rows)
    assert_same_rows(
        clique_counts(graph, [3, 5]),
        [(k, len(brute_force.cliques(nbrs, k))) for k in (3, 5)],
    )
