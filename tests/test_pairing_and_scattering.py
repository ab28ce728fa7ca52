"""Tests for neighbour pairing and edge scattering through the DataFrame and SQL APIs."""

import collections
import itertools

import pytest

from tests.support import brute_force, graphs, tables
from tests.support.compare import assert_same_rows, collect_rows
from tightknit import (
    clique_count,
    cliques_in_subgraphs,
    close_pairs,
    edge_anchors,
    higher_neighbors,
    neighbor_pairs,
    neighborhood_subgraphs,
    orient_edges,
    prune_anchors,
    register_sql_functions,
    scatter_edges,
    simplify_edges,
)
from tightknit.jobs import lists as jobs
from tightknit.sources.outputs import InvalidRecordsError

pytestmark = pytest.mark.concurrent

ANCHOR = (9, 1)
LO, HI = (1, 2), (2, 3)

# Input lists of (id, degree) and their expected pairs.
PAIRING_CASES = {
    "degree, then id": (
        [(3, 2), (1, 5), (2, 2)],
        [((2, 2), (3, 2)), ((2, 2), (1, 5)), ((3, 2), (1, 5))],
    ),
    "empty": ([], []),
    "single": ([(1, 1)], []),
    "repeated entry": ([(1, 1), (1, 1), (2, 2)], [((1, 1), (2, 2))] * 2),
    "one id, two degrees": ([(1, 1), (1, 3)], []),
    "conflicting degrees": (
        [(1, 1), (2, 2), (1, 3)],
        [((1, 1), (2, 2)), ((2, 2), (1, 3))],
    ),
    "tie on a large degree": ([(2, 1000), (1, 1000)], [((1, 1000), (2, 1000))]),
    "signed extremes": (
        [(2**31 - 1, -1), (-(2**31), -1)],
        [((-(2**31), -1), (2**31 - 1, -1))],
    ),
    "anchor in its own list": ([ANCHOR, (2, 2)], [(ANCHOR, (2, 2))]),
    "null degree that is never compared": ([(1, None), (1, 4)], []),
    "longer than a block": (
        [(n, 0) for n in range(9, -1, -1)],
        list(itertools.combinations([(n, 0) for n in range(10)], 2)),
    ),
}
INVALID_PAIRING_CASES = {
    "null_list": None,
    "null_entry": [None],
    "null_id": [(None, 1)],
    "null_degree": [(1, None), (2, 2)],
}
ANCHOR_LISTS = [[(7, 1), (8, 1)], [], [(7, 1), (7, 1)], [None], [(None, None)]]


@pytest.fixture(scope="session", autouse=True)
def sql_functions(spark, large):
    for session in (spark, large):
        register_sql_functions(session)


def pairs_by_function(lists):
    return lists.transform(neighbor_pairs)


def pairs_by_sql_array(lists):
    return lists.selectExpr("*", "ordered_pairs(nbrs) AS pairs").selectExpr(
        "list_id", "anchor", "inline(pairs)"
    )


def pairs_by_sql_filter(lists):
    return lists.sparkSession.sql(
        """SELECT list_id, anchor, lo, hi FROM (SELECT list_id, anchor, pairable(nbrs) AS nodes FROM {lists})
           LATERAL VIEW explode(nodes) AS lo LATERAL VIEW explode(nodes) AS hi WHERE is_ordered_pair(lo, hi)""",
        lists=lists,
    )


def pairs_by_sql_stripes(lists):
    return lists.sparkSession.sql(
        """SELECT list_id, anchor, lo, hi FROM (SELECT *, stripes(nbrs, 2) AS cut FROM {lists})
           LATERAL VIEW explode(cut) AS stripe LATERAL VIEW explode(stripe) AS lo
           LATERAL VIEW explode(flatten(cut)) AS hi WHERE is_ordered_pair(lo, hi)""",
        lists=lists,
    )


def scatter_by_function(records):
    return records.transform(scatter_edges).select("record_id", "anchor", "lo", "hi")


def scatter_by_sql(records):
    return records.selectExpr("*", "scatter_edge(anchors, lo, hi) AS sent").selectExpr(
        "record_id", "inline(sent)"
    )


PAIRING_IMPLEMENTATIONS = [
    pairs_by_function,
    pairs_by_sql_array,
    pairs_by_sql_filter,
    pairs_by_sql_stripes,
]


def stringify_rows(rows):
    """Return rows with nested node structs as sorted strings, so that nulls do not break sorting."""
    return sorted(
        repr([tuple(value) if isinstance(value, tuple) else value for value in row])
        for row in rows
    )


@pytest.mark.parametrize("pair", PAIRING_IMPLEMENTATIONS)
def test_pairing(either, pair):
    cases = list(enumerate(itertools.product(PAIRING_CASES.values(), (ANCHOR, None))))
    lists = tables.create_df(
        either,
        "neighbor_lists",
        [(n, anchor, nbrs) for n, ((nbrs, _), anchor) in cases],
    )
    expected = [
        (n, anchor, lo, hi) for n, ((_, pairs), anchor) in cases for lo, hi in pairs
    ]
    assert stringify_rows(pair(lists).collect()) == stringify_rows(expected)


@pytest.mark.parametrize("pair", PAIRING_IMPLEMENTATIONS)
@pytest.mark.parametrize("fault", INVALID_PAIRING_CASES)
def test_pairing_rejects_unsortable_list(spark, pair, fault):
    with pytest.raises(Exception, match=f"invalid node list: {fault}"):
        pair(
            tables.create_df(
                spark, "neighbor_lists", [(1, ANCHOR, INVALID_PAIRING_CASES[fault])]
            )
        ).collect()


@pytest.mark.parametrize("scatter", [scatter_by_function, scatter_by_sql])
def test_scattering(spark, scatter):
    cases = list(
        enumerate(
            itertools.product([(LO, HI), (HI, LO), (LO, LO), (None, HI)], ANCHOR_LISTS)
        )
    )
    records = tables.create_df(
        spark, "pair_anchors", [(n, *edge, anchors) for n, (edge, anchors) in cases]
    )
    expected = [
        (n, anchor, *edge) for n, (edge, anchors) in cases for anchor in anchors
    ]
    assert stringify_rows(scatter(records).collect()) == stringify_rows(expected)

    with pytest.raises(Exception, match="invalid node list: null_list"):
        scatter(tables.create_df(spark, "pair_anchors", [(1, LO, HI, None)])).collect()


def test_pipeline_builds_neighborhood_subgraphs_of_diamond_graph(either):
    graph = graphs.create_graph(either, [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4)])
    closed_pairs = close_pairs(
        neighbor_pairs(higher_neighbors(orient_edges(graph))), graph
    )
    subgraphs = neighborhood_subgraphs(scatter_edges(edge_anchors(closed_pairs)))
    assert sorted(subgraphs.collect()) == [
        ((1, 2), [((2, 3), (3, 3))]),
        ((4, 2), [((2, 3), (3, 3))]),
    ]


@pytest.mark.parametrize("k", [3, 4, 5])
def test_pairing_and_scattering_count_all_cliques_per_anchor(either, k):
    raw_rows = graphs.make_dirty_rows(graphs.mixed_graph())
    edges_df = graphs.create_edges_df(either, raw_rows)
    nbrs = brute_force.neighbors(raw_rows)
    lists = (
        edges_df.transform(simplify_edges)
        .transform(orient_edges)
        .transform(higher_neighbors)
    )
    closed_pairs = close_pairs(
        neighbor_pairs(prune_anchors(lists, k)), graphs.create_graph(either, raw_rows)
    )
    counts = cliques_in_subgraphs(scatter_edges(edge_anchors(closed_pairs)), k)

    anchors = [
        min(clique, key=lambda node: (len(nbrs[node]), node))
        for clique in brute_force.cliques(nbrs, k)
    ]
    assert_same_rows(counts, collections.Counter(anchors).items())
    assert collect_rows(clique_count(edges_df, k)) == [(len(anchors),)]


def test_hub_edge_anchor_list_is_split_and_recovered_by_scattering(large):
    graph = graphs.create_graph(
        large, [(1, 2), *graphs.bipartite([1, 2], range(10, 110))]
    )
    closed_pairs = close_pairs(
        neighbor_pairs(higher_neighbors(orient_edges(graph))), graph
    )
    records = edge_anchors(closed_pairs)
    assert max(len(row.anchors) for row in records.collect()) < 20
    assert_same_rows(
        scatter_edges(records).select("anchor.id"), [(n,) for n in range(10, 110)]
    )


def test_pairing_job_quarantines_invalid_records_or_fails_in_strict_mode(
    spark, tmp_path
):
    rows = [
        (n, ANCHOR, nbrs)
        for n, nbrs in enumerate([*INVALID_PAIRING_CASES.values(), [LO, HI]])
    ] + [(5, None, [])]
    data_dir = tables.write_tables(tmp_path / "data", neighbor_lists=rows)
    for _ in range(2):
        jobs.neighbor_pairs(spark, data_dir, tmp_path / "out")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/pairs")) == [
        (4, *ANCHOR, *LO, *HI)
    ]
    reasons = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "list_id", "reason"
    )
    assert_same_rows(reasons, enumerate(INVALID_PAIRING_CASES))

    jobs.triangles_from_lists(spark, data_dir, tmp_path / "triangles")
    reasons = spark.read.parquet(f"{tmp_path}/triangles/quarantine").select(
        "list_id", "reason"
    )
    assert_same_rows(reasons, [*enumerate(INVALID_PAIRING_CASES), (5, "no_anchor")])

    with pytest.raises(InvalidRecordsError, match="4 invalid records"):
        jobs.neighbor_pairs(spark, data_dir, tmp_path / "strict", strict=True)
    assert not (tmp_path / "strict" / "pairs").exists()


def test_scattering_job_quarantines_invalid_records_or_fails_in_strict_mode(
    spark, tmp_path
):
    data_dir = tables.write_tables(
        tmp_path / "data", pair_anchors=[(1, LO, HI, None), (2, LO, HI, [ANCHOR])]
    )
    jobs.scatter_edges(spark, data_dir, tmp_path / "out")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/scattered")) == [
        (2, *ANCHOR, *LO, *HI)
    ]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").select("record_id", "reason")
    ) == [(1, "null_list")]

    jobs.cliques_from_anchors(spark, data_dir, tmp_path / "cliques")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/cliques/totals")) == [(1, 0, 0)]

    with pytest.raises(InvalidRecordsError):
        jobs.scatter_edges(spark, data_dir, strict=True)
