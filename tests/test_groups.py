"""Rings, teams, bursts and local communities match brute-force results, with bounded cost on hubs and chains."""

import random
from datetime import timedelta

import pytest

from tests.support import brute_force, graphs, tables
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.graphs import create_graph
from tests.support.tables import hour, read_rows
from tests.support.work import staged_tables
from tightknit.jobs import groups
from tightknit.operators.bicliques import maximal_bicliques
from tightknit.operators.bursts import clique_bursts
from tightknit.operators.local_communities import local_communities
from tightknit.operators.matching import disjoint_cliques

pytestmark = pytest.mark.concurrent

DAY = timedelta(hours=24)


def joined(ids):
    return ",".join(map(str, ids))


def find_bicliques(spark, rows, **thresholds):
    return maximal_bicliques(
        tables.create_df(spark, "memberships", rows),
        "group_id",
        "node_id",
        **thresholds,
    )


def find_bursts(spark, rows, span=DAY, **thresholds):
    return clique_bursts(
        tables.create_df(spark, "edge_log", rows), "seen_at", span, **thresholds
    )


def expected_bursts(rows, span=DAY, **thresholds):
    return [
        (members, timestamp.replace(tzinfo=None))
        for members, timestamp in brute_force.bursts(rows, span, **thresholds)
    ]


@pytest.fixture(scope="module")
def settings(spark, large, sample_dir, awkward_dir, empty_dir):
    return {
        "sample": (spark, sample_dir),
        "awkward": (large, awkward_dir),
        "empty": (spark, empty_dir),
    }


parametrize_datasets = pytest.mark.parametrize("name", ["sample", "awkward", "empty"])


@parametrize_datasets
def test_lockstep_rings(settings, name):
    session, data_dir = settings[name]
    rings = brute_force.maximal_bicliques(read_rows(data_dir, "memberships"))
    assert bool(rings) == (name != "empty")
    expected = [
        (joined(members), joined(group_ids), len(members), len(group_ids))
        for members, group_ids in rings
    ]
    assert_same_rows(groups.lockstep_rings(session, data_dir), expected)


@pytest.mark.parametrize(
    "min_members, min_groups, chance", [(3, 2, 0.3), (2, 2, 0.15), (2, 4, 0.55)]
)
def test_bicliques_match_brute_force_on_random_memberships(
    spark, min_members, min_groups, chance
):
    rng = random.Random(min_groups)
    ids = [graphs.LOWEST, graphs.HIGHEST, *range(-9, 9)]
    rows = [
        pair
        for pair in graphs.bipartite(ids, ids)
        if rng.random() < chance * (1.5 if 0 in pair else 1)
    ]
    actual = find_bicliques(
        spark, rows * 2, min_members=min_members, min_groups=min_groups
    )
    assert_same_rows(
        actual, brute_force.maximal_bicliques(rows, min_members, min_groups)
    )


def test_bicliques_avoid_pair_explosion_on_skewed_groups_and_accounts(either):
    rng = random.Random(0)
    rows = graphs.bipartite([-1], range(9000)) + graphs.bipartite(
        [-2], range(3000, 12_000)
    )
    # Each small group has three of four high-degree accounts from the first large group, plus two random accounts.
    for group in range(1500):
        rows += [
            (group, member)
            for member in rng.sample(range(4), 3) + rng.sample(range(4, 12_000), 2)
        ]
    with staged_tables() as staged:
        actual = find_bicliques(either, rows)
    assert_same_rows(actual, brute_force.maximal_bicliques(rows))
    assert max(table.n_rows for table in staged) < 2 * len(rows)


def test_finds_large_noisy_biclique_without_enumerating_subsets(spark):
    rng = random.Random(0)
    rows = graphs.bipartite(range(40), range(60)) + [
        (rng.randrange(90), rng.randrange(200)) for _ in range(250)
    ]
    with staged_tables() as staged:
        actual = find_bicliques(spark, rows)
    assert_same_rows(actual, brute_force.maximal_bicliques(rows))
    assert len(staged) < 25 and max(table.n_rows for table in staged) < 20 * len(rows)


@parametrize_datasets
def test_disjoint_clique_teams(settings, name):
    session, data_dir = settings[name]
    nbrs = brute_force.neighbors(read_rows(data_dir, "edge_log"))
    teams = collect_rows(groups.disjoint_clique_teams(session, data_dir))
    assert_same_rows(teams, brute_force.greedy_disjoint_cliques(nbrs, 4))
    assigned = brute_force.memberships(teams)
    assert len(assigned) == 4 * len(teams) and not brute_force.cliques(
        brute_force.induced_subgraph(nbrs, nbrs.keys() - assigned), 4
    )


def test_disjoint_cliques_cover_long_chain_in_few_passes(spark):
    chain_edges = [
        (node, node + step)
        for node in range(20_000)
        for step in (1, 2, 3)
        if node + step < 20_000
    ]
    with staged_tables() as staged:
        teams = disjoint_cliques(create_graph(spark, chain_edges), 4)
    assert_same_rows(
        teams, [(list(range(start, start + 4)),) for start in range(0, 20_000, 4)]
    )
    assert len(staged) <= 12


@pytest.mark.parametrize("k", [3, 5])
def test_disjoint_cliques_handle_chains_spanning_multiple_ranges(large, k):
    chain_edges = [(node, node + step) for node in range(200) for step in range(1, k)]
    edges = chain_edges + graphs.random_graph(range(150, 175), 0.3, k)
    expected = brute_force.greedy_disjoint_cliques(brute_force.neighbors(edges), k)
    assert_same_rows(
        disjoint_cliques(create_graph(large, edges), k),
        [(list(team),) for team in expected],
    )


@parametrize_datasets
def test_clique_bursts(settings, name):
    session, data_dir = settings[name]
    expected = [
        (joined(members), len(members), timestamp)
        for members, timestamp in expected_bursts(read_rows(data_dir, "edge_log"))
    ]
    assert bool(expected) == (name != "empty")
    assert_same_rows(groups.clique_bursts(session, data_dir), expected)


@pytest.mark.parametrize("hours, min_size", [(0, 3), (5, 3), (24, 5)])
def test_bursts_match_brute_force_on_random_contacts_with_timestamp_ties(
    spark, hours, min_size
):
    rng = random.Random(hours)
    rows = [
        (
            rng.randrange(12),
            rng.randrange(12),
            hour(rng.randrange(20 + 8 * hours) - 500_000),
        )
        for _ in range(600)
    ]
    span = timedelta(hours=hours)
    assert_same_rows(
        find_bursts(spark, rows, span, min_size=min_size),
        expected_bursts(rows, span, min_size=min_size),
    )


def test_burst_window_is_inclusive_and_later_burst_supersedes_its_subsets(spark):
    microsecond = timedelta(microseconds=1)
    rows = [(1, 2, hour(0)), (2, 3, hour(9)), (3, 1, hour(24))]
    rows += [(4, 5, hour(0)), (5, 6, hour(9)), (6, 4, hour(24) + microsecond)]
    rows += [
        (*pair, hour(day * 24))
        for pair in graphs.complete([11, 12, 13])
        for day in (0, 5)
    ]
    rows += [
        (*pair, hour(day * 24 + 3))
        for pair in graphs.complete(range(9, 15))
        for day in (50, 90)
    ]
    rows += [(1, 2, hour(100) + n * microsecond) for n in range(5000)]
    expected = [([1, 2, 3], hour(24)), (list(range(9, 15)), hour(50 * 24 + 3))]
    assert_same_rows(
        find_bursts(spark, rows),
        [(members, timestamp.replace(tzinfo=None)) for members, timestamp in expected],
    )


def test_finds_large_burst_without_searching_intermediate_cliques(spark):
    pairs = random.Random(0).sample(graphs.complete(range(50)), 1225)
    rows = [(*pair, hour(12) + timedelta(minutes=n)) for n, pair in enumerate(pairs)]
    with staged_tables() as staged:
        assert collect_rows(find_bursts(spark, rows)) == [
            (list(range(50)), rows[-1][2].replace(tzinfo=None))
        ]
    assert (
        len(staged) < 12 and max(table.n_rows for table in staged) == 50 * 49 * 48 // 6
    )


def assert_valid_communities(communities, weights, max_size):
    for seed, members, conductance in communities:
        assert (
            seed in members
            and len(members) <= max_size
            and members == sorted(set(members))
        )
        assert (
            len(
                brute_force.components(
                    {node: weights[node].keys() & members for node in members}
                )
            )
            == 1
        )
        assert conductance == brute_force.conductance(weights, set(members))


@parametrize_datasets
def test_watched_communities(settings, name):
    session, data_dir = settings[name]
    weights = brute_force.triangle_weights(
        brute_force.neighbors(read_rows(data_dir, "edge_log"))
    )
    watched_nodes = {
        node for node, _ in read_rows(data_dir, "watch_nodes")
    } & weights.keys()
    rows = collect_rows(groups.watched_communities(session, data_dir))
    assert sorted(row[0] for row in rows) == sorted(watched_nodes) and all(
        row[1].count(",") + 1 == row[2] for row in rows
    )
    assert_valid_communities(
        [
            (seed, list(map(int, ids.split(","))), conductance)
            for seed, ids, _, conductance in rows
        ],
        weights,
        100,
    )
    excess_conductance = sum(
        conductance - brute_force.greedy_conductance(weights, seed, 100)
        for seed, _, _, conductance in rows
    )
    assert excess_conductance <= 0.1 * len(rows)


def test_zero_tolerance_conductance_is_no_worse_than_greedy_with_small_pools(spark):
    edges = graphs.mixed_graph()
    weights = brute_force.triangle_weights(brute_force.neighbors(edges))
    seeds_df = graphs.create_edges_df(spark, edges).selectExpr("src AS id")
    actual = collect_rows(
        local_communities(create_graph(spark, edges), seeds_df, max_size=9, pool_size=3)
    )
    assert_valid_communities(actual, weights, 9)
    assert all(
        conductance <= brute_force.greedy_conductance(weights, seed, 9)
        for seed, _, conductance in actual
    )


def test_community_expands_across_multiple_cliques_per_pass(spark):
    # Consecutive cliques share a single node, so a community's direct neighbours reach only one clique further.
    edges = [
        pair
        for start in range(0, 120, 4)
        for pair in graphs.complete(range(start, start + 5))
    ]
    with staged_tables() as staged:
        actual = collect_rows(
            local_communities(create_graph(spark, edges), spark.range(1), max_size=37)
        )
    weights = brute_force.triangle_weights(brute_force.neighbors(edges))
    assert actual == [
        (0, list(range(37)), brute_force.greedy_conductance(weights, 0, 37))
    ]
    assert sum("volumes" in table.df.columns for table in staged) <= 4


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="two members"):
        find_bicliques(spark, [], min_groups=1)
    with pytest.raises(ValueError, match="negative"):
        find_bursts(spark, [], -DAY)
