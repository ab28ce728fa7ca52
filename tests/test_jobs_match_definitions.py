"""Job results match plain Python reference implementations that are independent of the jobs' SQL."""

import collections
import itertools
import math
import statistics
from datetime import timedelta

import pytest

from tests.support import brute_force, tables
from tests.support.compare import assert_same_rows
from tightknit.jobs import cliques, edges, lists, streams, triangles

LATENESS_THRESHOLD = timedelta(hours=48)
REFERENCE_IMPLEMENTATIONS = {}


def register_reference(job):
    return lambda reference: REFERENCE_IMPLEMENTATIONS.setdefault(job, reference)


class InputTables:
    """The tables in an input directory as lists of rows, with the contact graph's adjacency sets in ``nbrs``."""

    def __init__(self, folder):
        vars(self).update(
            {name: tables.read_rows(folder, name) for name in tables.COLUMNS}
        )
        self.nbrs = brute_force.neighbors(self.edge_log)

    def around(self, node):
        return self.nbrs.get(node, set())

    def rank(self, node):
        return len(self.nbrs[node]), node

    def higher(self, node):
        return sorted(
            (nbr for nbr in self.nbrs[node] if self.rank(nbr) > self.rank(node)),
            key=self.rank,
        )

    def edges_among(self, nodes):
        return [
            (a, b)
            for a, b in itertools.combinations(sorted(nodes), 2)
            if b in self.around(a)
        ]

    def proposals(self):
        return [
            (pair_id, a, b)
            for pair_id, a, b, *_ in self.candidate_pairs
            if is_edge(a, b)
        ]


def is_edge(a, b):
    return a is not None and b is not None and a != b


def stated(node):
    """Return ``(degree, id)`` for a stored node, or ``(None, None)`` if the node is null."""
    return (node["degree"], node["id"]) if node else (None, None)


def is_pairable(nbrs):
    ids = {stated(node)[1] for node in nbrs or []}
    return (
        nbrs is not None
        and None not in ids
        and (len(ids) < 2 or all(None not in stated(node) for node in nbrs))
    )


def group_sets_by_key(pairs):
    sets_by_key = collections.defaultdict(set)
    for key, member in pairs:
        if key is not None and member is not None:
            sets_by_key[key].add(member)
    return sets_by_key


@register_reference(lists.neighbor_list_audit)
def list_faults(data):
    for list_id, anchor, nbrs in data.neighbor_lists:
        if not is_pairable(nbrs):
            yield list_id, False, None, None, None, None
            continue
        anchor_key, ids = stated(anchor), [node["id"] for node in nbrs]
        n_lower = sum(
            None not in anchor_key + nbr_key
            and nbr_key[1] != anchor_key[1]
            and nbr_key < anchor_key
            for nbr_key in map(stated, nbrs)
        )
        yield list_id, True, len(ids), len(ids) - len(set(ids)), ids.count(
            anchor_key[1]
        ), n_lower


@register_reference(lists.pair_order_audit)
def pair_faults(data):
    for record_id, *endpoints, _ in data.pair_anchors:
        lo, hi = map(stated, endpoints)
        yield record_id, None if None in (lo[1], hi[1]) else lo[1] != hi[1], (
            None if None in lo + hi else lo < hi
        )


@register_reference(lists.degree_conflicts)
def conflicting_degrees(data):
    occurrences = [
        stated(node)
        for _, anchor, nbrs in data.neighbor_lists
        for node in [anchor, *(nbrs or [])]
    ]
    for node, degrees in group_sets_by_key(
        occurrence[::-1] for occurrence in occurrences
    ).items():
        if len(degrees) > 1:
            yield node, sum(
                occurrences.count((degree, node)) for degree in degrees
            ), len(degrees), min(degrees), max(degrees)


@register_reference(lists.triangles_from_lists)
def listed_triangles(data):
    valid_lists = [
        (stated(anchor)[1], nbrs)
        for _, anchor, nbrs in data.neighbor_lists
        if is_pairable(nbrs)
    ]
    nbrs_by_anchor = group_sets_by_key(
        (anchor, node["id"]) for anchor, nbrs in valid_lists for node in nbrs
    )
    return {
        (anchor, lo[1], hi[1])
        for anchor, nbrs in valid_lists
        for lo, hi in itertools.permutations(map(stated, nbrs), 2)
        if len({anchor, lo[1], hi[1]} - {None}) == 3
        and lo < hi
        and hi[1] in nbrs_by_anchor[lo[1]]
    }


@register_reference(edges.edge_quality_report)
def daily_quality(data):
    load_dates_by_edge = group_sets_by_key(
        (frozenset(row[:2]), row[3].date())
        for row in data.edge_log
        if is_edge(*row[:2])
    )
    for day in {row[3].date() for row in data.edge_log}:
        rows = [row for row in data.edge_log if row[3].date() == day]
        n_null = sum(None in row[:2] for row in rows)
        n_edges = sum(is_edge(*row[:2]) for row in rows)
        n_new = sum(
            min(load_dates) == day for load_dates in load_dates_by_edge.values()
        )
        delays = [loaded_at - seen_at for _, _, seen_at, loaded_at in rows if seen_at]
        category_counts = n_null, len(rows) - n_null - n_edges, n_new, n_edges - n_new
        yield day, len(rows), *category_counts, len(rows) - len(delays), sum(
            delay > LATENESS_THRESHOLD for delay in delays
        )


@register_reference(cliques.clique_growth)
def monthly_cliques(data):
    event_times_by_edge = group_sets_by_key(
        (frozenset(row[:2]), row[2]) for row in data.edge_log if is_edge(*row[:2])
    )
    first_months = {
        edge: min(times).date().replace(day=1)
        for edge, times in event_times_by_edge.items()
    }
    for k in (2, 3, 4):
        n_previous = 0
        for month in sorted(set(first_months.values())):
            n_cliques = len(
                brute_force.cliques(
                    brute_force.neighbors(
                        edge for edge in first_months if first_months[edge] <= month
                    ),
                    k,
                )
            )
            yield month, k, n_cliques - n_previous, n_cliques
            n_previous = n_cliques


@register_reference(triangles.graph_summary)
def summary(data):
    degrees = [len(nbrs) for nbrs in data.nbrs.values()]
    n_triangles = len(brute_force.cliques(data.nbrs, 3))
    n_wedges = sum(math.comb(degree, 2) for degree in degrees)
    mean_clustering = statistics.mean(
        brute_force.clustering(data.nbrs, node) for node in data.nbrs
    )
    yield len(degrees), sum(degrees) // 2, max(
        degrees
    ), n_wedges, n_triangles, 3 * n_triangles / n_wedges, mean_clustering


@register_reference(triangles.degree_distribution)
def degree_counts(data):
    for degree, nodes in group_sets_by_key(map(data.rank, data.nbrs)).items():
        mean_clustering = statistics.mean(
            brute_force.clustering(data.nbrs, node) for node in nodes
        )
        yield degree, len(nodes), sum(
            len(nbrs) >= degree for nbrs in data.nbrs.values()
        ), mean_clustering


@register_reference(triangles.egonet_anomalies)
def anomalies(data):
    egonet_sizes = {
        node: (len(nbrs), len(data.edges_among(nbrs | {node})))
        for node, nbrs in data.nbrs.items()
    }
    slope, intercept = statistics.linear_regression(
        *[list(map(math.log, axis)) for axis in zip(*egonet_sizes.values())]
    )
    for node, (degree, n_edges) in egonet_sizes.items():
        expected = math.exp(intercept) * degree**slope
        yield node, degree, n_edges, expected, max(
            n_edges / expected, expected / n_edges
        ) * math.log1p(abs(n_edges - expected))


@register_reference(triangles.copurchase_top_triangles)
def heaviest_triples(data):
    orders_by_product = group_sets_by_key(row[::-1] for row in data.lineitem)
    weights_by_triple = {
        triple: [
            len(orders_by_product[a] & orders_by_product[b])
            for a, b in itertools.combinations(triple, 2)
        ]
        for triple in itertools.combinations(sorted(orders_by_product), 3)
    }
    ranked = sorted(
        (-min(weights), -sum(weights), triple)
        for triple, weights in weights_by_triple.items()
        if all(weights)
    )
    return [
        (rank, *triple, -neg_min, -neg_total)
        for rank, (neg_min, neg_total, triple) in enumerate(ranked[:100], 1)
    ]


@register_reference(triangles.group_butterflies)
def butterflies(data):
    groups_by_node = group_sets_by_key(
        (node, group) for group, node, _ in data.memberships
    )
    for node, groups in groups_by_node.items():
        yield node, len(groups), sum(
            math.comb(len(groups & groups_by_node[other]), 2)
            for other in groups_by_node
            if other != node
        )


@register_reference(streams.stream_weekly_triangles)
def weekly_counts(data):
    rows_by_week = collections.defaultdict(list)
    for src, dst, seen_at, loaded_at in data.edge_log:
        if is_edge(src, dst) and seen_at:
            rows_by_week[seen_at.date() - timedelta(seen_at.weekday())].append(
                (src, dst, loaded_at - seen_at > LATENESS_THRESHOLD)
            )
    for week, rows in rows_by_week.items():
        nbrs = brute_force.neighbors(row for row in rows if not row[2])
        yield week, sum(row[2] for row in rows), len(brute_force.cliques(nbrs, 2)), len(
            brute_force.cliques(nbrs, 3)
        )


@pytest.mark.concurrent
@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_on_edge_case_data(job, spark, awkward_dir):
    assert_same_rows(
        job(spark, awkward_dir),
        REFERENCE_IMPLEMENTATIONS[job](InputTables(awkward_dir)),
    )
