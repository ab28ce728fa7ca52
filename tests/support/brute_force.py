"""Brute-force reference implementations of the graph algorithms, written directly from their definitions."""

import collections
import itertools


def neighbors(rows):
    """Build undirected adjacency sets from raw edge rows, skipping null endpoints and self-loops."""
    nbrs = collections.defaultdict(set)
    for src, dst, *_ in rows:
        if src is not None and dst is not None and src != dst:
            nbrs[src].add(dst)
            nbrs[dst].add(src)
    return dict(nbrs)


def cliques(nbrs, k):
    """Return all k-cliques as sorted tuples."""
    result = [(node,) for node in nbrs]
    for _ in range(k - 1):
        result = [
            (*clique, node)
            for clique in result
            for node in set.intersection(
                *sorted((nbrs[member] for member in clique), key=len)
            )
            if node > clique[-1]
        ]
    return result


def all_cliques(nbrs):
    """Return all cliques of three or more nodes."""
    by_size = itertools.takewhile(bool, (cliques(nbrs, k) for k in itertools.count(3)))
    return [clique for k_cliques in by_size for clique in k_cliques]


def maximal_cliques(nbrs):
    return [
        clique
        for clique in all_cliques(nbrs)
        if not set.intersection(*[nbrs[node] for node in clique])
    ]


def near_cliques(nbrs, min_size, max_missing):
    """Return ``(members, missing_edges)`` for each maximal near-clique missing 1 to ``max_missing`` edges."""

    def find_missing_edges(members):
        return [
            (a, b) for a, b in itertools.combinations(members, 2) if b not in nbrs[a]
        ]

    groups = (
        group
        for size in range(min_size, len(nbrs) + 1)
        for group in itertools.combinations(sorted(nbrs), size)
    )
    return [
        (group, find_missing_edges(group))
        for group in groups
        if 1 <= len(find_missing_edges(group)) <= max_missing
        and all(
            len(find_missing_edges([*group, node])) > max_missing
            for node in nbrs.keys() - set(group)
        )
    ]


def memberships(groups):
    """Count the groups that each node belongs to."""
    return collections.Counter(node for group in groups for node in group)


def clustering(nbrs, node):
    degree = len(nbrs[node])
    return (
        sum(len(nbrs[node] & nbrs[nbr]) for nbr in nbrs[node]) / (degree * (degree - 1))
        if degree > 1
        else 0.0
    )


def induced_subgraph(nbrs, nodes):
    return {node: nbrs[node] & set(nodes) for node in nodes}


def components(nbrs):
    unvisited, result = set(nbrs), []
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier:
            frontier = {nbr for node in frontier for nbr in nbrs[node]} - component
            component = component | frontier
        unvisited -= component
        result.append(component)
    return result


def core_numbers(nbrs):
    coreness, k = {}, 1
    while nbrs:
        remaining_nodes = [node for node in nbrs if len(nbrs[node]) >= k]
        if len(remaining_nodes) == len(nbrs):
            coreness.update(dict.fromkeys(nbrs, k))
            k += 1
        nbrs = induced_subgraph(nbrs, remaining_nodes)
    return coreness


def truss(nbrs, k):
    """Map each edge of the k-truss to its support (triangle count) within the truss."""
    while True:
        support = {(a, b): len(nbrs[a] & nbrs[b]) for a, b in cliques(nbrs, 2)}
        remaining_edges = [edge for edge, n in support.items() if n >= k - 2]
        if len(remaining_edges) == len(support):
            return support
        nbrs = neighbors(remaining_edges)


def truss_numbers(nbrs):
    trussness, k = {}, 2
    while edges := truss(nbrs, k):
        trussness.update(dict.fromkeys(edges, k))
        k += 1
    return trussness


def peeling_layers(nbrs):
    layers, layer = {}, 0
    while nbrs:
        layer += 1
        n_edges = sum(map(len, nbrs.values())) // 2
        layers.update(
            {node: layer for node in nbrs if len(nbrs[node]) * len(nbrs) <= 3 * n_edges}
        )
        nbrs = induced_subgraph(nbrs, nbrs.keys() - layers.keys())
    return layers


def count_motifs(nbrs):
    motif_by_degrees = {
        (1, 1, 2, 2): "path",
        (1, 1, 1, 3): "star",
        (2, 2, 2, 2): "cycle",
        (1, 2, 2, 3): "tailed_triangle",
        (2, 2, 3, 3): "diamond",
        (3, 3, 3, 3): "clique",
    }
    counts = collections.Counter(
        tuple(sorted(map(len, induced_subgraph(nbrs, nodes).values())))
        for nodes in itertools.combinations(nbrs, 4)
    )
    return {name: counts[degrees] for degrees, name in motif_by_degrees.items()}


def suggest_neighbors(nbrs, top_n):
    rows = []
    for node in nbrs:
        ranked = sorted(
            (-len(nbrs[node] & nbrs[other]), other)
            for other in nbrs.keys() - nbrs[node] - {node}
        )
        rows += [
            (node, rank, other, -n)
            for rank, (n, other) in enumerate(ranked[:top_n], 1)
            if n <= -2
        ]
    return rows


def maximal_bicliques(rows, min_members=3, min_groups=2):
    """Return maximal bicliques as ``(members, groups)`` by intersecting the groups in ``(group, member)`` rows."""
    groups = collections.defaultdict(set)
    for group, member, *_ in rows:
        if group is not None and member is not None:
            groups[group].add(member)
    closed_sets = set()
    for members in map(frozenset, groups.values()):
        closed_sets |= {
            common
            for common in [members, *(members & other for other in closed_sets)]
            if len(common) >= min_members
        }
    bicliques = [
        (sorted(members), sorted(group for group in groups if members <= groups[group]))
        for members in closed_sets
    ]
    return [
        (members, group_ids)
        for members, group_ids in bicliques
        if len(group_ids) >= min_groups
    ]


def greedy_disjoint_cliques(nbrs, k):
    """Greedily select node-disjoint k-cliques, in ascending order of their members' summed clique counts."""
    candidates = cliques(nbrs, k)
    counts = memberships(candidates)
    used_nodes = set()
    selected = []
    for clique in sorted(
        candidates, key=lambda clique: (sum(counts[node] for node in clique), clique)
    ):
        if used_nodes.isdisjoint(clique):
            used_nodes.update(clique)
            selected.append(clique)
    return selected


def bursts(rows, window_size, min_size=3):
    """Return ``(members, completed_at)`` by listing cliques in each sliding window of ``(src, dst, time)`` rows."""
    contacts = sorted(
        {(ts, src, dst) for src, dst, ts, *_ in rows if None not in (src, dst, ts)}
    )
    completed_at = {}
    for end in sorted({ts for ts, _, _ in contacts}):
        for clique in all_cliques(
            neighbors(
                [pair for ts, *pair in contacts if end - window_size <= ts <= end]
            )
        ):
            completed_at.setdefault(clique, end)
    subcliques = {
        subclique
        for clique in completed_at
        for subclique in itertools.combinations(clique, len(clique) - 1)
    }
    return [
        (list(clique), end)
        for clique, end in completed_at.items()
        if clique not in subcliques and len(clique) >= min_size
    ]


def triangle_weights(nbrs):
    """Return an adjacency map weighted by triangle count, omitting nodes and edges that are in no triangle."""
    weights = {
        node: {nbr: n for nbr in nbrs[node] if (n := len(nbrs[node] & nbrs[nbr]))}
        for node in nbrs
    }
    return {node: nbr_weights for node, nbr_weights in weights.items() if nbr_weights}


def conductance(weights, members):
    cut_weight = sum(
        weight
        for node in members
        for nbr, weight in weights[node].items()
        if nbr not in members
    )
    return cut_weight / sum(sum(weights[node].values()) for node in members)


def greedy_conductance(weights, seed, max_size):
    """Return the minimum conductance reached by greedily expanding from ``seed``, one neighbor at a time."""
    weighted_degrees = {
        node: sum(nbr_weights.values()) for node, nbr_weights in weights.items()
    }
    members, weight_to_members, cut_weight, volume, min_conductance = (
        {seed},
        collections.Counter(weights[seed]),
        *[weighted_degrees[seed]] * 2,
        1,
    )
    while len(members) < max_size and (frontier := weight_to_members.keys() - members):
        next_conductance, node = min(
            (
                (cut_weight + weighted_degrees[n] - 2 * weight_to_members[n])
                / (volume + weighted_degrees[n]),
                n,
            )
            for n in frontier
        )
        cut_weight, volume = (
            cut_weight + weighted_degrees[node] - 2 * weight_to_members[node],
            volume + weighted_degrees[node],
        )
        members.add(node)
        weight_to_members.update(weights[node])
        min_conductance = min(min_conductance, next_conductance)
    return min_conductance
