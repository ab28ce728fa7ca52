"""Builders for small test graphs, represented as ``(src, dst)`` edge lists."""

import itertools
import random

import pyarrow as pa

from tightknit import Graph

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def complete(nodes):
    return list(itertools.combinations(nodes, 2))


def path(nodes):
    return list(itertools.pairwise(nodes))


def ring(nodes):
    return path([*nodes, nodes[0]])


def bipartite(left, right):
    return list(itertools.product(left, right))


def random_graph(nodes, edge_probability, seed):
    rng = random.Random(seed)
    return [pair for pair in complete(nodes) if rng.random() < edge_probability]


def mixed_graph(seed=1):
    """Build a graph of overlapping communities connected to three hubs.

    Also includes a bipartite link farm, a pendant path, small disconnected components and the int64 min and max IDs.
    """
    rng = random.Random(seed)
    nodes = [
        LOWEST,
        HIGHEST,
        0,
        2**40,
        *rng.sample(range(-500, 0), 18),
        *rng.sample(range(10, 500), 18),
    ]
    edges = random_graph(nodes, 0.06, seed) + complete(nodes[:7])
    edges += random_graph(nodes[4:16], 0.75, seed) + random_graph(
        nodes[14:24], 0.85, seed + 1
    )
    for hub, edge_probability in ((7, 0.9), (8, 0.5), (9, 0.4)):
        edges += [(hub, node) for node in nodes if rng.random() < edge_probability]
    edges += [(7, 8), (600, 7), *bipartite(range(600, 606), range(610, 617))]
    return (
        edges
        + path([nodes[30], 700, 701, 702, 703])
        + ring([800, 801, 802])
        + [(900, 901)]
    )


def make_dirty_rows(edges, seed=1):
    """Return the edges as shuffled raw rows with duplicates, reversed edges, self-loops and null endpoints."""
    rng = random.Random(seed)
    rows = [
        edge[:: rng.choice((1, -1))]
        for edge in edges
        for _ in range(rng.choice((1, 1, 2, 3)))
    ]
    rows += [(7, 7), (12345, 12345), (7, None), (None, 54321), (None, None)]
    rng.shuffle(rows)
    return rows


def create_edges_df(spark, rows):
    columns = [pa.array([row[i] for row in rows], pa.int64()) for i in (0, 1)]
    return spark.createDataFrame(pa.table(columns, names=["src", "dst"]))


def create_graph(spark, rows):
    return Graph.from_rows(create_edges_df(spark, rows))
