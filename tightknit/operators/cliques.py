"""Exact counting and listing of k-cliques, for any k.

Cliques are extended one node at a time, in degree order, so each is found exactly once. The *frontier* of size k has
one row per extendable (k - 1)-clique: its ``members``, and ``cands``, the higher-ranked nodes adjacent to all of
them. Each candidate completes one k-clique, so counting never materializes the cliques themselves.

Expanding the frontier takes one join and one array intersection. Row size is bounded by a higher-neighbour list,
and every step redistributes the work, so a dense neighbourhood is spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tightknit.functions.arrays import after, once, lookup_by_id
from tightknit.functions.numbers import total, totals
from tightknit.operators.graph import Graph, HigherNeighborLists
from tightknit.plans.joins import NO_SKEW, union
from tightknit.plans.staging import stage

# Maximum number of joins in one query plan before the frontier is staged.
_STEPS_PER_STAGE = 3


def validate_sizes(sizes: int | Iterable[int]) -> list[int]:
    """Return the distinct clique sizes in ascending order. Raise ``ValueError`` if empty or if any is below 3."""
    sizes = [sizes] if isinstance(sizes, int) else sorted(set(sizes))
    if not sizes or sizes[0] < 3:
        raise ValueError(f"k must be at least 3, but got {sizes}")
    return sizes


def edge_frontier(adjacency: HigherNeighborLists) -> DataFrame:
    """Build the frontier of size 2, also exposing the first member as ``anchor_id``."""
    return adjacency.table.df.selectExpr(
        *adjacency.scope, "id AS anchor_id", "array(id) AS members", "nbrs AS cands"
    )


def branch_frontier(frontier: DataFrame, min_candidates: int = 1) -> DataFrame:
    """Emit a row for each candidate ``id`` followed by at least ``min_candidates`` others, which remain in ``cands``."""
    passthrough_cols = [column for column in frontier.columns if column != "cands"]
    exploded_candidates = F.posexplode(
        F.slice("cands", 1, F.size("cands") - min_candidates)
    ).alias("position", "id")
    return (
        frontier.where(F.size("cands") > min_candidates)
        .select("*", exploded_candidates)
        .select(*passthrough_cols, "id", after("cands", "position").alias("cands"))
    )


def prune_candidates(
    branches: DataFrame, adjacency: HigherNeighborLists, min_candidates: int = 1
) -> DataFrame:
    """Keep the candidates adjacent to each branch's ``id``, and drop branches with fewer than ``min_candidates``."""
    output_cols = [
        (
            F.array_append("members", F.col("id")).alias("members")
            if column == "members"
            else column
        )
        for column in branches.columns
        if column not in ("id", "cands")
    ]
    common_neighbors = once(F.array_intersect("cands", "nbrs")).alias("cands")
    return (
        adjacency.join(branches)
        .select(*output_cols, common_neighbors)
        .where(F.size("cands") >= min_candidates)
    )


def expand_frontier(
    frontier: DataFrame,
    adjacency: HigherNeighborLists,
    steps: int,
    from_edges: bool = False,
) -> DataFrame:
    """Extend each clique by ``steps`` members, pruning rows with too few candidates as early as possible.

    Set ``from_edges`` when the input is the ``edge_frontier``, which has enough candidates to be worth prefiltering.
    """
    for step in range(steps):
        if step and step % _STEPS_PER_STAGE == 0:
            staged = stage(frontier)
            frontier = staged.df
            if not staged.n_rows:
                break
        branches = branch_frontier(frontier, steps - step)
        if from_edges and not step:
            branches = adjacency.sifted(branches, steps)
        frontier = prune_candidates(branches, adjacency, steps - step)
    return frontier


def iter_frontiers(
    frontier: DataFrame,
    adjacency: HigherNeighborLists,
    sizes: list[int],
    current_size: int = 2,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(k, frontier)`` for each of the ascending ``sizes``, expanding each frontier from the previous one."""
    for k in sizes:
        frontier = expand_frontier(
            frontier, adjacency, k - current_size, from_edges=current_size == 2
        )
        current_size = k
        if k < sizes[-1]:
            frontier = stage(frontier).df
        yield k, frontier


def list_cliques(graph: Graph, k: int) -> DataFrame:
    """Return one row per k-clique, with ``members`` in degree order."""
    validate_sizes(k)
    frontier = expand_frontier(
        edge_frontier(graph.higher).drop("anchor_id"),
        graph.higher,
        k - 2,
        from_edges=True,
    )
    exploded = frontier.select("*", F.explode("cands").alias("last"))
    return exploded.select(
        *graph.scope, F.array_append("members", F.col("last")).alias("members")
    )


def clique_counts(graph: Graph, sizes: Iterable[int]) -> DataFrame:
    """Return ``(k, n_cliques)`` for each size, including zero counts. Scoped graphs are counted per scope."""
    sizes = validate_sizes(sizes)
    initial_frontier = edge_frontier(graph.higher).drop("anchor_id", "members")
    partial_counts = [
        frontier.select(*graph.scope, F.lit(k).alias("k"), F.size("cands").alias("n"))
        for k, frontier in iter_frontiers(initial_frontier, graph.higher, sizes)
    ]
    scopes = (
        graph.degrees.df.select(*graph.scope).distinct()
        if graph.scope
        else graph.spark.range(1, numPartitions=1)
    )
    zero_counts = scopes.select(*graph.scope, F.explode(F.lit(sizes)).alias("k"))
    return (
        union([*partial_counts, zero_counts])
        .groupBy(*graph.scope, "k")
        .agg(total("n").alias("n_cliques"))
    )


def clique_count(raw_edges: DataFrame, k: int) -> DataFrame:
    """Count the k-cliques in raw ``(src, dst)`` rows, returning a single row ``(n_cliques)``."""
    sizes = validate_sizes(k)
    return clique_counts(Graph.from_rows(raw_edges), sizes).drop("k")


def cliques_in_subgraphs(subgraph_edges: DataFrame, k: int) -> DataFrame:
    """Compute ``cliques_per_anchor`` from the ``(anchor, lo, hi)`` output of closing or scattering a clean graph.

    These rows are the oriented edges of each anchor's subgraph, where every (k - 1)-clique forms a k-clique with the
    anchor.
    """
    validate_sizes(k)
    adjacency = HigherNeighborLists.collect(
        subgraph_edges.selectExpr("anchor.id AS owner", "lo", "hi"), ["owner"], NO_SKEW
    )
    frontier = expand_frontier(
        edge_frontier(adjacency).select("owner", "cands"), adjacency, k - 3
    )
    return frontier.groupBy(F.col("owner").alias("anchor_id")).agg(
        F.sum(F.size("cands")).alias("n_cliques")
    )


def cliques_per_anchor(graph: Graph, k: int) -> DataFrame:
    """Return ``(anchor_id, n_cliques)``, counting each k-clique only towards its first node in degree order."""
    validate_sizes(k)
    frontier = expand_frontier(
        edge_frontier(graph.higher).drop("members"),
        graph.higher,
        k - 2,
        from_edges=True,
    )
    return frontier.groupBy(*graph.scope, "anchor_id").agg(
        F.sum(F.size("cands")).alias("n_cliques")
    )


def cliques_per_node(graph: Graph, sizes: Iterable[int]) -> DataFrame:
    """Return ``(id, degree, n_cliques_<k>, ...)`` for every node, counting each clique towards all of its members."""
    sizes = validate_sizes(sizes)
    initial_frontier = edge_frontier(graph.higher).drop("anchor_id")
    partial_counts = [
        frontier.select(
            "*", F.posexplode(F.concat("members", "cands")).alias("position", "id")
        ).selectExpr(
            *graph.scope,
            "id",
            f"if(position < {k - 1}, size(cands), 1) AS n_cliques_{k}",
        )
        for k, frontier in iter_frontiers(initial_frontier, graph.higher, sizes)
    ]
    counts = totals(f"n_cliques_{k}" for k in sizes)
    return (
        union([graph.degrees.df, *partial_counts])
        .groupBy(*graph.scope, "id")
        .agg(F.max("degree").alias("degree"), *counts)
    )


def clique_values(
    graph: Graph, sizes: Iterable[int], combine: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return ``(k, value)`` for every clique of the given sizes, reducing its edge values with ``combine``.

    ``combine`` must be idempotent, like ``greatest`` or bitwise OR, because a clique's value is computed from the
    values of two overlapping smaller cliques and one edge.
    """

    def compute_extended_value(node_id: Column) -> Column:
        subclique_value = combine(
            F.get("folded", "position"), lookup_by_id(node_id, "cands", "folded")
        )
        return combine(subclique_value, lookup_by_id(node_id, "nbrs", "values"))

    sizes = validate_sizes(sizes)
    # ``folded`` is index-aligned with ``cands`` and holds the value of the clique that each candidate completes.
    frontier = graph.higher.table.df.selectExpr(
        *graph.scope, "nbrs AS cands", "values AS folded"
    )
    results = []
    for k in range(3, sizes[-1] + 1):
        branches = frontier.selectExpr(
            "*", "posexplode(slice(cands, 1, size(cands) - 1)) AS (position, id)"
        )
        frontier = (
            graph.higher.join(branches)
            .withColumn(
                "common", once(F.array_intersect(after("cands", "position"), "nbrs"))
            )
            .where("size(common) > 0")
            .withColumn("grown", once(F.transform("common", compute_extended_value)))
            .selectExpr(*graph.scope, "common AS cands", "grown AS folded")
        )
        if k < sizes[-1]:
            frontier = stage(frontier).df
        if k in sizes:
            results.append(
                frontier.select(
                    *graph.scope,
                    F.lit(k).alias("k"),
                    F.explode("folded").alias("value"),
                )
            )
    return union(results)
