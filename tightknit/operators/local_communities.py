"""Local community detection around seed nodes, minimising triangle conductance.

An edge's weight is its triangle count, and a node's *strength* is its weighted degree. A set's *conductance* is its
cut weight divided by the total strength of its members. A seed's greedy *expansion* repeatedly adds the neighbour
that gives the lowest conductance, and its community is the prefix of that expansion with the lowest conductance.

Expanding one node at a time would take an iteration per member. Instead, a task runs each expansion to completion
within a bounded *candidate pool*. Spark then checks all neighbours of the expansion, including those of hubs, for
nodes that would have been better at some step. These join the next pool, along with the nodes that score highest in a
short diffusion from them, so an expansion can cross several clusters in one iteration. An expansion is exact if no
neighbour would have changed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tightknit.operators.graph import Graph
from tightknit.operators.kernels import make_seed_expander
from tightknit.operators.triangles import triangles
from tightknit.plans.joins import (
    NO_SKEW,
    attach_with_partial_broadcast,
    lookup,
    repartition_for_compute,
    union,
)
from tightknit.plans.ranking import top_per_group
from tightknit.plans.staging import SizedFrame, release_staged_tables, stage

# The first i + 1 ``members`` have total strength ``volumes[i]``, of which ``insides[i]`` comes from internal edges.
_EXPANSION_SCHEMA = (
    "seed bigint, members array<bigint>, insides array<bigint>, volumes array<bigint>"
)

# Number of hops a candidate pool extends beyond the boundary candidates.
_HOPS = 2

# Diffusion score (heat) of the top candidate. Scores are integers, so pools do not depend on summation order.
_FULL_HEAT = 1 << 50


def local_communities(
    graph: Graph,
    seeds: DataFrame,
    max_size: int = 100,
    tolerance: float = 0.0,
    pool_size: int = 1000,
) -> DataFrame:
    """Return ``(seed, members, conductance)`` for each distinct seed ``id`` that belongs to a triangle.

    A community contains its seed, has at most ``max_size`` nodes and is connected by its own triangles' edges. The
    reported conductance is exact. Ties during expansion go to the lower id. The mean conductance is guaranteed to
    exceed that of the exact expansions by at most ``tolerance``; with 0, no seed does worse. A task holds one
    expansion, ``pool_size`` boundary nodes, and as many for each of two further hops. As long as the pools can be
    broadcast, an iteration only scans the graph and does not shuffle it.
    """
    if max_size < 1 or pool_size < 1 or tolerance < 0:
        raise ValueError(
            "max_size and pool_size must be positive, and tolerance not negative"
        )
    strengths, nodes, arcs = _compute_triangle_weights(graph)
    seed_nodes = lookup(
        strengths.df, stage(seeds.select("id").distinct()), ["id"], hot=NO_SKEW
    )
    expansions = stage(
        seed_nodes.selectExpr(
            "id AS seed",
            "array(id) members",
            "array(0L) insides",
            "array(strength) volumes",
        )
    )

    error_budget = tolerance * expansions.n_rows
    best_prefixes = _select_best_prefixes(expansions.df)
    while True:
        candidates = stage(
            _rank_boundary_candidates(graph, arcs, expansions, max_size, pool_size)
        )
        best = F.min(
            F.struct("conductance", F.sort_array("members").alias("members"))
        ).alias("best")
        communities = (
            best_prefixes.groupBy("seed")
            .agg(best)
            .select("seed", "best.members", "best.conductance")
        )
        # Conductance is non-negative, so an unconverged seed's current conductance is an upper bound on its error.
        unconverged = candidates.where("place = 1 AND step IS NOT NULL").select("seed")
        unconverged_communities = lookup(
            communities, unconverged, ["seed"], "left_semi", NO_SKEW
        )
        if (
            unconverged_communities.agg(F.sum("conductance")).first()[0] or 0
        ) <= error_budget:
            return communities
        scored_candidates = candidates.df.selectExpr(
            "seed", "id", f"{_FULL_HEAT} DIV place AS heat"
        )
        initial_nodes = union(
            [scored_candidates, _explode_expansion_steps(expansions.df).drop("joined")]
        )
        pools = _build_candidate_pools(
            graph,
            arcs,
            stage(lookup(initial_nodes, unconverged, ["seed"], "left_semi", NO_SKEW)),
            pool_size,
        )
        adjacency = repartition_for_compute(
            lookup(nodes, pools, ["id"], hot=NO_SKEW), "seed", n_rows=pools.n_rows
        )
        expansions = stage(
            adjacency.groupBy("seed").applyInArrow(
                make_seed_expander(max_size), _EXPANSION_SCHEMA
            )
        )
        best_prefixes = best_prefixes.union(_select_best_prefixes(expansions.df))
        release_staged_tables(candidates, pools)


def _compute_triangle_weights(graph: Graph) -> tuple[SizedFrame, DataFrame, DataFrame]:
    """Weight edges by triangle count and return node strengths, adjacency lists and arcs.

    Their schemas are ``(id, strength)``, ``(id, strength, nbrs, values)`` and ``(id, nbr, value, nbr_strength)``.

    Triangle edges are oriented by degree, so each node's weighted edges to higher neighbours already form a bounded
    list. The reverse arcs are derived from the same lists.
    """
    oriented_edges = triangles(graph).selectExpr(
        "stack(3, a, b, a, c, b, c) AS (id, nbr)"
    )
    edges = stage(
        oriented_edges.groupBy("id", "nbr").agg(F.count("*").alias("value"))
    ).df
    endpoints = edges.selectExpr("explode(array(id, nbr)) AS id", "value")
    strengths = stage(endpoints.groupBy("id").agg(F.sum("value").alias("strength")))
    entries = F.collect_list(
        F.when(F.isnotnull("nbr"), F.struct("nbr", "value"))
    ).alias("entries")
    adjacency = union([edges, strengths.df]).repartition("id").groupBy("id")
    adjacency = adjacency.agg(F.max("strength").alias("strength"), entries)
    nodes = stage(
        adjacency.selectExpr(
            "id", "strength", "entries.nbr AS nbrs", "entries.value AS values"
        )
    ).df
    forward_arcs = stage(
        attach_with_partial_broadcast(edges, strengths, "strength", ["nbr"], graph.hubs)
    ).df
    reverse_arcs = nodes.selectExpr(
        "id AS nbr",
        "strength AS nbr_strength",
        "inline(arrays_zip(nbrs, values)) AS (id, value)",
    )
    return strengths, nodes, forward_arcs.unionByName(reverse_arcs)


def _build_candidate_pools(
    graph: Graph, arcs: DataFrame, initial_nodes: SizedFrame, pool_size: int
) -> SizedFrame:
    """Return distinct ``(seed, id)`` for ``initial_nodes`` and each seed's top ``pool_size`` nodes after each hop.

    Nodes are ranked by ``heat``, the weighted mean of their neighbours' heat, so a node that is mostly connected to
    other parts of the graph scores low.
    """
    frontiers = [initial_nodes]
    for _ in range(_HOPS):
        reached = graph.lookup(arcs, frontiers[-1].where("heat IS NOT NULL")).groupBy(
            "seed", F.col("nbr").alias("id")
        )
        scored = reached.agg(F.expr("sum(floor(value / nbr_strength * heat)) AS heat"))
        frontiers.append(
            stage(
                top_per_group(scored, ["seed"], [F.desc("heat"), "id"], pool_size).drop(
                    "place"
                )
            )
        )
    pools = stage(
        union([frontier.df for frontier in frontiers]).select("seed", "id").distinct()
    )
    release_staged_tables(*frontiers)
    return pools


def _select_best_prefixes(expansions: DataFrame) -> DataFrame:
    """Return ``(seed, members, conductance)`` for the shortest minimum-conductance prefix of each expansion."""
    with_conductance = expansions.withColumn(
        "along",
        F.expr("zip_with(volumes, insides, (all, inside) -> (all - inside) / all)"),
    )
    best_prefix = (
        "slice(members, 1, int(array_position(along, array_min(along)))) AS members"
    )
    return with_conductance.selectExpr(
        "seed", best_prefix, "array_min(along) AS conductance"
    )


def _explode_expansion_steps(expansions: DataFrame) -> DataFrame:
    """Return ``(seed, joined, id)`` for each expansion member, where ``joined`` is the step that added it."""
    return expansions.selectExpr("seed", "posexplode(members) AS (joined, id)")


def _rank_boundary_candidates(
    graph: Graph, arcs: DataFrame, expansions: SizedFrame, max_size: int, pool_size: int
) -> DataFrame:
    """Return ``(seed, id, strength, step, place)`` for the top-ranked nodes adjacent to each expansion.

    Nodes that the expansion should have added rank first, ordered by the earliest such ``step`` and then by their
    score at that step. This makes the next expansion exact for at least one more step. The remaining nodes are
    ordered by the fraction of their strength that connects to the expansion.
    """
    # An exploded member row is at most twice the size of its three array entries in the expansion.
    steps = SizedFrame(
        _explode_expansion_steps(expansions.df),
        expansions.n_rows * max_size,
        2 * expansions.n_bytes,
    )
    member_arcs = graph.lookup(arcs, steps).selectExpr(
        "seed", "joined", "nbr AS id", "nbr_strength AS strength", "value"
    )
    step_window = Window.partitionBy("seed", "id").orderBy("joined")
    member_arcs = member_arcs.withColumns(
        {
            "tied": F.sum("value").over(step_window),
            "next": F.lead("joined").over(step_window),
        }
    )
    boundary = lookup(member_arcs, expansions, ["seed"]).where(
        "NOT array_contains(members, id)"
    )
    # A node adjacent only to the last possible member is not eligible at any step, but its row is retained.
    last_step = (
        f"greatest(least(coalesce(next, size(members)), {max_size - 1}), joined + 1)"
    )
    step_scores = boundary.selectExpr(
        "*", f"explode(sequence(joined + 1, {last_step})) AS step"
    ).selectExpr(
        "*", "(insides[step - 1] + 2 * tied) / (volumes[step - 1] + strength) AS kept"
    )
    is_better = f"""step < {max_size} AND (step = size(members) OR kept > insides[step] / volumes[step]
                                      OR (kept = insides[step] / volumes[step] AND id < members[step]))"""
    candidates = step_scores.groupBy("seed", "id", "strength").agg(
        F.expr(f"min(step) FILTER (WHERE {is_better}) AS step"),
        F.expr(f"min_by(kept, step) FILTER (WHERE {is_better}) AS kept"),
        F.max("tied").alias("tied"),
    )
    order = [
        F.asc_nulls_last("step"),
        F.expr("coalesce(kept, tied / strength)").desc(),
        "id",
    ]
    return top_per_group(candidates, ["seed"], order, pool_size).drop("kept", "tied")
