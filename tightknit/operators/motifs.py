"""Four-node motif counts, derived from wedges and triangles without enumerating the motifs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tightknit.functions.numbers import (
    WIDE_DECIMAL,
    n_pairs,
    total,
    totals,
    decimal_binomial,
)
from tightknit.operators.cliques import edge_frontier, expand_frontier
from tightknit.operators.graph import Graph
from tightknit.operators.triangles import sides
from tightknit.plans.joins import (
    NO_SKEW,
    HotKeys,
    attach,
    find_hot_keys,
    lookup,
    stage_if_shuffled,
    repartition_for_compute,
    stage_counts,
    union,
)
from tightknit.plans.staging import stage

# Formulas that derive each induced motif count from the counts of (not necessarily induced) subgraphs.
_INDUCED_COUNT_EXPRS = {
    "path": "paths - 2 * tailed - 4 * cycles + 6 * diamonds - 12 * cliques",
    "star": "stars - tailed + 2 * diamonds - 4 * cliques",
    "cycle": "cycles - diamonds + 3 * cliques",
    "tailed_triangle": "tailed - 4 * diamonds + 12 * cliques",
    "diamond": "diamonds - 6 * cliques",
    "clique": "cliques",
}


def four_node_motifs(graph: Graph) -> DataFrame:
    """Return ``(motif, n_sets)`` for the six connected four-node motifs, with counts as exact 38-digit decimals."""
    stars = graph.degrees.df.select(decimal_binomial("degree", 3).alias("stars"))
    frontier = stage(
        expand_frontier(
            edge_frontier(graph.higher).drop("anchor_id"),
            graph.higher,
            1,
            from_edges=True,
        )
    ).df
    triangle_rows = frontier.selectExpr(
        "members[0] AS a", "members[1] AS b", "explode(cands) AS c"
    )
    diamonds = (
        sides(triangle_rows)
        .groupBy("src", "dst")
        .count()
        .select(decimal_binomial("count", 2).alias("diamonds"))
    )
    cliques = expand_frontier(frontier.select("cands"), graph.higher, 1).select(
        F.size("cands").cast(WIDE_DECIMAL).alias("cliques")
    )

    # Any other edge incident to a triangle's node forms a tailed triangle.
    triangle_nodes = triangle_rows.selectExpr(
        "explode(array(a, b, c)) AS id", "1L AS n"
    )
    nodes = (
        union([graph.degrees.df, triangle_nodes])
        .groupBy("id")
        .agg(F.max("degree").alias("degree"), total("n").alias("n"))
    )
    # An edge is the middle of one path per pair of outer endpoints, unless both are the same node.
    node_terms = nodes.selectExpr(
        f"CAST(n AS {WIDE_DECIMAL}) * (degree - 2) AS tailed",
        f"CAST(-n AS {WIDE_DECIMAL}) AS paths",
    )
    lower_neighbors = _lower_neighbor_lists(graph)

    terms = union(
        [
            stars,
            diamonds,
            cliques,
            node_terms,
            lower_neighbors.select("paths"),
            _cycle_count_terms(graph, lower_neighbors),
        ]
    )
    subgraph_counts = terms.agg(*totals(terms.columns))
    motifs = [
        F.struct(
            F.lit(motif).alias("motif"),
            F.expr(formula).cast(WIDE_DECIMAL).alias("n_sets"),
        )
        for motif, formula in _INDUCED_COUNT_EXPRS.items()
    ]
    return subgraph_counts.select(F.inline(F.array(*motifs)))


def butterflies(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Return ``(member, n_groups, n_butterflies)``, where a butterfly is two members sharing two groups."""
    edges = stage(
        memberships.select(group, member).toDF("group", "member").dropna().distinct()
    ).df
    # Groups and members are separate nodes even when their ids are equal.
    endpoints = edges.selectExpr(
        "stack(2, true, group, false, member) AS (is_group, id)"
    )
    degrees = stage_counts(
        endpoints.groupBy("is_group", "id").agg(F.count("*").alias("degree")), "degree"
    )
    hubs = find_hot_keys(degrees, "degree")

    with_degrees = edges
    for column in ("group", "member"):
        with_degrees = with_degrees.withColumn("is_group", F.lit(column == "group"))
        with_degrees = attach(
            with_degrees, degrees, [column], scope=["is_group"], hot=hubs
        )
    arcs = stage_if_shuffled(with_degrees, degrees).selectExpr(
        """stack(2, true, group, member, member_degree, group_degree < member_degree,
                    false, member, group, group_degree, group_degree >= member_degree)
           AS (is_group, id, nbr, nbr_degree, rises)"""
    )
    wedges = _wedges_from_top(arcs, ["is_group", "id"], hubs)

    # Any two wedges with the same endpoints form a butterfly. Its members are either the endpoints or the two centres.
    wedge_counts = stage_counts(
        wedges.groupBy("is_group", "top", "far").count().where("count > 1"), "count"
    )
    endpoint_counts = wedge_counts.df.where("is_group").select(
        F.explode(F.array("top", "far")).alias("id"), n_pairs("count").alias("n")
    )
    centers = lookup(
        wedges.where("NOT is_group"),
        wedge_counts,
        ["is_group", "top", "far"],
        hot=find_hot_keys(wedge_counts, "count"),
    )
    members = degrees.df.where("NOT is_group").select("id", "degree")
    return (
        union([members, endpoint_counts, centers.selectExpr("id", "count - 1 AS n")])
        .groupBy(F.col("id").alias(member))
        .agg(F.max("degree").alias("n_groups"), total("n").alias("n_butterflies"))
    )


def _lower_neighbor_lists(graph: Graph) -> DataFrame:
    """Return ``(id, fars, paths)``: bounded lower-neighbour lists and counts of the walks centred on those edges."""
    adjacency = lookup(graph.higher.table.df, graph.degrees, ["id"], hot=NO_SKEW)
    oriented_edges = adjacency.selectExpr(
        "id AS far", "degree AS far_degree", "explode(nbrs) AS id"
    )
    shard = F.pmod(F.xxhash64("far"), graph.n_shards()).alias("shard")
    paths = F.expr(
        f"CAST(sum(far_degree - 1) AS {WIDE_DECIMAL}) * (max(degree) - 1) AS paths"
    )
    shards = graph.lookup(oriented_edges, graph.degrees).groupBy("id", shard)
    return stage(
        shards.agg(F.collect_list("far").alias("fars"), paths).drop("shard")
    ).df


def _cycle_count_terms(graph: Graph, lower_neighbors: DataFrame) -> DataFrame:
    """Return terms that sum to the 4-cycle count.

    The wedges defined in ``_wedges_from_top`` are shuffled by ``top`` as arrays of their opposite endpoints.
    """
    tops = graph.higher.table.df.selectExpr(
        "nbrs", "posexplode(nbrs) AS (position, top)"
    ).where("position > 0")
    higher_wedges = tops.selectExpr("top", "slice(nbrs, 1, position) AS fars")
    lower_wedges = graph.lookup(
        lower_neighbors.select("id", "fars"), graph.higher.table
    ).selectExpr("explode(nbrs) AS top", "fars")
    wedges = higher_wedges.union(lower_wedges)
    keys = graph.hubs.join_keys(["top"])
    if graph.hubs.salts is not None:
        salted = graph.hubs.keyed_by("top").add_to(wedges, ["top"])
        wedges = salted.withColumn(
            "salts", F.expr("transform(fars, far -> pmod(xxhash64(far), n_salts))")
        )
        wedges = wedges.withColumn("salt", F.explode(F.array_distinct("salts")))
        wedges = wedges.selectExpr(
            "top", "salt", "filter(fars, (far, place) -> salts[place] = salt) AS fars"
        )
    endpoints = repartition_for_compute(wedges, *keys).select(
        *keys, F.explode("fars").alias("far")
    )
    return (
        endpoints.groupBy(*keys, "far")
        .count()
        .where("count > 1")
        .select(decimal_binomial("count", 2).alias("cycles"))
    )


def _wedges_from_top(
    arcs: DataFrame, center_cols: list[str], hubs: HotKeys
) -> DataFrame:
    """Return ``(*center_cols, top, far)`` for two-edge paths whose endpoint ``top`` ranks highest of the three nodes.

    Every 4-cycle consists of two such wedges with the same endpoints. The wedges generated per edge are bounded by the
    degree of its lower endpoint (Chiba and Nishizeki, 1985), so a hub's neighbours are never paired with each other.
    """
    top = F.struct(F.col("nbr_degree").alias("top_degree"), F.col("nbr").alias("top"))
    tops = stage(
        arcs.where("rises").groupBy(*center_cols).agg(F.collect_list(top).alias("tops"))
    )
    return (
        lookup(
            arcs.select(*center_cols, "nbr", "nbr_degree"), tops, center_cols, hot=hubs
        )
        .select("*", F.inline("tops"))
        .where("nbr_degree < top_degree OR (nbr_degree = top_degree AND nbr < top)")
        .select(*center_cols, "top", F.col("nbr").alias("far"))
    )
