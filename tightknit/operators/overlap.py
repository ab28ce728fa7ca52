"""Neighbourhood overlap metrics and induced subgraphs for given pairs and sets of nodes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tightknit.functions.edges import sorted_endpoints
from tightknit.functions.numbers import n_pairs, share, total
from tightknit.operators.graph import Graph
from tightknit.plans.joins import (
    NO_SKEW,
    attach,
    fits_broadcast,
    estimate_expanded_hot_keys,
    lookup,
    union,
)
from tightknit.plans.staging import SizedFrame, stage
from tightknit.settings import BLOCK_SIZE

PAIR_KEYS = ("a", "b")


def add_pair_degrees(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Add ``a_degree`` and ``b_degree`` to distinct pairs ``(a, b)``; an id outside the graph has degree 0."""
    return attach(pairs, graph.degrees, PAIR_KEYS, "left").fillna(
        0, ["a_degree", "b_degree"]
    )


def mark_edges(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Add ``is_edge`` to pairs with ``a < b``."""
    edges = graph.edges.select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.lit(True).alias("is_edge")
    )
    return lookup(pairs, edges, PAIR_KEYS, "left", NO_SKEW).fillna(False, ["is_edge"])


def common_neighbors(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Return ``(a, b, id)`` for each node adjacent to both endpoints of a pair from ``add_pair_degrees``.

    The neighbours of the lower-degree endpoint are checked against the other, so pairing a node with a hub costs
    only that node's degree. For two hubs, each shard of the adjacency list is a separate unit of work.
    """
    oriented_pairs = pairs.where("a_degree > 0 AND b_degree > 0").selectExpr(
        "if(a_degree <= b_degree, a, b) AS id",
        "if(a_degree <= b_degree, b, a) AS other",
        "least(a_degree, b_degree) AS degree",
    )
    candidates = graph.with_neighbors(oriented_pairs).selectExpr(
        "id", "other", "explode(nbrs) AS nbr"
    )
    candidates = candidates.select("*", *sorted_endpoints("other", "nbr"))
    common = graph.match_edges(candidates, "left_semi")
    return common.selectExpr(
        "least(id, other) AS a", "greatest(id, other) AS b", "nbr AS id"
    )


def induced_edges(graph: Graph, members: SizedFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(keys, src, dst)`` for the edges with both endpoints in the same set.

    ``members`` must contain distinct ``(keys, id)`` rows.

    Only each member's higher neighbours are candidates, so the cost scales with edges rather than pairs of members.
    When the members cannot be broadcast, small sets shuffle whole adjacency lists instead of one row per neighbour.
    """
    memberships = members.select(*keys, "id")
    if fits_broadcast(memberships):
        return _induced_by_rows(graph, memberships, keys)
    sizes = memberships.df.groupBy(*keys).count()
    large_sets = stage(
        sizes.where(F.col("count") > BLOCK_SIZE.get(graph.spark)).drop("count")
    )
    small_set_members = lookup(memberships.df.dropna(), large_sets, keys, "left_anti")
    adjacency = lookup(small_set_members, graph.higher.table, ["id"], "left")
    adjacency = adjacency.withColumn(
        "ids", F.collect_list("id").over(Window.partitionBy(*keys))
    )
    internal_edges = adjacency.selectExpr(
        *keys, "id", "explode(array_intersect(nbrs, ids)) AS nbr"
    )
    internal_edges = internal_edges.select(*keys, *sorted_endpoints("id", "nbr"))
    if not large_sets.n_rows:
        return internal_edges
    return internal_edges.unionByName(
        _induced_by_rows(
            graph, stage(lookup(memberships.df, large_sets, keys, "left_semi")), keys
        )
    )


def _induced_by_rows(
    graph: Graph, memberships: SizedFrame, keys: Sequence[str]
) -> DataFrame:
    def build_candidate_edges(df: DataFrame) -> DataFrame:
        adjacency = lookup(df, graph.higher.table, ["id"])
        return adjacency.select(
            *keys, F.col("id").alias("lower"), F.explode("nbrs").alias("id")
        )

    hot_keys = estimate_expanded_hot_keys(
        build_candidate_edges, memberships.df, [*keys, "id"], memberships
    )
    internal_edges = lookup(
        build_candidate_edges(memberships.df),
        memberships,
        [*keys, "id"],
        "left_semi",
        hot_keys,
    )
    return internal_edges.select(*keys, *sorted_endpoints("lower", "id"))


def link_scores(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Compute common-neighbour link prediction scores for distinct pairs with ``a < b``.

    Adds both degrees, ``is_edge``, ``n_common``, ``jaccard``, ``adamic_adar`` and ``resource_allocation``.
    """
    enriched_pairs = stage(mark_edges(graph, add_pair_degrees(graph, pairs))).df
    common = graph.lookup(common_neighbors(graph, enriched_pairs), graph.degrees)
    return (
        union([enriched_pairs, common])
        .groupBy(*PAIR_KEYS)
        .agg(
            *[
                F.max(column).alias(column)
                for column in ("a_degree", "b_degree", "is_edge")
            ],
            F.count("id").alias("n_common"),
            total(1 / F.ln("degree")).alias("adamic_adar"),
            total(1 / F.col("degree")).alias("resource_allocation"),
        )
        .withColumn(
            "jaccard",
            share(F.col("n_common"), F.expr("a_degree + b_degree - n_common")),
        )
    )


def clique_gain(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Return ``(a, b, new_triangles, new_cliques_4)``, counting the cliques that each missing edge alone would add."""
    non_edges = stage(
        mark_edges(graph, add_pair_degrees(graph, pairs)).where("NOT is_edge")
    ).df
    common = stage(common_neighbors(graph, non_edges))
    return (
        union(
            [
                non_edges.select(*PAIR_KEYS),
                common.df,
                induced_edges(graph, common, PAIR_KEYS),
            ]
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("id").alias("new_triangles"), F.count("src").alias("new_cliques_4")
        )
    )


def score_proposals(
    score_fn: Callable[[Graph, DataFrame], DataFrame],
    graph: Graph,
    proposals: DataFrame,
) -> DataFrame:
    """Apply ``link_scores`` or ``clique_gain`` to ``(node_a, node_b)`` rows, scoring each distinct pair only once.

    Self-loops and rows with a null endpoint are dropped.
    """
    valid_pairs = proposals.where("node_a <> node_b").selectExpr(
        "*", "least(node_a, node_b) AS a", "greatest(node_a, node_b) AS b"
    )
    return lookup(
        valid_pairs,
        stage(score_fn(graph, valid_pairs.select(*PAIR_KEYS).distinct())),
        PAIR_KEYS,
    ).drop(*PAIR_KEYS)


def group_cohesion(graph: Graph, memberships: DataFrame) -> DataFrame:
    """Compute edge counts and density for each group of two or more members. Takes ``(group_id, id)`` rows."""
    members = stage(memberships.select("group_id", "id").dropna().distinct())
    with_degrees = lookup(members.df, graph.degrees, ["id"], "left")
    groups = (
        union([with_degrees, induced_edges(graph, members, ["group_id"])])
        .groupBy("group_id")
        .agg(
            F.count("id").alias("n_members"),
            F.count("src").alias("n_inner"),
            total("degree").alias("volume"),
        )
    )
    return groups.where("n_members >= 2").select(
        "group_id",
        "n_members",
        "n_inner",
        F.expr("volume - 2 * n_inner").alias("n_boundary"),
        share(F.col("n_inner"), n_pairs("n_members")).alias("density"),
        (F.col("n_inner") == n_pairs("n_members")).alias("is_clique"),
    )


def ego_networks(graph: Graph, egos: DataFrame) -> DataFrame:
    """Return ``(ego_id, src, dst)`` for all edges among each given ``id`` and its neighbours."""
    ego_ids = stage(egos.select("id").dropna().distinct())
    ego_edges = stage(
        graph.lookup(graph.arcs(), ego_ids, "left_semi").selectExpr(
            "id AS ego_id", "nbr AS id"
        )
    )
    neighbor_edges = induced_edges(graph, ego_edges, ["ego_id"])
    return ego_edges.df.select("ego_id", *sorted_endpoints("ego_id", "id")).unionByName(
        neighbor_edges
    )
