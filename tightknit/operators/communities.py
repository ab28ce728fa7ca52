"""Clustering and community detection based on triangles and cliques."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tightknit.functions.arrays import format_sorted_ids
from tightknit.functions.numbers import WIDE_DECIMAL, total
from tightknit.operators.cliques import list_cliques
from tightknit.operators.components import connected_components, label_components
from tightknit.operators.graph import Graph
from tightknit.operators.triangles import edge_support, sides, triangles
from tightknit.plans.joins import NO_SKEW, repartition_with_salt, lookup, union
from tightknit.plans.staging import stage


def structural_clusters(
    graph: Graph, similarity: float = 0.5, min_strong_edges: int = 3
) -> DataFrame:
    """Return ``(id, is_core, cluster_id)`` using SCAN (Xu et al., 2007). Hubs and outliers get a null cluster.

    An edge is strong if the closed neighbourhoods of its endpoints have at least the given cosine similarity, and a
    core node has at least ``min_strong_edges`` such edges. A cluster's id is its minimum core node id. A non-core
    node takes the minimum cluster id among the core nodes that it has a strong edge to.
    """
    # Compare squares in integer arithmetic, so that an edge exactly at the threshold is not lost to rounding.
    threshold_sq = Fraction(similarity).limit_denominator(1000) ** 2
    n_common = (F.col("support") + 2).cast(WIDE_DECIMAL)
    size_product = (F.col("src_degree") + 1).cast(WIDE_DECIMAL) * (
        F.col("dst_degree") + 1
    )
    is_strong = (
        n_common * n_common * threshold_sq.denominator
        >= size_product * threshold_sq.numerator
    )
    strong_graph = Graph(edge_support(graph).where(is_strong).select("src", "dst"))

    cores = strong_graph.degrees.where(F.col("degree") >= min_strong_edges).select("id")
    core_edges = strong_graph.attach(
        strong_graph.edges.df, cores, "src", "dst", how="left_semi"
    )
    # Add self-loops so that a core node with no strong edge to another core node still gets a cluster.
    edges_with_loops = core_edges.unionByName(
        cores.df.selectExpr("id AS src", "id AS dst")
    )
    core_labels = stage(
        connected_components(edges_with_loops).select("id", "component_id")
    )

    candidates = strong_graph.lookup(strong_graph.arcs(), core_labels).selectExpr(
        "nbr AS id", "component_id AS offer"
    )
    return (
        union([graph.degrees.df.select("id"), core_labels.df, candidates])
        .groupBy("id")
        .agg(
            F.expr("count(component_id) > 0 AS is_core"),
            F.expr("coalesce(min(component_id), min(offer)) AS cluster_id"),
        )
    )


def ego_components(graph: Graph) -> DataFrame:
    """Return ``(id, degree, n_components, largest)`` for the connected components among each node's neighbours.

    Each edge of a triangle belongs to the neighbourhood of the opposite node. All neighbourhoods, including those
    of hubs, are contracted together as one distributed graph.
    """
    # Co-locate each non-hub neighbourhood in one partition so that it is fully contracted in the first pass.
    labels = label_components(
        repartition_with_salt(sides(triangles(graph)), "apex", graph.hubs),
        scope=["apex"],
    )
    component_sizes = (
        labels.groupBy("apex", "root").count().selectExpr("apex AS id", "count AS size")
    )
    return (
        union([graph.degrees.df, component_sizes])
        .groupBy("id")
        .agg(
            F.max("degree").alias("degree"),
            (F.max("degree") - total("size") + F.count("size")).alias("n_components"),
            F.coalesce(F.max("size"), F.lit(1)).alias("largest"),
        )
    )


def clique_communities(graph: Graph, k: int = 4) -> DataFrame:
    """Return ``(community, id)`` using clique percolation (Palla et al., 2005).

    A community is a set of k-cliques connected through shared faces (subsets of k - 1 nodes), labelled by its
    lexicographically smallest clique. Cliques that share a face are linked to the one with the lowest id rather
    than pairwise, so the number of links stays linear in the number of cliques.
    """
    sorted_cliques = list_cliques(graph, k).select(
        F.sort_array("members").alias("members")
    )
    cliques = stage(sorted_cliques.withColumn("id", F.monotonically_increasing_id())).df
    faces = cliques.select("*", F.explode("members").alias("apex")).selectExpr(
        "id",
        *[
            f"members[if(members[{i}] < apex, {i}, {i + 1})] AS face_{i}"
            for i in range(k - 1)
        ],
    )
    face_keys = faces.columns[1:]
    shared_faces = (
        faces.groupBy(*face_keys)
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    links = (
        lookup(faces, stage(shared_faces), face_keys)
        .where("id <> first")
        .selectExpr("first AS src", "id AS dst")
    )

    roots = stage(label_components(links))
    labelled = lookup(cliques, roots, ["id"], "left", NO_SKEW).selectExpr(
        "coalesce(root, id) AS root", "members"
    )
    community_names = stage(
        labelled.groupBy("root").agg(
            format_sorted_ids(F.min("members")).alias("community")
        )
    )
    nodes = labelled.select("root", F.explode("members").alias("id")).distinct()
    return lookup(nodes, community_names, ["root"]).select("community", "id")
