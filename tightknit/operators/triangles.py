"""Triangle enumeration and triangle-based node and edge metrics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tightknit.functions.arrays import after, lookup_by_id
from tightknit.functions.edges import sorted_endpoints
from tightknit.functions.numbers import clustering, total
from tightknit.operators.cliques import (
    branch_frontier,
    cliques_per_node,
    edge_frontier,
    prune_candidates,
)
from tightknit.operators.graph import Graph
from tightknit.plans.joins import union
from tightknit.plans.staging import stage

TRIANGLE_NODE_COLUMNS = ("a", "b", "c")
TRIANGLE_EDGE_COLUMNS = ("ab", "ac", "bc")


def triangles(graph: Graph) -> DataFrame:
    """Return one row per triangle, with node ids ``(a, b, c)`` in degree order."""
    branches = branch_frontier(edge_frontier(graph.higher)).selectExpr(
        *graph.scope, "anchor_id AS a", "id AS b", "id", "cands"
    )
    closed_wedges = prune_candidates(graph.higher.sifted(branches), graph.higher)
    return closed_wedges.select(*graph.scope, "a", "b", F.explode("cands").alias("c"))


def triangles_with_edge_values(
    graph: Graph, candidate_filter: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return the same rows as ``triangles``, with the three edge values as ``ab``, ``ac`` and ``bc``.

    The values are stored alongside the neighbour lists, which avoids three joins of the triangles to the edges.
    ``candidate_filter`` optionally prunes third-node candidates from ``(a, id, ab, cands, cand_values)`` rows first.
    """
    branches = (
        graph.higher.table.df.withColumnRenamed("id", "a")
        .select(
            "*",
            F.posexplode(F.slice("nbrs", 1, F.size("nbrs") - 1)).alias(
                "position", "id"
            ),
        )
        .select(
            *graph.scope,
            "a",
            "id",
            F.get("values", "position").alias("ab"),
            after("nbrs", "position").alias("cands"),
            after("values", "position").alias("cand_values"),
        )
    )
    joined = graph.higher.join((candidate_filter or graph.higher.sifted)(branches))
    closed_wedges = joined.withColumn(
        "c", F.explode(F.array_intersect("cands", "nbrs"))
    )
    return closed_wedges.select(
        *graph.scope,
        "a",
        F.col("id").alias("b"),
        "c",
        "ab",
        lookup_by_id(F.col("c"), "cands", "cand_values").alias("ac"),
        lookup_by_id(F.col("c"), "nbrs", "values").alias("bc"),
    )


def triangles_with_edge_ids(graph: Graph) -> tuple[DataFrame, DataFrame]:
    """Assign unique edge ids. Return ``(src, dst, id)`` edges and triangles with ids in ``TRIANGLE_EDGE_COLUMNS``."""
    indexed_graph = Graph(
        graph.edges.df.withColumn("value", F.monotonically_increasing_id()),
        graph.scope,
        graph.degrees,
    )
    return indexed_graph.edges.df.withColumnRenamed(
        "value", "id"
    ), triangles_with_edge_values(indexed_graph)


def sides(triangles_df: DataFrame) -> DataFrame:
    """Unpivot each triangle into three rows, one per edge ``(src, dst)``, with the opposite node as ``apex``."""
    passthrough_cols = [
        column for column in triangles_df.columns if column not in TRIANGLE_NODE_COLUMNS
    ]
    unpivoted = triangles_df.selectExpr(
        *passthrough_cols, "stack(3, a, b, c, b, a, c, c, a, b) AS (apex, x, y)"
    )
    return unpivoted.select(*passthrough_cols, "apex", *sorted_endpoints("x", "y"))


def node_clustering(graph: Graph) -> DataFrame:
    """Return each node's local clustering coefficient as ``(id, degree, n_triangles, clustering)``."""
    counts = cliques_per_node(graph, [3]).withColumnRenamed(
        "n_cliques_3", "n_triangles"
    )
    return counts.withColumn("clustering", clustering())


def edge_support(graph: Graph) -> DataFrame:
    """Return ``(src, dst, support, src_degree, dst_degree)`` for every edge; ``support`` is its triangle count."""
    triangle_edges = sides(triangles(graph)).select(
        *graph.scope, "src", "dst", F.lit(1).alias("n")
    )
    counts = (
        union([graph.edges.df, triangle_edges])
        .groupBy(*graph.scope, "src", "dst")
        .agg(total("n").alias("support"))
    )
    return graph.attach(counts, graph.degrees, "dst", "src")


def top_triangles_by_weight(graph: Graph, top_n: int) -> DataFrame:
    """Return ``(place, a, b, c, min_weight, total_weight)`` for the top triangles, using edge values as weights.

    Triangles are ranked by minimum edge weight, then total weight, then ascending ids. If the edges at or above a
    weight threshold form ``top_n`` triangles, they contain the result, so the threshold is lowered until they do.
    """
    sort_keys = [F.desc("min_weight"), F.desc("total_weight"), *TRIANGLE_NODE_COLUMNS]
    thresholds = (
        graph.edges.df.agg(F.percentile_approx("value", [0.999, 0.99, 0.9])).first()[0]
        or []
    )
    for threshold in [*sorted(set(thresholds), reverse=True), None]:
        subgraph = (
            graph
            if threshold is None
            else Graph(graph.edges.df.where(F.col("value") >= threshold))
        )
        scored = triangles_with_edge_values(subgraph).selectExpr(
            *[
                f"sort_array(array(a, b, c))[{index}] AS {column}"
                for index, column in enumerate(TRIANGLE_NODE_COLUMNS)
            ],
            "least(ab, ac, bc) AS min_weight",
            "ab + ac + bc AS total_weight",
        )
        top_triangles = stage(scored.orderBy(*sort_keys).limit(top_n))
        if top_triangles.n_rows == top_n or subgraph.edges.n_rows == graph.edges.n_rows:
            break
    # There are at most ``top_n`` rows, so an unpartitioned window is safe.
    return top_triangles.df.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("place"), "*"
    )
