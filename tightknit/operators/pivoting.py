"""Find and count cliques of any size with a breadth-first pivot search over all anchors at once.

Growing cliques node by node visits all 2^n subsets of an n-clique. Pivoting (Jain and Seshadhri, 2020) represents
them with a single *leaf*: required nodes (``held``) and optional ``pivots`` that may be added in any combination.
Every clique belongs to exactly one leaf.

A search *state* is keyed by ``(held, pivots)``. It has one row per candidate node, listing that node's neighbours
among the other candidates, and one sentinel row with a null id. Each step takes one shuffle and two windows. No row
or window is larger than a list of higher neighbours, and each step redistributes an anchor's states across the cluster.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tightknit.functions.arrays import once
from tightknit.operators.cliques import validate_sizes
from tightknit.operators.graph import Graph
from tightknit.operators.triangles import TRIANGLE_NODE_COLUMNS, triangles
from tightknit.plans.joins import union
from tightknit.plans.staging import stage

SearchMode = Literal["all", "maximal", "maximum"]


def count_cliques_by_size(graph: Graph) -> DataFrame:
    """Return ``(k, n_cliques)`` for every k from 3 to the size of the largest clique."""
    leaves, _ = _search(triangles(graph), "all")
    leaf_counts = leaves.groupBy(
        F.size("held").alias("n_held"), F.size("pivots").alias("n_pivots")
    ).count()
    binomial_expr = """aggregate(
        slice(sequence(0, least(taken, n_pivots - taken)), 2, n_pivots), CAST(1 AS decimal(38, 0)),
        (ways, i) -> CAST(ways * (n_pivots - i + 1) / i AS decimal(38, 0)))"""
    return (
        leaf_counts.selectExpr("*", "explode(sequence(0, n_pivots)) AS taken")
        .selectExpr("n_held + taken AS k", f"count * {binomial_expr} AS n")
        .where("k >= 3")
        .groupBy("k")
        .agg(F.sum("n").cast("bigint").alias("n_cliques"))
    )


def find_maximal_cliques(graph: Graph, min_size: int = 3) -> DataFrame:
    """Return the sorted ``members`` of each maximal clique with at least ``min_size`` nodes."""
    validate_sizes(min_size)
    leaves, _ = _search(triangles(graph), "maximal", min_size)
    # The search guarantees that no node after a clique's anchor can extend it. If an earlier node can, the last such
    # node anchors a leaf that is exactly this clique plus that node.
    candidates = leaves.selectExpr(
        "sort_array(concat(held, pivots)) AS members", "true AS stands"
    )
    non_maximal = leaves.where("size(held) + size(pivots) > 3").selectExpr(
        "sort_array(concat(slice(held, 2, size(held)), pivots)) AS members",
        "false AS stands",
    )
    flagged = (
        union([candidates, non_maximal])
        .groupBy("members")
        .agg(F.bool_and("stands").alias("stands"))
    )
    return flagged.where("stands").select("members")


def find_maximum_cliques(graph: Graph) -> DataFrame:
    """Return the sorted ``members`` of each maximum clique, or the edges if the graph has no triangles."""
    leaves, max_clique_size = _search(triangles(graph), "maximum")
    if max_clique_size < 3:
        return graph.edges.df.select(F.array("src", "dst").alias("members"))
    return leaves.selectExpr("sort_array(concat(held, pivots)) AS members").where(
        F.size("members") == max_clique_size
    )


def find_maximal_cliques_per_anchor(
    triangle_rows: DataFrame, min_size: int = 3
) -> DataFrame:
    """Return ``(a, members)`` for cliques of at least ``min_size`` nodes that no node after anchor ``a`` can extend.

    ``triangle_rows`` lists triangles in degree order. Any other columns identify separate graphs and are also returned.
    """
    validate_sizes(min_size)
    leaves, _ = _search(triangle_rows, "maximal", min_size)
    return leaves.selectExpr(
        "*", "held[0] AS a", "sort_array(concat(held, pivots)) AS members"
    ).drop("held", "pivots")


def _search(
    triangle_rows: DataFrame, mode: SearchMode, min_size: int = 3
) -> tuple[DataFrame, int]:
    """Return the leaves ``(held, pivots)`` needed for ``mode`` and the size of the largest clique among them."""
    group_cols = triangle_rows.drop(*TRIANGLE_NODE_COLUMNS).columns
    states = _build_initial_states(triangle_rows, group_cols)
    leaves = []
    max_clique_size = 0
    while True:
        expanded = stage(
            _expand_states(
                states,
                group_cols,
                mode,
                floor=max_clique_size if mode == "maximum" else min_size,
            ),
            n_open=F.count_if(~F.col("is_leaf")),
            largest=F.max(F.size("held") + F.size("pivots")),
        )
        max_clique_size = max(max_clique_size, expanded.metrics["largest"] or 0)
        leaves.append(
            expanded.df.where("is_leaf").select(*group_cols, "held", "pivots")
        )
        if not expanded.metrics["n_open"]:
            return union(leaves), max_clique_size
        states = expanded.df.where("NOT is_leaf").drop("is_leaf")


def _build_initial_states(triangle_rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """Build one state per triangle anchor, containing the subgraph among its higher neighbours."""
    arcs = triangle_rows.withColumn("none", F.lit(None).cast("bigint"))
    arcs = arcs.selectExpr(
        *group_cols, "a", "stack(3, b, c, c, b, none, none) AS (id, nbr)"
    )
    return (
        arcs.groupBy(*group_cols, "a", "id")
        .agg(F.collect_list("nbr").alias("nbrs"))
        .selectExpr(
            *group_cols,
            "array(a) AS held",
            "CAST(array() AS array<bigint>) AS pivots",
            "id",
            "nbrs",
        )
        .withColumn("excluded", F.lit(False))
    )


def _expand_states(
    states: DataFrame, group_cols: list[str], mode: SearchMode, floor: int
) -> DataFrame:
    """Expand each state that could reach a clique of ``floor`` nodes into a leaf or its child states.

    An ``excluded`` node could extend the clique, but the cliques containing it belong to a sibling state. Such rows
    are kept only to detect non-maximal cliques.
    """
    # A leaf keeps only its sentinel row. In other states, a row is retained if it is adjacent to all new pivots.
    retained_rows = (
        _summarize_states(states, group_cols)
        .where(
            f"NOT dominated AND size(held) + size(pivots) + size(cands) - coalesce(pivot.n_missed, 0) >= {floor}"
        )
        .withColumn("is_leaf", F.col("pivot").isNull())
        .where("if(is_leaf, id IS NULL, id IS NOT NULL AND n_missed > 0)")
        .where("NOT excluded OR size(array_except(universal, nbrs)) = 0")
    )
    # Branch on the pivot and on each candidate not adjacent to it. A row is copied into its neighbours' child
    # states and becomes the sentinel row of its own.
    child_ids = "if(is_leaf, array(id), concat(array_except(nbrs, pivot.nbrs), if(opens, array(id), array())))"
    children = (
        retained_rows.selectExpr(
            "*", "NOT excluded AND NOT array_contains(pivot.nbrs, id) AS opens"
        )
        .selectExpr("*", f"explode({child_ids}) AS child")
        .selectExpr(
            *group_cols,
            "if(child <> pivot.id, array_append(held, child), held) AS held",
            "concat(pivots, universal, if(child = pivot.id, array(child), array())) AS pivots",
            "nullif(id, child) AS id",
            "if(id = child, array(), nbrs) AS nbrs",
            "NOT is_leaf AND (excluded OR (opens AND id < child)) AS excluded",
            "is_leaf",
        )
    )
    return children if mode == "maximal" else children.where("NOT excluded")


def _summarize_states(states: DataFrame, group_cols: list[str]) -> DataFrame:
    """Restrict each row's neighbours to its state's candidates and add state-level summary columns.

    ``universal`` lists the candidates adjacent to all others. They become pivots together, so a complete subgraph
    finishes in one step. ``pivot`` is the remaining candidate with the most neighbours. A state is ``dominated`` if
    an excluded node could extend every clique in its subtree.
    """
    # The hash only speeds up the sort; the arrays distinguish states whose hashes collide.
    state_window = Window.partitionBy("state", *group_cols, "held", "pivots")
    universal = F.expr("collect_list(if(NOT excluded AND n_missed = 0, id, NULL))")
    pivot = F.expr(
        "min(if(id IS NOT NULL AND NOT excluded AND n_missed > 0, struct(n_missed, id, nbrs), NULL))"
    )
    return (
        states.withColumn("state", F.xxhash64(*group_cols, "held", "pivots"))
        .withColumn(
            "cands", F.expr("collect_list(if(excluded, NULL, id))").over(state_window)
        )
        .withColumn("nbrs", once(F.array_intersect("nbrs", "cands")))
        .withColumn("n_missed", F.expr("size(cands) - size(nbrs) - int(NOT excluded)"))
        .select(
            "*",
            F.sort_array(universal.over(state_window)).alias("universal"),
            pivot.over(state_window).alias("pivot"),
            F.expr("bool_or(excluded AND n_missed = 0)")
            .over(state_window)
            .alias("dominated"),
        )
    )
