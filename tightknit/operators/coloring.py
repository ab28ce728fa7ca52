"""Speculative graph colouring with iterative conflict resolution."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tightknit.operators.cells import cells_holding, count_cells
from tightknit.operators.graph import Graph, orient_edges_by_broadcast
from tightknit.operators.kernels import recolor_range
from tightknit.plans.joins import (
    NO_SKEW,
    attach,
    fits_broadcast,
    lookup,
    stage_if_shuffled,
)
from tightknit.plans.ranking import running_totals
from tightknit.plans.staging import SizedFrame, release_staged_tables, scratch, stage
from tightknit.settings import TASK_ROWS

# Conflicts that remain after this many rounds are probably propagating along long chains.
_MAX_STALLED_ROUNDS = 10


def color_nodes(graph: Graph) -> DataFrame:
    """Return ``(id, color)`` such that neighbours differ and no colour exceeds the node's higher-neighbour count.

    Every node starts with its highest allowed colour. When two neighbours conflict, the lower-ranked one is recoloured.
    Its higher neighbours always leave a colour available, so each round finalizes the highest conflicting node, and in
    practice the conflict count falls geometrically. If it stalls, conflicts are propagating along a chain or strip of
    nodes, so each task then resolves them across a whole range of the degree order at once.
    """
    edges = stage(
        orient_edges_by_broadcast(graph).selectExpr("lo.id AS lo", "hi.id AS hi")
    ).df
    endpoints = edges.selectExpr("stack(2, lo, 1, hi, 0) AS (id, n)")
    colors = stage(
        endpoints.groupBy("id")
        .agg(F.expr("int(sum(n)) AS highest"))
        .withColumn("color", F.col("highest"))
    )
    colored_edges = stage_if_shuffled(_join_colors(graph, edges, colors), colors)
    chains, n_prev_conflicts = None, 0
    for n_rounds in itertools.count(1):
        conflicts = stage(
            colored_edges.where("lo_color = hi_color").selectExpr("lo AS id").distinct()
        )
        if not conflicts.n_rows:
            break
        if n_rounds == _MAX_STALLED_ROUNDS:
            chains = _find_forced_chains(
                _join_colors(
                    graph, edges, stage(colors.df.where("highest = 1").drop("color"))
                )
            )
        if chains and 4 * conflicts.n_rows > 3 * n_prev_conflicts:
            range_updates = _choose_colors_by_range(
                graph, _join_colors(graph, edges, colors), conflicts
            )
            colors = _update_node_colors(colors, colors.bounding(range_updates))
        elif fits_broadcast(colors):
            colors = _update_node_colors(
                colors,
                colors.bounding(
                    _reselect_colors(
                        graph, _join_colors(graph, edges, colors), conflicts
                    )
                ),
            )
        else:
            incident_edges = (
                colored_edges
                if n_rounds == 1
                else _stage_colored_edges(graph, edges, colors, conflicts)
            )
            updates = stage(_reselect_colors(graph, incident_edges, conflicts))
            colors = _update_node_colors(colors, updates)
            colored_edges = _update_edge_colors(graph, incident_edges, updates)
        if chains:
            chain_updates = attach(chains.df, colors, ["head"]).selectExpr(
                "id", "int((head_color + distance) % 2) AS choice"
            )
            colors = _update_node_colors(colors, chains.bounding(chain_updates))
        if chains or fits_broadcast(colors):
            colored_edges = _join_colors(graph, edges, colors)
        n_prev_conflicts = conflicts.n_rows
    return colors.df.select("id", "color")


def _join_colors(graph: Graph, edges: DataFrame, colors: SizedFrame) -> DataFrame:
    """Join each edge with the colours of its endpoints."""
    return graph.attach(edges, colors, "lo", "hi")


def _stage_colored_edges(
    graph: Graph, edges: DataFrame, colors: SizedFrame, nodes: SizedFrame
) -> DataFrame:
    """Stage edges with endpoint colours, keeping only those incident to ``nodes`` when that avoids a shuffle."""
    if fits_broadcast(nodes):
        incident_edges = stage(cells_holding(edges, nodes))
        edges = incident_edges.df
        endpoints = SizedFrame(
            count_cells(edges).select("id"),
            2 * incident_edges.n_rows,
            4 * incident_edges.n_bytes // 3,
        )
        if fits_broadcast(endpoints):
            colors = stage(lookup(colors.df, endpoints, ["id"], "left_semi"))
    return stage(_join_colors(graph, edges, colors)).df


def _update_edge_colors(
    graph: Graph, colored_edges: DataFrame, updates: SizedFrame
) -> DataFrame:
    """Apply colour updates to edge endpoints. Only edges incident to the recoloured nodes can still conflict."""
    joined = graph.attach(
        colored_edges.select("lo", "hi", "lo_color", "hi_color"),
        updates,
        "lo",
        "hi",
        how="left",
    )
    return joined.selectExpr(
        "lo",
        *[
            f"coalesce({end}_choice, {end}_color) AS {end}_color"
            for end in ("lo", "hi")
        ],
    )


def _update_node_colors(colors: SizedFrame, updates: SizedFrame) -> SizedFrame:
    joined = lookup(colors.df, updates, ["id"], "left", NO_SKEW)
    updated = stage(
        joined.selectExpr("id", "highest", "coalesce(choice, color) AS color")
    )
    release_staged_tables(colors)
    return updated


def _find_forced_chains(edges: DataFrame) -> SizedFrame:
    """Return ``(id, head, distance)`` for chains of nodes that each have exactly one higher neighbour.

    These nodes must alternate between two colours, so the chain's head, found by pointer doubling, determines them all.
    """
    chain_edges = edges.where("lo_highest = 1 AND hi_highest = 1")
    pointers = stage(
        chain_edges.selectExpr("lo AS id", "hi AS head", "1L AS distance"),
        longest=F.max("distance"),
    )
    max_hops = 1
    while pointers.metrics["longest"] == max_hops:
        doubled = attach(pointers.df, pointers, ["head"], "left").selectExpr(
            "id",
            "coalesce(head_head, head) AS head",
            "distance + coalesce(head_distance, 0) AS distance",
        )
        pointers = stage(doubled, longest=F.max("distance"))
        max_hops = 2 * max_hops
    return pointers


def _choose_colors_by_range(
    graph: Graph, colored_edges: DataFrame, conflicts: SizedFrame
) -> DataFrame:
    """Return ``(id, choice)`` updates that resolve all conflicts within each range of the degree order.

    Nodes ranked above the highest conflict are skipped because their colours are already final.
    """
    max_conflict = (
        graph.lookup(conflicts.df, graph.degrees)
        .agg(F.max(F.struct("degree", "id")))
        .first()[0]
    )
    adjacency = colored_edges.groupBy(
        F.col("lo").alias("id"), F.col("lo_color").alias("color")
    )
    adjacency = adjacency.agg(
        F.collect_list(F.struct("hi", "hi_color")).alias("entries")
    )
    pending_nodes = graph.degrees.where(
        f"degree < {max_conflict.degree} OR (degree = {max_conflict.degree} AND id <= {max_conflict.id})"
    )
    nodes = lookup(adjacency, pending_nodes, ["id"], hot=NO_SKEW)
    nodes = nodes.selectExpr(
        "id", "degree", "color", "entries.hi AS above", "entries.hi_color AS colors"
    )
    with scratch(graph.spark) as keep:
        with_totals = running_totals(
            stage(nodes).df, ["degree", "id"], F.size("above"), "n_edges"
        )
        ranges = with_totals.withColumn(
            "range", F.expr(f"n_edges DIV {TASK_ROWS.get(graph.spark)}")
        ).groupBy("range")
        return keep(
            stage(ranges.applyInArrow(recolor_range, "id bigint, choice int")).df
        )


def _reselect_colors(
    graph: Graph, colored_edges: DataFrame, conflicts: SizedFrame
) -> DataFrame:
    """Return ``(id, choice)`` with the highest colour unused by higher neighbours and, if possible, by lower ones."""
    neighbor_colors = colored_edges.selectExpr(
        "stack(2, lo, lo_highest, hi_color, true, hi, hi_highest, lo_color, false) AS (id, highest, seen, is_above)"
    )
    # The sets hold distinct colours rather than neighbours, so they stay small even for hubs.
    used_colors = (
        graph.lookup(neighbor_colors.where("seen <= highest"), conflicts, "left_semi")
        .groupBy("id", "highest")
        .agg(
            F.expr("collect_set(seen) FILTER (WHERE is_above) AS above"),
            F.collect_set("seen").alias("around"),
        )
    )
    available_colors = [
        F.array_max(F.array_except(F.sequence(F.lit(0), "highest"), used_col))
        for used_col in ("around", "above")
    ]
    return used_colors.select("id", F.coalesce(*available_colors).alias("choice"))
