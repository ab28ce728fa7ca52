"""Validate and process untrusted neighbour lists and anchor lists exported by another system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tightknit.functions.arrays import once
from tightknit.functions.nodes import (
    degree_order,
    distinct_nodes,
    pairing_rejection_reason,
)
from tightknit.functions.numbers import totals
from tightknit.operators.cliques import edge_frontier, iter_frontiers
from tightknit.operators.graph import Graph
from tightknit.operators.neighborhoods import neighbor_pairs, scatter_edges
from tightknit.plans.joins import estimate_expanded_hot_keys, lookup, union
from tightknit.plans.staging import stage


def anchored_list_rejection_reason() -> Column:
    """Return the reason an ``(anchor, nbrs)`` record is invalid for triangle search, or null if it is valid."""
    return F.coalesce(
        pairing_rejection_reason(F.col("nbrs")),
        F.when(F.col("anchor.id").isNull(), "no_anchor"),
    )


def triangles_from_lists(lists: DataFrame) -> DataFrame:
    """Return distinct ``(anchor_id, lo_id, hi_id)`` for neighbour pairs where a list for ``lo`` contains ``hi``."""
    edges = stage(
        lists.selectExpr("anchor.id AS lo_id", "explode(nbrs.id) AS hi_id").distinct()
    )
    join_keys = ["lo_id", "hi_id"]

    def generate_wedges(df: DataFrame) -> DataFrame:
        return (
            neighbor_pairs(df.selectExpr("anchor.id AS anchor_id", "nbrs"))
            .selectExpr("anchor_id", "lo.id AS lo_id", "hi.id AS hi_id")
            .where("anchor_id <> lo_id AND anchor_id <> hi_id")
        )

    closed_wedges = lookup(
        generate_wedges(lists),
        edges,
        join_keys,
        "left_semi",
        estimate_expanded_hot_keys(generate_wedges, lists, join_keys, edges),
    )
    return closed_wedges.select("anchor_id", *join_keys).distinct()


def cliques_from_anchors(records: DataFrame, largest: int = 5) -> DataFrame:
    """Compute ``(anchor_id, n_cliques_3, ..., n_cliques_<largest>)`` from ``(lo, hi, anchors)`` records.

    Exploding edges by anchor rebuilds each anchor's subgraph, in which every (k - 1)-clique forms a k-clique with the
    anchor. Input degrees are ignored: each subgraph is ordered by its local degrees and can span multiple tasks.
    """
    anchor_edges = scatter_edges(records).selectExpr(
        "anchor.id AS owner", "lo.id AS src", "hi.id AS dst"
    )
    subgraphs = Graph.from_rows(
        anchor_edges.where("owner <> src AND owner <> dst"), scope=["owner"]
    )
    edges = edge_frontier(subgraphs.higher).select("owner", "cands")
    levels = [
        (2, edges),
        *iter_frontiers(edges, subgraphs.higher, list(range(3, largest))),
    ]
    counts = union(
        frontier.select("owner", F.size("cands").alias(f"n_cliques_{k + 1}"))
        for k, frontier in levels
    )
    return counts.groupBy(F.col("owner").alias("anchor_id")).agg(
        *totals(counts.columns[1:])
    )


def audit_lists(lists: DataFrame) -> DataFrame:
    """Replace ``(anchor, nbrs)`` with ``is_valid`` and, for valid lists, entry counts.

    Counts all entries, plus those that inflate results: duplicates, self-loops and nodes ordered before the anchor.
    """
    anchor, nbrs = F.col("anchor"), F.col("nbrs")
    counts = {
        "n_entries": F.size(nbrs),
        "n_repeated": F.size(nbrs) - F.size(F.array_distinct("nbrs.id")),
        "n_self": F.size(F.filter(nbrs, lambda entry: ~distinct_nodes(entry, anchor))),
        "n_lower": F.size(
            F.filter(
                nbrs,
                lambda entry: distinct_nodes(entry, anchor)
                & degree_order(entry, anchor),
            )
        ),
    }
    return (
        lists.select(
            "*", once(pairing_rejection_reason(nbrs).isNull()).alias("is_valid")
        )
        .withColumns(
            {
                name: F.when(F.col("is_valid"), count.cast("bigint"))
                for name, count in counts.items()
            }
        )
        .drop("anchor", "nbrs")
    )


def audit_pairs(records: DataFrame) -> DataFrame:
    """Replace ``(lo, hi)`` with ``distinct_nodes`` and ``degree_order`` flags, null where a field is missing."""
    lo, hi = F.col("lo"), F.col("hi")
    has_ids = lo["id"].isNotNull() & hi["id"].isNotNull()
    checks = {
        "distinct_nodes": distinct_nodes(lo, hi),
        "degree_order": F.when(has_ids, degree_order(lo, hi)),
    }
    return records.withColumns(checks).drop("lo", "hi")


def find_degree_conflicts(lists: DataFrame) -> DataFrame:
    """Find node ids that appear, as anchors or neighbours, with more than one distinct degree."""
    occurrences = union(
        [lists.select("anchor.*"), lists.select(F.inline("nbrs"))]
    ).dropna()
    return (
        occurrences.groupBy("id", "degree")
        .count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("n_mentions"),
            F.count("*").alias("n_degrees"),
            F.min("degree").alias("min_degree"),
            F.max("degree").alias("max_degree"),
        )
        .where("n_degrees > 1")
    )
