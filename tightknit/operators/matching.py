"""Parallel greedy selection of node-disjoint cliques.

Cliques are ranked once, starting with those whose members have the fewest alternatives. The result is identical to a
sequential scan in rank order that selects each clique not overlapping an already selected one. A clique that ranks
first for all of its members is always selected, so each iteration selects all such local minima at once and removes
the cliques that overlap them (Blelloch, Fineman and Shun, 2012). Per-member sums and minima use map-side aggregation,
so a hub's cliques are never gathered in a single task.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tightknit.functions.arrays import id_columns
from tightknit.operators.cliques import list_cliques
from tightknit.operators.graph import Graph
from tightknit.operators.kernels import keep_in_order
from tightknit.plans.joins import (
    HotKeys,
    attach,
    attach_with_partial_broadcast,
    find_hot_keys,
    stage_counts,
    union,
)
from tightknit.plans.ranking import number_rows
from tightknit.plans.staging import SizedFrame, release_staged_tables, scratch, stage
from tightknit.settings import TASK_ROWS


def disjoint_cliques(graph: Graph, k: int) -> DataFrame:
    """Return the sorted ``members`` of node-disjoint k-cliques, such that the remaining nodes contain no k-clique.

    Cliques are ranked by the sum of their members' k-clique counts, then by ascending ids. The result is deterministic.

    The number of remaining cliques normally shrinks geometrically. If progress stalls, the ranks ascend along a
    dependency chain, so later iterations process whole rank ranges sequentially within each task. This affects only
    the number of iterations.
    """
    all_cliques = (
        list_cliques(graph, k)
        .select(F.sort_array("members").alias("members"))
        .select(*id_columns("members", k))
    )
    member_cols = all_cliques.columns
    with scratch(graph.spark) as keep:
        cliques = stage(all_cliques).df
        counts = stage_counts(
            _explode_by_member(cliques, member_cols).groupBy("id").count(), "count"
        )
        hubs = find_hot_keys(counts, "count")
        count_sum = sum(F.col(f"{column}_count") for column in member_cols).alias(
            "demand"
        )
        scored = attach_with_partial_broadcast(
            cliques, counts, "count", member_cols, hubs
        ).select(*member_cols, count_sum)
        remaining = stage(
            number_rows(scored, ["demand", *member_cols], "rank").drop("demand")
        )
        keep(counts.df)
        keep(remaining.df)

    selected_batches, is_stalled = [], False
    while remaining.n_rows or not selected_batches:
        min_ranks = (
            _explode_by_member(remaining.df, member_cols)
            .groupBy("id")
            .agg(F.min("rank").alias("rank"))
        )
        selected = (
            _select_cliques_by_range(remaining, stage(min_ranks), member_cols, hubs)
            if is_stalled
            else _local_minima(min_ranks, k)
        )
        matched_nodes = stage(selected.select("rank", F.explode("members").alias("id")))
        selected_batches.append(matched_nodes.df)
        previous = remaining
        remaining = stage(
            attach(
                remaining.df,
                matched_nodes.select("id"),
                member_cols,
                "left_anti",
                hot=hubs,
            )
        )
        is_stalled |= 4 * remaining.n_rows > 3 * previous.n_rows
        release_staged_tables(previous)
    return (
        union(selected_batches)
        .groupBy("rank")
        .agg(F.sort_array(F.collect_list("id")).alias("members"))
        .drop("rank")
    )


def _explode_by_member(cliques: DataFrame, member_cols: list[str]) -> DataFrame:
    """Explode each clique into one row per member ``id``."""
    return cliques.withColumn("id", F.explode(F.array(*member_cols))).drop(*member_cols)


def _local_minima(min_ranks: DataFrame, k: int) -> DataFrame:
    """Return ``(rank, members)`` for the cliques that have the minimum rank at all k of their members."""
    return (
        min_ranks.groupBy("rank")
        .agg(F.collect_list("id").alias("members"))
        .where(F.size("members") == k)
    )


def _select_cliques_by_range(
    remaining: SizedFrame, min_ranks: SizedFrame, member_cols: list[str], hubs: HotKeys
) -> DataFrame:
    """Return ``(rank, members)`` for the cliques in each rank range that are selected regardless of earlier ranges."""
    max_rows = max(TASK_ROWS.get(remaining.df.sparkSession) // len(member_cols), 1)
    with_min_ranks = attach(remaining.df, min_ranks, member_cols, hot=hubs).select(
        "rank",
        F.array(*member_cols).alias("members"),
        F.array(*[f"{column}_rank" for column in member_cols]).alias("firsts"),
    )
    partitioned = with_min_ranks.repartitionByRange(
        math.ceil(remaining.n_rows / max_rows), "rank"
    ).sortWithinPartitions("rank")
    return partitioned.mapInArrow(
        partial(keep_in_order, max_rows=max_rows), partitioned.drop("firsts").schema
    )
