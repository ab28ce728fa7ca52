"""Maximal biclique enumeration over members and groups, using a single closure-based breadth-first search.

Members and groups are ranked together by degree. The side containing a biclique's lowest-ranked vertex holds its
*fans* (supporting transactions, in itemset mining terms); the other side holds its *items*. All items are higher
neighbours of one fan, so there are at most sqrt(2m) of them, while fans are unbounded and stored one per row. Pairs
are only generated within a higher-neighbour list, which avoids a quadratic blow-up on high-degree groups or members.

A search *state* is an itemset ``held``, with a row ``(held, fan, items)`` for each fan adjacent to the whole itemset.
Its *closure* is the set of additional items shared by all its fans. A state expands into one child per later item. A
child whose closure contains an earlier item is pruned because another parent generates it (Uno, Kiyomi and Arimura's
prefix-preserving closure, 2004). Each biclique therefore has one parent, and the cost scales with the number of
bicliques found rather than their subsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tightknit.functions.arrays import once
from tightknit.functions.edges import sorted_endpoints
from tightknit.operators.cliques import branch_frontier
from tightknit.plans.joins import (
    attach,
    count_metrics,
    find_hot_keys,
    lookup,
    repartition_for_compute,
    stage_counts,
    union,
)
from tightknit.plans.ranking import number_rows
from tightknit.plans.staging import SizedFrame, stage


def maximal_bicliques(
    memberships: DataFrame,
    group_col: str,
    member_col: str,
    min_members: int = 3,
    min_groups: int = 2,
) -> DataFrame:
    """Return the sorted ``(members, groups)`` of every biclique that cannot be extended by another member or group.

    Duplicate rows and rows containing nulls are ignored. A group and a member are distinct vertices even if their ids
    are equal. The only size limit is that each biclique must fit in a single row.
    """
    if min(min_members, min_groups) < 2:
        raise ValueError("a biclique needs at least two members and two groups")
    vertices, edges = _rank_vertices(
        memberships.select(group_col, member_col).toDF("group", "member"),
        min_members,
        min_groups,
    )
    items_are_groups = F.col("held")[0] % 2 == 1
    min_support = F.when(items_are_groups, min_members).otherwise(min_groups)
    min_items = F.when(items_are_groups, min_groups).otherwise(min_members)

    levels = [stage(_build_initial_states(edges)).df]
    closed_itemsets = []
    while True:
        states = stage(
            _close(levels[-1], min_support),
            **count_metrics("n_fans"),
            n_children=F.sum(F.size("openers")),
        )
        closed_itemsets.append(
            states.df.select("held", "fans", F.concat("held", "closure").alias("items"))
        )
        if not states.metrics["n_children"]:
            break
        levels.append(stage(_expand_child_states(levels[-1], states)).df)

    maximal = stage_counts(
        _filter_maximal(union(closed_itemsets).where(F.size("items") >= min_items)),
        "n_fans",
    )
    fans = union(levels).selectExpr("held", "fan AS vertex")
    fans = lookup(
        fans,
        maximal.select("held"),
        ["held"],
        "left_semi",
        find_hot_keys(maximal.select("held", "n_fans"), "n_fans"),
    )
    biclique_vertices = stage(
        fans.unionByName(maximal.df.select("held", F.explode("items").alias("vertex")))
    ).df
    bicliques = (
        lookup(biclique_vertices, vertices, ["vertex"])
        .groupBy("held")
        .agg(
            F.expr(
                "sort_array(collect_list(id) FILTER (WHERE NOT is_group)) AS members"
            ),
            F.expr("sort_array(collect_list(id) FILTER (WHERE is_group)) AS groups"),
        )
    )
    return bicliques.drop("held")


def _rank_vertices(
    df: DataFrame, min_members: int, min_groups: int
) -> tuple[SizedFrame, SizedFrame]:
    """Return the vertices ``(is_group, id, vertex)`` that meet the minimum degree, and their edges ``(src, dst)``.

    The ``vertex`` number increases with degree and is odd for groups. Edges have ``src < dst``.
    """
    edges = stage(df.dropna().distinct()).df
    endpoints = edges.selectExpr(
        "stack(2, true, group, false, member) AS (is_group, id)"
    )
    degrees = (
        endpoints.groupBy("is_group", "id")
        .count()
        .where(f"count >= if(is_group, {min_members}, {min_groups})")
    )
    degrees = stage_counts(degrees, "count")
    ranked = number_rows(degrees.df, ["count", "is_group", "id"], "place")
    vertices = stage(
        ranked.selectExpr("is_group", "id", "2 * place + int(is_group) AS vertex")
    )
    for column in ("group", "member"):
        edges = edges.withColumn("is_group", F.lit(column == "group"))
        edges = attach(
            edges,
            vertices,
            [column],
            scope=["is_group"],
            hot=find_hot_keys(degrees, "count"),
        )
    return vertices, stage(
        edges.select(*sorted_endpoints("group_vertex", "member_vertex"))
    )


def _build_initial_states(edges: SizedFrame) -> DataFrame:
    """Build a state for each vertex that is the lower of two items, listing the higher items of each of its fans.

    A lower-ranked fan contributes the rest of its own adjacency list. A higher-ranked fan can have any number of
    neighbours, so it is only checked against the candidate items from the lower-ranked fans.
    """
    adjacency = repartition_for_compute(edges.df, "src", n_rows=edges.n_rows).groupBy(
        F.col("src").alias("id")
    )
    adjacency = stage(adjacency.agg(F.sort_array(F.collect_list("dst")).alias("nbrs")))
    lower_fans = branch_frontier(adjacency.df.selectExpr("id AS fan", "nbrs AS cands"))
    candidate_items = stage(
        lower_fans.select("id", F.explode("cands").alias("item")).distinct()
    ).df
    candidate_pairs = lookup(candidate_items, adjacency, ["id"]).select(
        "id", "item", F.explode("nbrs").alias("fan")
    )
    matched_pairs = lookup(
        candidate_pairs.select("*", *sorted_endpoints("fan", "item")),
        edges,
        ["src", "dst"],
        "left_semi",
    )
    higher_fans = matched_pairs.groupBy("id", "fan").agg(
        F.collect_list("item").alias("cands")
    )
    return lower_fans.unionByName(higher_fans).selectExpr(
        "array(id) AS held", "fan", "cands AS items"
    )


def _close(state_rows: DataFrame, min_support: Column) -> DataFrame:
    """Return one row per state with its ``closure`` and extension items, pruning states that have another parent.

    ``fans`` is a fingerprint of the fan set: its count, minimum and hash. ``live`` lists the items shared by some but
    not all fans; they must meet ``min_support`` and have a fan ranked below all items. Among live items with the same
    fans, only the first can be an extension item in ``openers``, since the others are in its closure.
    """
    fingerprint = F.expr(
        "struct(count(*) AS n, min(fan) AS lowest, bit_xor(xxhash64(fan)) AS hash) AS fans"
    )
    # The null item is a sentinel for the state itself.
    by_item = state_rows.selectExpr(
        "held", "fan", "explode(array_append(items, bigint(NULL))) AS item"
    )
    by_item = (
        by_item.groupBy("held", "item")
        .agg(fingerprint)
        .where(F.col("fans.n") >= min_support)
    )
    states = by_item.where("fans.lowest < held[0]").groupBy("held")
    states = states.agg(
        F.max("fans").alias("fans"),
        F.expr("sort_array(collect_list(struct(fans, item))) AS entries"),
    )
    is_first = "(i = 0 OR entries[i - 1].fans <> e.fans)"
    has_other_parent = F.expr(
        "exists(entries, e -> e.fans = fans AND (e.item < element_at(held, -1)) IS TRUE)"
    )
    return states.where(~has_other_parent).selectExpr(
        "held",
        "fans",
        "fans.n AS n_fans",
        "filter(entries, e -> e.fans = fans AND e.item IS NOT NULL).item AS closure",
        "filter(entries, e -> e.fans <> fans).item AS live",
        f"filter(entries, (e, i) -> e.fans <> fans AND e.item > element_at(held, -1) AND {is_first}).item AS openers",
    )


def _expand_child_states(state_rows: DataFrame, states: SizedFrame) -> DataFrame:
    """Explode each fan's row into one child-state row for each of its extension items."""
    parents = states.where("size(openers) > 0").select(
        "held", "closure", "live", "openers"
    )
    return (
        lookup(
            state_rows,
            parents,
            ["held"],
            hot=find_hot_keys(states.select("held", "n_fans"), "n_fans"),
        )
        .withColumn("items", once(F.array_intersect("live", "items")))
        .withColumn("opener", F.explode(F.array_intersect("openers", "items")))
        .selectExpr(
            "concat(held, closure, array(opener)) AS held",
            "fan",
            "array_remove(items, opener) AS items",
        )
    )


def _filter_maximal(closed_itemsets: DataFrame) -> DataFrame:
    """Return ``(held, items, n_fans)`` for states that cannot be extended by an item ranked below their first item.

    If such an item exists, the full biclique was also found, with the same fans as one of its sides. Among bicliques
    that share a side, only the one with the largest opposite side is therefore kept.
    """
    fingerprint = """struct(bigint(size(items)) AS n, items[0] AS lowest,
                        aggregate(items, 0L, (so_far, item) -> so_far ^ xxhash64(item)) AS hash)"""
    by_fans = closed_itemsets.selectExpr(
        "fans AS side", "bigint(size(items)) AS n_other", "struct(held, items) AS state"
    )
    by_items = closed_itemsets.selectExpr(f"{fingerprint} AS side", "fans.n AS n_other")
    largest_per_side = (
        union([by_fans, by_items])
        .groupBy("side")
        .agg(F.max_by("state", "n_other").alias("state"))
    )
    return largest_per_side.where("state IS NOT NULL").selectExpr(
        "state.*", "side.n AS n_fans"
    )
