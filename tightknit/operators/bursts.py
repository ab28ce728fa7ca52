"""Burst (temporal clique) detection: groups in which every pair of members had a contact within one time window.

A contact keeps its edge *active* for one window length, so a burst is a clique whose edges are all active at the same
instant. Each edge's active intervals are stored with the adjacency lists and intersected to get each triangle's. An
anchor's neighbourhood is searched only at its *peaks*: the instants just before one of its triangles expires, provided
a triangle has formed since the previous expiry. Any clique that is ever active is active at a peak, and a single pivot
search covers all peaks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tightknit.functions.edges import sorted_endpoints
from tightknit.operators.graph import Graph, normalize_edges
from tightknit.operators.pivoting import find_maximal_cliques_per_anchor
from tightknit.operators.triangles import TRIANGLE_NODE_COLUMNS
from tightknit.plans.joins import (
    NO_SKEW,
    fits_broadcast,
    find_hot_keys,
    lookup,
    stage_counts,
    union,
)
from tightknit.plans.sieve import bloom_filter_edges
from tightknit.plans.staging import SizedFrame, stage


def clique_bursts(
    contacts: DataFrame, time_col: str, span: timedelta, min_size: int = 3
) -> DataFrame:
    """Return the sorted ``members`` and first ``completed_at`` of each burst not contained in a larger one at any time.

    A window of length ``span`` can start at any instant and is inclusive at both ends. ``completed_at`` is the end of
    the earliest window containing a contact for every pair of members. Input rows ``(src, dst, time_col)`` that contain
    nulls or are self-loops are ignored.
    """
    if span < timedelta(0):
        raise ValueError("the span must not be negative")
    graph = Graph(
        _build_active_edges(contacts, time_col, span // timedelta(microseconds=1))
    )
    snapshots = stage(_triangles_at_peaks(_find_active_triangles(graph)))
    cliques = find_maximal_cliques_per_anchor(snapshots.df.drop("since"), min_size)
    bursts = _filter_maximal_cliques(stage(_deduplicate_cliques(cliques)))

    # A burst completes when the last of its anchor's triangles becomes active.
    join_keys = ["a", "peak", "src", "dst"]
    member_pairs = _explode_member_pairs(bursts).where("a NOT IN (src, dst)")
    timed_pairs = lookup(
        member_pairs,
        snapshots.select("a", "peak", *sorted_endpoints("b", "c"), "since"),
        join_keys,
    )
    return timed_pairs.groupBy("members").agg(
        F.timestamp_micros(F.max("since")).alias("completed_at")
    )


def _build_active_edges(
    contacts: DataFrame, time_col: str, span_micros: int
) -> DataFrame:
    """Return ``(src, dst, value)``, where ``value`` lists the edge's disjoint active intervals ``(since, until)``.

    Contacts in the same time bucket are aggregated map-side, so a high-volume pair shuffles one row per bucket rather
    than one per contact.
    """
    events = normalize_edges(contacts, F.unix_micros(time_col).alias("at")).dropna()
    buckets = events.groupBy(
        "src", "dst", F.expr(f"at - pmod(at, {span_micros + 1}) AS slot")
    )
    buckets = buckets.agg(
        F.min("at").alias("since"), (F.max("at") + span_micros).alias("until")
    )
    edge_window = Window.partitionBy("src", "dst").orderBy("since")
    flagged = buckets.withColumn(
        "after_gap", F.col("since") > F.lag("until").over(edge_window)
    )
    periods = flagged.withColumn(
        "period", F.count_if("after_gap").over(edge_window)
    ).groupBy("src", "dst", "period")
    periods = periods.agg(
        F.struct(F.min("since").alias("since"), F.max("until").alias("until")).alias(
            "alive"
        )
    )
    return periods.groupBy("src", "dst").agg(F.collect_list("alive").alias("value"))


def _find_active_triangles(graph: Graph) -> DataFrame:
    """Return ``(a, b, c, since, until)`` for each interval in which all three edges of a triangle are active.

    Two edges of an anchor rarely overlap in time, and only overlapping pairs are joined to find their closing edge.
    """
    first_edges = graph.higher.table.df.selectExpr(
        "*", "posexplode(slice(nbrs, 1, size(nbrs) - 1)) AS (position, b)"
    )
    first_edges = first_edges.selectExpr("*", "inline(values[position])")
    pairs = first_edges.selectExpr(
        "*", "explode(sequence(position + 1, size(nbrs) - 1)) AS later"
    )
    wedges = _intersect_periods(pairs, "values[later]").selectExpr(
        "id AS a", "b", "nbrs[later] AS c", "since", "until"
    )
    wedges, edges = stage(wedges), graph.edges
    wedges = wedges.select("*", *sorted_endpoints("b", "c"))
    if not fits_broadcast(edges) and wedges.n_rows < edges.n_rows:
        edges = stage(bloom_filter_edges(edges.df, wedges))
    triangles = lookup(
        wedges.df, edges, ["src", "dst"], hot=graph.hubs.at_all("src", "dst")
    )
    return _intersect_periods(triangles, "value").select(
        *TRIANGLE_NODE_COLUMNS, "since", "until"
    )


def _intersect_periods(df: DataFrame, periods_expr: str) -> DataFrame:
    """Intersect each row's ``(since, until)`` with the intervals in ``periods_expr``, returning one row per overlap."""
    overlap = {
        "since": F.greatest("since", "other.since"),
        "until": F.least("until", "other.until"),
    }
    return (
        df.withColumn("other", F.explode(F.expr(periods_expr)))
        .withColumns(overlap)
        .where("since <= until")
    )


def _triangles_at_peaks(periods: DataFrame) -> DataFrame:
    """Return ``(peak, a, b, c, since)`` for each triangle at every peak of its anchor at which it is active."""
    events = periods.selectExpr(
        *TRIANGLE_NODE_COLUMNS,
        "since",
        "stack(2, since, false, until, true) AS (at, lapses)",
    )
    anchor_window = Window.partitionBy("a").orderBy("at", "lapses", "b", "c")
    flagged = events.withColumn(
        "ends_peak", F.col("lapses") & ~F.lag("lapses").over(anchor_window)
    )
    peak_counts = flagged.withColumn(
        "n_peaks", F.count_if("ends_peak").over(anchor_window)
    )
    peak_ranges = peak_counts.groupBy(*TRIANGLE_NODE_COLUMNS, "since").agg(
        F.min("n_peaks").alias("first"), F.max("n_peaks").alias("end")
    )
    return peak_ranges.selectExpr(
        "explode(sequence(first, end - 1)) AS peak", *TRIANGLE_NODE_COLUMNS, "since"
    )


def _deduplicate_cliques(cliques: DataFrame) -> DataFrame:
    """Return one ``(members, a, peak)`` row per clique, dropping any that equal another clique minus its anchor."""
    subcliques = cliques.selectExpr(
        "array_remove(members, a) AS members", "true AS is_covered"
    )
    by_members = union([cliques, subcliques.where("size(members) >= 3")]).groupBy(
        "members"
    )
    deduplicated = by_members.agg(
        F.min("a").alias("a"),
        F.min("peak").alias("peak"),
        F.count("is_covered").alias("n_covers"),
    )
    return deduplicated.where("n_covers = 0").drop("n_covers")


def _filter_maximal_cliques(cliques: SizedFrame) -> DataFrame:
    """Drop cliques contained in another, joining each only on its edge that occurs in the fewest larger cliques."""
    join_keys = ["src", "dst", "size"]
    edges = _explode_member_pairs(cliques.df.select("members")).withColumn(
        "size", F.size("members")
    )
    n_larger = F.expr(
        "sum(count) OVER (PARTITION BY src, dst ORDER BY size DESC) - count"
    )
    edge_counts = stage_counts(
        edges.groupBy(*join_keys).count().withColumn("n_larger", n_larger), "count"
    )
    with_counts = lookup(
        edges,
        edge_counts,
        join_keys,
        hot=find_hot_keys(edge_counts.select(*join_keys, "count"), "count"),
    )
    rarest_edges = with_counts.groupBy("members").agg(
        F.min(F.struct("n_larger", "src", "dst")).alias("edge")
    )
    candidates = stage(
        rarest_edges.where("edge.n_larger > 0").selectExpr(
            "edge.src", "edge.dst", "members AS suspect"
        )
    )
    candidate_pairs = lookup(edges, candidates, ["src", "dst"]).where(
        "size > size(suspect)"
    )
    non_maximal = (
        candidate_pairs.where("size(array_except(suspect, members)) = 0")
        .selectExpr("suspect AS members")
        .distinct()
    )
    return lookup(cliques.df, stage(non_maximal), ["members"], "left_anti", NO_SKEW)


def _explode_member_pairs(cliques: DataFrame) -> DataFrame:
    """Explode each clique into one row per edge ``(src, dst)``."""
    return (
        cliques.withColumn("src", F.explode("members"))
        .withColumn("dst", F.explode("members"))
        .where("src < dst")
    )
