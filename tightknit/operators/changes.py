"""Edge additions and removals, and their effect on triangles and cliques."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tightknit.functions.arrays import once
from tightknit.functions.edges import arcs, change_rejection_reason, sorted_endpoints
from tightknit.operators.cliques import validate_sizes, clique_counts
from tightknit.operators.graph import (
    Graph,
    HigherNeighborLists,
    orient_edges_by_broadcast,
    normalize_edges,
)
from tightknit.operators.overlap import induced_edges
from tightknit.operators.triangles import (
    TRIANGLE_NODE_COLUMNS,
    TRIANGLE_EDGE_COLUMNS,
    triangles_with_edge_values,
)
from tightknit.plans.joins import (
    NO_SKEW,
    attach,
    fits_broadcast,
    find_hot_keys,
    lookup,
    repartition_for_compute,
    stage_counts,
    union,
)
from tightknit.plans.sieve import PairPredicate, bloom_filter_edges, apply_bloom_filter
from tightknit.plans.staging import SizedFrame, measure_table, stage

# An edge's change type in a batch, which is also the count delta for a clique containing that edge.
UNCHANGED, ADDED, REMOVED = 0, 1, -1

# Once a batch changes 1 / BULK_RATIO of the edges, searching the whole graph is cheaper than searching per edge.
BULK_RATIO = 4

# The state of an edge. Removed edges are kept as tombstones so that an older, late-arriving add cannot restore them.
EDGE_STATE_SCHEMA = (
    "src bigint, dst bigint, changed_at timestamp, change_id bigint, present boolean"
)


def initial_states(edges: DataFrame) -> DataFrame:
    """Convert simple edges to initial states that any change overrides."""
    return edges.selectExpr(
        "src",
        "dst",
        "CAST(NULL AS timestamp) AS changed_at",
        "CAST(NULL AS bigint) AS change_id",
        "true AS present",
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each edge by ``changed_at``, breaking ties by the higher ``change_id``."""
    version = F.max(F.struct("changed_at", "change_id", "present")).alias("version")
    return states.groupBy("src", "dst").agg(version).select("src", "dst", "version.*")


def present_edges(states: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` for edges whose latest state is present. Only edges that have changed are deduplicated."""
    latest_changes = stage(latest_states(states.where("change_id IS NOT NULL")))
    initial = states.where("change_id IS NULL")
    unchanged = lookup(
        initial,
        latest_changes.select("src", "dst"),
        ["src", "dst"],
        "left_anti",
        NO_SKEW,
    )
    return unchanged.unionByName(latest_changes.df.where("present")).select(
        "src", "dst"
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest state of each edge in a change feed, ignoring rows with a ``change_rejection_reason``."""
    present = (F.col("op") == "add").alias("present")
    return latest_states(
        normalize_edges(
            changes.where(change_rejection_reason().isNull()),
            "changed_at",
            "change_id",
            present,
        )
    )


def effective_changes(
    stored_states: DataFrame, latest_changes: SizedFrame
) -> DataFrame:
    """Return ``(src, dst, value)``, with ADDED or REMOVED, for the changes that actually add or remove an edge.

    ``stored_states`` holds the previous states and does not need to be deduplicated.
    """
    if fits_broadcast(latest_changes):
        matched_states = lookup(
            stored_states,
            latest_changes.select("src", "dst"),
            ["src", "dst"],
            "left_semi",
            NO_SKEW,
        )
    else:
        # Bloom filter false positives are harmless: a stored edge with no incoming change keeps its state.
        matched_states = bloom_filter_edges(stored_states, latest_changes)
    version = F.struct("changed_at", "change_id", "present")
    return (
        union([matched_states.withColumn("is_stored", F.lit(True)), latest_changes.df])
        .groupBy("src", "dst")
        .agg(
            F.max(F.when(F.col("is_stored"), version)).alias("before"),
            F.max(version).alias("after"),
        )
        .where("after.present <> coalesce(before.present, false)")
        .select(
            "src",
            "dst",
            F.when(F.col("after.present"), ADDED).otherwise(REMOVED).alias("value"),
        )
    )


def find_changed_triangles(
    changed: SizedFrame, unchanged: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the triangles ``(a, b, c, ab, ac, bc)`` that a batch adds or removes, with each edge's ``value``.

    Both ``changed`` and ``unchanged`` edges have a ``value`` struct whose ``move`` field holds the change type. Each
    triangle is found once, from its smallest changed edge ``(a, b)``, by checking the neighbours of that edge's
    lower-degree endpoint. Unchanged edges are only scanned, and a hub's edges are not materialized unless a changed
    edge connects it to another hub.
    """
    edges = changed.df.unionByName(unchanged)
    node_keys = [*scope, "id"]
    directed_edges = edges.select(*scope, "value", arcs())
    affected_nodes = stage(
        changed.df.select(
            *scope, F.explode(F.array("src", "dst")).alias("id")
        ).distinct()
    )
    degrees = (
        lookup(directed_edges, affected_nodes, node_keys, "left_semi")
        .groupBy(*node_keys)
        .agg(F.count("*").alias("degree"))
    )
    degrees = stage_counts(degrees, "degree")
    hubs = find_hot_keys(degrees, "degree")
    seed_edges = attach(
        changed.df, degrees, ["src", "dst"], scope=scope, hot=hubs
    ).selectExpr(
        *scope,
        "if(src_degree <= dst_degree, src, dst) AS id",
        "if(src_degree <= dst_degree, dst, src) AS b",
        "value AS ab",
    )
    wedges = lookup(directed_edges, changed.bounding(seed_edges), node_keys, hot=hubs)
    wedges = wedges.withColumnsRenamed({"id": "a", "nbr": "c", "value": "ac"})
    wedges = stage(
        wedges.where(is_eligible_edge("a", "c", "ac.move")).select(
            "*", *sorted_endpoints("b", "c")
        )
    )
    triangles = lookup(
        edges.withColumnRenamed("value", "bc"),
        wedges,
        [*scope, "src", "dst"],
        hot=NO_SKEW,
    )
    return triangles.where(is_eligible_edge("b", "c", "bc.move")).drop("src", "dst")


def find_changed_triangles_bulk(
    edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the same rows as ``find_changed_triangles`` by enumerating all triangles in the graph.

    ``edges`` holds both changed and unchanged edges. Degree ordering visits each triangle once, and whole adjacency
    lists are shuffled instead of one row per wedge.
    """
    return _orient_by_min_changed_edge(
        triangles_with_edge_values(Graph(edges, scope)), scope
    )


def _orient_by_min_changed_edge(
    triangles: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the added or removed triangles, oriented so that ``(a, b)`` is their smallest changed edge."""
    orientations = triangles.selectExpr(
        *scope,
        "stack(3, a, b, c, ab, ac, bc, a, c, b, ac, ab, bc, b, c, a, bc, ab, ac) AS (a, b, c, ab, ac, bc)",
    )
    is_min_edge = is_eligible_edge("a", "c", "ac.move") & is_eligible_edge(
        "b", "c", "bc.move"
    )
    return orientations.where((F.col("ab.move") != UNCHANGED) & is_min_edge)


class _UnionGraph(Graph):
    """The union of the edges before and after ``effective_changes``, with change types as adjacency list values.

    A removed edge appears twice. Its rows are merged in the shuffle that builds the lists, which avoids a join.
    """

    def __init__(self, edges: DataFrame, changed: SizedFrame):
        deltas = changed.df.selectExpr("src", "dst", "tinyint(value) AS value")
        super().__init__(
            measure_table(
                edges.selectExpr("src", "dst", f"tinyint({UNCHANGED}) AS value").union(
                    deltas
                )
            )
        )
        self.n_changed = changed.n_rows

    @cached_property
    def higher(self) -> HigherNeighborLists:
        entries = orient_edges_by_broadcast(self).selectExpr(
            "lo.id", "hi.id AS nbr", "hi.degree", "value"
        )
        entries = repartition_for_compute(
            entries, "id", n_rows=self.edges.n_rows
        ).groupBy("id", "nbr", "degree")
        merged = entries.agg(F.expr("tinyint(sum(value)) AS value"))
        oriented = merged.selectExpr(
            "struct(id) AS lo", "struct(nbr AS id, degree) AS hi", "value"
        )
        return HigherNeighborLists.collect(oriented, hubs=self.hubs)

    def changed_triangles(self) -> DataFrame:
        """Return the same rows as ``find_changed_triangles``, shuffling only candidates that may have a changed edge."""

        def filter_candidates(
            df: DataFrame, might_be_changed: PairPredicate
        ) -> DataFrame:
            def might_have_changed_edge(entry: Column) -> Column:
                return (
                    (F.col("ab") != UNCHANGED)
                    | (entry["cand_values"] != UNCHANGED)
                    | might_be_changed(entry["cands"])
                )

            df = df.withColumn(
                "kept",
                once(
                    F.filter(
                        F.arrays_zip("cands", "cand_values"), might_have_changed_edge
                    )
                ),
            )
            return df.where("size(kept) > 0").withColumns(
                {name: F.col("kept")[name] for name in ("cands", "cand_values")}
            )

        entries = self.higher.table.df.selectExpr(
            "id", "inline(arrays_zip(nbrs, values)) AS (nbr, value)"
        )
        deltas = entries.where(F.col("value") != UNCHANGED)
        triangles = triangles_with_edge_values(
            self,
            lambda branches: apply_bloom_filter(
                branches, "id", deltas, self.n_changed, filter_candidates
            ),
        )
        change_exprs = [
            f"struct(int({edge_col}) AS move) AS {edge_col}"
            for edge_col in TRIANGLE_EDGE_COLUMNS
        ]
        return _orient_by_min_changed_edge(
            triangles.selectExpr(*TRIANGLE_NODE_COLUMNS, *change_exprs)
        )


def clique_changes(
    edges: DataFrame, changed: SizedFrame, sizes: Iterable[int]
) -> DataFrame:
    """Return ``(k, n_lost, n_gained)`` from applying ``effective_changes`` to simple edges; no row if both are 0.

    A k-clique containing a changed edge corresponds to a (k - 2)-clique among the third nodes of that edge's triangles.
    If the changes exceed the broadcast limit, adjacency lists are built once to avoid shuffling all edges at each step.
    """
    sizes, seed_keys = validate_sizes(sizes), ["a", "b", "move"]
    deltas, unchanged = split_changed_edges(edges, changed)
    graph = None if fits_broadcast(changed) else _UnionGraph(edges, changed)
    triangles = (
        graph.changed_triangles()
        if graph
        else find_changed_triangles(deltas, unchanged)
    )
    common_neighbors = stage(triangles.selectExpr("a", "b", "ab.move", "c AS id"))
    partial_counts = [
        common_neighbors.df.selectExpr("3 AS k", "move", "1L AS n_cliques")
    ]
    if sizes[-1] > 3:
        if not graph:
            nodes = stage(common_neighbors.df.select("id").distinct())
            graph = Graph(
                attach(
                    deltas.df.unionByName(unchanged).drop("value"),
                    nodes,
                    ["src", "dst"],
                    "left_semi",
                )
            )
        subgraph_edges = lookup(
            stage(induced_edges(graph, common_neighbors, seed_keys)).df,
            deltas,
            ["src", "dst"],
            "left",
        )
        is_eligible = F.isnull("value") | is_eligible_edge("src", "dst", "value.move")
        subgraph_edges = subgraph_edges.withColumn("ab", F.struct("move")).where(
            is_eligible
        )
        partial_counts.append(
            subgraph_edges.selectExpr("4 AS k", "move", "1L AS n_cliques")
        )
        if subclique_sizes := [k - 2 for k in sizes if k > 4]:
            counts = clique_counts(
                Graph(subgraph_edges.select(*seed_keys, "src", "dst"), seed_keys),
                subclique_sizes,
            )
            partial_counts.append(counts.selectExpr("k + 2 AS k", "move", "n_cliques"))
    change_types = {"n_lost": REMOVED, "n_gained": ADDED}
    sums = [
        F.expr(f"sum(if(move = {change_type}, n_cliques, 0)) AS {name}")
        for name, change_type in change_types.items()
    ]
    return union(partial_counts).where(F.col("k").isin(sizes)).groupBy("k").agg(*sums)


def split_changed_edges(
    edges: DataFrame, changed: SizedFrame
) -> tuple[SizedFrame, DataFrame]:
    """Return the ``effective_changes`` and the unchanged edges in the schema ``find_changed_triangles`` expects."""
    unchanged = lookup(
        edges.select("src", "dst"),
        changed.select("src", "dst"),
        ["src", "dst"],
        "left_anti",
        NO_SKEW,
    )
    deltas = changed.select(
        "src", "dst", F.struct(F.col("value").alias("move")).alias("value")
    )
    return deltas, unchanged.withColumn(
        "value", F.struct(F.lit(UNCHANGED).alias("move"))
    )


def is_eligible_edge(src_col: str, dst_col: str, change_col: str) -> Column:
    """Check whether an edge can belong to a clique found from the seed edge ``(a, b)``.

    The edge must either be unchanged, or have the same change type as the seed edge and sort after it.
    """
    sorts_after_seed = F.struct(*sorted_endpoints(src_col, dst_col)) > F.struct(
        *sorted_endpoints("a", "b")
    )
    return (F.col(change_col) == UNCHANGED) | (
        (F.col(change_col) == F.col("ab.move")) & sorts_after_seed
    )
