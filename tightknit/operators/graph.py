"""Build a simple undirected graph from raw edge rows, with derived views shared by the other operators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tightknit.functions.arrays import once, lookup_by_id
from tightknit.functions.edges import arcs, explode_both_directions, sorted_endpoints
from tightknit.functions.nodes import degree_order, node
from tightknit.plans.joins import (
    NO_SKEW,
    HotKeys,
    attach,
    split_by_frequency,
    fits_broadcast,
    find_hot_keys,
    lookup,
    stage_if_shuffled,
    repartition_for_compute,
    stage_counts,
)
from tightknit.plans.pairing import pairs_within
from tightknit.plans.sieve import PairPredicate, apply_bloom_filter
from tightknit.plans.staging import SizedFrame, stage
from tightknit.settings import BLOCK_SIZE

# Above this many higher neighbours, enumerating a node's cliques can be too much work for one task.
DENSE_LIST = 128

# With fewer pairs of higher neighbours per edge than this, a Bloom filter costs more than shuffling the pairs.
_MIN_PAIRS_FOR_PREFILTER = 12


def normalize_edges(rows: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Drop self-loops and rows with null endpoints, and put the lower id in ``src``. Duplicates are kept."""
    return rows.where("src <> dst").select(*sorted_endpoints(), *extra_cols)


def simplify_edges(rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to one row per undirected edge, with ``src < dst``, dropping null endpoints and self-loops."""
    return normalize_edges(rows, *scope).distinct()


def node_degrees(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return ``(id, degree)`` for each node in the edge table of a simple graph."""
    endpoints = edges.select(*scope, F.explode(F.array("src", "dst")).alias("id"))
    return endpoints.groupBy(*scope, "id").agg(F.count("*").alias("degree"))


def edges_from_groups(rows: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Return edges ``(src, dst, n_groups)`` between members that share a group, with ``src < dst``."""
    pairs = pairs_within(
        rows.dropna(subset=[group_col, member_col]), [group_col], member_col
    )
    return pairs.groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(
        F.count("*").alias("n_groups")
    )


def orient_edges(edges: Graph | DataFrame) -> DataFrame:
    """Orient each edge of a graph or simple edge table by degree order, as the node structs ``(lo, hi)``.

    A node's higher neighbours all have at least its degree, so with m edges even the largest hub has at most
    sqrt(2m) of them. This bound makes it safe to collect them into an array.
    """
    graph = edges if isinstance(edges, Graph) else Graph(edges)
    return _orient_tagged_edges(
        graph, graph.attach(graph.edges.df, graph.degrees, "src", "dst")
    )


def orient_edges_by_broadcast(graph: Graph) -> DataFrame:
    """Like ``orient_edges``, but ``lo`` contains only ``id``, which lets most edges skip both shuffles.

    The highest degrees are broadcast. An edge with exactly one such endpoint is oriented towards it without
    looking up the degree of the other endpoint.
    """
    high_degrees, low_degrees = (
        (None, None)
        if fits_broadcast(graph.degrees)
        else split_by_frequency(graph.degrees, "degree")
    )
    if high_degrees and high_degrees.n_rows:
        joined = attach(
            graph.edges.df, high_degrees, ["src", "dst"], "left", graph.scope
        )
        is_matched = F.expr("src_degree IS NOT NULL OR dst_degree IS NOT NULL")
        degree_cols = ["src_degree", "dst_degree"]
        low_degree_edges = graph.attach(
            joined.where(~is_matched).drop(*degree_cols), low_degrees, "src", "dst"
        )
        oriented = _orient_tagged_edges(
            graph,
            joined.where(is_matched)
            .fillna(0, degree_cols)
            .unionByName(low_degree_edges),
        )
    else:
        oriented = orient_edges(graph)
    return oriented.withColumn("lo", F.struct("lo.id"))


def _orient_tagged_edges(graph: Graph, edges_with_degrees: DataFrame) -> DataFrame:
    src = node("src", "src_degree")
    dst = node("dst", "dst_degree")
    is_forward = degree_order(src, dst)
    return edges_with_degrees.select(
        *[column for column in graph.edges.df.columns if column not in ("src", "dst")],
        F.when(is_forward, src).otherwise(dst).alias("lo"),
        F.when(is_forward, dst).otherwise(src).alias("hi"),
    )


@dataclass(frozen=True)
class HigherNeighborLists:
    """Adjacency lists ``(id, nbrs)`` holding the ids of each node's higher neighbours, in degree order.

    If edges have a ``value``, the array ``values`` is aligned with ``nbrs``. ``hubs`` holds the nodes whose
    lookups need salting; if it is None they are detected by sampling.
    """

    table: SizedFrame
    scope: tuple[str, ...] = ()
    hubs: HotKeys | None = None

    @classmethod
    def collect(
        cls,
        oriented: DataFrame,
        scope: Sequence[str] = (),
        hubs: HotKeys | None = None,
        n_edges: int | None = None,
    ) -> HigherNeighborLists:
        """Stage adjacency lists from ``(lo, hi)`` edges. Given ``n_edges``, write enough files to use all cores."""
        fields = ["hi.degree", "hi.id"]
        array_exprs = ["entries.id AS nbrs"]
        if "value" in oriented.columns:
            fields.append("value")
            array_exprs.append("entries.value AS values")
        entries = oriented.select(
            *scope, F.col("lo.id").alias("id"), F.struct(*fields).alias("entry")
        )
        if n_edges is not None:
            entries = repartition_for_compute(entries, *scope, "id", n_rows=n_edges)
        adjacency_lists = (
            entries.groupBy(*scope, "id")
            .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
            .selectExpr(*scope, "id", *array_exprs)
        )
        size = F.size("nbrs").cast("bigint")
        table = stage(
            adjacency_lists,
            longest=F.max(size),
            n_edges=F.sum(size),
            n_pairs=F.sum(size * (size - 1) / 2),
        )
        return cls(table, tuple(scope), hubs)

    def sifted(self, branches: DataFrame, min_candidates: int = 1) -> DataFrame:
        """Use a Bloom filter to prune most ``cands`` that are not adjacent to a branch's ``id`` before ``join``.

        Expects one branch per edge. Branches left with fewer than ``min_candidates`` may be dropped, and
        ``cand_values`` stays aligned with ``cands``. This is a no-op if the lists are broadcast or short.
        """
        n_edges, n_pairs = (
            self.table.metrics.get(name) or 0 for name in ("n_edges", "n_pairs")
        )
        if fits_broadcast(self.table) or n_pairs <= _MIN_PAIRS_FOR_PREFILTER * n_edges:
            return branches

        def prune(rows: DataFrame, may_be_adjacent: PairPredicate) -> DataFrame:
            rows = rows.withColumn(
                "likely", once(F.filter("cands", may_be_adjacent))
            ).where(F.size("likely") >= min_candidates)
            if "cand_values" in rows.columns:
                values = F.transform(
                    "likely",
                    lambda node_id: lookup_by_id(node_id, "cands", "cand_values"),
                )
                rows = rows.withColumn("cand_values", values)
            return rows.withColumn("cands", F.col("likely"))

        return apply_bloom_filter(
            branches,
            "id",
            self.table.df.selectExpr("id", "explode(nbrs) AS nbr"),
            n_edges,
            prune,
        )

    def join(self, branches: DataFrame) -> DataFrame:
        """Join each row ``(id, cands)`` to the adjacency list of its ``id``.

        A shuffle join already redistributes the search. With a broadcast join, a dense neighbourhood would stay in
        the task that read it, so it is repartitioned explicitly.
        """
        if (
            fits_broadcast(self.table)
            and (self.table.metrics["longest"] or 0) > DENSE_LIST
        ):
            branches = repartition_for_compute(branches, "id", "cands")
        return lookup(branches, self.table, [*self.scope, "id"], hot=self.hubs)


class Graph:
    """A simple undirected graph. Each view is staged on first use and then reused.

    ``edges`` must hold each edge once, with ``src < dst``; use ``from_rows`` for anything else. It may have a
    ``value`` column, such as a weight or a timestamp. ``scope`` names the columns that identify separate graphs in
    one table, so that one job handles all of them; the counting operators in ``cliques`` and ``triangles`` support
    it, and the others expect a single graph. Pass ``degrees`` if they have already been computed.
    """

    def __init__(
        self,
        edges: DataFrame | SizedFrame,
        scope: Sequence[str] = (),
        degrees: SizedFrame | None = None,
    ):
        self.edges = edges if isinstance(edges, SizedFrame) else stage(edges)
        self.scope = tuple(scope)
        self._degrees = degrees
        self._shard_size = BLOCK_SIZE.get(self.spark)

    @classmethod
    def from_rows(cls, rows: DataFrame, scope: Sequence[str] = ()) -> Graph:
        """Build a graph from raw ``(src, dst)`` rows."""
        return cls(simplify_edges(rows, scope), scope)

    @property
    def spark(self) -> SparkSession:
        return self.edges.df.sparkSession

    @cached_property
    def degrees(self) -> SizedFrame:
        """Node degrees as ``(id, degree)``."""
        return self._degrees or stage_counts(
            node_degrees(self.edges.df, self.scope), "degree"
        )

    @cached_property
    def hubs(self) -> HotKeys:
        """The few nodes whose edges would overload a shuffle partition."""
        return find_hot_keys(self.degrees, "degree")

    @cached_property
    def higher(self) -> HigherNeighborLists:
        """Adjacency lists of each node's higher neighbours."""
        return HigherNeighborLists.collect(
            orient_edges_by_broadcast(self), self.scope, self.hubs, self.edges.n_rows
        )

    @cached_property
    def degree_arcs(self) -> DataFrame:
        """``(id, nbr, degree, nbr_degree)`` for both directions of every edge."""
        edges_with_degrees = stage_if_shuffled(
            self.attach(self.edges.df, self.degrees, "src", "dst"), self.degrees
        )
        endpoint_cols = {"id": ("src", "dst"), "nbr": ("dst", "src")}
        degree_cols = {
            "degree": ("src_degree", "dst_degree"),
            "nbr_degree": ("dst_degree", "src_degree"),
        }
        return edges_with_degrees.select(
            *self.scope, explode_both_directions(**endpoint_cols, **degree_cols)
        )

    def adjacency(self, nodes: DataFrame) -> SizedFrame:
        """Return bounded, sorted, hash-sharded adjacency lists ``(id, shard, nbrs)`` for the nodes ``(id, degree)``."""
        rows = self.lookup(
            self.arcs(), stage(nodes.select(*self.scope, "id", "degree").distinct())
        )
        shard = F.pmod(F.xxhash64("nbr"), self.n_shards()).alias("shard")
        return stage(
            rows.groupBy(*self.scope, "id", shard).agg(
                F.sort_array(F.collect_list("nbr")).alias("nbrs")
            )
        )

    def n_shards(self) -> Column:
        """Return the number of shards that ``adjacency`` uses for a node, based on its ``degree``."""
        return F.ceil(F.col("degree") / self._shard_size)

    def with_neighbors(self, rows: DataFrame) -> DataFrame:
        """Replicate each row ``(id, degree)`` per shard of that node, adding the shard's neighbours as ``nbrs``."""
        shards = rows.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), self.n_shards() - 1))
        )
        return lookup(shards, self.adjacency(rows), [*self.scope, "id", "shard"]).drop(
            "shard"
        )

    def arcs(self) -> DataFrame:
        """Return ``(id, nbr)`` for both directions of every edge."""
        return self.edges.df.select("*", arcs()).drop("src", "dst")

    def lookup(
        self, rows: DataFrame, table: SizedFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows derived from this graph's edges to a per-node table on ``id``, salting the hubs."""
        return lookup(rows, table, [*self.scope, "id"], how, self.hubs)

    def match_edges(self, pairs: DataFrame, how: str) -> DataFrame:
        """Join pairs ``(src, dst)`` generated from common neighbours to the edges. Only hub pairs can be hot keys."""
        hot_keys = (
            NO_SKEW if fits_broadcast(self.edges) else self.hubs.at_all("src", "dst")
        )
        return lookup(
            pairs, self.edges.select("src", "dst"), ["src", "dst"], how, hot_keys
        )

    def attach(
        self, rows: DataFrame, table: SizedFrame, *id_cols: str, how: str = "inner"
    ) -> DataFrame:
        """Like ``lookup``, for several id columns. The table's column ``x`` is added as ``<id_col>_x``."""
        return attach(rows, table, id_cols, how, self.scope, self.hubs)
