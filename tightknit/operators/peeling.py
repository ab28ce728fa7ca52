"""Graph peeling: iteratively remove sparsely connected nodes in batches."""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tightknit.functions.numbers import total
from tightknit.operators.cells import cells_holding, count_cells
from tightknit.operators.graph import Graph
from tightknit.operators.triangles import triangles
from tightknit.plans.joins import (
    NO_SKEW,
    attach,
    fits_broadcast,
    find_hot_keys,
    lookup,
    stage_counts,
    union,
)
from tightknit.plans.staging import (
    SizedFrame,
    measure_table,
    release_staged_tables,
    stage,
)


class _Triangles(NamedTuple):
    """The remaining triangles (``cells``) and their per-node ``counts`` as ``(id, n_cells)``.

    Once the counts are small enough to broadcast, ``cells`` may still contain triangles of removed nodes.
    """

    cells: SizedFrame
    counts: SizedFrame

    @classmethod
    def of(cls, cells: DataFrame) -> _Triangles:
        staged = stage(cells)
        return cls.counted(staged, count_cells(staged.df))

    @classmethod
    def counted(cls, cells: SizedFrame, counts: DataFrame) -> _Triangles:
        return cls(cells, stage_counts(counts, "n_cells", fewest=F.min("n_cells")))

    @property
    def n_left(self) -> int:
        return (self.counts.metrics["total"] or 0) // 3

    @property
    def density(self) -> Fraction:
        return Fraction(self.n_left, max(self.counts.n_rows, 1))

    def trimmed(self, threshold_fn: Callable[[_Triangles], int]) -> _Triangles:
        """Drop nodes until none is below the triangle count threshold, which is recomputed on each iteration."""
        remaining = self
        while remaining.n_left and remaining.counts.metrics["fewest"] < threshold_fn(
            remaining
        ):
            previous, remaining = remaining, remaining.without_items_below(
                threshold_fn(remaining)
            )
            release_staged_tables(
                *[table for table in previous if table is not remaining.cells]
            )
        return remaining

    def without_items_below(self, threshold: int) -> _Triangles:
        """Drop all nodes in fewer than ``threshold`` triangles, along with their triangles, in a single pass."""
        cells = self.cells.df
        is_below_threshold = F.col("n_cells") < threshold
        if not fits_broadcast(self.counts):
            removed_nodes = measure_table(
                self.counts.df.where(is_below_threshold).select("id")
            )
            if fits_broadcast(removed_nodes):
                return self._without_few(removed_nodes)
        retained_nodes = self.counts.where(~is_below_threshold).select("id")
        remaining = attach(
            cells,
            retained_nodes,
            cells.columns,
            "left_semi",
            hot=find_hot_keys(self.counts, "n_cells"),
        )
        if fits_broadcast(retained_nodes) and 4 * self.n_left > self.cells.n_rows:
            return _Triangles.counted(self.cells, count_cells(remaining))
        return _Triangles.of(remaining)

    def _without_few(self, removed_nodes: SizedFrame) -> _Triangles:
        """Drop a small set of nodes and update the counts incrementally.

        Late iterations drop only a few of many nodes. Subtracting their triangles avoids shuffling either large table.
        """
        cells = self.cells.df
        decrements = stage(
            count_cells(cells_holding(cells, removed_nodes)).withColumnRenamed(
                "n_cells", "n_lost"
            )
        )
        counts = lookup(self.counts.df, decrements, ["id"], "left", NO_SKEW)
        counts = counts.selectExpr(
            "id", "n_cells - coalesce(n_lost, 0) AS n_cells"
        ).where("n_cells > 0")
        return _Triangles.counted(
            stage(attach(cells, removed_nodes, cells.columns, "left_anti")), counts
        )


def approximate_densest_triangle_subgraph(
    graph: Graph, slack: float = 0.1
) -> DataFrame:
    """Return ``(id, n_triangles)`` for a node set with at least 1 / (3 + 3 * slack) of the maximum triangle density.

    Density is triangles per node. Each iteration drops the nodes that are not well above the average, so the number
    of iterations is logarithmic (Tsourakakis, 2015). The densest intermediate set is then trimmed until no single
    node removal increases its density.
    """
    best = remaining = _Triangles.of(triangles(graph))
    while remaining.n_left:
        threshold = math.floor(3 * (1 + Fraction(slack)) * best.density) + 1
        remaining = remaining.without_items_below(threshold)
        best = max(best, remaining, key=lambda candidate: candidate.density)
    best = best.trimmed(lambda subgraph: math.ceil(subgraph.density))
    return best.counts.df.selectExpr("id", "n_cells AS n_triangles")


def compute_peeling_layers(graph: Graph) -> DataFrame:
    """Return ``(id, layer, n_later)`` by repeatedly removing all nodes with at most 1.5 times the mean degree.

    Each layer removes at least a third of the remaining nodes. ``n_later`` counts the neighbours that follow a node
    when ordered by layer, degree and id, which is its out-degree if edges were oriented in that order.
    """
    edges = graph.edges
    nodes = graph.degrees.bounding(graph.degrees.df.withColumn("left", F.col("degree")))
    layers = []
    while True:
        is_removed = F.col("left") <= 3 * edges.n_rows // max(nodes.n_rows, 1)
        layers.append(
            nodes.df.where(is_removed).select(
                "id", "degree", F.lit(len(layers) + 1).alias("layer")
            )
        )
        if (nodes.metrics["largest"] or 0) * nodes.n_rows <= 3 * edges.n_rows:
            break
        retained_nodes = nodes.where(~is_removed)
        edges = stage(
            graph.attach(
                edges.df, retained_nodes.select("id"), "src", "dst", how="left_semi"
            )
        )
        endpoints = edges.df.selectExpr("explode(array(src, dst)) AS id", "1 AS n")
        counts = (
            union([retained_nodes.df, endpoints])
            .groupBy("id")
            .agg(F.max("degree").alias("degree"), total("n").alias("left"))
        )
        nodes = stage(counts, largest=F.max("left"))

    node_layers = stage(union(layers))
    earlier_endpoints = graph.attach(
        graph.edges.df, node_layers, "src", "dst"
    ).selectExpr(
        "if(src_layer < dst_layer OR (src_layer = dst_layer AND src_degree <= dst_degree), src, dst) AS id",
        "1 AS n",
    )
    by_node = union([node_layers.df, earlier_endpoints]).groupBy("id")
    return by_node.agg(F.max("layer").alias("layer"), total("n").alias("n_later"))
