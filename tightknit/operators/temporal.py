"""Temporal analysis of edge, triangle and clique formation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tightknit.functions.times import utc_month, micros_to_days
from tightknit.operators.cliques import clique_values
from tightknit.operators.graph import Graph, normalize_edges
from tightknit.operators.triangles import triangles_with_edge_values
from tightknit.plans.joins import union


def build_temporal_graph(df: DataFrame, timestamp_col: str) -> Graph:
    """Build a graph with each edge's earliest timestamp, in microseconds, as ``value``. Null timestamps are dropped."""
    timestamped_edges = normalize_edges(
        df.where(F.col(timestamp_col).isNotNull()),
        F.unix_micros(timestamp_col).alias("value"),
    )
    return Graph(
        timestamped_edges.groupBy("src", "dst").agg(F.min("value").alias("value"))
    )


def closure_delays(graph: Graph) -> DataFrame:
    """Compute a histogram of the delay between each triangle's second and third edge.

    Returns ``(delay_days, n_triangles, cumulative_share)``.
    """
    delay = F.expr(
        "greatest(ab, ac, bc) - greatest(least(ab, ac), least(ab, bc), least(ac, bc))"
    )
    histogram = (
        triangles_with_edge_values(graph)
        .groupBy(micros_to_days(delay).alias("delay_days"))
        .agg(F.count("*").alias("n_triangles"))
    )
    # There is only one row per day of delay, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("delay_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    triangle_count = F.sum("n_triangles")
    return histogram.withColumn(
        "cumulative_share",
        triangle_count.over(cumulative_window) / triangle_count.over(total_window),
    )


def clique_growth(graph: Graph, max_size: int = 4) -> DataFrame:
    """Return monthly clique counts as ``(month_start, k, n_new, n_total)`` for k from 2 to ``max_size``.

    A clique's formation time is the timestamp of its latest edge.
    """
    sizes = range(2, max_size + 1)
    formation_times = union(
        [
            graph.edges.df.selectExpr("2 AS k", "value"),
            clique_values(graph, sizes[1:], F.greatest),
        ]
    )
    counts = [
        F.struct(F.lit(k).alias("k"), F.count_if(F.col("k") == k).alias("n_new"))
        for k in sizes
    ]
    return (
        formation_times.groupBy(
            utc_month(F.timestamp_micros("value")).alias("month_start")
        )
        .agg(F.array(*counts).alias("counts"))
        .select("month_start", F.inline("counts"))
        .withColumn(
            "n_total",
            F.sum("n_new").over(Window.partitionBy("k").orderBy("month_start")),
        )
    )
