"""Streaming jobs, run as backfills over the stored tables.

Each job replays its table in ``n_batches`` batches, stopping and resuming between them, and returns the final
result. To consume a live stream instead, call ``start`` on the job's class in ``tightknit.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tightknit.sources.outputs import OutputWriter
from tightknit.sources.tables import read_table
from tightknit.streaming.edges import NodeDegrees
from tightknit.streaming.feed import replay_feed
from tightknit.streaming.lists import AnchorSubgraphs, PairCounts
from tightknit.streaming.triangles import (
    NewTriangles,
    TriangleCounts,
    TriangleEstimate,
    WeeklyTriangles,
)


def stream_neighbor_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Expand incoming neighbour lists into pairs and maintain a running count per candidate pair."""
    job = PairCounts(
        spark, OutputWriter(spark, output_dir, "stream_neighbor_pairs").folder
    )
    return replay_feed(
        job, read_table(spark, data_dir, "neighbor_lists"), "list_id", n_batches
    )


def stream_scatter_edges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Explode incoming edges by anchor and maintain a deduplicated subgraph for each anchor."""
    job = AnchorSubgraphs(
        spark, OutputWriter(spark, output_dir, "stream_scatter_edges").folder
    )
    return replay_feed(
        job, read_table(spark, data_dir, "pair_anchors"), "record_id", n_batches
    )


def stream_node_degrees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Deduplicate a stream of contacts and incrementally update each node's degree."""
    job = NodeDegrees(
        spark, OutputWriter(spark, output_dir, "stream_node_degrees").folder
    )
    return replay_feed(
        job, read_table(spark, data_dir, "edge_log"), "loaded_at", n_batches
    )


def stream_triangles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Emit each triangle once, when its last edge arrives."""
    job = NewTriangles(
        spark, OutputWriter(spark, output_dir, "stream_triangles").folder
    )
    return replay_feed(
        job, read_table(spark, data_dir, "edge_log"), "loaded_at", n_batches
    )


def stream_weekly_triangles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Count the triangles among each week's contacts, excluding late-arriving rows."""
    job = WeeklyTriangles(
        spark, OutputWriter(spark, output_dir, "stream_weekly_triangles").folder
    )
    return replay_feed(
        job, read_table(spark, data_dir, "edge_log"), "loaded_at", n_batches
    )


def stream_changed_triangles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Initialise per-node triangle counts from the contact graph and update them on edge inserts and deletes."""
    job = TriangleCounts(
        spark, OutputWriter(spark, output_dir, "stream_changed_triangles").folder
    )
    job.initialize(read_table(spark, data_dir, "edge_log"))
    return replay_feed(
        job, read_table(spark, data_dir, "edge_changes"), "change_id", n_batches
    )


def stream_triangle_estimate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Estimate the running triangle count while retaining only a 25% sample of the edges."""
    job = TriangleEstimate(
        spark, OutputWriter(spark, output_dir, "stream_triangle_estimate").folder
    )
    return replay_feed(
        job, read_table(spark, data_dir, "edge_log"), "loaded_at", n_batches
    )
