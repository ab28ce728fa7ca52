"""Loaders that build graphs from the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tightknit.operators.graph import Graph, edges_from_groups
from tightknit.sources.tables import read_table


def load_contact_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load the contact graph, with an edge for each pair of accounts that has a contact in ``edge_log``."""
    return Graph.from_rows(read_table(spark, data_dir, "edge_log"))


def load_copurchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(src, dst, n_groups)``: pairs of parts and the number of ``lineitem`` orders that contain both."""
    return edges_from_groups(
        read_table(spark, data_dir, "lineitem"), "l_orderkey", "l_partkey"
    )
