"""Jobs that find groups of accounts for coordinated activity detection, team formation and analyst review."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tightknit.functions.arrays import id_columns, format_sorted_ids
from tightknit.jobs.inputs import load_contact_graph
from tightknit.operators import bursts
from tightknit.operators.bicliques import maximal_bicliques
from tightknit.operators.local_communities import local_communities
from tightknit.operators.matching import disjoint_cliques
from tightknit.plans.staging import tidy
from tightknit.sources.tables import read_table


@tidy
def lockstep_rings(
    spark: SparkSession, data_dir: str, min_members: int = 3, min_groups: int = 2
) -> DataFrame:
    """Find sets of accounts that all joined the same groups, as maximal bicliques of the membership graph."""
    memberships = read_table(spark, data_dir, "memberships")
    return maximal_bicliques(
        memberships, "group_id", "node_id", min_members, min_groups
    ).select(
        format_sorted_ids("members").alias("member_ids"),
        format_sorted_ids("groups").alias("group_ids"),
        F.size("members").cast("bigint").alias("n_members"),
        F.size("groups").cast("bigint").alias("n_groups"),
    )


@tidy
def clique_bursts(
    spark: SparkSession, data_dir: str, hours: float = 24, min_size: int = 3
) -> DataFrame:
    """Find maximal cliques of contacts within a sliding window of ``hours``, with their earliest completion time."""
    bursts_df = bursts.clique_bursts(
        read_table(spark, data_dir, "edge_log"),
        "seen_at",
        timedelta(hours=hours),
        min_size,
    )
    return bursts_df.select(
        format_sorted_ids("members").alias("member_ids"),
        F.size("members").alias("n_members"),
        "completed_at",
    )


@tidy
def disjoint_clique_teams(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Form teams of ``k`` accounts by selecting a large set of node-disjoint k-cliques."""
    return disjoint_cliques(load_contact_graph(spark, data_dir), k).select(
        *id_columns("members", k)
    )


@tidy
def watched_communities(
    spark: SparkSession, data_dir: str, max_size: int = 100, tolerance: float = 0.1
) -> DataFrame:
    """Find a local community with low triangle conductance around each watchlist account, for analyst review.

    The search stops once the mean conductance is guaranteed to be within ``tolerance`` of that of exact greedy
    expansion.
    """
    watchlist = read_table(spark, data_dir, "watch_nodes").withColumnRenamed(
        "node_id", "id"
    )
    return local_communities(
        load_contact_graph(spark, data_dir), watchlist, max_size, tolerance
    ).select(
        F.col("seed").alias("watched_id"),
        format_sorted_ids("members").alias("member_ids"),
        F.size("members").alias("n_members"),
        "conductance",
    )
