"""Jobs that profile a graph by its triangles and other small motifs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tightknit.functions.numbers import share
from tightknit.jobs.inputs import load_contact_graph, load_copurchases
from tightknit.operators import motifs, profile, temporal, triangles
from tightknit.operators.graph import Graph
from tightknit.plans.staging import tidy
from tightknit.sources.tables import read_table


@tidy
def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the contact graph in one row: size, maximum degree, triangle count and clustering."""
    return profile.summarize_graph(load_contact_graph(spark, data_dir))


@tidy
def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution and the mean clustering coefficient per degree."""
    return profile.degree_distribution(load_contact_graph(spark, data_dir))


@tidy
def node_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's triangle count and local clustering coefficient."""
    return triangles.node_clustering(load_contact_graph(spark, data_dir))


@tidy
def edge_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's support (triangle count) and the Jaccard overlap of its endpoints' other neighbours."""
    overlap = share(
        F.col("support"), F.expr("src_degree + dst_degree - 2 - support")
    ).alias("overlap")
    return triangles.edge_support(load_contact_graph(spark, data_dir)).select(
        "src", "dst", "support", overlap
    )


@tidy
def egonet_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores that identify nodes with unusually star-like or clique-like egonets."""
    return profile.score_egonet_anomalies(load_contact_graph(spark, data_dir))


@tidy
def district_triangle_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles with one, two and three nodes in each district."""
    districts = read_table(spark, data_dir, "graph_nodes").selectExpr(
        "node_id AS id", "district AS label"
    )
    return profile.count_triangles_by_label(
        load_contact_graph(spark, data_dir), districts
    ).withColumnRenamed("label", "district")


@tidy
def copurchase_top_triangles(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the top triangles of parts, ranked by minimum and then total pairwise co-purchase count."""
    graph = Graph(
        load_copurchases(spark, data_dir).withColumnRenamed("n_groups", "value")
    )
    return triangles.top_triangles_by_weight(graph, count).withColumnsRenamed(
        {"a": "part_a", "b": "part_b", "c": "part_c"}
    )


@tidy
def triangle_closure_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute triadic closure delays: the number of days until two contacts of the same account connect."""
    return temporal.closure_delays(
        temporal.build_temporal_graph(
            read_table(spark, data_dir, "edge_log"), "seen_at"
        )
    )


@tidy
def four_node_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all six connected four-node motifs."""
    return motifs.four_node_motifs(load_contact_graph(spark, data_dir))


@tidy
def group_butterflies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count butterflies (two accounts sharing two groups) per account, to detect coordinated group membership."""
    return motifs.butterflies(
        read_table(spark, data_dir, "memberships"), "group_id", "node_id"
    )
