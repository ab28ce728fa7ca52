"""Summary statistics for a graph and data quality metrics for its source feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tightknit.functions.edges import explode_both_directions, edge_rejection_reason
from tightknit.functions.numbers import n_pairs, share, total, totals
from tightknit.functions.times import is_late, utc_date
from tightknit.operators.graph import Graph, orient_edges, normalize_edges
from tightknit.operators.triangles import (
    TRIANGLE_NODE_COLUMNS,
    node_clustering,
    triangles,
)
from tightknit.plans.joins import union
from tightknit.plans.staging import stage


def summarize_graph(graph: Graph) -> DataFrame:
    """Return one row with the node, edge, wedge and triangle counts, maximum degree and clustering coefficients."""
    summary = node_clustering(graph).agg(
        F.count("*").alias("n_nodes"),
        F.expr("coalesce(sum(degree), 0) div 2").alias("n_edges"),
        F.expr("coalesce(max(degree), 0)").alias("max_degree"),
        total(n_pairs("degree")).alias("n_wedges"),
        F.expr("coalesce(sum(n_triangles), 0) div 3").alias("n_triangles"),
        F.expr("coalesce(avg(clustering), 0)").alias("mean_clustering"),
    )
    transitivity = share(F.col("n_triangles") * 3.0, F.col("n_wedges")).alias(
        "transitivity"
    )
    return summary.select(*summary.columns[:-1], transitivity, "mean_clustering")


def degree_distribution(graph: Graph) -> DataFrame:
    """Return ``(degree, n_nodes, n_at_least, mean_clustering)`` for each distinct degree."""
    histogram = (
        node_clustering(graph)
        .groupBy("degree")
        .agg(
            F.count("*").alias("n_nodes"), F.avg("clustering").alias("mean_clustering")
        )
    )
    # A graph with m edges has at most 2 * sqrt(m) distinct degrees, so an unpartitioned window is safe.
    cumulative_count = F.sum("n_nodes").over(Window.orderBy(F.desc("degree")))
    return histogram.select(
        "degree", "n_nodes", cumulative_count.alias("n_at_least"), "mean_clustering"
    )


def count_candidate_pairs_by_ordering(graph: Graph) -> DataFrame:
    """Count candidate pairs with no node ordering, id ordering and degree ordering.

    Returns ``(ordering, n_pairs, longest_list)``.
    """
    arcs = (
        orient_edges(graph)
        .selectExpr("lo.id AS lo", "hi.id AS hi")
        .select("lo", explode_both_directions(id=("lo", "hi"), nbr=("hi", "lo")))
    )
    list_lengths = arcs.groupBy("id").agg(
        F.count("*").alias("by_none"),
        F.expr("count_if(id < nbr)").alias("by_id"),
        F.expr("count_if(id = lo)").alias("by_degree"),
    )
    orderings = [
        F.struct(
            F.lit(ordering).alias("ordering"),
            total(n_pairs(f"by_{ordering}")).alias("n_pairs"),
            F.coalesce(F.max(f"by_{ordering}"), F.lit(0)).alias("longest_list"),
        )
        for ordering in ("none", "id", "degree")
    ]
    return list_lengths.agg(F.array(*orderings).alias("orderings")).select(
        F.inline("orderings")
    )


def profile_feed_quality(edge_log: DataFrame, late_hours: int) -> DataFrame:
    """Count invalid, new, duplicate, undated and late-arriving rows per UTC day of ``loaded_at``."""
    with_load_date = edge_log.withColumn("load_date", utc_date("loaded_at"))
    daily_counts = with_load_date.groupBy("load_date").agg(
        F.count("*").alias("n_rows"),
        F.count_if(edge_rejection_reason() == "null_end").alias("n_null_end"),
        F.count_if(edge_rejection_reason() == "loop").alias("n_loops"),
        F.count_if(F.col("seen_at").isNull()).alias("n_undated"),
        F.count_if(is_late(late_hours)).alias("n_late"),
    )
    first_load_dates = (
        normalize_edges(with_load_date, "load_date")
        .groupBy("src", "dst")
        .agg(F.min("load_date").alias("load_date"))
    )
    new_edge_counts = first_load_dates.groupBy("load_date").agg(
        F.count("*").alias("n_new_edges")
    )
    counts = union([daily_counts, new_edge_counts])
    return (
        counts.groupBy("load_date")
        .agg(*totals(counts.columns[1:]))
        .selectExpr(
            "load_date",
            "n_rows",
            "n_null_end",
            "n_loops",
            "n_new_edges",
            "n_rows - n_null_end - n_loops - n_new_edges AS n_repeats",
            "n_undated",
            "n_late",
        )
    )


def count_triangles_by_label(graph: Graph, labels: DataFrame) -> DataFrame:
    """Return ``(label, n_one, n_two, n_three)``: counts of triangles with one, two or three nodes of each label.

    ``labels`` is ``(id, label)`` and must be unique on ``id``. Unlabelled nodes still form triangles.
    """
    node_labels = stage(labels.select("id", "label").dropna())
    labelled_triangles = graph.attach(
        triangles(graph), node_labels, *TRIANGLE_NODE_COLUMNS, how="left"
    )
    unpivoted = labelled_triangles.selectExpr(
        "stack(3, a_label, b_label, c_label, b_label, a_label, c_label, c_label, a_label, b_label) AS (label, x, y)"
    )
    match_counts = unpivoted.where("label IS NOT NULL").selectExpr(
        "label", "1 + int(label <=> x) + int(label <=> y) AS n_alike"
    )
    # A triangle with n nodes of the same label produces n rows for that label, so divide by n.
    return (
        union([node_labels.df.select("label"), match_counts])
        .groupBy("label")
        .agg(
            F.expr("count_if(n_alike = 1) AS n_one"),
            F.expr("count_if(n_alike = 2) div 2 AS n_two"),
            F.expr("count_if(n_alike = 3) div 3 AS n_three"),
        )
    )


def score_egonet_anomalies(graph: Graph) -> DataFrame:
    """Score each node by how far its ego network's edge count deviates from a power law fitted over all nodes.

    Far more edges than expected suggest a clique, far fewer a star (Akoglu, McGlohon and Faloutsos, 2010).
    """
    x, y = F.ln("degree"), F.ln("n_ego_edges")
    nodes = stage(
        node_clustering(graph).selectExpr(
            "id", "degree", "degree + n_triangles AS n_ego_edges"
        ),
        slope=F.when(F.min("degree") < F.max("degree"), F.regr_slope(y, x)).otherwise(
            0.0
        ),
        mean_x=F.coalesce(F.avg(x), F.lit(0.0)),
        mean_y=F.coalesce(F.avg(y), F.lit(0.0)),
    )
    fit = nodes.metrics
    actual = F.col("n_ego_edges")
    expected = F.col("expected")
    score = (
        F.greatest(actual, expected)
        / F.least(actual, expected)
        * F.log1p(F.abs(actual - expected))
    )
    fitted = nodes.df.withColumn(
        "expected", F.exp(fit["mean_y"] + fit["slope"] * (x - fit["mean_x"]))
    )
    return fitted.withColumn("score", score)
