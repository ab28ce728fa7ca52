"""Build near-duplicate groups from the per-tile results of a similarity join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tightknit.operators.components import label_components
from tightknit.plans.joins import NO_SKEW, find_hot_keys, lookup, stage_counts
from tightknit.plans.staging import SizedFrame, stage

# Per-tile output for each matched node: a node in the same local component and the number of matching rows in the tile.
TALLY_SCHEMA = "node long, piece long, n_links long"


def label_groups(nodes: SizedFrame, tallies: DataFrame) -> SizedFrame:
    """Add ``n_links`` and ``group`` (the connected component's minimum ``first``) to ``(node, first, copies, ...)``.

    Each node represents ``copies`` identical rows, all linked to each other. Tiles emit one row per node rather than
    per edge, so dense groups cost no more here than sparse ones.
    """
    tallies = stage(tallies).df
    roots = label_components(
        tallies.selectExpr("node AS src", "piece AS dst")
    ).withColumnRenamed("id", "node")
    link_counts = stage(
        tallies.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots, "node")
    )
    members = lookup(nodes.df, link_counts, ["node"], "left", NO_SKEW)
    groups = members.where("root IS NOT NULL").groupBy("root")
    groups = stage_counts(
        groups.agg(F.min("first").alias("group"), F.count("*").alias("n_nodes")),
        "n_nodes",
    )
    hot_roots = find_hot_keys(groups.select("root", "n_nodes"), "n_nodes")
    members = members.withColumn("root", F.coalesce("root", "node"))
    labelled = lookup(
        members, groups.select("root", "group"), ["root"], "left", hot_roots
    ).select(
        *nodes.df.columns,
        F.coalesce("group", "first").alias("group"),
        F.expr("coalesce(n_links, 0) + copies - 1").alias("n_links"),
    )
    return stage_counts(labelled, "copies")
