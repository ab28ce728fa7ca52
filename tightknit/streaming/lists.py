"""Streaming jobs that generate neighbour pairs and per-anchor subgraphs from exported lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tightknit.functions.nodes import pairing_rejection_reason, scatter_rejection_reason
from tightknit.operators.neighborhoods import neighbor_pairs, scatter_edges
from tightknit.plans.joins import union, filter_new_rows
from tightknit.plans.staging import stage
from tightknit.sources.batch_store import Table, TableWriter, merge_by_sum
from tightknit.sources.outputs import get_rejected_records
from tightknit.sources.tables import quarantine_schema
from tightknit.streaming.feed import FeedJob


class PairCounts(FeedJob):
    """Generates candidate pairs from incoming neighbour lists and keeps a running count per pair."""

    feed = "neighbor_lists"
    tables = {
        "counts": Table(
            "lo_id bigint, hi_id bigint, n_pairs bigint", merge_by_sum("lo_id", "hi_id")
        ),
        "quarantine": Table(quarantine_schema(feed)),
    }

    def apply(self, batch: DataFrame, write: TableWriter) -> None:
        rejection_reason = pairing_rejection_reason(F.col("nbrs"))
        write("quarantine", get_rejected_records(batch, rejection_reason))
        pairs = neighbor_pairs(batch.where(rejection_reason.isNull()).select("nbrs"))
        pair_ids = pairs.selectExpr("lo.id AS lo_id", "hi.id AS hi_id")
        write(
            "counts",
            pair_ids.groupBy("lo_id", "hi_id").agg(F.count("*").alias("n_pairs")),
        )

    def result(self) -> DataFrame:
        return self.store.read("counts")


class AnchorSubgraphs(FeedJob):
    """Explodes incoming edges to one row per anchor and stores them, deduplicated across batches."""

    feed = "pair_anchors"
    tables = {
        "subgraphs": Table(
            "anchor_id bigint, lo_id bigint, hi_id bigint",
            key=["anchor_id", "lo_id", "hi_id"],
        ),
        "counts": Table(
            "anchor_id bigint, n_deliveries bigint, n_edges bigint",
            merge_by_sum("anchor_id"),
        ),
        "quarantine": Table(quarantine_schema(feed)),
    }

    def apply(self, batch: DataFrame, write: TableWriter) -> None:
        rejection_reason = scatter_rejection_reason(F.col("anchors"))
        write("quarantine", get_rejected_records(batch, rejection_reason))
        anchor_edges = scatter_edges(batch.where(rejection_reason.isNull()))
        ids = anchor_edges.selectExpr(
            "anchor.id AS anchor_id", "lo.id AS lo_id", "hi.id AS hi_id"
        ).dropna()
        edge_counts = stage(
            ids.groupBy(*ids.columns).agg(F.count("*").alias("n_deliveries"))
        )
        incoming = edge_counts.select(*ids.columns)
        existing = self.store.parts("subgraphs", edge_counts.df)
        new_edges = write(
            "subgraphs",
            incoming.bounding(filter_new_rows(incoming, existing, ids.columns)),
        )
        counts = union(
            [edge_counts.df, new_edges.df.withColumn("n_edges", F.lit(1))]
        ).drop("lo_id", "hi_id")
        write("counts", merge_by_sum("anchor_id")(counts))

    def result(self) -> DataFrame:
        return self.store.read("counts")
