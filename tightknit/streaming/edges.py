"""Streaming jobs that maintain edge tables and node degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tightknit.functions.edges import (
    arcs,
    change_rejection_reason,
    edge_rejection_reason,
)
from tightknit.operators.changes import (
    EDGE_STATE_SCHEMA,
    initial_states,
    latest_states,
    get_latest_changes,
)
from tightknit.operators.graph import simplify_edges, normalize_edges
from tightknit.plans.joins import NO_SKEW, lookup, union
from tightknit.plans.staging import measure_table, stage
from tightknit.sources.batch_store import Table, TableWriter
from tightknit.sources.edge_files import EDGE_SCHEMA
from tightknit.sources.outputs import get_rejected_records
from tightknit.sources.tables import fingerprint, quarantine_schema
from tightknit.streaming.feed import FeedJob

EDGE_KEY = ["src", "dst"]


def _merge_history(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*EDGE_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def earliest_arrivals(rows: DataFrame) -> DataFrame:
    """Return the earliest ``loaded_at`` for each undirected edge."""
    return rows.groupBy(*EDGE_KEY).agg(F.min("loaded_at").alias("loaded_at"))


def _merge_latest_degrees(rows: DataFrame) -> DataFrame:
    # A node's degree never decreases, and for a given degree last_new_at can only move earlier.
    latest = F.min(
        F.struct((-F.col("degree")).alias("minus_degree"), "last_new_at")
    ).alias("newest")
    return (
        rows.groupBy("id")
        .agg(latest)
        .selectExpr("id", "-newest.minus_degree AS degree", "newest.last_new_at")
    )


class EdgeHistory(FeedJob):
    """Upserts edge log records into one row per edge, with its record count and first and last seen timestamps."""

    feed = "edge_log"
    tables = {
        "edges": Table(
            f"{EDGE_SCHEMA}, n_rows bigint, first_seen timestamp, last_seen timestamp",
            _merge_history,
        ),
        "quarantine": Table(quarantine_schema(feed)),
    }

    def apply(self, batch: DataFrame, write: TableWriter) -> None:
        write("quarantine", get_rejected_records(batch, edge_rejection_reason()))
        rows = batch.selectExpr(
            *EDGE_KEY, "1L AS n_rows", "seen_at AS first_seen", "seen_at AS last_seen"
        )
        write(
            "edges",
            _merge_history(normalize_edges(rows, "n_rows", "first_seen", "last_seen")),
        )

    def result(self) -> DataFrame:
        return self.store.read("edges")


class NodeDegrees(FeedJob):
    """Deduplicates edges and upserts the degree and latest edge arrival time of each node affected by a batch.

    Batches may arrive out of order: a duplicate with an earlier ``loaded_at`` backdates its edge. A batch reads only
    the buckets of its own edges and nodes, unless it backdates a node's latest arrival without adding a later one.
    That case scans all edges, but aggregates only the edges of those nodes.
    """

    feed = "edge_log"
    tables = {
        "edges": Table(
            "src bigint, dst bigint, loaded_at timestamp",
            earliest_arrivals,
            key=EDGE_KEY,
        ),
        "degrees": Table(
            "id bigint, degree bigint, last_new_at timestamp",
            _merge_latest_degrees,
            key=["id"],
        ),
    }

    def apply(self, batch: DataFrame, write: TableWriter) -> None:
        incoming = stage(earliest_arrivals(normalize_edges(batch, "loaded_at")))
        existing = lookup(
            self.store.parts("edges", incoming.df),
            incoming.select(*EDGE_KEY),
            EDGE_KEY,
            "left_semi",
            NO_SKEW,
        )
        changes = stage(
            union([incoming.df, existing.withColumnRenamed("loaded_at", "known_at")])
            .groupBy(*EDGE_KEY)
            .agg(
                F.min("loaded_at").alias("loaded_at"),
                F.min("known_at").alias("known_at"),
            )
            .where("known_at IS NULL OR loaded_at < known_at"),
            n_moved=F.count("known_at"),
        )
        upserts = write("edges", changes.select(*EDGE_KEY, "loaded_at")).df
        endpoints = changes.df.selectExpr(
            "explode(array(src, dst)) AS id", "loaded_at AS last_new_at", "known_at"
        )
        deltas = stage(
            _aggregate_node_stats(
                endpoints.withColumn("degree", F.isnull("known_at").cast("long"))
            )
        )
        stored_degrees = lookup(
            self.store.parts("degrees", deltas.df),
            deltas.select("id"),
            ["id"],
            "left_semi",
            NO_SKEW,
        )
        updated = _aggregate_node_stats(
            union([_merge_latest_degrees(stored_degrees), deltas.df])
        )
        if changes.metrics["n_moved"]:
            updated = self._with_next_latest(updated, upserts)
        write("degrees", deltas.bounding(updated.select("id", "degree", "last_new_at")))

    def _with_next_latest(self, nodes: DataFrame, upserts: DataFrame) -> DataFrame:
        """Recompute ``last_new_at`` for nodes whose latest arrival was backdated. This requires reading their edges."""
        is_stale = F.col("known_at") == F.col("last_new_at")
        nodes = stage(nodes, n_stale=F.count_if(is_stale))
        if not nodes.metrics["n_stale"]:
            return nodes.df
        stale_ids = measure_table(nodes.df.where(is_stale).select("id"))
        all_arcs = (
            self.store.parts("edges").unionByName(upserts).select(arcs(), "loaded_at")
        )
        arrivals = (
            lookup(all_arcs, stale_ids, ["id"], "left_semi")
            .groupBy("id", "nbr")
            .agg(F.min("loaded_at").alias("at"))
        )
        latest = stage(arrivals.groupBy("id").agg(F.max("at").alias("at")))
        return lookup(nodes.df, latest, ["id"], "left", NO_SKEW).withColumn(
            "last_new_at", F.nvl("at", "last_new_at")
        )

    def result(self) -> DataFrame:
        return self.store.read("degrees")


class ChangingEdges(FeedJob):
    """Merges edge additions and removals into a stored graph, keeping the latest change for each pair."""

    feed = "edge_changes"
    tables = {
        "edges": Table(EDGE_STATE_SCHEMA, latest_states),
        "quarantine": Table(quarantine_schema(feed)),
    }

    def initialize(self, rows: DataFrame) -> None:
        """Load the initial graph from raw edge rows. Idempotent, but raises if the store started from other data."""
        batch_id = f"initial:{fingerprint(rows.select(*EDGE_KEY))}"
        if self.store.applied()[:1] not in ([], [batch_id]):
            raise ValueError(f"{self.folder} was started from another graph")
        self.once(
            batch_id, lambda write: self.store_initial(simplify_edges(rows), write)
        )

    def store_initial(self, edges: DataFrame, write: TableWriter) -> None:
        write("edges", initial_states(edges))

    def apply(self, batch: DataFrame, write: TableWriter) -> None:
        write("quarantine", get_rejected_records(batch, change_rejection_reason()))
        write("edges", get_latest_changes(batch))

    def result(self) -> DataFrame:
        return self.store.read("edges").where("present").select(*EDGE_KEY, "change_id")


def _aggregate_node_stats(nodes: DataFrame) -> DataFrame:
    """Sum ``degree`` and take the latest ``last_new_at`` and ``known_at`` for each node.

    ``known_at`` is the previously stored arrival time of a backdated edge.
    """
    max_timestamps = [
        F.max(column).alias(column) for column in ("last_new_at", "known_at")
    ]
    return nodes.groupBy("id").agg(F.sum("degree").alias("degree"), *max_timestamps)
