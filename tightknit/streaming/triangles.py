"""Streaming triangle jobs. A small batch reads and searches only the state in the neighborhood of its edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tightknit.functions.arrays import id_columns
from tightknit.functions.edges import change_rejection_reason
from tightknit.functions.numbers import totals
from tightknit.functions.times import is_late, utc_week
from tightknit.operators.changes import (
    ADDED,
    BULK_RATIO,
    EDGE_STATE_SCHEMA,
    UNCHANGED,
    effective_changes,
    initial_states,
    latest_states,
    present_edges,
    find_changed_triangles_bulk,
    find_changed_triangles,
    get_latest_changes,
    split_changed_edges,
)
from tightknit.operators.graph import Graph, normalize_edges
from tightknit.operators.sampling import sample_edges
from tightknit.operators.triangles import TRIANGLE_NODE_COLUMNS, node_clustering
from tightknit.plans.joins import NO_SKEW, lookup, union, filter_new_rows
from tightknit.plans.staging import SizedFrame, stage
from tightknit.sources.batch_store import BatchStore, Table, TableWriter, merge_by_sum
from tightknit.sources.outputs import get_rejected_records
from tightknit.sources.tables import SCHEMAS
from tightknit.streaming.adjacency import (
    ADJACENCY_TABLES,
    update_adjacency,
    update_adjacency_and_find_triangles,
)
from tightknit.streaming.edges import EDGE_KEY, ChangingEdges, earliest_arrivals
from tightknit.streaming.feed import FeedJob


class NewTriangles(FeedJob):
    """Appends each triangle once, when its last edge arrives. The feed must be ordered by ``loaded_at``."""

    feed = "edge_log"
    tables = {
        **ADJACENCY_TABLES,
        "edges": Table("src bigint, dst bigint, loaded_at timestamp", key=EDGE_KEY),
        "triangles": Table(
            "id_1 bigint, id_2 bigint, id_3 bigint, closed_at timestamp"
        ),
    }

    def apply(self, batch: DataFrame, write: TableWriter) -> None:
        incoming_edges = stage(earliest_arrivals(normalize_edges(batch, "loaded_at")))
        _, new_triangles = _insert_new_edges(self.store, write, "edges", incoming_edges)
        new_triangles = new_triangles.withColumn(
            "ids", F.sort_array(F.array(*TRIANGLE_NODE_COLUMNS))
        )
        closed_at = F.greatest("ab.loaded_at", "ac.loaded_at", "bc.loaded_at").alias(
            "closed_at"
        )
        write("triangles", new_triangles.select(*id_columns("ids", 3), closed_at))

    def result(self) -> DataFrame:
        return self.store.read("triangles")


class WeeklyTriangles(FeedJob):
    """Counts edges and triangles per UTC week, routing late records to a separate table.

    Lateness is based on each record's event and load times rather than a watermark, so it is independent of batching.
    """

    feed = "edge_log"
    tables = {
        "edges": Table("week_start date, src bigint, dst bigint"),
        "late": Table(f"{SCHEMAS[feed]}, week_start date"),
        "weeks": Table(
            "week_start date, n_late bigint, n_edges bigint, n_triangles bigint",
            merge_by_sum("week_start"),
        ),
    }

    def __init__(self, spark: SparkSession, folder: str, late_hours: int = 48):
        super().__init__(spark, folder)
        self.late_hours = late_hours

    def apply(self, batch: DataFrame, write: TableWriter) -> None:
        contacts = batch.where("src <> dst AND seen_at IS NOT NULL").withColumn(
            "week_start", utc_week("seen_at")
        )
        late_records = write("late", contacts.where(is_late(self.late_hours)))
        on_time_edges = normalize_edges(
            contacts.where(~is_late(self.late_hours)), "week_start"
        )
        incoming_edges = stage(on_time_edges.distinct(), earliest=F.min("week_start"))
        # This filter uses file statistics to skip data from earlier weeks.
        stored_edges = self.store.read("edges").where(
            F.col("week_start") >= F.lit(incoming_edges.metrics["earliest"])
        )
        new_edges = write(
            "edges",
            filter_new_rows(incoming_edges, stored_edges, ["week_start", *EDGE_KEY]),
        )
        added_edges = new_edges.select("week_start", *_edge_columns_with_value(ADDED))
        unchanged_edges = stored_edges.select(
            "week_start", *_edge_columns_with_value(UNCHANGED)
        )
        if (
            added_edges.n_rows + unchanged_edges.count()
            <= BULK_RATIO * added_edges.n_rows
        ):
            new_triangles = find_changed_triangles_bulk(
                added_edges.df.unionByName(unchanged_edges), ["week_start"]
            )
        else:
            new_triangles = find_changed_triangles(
                added_edges, unchanged_edges, ["week_start"]
            )
        dfs_by_metric = {
            "n_late": late_records.df,
            "n_edges": new_edges.df,
            "n_triangles": new_triangles,
        }
        increments = union(
            df.select("week_start", F.lit(1).alias(metric))
            for metric, df in dfs_by_metric.items()
        )
        write("weeks", merge_by_sum("week_start")(increments))

    def result(self) -> DataFrame:
        return self.store.read("weeks")


class TriangleEstimate(FeedJob):
    """Estimates the running triangle count by sampling a fixed fraction of the edges.

    Sampling is based on a hash of the edge, so duplicates do not increase its probability of being sampled.
    """

    feed = "edge_log"
    tables = {
        **ADJACENCY_TABLES,
        "sample": Table("src bigint, dst bigint", key=EDGE_KEY),
        "estimates": Table(
            "batch int, n_rows bigint, n_retained bigint, estimate double"
        ),
    }

    def __init__(
        self, spark: SparkSession, folder: str, fraction: float = 0.25, seed: int = 0
    ):
        super().__init__(spark, folder)
        self.fraction = fraction
        self.seed = seed

    def apply(self, batch: DataFrame, write: TableWriter) -> None:
        sampled_edges = stage(
            sample_edges(normalize_edges(batch), self.fraction, self.seed).distinct()
        )
        new_edges, new_triangles = _insert_new_edges(
            self.store, write, "sample", sampled_edges
        )
        contributions = union(
            [
                self.result(),
                batch.selectExpr("1L AS n_rows"),
                new_edges.df.selectExpr("1L AS n_retained"),
                new_triangles.select(F.lit(self.fraction**-3).alias("estimate")),
            ]
        )
        running_totals = contributions.agg(*totals(contributions.columns))
        write(
            "estimates",
            running_totals.withColumn("batch", F.lit(len(self.store.applied()))),
        )

    def result(self) -> DataFrame:
        return (
            self.store.read("estimates")
            .where(F.col("batch") == len(self.store.applied()) - 1)
            .drop("batch")
        )


class TriangleCounts(ChangingEdges):
    """Incrementally updates per-node triangle counts as edges are added and removed."""

    tables = {
        **ChangingEdges.tables,
        **ADJACENCY_TABLES,
        "edges": Table(EDGE_STATE_SCHEMA, latest_states, key=EDGE_KEY),
        "counts": Table("id bigint, n_triangles bigint", merge_by_sum("id")),
    }

    def store_initial(self, edges: DataFrame, write: TableWriter) -> None:
        graph = Graph(edges)
        write(
            "edges",
            SizedFrame(
                initial_states(graph.edges.df),
                graph.edges.n_rows,
                2 * graph.edges.n_bytes,
            ),
        )
        degrees, _ = update_adjacency(self.store, write, graph.edges)
        graph = Graph(graph.edges, degrees=degrees)
        write(
            "counts",
            node_clustering(graph).where("n_triangles > 0").select("id", "n_triangles"),
        )

    def apply(self, batch: DataFrame, write: TableWriter) -> None:
        write("quarantine", get_rejected_records(batch, change_rejection_reason()))
        latest_changes = write("edges", get_latest_changes(batch))
        stored_states = self.store.parts("edges", latest_changes.df)
        net_changes = stage(effective_changes(stored_states, latest_changes))
        existing_keys = lookup(
            stored_states.select(*EDGE_KEY),
            latest_changes.select(*EDGE_KEY),
            EDGE_KEY,
            "left_semi",
            NO_SKEW,
        ).distinct()
        new_keys = stage(
            lookup(
                latest_changes.df.select(*EDGE_KEY),
                latest_changes.bounding(existing_keys),
                EDGE_KEY,
                "left_anti",
                NO_SKEW,
            )
        )

        def read_edges(edge_keys: DataFrame | None) -> DataFrame:
            changed_edges, unchanged_edges = split_changed_edges(
                present_edges(self.store.parts("edges", edge_keys)), net_changes
            )
            return changed_edges.df.unionByName(unchanged_edges)

        changed_triangles = update_adjacency_and_find_triangles(
            self.store,
            write,
            new_keys,
            net_changes.select(*_edge_columns_with_value(F.col("value"))),
            read_edges,
        )
        write(
            "counts",
            merge_by_sum("id")(
                changed_triangles.selectExpr(
                    "explode(array(a, b, c)) AS id", "ab.move AS n_triangles"
                )
            ),
        )

    def result(self) -> DataFrame:
        return self.store.read("counts").where("n_triangles > 0")


def _insert_new_edges(
    store: BatchStore, write: TableWriter, table: str, incoming_edges: SizedFrame
) -> tuple[SizedFrame, DataFrame]:
    """Insert the edges not already in ``table`` and return them with the triangles they close.

    Non-key columns are preserved in each triangle's edge structs.
    """
    extra_columns = incoming_edges.df.drop(*EDGE_KEY).columns
    new_edges = write(
        table,
        incoming_edges.bounding(
            filter_new_rows(
                incoming_edges, store.parts(table, incoming_edges.df), EDGE_KEY
            )
        ),
    )
    added_edges = new_edges.select(*_edge_columns_with_value(ADDED, *extra_columns))

    def read_edges(edge_keys: DataFrame | None) -> DataFrame:
        return added_edges.df.unionByName(
            store.parts(table, edge_keys).select(
                *_edge_columns_with_value(UNCHANGED, *extra_columns)
            )
        )

    return new_edges, update_adjacency_and_find_triangles(
        store, write, new_edges, added_edges, read_edges
    )


def _edge_columns_with_value(
    change_type: int | Column, *extra_columns: str
) -> list[Column | str]:
    """Return the edge key columns and the ``value`` struct required by the triangle search functions."""
    return [
        *EDGE_KEY,
        F.struct(F.lit(change_type).alias("move"), *extra_columns).alias("value"),
    ]
