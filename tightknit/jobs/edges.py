"""Jobs that load, clean, export and maintain edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tightknit.functions.times import utc_month
from tightknit.operators import graph, profile
from tightknit.plans.joins import union
from tightknit.plans.staging import stage, tidy
from tightknit.sources.edge_files import (
    FORMATS,
    line_rejection_reason,
    read_edges,
    stage_edge_lines,
    write_edges,
)
from tightknit.sources.outputs import OutputWriter
from tightknit.sources.tables import (
    content_digest,
    checksum_aggregates,
    fingerprint,
    read_table,
)
from tightknit.streaming.edges import ChangingEdges, EdgeHistory


def simplify_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw contact log to a simple undirected graph."""
    return graph.simplify_edges(read_table(spark, data_dir, "edge_log"))


@tidy
def edges_from_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an edge for each pair of accounts that share a group, with the number of shared groups."""
    return graph.edges_from_groups(
        read_table(spark, data_dir, "memberships"), "group_id", "node_id"
    )


def edge_quality_report(
    spark: SparkSession, data_dir: str, late_hours: int = 48
) -> DataFrame:
    """Count the new, duplicate, invalid and late-arriving rows in the contact log per load date."""
    return profile.profile_feed_quality(
        read_table(spark, data_dir, "edge_log"), late_hours
    )


@tidy
def edge_list_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw edge-list lines and return the status of each.

    Writes ``edges``, partitioned by graph name. Malformed lines are written to ``quarantine``.
    """
    writer = OutputWriter(spark, output_dir, "edge_list_ingest")
    lines = stage_edge_lines(read_table(spark, data_dir, "edge_lines"))
    edges = writer.quarantine(lines, line_rejection_reason()).where("status = 'edge'")
    writer.write(
        "edges", edges.select("graph_name", "src", "dst"), partition_by=["graph_name"]
    )
    return lines.drop("line")


@tidy
def edge_list_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    formats: tuple[str, ...] = FORMATS,
) -> DataFrame:
    """Export the simplified graph to one directory per file format, and return the edges read back from each."""
    writer = OutputWriter(spark, output_dir, "edge_list_roundtrip")
    edges = stage(simplify_edges(spark, data_dir)).df
    for file_format in formats:
        write_edges(edges, writer.path(file_format), file_format, mode="overwrite")
    return union(
        read_edges(spark, writer.path(file_format), file_format).select(
            F.lit(file_format).alias("file_format"), "*"
        )
        for file_format in formats
    )


def edge_log_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the contact log into a persisted edge table, batched by UTC load month.

    Each batch is recorded with its high-water mark (latest ``loaded_at``) and a digest of its rows. Later loads in
    the same month form a new batch, so the job can run after every load. Raises ``ValueError`` if the rows of an
    applied batch have changed, unless they have all been deleted. The last batch is submitted twice to simulate a
    retry after a lost acknowledgement. Maintains ``edges`` and ``quarantine``.
    """
    edge_log = read_table(spark, data_dir, "edge_log")
    history = EdgeHistory(
        spark, OutputWriter(spark, output_dir, "edge_log_upsert").folder
    )
    batches = (
        _plan_monthly_batches(edge_log, history.store.applied())
        .orderBy("first")
        .collect()
    )
    for batch in batches:
        if batch.applied_as not in (None, batch.batch_id):
            raise ValueError(
                f"the loads of {batch.month} were applied as {batch.applied_as}, but are {batch.batch_id}"
            )
    for batch in batches + batches[-1:]:
        # Filter on a timestamp range instead of the derived month so the predicate is pushed down to the scan.
        start_ts, end_ts = (
            F.timestamp_micros(F.lit(micros)) for micros in (batch.first, batch.last)
        )
        history.process(
            edge_log.where(F.col("loaded_at").between(start_ts, end_ts)), batch.batch_id
        )
    history.store.compact()
    return history.result()


def edge_changes_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist the contact graph and merge the change feed of edge additions and removals into it.

    The merge is idempotent: replaying a feed leaves the edges unchanged. An output directory initialized from a
    different contact log is rejected. Maintains ``edges`` and ``quarantine``.
    """
    merger = ChangingEdges(
        spark, OutputWriter(spark, output_dir, "edge_changes_merge").folder
    )
    merger.initialize(read_table(spark, data_dir, "edge_log"))
    changes = read_table(spark, data_dir, "edge_changes")
    merger.process(changes, fingerprint(changes))
    merger.store.compact()
    return merger.result()


def _plan_monthly_batches(
    edge_log: DataFrame, applied_batch_ids: list[str]
) -> DataFrame:
    """Return ``(month, applied_as, first, last, batch_id)`` for each applied batch and each month's pending loads.

    Batch ids have the form ``month:high_water_mark:digest``. Within a month, ``applied_batch_ids`` is in load order.
    """
    n_rows, hash_sum = checksum_aggregates(edge_log.columns)
    loads = edge_log.groupBy("loaded_at").agg(
        n_rows.alias("n_rows"), hash_sum.alias("hash_sum")
    )
    load_micros = F.unix_micros("loaded_at")
    month = F.substring_index(utc_month("loaded_at").cast("string"), "-", 2)
    matching_batch_ids = F.filter(
        F.split(F.lit(" ".join(applied_batch_ids)), " "),
        lambda x: x.startswith(F.concat("month", F.lit(":")))
        & (load_micros <= F.split(x, ":")[1].cast("bigint")),
    )
    batch_id = F.concat_ws(
        ":",
        "month",
        F.max(load_micros),
        content_digest(F.sum("n_rows"), F.sum("hash_sum")),
    )
    batches = loads.withColumn("month", month).groupBy(
        "month", F.get(matching_batch_ids, 0).alias("applied_as")
    )
    return batches.agg(
        F.min(load_micros).alias("first"),
        F.max(load_micros).alias("last"),
        batch_id.alias("batch_id"),
    )
