"""Jobs that process exported neighbour lists and anchor lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tightknit.functions.nodes import (
    degree_order,
    distinct_nodes,
    flatten_nodes,
    pairing_rejection_reason,
    scatter_rejection_reason,
)
from tightknit.functions.numbers import totals
from tightknit.operators import neighborhoods, stored_lists
from tightknit.plans.staging import tidy
from tightknit.sources.outputs import OutputWriter
from tightknit.sources.tables import read_table


def neighbor_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Expand each stored neighbour list into its ordered pairs, tagged with the list's anchor.

    Writes ``pairs``. Lists that cannot be ordered go to ``quarantine``, and in strict mode they fail the job.
    """
    writer = OutputWriter(spark, output_dir, "neighbor_pairs")
    valid_lists = writer.quarantine(
        read_table(spark, data_dir, "neighbor_lists"),
        pairing_rejection_reason(F.col("nbrs")),
        strict,
    )
    pairs = neighborhoods.neighbor_pairs(valid_lists)
    return writer.write(
        "pairs", pairs.select("list_id", *flatten_nodes("anchor", "lo", "hi"))
    )


def scatter_edges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Explode each stored edge into one row per anchor in its list.

    Writes ``scattered``. Records without a list go to ``quarantine``, and in strict mode they fail the job.
    """
    writer = OutputWriter(spark, output_dir, "scatter_edges")
    valid_records = writer.quarantine(
        read_table(spark, data_dir, "pair_anchors"),
        scatter_rejection_reason(F.col("anchors")),
        strict,
    )
    scattered = neighborhoods.scatter_edges(valid_records)
    return writer.write(
        "scattered", scattered.select("record_id", *flatten_nodes("anchor", "lo", "hi"))
    )


@tidy
def triangles_from_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enumerate triangles directly from stored neighbour lists. Writes ``triangles`` and ``quarantine``."""
    writer = OutputWriter(spark, output_dir, "triangles_from_lists")
    valid_lists = writer.quarantine(
        read_table(spark, data_dir, "neighbor_lists"),
        stored_lists.anchored_list_rejection_reason(),
    )
    return writer.write("triangles", stored_lists.triangles_from_lists(valid_lists))


@tidy
def cliques_from_anchors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count cliques from stored edges with anchor lists. Writes ``counts``, ``totals`` and ``quarantine``."""
    writer = OutputWriter(spark, output_dir, "cliques_from_anchors")
    valid_records = writer.quarantine(
        read_table(spark, data_dir, "pair_anchors"),
        scatter_rejection_reason(F.col("anchors")),
    )
    counts = writer.write("counts", stored_lists.cliques_from_anchors(valid_records))
    writer.write(
        "totals",
        counts.agg(*totals(name for name in counts.columns if name != "anchor_id")),
    )
    return counts


def neighbor_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored neighbour list for data quality issues that would prevent pairing or inflate counts."""
    return stored_lists.audit_lists(read_table(spark, data_dir, "neighbor_lists"))


def pair_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored pair for distinct nodes and degree order, which ``scatter_edges`` does not validate."""
    return stored_lists.audit_pairs(
        read_table(spark, data_dir, "pair_anchors").drop("anchors")
    )


def degree_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes with inconsistent degrees in the stored lists. These conflicts break pair ordering."""
    return stored_lists.find_degree_conflicts(
        read_table(spark, data_dir, "neighbor_lists")
    )


def pairs_of_distinct_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored pairs whose endpoints have different ids."""
    records = read_table(spark, data_dir, "pair_anchors")
    return records.where(distinct_nodes(F.col("lo"), F.col("hi"))).select(
        "record_id", *flatten_nodes("lo", "hi")
    )


def pairs_in_degree_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored pairs whose first endpoint has the lower degree, with ties broken by the lower id."""
    records = read_table(spark, data_dir, "pair_anchors")
    return (
        records.where(degree_order(F.col("lo"), F.col("hi")))
        .select("record_id", *flatten_nodes("lo", "hi"))
        .dropna()
    )
