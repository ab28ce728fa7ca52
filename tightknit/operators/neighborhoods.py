"""Neighbour pair generation, edge scattering and the intermediate transformations.

Together they turn oriented edges into each node's neighbourhood subgraph::

    higher_neighbors -> prune_anchors -> neighbor_pairs -> close_pairs
        -> edge_anchors -> scatter_edges -> neighborhood_subgraphs

Nodes are ``struct<id, degree>`` throughout, so they can be compared without a degree lookup.
"""

from __future__ import annotations

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tightknit.functions.arrays import format_sorted_ids, once
from tightknit.functions.edges import sorted_endpoints
from tightknit.functions.nodes import (
    raise_if_invalid,
    degree_order,
    distinct_nodes,
    node,
    pairing_rejection_reason,
    scatter_rejection_reason,
)
from tightknit.operators.graph import Graph, orient_edges
from tightknit.operators.triangles import triangles
from tightknit.plans.joins import (
    NO_SKEW,
    fits_broadcast,
    lookup,
    repartition_for_compute,
)
from tightknit.plans.sieve import apply_bloom_filter
from tightknit.plans.staging import stage
from tightknit.settings import BLOCK_SIZE, get_shuffle_partitions


def higher_neighbors(oriented: DataFrame) -> DataFrame:
    """Return ``(anchor, nbrs)``, listing the neighbours that follow each node in degree order."""
    # Grouping by the fields is much faster than by the struct.
    adjacency = (
        oriented.select("lo.*", "hi")
        .groupBy("id", "degree")
        .agg(F.collect_list("hi").alias("nbrs"))
    )
    return adjacency.select(node("id", "degree").alias("anchor"), "nbrs")


def prune_anchors(lists: DataFrame, k: int) -> DataFrame:
    """Keep the adjacency lists that are long enough for their anchor to be the first node of a k-clique."""
    return lists.where(F.size("nbrs") >= k - 1)


def neighbor_pairs(lists: DataFrame) -> DataFrame:
    """Explode ``nbrs`` into one ``(lo, hi)`` row, in degree order, per pair of entries with different ids.

    Other columns, such as the anchor, pass through without validation, and duplicate entries produce duplicate
    pairs. A list with a ``pairing_rejection_reason`` fails the query.

    Short lists are exploded within their partition. Long lists are split into chunks, each paired with the full
    list in a separate task, so only long lists are shuffled.
    """
    passthrough_cols = [column for column in lists.columns if column != "nbrs"]
    block_size = BLOCK_SIZE.get(lists.sparkSession)
    nbrs = F.col("nbrs")
    validated_nbrs = once(raise_if_invalid(nbrs, pairing_rejection_reason(nbrs))).alias(
        "nbrs"
    )
    is_long = F.coalesce(F.array_size(nbrs) > block_size, F.lit(False))

    short_lists = (
        lists.where(~is_long)
        .select(*passthrough_cols, validated_nbrs)
        .withColumn("stripe", nbrs)
    )
    # Sort so that a retried task produces the same chunks even if the list was collected in a different order.
    chunk_starts = (
        lists.where(is_long)
        .select(*passthrough_cols, validated_nbrs)
        .select(*passthrough_cols, F.sort_array(nbrs).alias("nbrs"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.size(nbrs), F.lit(block_size)))
        )
    )
    chunks = repartition_for_compute(
        chunk_starts, "start", F.xxhash64(*passthrough_cols, nbrs[0])
    )
    chunks = chunks.select(
        *passthrough_cols,
        nbrs,
        F.slice(nbrs, F.col("start"), block_size).alias("stripe"),
    )

    lo, hi = F.col("lo"), F.col("hi")
    return (
        short_lists.unionByName(chunks)
        .withColumn("lo", F.explode("stripe"))
        .withColumn("hi", F.explode(nbrs))
        .where(distinct_nodes(lo, hi) & degree_order(lo, hi))
        .select(*passthrough_cols, lo, hi)
    )


def candidate_pairs(graph: Graph, k: int = 3) -> DataFrame:
    """Return ``(anchor, lo, hi)`` for every pair of higher neighbours of each node that could anchor a k-clique."""
    return neighbor_pairs(
        stage(prune_anchors(higher_neighbors(orient_edges(graph)), k)).df
    )


def close_pairs(pairs: DataFrame, graph: Graph) -> DataFrame:
    """Keep the pairs ``(lo, hi)`` that are edges. On pairs of higher neighbours, this lists each triangle once.

    Pairs far outnumber edges, so when the edges cannot be broadcast, a Bloom filter drops most non-edges before the
    join.
    """
    if not fits_broadcast(graph.edges):
        n_arcs = 2 * graph.edges.n_rows
        pairs = apply_bloom_filter(
            pairs,
            "lo.id",
            graph.arcs(),
            n_arcs,
            lambda df, might_contain: df.where(might_contain(F.col("hi.id"))),
        )
    return graph.match_edges(
        pairs.select("*", *sorted_endpoints("lo.id", "hi.id")), "left_semi"
    ).select(*pairs.columns)


def open_pairs(pairs: DataFrame, graph: Graph) -> DataFrame:
    """Return ``(lo_id, hi_id, n_anchors)`` for the pairs that are not edges."""
    counts = pairs.groupBy(F.col("lo.id").alias("lo_id"), F.col("hi.id").alias("hi_id"))
    counts = counts.agg(F.count("*").alias("n_anchors")).select(
        "*", *sorted_endpoints("lo_id", "hi_id")
    )
    return lookup(
        counts, graph.edges.select("src", "dst"), ["src", "dst"], "left_anti", NO_SKEW
    ).drop("src", "dst")


def edge_anchors(closed: DataFrame) -> DataFrame:
    """Return ``(lo, hi, anchors)``, listing the common neighbours that precede both endpoints of an edge.

    Two hubs can share any number of anchors, so long lists are split across several rows of bounded length. This
    does not affect the result of ``scatter_edges``.
    """
    n_buckets = F.ceil(F.col("lo.degree") / BLOCK_SIZE.get(closed.sparkSession))
    bucket = F.pmod(F.xxhash64("anchor.id"), F.greatest(n_buckets, F.lit(1))).alias(
        "part"
    )
    return (
        closed.groupBy("lo", "hi", bucket)
        .agg(F.collect_list("anchor").alias("anchors"))
        .drop("part")
    )


def anchor_id_pieces(graph: Graph) -> DataFrame:
    """Return ``(lo_id, hi_id, part, anchor_ids)`` with each edge's anchor ids comma-separated in ascending order.

    An edge has fewer anchors than its lower endpoint has neighbours, so only an edge between hubs can have too many
    for one task. Those are sorted and concatenated per quantile bucket, each covering an equal share of all node ids.
    """
    triangle_rows = triangles(graph).toDF("id", "lo_id", "hi_id")
    if graph.hubs.salts is None:
        bucketed = triangle_rows.withColumn("part", F.lit(0.0))
    else:
        n_buckets = max(2, get_shuffle_partitions(graph.spark))
        discretizer = QuantileDiscretizer(
            numBuckets=n_buckets,
            relativeError=0.25 / n_buckets,
            inputCol="id",
            outputCol="part",
        )
        with_salt_counts = graph.hubs.keyed_by("lo_id").add_to(
            discretizer.fit(graph.degrees.df).transform(triangle_rows), ["lo_id"]
        )
        bucketed = with_salt_counts.withColumn(
            "part", F.expr("if(n_salts > 1, part, 0)")
        )
    return bucketed.groupBy("lo_id", "hi_id", "part").agg(
        format_sorted_ids(F.collect_list("id")).alias("anchor_ids")
    )


def anchor_ids(graph: Graph) -> DataFrame:
    """Concatenate the ``anchor_id_pieces`` in order into exactly one row per edge."""
    pieces = F.sort_array(F.collect_list(F.struct("part", "anchor_ids")))["anchor_ids"]
    return (
        anchor_id_pieces(graph)
        .groupBy("lo_id", "hi_id")
        .agg(F.array_join(pieces, ",").alias("anchor_ids"))
    )


def scatter_edges(records: DataFrame) -> DataFrame:
    """Explode ``anchors`` into an ``anchor`` column with one row per entry, without a shuffle.

    Other columns, such as the edge, pass through without validation. Null and duplicate entries are preserved.
    A null list fails the query.
    """
    passthrough_cols = [column for column in records.columns if column != "anchors"]
    anchors = F.col("anchors")
    return records.select(
        F.explode(raise_if_invalid(anchors, scatter_rejection_reason(anchors))).alias(
            "anchor"
        ),
        *passthrough_cols,
    )


def neighborhood_subgraphs(scattered: DataFrame) -> DataFrame:
    """Return ``(anchor, edges)`` with the edges among each anchor's higher neighbours as an array of ``(lo, hi)``.

    Row size is quadratic in the length of the anchor's adjacency list. Counting does not need this step; on dense
    graphs, use the output of ``scatter_edges`` directly.
    """
    return scattered.groupBy("anchor").agg(
        F.collect_list(F.struct("lo", "hi")).alias("edges")
    )
