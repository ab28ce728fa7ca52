"""Stored adjacency lists, used to find the triangles containing a batch's edges without a full edge scan.

``degrees`` counts each node's stored ``arcs``, which are assigned to shards of bounded size as they arrive. This avoids
key skew in both tables, even for hubs, and a node's degree determines which shards it has. A changed edge reads only
the arcs of its lower-degree endpoint, so a hub's arcs are read only when the other endpoint is also a hub.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tightknit.functions.edges import arcs, sorted_endpoints
from tightknit.functions.numbers import totals
from tightknit.operators.changes import (
    BULK_RATIO,
    is_eligible_edge,
    find_changed_triangles_bulk,
)
from tightknit.plans.joins import (
    NO_SKEW,
    attach,
    find_hot_keys,
    lookup,
    stage_counts,
    union,
)
from tightknit.plans.staging import SizedFrame, measure_table, stage
from tightknit.sources.batch_store import BatchStore, Table, TableWriter, merge_by_sum

# Not configurable, because it is part of the storage format.
_ARCS_PER_SHARD = 1024

ADJACENCY_TABLES = {
    "degrees": Table("id bigint, degree bigint", merge_by_sum("id"), key=("id",)),
    "arcs": Table("id bigint, shard bigint, nbr bigint", key=("id", "shard")),
}


def update_adjacency(
    store: BatchStore,
    write: TableWriter,
    new_pairs: SizedFrame,
    *other_pairs: SizedFrame,
) -> tuple[SizedFrame, DataFrame]:
    """Add ``new_pairs`` to ``ADJACENCY_TABLES``.

    Return ``(id, degree)`` for the endpoints of ``new_pairs`` and ``other_pairs``, along with the new arcs.
    """
    increments = new_pairs.df.selectExpr("src", "dst", "1L AS degree", "1L AS n_new")
    endpoints = union([increments, *[pairs.df for pairs in other_pairs]]).selectExpr(
        "explode(array(src, dst)) AS id", "degree", "n_new"
    )
    n_pairs, n_bytes = map(
        sum,
        zip(*[(pairs.n_rows, pairs.n_bytes) for pairs in (new_pairs, *other_pairs)]),
    )
    affected_nodes = SizedFrame(
        endpoints.select("id").distinct(), 2 * n_pairs, 2 * n_bytes
    )
    stored_degrees = lookup(
        store.parts("degrees", endpoints), affected_nodes, ["id"], "left_semi", NO_SKEW
    )
    degrees = stage_counts(
        union([endpoints, stored_degrees])
        .groupBy("id")
        .agg(*totals(("degree", "n_new"))),
        "degree",
    )

    write(
        "degrees",
        degrees.where("n_new > 0").select("id", F.col("n_new").alias("degree")),
    )
    # Join only multi-shard nodes. All other arcs belong in shard 0, so they need no degree lookup.
    multi_shard_nodes = measure_table(
        degrees.df.where(F.col("degree") > _ARCS_PER_SHARD)
    )
    hot_keys = find_hot_keys(degrees.select("id", "degree"), "degree")
    arcs_with_degree = lookup(
        new_pairs.df.select(arcs()), multi_shard_nodes, ["id"], "left", hot_keys
    )
    shard_expr = f"coalesce((degree - 1 - pmod(xxhash64(nbr), n_new)) DIV {_ARCS_PER_SHARD}, 0) AS shard"
    sharded_arcs = arcs_with_degree.selectExpr("id", shard_expr, "nbr")
    new_arcs = write(
        "arcs", SizedFrame(sharded_arcs, 2 * new_pairs.n_rows, 3 * new_pairs.n_bytes)
    )
    return degrees.select("id", "degree"), new_arcs.df


def update_adjacency_and_find_triangles(
    store: BatchStore,
    write: TableWriter,
    new_pairs: SizedFrame,
    changed_edges: SizedFrame,
    load_edges: Callable[[DataFrame | None], DataFrame],
) -> DataFrame:
    """Run ``update_adjacency`` and return the triangles containing ``changed_edges``, as in ``find_changed_triangles``.

    ``new_pairs`` holds the batch's ``(src, dst)`` pairs that are not yet in the adjacency lists. Removed edges stay in
    those lists, so ``load_edges`` is the source of truth: given pairs, it returns at least those that are edges or
    have just changed, with their ``value``. Given None, it returns all such edges, which only the bulk path needs.
    """
    degrees, new_arcs = update_adjacency(store, write, new_pairs, changed_edges)
    max_bulk_arcs = 2 * BULK_RATIO * changed_edges.n_rows
    # Check the batch's node degrees first: for most small batches, this avoids counting the stored arcs.
    may_be_bulk = 0 < (degrees.metrics["total"] or 0) <= max_bulk_arcs
    if (
        may_be_bulk
        and store.parts("arcs").count() + 2 * new_pairs.n_rows <= max_bulk_arcs
    ):
        return find_changed_triangles_bulk(load_edges(None))

    hot_keys = find_hot_keys(degrees, "degree")
    probes = attach(changed_edges.df, degrees, ["src", "dst"], hot=hot_keys).selectExpr(
        "if(src_degree <= dst_degree, src, dst) AS id",
        f"explode(sequence(0, (least(src_degree, dst_degree) - 1) DIV {_ARCS_PER_SHARD})) AS shard",
        "if(src_degree <= dst_degree, dst, src) AS b",
        "value AS ab",
    )
    probes = stage(probes)
    adjacency = store.parts("arcs", probes.df).unionByName(new_arcs)
    wedges = stage(
        lookup(adjacency, probes, ["id", "shard"], hot=NO_SKEW).selectExpr(
            "id AS a", "b", "nbr AS c", "ab"
        )
    )

    edges = load_edges(
        union(wedges.df.select(*sorted_endpoints(endpoint, "c")) for endpoint in "ab")
    )
    for endpoint, side in (("b", "bc"), ("a", "ac")):
        matched = lookup(
            edges,
            wedges.select("*", *sorted_endpoints(endpoint, "c")),
            ["src", "dst"],
            hot=NO_SKEW,
        )
        matched = (
            matched.withColumnRenamed("value", side)
            .where(is_eligible_edge(endpoint, "c", f"{side}.move"))
            .drop("src", "dst")
        )
        wedges = SizedFrame(matched, wedges.n_rows, 2 * wedges.n_bytes)
    return wedges.df
