"""Find all node pairs with similar neighbours, using an exact set-similarity join with prefix filtering."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tightknit.functions.arrays import id_bitmask, once
from tightknit.operators.graph import Graph
from tightknit.operators.overlap import common_neighbors
from tightknit.plans.joins import (
    NO_SKEW,
    attach,
    find_hot_keys,
    lookup,
    stage_counts,
    union,
)
from tightknit.plans.pairing import pairs_between
from tightknit.plans.staging import SizedFrame, stage

# Signatures shared by at most this many nodes are not worth extending.
_MAX_NODES_PER_SIGNATURE = 32


def similar_neighborhoods(
    graph: Graph, min_common: int = 5, min_jaccard: float = 0.5
) -> DataFrame:
    """Return ``(id_a, id_b, n_common, jaccard)`` for every node pair that meets both thresholds, adjacent or not.

    With each node's neighbours sorted by ascending degree, two similar lists must share an entry early enough to
    still reach the required overlap (Xiao et al., 2008). The same holds for their second common neighbour, and so on
    up to ``min_common``. Large blocks of nodes, such as the neighbours of a hub, are therefore split by longer
    *signatures* of common neighbours before pairing. Pairs whose ``id_bitmask`` values differ too much are pruned
    during candidate generation, and the remaining candidates are verified against their full neighbour sets.
    """
    if min_common < 1 or not 0 < min_jaccard <= 1:
        raise ValueError(
            "min_common must be positive, and min_jaccard above 0 and at most 1"
        )
    # Use integer arithmetic so that a pair exactly at the threshold is not lost to rounding.
    numerator, denominator = (
        Fraction(min_jaccard).limit_denominator(10_000).as_integer_ratio()
    )

    # ``reach`` is a node's maximum possible overlap with another whose common neighbours start with this signature.
    can_meet_thresholds = F.expr(
        f"reach >= {min_common} AND reach * {denominator} >= degree * {numerator}"
    )
    # The lower-degree node of a pair must share a larger fraction of its list, so it must match in a shorter prefix.
    in_short_prefix = F.expr(
        f"reach * {numerator + denominator} >= 2 * degree * {numerator}"
    )
    max_list_length = math.isqrt(2 * graph.edges.n_rows)
    arcs = graph.degree_arcs.where(f"degree >= {min_common} AND nbr_degree > 1")
    sorted_nbrs = F.sort_array(F.collect_list(F.struct("nbr_degree", "nbr")))[
        "nbr"
    ].alias("nbrs")
    lists = (
        arcs.where(F.col("degree") <= max_list_length)
        .groupBy("id", "degree")
        .agg(sorted_nbrs)
    )
    lists = stage(lists.withColumn("bits", id_bitmask("nbrs")))

    low_degree_pairs = _generate_candidate_pairs(
        _build_signatures(lists, min_common, can_meet_thresholds, in_short_prefix),
        in_short_prefix,
        numerator,
        denominator,
    )
    low_degree_pairs = attach(
        low_degree_pairs, lists.select("id", "nbrs"), ["a", "b"], hot=NO_SKEW
    )
    overlaps = low_degree_pairs.select(
        "a",
        "b",
        once(F.size(F.array_intersect("a_nbrs", "b_nbrs")).cast("bigint")).alias(
            "n_common"
        ),
    )
    if (graph.degrees.metrics["largest"] or 0) > max_list_length:
        # The few lists that are too long to sort are matched to lists of comparable length on any common neighbour.
        signatures = arcs.where(
            f"degree * {denominator} > {max_list_length * numerator}"
        ).selectExpr(
            "nbr AS signature", "id", "degree", "degree AS reach", "0L AS bits"
        )
        high_degree_pairs = _generate_candidate_pairs(
            signatures, in_short_prefix, numerator, denominator
        ).where(F.col("b_degree") > max_list_length)
        overlaps = overlaps.union(
            common_neighbors(graph, stage(high_degree_pairs).df)
            .groupBy("a", "b")
            .count()
        )
    return (
        graph.attach(
            overlaps.where(F.col("n_common") >= min_common), graph.degrees, "a", "b"
        )
        .withColumn("n_either", F.expr("a_degree + b_degree - n_common"))
        .where(f"n_common * {denominator} >= n_either * {numerator}")
        .selectExpr(
            "least(a, b) AS id_a",
            "greatest(a, b) AS id_b",
            "n_common",
            "n_common / n_either AS jaccard",
        )
    )


def _build_signatures(
    lists: SizedFrame,
    max_length: int,
    can_meet_thresholds: Column,
    in_short_prefix: Column,
) -> DataFrame:
    """Return ``(signature, id, degree, reach, bits)`` for each signature of each node.

    A frequent signature is replaced by longer ones if that more than halves its candidate pairs.
    """

    def extend_signatures(signatures: DataFrame, length: int) -> DataFrame:
        extended = signatures.selectExpr(
            "*", "posexplode(slice(nbrs, start + 1, size(nbrs))) AS (skipped, nbr)"
        ).selectExpr(
            "signature AS parent",
            "xxhash64(signature, nbr) AS signature",
            "id",
            "degree",
            "bits",
            "start + skipped + 1 AS start",
            f"{length - 1} + size(nbrs) - start - skipped AS reach",
        )
        return stage(extended.where(can_meet_thresholds)).df

    counts = F.count("*").alias("n"), F.count_if(in_short_prefix).alias("n_first")
    signatures, finalized_dfs = (
        extend_signatures(lists.df.selectExpr("*", "0L AS signature", "0 AS start"), 1),
        [],
    )
    for length in range(2, max_length + 1):
        signature_stats = signatures.groupBy("signature").agg(
            *counts, F.avg("reach").alias("reach")
        )
        frequent_keys = stage_counts(
            signature_stats.where(
                f"n > {_MAX_NODES_PER_SIGNATURE} AND n_first > reach"
            ).drop("reach"),
            "n",
        )
        if not frequent_keys.n_rows:
            break
        hot_keys = find_hot_keys(frequent_keys.select("signature", "n"), "n")
        frequent_rows = lookup(
            signatures,
            frequent_keys.select("signature"),
            ["signature"],
            "left_semi",
            hot_keys,
        )
        extended = extend_signatures(
            lookup(frequent_rows, lists.select("id", "nbrs"), ["id"], hot=NO_SKEW),
            length,
        )
        child_counts = extended.groupBy("parent", "signature").agg(*counts)
        child_counts = child_counts.groupBy(F.col("parent").alias("signature")).agg(
            F.expr("sum(n * n_first) AS n_left")
        )
        keys_to_split = frequent_keys.df.join(child_counts, "signature", "left").where(
            "2 * coalesce(n_left, 0) < n * n_first"
        )
        keys_to_split = stage(keys_to_split.select("signature"))
        finalized_dfs.append(
            lookup(signatures, keys_to_split, ["signature"], "left_anti", hot_keys)
        )
        keyed_by_parent = extended.withColumns(
            {"child": F.col("signature"), "signature": F.col("parent")}
        )
        signatures = lookup(
            keyed_by_parent, keys_to_split, ["signature"], "left_semi", hot_keys
        ).withColumn("signature", F.col("child"))
    return union([*finalized_dfs, signatures]).select(
        "signature", "id", "degree", "reach", "bits"
    )


def _generate_candidate_pairs(
    signatures: DataFrame, in_short_prefix: Column, numerator: int, denominator: int
) -> DataFrame:
    """Pair nodes that share a signature and can still meet the Jaccard threshold ``numerator / denominator``.

    Returns distinct ``(a, b, a_degree, b_degree)``, with ``a`` before ``b`` in degree order.
    """
    node_struct = F.struct("degree", "id", "reach", "bits").alias("holder")
    members = stage(
        signatures.select("signature", node_struct, in_short_prefix.alias("suits"))
    )
    return (
        pairs_between(members, ["signature"], "holder", F.col("suits"))
        .where(
            f"a < b AND a.id <> b.id AND least(a.reach, b.reach) * {numerator + denominator} >= (a.degree + b.degree) * {numerator}"
        )
        .where(
            f"bit_count(a.bits ^ b.bits) * {numerator + denominator}L <= (a.degree + b.degree) * {denominator - numerator}"
        )
        .select("a.id", "b.id", "a.degree", "b.degree")
        .toDF("a", "b", "a_degree", "b_degree")
        .distinct()
    )
