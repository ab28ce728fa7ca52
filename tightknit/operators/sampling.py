"""Sampling and estimation. Random values are hashes of the seed and data, so reruns and retries are deterministic."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tightknit.functions.edges import sorted_endpoints
from tightknit.functions.numbers import share, total, uniform
from tightknit.operators.cliques import (
    branch_frontier,
    validate_sizes,
    edge_frontier,
    expand_frontier,
    list_cliques,
    prune_candidates,
)
from tightknit.operators.graph import Graph, HigherNeighborLists
from tightknit.plans.joins import NO_SKEW, split_by_frequency, lookup, union
from tightknit.plans.staging import SizedFrame, stage

# The initial sample is sized to meet the error target if one in this many potential cliques exists.
_INITIAL_SAMPLE_SIZE = 16

# Cap on sampling rate growth per iteration, since a sample with few cliques predicts the required rate poorly.
_MAX_RATE_MULTIPLIER = 32


def sample_edges(edges: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample edges independently with probability ``fraction``. Requires ``src < dst`` so duplicates hash the same."""
    if not 0 < fraction <= 1:
        raise ValueError(
            f"the fraction must be above 0 and at most 1, but is {fraction}"
        )
    return edges.where(uniform(seed, "src", "dst") < fraction)


def sample_cliques(graph: Graph, k: int, count: int, seed: int = 0) -> DataFrame:
    """Return the sorted ``members`` of ``count`` k-cliques, sampled uniformly without replacement.

    Selects the cliques with the lowest hashes, so each task keeps only a small heap and the full set of cliques is
    never materialized or shuffled.
    """
    cliques = list_cliques(graph, k).select(F.sort_array("members").alias("members"))
    return cliques.orderBy(F.xxhash64(F.lit(seed), "members"), "members").limit(count)


def estimate_clique_counts(
    graph: Graph,
    sizes: Iterable[int],
    standard_error: float = 0.02,
    seed: int = 0,
    absolute_error: float = 0.0,
) -> DataFrame:
    """Estimate the number of cliques of each size, returning ``(k, estimate)``.

    Each estimate's standard error is at most ``standard_error`` times the count, or at most ``absolute_error``.

    A clique is enumerated from the edge between its first two nodes. Each edge is sampled with a probability of
    ``rate`` times the maximum number of cliques it could start, and its count is weighted by the inverse probability.
    No edge contributes more than 1 / rate unless its probability is 1, so the variance of a count X is at most
    X / rate, regardless of skew. Each size has its own rate, which is increased until the error target is met. It
    never needs to exceed ``1 / (standard_error * absolute_error)``.
    """
    sizes, lists, target_sample_size = (
        validate_sizes(sizes),
        graph.higher,
        standard_error**-2,
    )
    max_rate = 1 / max(standard_error * absolute_error, 1)
    upper_bounds = lists.table.df.agg(
        *[total(_binomial(F.size("nbrs"), k - 1)) for k in sizes]
    ).first()
    rates = {
        k: min(max_rate, _INITIAL_SAMPLE_SIZE * target_sample_size / max(bound, 1))
        for k, bound in zip(sizes, upper_bounds)
    }
    estimates = {}
    while rates:
        estimates |= _sampled_counts(lists, rates, seed)
        required_rates = {
            k: _required_sampling_rate(
                estimates[k], rate, standard_error, absolute_error
            )
            for k, rate in rates.items()
        }
        undersampled = {
            k: rate
            for k, rate in rates.items()
            if rate < min(max_rate, required_rates[k])
        }
        rates = {
            k: min(max_rate, 2 * required_rates[k], _MAX_RATE_MULTIPLIER * rate)
            for k, rate in undersampled.items()
        }
    rows = [
        F.struct(F.lit(k).alias("k"), F.lit(estimates[k]).alias("estimate"))
        for k in sizes
    ]
    return graph.spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def estimate_clustering_by_degree(
    graph: Graph, samples_per_band: int = 12_000, seed: int = 0
) -> DataFrame:
    """Return ``(band_start, n_nodes, mean_clustering)`` estimates per power-of-two degree band, starting at 2.

    Samples about ``samples_per_band`` neighbour pairs per band, spread evenly over its nodes, regardless of graph size
    (Seshadhri, Pinar and Kolda, 2013). With the default, the probability of an error above 0.025 is below 1e-6.
    """
    nodes = graph.degrees.df.where("degree >= 2").withColumn(
        "band_start", F.expr("shiftleft(1L, length(bin(degree)) - 1)")
    )
    # Safe to broadcast: 64-bit degrees fall into fewer than 64 bands.
    bands = F.broadcast(nodes.groupBy("band_start").agg(F.count("*").alias("n_nodes")))
    n_draws = F.floor(samples_per_band / F.col("n_nodes") + uniform(seed, "id"))
    sampled_nodes = stage(
        nodes.join(bands, "band_start")
        .withColumn("n_draws", n_draws)
        .where("n_draws > 0")
    ).df
    lists = graph.adjacency(sampled_nodes)
    wedges = sampled_nodes.selectExpr(
        "*",
        "explode(sequence(1, n_draws)) AS draw",
        "bigint(NULL) AS first",
        "1 / (degree * (degree - 1D)) AS weight",
    )
    for end in ("first", "second"):
        wedges = _sample_neighbor(wedges, lists, graph.n_shards(), end, seed)

    edges = graph.edges.select("src", "dst", F.lit(1).alias("is_edge"))
    flagged_wedges = lookup(
        wedges.select("*", *sorted_endpoints("first", "second")),
        edges,
        ["src", "dst"],
        "left",
        NO_SKEW,
    )
    weight = F.col("weight").cast("decimal(18, 9)")
    closed_fraction = share(
        total(weight * F.col("is_edge")).cast("double"), F.sum(weight).cast("double")
    )
    return flagged_wedges.groupBy("band_start", "n_nodes").agg(
        closed_fraction.alias("mean_clustering")
    )


def estimate_two_hop_reach(graph: Graph, precision: int = 11) -> DataFrame:
    """Return ``(id, degree, reach)``: the approximate number of nodes within two hops, including the node itself.

    Each node's neighbours go into a HyperLogLog sketch of 2 ** ``precision`` registers, and each node merges the
    sketches of its neighbours. A hub thus costs one small sketch per edge instead of all pairs of its neighbours.
    The largest sketches are needed most often, so they are broadcast and only their ids are shuffled.
    """
    arcs_with_loops = union(
        [
            graph.arcs().select("id", "nbr"),
            graph.degrees.df.selectExpr("id", "id AS nbr"),
        ]
    )
    sketches = arcs_with_loops.groupBy("id").agg(
        F.count("*").alias("n"), F.hll_sketch_agg("nbr", precision).alias("sketch")
    )
    hot_sketches, cold_sketches = (
        part.select("id", "sketch") for part in split_by_frequency(stage(sketches), "n")
    )
    flagged_arcs = lookup(
        arcs_with_loops,
        hot_sketches.select("id", F.lit(True).alias("is_busy")),
        ["id"],
        "left",
    )
    cold_messages = graph.lookup(
        flagged_arcs.where("is_busy IS NULL"), cold_sketches
    ).select("nbr", "sketch")
    messages = union([cold_messages, flagged_arcs.where("is_busy").select("nbr", "id")])

    nbr_window = Window.partitionBy("nbr")
    broadcast_sketches = hot_sketches.renamed({"sketch": "shared"})
    aggregations = {
        "n": F.count("*"),
        "sketch": F.hll_union_agg(F.coalesce("sketch", "shared")),
    }
    merged_dfs = []
    if graph.hubs.salts is not None:
        # Hubs are skewed keys, so merge their messages with map-side aggregation.
        hubs = F.broadcast(graph.hubs.salts.selectExpr("id AS nbr"))
        hub_messages = lookup(
            messages.join(hubs, "nbr", "left_semi"), broadcast_sketches, ["id"], "left"
        )
        merged_dfs.append(
            hub_messages.groupBy("nbr").agg(
                *[expr.alias(name) for name, expr in aggregations.items()]
            )
        )
        messages = messages.join(hubs, "nbr", "left_anti")
    # A window sorts the messages before the broadcast sketches are joined; groupBy would sort and spill those too.
    numbered = messages.withColumn(
        "place", F.row_number().over(nbr_window.orderBy("nbr"))
    )
    with_sketches = lookup(numbered, broadcast_sketches, ["id"], "left")
    aggregated = with_sketches.select(
        "nbr",
        "place",
        *[expr.over(nbr_window).alias(name) for name, expr in aggregations.items()],
    )
    merged_dfs.append(aggregated.where("place = 1").drop("place"))

    # Union each sketch with itself so the estimate depends only on its registers, not on insertion order.
    reach = F.greatest(
        F.hll_sketch_estimate(F.hll_union("sketch", "sketch")), "n"
    ).cast("double")
    return union(merged_dfs).select(
        F.col("nbr").alias("id"), (F.col("n") - 1).alias("degree"), reach.alias("reach")
    )


def _sampled_counts(
    lists: HigherNeighborLists, rates: Mapping[int, float], seed: int
) -> dict[int, float]:
    """Return an unbiased clique count estimate for each size, from edges sampled at that size's rate."""
    weighted_counts = []
    for k, rate in rates.items():
        probability = F.least(F.lit(1.0), rate * _binomial(F.size("cands"), k - 2))
        branches = branch_frontier(
            edge_frontier(lists).drop("members"), k - 2
        ).withColumn("chance", probability)
        sampled = branches.where(
            uniform(seed, "anchor_id", "id") < F.col("chance")
        ).drop("anchor_id")
        frontier = expand_frontier(
            prune_candidates(sampled, lists, k - 2), lists, k - 3
        )
        # Cast to decimal so the sum does not depend on row order.
        weighted_counts.append(
            frontier.selectExpr(
                f"{k} AS k", "CAST(size(cands) / chance AS decimal(28, 6)) AS n"
            )
        )
    return dict.fromkeys(rates, 0.0) | dict(
        union(weighted_counts).groupBy("k").agg(F.sum("n").cast("double")).collect()
    )


def _required_sampling_rate(
    estimate: float, rate: float, standard_error: float, absolute_error: float
) -> float:
    """Return the sampling rate at which a count near ``estimate`` meets the relative or absolute error target."""
    relative_error_rate = standard_error**-2 / max(estimate, 1 / rate)
    # Three standard errors above the estimate. The bound stays positive even if the sample found no cliques.
    upper_bound = estimate + 3 * math.sqrt(estimate / rate) + 9 / rate
    return (
        min(relative_error_rate, upper_bound / absolute_error**2)
        if absolute_error
        else relative_error_rate
    )


def _sample_neighbor(
    wedges: DataFrame, lists: SizedFrame, n_shards: Column, end: str, seed: int
) -> DataFrame:
    """Set column ``end`` to a random neighbour other than ``first``, by sampling a shard and then an entry in it.

    ``weight`` is adjusted to correct for small differences in shard size.
    """
    shard = F.floor(uniform(seed, "id", "draw", F.lit(f"{end} shard")) * n_shards)
    candidates = F.coalesce(F.array_remove("nbrs", F.col("first")), "nbrs")
    position = F.floor(
        uniform(seed, "id", "draw", F.lit(f"{end} entry")) * F.size("options")
    ).cast("int")
    return (
        lookup(wedges.withColumn("shard", shard), lists, ["id", "shard"], hot=NO_SKEW)
        .withColumn("options", candidates)
        .withColumns(
            {
                end: F.get("options", position),
                "weight": F.col("weight") * F.size("options") * n_shards,
            }
        )
        .drop("shard", "nbrs", "options")
    )


def _binomial(n: Column, k: int) -> Column:
    return math.prod((n - i) / (i + 1) for i in range(k))
