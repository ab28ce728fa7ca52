"""Ranking and clustering on a graph whose edges are weighted by triangle count."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tightknit.functions.edges import arcs
from tightknit.functions.numbers import share, total, uniform
from tightknit.operators import tiles
from tightknit.operators.components import label_components
from tightknit.operators.graph import Graph
from tightknit.operators.kernels import make_message_reader, multiply_tile, pack_arcs
from tightknit.operators.kmeans import assign_clusters
from tightknit.operators.triangles import TRIANGLE_NODE_COLUMNS, sides, triangles
from tightknit.plans.joins import (
    NO_SKEW,
    fits_broadcast,
    repartition_with_salt,
    lookup,
    repeated_lookup,
    union,
)
from tightknit.plans.staging import SizedFrame, release_staged_tables, scratch, stage

# Number of matrix multiplications chained in one plan before the vectors are staged.
_STEPS_PER_STAGE = 4

# Lower bound on the eigenvalues of the normalised triangle-weight matrix, attained by a single triangle.
_MIN_EIGENVALUE = -0.5

# Bonus for a node's current cluster, as a fraction of its strength. Prevents neighbours' labels from oscillating.
_INERTIA = 0.1


def triangle_rank(graph: Graph, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute triangle-weighted PageRank as ``(id, score)``, excluding nodes that are not in any triangle."""
    weights, strengths = _compute_triangle_weights(graph)
    n_nodes = max(strengths.n_rows, 1)
    matrix = graph.lookup(weights, strengths).selectExpr(
        "id", "nbr", "weight / strength AS weight"
    )
    scores = strengths.select("id", F.lit(1 / n_nodes).alias("score"))
    with _matrix_multiplier(graph, matrix, scores) as (multiply, scores):
        for step in range(0, steps, _STEPS_PER_STAGE):
            shifts = [0.0] * min(_STEPS_PER_STAGE, steps - step)
            prev_scores, scores = scores, stage(
                multiply(scores, shifts, damping, (1 - damping) / n_nodes).df
            )
            release_staged_tables(prev_scores)
    return scores.df.select("id", "score")


def spectral_clusters(
    graph: Graph,
    n_clusters: int = 8,
    max_share: float = 0.5,
    tolerance: float = 0.001,
    regularization: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Cluster the nodes that are in a triangle so that few triangles are cut. Return ``(id, cluster_id, embedding)``.

    Implements motif spectral clustering (Benson, Gleich and Leskovec, 2016). Subspace iteration approximates the
    leading eigenvectors of the normalised triangle-weight matrix, and k-means clusters the unit-length embeddings.
    ``regularization`` adds that fraction of the mean strength to every node (Qin and Rohe, 2013), which prevents tiny
    components from dominating the eigenvectors. Label propagation then moves nodes to the clusters that contain most
    of their triangles.

    Putting nearly all nodes in one cluster trivially minimises the cut, so ``max_share`` caps the fraction of nodes
    per cluster. Both loops stop when an iteration improves by less than ``tolerance``, measured on the mean eigenvalue
    for subspace iteration and on the intra-cluster weight fraction for label propagation.
    """
    if not 1 / n_clusters <= max_share <= 1 or tolerance <= 0:
        raise ValueError(
            "max_share must be between 1 / n_clusters and 1, and tolerance above 0"
        )
    weights, strengths = _compute_triangle_weights(graph)
    if not strengths.n_rows:
        return strengths.df.selectExpr(
            "id", "0 AS cluster_id", "CAST(array() AS array<double>) AS embedding"
        )
    regularized = strengths.select(
        "id",
        (F.col("strength") + regularization * strengths.metrics["mean"]).alias(
            "strength"
        ),
    )
    normalized = graph.attach(weights, regularized, "id", "nbr")
    normalized = normalized.selectExpr(
        "id", "nbr", "weight / sqrt(id_strength * nbr_strength) AS weight"
    )
    matrix = union([normalized, strengths.df.selectExpr("id", "id AS nbr")])

    vector_cols = [f"x{dim}" for dim in range(n_clusters)]
    vectors = stage(
        strengths.df.select(
            "id",
            *[
                (uniform(seed, "id", F.lit(column)) - 0.5).alias(column)
                for column in vector_cols
            ],
        )
    )
    with scratch(graph.spark) as keep, _matrix_multiplier(graph, matrix, vectors) as (
        multiply,
        vectors,
    ):
        vectors = _compute_leading_subspace(multiply, vectors, vector_cols, tolerance)
        keep(vectors.df)

    norm = F.sqrt(sum(F.col(column) * F.col(column) for column in vector_cols))
    embeddings = stage(
        vectors.df.select(
            "id", *[share(F.col(column), norm).alias(column) for column in vector_cols]
        )
    ).df
    clusters = assign_clusters(
        embeddings,
        [F.col(column) for column in vector_cols],
        n_clusters,
        "cluster_id",
        seed,
    )
    capacity = math.ceil(max_share * strengths.n_rows)
    candidates = _build_balanced_initializations(
        lookup(embeddings, strengths, ["id"], hot=NO_SKEW),
        clusters,
        vector_cols,
        capacity,
    )
    labels = _refine_clusters(
        graph,
        weights,
        _select_best_clustering(graph, weights, candidates),
        vector_cols,
        capacity,
        tolerance,
    )
    return lookup(embeddings, labels, ["id"], hot=NO_SKEW).select(
        "id", "cluster_id", F.array(*vector_cols).alias("embedding")
    )


def triangle_cuts(graph: Graph, clusters: SizedFrame) -> DataFrame:
    """Compute triangle cut metrics for each cluster as ``(cluster_id, n_inside, n_cut, conductance)``."""
    labelled_triangles = graph.attach(
        triangles(graph), clusters.select("id", "cluster_id"), *TRIANGLE_NODE_COLUMNS
    )
    triangle_clusters = labelled_triangles.select(
        F.array(*[f"{column}_cluster_id" for column in TRIANGLE_NODE_COLUMNS]).alias(
            "clusters"
        )
    )
    exploded = triangle_clusters.selectExpr(
        "clusters", "explode(array_distinct(clusters)) AS cluster_id"
    )
    return (
        exploded.selectExpr(
            "cluster_id", "3 - size(array_remove(clusters, cluster_id)) AS n_corners"
        )
        .groupBy("cluster_id")
        .agg(
            F.expr("count_if(n_corners = 3) AS n_inside"),
            F.expr("count_if(n_corners < 3) AS n_cut"),
            F.expr("count_if(n_corners < 3) / sum(n_corners) AS conductance"),
        )
    )


def _compute_leading_subspace(
    multiply: Callable[..., SizedFrame],
    vectors: SizedFrame,
    vector_cols: Sequence[str],
    tolerance: float,
) -> SizedFrame:
    """Run Chebyshev-filtered subspace iteration until the mean eigenvalue stops increasing.

    Each filter damps the eigenvalues below the current estimates.
    """
    chebyshev_nodes = np.cos(
        np.pi * (np.arange(_STEPS_PER_STAGE) + 0.5) / _STEPS_PER_STAGE
    )
    vectors = _orthonormalize(vectors, vector_cols)[0]
    cutoff = 0.0
    prev_mean = -math.inf
    while True:
        midpoint = (cutoff + _MIN_EIGENVALUE) / 2
        radius = (cutoff - _MIN_EIGENVALUE) / 2
        prev_vectors = vectors
        vectors, singular_values = _orthonormalize(
            multiply(vectors, (midpoint + radius * chebyshev_nodes).tolist()),
            vector_cols,
        )
        release_staged_tables(prev_vectors)
        chebyshev_values = (
            singular_values[singular_values > 0] / 2 * (2 / radius) ** _STEPS_PER_STAGE
        )
        eigenvalues = midpoint + radius * np.cosh(
            np.arccosh(np.maximum(chebyshev_values, 1)) / _STEPS_PER_STAGE
        )
        if eigenvalues.mean() < prev_mean + tolerance:
            return vectors
        cutoff = 0.95 * eigenvalues.min()
        prev_mean = eigenvalues.mean()


def _build_balanced_initializations(
    nodes: DataFrame, clusters: DataFrame, vector_cols: Sequence[str], capacity: int
) -> list[SizedFrame]:
    """Build candidate ``(id, cluster_id)`` assignments that limit the k-means clusters to ``capacity`` nodes.

    An oversized cluster evicts either the nodes that lose the least weight or the outermost nodes, after which the
    centroids can be recomputed. The best strategy depends on how well the embedding captures the graph's structure.
    """

    def assign_to_centroids(labelled: DataFrame, weight_sql: str = "1") -> SizedFrame:
        centroids_by_cluster = {
            row[0]: row[1:]
            for row in labelled.groupBy("cluster_id").avg(*vector_cols).collect()
        }
        # Embeddings have unit length, so the default centroid of an empty cluster lies outside all of them.
        centroids = [
            centroids_by_cluster.get(cluster, [2.0] * len(vector_cols))
            for cluster in range(len(vector_cols))
        ]
        distances = [
            " + ".join(
                f"pow({column} - {coord:.17e}, 2)"
                for column, coord in zip(vector_cols, centroid)
            )
            for centroid in centroids
        ]
        scores = [
            f"-{weight_sql} * ({distance}) AS {column}"
            for distance, column in zip(distances, vector_cols)
        ]
        return _assign_with_capacity(nodes.selectExpr("id", *scores), capacity)

    candidates = [
        assign_to_centroids(clusters, "strength"),
        assign_to_centroids(clusters),
    ]
    for _ in range(2):
        candidates.append(
            assign_to_centroids(lookup(nodes, candidates[-1], ["id"], hot=NO_SKEW))
        )
    return candidates


def _select_best_clustering(
    graph: Graph, weights: DataFrame, clusterings: Sequence[SizedFrame]
) -> SizedFrame:
    """Return the first clustering with the highest intra-cluster weight, scoring all of them in one edge scan."""
    label_cols = [f"choice{index}" for index in range(len(clusterings))]
    labels = union(
        clustering.df.withColumnRenamed("cluster_id", column)
        for clustering, column in zip(clusterings, label_cols)
    )
    with scratch(graph.spark):
        wide_labels = stage(
            labels.groupBy("id").agg(
                *[F.max(column).alias(column) for column in label_cols]
            )
        )
        edges = graph.attach(weights.where("id < nbr"), wide_labels, "id", "nbr")
        intra_weights = edges.agg(
            *[
                total(F.expr(f"if(id_{column} = nbr_{column}, weight, 0)"))
                for column in label_cols
            ]
        ).first()
    return clusterings[intra_weights.index(max(intra_weights))]


def _refine_clusters(
    graph: Graph,
    weights: DataFrame,
    initial_labels: SizedFrame,
    columns: Sequence[str],
    capacity: int,
    tolerance: float,
) -> SizedFrame:
    """Refine ``(id, cluster_id)`` by capacity-constrained label propagation. ``columns`` has one name per cluster."""
    strength = sum(map(F.col, columns))
    is_member = {
        column: F.col("cluster_id") == cluster for cluster, column in enumerate(columns)
    }
    weight_sums = [
        total(F.when(is_member[column], F.col("weight"))).alias(column)
        for column in columns
    ]
    scores = [
        (F.col(column) + _INERTIA * strength * is_member[column].cast("int")).alias(
            column
        )
        for column in columns
    ]
    intra_fraction = F.sum(F.get(F.array(*columns), "cluster_id")) / F.sum(strength)
    with _prepare_arc_lookup(graph, weights, initial_labels) as join_arcs:

        def score_labels(labels: SizedFrame) -> SizedFrame:
            cluster_weights = (
                join_arcs(labels).groupBy(F.col("nbr").alias("id")).agg(*weight_sums)
            )
            return stage(
                lookup(cluster_weights, labels, ["id"], hot=NO_SKEW),
                inside=intra_fraction,
            )

        prev_fraction, best = -1.0, score_labels(initial_labels)
        while best.metrics["inside"] >= prev_fraction + tolerance:
            with scratch(graph.spark) as keep:
                candidate = score_labels(
                    _assign_with_capacity(best.df.select("id", *scores), capacity)
                )
                keep(candidate.df)
            prev_fraction, best = best.metrics["inside"], _keep_better_clustering(
                best, candidate
            )
    return best.select("id", "cluster_id")


def _keep_better_clustering(first: SizedFrame, second: SizedFrame) -> SizedFrame:
    """Return the clustering with the higher ``inside`` metric (the first on a tie) and release the other's table."""
    better, other = (
        (second, first)
        if second.metrics["inside"] > first.metrics["inside"]
        else (first, second)
    )
    release_staged_tables(other)
    return better


def _assign_with_capacity(scores: DataFrame, capacity: int) -> SizedFrame:
    """Assign each node to its highest-scoring cluster and return ``(id, cluster_id)``.

    A cluster over capacity retains the nodes with the largest score margin and accepts no further nodes.
    """
    columns = scores.drop("id").columns
    score_array = F.array(*columns)
    best_cluster = (F.array_position(score_array, F.array_max(score_array)) - 1).cast(
        "int"
    )
    margin = F.array_max(score_array) - F.get(F.sort_array(score_array, asc=False), 1)
    scores = scores.withColumns(
        {
            column: F.col(column) + 1e-6 * uniform(0, "id", F.lit(column))
            for column in columns
        }
    )
    for n_capped in range(len(columns)):
        sizes = {
            column: F.expr(f"count_if(cluster_id = {cluster})")
            for cluster, column in enumerate(columns)
        }
        assigned = stage(
            scores.withColumns({"cluster_id": best_cluster, "lead": margin}), **sizes
        )
        largest_col = max(columns, key=assigned.metrics.get)
        if assigned.metrics[largest_col] <= capacity or n_capped == len(columns) - 1:
            return assigned.select("id", "cluster_id")
        is_member = F.col("cluster_id") == columns.index(largest_col)
        relative_error = 1e-4
        evict_fraction = min(
            1 - capacity / assigned.metrics[largest_col] + relative_error, 1
        )
        [min_margin] = assigned.df.where(is_member).approxQuantile(
            "lead", [evict_fraction], relative_error
        )
        is_retained = is_member & (F.col("lead") >= min_margin)
        scores = assigned.df.withColumn(
            largest_col, F.when(is_retained, math.inf).otherwise(-math.inf)
        )


def _compute_triangle_weights(graph: Graph) -> tuple[DataFrame, SizedFrame]:
    """Return edge triangle counts as ``(id, nbr, weight)`` and their per-node sums as ``(id, strength)``.

    Each edge appears in both directions. Edges that are not in a triangle are omitted.
    """
    edges = stage(
        sides(triangles(graph)).groupBy("src", "dst").agg(F.count("*").alias("weight"))
    )
    weights = edges.df.select(arcs(), "weight")
    return weights, stage(
        weights.groupBy("id").agg(F.sum("weight").alias("strength")),
        mean=F.avg("strength"),
    )


@contextmanager
def _matrix_multiplier(
    graph: Graph, matrix: DataFrame, vectors: SizedFrame
) -> Iterator[tuple[Callable[..., SizedFrame], SizedFrame]]:
    """Yield a ``multiply(vectors, shifts, scale, offset)`` function for ``matrix``, and the vectors in its input format.

    For each shift in order, it updates x to ``offset + scale * (matrix - shift) x``, as defined by ``_multiply``.

    When the vectors cannot be broadcast and the graph is large, the arcs are packed into tiles and each node gets a
    ``tile`` column. Closely connected nodes share a tile, so a multiplication shuffles one packed sum per node and
    tile rather than one row per arc.
    """
    columns = vectors.df.columns[1:]
    if fits_broadcast(vectors) or 2 * graph.edges.n_rows <= tiles.TILE_ROWS:
        with _prepare_arc_lookup(graph, matrix, vectors) as join_arcs:

            def multiply_with_joins(
                operand: SizedFrame,
                shifts: Sequence[float],
                scale: float = 1.0,
                offset: float = 0.0,
            ) -> SizedFrame:
                scaled = {column: offset + scale * F.col(column) for column in columns}
                for shift in shifts:
                    operand = operand.bounding(
                        _multiply(join_arcs, operand, shift).df.withColumns(scaled)
                    )
                return operand

            yield multiply_with_joins, vectors
        return

    with scratch(graph.spark) as keep:
        staged_matrix = stage(matrix)
        n_tiles = max(1, math.ceil(staged_matrix.n_rows / tiles.TILE_ROWS))
        node_tiles = _assign_tiles(staged_matrix.df, n_tiles)
        tiled_arcs = keep(graph.attach(staged_matrix.df, node_tiles, "nbr", "id"))
    fallback_tile = F.pmod(F.xxhash64("id", "nbr"), F.lit(n_tiles)).cast("int")
    tiled_arcs = tiled_arcs.select(
        F.coalesce("id_tile", "nbr_tile", fallback_tile).alias("tile"),
        "id",
        "nbr",
        "nbr_tile",
        "weight",
    )
    vectors = stage(
        lookup(vectors.df, node_tiles, ["id"], hot=NO_SKEW).select(
            "tile", *vectors.df.columns
        )
    )
    schema = ", ".join(
        ["tile int", "id bigint", *[f"{column} double" for column in columns]]
    )
    node_id = F.col("id").cast(vectors.df.schema["id"].dataType)
    target_tiles_sql = (
        f"explode(if(tile IS NULL, sequence(0, {n_tiles - 1}), array(tile)))"
    )

    with tiles.tiled(
        tiles.by_tile(tiled_arcs, n_tiles), n_tiles, pack_arcs
    ) as apply_to_tiles:

        def multiply_with_tiles(
            operand: SizedFrame,
            shifts: Sequence[float],
            scale: float = 1.0,
            offset: float = 0.0,
        ) -> SizedFrame:
            read_messages = make_message_reader(columns, scale, offset)
            messages = operand.df
            for step, shift in enumerate(shifts):
                kernel = functools.partial(
                    multiply_tile, read=read_messages if step else None, diagonal=-shift
                )
                messages = apply_to_tiles(
                    messages.withColumn("tile", F.expr(target_tiles_sql)),
                    kernel,
                    "tile int, ids binary, sums binary",
                )
            product = (
                tiles.by_tile(messages, n_tiles)
                .groupBy("tile")
                .applyInArrow(read_messages, schema)
            )
            return operand.bounding(product.withColumn("id", node_id))

        yield multiply_with_tiles, vectors


def _assign_tiles(matrix: DataFrame, n_tiles: int) -> SizedFrame:
    """Return ``(id, tile)``, co-locating each node with the source of its heaviest arc unless that overloads a tile.

    Hubs get a null tile: their arcs are stored with the other endpoint, and their values are replicated to all tiles.
    """
    max_arcs = max(1, tiles.TILE_ROWS // 8)
    closest = F.max_by("id", F.col("weight") * (1 + 0.001 * uniform(0, "id"))).alias(
        "closest"
    )
    nodes = stage(
        matrix.groupBy("nbr")
        .agg(closest, F.count("*").alias("n_arcs"))
        .withColumnRenamed("nbr", "id")
    ).df
    non_hubs = nodes.where(F.col("n_arcs") <= max_arcs)
    labels = stage(label_components(non_hubs.selectExpr("id AS src", "closest AS dst")))
    labelled_nodes = stage(
        lookup(non_hubs.drop("closest"), labels, ["id"], hot=NO_SKEW)
    ).df
    split_counts = (
        labelled_nodes.groupBy("root")
        .agg(F.ceil(F.sum("n_arcs") / max_arcs).alias("n_parts"))
        .where("n_parts > 1")
    )
    tile = F.pmod(
        F.xxhash64("root", F.pmod(F.xxhash64("id"), F.col("n_parts"))), F.lit(n_tiles)
    ).cast("int")
    node_tiles = lookup(labelled_nodes, stage(split_counts), ["root"], "left").select(
        "id", tile.alias("tile")
    )
    return stage(
        union([node_tiles, nodes.where(F.col("n_arcs") > max_arcs).select("id")])
    )


def _prepare_arc_lookup(
    graph: Graph, matrix: DataFrame, like: SizedFrame
) -> AbstractContextManager[Callable[[SizedFrame], DataFrame]]:
    """Stage ``(id, nbr, weight)`` for a ``repeated_lookup`` on ``id`` whose results are summed by ``nbr``.

    A broadcast join preserves the partitioning of the arcs. In that case they are partitioned by ``nbr``, so that
    map-side aggregation reduces the shuffle to about one row per node rather than one per arc.
    """
    if fits_broadcast(like):
        matrix = repartition_with_salt(matrix, "nbr", graph.hubs).sortWithinPartitions(
            "nbr"
        )
    return repeated_lookup(stage(matrix).df, like, ["id"], graph.hubs)


def _multiply(
    join_arcs: Callable[[SizedFrame], DataFrame],
    vectors: SizedFrame,
    shift: float = 0.0,
) -> SizedFrame:
    """Multiply the vectors by the arc-weight matrix. The result has the same nodes and columns, hence the same size.

    A self-loop with a null weight subtracts ``shift`` from the diagonal. The shift is passed as a column of the vectors
    because a literal would make Spark recompile the generated loop over the arcs for every multiplication.
    """
    columns = [column for column in vectors.df.columns if column != "id"]
    sums = [
        F.expr(f"sum(coalesce(weight, diagonal) * {column}) AS {column}")
        for column in columns
    ]
    with_diagonal = vectors.select(
        "*", F.when(F.isnotnull("id"), -shift).alias("diagonal")
    )
    with_diagonal = replace(
        with_diagonal, n_bytes=with_diagonal.n_bytes + 8 * with_diagonal.n_rows
    )
    return vectors.bounding(
        join_arcs(with_diagonal).groupBy(F.col("nbr").alias("id")).agg(*sums)
    )


def _orthonormalize(
    vectors: SizedFrame, vector_cols: Sequence[str]
) -> tuple[SizedFrame, np.ndarray]:
    """Stage the vectors and whiten them using their Gram matrix, which is computed in the same pass.

    Return the whitened vectors and the singular values of the input.
    """
    gram_metrics = {
        f"{a}_{b}": F.expr(f"sum({a} * {b})")
        for a in vector_cols
        for b in vector_cols
        if a <= b
    }
    staged = stage(vectors.df, **gram_metrics)
    eigenvalues, eigenvectors = np.linalg.eigh(
        [
            [staged.metrics[f"{min(a, b)}_{max(a, b)}"] for b in vector_cols]
            for a in vector_cols
        ]
    )
    # With fewer nodes than dimensions the Gram matrix is rank-deficient, so zero out its null directions.
    is_nonzero = eigenvalues > eigenvalues.max() * 1e-12
    whitening = (
        eigenvectors * is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1.0))
    )
    projections = [
        " + ".join(
            f"{coeff:.17e} * {column}" for coeff, column in zip(coeffs, vector_cols)
        )
        for coeffs in whitening.T
    ]
    whitened = staged.bounding(
        staged.df.withColumns(
            {
                column: F.expr(projection)
                for projection, column in zip(projections, vector_cols)
            }
        )
    )
    return replace(whitened, staged_at=staged.staged_at), np.sqrt(
        eigenvalues * is_nonzero
    )
