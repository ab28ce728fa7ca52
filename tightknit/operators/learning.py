"""Structural features and machine learning models for nodes and node pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tightknit.functions.numbers import clustering
from tightknit.operators.cliques import cliques_per_node
from tightknit.operators.graph import Graph
from tightknit.operators.kmeans import assign_clusters
from tightknit.operators.overlap import link_scores, score_proposals
from tightknit.plans.joins import NO_SKEW, attach_with_partial_broadcast, lookup, union
from tightknit.plans.staging import SizedFrame, stage

# Feature names and the SQL that computes them.
LINK_FEATURES = {
    "fewer_neighbors": "log1p(least(a_degree, b_degree))",
    "more_neighbors": "log1p(greatest(a_degree, b_degree))",
    "linked": "double(is_edge)",
    "common": "log1p(n_common)",
    "jaccard": "jaccard",
    "adamic_adar": "log1p(adamic_adar)",
    "resource_allocation": "log1p(resource_allocation)",
}
PROFILE_FEATURES = ("log_degree", "log_triangles", "log_cliques_4", "clustering")
NEIGHBOR_FEATURES = {
    "mean_nbr_degree": "avg(log_degree)",
    "spread_nbr_degree": "stddev_pop(log_degree)",
    "mean_nbr_triangles": "avg(log_triangles)",
    "mean_nbr_clustering": "avg(clustering)",
}
ACCOUNT_FEATURES = (*PROFILE_FEATURES, *NEIGHBOR_FEATURES)


def node_profiles(graph: Graph) -> DataFrame:
    """Return ``(id, degree, n_triangles, n_cliques_4)`` and the ``PROFILE_FEATURES`` derived from those counts."""
    counts = cliques_per_node(graph, [3, 4]).withColumnRenamed(
        "n_cliques_3", "n_triangles"
    )
    return counts.withColumns(_profile_columns())


def _profile_columns() -> dict[str, Column]:
    return dict(
        zip(
            PROFILE_FEATURES,
            (
                F.log1p("degree"),
                F.log1p("n_triangles"),
                F.log1p("n_cliques_4"),
                clustering(),
            ),
        )
    )


def link_features(graph: Graph, proposals: DataFrame) -> DataFrame:
    """Add ``LINK_FEATURES`` to the valid proposed links ``(node_a, node_b)``. All are symmetric in the two nodes."""
    scores = score_proposals(link_scores, graph, proposals)
    return scores.selectExpr(
        *proposals.columns, *[f"{sql} AS {name}" for name, sql in LINK_FEATURES.items()]
    )


def account_features(graph: Graph, accounts: DataFrame) -> DataFrame:
    """Add ``ACCOUNT_FEATURES`` to rows with distinct ``id``; all are 0 for an account without edges."""
    counts = stage(node_profiles(graph).drop(*PROFILE_FEATURES))
    profiles = counts.df.withColumns(_profile_columns()).select("id", *PROFILE_FEATURES)
    for features in (profiles, _aggregate_neighbor_features(graph, counts)):
        # Each feature table has four values per node and the counts have three, so add 8 bytes per row.
        sized_features = SizedFrame(
            features, counts.n_rows, counts.n_bytes + 8 * counts.n_rows
        )
        accounts = lookup(accounts, sized_features, ["id"], "left", NO_SKEW)
    return accounts.fillna(0.0, list(ACCOUNT_FEATURES))


def _aggregate_neighbor_features(graph: Graph, counts: SizedFrame) -> DataFrame:
    """Compute ``NEIGHBOR_FEATURES`` per ``id``.

    Two raw counts are shuffled per arc, since partial aggregation only pays off for hubs.
    """
    node_counts = counts.select("id", "degree", "n_triangles")

    def join_neighbor_counts(arcs: DataFrame) -> DataFrame:
        joined = attach_with_partial_broadcast(
            arcs, node_counts, "degree", ["nbr"], graph.hubs
        )
        return joined.selectExpr(
            "id", "nbr_degree AS degree", "nbr_n_triangles AS n_triangles"
        )

    if graph.hubs.salts is None:
        parts = [join_neighbor_counts(graph.arcs()).repartition("id")]
    else:
        hubs = F.broadcast(graph.hubs.salts)
        non_hub_rows, hub_rows = (
            join_neighbor_counts(graph.arcs().join(hubs, "id", how))
            for how in ("left_anti", "left_semi")
        )
        parts = [non_hub_rows.repartition("id"), hub_rows]
    agg_exprs = [F.expr(f"{sql} AS {name}") for name, sql in NEIGHBOR_FEATURES.items()]
    profile_cols = {
        name: column
        for name, column in _profile_columns().items()
        if name != "log_cliques_4"
    }
    return union(
        part.withColumns(profile_cols).groupBy("id").agg(*agg_exprs) for part in parts
    )


def train_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression that adds ``score``, the probability of the positive class.

    Rows marked ``holdout`` and unlabelled rows are excluded. If the training set lacks either class, the model
    predicts the smoothed base rate for every row.
    """
    train_df = examples.where(~F.col("holdout") & F.col(label_col).isNotNull())
    train_df = train_df.select(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    )
    n_rows, n_positive = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positive in (0, n_rows):
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {(n_positive + 1) / (n_rows + 2)}D AS score FROM __THIS__"
            )
        ]
    else:
        # With so few features, iteratively reweighted least squares needs a few passes where L-BFGS needs dozens.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-4, predictionCol="score"
        )
        stages = [
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            regression,
        ]
    return Pipeline(stages=stages).fit(train_df)


def evaluate_holdout(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return ``(n_true, n_false, auc)`` for the labelled holdout rows; ``auc`` is null unless both classes occur."""
    holdout_df = predictions.where(F.col("holdout") & F.col(label_col).isNotNull())
    holdout_df = holdout_df.select(
        "score", F.col(label_col).cast("double").alias("label")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        holdout_df
    )
    counts = holdout_df.selectExpr(
        "count_if(label = 1) AS n_true", "count_if(label = 0) AS n_false"
    )
    return counts.withColumn("auc", F.when(F.least("n_true", "n_false") > 0, auc))


def node_roles(
    graph: Graph, n_roles: int = 6, max_residual: float = 0.18, seed: int = 0
) -> DataFrame:
    """Return ``(id, degree, n_triangles, n_cliques_4, role_id)`` using k-means on the standardised profiles.

    The fit is retried with other seeds while the fraction of unexplained variance exceeds ``max_residual``.
    """
    moments = {f"mean_{name}": F.avg(name) for name in PROFILE_FEATURES}
    moments |= {
        f"spread_{name}": F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        for name in PROFILE_FEATURES
    }
    nodes = stage(node_profiles(graph), **moments)
    z_scores = [
        (F.col(name) - nodes.metrics[f"mean_{name}"]) / nodes.metrics[f"spread_{name}"]
        for name in PROFILE_FEATURES
        if nodes.metrics[f"spread_{name}"]
    ]
    roles = assign_clusters(
        nodes.df,
        z_scores,
        n_roles,
        "role_id",
        seed,
        max_residual * nodes.n_rows * len(z_scores),
    )
    return roles.select("id", "degree", "n_triangles", "n_cliques_4", "role_id")
