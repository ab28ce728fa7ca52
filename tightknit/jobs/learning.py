"""Machine learning jobs that use structural features of the contact graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tightknit.jobs.inputs import load_contact_graph
from tightknit.operators import learning
from tightknit.plans.staging import stage, tidy
from tightknit.sources.outputs import OutputWriter
from tightknit.sources.tables import read_table


@tidy
def link_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a link acceptance classifier on common-neighbour features, and score every candidate pair.

    Writes the trained model to ``model`` and its holdout metrics to ``quality``.
    """
    examples = learning.link_features(
        load_contact_graph(spark, data_dir),
        read_table(spark, data_dir, "candidate_pairs"),
    )
    writer = OutputWriter(spark, output_dir, "link_prediction")
    return _train_and_score(
        examples, list(learning.LINK_FEATURES), "accepted", writer
    ).select("pair_id", "score")


@tidy
def spam_detection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a spam classifier on degree, triangle and clique features, and score every account.

    Writes the trained model to ``model`` and its holdout metrics to ``quality``.
    """
    accounts = read_table(spark, data_dir, "graph_nodes").selectExpr(
        "node_id AS id", "is_spam", "holdout"
    )
    examples = learning.account_features(load_contact_graph(spark, data_dir), accounts)
    writer = OutputWriter(spark, output_dir, "spam_detection")
    return _train_and_score(
        examples, learning.ACCOUNT_FEATURES, "is_spam", writer
    ).selectExpr("id AS node_id", "score")


@tidy
def node_roles(
    spark: SparkSession, data_dir: str, n_roles: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster nodes into structural roles by their degree, triangle and clique features."""
    return learning.node_roles(load_contact_graph(spark, data_dir), n_roles, seed=seed)


def _train_and_score(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    writer: OutputWriter,
) -> DataFrame:
    examples = stage(examples).df
    model = learning.train_classifier(examples, feature_cols, label_col)
    model.write().overwrite().save(writer.path("model"))
    predictions = model.transform(examples)
    writer.write("quality", learning.evaluate_holdout(predictions, label_col))
    return predictions
