"""The models are accurate on the holdout set, and holdout labels do not leak into training."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.support import brute_force, graphs, tables
from tests.support.compare import assert_same_rows, collect_rows
from tightknit.jobs import learning

pytestmark = pytest.mark.concurrent


def holdout_auc(scores, rows):
    """Return the ROC AUC on the holdout set, given rows of the form ``(id, ..., label, holdout)``."""
    positive_scores, negative_scores = (
        [scores[row[0]] for row in rows if row[-1] and row[-2] is label]
        for label in (True, False)
    )
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2


def with_flipped_holdout(rows):
    return [(*row[:-2], not row[-2], True) if row[-1] else row for row in rows]


def test_link_prediction(spark, medium_dir, tmp_path):
    candidate_pairs = tables.read_rows(medium_dir, "candidate_pairs")
    valid_pairs = [
        row for row in candidate_pairs if None not in row[1:3] and row[1] != row[2]
    ]
    scores = dict(
        collect_rows(learning.link_prediction(spark, medium_dir, tmp_path / "out"))
    )

    assert scores.keys() == {row[0] for row in valid_pairs} and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert holdout_auc(scores, valid_pairs) >= 0.82
    assert spark.read.parquet(f"{tmp_path}/out/quality").first().auc == pytest.approx(
        holdout_auc(scores, valid_pairs)
    )
    assert PipelineModel.load(f"{tmp_path}/out/model").stages

    swapped_pairs = [
        (pair_id, b, a, *rest)
        for pair_id, a, b, *rest in with_flipped_holdout(candidate_pairs)
    ]
    edge_log = tables.read_rows(medium_dir, "edge_log")
    modified_dir = tables.write_tables(
        tmp_path / "data", edge_log=edge_log, candidate_pairs=swapped_pairs
    )
    assert dict(
        collect_rows(learning.link_prediction(spark, modified_dir))
    ) == pytest.approx(scores, abs=1e-9)


def test_spam_detection(spark, medium_dir, tmp_path):
    accounts = tables.read_rows(medium_dir, "graph_nodes")
    scores = dict(collect_rows(learning.spam_detection(spark, medium_dir)))
    assert scores.keys() == {row[0] for row in accounts} and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert holdout_auc(scores, accounts) >= 0.82

    edge_log = tables.read_rows(medium_dir, "edge_log")
    modified_dir = tables.write_tables(
        tmp_path, edge_log=edge_log, graph_nodes=with_flipped_holdout(accounts)
    )
    assert dict(
        collect_rows(learning.spam_detection(spark, modified_dir))
    ) == pytest.approx(scores, abs=1e-9)


def test_spam_detection_identifies_link_farm_in_edge_case_data(large, awkward_dir):
    scores = dict(collect_rows(learning.spam_detection(large, awkward_dir)))
    assert holdout_auc(scores, tables.read_rows(awkward_dir, "graph_nodes")) >= 0.9


@pytest.mark.parametrize("labels", [(None, None), (True, True), (True, False)])
def test_link_prediction_returns_scores_with_degenerate_training_data(
    spark, tmp_path, labels
):
    candidate_pairs = [(0, 1, 2, labels[0], False), (1, 3, 4, labels[1], False)]
    candidate_pairs += [(2, 5, 6, True, True), (3, 5, 5, True, False)]
    scores = dict(
        collect_rows(
            learning.link_prediction(
                spark, tables.write_tables(tmp_path, candidate_pairs=candidate_pairs)
            )
        )
    )
    assert scores.keys() == {0, 1, 2} and all(
        0 < score < 1 for score in scores.values()
    )


def test_roles_explain_most_of_the_variance(either, awkward_dir):
    nbrs = brute_force.neighbors(tables.read_rows(awkward_dir, "edge_log"))
    triangle_counts, clique_counts = (
        brute_force.memberships(brute_force.cliques(nbrs, k)) for k in (3, 4)
    )
    rows = collect_rows(learning.node_roles(either, awkward_dir))
    assert_same_rows(
        [row[:4] for row in rows],
        [(n, len(nbrs[n]), triangle_counts[n], clique_counts[n]) for n in nbrs],
    )

    roles = np.array([row[4] for row in rows])
    profiles = np.array(
        [[*np.log1p(row[1:4]), brute_force.clustering(nbrs, row[0])] for row in rows]
    )
    profiles = (profiles - profiles.mean(axis=0)) / profiles.std(axis=0)
    residual = sum(
        profiles[roles == role].var(axis=0).sum() * (roles == role).sum()
        for role in set(roles)
    )
    assert set(roles) <= set(range(6)) and residual <= 0.2 * profiles.size
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})


@pytest.mark.parametrize(
    "edges, n_roles",
    [
        ([], 0),
        (graphs.ring(range(5)), 1),
        (graphs.path(range(5)), 2),
        (graphs.path([2, 0, 1, 2, 3, 4]), 4),
    ],
)
def test_role_count_with_few_distinct_profiles(spark, tmp_path, edges, n_roles):
    roles_df = learning.node_roles(
        spark, tables.write_tables(tmp_path, edge_log=tables.logged(edges))
    )
    assert roles_df.select("role_id").distinct().count() == n_roles


@pytest.mark.parametrize("job", [learning.link_prediction, learning.spam_detection])
def test_returns_no_scores_for_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
