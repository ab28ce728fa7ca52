"""Tests that operators that process their input in chunks return the same results when tasks are retried."""

import pytest

from tests.llm.corpus import VECTOR_COLUMNS, create_df
from tests.llm.test_embeddings import make_test_vectors
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.losses import losing_shuffles, with_many_partitions
from tightknit.llm import jobs
from tightknit.llm.embeddings import embedding_groups


def planted_vectors(session, _):
    return embedding_groups(
        create_df(session, enumerate(make_test_vectors().tolist()), VECTOR_COLUMNS),
        shard_bytes=500_000,
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.jaccard_join,
        jobs.substring_dedup,
        jobs.sequence_packing,
        planted_vectors,
        jobs.lm_scoring,
        jobs.lexical_search,
        jobs.toxicity_scoring,
        jobs.spelling_variants,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(large, sample_dir, job):
    def run_and_collect(session):
        return collect_rows(job(session, sample_dir).drop("sequence_id", "offset"))

    session = with_many_partitions(large)
    expected = run_and_collect(large)
    with losing_shuffles(session) as was_retried:
        assert_same_rows(run_and_collect(session), expected)
    if not was_retried():
        pytest.skip("every stage finished before it could be struck")
