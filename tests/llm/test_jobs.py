"""Tests for the job entry points and the corpus pipeline on sample data, edge-case rows and empty tables."""

import collections
import contextvars
import html
import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    ascii_lower,
    assert_extra_columns_preserved,
    make_near_duplicate,
    create_df,
    make_edge_case_rows,
    prose,
    split_words,
    write_tables,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import read_rows
from tightknit.llm import jobs, jobs_sql
from tightknit.llm.frames import workspace
from tightknit.llm.packing import tokenizer_path
from tightknit.llm.tables import SCHEMAS
from tightknit.plans.staging import stage

pytestmark = pytest.mark.concurrent

SQL_BY_JOB = {
    jobs.substring_dedup: jobs_sql.FIRST_OCCURRENCES,
    jobs.url_filter: jobs_sql.URL_VERDICTS,
    jobs.lexical_search: jobs_sql.BEST_DOCUMENTS,
}


@pytest.fixture(scope="module")
def docs(sample_dir):
    return read_rows(sample_dir, "documents") + make_edge_case_rows()


@pytest.fixture(scope="module")
def data(tmp_path_factory, sample_dir, docs):
    pages = [*read_rows(sample_dir, "pages"), (None, None, None)]
    items = [*read_rows(sample_dir, "benchmark"), (None, "one 123"), (-1, None)]
    return write_tables(tmp_path_factory.mktemp("corpus"), docs, pages, benchmark=items)


def assign_fold(doc_id, n_folds):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_jobs_match_reference_sql(spark, data, job):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.sql(f"CREATE VIEW {name} AS SELECT * FROM '{data}/{name}.parquet'")
        expected = conn.sql(SQL_BY_JOB[job])
        actual = job(spark, data)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def test_language_id_does_not_train_on_held_out_documents(spark, sample_dir, tmp_path):
    ground_truth = {row[0]: row for row in read_rows(sample_dir, "documents")}
    rows = [
        (doc_id, text, "leak" if assign_fold(doc_id, 4) == 2 else lang)
        for doc_id, text, lang, *_ in ground_truth.values()
    ]
    actual = jobs.language_id(spark, write_tables(tmp_path, rows)).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 4) == 2) and row.lang_pred != "leak"
        for row in actual
    )
    assert (
        np.mean(
            [
                row.lang_pred == ground_truth[row.doc_id][2]
                for row in actual
                if row.held_out
            ]
        )
        >= 0.97
    )


def test_jaccard_join(spark, data, docs):
    expected = brute_force.jaccard_groups(docs, 4, 0.85)
    assert_same_rows(jobs.jaccard_join(spark, data), [row[:3] for row in expected])
    assert_same_rows(jobs.jaccard_join(spark, data, count_links=True), expected)


def test_html_extraction(spark, sample_dir):
    expected = []
    for page_id, url, markup in read_rows(sample_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.html_extraction(spark, sample_dir), expected)


def test_sequence_packing(spark, data, docs):
    expected = [
        (*piece_key, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for *piece_key, ids in brute_force.pieces(
            docs, tokenizer_path(jobs.TOKENIZER), 2048
        )
    ]
    actual = collect_rows(
        jobs.sequence_packing(spark, data).orderBy("sequence_id", "offset")
    )
    assert_same_rows([row[:5] for row in actual], expected)
    sequence_lengths = collections.Counter()
    for *_, length, _, sequence_id, offset in actual:
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length


def test_embedding_dedup(spark, sample_dir, tmp_path):
    vectors = np.array([row[1] for row in read_rows(sample_dir, "embeddings")])
    near_duplicates = [
        vectors[:60] + np.linspace(0, 0.6, 60)[:, None] * vectors[start : start + 60]
        for start in (60, 120)
    ]
    vectors = np.concatenate([vectors, *near_duplicates])
    ids = range(len(vectors))
    data_dir = write_tables(tmp_path, embeddings=enumerate(vectors.tolist()))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    components = brute_force.label_components(
        ids, np.argwhere(np.triu(vectors @ vectors.T >= 0.95, 1)).tolist()
    )
    expected = [
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, (min_id, n_links) in zip(ids, components)
    ]
    assert {row[1] for row in expected} == {0, 1, 2}
    assert_same_rows(
        jobs.embedding_dedup(spark, data_dir).drop("audited_recall"), expected
    )


def test_lm_scoring(spark, data, docs):
    training_rows = [row for row in docs if assign_fold(row[0], 10) != 0]
    n_tokens = sum(len(brute_force.tokenize(row[1])) for row in training_rows)
    expected = [
        (doc_id, assign_fold(doc_id, 10) == 0, n, n_known, n_tokens, base_score)
        for doc_id, n, n_known, base_score in brute_force.unigram_scores(
            training_rows, docs
        )
    ]
    actual = jobs.lm_scoring(spark, data)
    assert_same_rows(actual.drop("score", "perplexity"), expected)
    assert (
        actual.where("held_out").selectExpr("sum(score) > sum(base_score)").first()[0]
    )


def test_quality_rules(spark, data, docs):
    actual = jobs.quality_rules(spark, data)
    assert_same_rows(
        actual.drop("kept", "failed_signals"),
        [(row[0], *brute_force.quality_counts(row[1])) for row in docs],
    )
    clean_df = actual.where(
        "n_words BETWEEN 50 AND 9999 AND n_symbols + n_dup_lines + n_repeat_words = 0"
    )
    assert collect_rows(clean_df.select("kept").distinct()) == [(True,)]


def test_source_mixing(spark, medium_dir):
    tokens_by_domain = dict(
        collect_rows(
            jobs.source_mixing(spark, medium_dir).groupBy("domain").sum("n_tokens")
        )
    )
    shares = {
        domain: n / sum(tokens_by_domain.values())
        for domain, n in tokens_by_domain.items()
    }
    assert shares == pytest.approx({"web": 0.5, "books": 0.3, "news": 0.2}, abs=0.04)


def test_toxicity_scoring_does_not_train_on_held_out_labels(
    spark, medium_dir, tmp_path
):
    ground_truth = {
        doc_id: toxic for doc_id, _, toxic in read_rows(medium_dir, "labels")
    }
    flipped_labels = [
        (doc_id, 0, toxic ^ (assign_fold(doc_id, 5) == 0))
        for doc_id, toxic in ground_truth.items()
    ]
    actual = jobs.toxicity_scoring(
        spark,
        write_tables(
            tmp_path, read_rows(medium_dir, "documents"), labels=flipped_labels
        ),
    )
    assert_same_rows(actual, jobs.toxicity_scoring(spark, medium_dir))
    actual = actual.collect()
    assert all(
        (row.held_out, row.predicted)
        == (assign_fold(row.doc_id, 5) == 0, row.score >= 0.5)
        for row in actual
    )
    for label, min_recall in ((0, 0.97), (1, 0.6)):
        is_correct = [
            row.predicted == label
            for row in actual
            if row.held_out and ground_truth.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_spelling_variants(spark, data, docs):
    words = [
        word
        for row in docs
        for word in re.findall("[a-z\xc0-\xff]+", ascii_lower(row[1]))
    ]
    assert_same_rows(
        jobs.spelling_variants(spark, data), brute_force.spelling_variants(words)
    )


def test_each_pipeline_stage_transforms_its_input(spark):
    rows = [
        (n, prose(90, n, lang), lang, "s0", -1)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    rows += [
        (50, make_near_duplicate(rows[0][1], 1, 1), "aa", "s0", -1),
        (51, f"{prose(60, 51)} {rows[2][1]}", "aa", "s0", -1),
    ]
    stage_dfs = [create_df(spark, rows + make_edge_case_rows())]
    for _, stage_fn in corpus_pipeline.STAGES:
        stage_dfs.append(stage(stage_fn(spark, stage_dfs[-1], "")).df)
    for df in stage_dfs[1:-1]:
        assert df.dtypes == stage_dfs[0].dtypes
        assert_extra_columns_preserved(df)

    raw_ids, identified_ids, deduped_ids, substring_deduped_ids, mixed_ids = (
        collections.Counter(collect_rows(df.select("doc_id"))) for df in stage_dfs[:5]
    )
    assert {doc_id for doc_id, in raw_ids - identified_ids} - {9006, 9007} == {
        9001,
        9002,
        9003,
        None,
        -(2**63),
    }
    assert (
        identified_ids - deduped_ids == {(50,): 1, (9005,): 1, (9009,): 1}
        and deduped_ids == substring_deduped_ids
    )
    assert collect_rows(stage_dfs[1].where("doc_id = 9004").select("lang")) != [(None,)]
    [changed_row] = stage_dfs[3].subtract(stage_dfs[2]).collect()
    assert (changed_row.doc_id, split_words(changed_row.text), changed_row.n_chars) == (
        51,
        prose(60, 51).split(),
        len(changed_row.text),
    )
    assert (
        mixed_ids <= substring_deduped_ids
        and collections.Counter(
            collect_rows(stage_dfs[5].where("piece = 0").select("doc_id"))
        )
        == mixed_ids
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("near_duplicates", [9005, 9009]),
        ("substring_dedup", []),
        # Documents with no words, plus one sampled after the very long document has exhausted their leaf's budget.
        ("source_mixing", [9001, 9002, 9003, None, 9007]),
        ("sequence_packing", []),
    ],
)
def test_downstream_stage_handles_edge_cases_and_empty_input(spark, name, dropped):
    stage_fn = dict(corpus_pipeline.STAGES)[name]
    actual = stage_fn(spark, create_df(spark, make_edge_case_rows()), "")
    ids = [
        row.doc_id
        for row in (
            actual.where("piece = 0") if name == "sequence_packing" else actual
        ).collect()
    ]
    assert collections.Counter(ids + dropped) == collections.Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert stage_fn(spark, create_df(spark, []), "").collect() == []


def test_language_stage_rejects_unknown_script_in_bilingual_corpus(spark):
    rows = [(n, prose(60, n, lang), lang) for n, lang in enumerate(["aa", "bb"] * 9)]
    rows += [
        (50, "漢字 漢字", None),
        (51, f"{prose(30, 51)} {prose(20, 51, 'bb')}", None),
    ]
    identified_df = corpus_pipeline.keep_identified(spark, create_df(spark, rows), "")
    assert_same_rows(
        identified_df.select("doc_id", "lang"),
        [*[(row[0], row[2]) for row in rows[:-2]], (51, "aa")],
    )


def test_overlapping_jobs_preserve_each_others_session_config(spark):
    session = spark.newSession()
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = session.conf.get(key)
    first_workspace = workspace(session, 1000)
    second_workspace = workspace(session, 2000)
    run_in_first_context = contextvars.copy_context().run
    run_in_second_context = contextvars.copy_context().run
    run_in_first_context(first_workspace.__enter__)
    run_in_second_context(second_workspace.__enter__)
    assert session.conf.get(key) == "1000"
    run_in_first_context(first_workspace.__exit__, None, None, None)
    assert session.conf.get(key) == "2000"
    run_in_second_context(second_workspace.__exit__, None, None, None)
    assert session.conf.get(key) == original_value


def test_pipeline_cleans_up_intermediate_checkpoints(spark, sample_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    packed_df = corpus_pipeline.run(session, sample_dir)
    assert (
        100
        < packed_df.where("piece = 0").count()
        == packed_df.select("doc_id").distinct().count()
        < 190
    )
    assert [path.name for path in tmp_path.iterdir()] == [
        Path(packed_df.inputFiles()[0]).parent.name
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
