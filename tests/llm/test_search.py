"""Tests that term-partitioned BM25 search gives the same ranking as scoring every document for every query."""

import pytest

from tests.llm import brute_force
from tests.llm.corpus import ITEM_COLUMNS, create_df, make_edge_case_rows, prose
from tests.support.compare import assert_same_rows, collect_rows
from tightknit.llm.search import index_documents, search_documents, search_index

pytestmark = pytest.mark.concurrent

DOCS = [(n, prose(5 + n % 90, n, ("aa", "bb", "cc")[n % 3])) for n in range(400)]
QUERIES = [(n, prose(1 + 3 * n, -n, ("aa", "bb")[n % 2])) for n in range(11)]


def test_ranking_matches_brute_force_on_edge_cases(either):
    docs = [
        *DOCS,
        *make_edge_case_rows(),
        (500, "A-b_C 4x4 ÄÖ İ\x7fz"),
        (501, "a b c äö"),
    ]
    queries = [
        *QUERIES,
        (3, "one"),
        (None, "ONE 456"),
        (None, "😀"),
        (20, None),
        (21, "... "),
        (22, "nowhere"),
    ]
    queries += [
        (23, "c,B;a 4X4 äö z"),
        (24, "x" * 70_000),
        (25, prose(20_000, "long")),
        QUERIES[5],
    ]
    actual = search_documents(
        create_df(either, docs), create_df(either, queries, ITEM_COLUMNS)
    )
    assert actual.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(actual, brute_force.bm25_top_documents(docs, queries))


@pytest.mark.parametrize("n_owners", [1, 3])
def test_sharded_index_supports_custom_search_parameters(large, n_owners):
    index = index_documents(create_df(large, DOCS), shard_bytes=4000)
    assert index.shards.count() > 30 and index.n_docs == len(DOCS)
    actual = search_index(
        index,
        create_df(large, QUERIES, ITEM_COLUMNS),
        count=25,
        k1=1.2,
        b=0.75,
        n_owners=n_owners,
    )
    assert_same_rows(
        actual, brute_force.bm25_top_documents(DOCS, QUERIES, 25, k1=12, b=75)
    )


def test_breaks_ties_by_doc_id_across_shards(either):
    docs = [
        *DOCS,
        *[(n, "needle in hay") for n in range(3000, 1000, -1)],
        (None, "needle in hay"),
    ]
    index = index_documents(create_df(either, docs), shard_bytes=2000)
    assert index.postings.selectExpr("max(size(slots))").first()[0] < 200
    actual = search_index(
        index, create_df(either, [(1, "Needle")], ITEM_COLUMNS), count=3
    )
    assert collect_rows(actual.orderBy("rank").select("rank", "doc_id")) == [
        (1, 1001),
        (2, 1002),
        (3, 1003),
    ]


def test_term_in_every_document_has_zero_weight(spark):
    docs = create_df(spark, [(n, f"the w{n}") for n in range(600)])
    actual = search_documents(
        docs, create_df(spark, [(1, "the"), (2, "the w7")], ITEM_COLUMNS)
    )
    assert collect_rows(actual.drop("score")) == [(2, 1, 7)]


@pytest.mark.parametrize(
    "docs, items", [([], QUERIES), (DOCS, []), ([(1, None), (2, "?")], QUERIES)]
)
def test_returns_no_results_without_indexed_terms_or_queries(spark, docs, items):
    assert (
        search_documents(
            create_df(spark, docs), create_df(spark, items, ITEM_COLUMNS)
        ).collect()
        == []
    )


def test_rejects_invalid_bm25_parameters(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        search_documents(create_df(spark, []), create_df(spark, [], ITEM_COLUMNS), b=2)
