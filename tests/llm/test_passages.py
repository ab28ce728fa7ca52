"""Tests that passage deduplication removes exactly the words in repeated windows, at any difference cover alignment."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_near_duplicate,
    create_df,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.support.compare import assert_same_rows
from tightknit.llm.passages import difference_cover, remove_repeated_passages

pytestmark = pytest.mark.concurrent


def make_repeated_passage_corpus():
    """Build rows with ~20-word passages at every offset pair, shared boilerplate, near-duplicates and periodic text."""
    texts = []
    for first_offset in range(13):
        for second_offset in range(13):
            passage = prose(
                20
                + (first_offset * second_offset) % 3
                - (first_offset + second_offset == 7),
                (first_offset, second_offset),
            )
            texts += [
                f"{prose(n, (first_offset, second_offset, k))} {passage} end{k}"
                for k, n in enumerate((first_offset, second_offset))
            ]
    texts += [f"{prose(n, n)}\n{prose(55, 'common')}" for n in range(40)]
    texts += [make_near_duplicate(prose(300, "copied"), n, n) for n in range(6)] + [
        "la " * 200,
        "a b c " * 30,
        prose(25, 1).upper(),
    ]
    return list(zip(random.Random(0).sample(range(-999, 999), len(texts)), texts))


@pytest.mark.parametrize("window, period", [(20, 13), (20, 20), (5, 3)])
def test_removed_words_match_brute_force(either, window, period):
    rows = [
        *make_repeated_passage_corpus(),
        *make_edge_case_rows(),
        (None, prose(55, "common")),
    ]
    actual = remove_repeated_passages(create_df(either, rows), window, period)
    retained_words = brute_force.deduplicate_passages(rows, window)
    expected = [
        (doc_id, len(split_words(text)), retained_words[doc_id, text])
        for doc_id, text, *_ in rows
    ]
    assert_extra_columns_preserved(actual)
    actual = actual.collect()
    assert_same_rows(
        [(row.doc_id, row.n_words, split_words(row.text)) for row in actual], expected
    )
    for row in actual:
        assert row.n_removed == row.n_words - len(split_words(row.text))
        assert row.n_removed == sum(end - start for start, end in row.removed_spans)


def test_preserves_whitespace_in_retained_text(spark):
    rows = [(1, " a\tb  c\n"), (2, "x\n\na b\nc  y\tz "), (3, "a b c"), (4, None)]
    actual = (
        remove_repeated_passages(create_df(spark, rows), window=3, period=2)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.removed_spans) for row in actual] == [
        (" a\tb  c\n", []),
        ("x\n\ny\tz ", [(1, 4)]),
        ("", [(0, 3)]),
        (None, []),
    ]


def test_keeps_one_copy_of_passage_when_doc_ids_are_duplicated(spark):
    rows = [(1, "x " + prose(20, 0)), (1, "y " + prose(20, 0))]
    assert_same_rows(
        remove_repeated_passages(create_df(spark, rows)).select("n_removed"),
        [(0,), (20,)],
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(create_df(spark, [])).collect() == []


def test_difference_cover_is_complete_and_within_size_bound():
    assert difference_cover(13) == [0, 1, 3, 9]
    for period in range(1, 70):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
        assert len(cover) <= 1.5 * period**0.5 + 1
