"""Tests that the trie search finds exactly the word pairs one edit apart. All misspellings are synthetic."""

import itertools
import random

import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import create_df
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.work import staged_tables
from tightknit.llm.spelling import (
    group_spelling_variants,
    extract_letter_runs,
    find_single_edit_pairs,
)

pytestmark = pytest.mark.concurrent


def create_words_df(spark, words):
    return create_df(spark, [(word,) for word in words], {"word": pa.string()})


def find_one_edit_pairs(words):
    sorted_words = sorted(
        set(filter(None, words)), key=lambda word: (len(word), word), reverse=True
    )
    return [
        pair
        for pair in itertools.combinations(sorted_words, 2)
        if brute_force.is_one_edit_apart(*pair)
    ]


@pytest.mark.parametrize(
    "letters, longest", [("ab", 9), ("aé😀\N{REPLACEMENT CHARACTER}", 6)]
)
def test_single_edit_pairs_match_brute_force(either, letters, longest):
    rng = random.Random(longest)
    words = [
        None,
        "",
        *["".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(700)],
    ]
    assert_same_rows(
        find_single_edit_pairs(create_words_df(either, words)),
        find_one_edit_pairs(words),
    )


def test_finds_edits_at_every_position_of_long_trie_edge(spark):
    stem = "misunderstandings"
    words = [
        stem[:pos] + inserted + stem[pos + n_deleted :]
        for pos in range(18)
        for inserted in ("", "x", "xy")
        for n_deleted in (0, 1, 2)
    ]
    assert_same_rows(
        find_single_edit_pairs(create_words_df(spark, words)),
        find_one_edit_pairs(words),
    )


def test_staged_table_count_is_bounded_for_long_words(spark):
    stem = "ab" * 20_000
    words = [
        stem,
        stem[:-1],
        stem + "c",
        "c" + stem[1:],
        stem[:30_000] + stem[30_001:],
        stem[:30_000] + stem[30_002:],
    ]
    with staged_tables() as tables:
        assert_same_rows(
            find_single_edit_pairs(create_words_df(spark, words)),
            find_one_edit_pairs(words),
        )
    assert len(tables) <= 13


def test_shared_prefix_does_not_cause_all_pairs_comparison(large):
    rng = random.Random(1)
    words = {
        "counterexample" + "".join(rng.choices("abcdefgh", k=7)) for _ in range(4000)
    }
    with staged_tables() as tables:
        actual = collect_rows(find_single_edit_pairs(create_words_df(large, words)))
    substitutions = {
        (word, word[:pos] + char + word[pos + 1 :])
        for word in words
        for pos in range(14, 21)
        for char in "abcdefgh"
    }
    assert_same_rows(actual, [(a, b) for a, b in substitutions if b < a and b in words])
    assert max(table.n_rows for table in tables) < 20 * len(words)


def test_variants_require_tenfold_frequency_ratio_and_resolve_to_root(either):
    counts = {
        "believe": 2000,
        "beleive": 300,
        "belive": 999,
        "believes": 200,
        "believers": 20,
        "beliefers": 2,
    }
    counts |= {
        "reliefers": 1,
        "cabinet": 20,
        "cabinét": 20,
        "cabinit": 2,
        "cabinut": 3,
        None: 5,
        "": 5,
    }
    occurrences = [word for word, n in counts.items() for _ in range(n)]
    actual = group_spelling_variants(create_words_df(either, occurrences))
    assert [dtype for _, dtype in actual.dtypes] == ["string"] * 3 + ["bigint"] * 3
    actual = collect_rows(actual)
    assert_same_rows(actual, brute_force.spelling_variants(occurrences))
    assert {
        ("beliefers", "believers", "believe", 2, 1, 20),
        ("cabinit", "cabinet", "cabinet", 2, 3, 20),
    } < set(actual)
    assert {
        ("beleive", None, "beleive", 300, 0, None),
        ("cabinut", None, "cabinut", 3, 3, None),
    } < set(actual)


def test_extracts_letter_runs(spark):
    docs = create_df(
        spark, [(1, "Éa×B c3de-ŠUMAVA"), (2, None), (None, "xy"), (None, "xy"), (3, "")]
    )
    assert_same_rows(
        extract_letter_runs(docs, 2),
        [(1, "Éa×b"), (1, "de"), (1, "umava"), (None, "xy"), (None, "xy")],
    )


def test_handles_empty_input_and_rejects_invalid_min_ratio(spark):
    assert (
        group_spelling_variants(extract_letter_runs(create_df(spark, []))).collect()
        == []
    )
    with pytest.raises(ValueError, match="circle"):
        group_spelling_variants(create_words_df(spark, []), min_ratio=1)
