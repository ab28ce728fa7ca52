"""Tests that sequence packing preserves token IDs, leaves no gaps and uses a near-optimal number of sequences."""

import collections
import functools
import math
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_preserved,
    create_df,
    make_edge_case_rows,
    prose,
)
from tests.support.compare import assert_same_rows
from tightknit.llm.kernels.complements import (
    pack_best_fit,
    pack_exact_fits,
    plan_sequences,
)
from tightknit.llm.kernels.tokens import Encoder
from tightknit.llm.packing import (
    assemble_sequences,
    pack_pieces,
    tokenize_pieces,
    tokenizer_path,
)


def count_sequences(plan):
    return sum(n_sequences for _, n_sequences in plan)


@pytest.mark.concurrent
@pytest.mark.parametrize("tokenizer", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(either, tokenizer):
    rows = [
        (n, prose(n % 70, n, "aa bb cc".split()[n % 3])) for n in range(150)
    ] + make_edge_case_rows()
    rows += [
        (200, "a " * 127),
        (201, "a " * 128),
        (202, "It's J\N{COMBINING CARON} ΟΔΟΣ 12,5<|endoftext|>x <|ENDOFTEXT|>"),
    ]
    packed_df = pack_pieces(
        tokenize_pieces(create_df(either, rows), tokenizer_path(tokenizer), 128), 128
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.collect()
    ]
    assert_same_rows(actual, brute_force.pieces(rows, tokenizer_path(tokenizer), 128))
    n_tokens = sum(map(len, sequences.values()))
    assert (
        n_tokens == sum(len(row[3]) for row in actual)
        and max(map(len, sequences.values())) == 128
    )
    assert sorted(sequences) == list(range(len(sequences))) and len(
        sequences
    ) <= 1.01 * math.ceil(n_tokens / 128)


def test_encoder_fast_paths_match_tokenizer_on_mixed_characters():
    tokenizer_json = Path(tokenizer_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    fragments = [
        *map(chr, range(1, 0x100)),
        "\N{COMBINING ACUTE ACCENT}",
        "İ",
        "Ÿ",
        "Σ",
        "'s",
        "<|endoftext|>",
        "Word",
    ]
    rng = random.Random(0)
    texts = [" ".join(a + b for b in fragments) for a in fragments] + ["", " ", "..."]
    texts += [
        " ".join(
            "".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(40)
        )
        for _ in range(500)
    ]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    [(_, token_ids, token_counts)] = Encoder(tokenizer_json).encode(pa.array(texts))
    assert token_counts.tolist() == [len(encoding.ids) for encoding in expected]
    assert token_ids.tolist() == [
        token for encoding in expected for token in encoding.ids
    ]


@pytest.mark.concurrent
def test_handles_skewed_piece_lengths(spark):
    pieces_df = spark.range(30_000).selectExpr(
        "if(id < 20000, 3, 4) AS length",
        *[f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS],
    )
    packed_df = pack_pieces(pieces_df.selectExpr("*", "'stale' AS offset"), 10)
    assert packed_df.select("sequence_id", "offset").distinct().count() == 30_000
    assert_same_rows(
        packed_df.groupBy("sequence_id").sum("length").groupBy("sum(length)").count(),
        [(10, 10_000)],
    )
    assert_extra_columns_preserved(packed_df)


@pytest.mark.concurrent
@pytest.mark.parametrize("length", ["0", "11", "int(NULL)"])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="no length between 1 and 10"):
        pack_pieces(spark.range(1).selectExpr(f"{length} AS length"), 10)


@pytest.mark.concurrent
def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_pieces(create_df(spark, []), tokenizer_path("word_bpe_49k.json"))
        ).collect()
        == []
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_assigns_every_piece_exactly_once(histogram):
    plan = plan_sequences(histogram, 40)
    assigned_counts = collections.Counter()
    for pattern, n_sequences in plan:
        assert (
            0 < sum(length * n_pieces for length, n_pieces in pattern) <= 40
            and n_sequences > 0
        )
        for length, n_pieces in pattern:
            assigned_counts[length] += n_pieces * n_sequences
    assert assigned_counts == histogram and len(plan) <= 5 * len(histogram)
    assert count_sequences(plan) <= count_sequences(pack_best_fit(histogram, 40))


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        count_sequences(plan_sequences(histogram, 100)),
        count_sequences(pack_best_fit(histogram, 100)),
    ) == (900, 1100)


@pytest.mark.parametrize("median", [30, 200, 600])
def test_plan_is_near_lower_bound_for_lognormal_lengths(median):
    rng = random.Random(median)
    lengths = [
        int(rng.lognormvariate(math.log(median), 0.9)) % 2048 + 1
        for _ in range(100_000)
    ]
    assert (
        count_sequences(plan_sequences(collections.Counter(lengths), 2048))
        <= 1.001 * sum(lengths) / 2048 + 1
    )


@pytest.mark.parametrize("shortest, longest", [(1, 2048), (500, 1099), (200, 900)])
def test_uniform_lengths_pack_mostly_as_exact_fits_and_no_worse_than_best_fit(
    shortest, longest
):
    rng = random.Random(0)
    histogram = collections.Counter(
        rng.randint(shortest, longest) for _ in range(20_000)
    )
    (exact_fits, residuals), plan = pack_exact_fits(histogram, 2048), plan_sequences(
        histogram, 2048
    )
    assert plan == exact_fits + pack_best_fit(residuals, 2048)
    assert {
        sum(length * n_pieces for length, n_pieces in pattern)
        for pattern, _ in exact_fits
    } == {2048}
    assert count_sequences(plan) <= min(
        count_sequences(pack_best_fit(histogram, 2048)),
        1.6 * count_sequences(exact_fits),
    )


def optimal_sequence_count(lengths, capacity):
    """Return the minimum number of sequences, using dynamic programming over subsets of pieces."""

    @functools.cache
    def solve(subset):
        """Return the minimum sequence count for a subset and, given that count, the last sequence's minimum length."""
        subproblems = [
            (*solve(subset[:i] + subset[i + 1 :]), length)
            for i, length in enumerate(subset)
        ]
        candidates = [
            (n, used + length) if used + length <= capacity else (n + 1, length)
            for n, used, length in subproblems
        ]
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(lengths)))[0]


def test_small_plans_are_nearly_always_optimal():
    rng = random.Random(0)
    cases = [[rng.randint(3, 25) for _ in range(10)] for _ in range(200)]
    optimality_gaps = [
        count_sequences(plan_sequences(collections.Counter(lengths), 40))
        - optimal_sequence_count(lengths, 40)
        for lengths in cases
    ]
    assert set(optimality_gaps) <= {0, 1} and sum(optimality_gaps) <= 4
